"""Counts that describe a text: words, symbols, repeated lines and words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.textbytes import RangeHasher, chunks, mixed, text_bytes, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_same_next", "n_capitals", "n_digits", "n_stops", "n_exclamations")


def _of(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _CAPITALS = _of("#*$%&|<>"), _of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS, _STOPS, _EXCLAMATIONS = _of("0123456789"), _of(".,;:?"), _of("!")


def _twins(value: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries equal to an earlier one of their owner, and those equal to any other one."""
    earlier, any_other = np.zeros(len(value), bool), np.zeros(len(value), bool)
    order = np.argsort(value, kind="stable")
    same = (value[order][1:] == value[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    earlier[order[1:][same]] = True
    any_other[order[1:][same]] = any_other[order[:-1][same]] = True
    return earlier, any_other


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text. Null counts as empty.

    Words are separated by ASCII white space. ``n_dup_lines`` are lines with a
    word that equal an earlier line; ``n_repeat_words`` are the words inside runs
    of three words that occur at least twice in the text.
    """
    data, offsets = text_bytes(texts)

    def total(flags: np.ndarray, at: np.ndarray = offsets) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][at])

    start, end, doc = words(data, offsets)
    hasher = RangeHasher(data)
    word = hasher.ranges(start, end)
    first = np.searchsorted(doc, np.arange(len(texts) + 1))
    inner = max(0, len(word) - 2)
    three = mixed(word[:inner] + mixed(word[1:1 + inner] + mixed(word[2:2 + inner] + np.uint64(1))))
    whole = np.flatnonzero(doc[:inner] == doc[2:2 + inner])
    repeated = np.zeros(len(word), bool)
    again = whole[_twins(three[whole], doc[whole])[1]]
    for k in range(3):
        repeated[again + k] = True

    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.r_[offsets[:-1], breaks + 1])
    line_start = line_start[line_start < len(data)]
    line_doc = np.searchsorted(offsets, line_start, side="right") - 1
    line_end = np.minimum(np.r_[breaks, len(data)][np.searchsorted(breaks, line_start)], offsets[line_doc + 1])
    filled = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end, line_doc = line_start[filled], line_end[filled], line_doc[filled]
    old_line = _twins(hasher.ranges(line_start, line_end), line_doc)[0]
    lines = np.searchsorted(line_doc, np.arange(len(texts) + 1))

    heads = (data & 0xC0) != 0x80
    space = np.isin(data, [0x20, *range(0x09, 0x0E)])
    same_next = np.r_[False, (word[1:] == word[:-1]) & (doc[1:] == doc[:-1])][:len(word)]
    return {
        "n_words": np.diff(first), "word_chars": total(heads & ~space), "n_symbols": total(_SYMBOLS[data]),
        "n_dup_lines": total(old_line, lines), "n_repeat_words": total(repeated, first), "n_lines": np.diff(lines),
        "n_same_next": total(same_next, first), "n_capitals": total(_CAPITALS[data]), "n_digits": total(_DIGITS[data]),
        "n_stops": total(_STOPS[data]), "n_exclamations": total(_EXCLAMATIONS[data]),
    }


def with_counts(docs: DataFrame, text: str = "text", name: str = "counts") -> DataFrame:
    """``docs`` with a struct column of all counts of its texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, text):
            found = count_texts(chunk[text])
            struct = pa.StructArray.from_arrays([pa.array(found[c].astype(np.int64)) for c in COUNTS], COUNTS)
            yield pa.RecordBatch.from_arrays([*chunk.columns, struct], [*chunk.schema.names, name])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != name]
    counts = ", ".join(f"{c}: bigint" for c in COUNTS)
    return docs.drop(name).mapInArrow(count, ", ".join([*kept, f"`{name}` struct<{counts}>"]))


def shares(counts: str = "counts") -> dict[str, Column]:
    """Counts as shares of words, characters or lines, which compare between short and long texts."""
    def share(part: str, of: str) -> Column:
        return F.coalesce(F.col(f"{counts}.{part}") / F.nullif(F.col(f"{counts}.{of}"), F.lit(0)), F.lit(0.0))

    return {
        "words": F.log1p(f"{counts}.n_words"),
        "chars_per_word": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "exclamations_per_word": share("n_exclamations", "n_words"),
        "stops_per_word": share("n_stops", "n_words"),
        "words_like_previous": share("n_same_next", "n_words"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "capitals": share("n_capitals", "word_chars"),
        "digits": share("n_digits", "word_chars"),
    }
