"""Removal of word passages that stand in more than one place.

Every word under a window of ``window`` consecutive words is removed if the same
words also start anywhere else, in the same text or another one.

Most windows are unique, and comparing all of them would move more data than the
texts hold. So runs of words are compared level by level, each level twice as
long as the one before, and only where the shorter runs are repeated:

* A window of the full length is a *candidate* as long as it may be repeated.
  At first, all are.
* At each level, a candidate names the run with the smallest hash among the runs
  of that level's length inside it. Equal windows name equal runs, and neighbours
  mostly share one, so few runs are compared. Where a run stands in one place
  only, its candidates are dropped.
* At the last level the run is the window itself, which decides. Longer windows
  need no test, as windows of this length cover all of their words.

Runs are compared by 64-bit hashes. A run that is repeated within a batch of
texts is sent once for the batch, so a very frequent one stays a small group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.columns import OtherColumns
from ledgerloom.llm.packed import LAST_ID, PACKS, id_numbers, pack_by, pack_rows, packs_of, places_of, unpack
from ledgerloom.llm.textbytes import SLICE_BYTES, RangeHasher, chunks, least_places, text_bytes, words

# Runs of fewer words are too often repeated by chance.
SHORTEST_RUN = 8
_WINDOWS, _ASKED, _KNOWN = 0, 1, 2
_U = np.uint64
Windows = tuple[np.ndarray, np.ndarray, np.ndarray]


def run_lengths(window: int) -> list[int]:
    """The length of runs at each level: doubled up to ``window``."""
    lengths = [window]
    while lengths[0] >= 2 * SHORTEST_RUN:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _spread(start: np.ndarray, more: np.ndarray) -> np.ndarray:
    """All numbers from each start to ``more`` above it."""
    size = more.astype(np.int64) + 1
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def named_runs(texts: pa.Array, window: int, length: int, wanted: Windows | None) -> tuple[np.ndarray, ...]:
    """The runs of ``length`` words that candidate windows name.

    ``wanted`` has candidates as text number, first word and number of further
    windows; without it all windows are candidates. Returns for each run: text
    number, hash, first window that names it, and how many follow up to the last.
    """
    data, offsets = text_bytes(texts)
    start, end, text = words(data, offsets)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    last = len(start) - window
    at = np.arange(last + 1) if wanted is None else np.unique(_spread(first[wanted[0]] + wanted[1], wanted[2]))
    at = at[at <= last]
    at = at[text[at] == text[at + window - 1]]
    if not len(at):
        return tuple(np.zeros(0, k) for k in (np.int64, np.uint64, np.uint32, np.uint16))
    hashes = RangeHasher(np.arange(len(start)), RangeHasher(data).ranges(start, end)).windows(length)
    place = least_places(hashes, window - length + 1)[at]
    new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    low, high = at[new], at[np.r_[new[1:], len(at)] - 1]
    return text[low], hashes[place[new]], (low - first[text[low]]).astype(np.uint32), (high - low).astype(np.uint16)


def _asked(batches: Iterable[pa.RecordBatch], window: int, length: int, parts: int, wanted: Windows | None = None) -> pa.Table:
    """The named runs of some texts, packed for the tasks that compare them.

    Windows of runs that are repeated among these texts need no answer.
    """
    found, done = [], 0
    for chunk in chunks(batches, "text"):
        some = None
        if wanted is not None:
            a, b = np.searchsorted(wanted[0], (done, done + chunk.num_rows))
            some = wanted[0][a:b] - done, wanted[1][a:b], wanted[2][a:b]
        done += chunk.num_rows
        if some is None or len(some[0]):
            owner, *rest = named_runs(chunk["text"], window, length, some)
            found.append((id_numbers(chunk["id"])[owner], *rest))
    if not found:
        return pack_rows([])
    doc, run, low, more = map(np.concatenate, zip(*found, strict=True))
    values, group, count = np.unique(run, return_inverse=True, return_counts=True)
    again = count[group] > 1
    known, (asked, *windows) = values[count > 1], (x[~again] for x in (run, doc, low, more))
    return pack_rows([
        (_WINDOWS, *pack_by(doc[again] % parts, doc[again], low[again], more[again])),
        (_KNOWN, *pack_by((known % _U(parts)).astype(np.int64), known)),
        (_ASKED, *pack_by((asked % _U(parts)).astype(np.int64), asked, *windows))])


def _first_level(window: int, length: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", SLICE_BYTES):
            yield from _asked([batch], window, length, parts).to_batches()
    return run


def _candidates(texts: pa.Table, packs: pa.Table) -> Windows:
    """Candidates of these texts, by the number of the text."""
    doc, low, more = unpack(packs_of(packs, _WINDOWS), np.int64, np.uint32, np.uint16)
    entry, row = places_of(doc, id_numbers(texts["id"]))
    order = np.argsort(row, kind="stable")
    entry = entry[order]
    return row[order], low[entry].astype(np.int64), more[entry]


def _next_level(window: int, length: int, parts: int):
    def run(texts: pa.Table, packs: pa.Table) -> pa.Table:
        return _asked(texts.select(["id", "text"]).to_batches(), window, length, parts, _candidates(texts, packs))
    return run


def _compare(parts: int):
    """Windows whose runs stand in several places, for the tasks that hold their texts."""
    def run(table: pa.Table) -> pa.Table:
        passed = table.filter(pa.array(table["kind"].to_numpy() == _WINDOWS))
        asked, doc, low, more = unpack(packs_of(table, _ASKED), np.uint64, np.int64, np.uint32, np.uint16)
        known, = unpack(packs_of(table, _KNOWN), np.uint64)
        _, group, count = np.unique(np.concatenate([asked, known, known]), return_inverse=True, return_counts=True)
        again = count[group[:len(asked)]] > 1
        doc, low, more = doc[again], low[again], more[again]
        return pa.concat_tables([passed, pack_rows([(_WINDOWS, *pack_by(doc % parts, doc, low, more))])])
    return run


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray) -> pa.Array:
    """Texts of the given words with one space between two; ``first`` has the number of each text's first word."""
    size = end - start
    at = _spread(start, size)
    out = np.append(data, np.uint8(0))[at]
    ends = np.cumsum(size + 1)
    out[ends - 1] = ord(" ")
    # The space after a text's last word goes.
    last = first[1:][first[1:] > first[:-1]] - 1
    kept = np.ones(len(out), bool)
    kept[ends[last] - 1] = False
    length = np.r_[0, ends][first] - np.r_[0, np.cumsum(first[1:] > first[:-1])]
    return pa.LargeStringArray.from_buffers(
        len(first) - 1, pa.py_buffer(length.astype(np.int64).tobytes()), pa.py_buffer(out[kept].tobytes())).cast(pa.string())


def _cut(window: int):
    """The texts of one part without their repeated windows."""
    def run(texts: pa.Table, packs: pa.Table) -> pa.Table:
        rows, low, more = _candidates(texts, packs)
        kept, sizes, removed, done = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for chunk in chunks(texts.select(["text"]).to_batches(), "text"):
            data, offsets = text_bytes(chunk["text"])
            start, end, text = words(data, offsets)
            first = np.searchsorted(text, np.arange(chunk.num_rows + 1))
            a, b = np.searchsorted(rows, (done, done + chunk.num_rows))
            begin = first[rows[a:b] - done] + low[a:b]
            change = np.zeros(len(start) + window + 1, np.int64)
            # Rows that share an id get the windows of all their texts; none may reach into the next text.
            stop = first[rows[a:b] - done + 1]
            np.add.at(change, np.minimum(begin, stop), 1)
            np.add.at(change, np.minimum(begin + more[a:b] + window, stop), -1)
            stays = np.cumsum(change)[:len(start)] == 0
            left = np.r_[0, np.cumsum(stays)][first]
            kept.append(_joined(data, start[stays], end[stays], left))
            sizes.append(np.diff(first))
            removed.append(np.diff(first) - np.diff(left))
            done += chunk.num_rows
        return pa.table({"rest": texts["rest"], "kept": pa.chunked_array(kept, pa.string()),
                         "n_words": np.concatenate(sizes), "n_removed": np.concatenate(removed)})
    return run


def remove_repeated_windows(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove all words under windows of ``window`` words that stand in several places.

    Returns the columns of ``docs``, with the words that are left of each text
    joined by single spaces, and ``n_words`` (before) and ``n_removed``; columns
    of these names are replaced. Words are separated by ASCII white space and
    compared as they are. Null and empty texts become empty. Each row is a text
    of its own, so repeated rows of ``window`` words and more lose all of them;
    rows that share an id but not the text lose the places found in either. A
    null id counts as the largest. ``window`` may be up to 65,000 words.
    """
    if not 1 <= window <= 65_000:
        raise ValueError("window must be between 1 and 65000 words")
    parts = 4 * docs.rdd.getNumPartitions()
    others = OtherColumns(docs, text_col, "n_words", "n_removed")
    ident, text = F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")
    texts = docs.select(F.pmod(F.coalesce(ident, F.lit(LAST_ID)), F.lit(parts)).alias("part"), ident, text,
                        others.value).groupBy("part")
    lengths = run_lengths(window)
    asked = docs.select(ident, text).mapInArrow(_first_level(window, lengths[0], parts), PACKS)
    found = asked.groupBy("part").applyInArrow(_compare(parts), PACKS).groupBy("part")
    for length in lengths[1:]:
        asked = texts.cogroup(found).applyInArrow(_next_level(window, length, parts), PACKS)
        found = asked.groupBy("part").applyInArrow(_compare(parts), PACKS).groupBy("part")
    result = T.StructType([others.field, T.StructField("kept", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    cut = texts.cogroup(found).applyInArrow(_cut(window), result)
    columns = [F.col("kept").alias(text_col) if c == text_col else others.column(c)
               for c in docs.columns if c not in ("n_words", "n_removed")]
    return cut.select(*columns, "n_words", "n_removed")
