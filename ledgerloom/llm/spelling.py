"""Groups of words that are likely spellings of one another.

Two words are *near* if inserting, deleting or replacing one letter turns one
into the other. A rare word whose commonest near word is much more frequent is a
variant of it.

One error lies in one half of a word, so the other half is intact. Each word is
searched twice: one half is matched exactly, then the match is extended across
the other half, allowing one error. The searches run in an FM-index over words
with delimiters between them: the words that begin (or end) as searched so far
are an interval of suffix ranks, and each further letter narrows the interval.
For the first half of a word the index holds the words backwards, so that a
search can go either way. As each half touches a delimiter, no search has to
turn round, and the two directions need no common intervals.

Words that agree in a half meet in one task, with an index of their own.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import bounded_broadcast, saved
from ledgerloom.operators.graph import chase_pointers

LETTERS = "[A-Za-zÀ-ÿ]"
# Words to an index, roughly.
INDEX_WORDS = 20_000
_DELIMITER = "\0"


def count_words(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and its number of occurrences ``n``: runs of Latin letters, with A-Z as a-z."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word"))
            .groupBy(F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word"))
            .agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))


def rotation_order(text: np.ndarray) -> np.ndarray:
    """Starts of all rotations of a text in their sorted order, from prefixes that double in length."""
    rank, step = text.astype(np.int64), 1
    while True:
        values, rank = np.unique(rank * len(text) + np.roll(rank, -step), return_inverse=True)
        if len(values) == len(text):
            return np.argsort(rank)
        step *= 2


class WordIndex:
    """An FM-index over distinct words in sorted order. It reads words from their ends."""

    def __init__(self, words: list[str]):
        text = np.frombuffer((_DELIMITER.join(words) + _DELIMITER).encode("utf-32-le"), np.uint32)
        self.symbols, text = np.unique(text, return_inverse=True)
        self.size, self.words = len(text), len(words)
        self.before = text[rotation_order(text) - 1]
        # Sorted by symbol, then rank: the place of a pair is the rank of the suffix with the symbol put before it.
        self.pairs = np.sort(self.before * self.size + np.arange(self.size))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank intervals of the suffixes that have ``symbol`` before those in the given intervals."""
        return tuple(np.searchsorted(self.pairs, symbol * self.size + rank) for rank in (low, high))

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (interval, symbol) of the letters that may stand before each interval."""
        # A wide interval may have any letter; a narrow one has few.
        count = np.minimum(high - low, len(self.symbols))
        owner = np.repeat(np.arange(len(low)), count)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        wide = (high - low > len(self.symbols))[owner]
        symbol = np.where(wide, nth, self.before[np.where(wide, 0, low[owner] + nth)])
        return np.divmod(np.unique(owner * len(self.symbols) + symbol), len(self.symbols))


def one_error_matches(index: WordIndex, searched: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (searched word, word of the index) that differ by one error before the last ``exact`` letters.

    The index's word has another letter, or one more. Pairs may come twice.
    """
    exact = np.asarray(exact)
    length = np.array([len(w) for w in searched], np.int64)
    ends = np.cumsum(length)
    letters = np.frombuffer("".join(searched).encode("utf-32-le"), np.uint32)
    symbol = np.searchsorted(index.symbols, letters)
    # A letter that the index lacks matches nothing.
    symbol[index.symbols[np.minimum(symbol, len(index.symbols) - 1)] != letters] = len(index.symbols)

    def go_on(word, done, low, high):
        """Match one more letter of each word and leave out those that end there."""
        low, high = index.extend(symbol[ends[word] - 1 - done], low, high)
        found = low < high
        return word[found], done[found] + 1, low[found], high[found]

    def start():
        n = len(searched)
        return np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, index.words)

    def joined(*states):
        return tuple(map(np.concatenate, zip(*states, strict=True)))

    state, whole = start(), []
    while len(state[0]):
        word, done, low, high = state
        ready = done >= exact[word]
        whole.append(tuple(x[ready] for x in state))
        state = go_on(*(x[~ready] for x in state))
    intact, wrong, hits = joined(*whole) if whole else start(), None, [(np.zeros(0, np.int64),) * 2]
    while len(intact[0]) or (wrong is not None and len(wrong[0])):
        word, done, low, high = intact
        owner, letter = index.branches(low, high)
        owner, letter = owner[letter > 0], letter[letter > 0]
        new_low, new_high = index.extend(letter, low[owner], high[owner])
        left = done[owner] < length[word[owner]]
        other = left.copy()
        other[left] = symbol[ends[word[owner[left]]] - 1 - done[owner[left]]] != letter[left]
        added = word[owner], done[owner], new_low, new_high
        replaced = word[owner[other]], done[owner[other]] + 1, new_low[other], new_high[other]
        wrong = joined(*([wrong] if wrong else []), added, replaced)
        ended = wrong[1] == length[wrong[0]]
        low, high = index.extend(np.zeros(ended.sum(), np.int64), wrong[2][ended], wrong[3][ended])
        # Ranks of delimiters are those of the words after them.
        hits.append((wrong[0][ended][low < high], low[low < high]))
        wrong = go_on(*(x[~ended] for x in wrong))
        intact = go_on(*(x[intact[1] < length[intact[0]]] for x in intact))
    return joined(*hits)


def _near_words(table: pa.Table) -> pa.Table:
    """Near words among those of one task, in both directions."""
    found = []
    for front in (True, False):
        rows = table.filter(pa.array(table["front"].to_numpy() == front)).combine_chunks()
        counts = dict(zip(rows["word"].to_pylist(), rows["n"].to_pylist(), strict=True))
        if not counts:
            continue
        turn = slice(None, None, -1 if front else 1)
        words = sorted(w[turn] for w in counts)
        searched = sorted({w[turn] for w in rows.filter(rows["searched"])["word"].to_pylist()})
        half = np.array([len(w) // 2 if front else len(w) - len(w) // 2 for w in searched], np.int64)
        for a, b in set(zip(*(x.tolist() for x in one_error_matches(WordIndex(words), searched, half)), strict=True)):
            one, other = searched[a][turn], words[b][turn]
            found += [(one, other, counts[other]), (other, one, counts[one])]
    word, near, n = zip(*found, strict=True) if found else ((), (), ())
    return pa.table({"word": pa.array(word, pa.string()), "near": pa.array(near, pa.string()), "n": pa.array(n, pa.int64())})


def _dealt_out(words: DataFrame, min_length: int) -> DataFrame:
    """Each word for the tasks of its halves, both as a word of its length and as one with a letter too many.

    Where more words share a half than an index should hold, they are dealt out
    by half of the rest as well: the error can only be in one part of it.
    """
    sized = words.withColumn("size", F.length("word")).withColumn("as_size", F.explode(F.array("size", F.col("size") - 1)))
    cut = sized.filter(F.col("as_size") >= min_length).withColumns({
        "head": F.expr("as_size div 2"), "tail": F.expr("as_size - as_size div 2")})
    halves = cut.withColumn("half", F.explode(F.expr("""array(
        named_struct('front', true, 'exact', left(word, head),
                     'parts', array(substr(word, head + 1, tail div 2), right(word, tail - tail div 2))),
        named_struct('front', false, 'exact', right(word, tail),
                     'parts', array(left(word, head div 2), right(left(word, size - tail), head - head div 2))))""")))
    rows = saved(halves.select("word", "n", "as_size", (F.col("size") == F.col("as_size")).alias("searched"), "half.*"))
    shared = ["front", "as_size", "exact"]
    large = saved(rows.groupBy(*shared).agg(F.count("*").alias("words")).filter(F.col("words") > INDEX_WORDS))
    part = F.when(F.col("words").isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.col("parts"))
    tasks = -(-rows.count() // INDEX_WORDS)
    return (rows.join(bounded_broadcast(large), shared, "left")
            .select("word", "n", "searched", *shared, F.posexplode(part).alias("place", "part"))
            .select("word", "n", "searched", "front",
                    F.pmod(F.xxhash64(*shared, "place", "part"), F.lit(max(1, tasks))).alias("task")))


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """One row for each word of ``min_length`` letters and more that occurs ``min_count`` times or more.

    Returns ``word``, ``form`` (its most frequent near word, the first in
    code-point order among equals, if that is at least ``ratio`` times as
    frequent; else null), ``root`` (the last form of the form, and so on), ``n``,
    ``n_near`` (number of near words) and ``form_n``. Null and empty texts have no
    words; repeated rows count each time.
    """
    words = saved(count_words(docs, text, min_length, min_count))
    near = (_dealt_out(words, min_length).groupBy("task")
            .applyInArrow(_near_words, "word string, near string, n long")
            .groupBy("word", "near").agg(F.max("n").alias("n"))
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n"), "near")).alias("best")))
    form_n = -F.col("best.col1")
    has_form = form_n >= F.col("n") * ratio
    found = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, form_n).alias("form_n")))
    roots = chase_pointers(found, "word", "form").select(F.col("node").alias("word"), F.col("last").alias("root"))
    return found.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
