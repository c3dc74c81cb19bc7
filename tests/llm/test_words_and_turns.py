"""Repeated windows, spelling variants and conversation prefixes against brute-force versions.

All texts and chat turns are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm import conversation_trie, spelling
from ledgerloom.llm.conversation_trie import list_sums, prefix_trie
from ledgerloom.llm.repeated_windows import remove_repeated_windows, run_lengths
from ledgerloom.llm.spelling import WordIndex, one_error_matches, spelling_variants

ODD_TEXTS = [None, "", " \t\n", "é", "a b", "A B", "\x00 \x01", "word\n" * 60, "🎉 " * 50]


def test_run_lengths_double():
    assert run_lengths(35) == [9, 18, 35]
    assert run_lengths(5) == [5]


@pytest.mark.parametrize("window", [1, 5, 35])
def test_removes_windows_that_stand_elsewhere(spark, window):
    pick = random.Random(window)
    base = [f"w{pick.randrange(400)}" for _ in range(900)]
    rows = list(enumerate(ODD_TEXTS))
    for k in range(len(rows), 120):
        words = [f"x{pick.randrange(10 ** 6)}" for _ in range(pick.randrange(50))]
        for _ in range(pick.randrange(3)):
            at = pick.randrange(800)
            words += base[at:at + pick.choice([3, 34, 35, 36, 80])] + ["é"] * pick.randrange(2)
        rows.append((k, rows[-1][1] if k % 15 == 0 else pick.choice([" ", "\n", " \t "]).join(words)))
    rows += [(None, rows[50][1]), (7, "word " * 40)]
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    often = Counter(tuple(w[k:k + window]) for w in split for k in range(len(w) - window + 1))
    expected = Counter()
    for (key, _), words in zip(rows, split, strict=True):
        gone = {k + d for k in range(len(words) - window + 1) if often[tuple(words[k:k + window])] > 1 for d in range(window)}
        if key != 7:
            expected[key, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)] += 1
    docs = spark.createDataFrame([(k, t, 1, "s") for k, t in rows], "doc_id long, text string, n_words long, `rest` string")
    found = remove_repeated_windows(docs, window).filter("doc_id IS NULL OR doc_id <> 7").collect()
    assert found[0].rest == "s"
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in found) == expected


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_windows(none).count() == spelling_variants(none).count() == 0
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_search_finds_all_words_with_one_error():
    pick = random.Random(3)
    words = sorted({"".join(pick.choices("abc", k=pick.randrange(3, 7))) for _ in range(300)} | {"a" * 40, "a" * 41})
    searched = words[::3] + ["abcx"]
    found = set(zip(*(x.tolist() for x in one_error_matches(WordIndex(words), searched, [0] * len(searched))), strict=True))
    assert found == {(i, j) for i, a in enumerate(searched) for j, b in enumerate(words) if len(a) <= len(b) and one_edit(a, b)}


@pytest.mark.parametrize("index_words", [20_000, 40])
def test_spelling_variants(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    pick = random.Random(1)
    stems = ["".join(pick.choices("abÀé", k=pick.randrange(7, 10))) for _ in range(40)] + ["Aaaaaaa", "x" * 300]
    tokens = []
    for stem in stems:
        tokens += [stem] * pick.choice([2, 3, 40, 500])
        for _ in range(6):
            k = pick.randrange(len(stem))
            tokens += [stem[:k] + pick.choice(["", "a", "é", stem[k] + "b"]) + stem[k + 1:]] * pick.choice([1, 2, 5, 30])
    pick.shuffle(tokens)
    texts = [pick.choice([" ", "1", ", "]).join(tokens[k:k + 97]) for k in range(0, len(tokens), 97)] + [None, "", "short"]
    low = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in Counter(low).items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == {
        w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}
    assert len(found) == len(counts)
    assert len(form) > 20


def trie_by_brute_force(turns, ids):
    """Rows of the prefix tree, from the turns of each conversation in order."""
    whole = {c: tuple(turns.get(c, ())) for c in ids}
    members = defaultdict(list)
    for c, sequence in whole.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(c)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in sorted(convs) if whole[c] == node)
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                  sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize(("short_list", "stretch"), [(20_000, 1024), (10, 2)])
def test_prefix_trie(spark, monkeypatch, short_list, stretch):
    monkeypatch.setattr(conversation_trie, "SHORT_LIST", short_list)
    monkeypatch.setattr(conversation_trie, "STRETCH", stretch)
    pick = random.Random(8)
    rows, turns = [], {}
    for c in range(1, 60):
        said = [(pick.choice(["user", None]), pick.choice(["hi", "é", None])) for _ in range(pick.randrange(6))]
        numbers = sorted(pick.sample(range(9), len(said)))
        if said and pick.random() < 0.3:
            numbers[0] = None
        rows += [(c, n, role, text) for n, (role, text) in zip(numbers, said, strict=True)]
        turns[c] = [(role or "", text or "") for role, text in said]
    # Equal turn numbers: ordered by role and text. A row without a conversation takes no part.
    rows += [(60, 1, "b", "x"), (60, 1, "a", "y"), (60, 1, "a", "y"), (None, 1, "a", "y")]
    turns[60] = [("a", "y"), ("a", "y"), ("b", "x")]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in [*turns, 61, 1]], "conv_id long")
    found = [tuple(r) for r in prefix_trie(table, ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == trie_by_brute_force(turns, [*turns, 61])


def test_sums_along_a_list(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHORT_LIST", 20)
    order = random.Random(5).sample(range(1000), 500)
    links = spark.createDataFrame([(a, b, 1) for a, b in zip(order, [*order[1:], None], strict=True)], "item long, following long, n long")
    assert {r.item: r.n for r in list_sums(links, ("n",)).collect()} == {item: 500 - k for k, item in enumerate(order)}


def test_long_lists_do_not_swell_the_estimated_size(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHORT_LIST", 10)
    links = spark.range(80).selectExpr("id AS item", "nullif(id + 1, 80) AS following", "1L AS n")
    sums = list_sums(links, ("n",))
    # The driver keeps this number and multiplies it in every join.
    assert int(sums._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 2 ** 64
    assert {r.item: r.n for r in sums.collect()} == {k: 80 - k for k in range(80)}
