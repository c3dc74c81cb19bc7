"""Operations on texts against brute-force versions, on small texts made up for the test."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from pyspark.sql import functions as F
from ledgerloom.llm.license_scan import NOTICES, PHRASES, scan_licenses
from ledgerloom.llm.mixing import mix_sources, source_targets, take_mix
from ledgerloom.llm.near_dups import drop_near_duplicates, near_duplicate_groups
from ledgerloom.llm.quality_model import score_quality
from ledgerloom.llm.quality_rules import judge_quality
from ledgerloom.llm.tokens import SPLIT_PATTERN, Vocabulary, decode_tokens, encode_texts, read_ranks

ODD_TEXTS = [None, "", " \t\n", "é", "x" * 5000, "a b", "A B", "\x00 \x01", "🎉 🎉 🎉", "MIT license", "word\n" * 40]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def documents(spark, rows):
    """Rows (id, text) with an extra column named like a column of the results."""
    return spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, n long")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    base = "".join(pick.choice("abcdé ") for _ in range(1500))
    rows = [(k, t) for k, t in enumerate(ODD_TEXTS)]
    for k in range(len(rows), 140):
        text = "".join(pick.choice("ab ") for _ in range(pick.randrange(80)))
        for _ in range(pick.randrange(4)):
            at = pick.randrange(1400)
            text += base[at:at + pick.choice([20, 49, 50, 51, 90])] + pick.choice(["", "x", "yz"])
        rows.append((k * 3, rows[-1][1] if k % 20 == 0 else text))
    return rows


def groups_by_brute_force(rows, size, percent):
    """Per id the number of shingles and the smallest id reached over links, from a comparison of all pairs."""
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        runs = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}
        sets[key] = runs or ({tuple(words)} if words else set())
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicate_groups(spark, size, percent):
    pick = random.Random(2)
    base = [[f"w{pick.randrange(50)}" for _ in range(n)] for n in (3, 12, 60, 200)]
    rows = list(enumerate(ODD_TEXTS))
    for k in range(len(rows), 160):
        words = list(pick.choice(base))
        for _ in range(pick.randrange(4)):
            words[pick.randrange(len(words))] = f"w{pick.randrange(50)}"
        rows.append((k, pick.choice([" ", "\n"]).join(words)))
    found = near_duplicate_groups(documents(spark, rows), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_brute_force(rows, size, percent)


def test_long_texts_that_share_passages(spark):
    pick = random.Random(4)
    passage = [f"p{k}" for k in range(300)]
    base = [[f"{name}{k}" for k in range(750)] for name in "abc"]
    rows = []
    for k in range(36):
        # Up to 1050 words, around a power of two.
        words = passage + base[k % 3]
        for _ in range(pick.randrange(60)):
            words[pick.randrange(len(words))] = f"x{pick.randrange(9)}"
        rows.append((k, " ".join(words[pick.randrange(60):])))
    found = near_duplicate_groups(documents(spark, rows)).collect()
    expected = groups_by_brute_force(rows, 5, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert len({group for _, group in expected.values()}) > 3


def test_first_document_of_a_group_stays(spark):
    text = " ".join(map(str, range(50)))
    kept = drop_near_duplicates(documents(spark, [(1, text), (2, text + " x"), (3, "other"), (4, None)]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_license_phrases(spark):
    pick = random.Random(3)
    words = "the gnu general public license cc by apache mit version é, -".split()
    rows = [*enumerate(ODD_TEXTS), *((k, " ".join(pick.choices(words, k=pick.randrange(50)))) for k in range(100, 250))]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, rows)).collect()}
    for key, text in rows:
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        hits = [(k, label) for phrase, label in PHRASES.items() for k in range(len(split))
                if split[k:k + len(phrase.split())] == phrase.split()]
        at = [k for k, _ in hits]
        r = found[key]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(split), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))


def test_license_notice_with_an_added_word(spark):
    text = "Permission is hereby granted free of any charge to any person obtaining a copy"
    assert scan_licenses(documents(spark, [(1, text)])).first().labels == "mit-text"


def test_mix_meets_targets(spark):
    pick = random.Random(1)
    rows = [(k, "w " * pick.randrange(1, 40), pick.choice(["a", "a", "a", "b", "c", None])) for k in range(900)] + [(k, None, s) for k in range(901, 930) for s in "cd"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, [3, 1, 2])
    totals = (mixed.groupBy("source").agg(F.sum(F.expr("mix.size * mix.copies")).alias("taken"), F.first("mix.target").alias("target"),
                                          F.first("mix.source_size").alias("size"), F.max("mix.copies").alias("copies")).collect())
    assert len(totals) == 5
    for r in totals:
        assert abs(r.taken - r.target) <= 20
        assert r.target <= 2 * r.size
        assert r.copies <= 2
    assert take_mix(mixed).count() == mixed.agg(F.sum("mix.copies")).first()[0]
    assert mix_sources(docs.limit(0), [3, 1, 2]).count() == 0


def test_excess_targets_are_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes, [3, 1, 2], 1.5, 2).collect()}
    # 3015 words in all: a stops at 20, b and c share the rest by weight.
    assert found == pytest.approx({"a": 20, "b": 2995 / 3, "c": 2995 * 2 / 3})


def test_token_ids_equal_those_of_a_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN.removeprefix("(?U)"), mergeable_ranks=dict(read_ranks(path)),
                                special_tokens={})
    rows = [*enumerate(ODD_TEXTS), (50, "don't 'S I'll  \n\n x"), (51, "ab" * 900 + " " * 300), (52, "　 日本語 naïve 123")]
    found = decode_tokens(encode_texts(documents(spark, rows), path), path).collect()
    texts = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        assert list(r.tokens) == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


@pytest.fixture(scope="module")
def labelled(spark):
    """Plain texts, and poor ones full of symbols or of repeated words."""
    pick = random.Random(4)
    rows, labels = [*enumerate(ODD_TEXTS)], []
    for k in range(100, 700):
        words = ["".join(pick.choices("abcdefgh", k=pick.randrange(2, 9))) for _ in range(pick.randrange(60, 120))]
        poor = k % 4 == 0
        if poor:
            words = [w + "###" for w in words] if k % 8 else words[:9] * 10
        rows.append((k, " ".join(words)))
        labels.append((k, int(not poor)))
    return rows, labels


def test_quality_rules(spark, labelled):
    rows, labels = labelled
    judged = judge_quality(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    for r in judged:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        inside = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = Counter(line for line in (r.text or "").split("\n") if line.strip(" \t\v\f\r"))
        assert (r.counts.n_words, r.counts.word_chars) == (len(words), sum(map(len, words)))
        assert r.counts.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert (r.counts.n_dup_lines, r.counts.n_repeat_words) == (sum(lines.values()) - len(lines), len(inside))
    verdict = {r.doc_id: r.kept for r in judged}
    assert sum(verdict[k] == bool(good) for k, good in labels) >= 0.97 * len(labels)


def test_quality_scores_on_held_out_texts(spark, labelled):
    rows, labels = labelled
    fold = F.col("doc_id") % 5
    scores = score_quality(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int"), fold < 3, fold == 3)
    found = {r.doc_id: r.score for r in scores.collect()}
    assert found.keys() == {k for k, _ in rows}
    assert all(0 <= s <= 1 for s in found.values())
    held_out = [(found[k] >= 0.5) == bool(good) for k, good in labels if k % 5 == 4]
    assert sum(held_out) >= 0.95 * len(held_out)


def test_license_notices_with_changed_words(spark):
    cases = [("licensed under apache license version 2.0", "apache-2.0"),
             ("Licensed under the GNU General Public License, either version 3", "gpl-3.0"),
             ("licensed under the terms of the GNU General Public License version 2", "gpl-2.0"),
             ("licensed under the GNU General Public License version 4", None),
             ("Reply to Ann and cc by 4 pm today", None), ("an apache license to fly", None)]
    for notice, label in NOTICES.items():
        fixed = re.sub(r"\[.*?\]", lambda m: m[0].replace(" ", "_"), notice).split()
        for k, word in enumerate(fixed):
            if "[" not in word:
                for other in ([], ["changed"], [word, "added"]):
                    text = " ".join(fixed[:k] + other + fixed[k + 1:])
                    cases.append((re.sub(r"[\[\]_]", " ", text), label))
    found = {r.doc_id: r for r in scan_licenses(documents(spark, [(k, text) for k, (text, _) in enumerate(cases)])).collect()}
    notices = set(NOTICES.values())
    wrong = [(text, label, found[k].labels) for k, (text, label) in enumerate(cases)
             if set(found[k].labels.split(",")) & notices != ({label} if label else set())]
    assert not wrong


def test_a_process_keeps_one_codec(spark, tmp_path):
    lines = [f"{base64.b64encode(bytes([b])).decode()} {b}" for b in range(256)]
    files = [tmp_path / "a", tmp_path / "b"]
    files[0].write_text("\n".join(lines))
    files[1].write_text("\n".join([*lines, f"{base64.b64encode(b'ab').decode()} 256"]))
    first, again, other = (Vocabulary(spark, str(f)) for f in (files[0], files[0], files[1]))
    assert first.codec() is again.codec()
    assert other.codec().encode(pa.array(["ab"])).to_pylist() == [[256]]
    assert len(Vocabulary._kept) == 1
    assert first.codec().encode(pa.array(["ab"])).to_pylist() == [[97, 98]]
