"""Scan of texts for licence notices by voting on diagonals.

Each pair of neighbouring words of a text is joined with the places of the same
pair in short licence templates. A pair at word ``i`` of the text and word
``j`` of a template votes for the diagonal ``i - j``, the place where the
template would begin. Votes are added up by diagonal; diagonals next to each
other are merged, since a dropped or added word moves the rest of a notice by
one. The share of a template's pairs that voted tells how well it is matched.
A changed word takes two pairs away, of a short notice as of a long one, so a
few may be missing, but none of those that name the licence and its version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence: all their words stand one after the other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices that may be worded slightly differently, except for words in the same brackets.
NOTICES = {
    "licensed under the [gnu general public] license [version 3]": "gpl-3.0",
    "licensed under the [gnu general public] license [version 2]": "gpl-2.0",
    "licensed under the [apache license] version [2 0]": "apache-2.0",
    "licensed under [cc by nc 4 0]": "cc-by-nc-4.0",
    "licensed under [cc by sa 4 0]": "cc-by-sa-4.0",
    "licensed under [cc by 4 0]": "cc-by-4.0",
    "licensed under a [creative commons] attribution": "creative-commons",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-text",
    "redistribution and use in source and binary forms with or without modification": "bsd-text",
    "this source code form is subject to the terms of the [mozilla public] license": "mpl",
}

# A pair of only such words stands in too many texts to say anything.
FUNCTION_WORDS = {"a", "and", "any", "in", "is", "of", "or", "the", "this", "to", "with", "without"}

MAX_PAIRS = 62


def _table(spark: SparkSession, rows: list[tuple], *names: str) -> DataFrame:
    structs = [F.struct(*(F.lit(v).alias(n) for v, n in zip(row, names, strict=True))) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _template_pairs(phrases: dict[str, str], notices: dict[str, str]) -> tuple[list[tuple], list[tuple]]:
    pairs, templates = [], []
    for number, (words, label) in enumerate([*phrases.items(), *notices.items()]):
        split = re.sub(r"[\[\]]", "", words).split()
        # A word in brackets that does not end them is fixed to the next one.
        fixed, inside = set(), False
        for k, word in enumerate(words.split()):
            inside = (inside or word.startswith("[")) and not word.endswith("]")
            if inside:
                fixed.add(k)
        places = [(k, f"{a} {b}") for k, (a, b) in enumerate(zip(split, split[1:]))
                  if number < len(phrases) or not {a, b} <= FUNCTION_WORDS]
        if not places or len(split) > MAX_PAIRS:
            raise ValueError(f"a template needs between 2 and {MAX_PAIRS} words, not all of them function words: {words}")
        templates.append((number, label, number < len(phrases), sum(1 << k for k, _ in places),
                          sum(1 << k for k, _ in places if k in fixed)))
        pairs += [(pair, number, k, 1 << k) for k, pair in places]
    return pairs, templates


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  min_score: float = 0.9, max_lost: int = 2, max_shift: int = 5,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence labels of each document, and where its licence phrases stand.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (smallest and largest of them, words from
    0, else null), ``base_labels`` (of phrases), ``labels`` (also of notices of
    which at least ``min_score`` was found, or half and all but ``max_lost``
    pairs of words, in pieces shifted by at most ``max_shift`` words), both
    sorted and comma-joined, and ``score``: the best share of a template that
    was found. Pairs of words that a notice has in the same brackets must be found. Null and empty texts have no words and
    no labels. Letters count without case. Rows that repeat an id count as one
    document, as do rows without an id.
    """
    pairs, templates = _template_pairs(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    spark = docs.sparkSession
    # Both tables hold a few rows per template.
    known = (_table(spark, pairs, "known_pair", "template", "place", "vote").withColumn("vote", F.col("vote").cast("long"))
             .withColumn("known_hash", F.xxhash64("known_pair")))
    names = (_table(spark, templates, "template", "label", "phrase", "all_pairs", "fixed_pairs")
             .withColumns({c: F.col(c).cast("long") for c in ("all_pairs", "fixed_pairs")}))

    words = F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))
    # The last entry has no second word; its place tells how long the text is.
    rolling = (docs.select(F.col(doc_id).alias("doc"), words.alias("words"))
               .select("doc", F.posexplode(F.concat(
                   F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
                              lambda a, b: F.concat(a, F.lit(" "), b)),
                   F.array(F.lit("")))).alias("at", "pair")))
    # The hash finds the template's places, the words confirm them.
    votes = (rolling.join(F.broadcast(known), (F.xxhash64("pair") == F.col("known_hash"))
                          & (F.col("pair") == F.col("known_pair")), "left")
             .filter("template IS NOT NULL OR pair = ''")
             .select("doc", "at", "template", "place", "vote")
             .repartition("doc"))
    diagonals = (votes.groupBy("doc", "template", (F.col("at") - F.coalesce("place", F.lit(0))).alias("diagonal"))
                 .agg(F.bit_or("vote").alias("found"))
                 .join(F.broadcast(names), "template", "left"))

    in_order = Window.partitionBy("doc", "template").orderBy("diagonal")
    notice = (diagonals.withColumn("apart", F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(in_order) > max_shift, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(in_order))
        .groupBy("doc", "template", "span")
        .agg(F.bit_or("found").alias("found"), F.first("all_pairs").alias("all_pairs"),
             F.first("fixed_pairs").alias("fixed_pairs"),
             F.first("phrase").alias("phrase"), F.first("label").alias("label"),
             F.collect_list(F.when(F.col("phrase") & (F.col("found") == F.col("all_pairs")), F.col("diagonal")))
             .alias("places"),
             F.max(F.when(F.col("template").isNull(), F.col("diagonal"))).alias("n_words"))
        .withColumn("score", F.bit_count("found") / F.bit_count("all_pairs")))
    base = F.when(F.size("places") > 0, F.col("label"))
    few_lost = (F.bit_count("all_pairs") - F.bit_count("found") <= max_lost) & (F.col("score") >= 0.5)
    named = F.col("found").bitwiseAND(F.col("fixed_pairs")) == F.col("fixed_pairs")
    other = F.when(~F.col("phrase") & named & ((F.col("score") >= min_score) | few_lost), F.col("label"))

    def joined(*labels):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*map(F.collect_set, labels)))), ",")

    return (notice.groupBy("doc").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sum(F.size("places")).cast("long").alias("n_base"),
        F.min(F.array_min("places")).cast("long").alias("first_word"),
        F.max(F.array_max("places")).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(base, other).alias("labels"),
        F.coalesce(F.max("score"), F.lit(0.0)).alias("score"))
        .withColumnRenamed("doc", doc_id))
