"""From raw documents to token ids: filter, deduplicate, mix and tokenize a corpus.

``run(spark, source_dir)`` applies ``STAGES`` to the ``documents`` table. The
result of each stage is written as Parquet below the session's checkpoint folder
and read again as the input of the next one, so that a later stage never repeats
an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.jobs import SOURCE_WEIGHTS, ranks_path
from ledgerloom.llm.mixing import mix_sources, take_mix
from ledgerloom.llm.near_dups import drop_near_duplicates
from ledgerloom.llm.quality_rules import judge_quality
from ledgerloom.llm.repeats import remove_repeats
from ledgerloom.llm.tokens import encode_texts
from ledgerloom.plans.store import remove_own_folder
from ledgerloom.session import checkpoint_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the base rules or the rules learned from ``labels`` reject."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return judge_quality(docs, labels).filter("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds out of the texts."""
    text = F.col("kept").cast("string")
    return (remove_repeats(docs, whole_characters=True).withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents of each source until it meets its share; some are taken twice."""
    return take_mix(mix_sources(docs, SOURCE_WEIGHTS)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document."""
    tokens = encode_texts(docs.select("doc_id", "source", "text"), ranks_path())
    return tokens.withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The result of the last stage. Those of the others are deleted once the next one is written."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_own_folder(spark, f"{folder}/{number - 1}")
    return docs
