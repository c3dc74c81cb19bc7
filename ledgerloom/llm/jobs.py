"""The operations of this package over a folder of Parquet tables.

Each job takes ``(spark, source_dir)`` and returns one row per row of its table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.html_text import extract_text
from ledgerloom.llm.license_scan import scan_licenses
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.near_dups import near_duplicate_groups
from ledgerloom.llm.quality_model import score_quality
from ledgerloom.llm.quality_rules import judge_quality
from ledgerloom.llm.repeated_windows import remove_repeated_windows
from ledgerloom.llm.repeats import remove_repeats
from ledgerloom.llm.tokens import encode_texts
from ledgerloom.llm.vector_dups import near_duplicate_vectors
from ledgerloom.llm.warc import read_records, write_archives
from ledgerloom.session import checkpoint_dir

SOURCE_WEIGHTS = [3, 1, 2]
MIN_SCORE = 0.7


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def ranks_path() -> str:
    """Rank file of the multilingual tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document and where its licence phrases stand."""
    return scan_licenses(_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing passages of 50 bytes that earlier documents hold leaves of each document."""
    cut = remove_repeats(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages written to web archives and read back through their index."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    index = write_archives(_table(spark, source_dir, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of good quality for every document, learned on three of four labelled ones."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    scores = score_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"),
                           learn_from=fold < 2, calibrate_on=fold == 3)
    return scores.select("doc_id", (fold == 2).alias("held_out"), "score",
                         (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))


def duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.98 and more within each label."""
    return near_duplicate_vectors(_table(spark, source_dir, "embeddings"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(_table(spark, source_dir, "pages"))


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the bytes they decode to."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, ranks_path(), decoded="decoded").select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of every document and whether the base and learned quality rules keep it."""
    judged = judge_quality(_table(spark, source_dir, "documents").select("doc_id", "text"),
                           _table(spark, source_dir, "labels"))
    return judged.select("doc_id", *(f"counts.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    mixed = mix_sources(_table(spark, source_dir, "documents").select("doc_id", "text", "source"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicate_groups(_table(spark, source_dir, "documents"), size=4, percent=85)


def texts_without_repeated_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing all passages of 35 words that stand in several places leaves of each document."""
    left = remove_repeated_windows(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
