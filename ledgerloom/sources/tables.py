"""Readers for the Parquet feeds of a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.schemas import DECLARED

FEED_PARTITIONS = "spark.ledgerloom.feedPartitions"


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a source folder (``<dir>/<name>.parquet``)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str,
               declared: bool = True) -> DataFrame:
    """Read one feed; with ``declared`` the declared schema is enforced.

    Reading with a declared schema keeps Parquet column pruning and filter
    pushdown and makes a file that lacks a column read as nulls there, while the
    schema check (`ledgerloom.plans.quality.raw_schema_check`) reports it.
    """
    reader = spark.read
    if declared and name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(source_dir, name))


def read_file_schema(spark: SparkSession, source_dir: str, name: str):
    """The schema stored in the file itself, without reading any rows."""
    return spark.read.parquet(table_path(source_dir, name)).schema


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a feed out over ``spark.ledgerloom.feedPartitions`` partitions, if that is set.

    Of use for feeds that arrive as files of one row group each, which Spark
    cannot split. Unset, the scan's own partitions are kept and nothing is shuffled.
    """
    partitions = df.sparkSession.conf.get(FEED_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
