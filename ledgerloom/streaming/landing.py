"""The raw landing zone: transaction files kept exactly as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans.store import path_exists
from ledgerloom.session import checkpoint_dir
from ledgerloom.sources.schemas import CARD_TXN

LANDING_SCHEMA = T.StructType([*[f for f in CARD_TXN.fields if f.name != "source_file"],
                               T.StructField("load_date", T.DateType()),
                               T.StructField("source_file", T.StringType())])

LANDING_COLUMNS = [*CARD_TXN.fieldNames(), "load_date"]


def _replaced(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Files landed before under load dates that they no longer have: one placeholder row each.

    A partition is overwritten, not deleted, so it keeps a row without values,
    which readers skip.
    """
    parts = raw.select(F.to_date("ingest_ts").alias("load_date"), "source_file").distinct()
    landed = spark.read.schema(LANDING_SCHEMA).parquet(path).select("load_date", "source_file").distinct()
    old = (landed.join(parts.select("source_file").distinct(), "source_file", "left_semi")
           .join(parts, ["load_date", "source_file"], "left_anti"))
    return old.select(*(F.col(f.name) if f.name in old.columns else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in LANDING_SCHEMA))


def land_lines(raw: DataFrame, path: str) -> None:
    """Write raw lines partitioned by load date and file; landing a file again replaces it, also on a later day."""
    spark = raw.sparkSession
    lines = raw.withColumn("load_date", F.to_date("ingest_ts"))
    if path_exists(spark, path):
        checkpoint_dir(spark)
        lines = lines.unionByName(_replaced(spark, raw, path).checkpoint())
    (lines.hint("rebalance", "load_date", "source_file")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date", "source_file").parquet(path))


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).parquet(path).filter("txn_id IS NOT NULL").select(*LANDING_COLUMNS)
