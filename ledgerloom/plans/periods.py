"""Distinct cards of any period of days, from one small stored summary per day.

A summary is a HyperLogLog sketch of the day's card numbers, 16 KB at most.
Sketches of several days combine into that of the whole period, in which a card
used on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans.store import partition_versions, path_exists

SUMMARY_SCHEMA = "version string, cards binary, txn_date date"
# 2**14 registers: a standard error of 0.8 %. Small sets are kept as lists, so their counts are exact.
REGISTERS_LOG2 = 14


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def refresh_summaries(spark: SparkSession, fact: DataFrame, fact_path: str, path: str) -> list[str]:
    """Summarize the days of the stored fact that are new or have changed; returns these days.

    A day has changed if its files are not those that its summary was made from.
    Other days are neither read nor written. A day that has lost all its
    transactions keeps a row without sketch.
    """
    now = {name.removeprefix("txn_date="): version for name, version in partition_versions(spark, fact_path).items()
           if name.startswith("txn_date=") and name != "txn_date=__HIVE_DEFAULT_PARTITION__"}
    known = {}
    if path_exists(spark, path):
        known = {str(r.txn_date): r.version for r in read_summaries(spark, path).select("txn_date", "version").collect()}
    changed = sorted(day for day in now.keys() | known.keys() if now.get(day, "") != known.get(day))
    if changed:
        days = spark.createDataFrame([(day, now.get(day, "")) for day in changed], "day string, version string")
        cards = (fact.filter(F.col("txn_date").isin([F.lit(day).cast("date") for day in changed]))
                 .groupBy("txn_date").agg(F.hll_sketch_agg("card_no", REGISTERS_LOG2).alias("cards")))
        (days.select("version", F.col("day").cast("date").alias("txn_date")).join(cards, "txn_date", "left")
         .select("version", "cards", "txn_date").coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("txn_date").parquet(path))
    return changed


def cards_in_periods(summaries: DataFrame) -> DataFrame:
    """Estimated distinct cards from each day with transactions to each later one, both included.

    The periods that start on the same day are one running union of sketches.
    """
    days = summaries.filter("cards IS NOT NULL")
    earliest = days.agg(F.min("txn_date")).first()[0]
    starts = days.select(F.col("txn_date").alias("first_day"))
    periods = (days.select(F.explode(F.sequence(F.lit(earliest).cast("date"), F.col("txn_date"))).alias("first_day"),
                           F.col("txn_date").alias("last_day"), "cards")
               .join(starts, "first_day", "left_semi"))
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select("first_day", "last_day",
                          F.hll_sketch_estimate(F.hll_union_agg("cards").over(so_far)).cast("double").alias("n_cards_est"))
