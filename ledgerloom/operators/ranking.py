"""Ranking inside large groups without sending a group to one task.

``rank()`` over ``Window.partitionBy(group)`` sorts a whole group in one
task, which does not scale when a group (a month) holds every card. Here the
rank of a value is computed as ``1 + (number of rows with a larger value)``
in three small steps:

1. rows are collapsed to distinct ``(group, value)`` with their multiplicity,
   so ties, however many, become one row;
2. distinct values are cut into ``buckets`` value ranges per group (cut points
   from ``percentile_approx``); a window inside each ``(group, bucket)`` gives
   the count of larger values within the bucket;
3. a window over the per-bucket totals (at most ``buckets`` rows per group)
   adds the count of all higher buckets.

Bucket boundaries only need to be monotone, not exact, so the approximate
percentiles never affect correctness, only balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, group: str, value: str, out: str, buckets: int = 256) -> DataFrame:
    """Adds column ``out``: 1 + the number of rows of the same ``group`` with a larger ``value``."""
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy(group).agg(
        F.percentile_approx(F.col(value).cast("double"), probs, 10_000).alias("_cuts"))
    v = F.col(value).cast("double")
    bucketed = (counts.join(cuts, group)
                .withColumn("_b", F.size(F.filter("_cuts", lambda x: x < v)))
                .drop("_cuts"))
    inside = Window.partitionBy(group, "_b").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked_in = bucketed.withColumn("_above_in", F.coalesce(F.sum("_c").over(inside), F.lit(0)))
    totals = bucketed.groupBy(group, "_b").agg(F.sum("_c").alias("_bt"))
    higher = Window.partitionBy(group).orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_above_b", F.coalesce(F.sum("_bt").over(higher), F.lit(0)))
    ranks = (ranked_in.join(offsets.select(group, "_b", "_above_b"), [group, "_b"])
             .select(group, value, (F.col("_above_in") + F.col("_above_b") + 1).alias(out)))
    return df.join(ranks, [group, value])
