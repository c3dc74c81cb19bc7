"""Skew-safe neighbour operations over each key's time-ordered events.

Rules such as "the previous use of the card within an hour" are usually
written as a window partitioned by the key. A single hot key (an online
gateway, a test card) then lands in one task. Here the window partition is
``(key, time bucket)`` instead, and every row is also copied into the next
bucket as *context*. A row in bucket ``[b, b + width)`` thus sees every row of
its key in ``[b - width, b + width)``, which is exact for any look-back up to
``width``; each rule picks its look-back as the width. A hot key is spread
over as many tasks as it has busy buckets, and the data grows only by the one
context copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (no session time zone involved)."""
    c = F.col(col) if isinstance(col, str) else col
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), c)  # decimal seconds with microseconds
    return (days * _US_PER_DAY + F.hour(c).cast("long") * 3_600_000_000
            + F.minute(c).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def with_context(df: DataFrame, ts: str, width_seconds: int = 3600) -> DataFrame:
    """Each row twice: in its own time bucket (``_own`` true) and in the next one as context.

    Buckets are ``width_seconds`` wide and numbered from the epoch (``_bucket``,
    a long); ``_us`` holds the row's epoch microseconds. A rule that looks back
    at most ``width_seconds`` sees every row it needs inside the bucket, so
    the width should be the rule's look-back: narrower buckets spread a hot
    key over more tasks. Rows with a null ``ts`` are dropped.
    """
    width_us = width_seconds * 1_000_000
    base = (df.filter(F.col(ts).isNotNull())
            .withColumn("_us", epoch_micros(ts))
            .withColumn("_b0", F.floor(F.col("_us") / F.lit(width_us)).cast("long")))
    return base.select(
        *df.columns, "_us",
        F.explode(F.array(
            F.struct(F.col("_b0").alias("_bucket"), F.lit(True).alias("_own")),
            F.struct((F.col("_b0") + 1).alias("_bucket"), F.lit(False).alias("_own")),
        )).alias("_ctx")).select(
        *df.columns, "_us", F.col("_ctx._bucket").alias("_bucket"), F.col("_ctx._own").alias("_own"))
