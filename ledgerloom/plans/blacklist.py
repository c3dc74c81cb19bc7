"""The passport blacklist merged across listings written in different formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import clean as C


def normalized_blacklist(blacklist: DataFrame) -> DataFrame:
    """One row per 10-digit passport: first and last listing, listing count and first reason."""
    rows = (blacklist.select(C.passport_number("passport_no").alias("passport_no"), "entry_date", "reason")
            .filter(F.length("passport_no") == 10))
    agg = rows.groupBy("passport_no").agg(
        F.min("entry_date").alias("first_entry"), F.max("entry_date").alias("last_entry"),
        F.count(F.lit(1)).alias("n_listings"),
        # Smallest non-null reason among the rows of the first date: order by (date, reason).
        F.min(F.struct("entry_date", F.col("reason").isNull().alias("no_reason"), "reason"))
        .alias("first"))
    return agg.select("passport_no", "first_entry", "last_entry", "n_listings",
                      F.when(F.col("first.entry_date") == F.col("first_entry"),
                             F.col("first.reason")).alias("reason"))
