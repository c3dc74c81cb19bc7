"""Merchant categories that cards buy from within the same month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_dir


def frequent_category_sets(enriched: DataFrame, min_percent: int = 1) -> DataFrame:
    """Sets of two and more categories that at least ``min_percent`` of a month's baskets contain.

    Sets grow level by level: only those that are frequent get one more category.
    Equal baskets are counted once, so the work grows with the kinds of baskets.
    """
    checkpoint_dir(enriched.sparkSession)
    paid = enriched.filter("oper_type = 'PAYMENT' AND oper_result = 'SUCCESS' AND category IS NOT NULL")
    baskets = (paid.select(F.trunc("txn_date", "month").alias("month"), "card_no", "category")
               .groupBy("month", "card_no").agg(F.array_sort(F.collect_set("category")).alias("basket"))
               .groupBy("month", "basket").agg(F.count("*").alias("n")).checkpoint())
    totals = F.broadcast(baskets.groupBy("month").agg(F.sum("n").alias("n_baskets")))
    # What of a basket can still extend a set: the categories after its last one.
    held = baskets.select("month", "n", F.array().cast("array<string>").alias("categories"), F.col("basket").alias("more"))
    frequent = None
    while True:
        place = F.posexplode("more").alias("place", "category")
        grown = held.select("month", "n", "categories", "more", place).select(
            "month", "n", F.array_append("categories", F.col("category")).alias("categories"),
            F.slice("more", F.col("place") + 2, F.size("more")).alias("more")).checkpoint()
        found = (grown.groupBy("month", "categories").agg(F.sum("n").alias("n_cards")).join(totals, "month")
                 .filter(F.col("n_cards") * 100 >= F.col("n_baskets") * min_percent)
                 .select("month", "categories", "n_cards", (F.col("n_cards") / F.col("n_baskets")).alias("support")).checkpoint())
        frequent = found.limit(0) if frequent is None else frequent.unionByName(found)
        if not found.take(1):
            return frequent
        held = grown.join(found.select("month", "categories"), ["month", "categories"], "left_semi")
