"""Source of funds: which deposit paid for which spending, oldest money first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ordered import with_chunks
from ledgerloom.session import checkpoint_dir


def _placed_movements(moves: DataFrame) -> DataFrame:
    """Each movement's place on its account's line of deposited money, in kopecks.

    A deposit ends at ``paid_in``, the sum of all deposits so far. A spending
    ends at ``spent``, the money used so far, and ``uncovered`` is what earlier
    deposits could not pay. Both follow from running sums and their lowest value,
    taken per account and day and then carried from day to day, so that a busy
    account is spread over its days.
    """
    day = Window.partitionBy("account_no", "txn_date").orderBy("txn_ts", "txn_id")
    upto, before = (day.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    inside = moves.select(
        "*", F.sum(F.when(F.col("deposit"), F.col("kopecks")).otherwise(-F.col("kopecks"))).over(upto).alias("sum"),
        F.sum(F.when(F.col("deposit"), F.col("kopecks")).otherwise(0)).over(upto).alias("in"))
    inside = inside.withColumn("low", F.min("sum").over(before))
    days = inside.groupBy("account_no", "txn_date").agg(
        F.max_by("sum", F.struct("txn_ts", "txn_id")).alias("day_sum"), F.max("in").alias("day_in"), F.min("sum").alias("day_low"))
    earlier = Window.partitionBy("account_no").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.withColumns({c: F.coalesce(F.sum(f"day_{c[7:]}").over(earlier), F.lit(0)) for c in ("before_sum", "before_in")})
               .withColumn("lowest", F.min(F.col("before_sum") + F.col("day_low")).over(earlier))
               .select("account_no", "txn_date", "before_sum", "before_in", "lowest"))
    balance = F.col("before_sum") + F.col("sum")
    low = F.least(F.lit(0), F.col("lowest"), F.col("before_sum") + F.col("low"))
    paid_in = F.col("before_in") + F.col("in")
    return inside.join(carried, ["account_no", "txn_date"]).select(
        "account_no", "txn_id", "deposit", "kopecks", paid_in.alias("paid_in"),
        (paid_in - balance + F.least(low, balance)).alias("spent"), F.greatest(F.lit(0), low - balance).alias("uncovered"))


def deposit_spend_matching(fact_rub: DataFrame, card_dim: DataFrame) -> DataFrame:
    """One row per spending and deposit that paid part of it, and one for what no earlier deposit could pay.

    Deposits and spendings cut the account's line of money into parts. Each part
    belongs to the deposit and to the spending that end next, which is found in
    stretches of the line; no deposit is compared with all spendings.
    """
    checkpoint_dir(fact_rub.sparkSession)
    moves = (fact_rub.filter((F.col("oper_result") == "SUCCESS") & (F.col("amount_rub") > 0))
             .join(card_dim.select("card_no", "account_no"), "card_no")
             .select("account_no", "txn_id", "txn_ts", "txn_date", (F.col("oper_type") == "DEPOSIT").alias("deposit"),
                     (F.col("amount_rub") * 100).cast("long").alias("kopecks")))
    placed = _placed_movements(moves).checkpoint()
    paid = ~F.col("deposit") & (F.col("uncovered") < F.col("kopecks"))
    ends = (placed.filter(F.col("deposit") | paid)
            .groupBy("account_no", F.when(F.col("deposit"), F.col("paid_in")).otherwise(F.col("spent")).alias("end"))
            .agg(F.max(F.when(F.col("deposit"), F.col("txn_id"))).alias("deposit"), F.max(F.when(paid, F.col("txn_id"))).alias("spend")))
    ends = with_chunks(ends, "end")
    back = Window.partitionBy("account_no", "_chunk").orderBy(F.col("end").desc())
    kinds = ("deposit", "spend")
    inside = ends.select("account_no", "_chunk", "end", F.lead("end").over(back).alias("start"), *(
        F.last(c, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in kinds))
    later = Window.partitionBy("account_no").orderBy(F.col("_chunk").desc())
    carried = (ends.groupBy("account_no", "_chunk").agg(F.max("end").alias("top"), *(
        F.min(F.when(F.col(c).isNotNull(), F.struct("end", c))).getField(c).alias(c) for c in kinds))
        .select("account_no", "_chunk", F.lead("top").over(later).alias("top"), *(
            F.last(c, ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, -1)).alias(f"next_{c}") for c in kinds)))
    parts = inside.join(carried, ["account_no", "_chunk"]).select(
        "account_no", F.coalesce("spend", "next_spend").alias("spend_txn_id"), F.coalesce("deposit", "next_deposit").alias("deposit_txn_id"),
        (F.col("end") - F.coalesce("start", "top", F.lit(0))).alias("part")).filter("spend_txn_id IS NOT NULL")
    rest = (placed.filter(~F.col("deposit") & (F.col("uncovered") > 0))
            .select("account_no", F.col("txn_id").alias("spend_txn_id"), F.lit(None).cast("long").alias("deposit_txn_id"),
                    F.col("uncovered").alias("part")))
    return parts.unionByName(rest).select(
        "account_no", "spend_txn_id", "deposit_txn_id", (F.col("part").cast("decimal(36,0)") / 100).cast("decimal(38,2)").alias("part_rub"))
