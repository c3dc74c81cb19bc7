"""Reporting marts over the transaction fact.

All marts are aggregations that combine map-side (partial aggregation before
the shuffle), so a hot terminal or card only adds rows to its own partial
sums. Where a result needs an ordering inside a group (top terminals, card
ranks), the window runs over the already aggregated table, whose groups are
bounded by the number of terminals or cards, not transactions.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.timestamps import hour_start, ntz
from ledgerloom.operators.ranking import rank_desc
from ledgerloom.operators.sequence import with_context
from ledgerloom.session import checkpoint_dir

MONEY = "decimal(38,2)"


def _success(col: str = "oper_result") -> F.Column:
    return F.col(col) == "SUCCESS"


def _money_sum(value: F.Column) -> F.Column:
    """Sum skipping nulls, 0 when nothing is summed."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)


def _month(col: str = "txn_date") -> F.Column:
    return F.trunc(F.col(col), "month")


def daily_terminal_turnover(fact_rub: DataFrame) -> DataFrame:
    """Per day and terminal: transactions, successes and successful roubles."""
    return (fact_rub.groupBy("txn_date", "terminal_id")
            .agg(F.count(F.lit(1)).alias("n_txn"),
                 F.count(F.when(_success(), 1)).alias("n_success"),
                 _money_sum(F.when(_success(), F.col("amount_rub"))).alias("amount_rub_success")))


def top_terminals_daily(turnover: DataFrame, top_n: int = 10, spread_buckets: int = 64) -> DataFrame:
    """The ``top_n`` terminals per day by successful rouble turnover (ties by terminal id).

    Two-level top-k: the best ``top_n`` of each (day, terminal hash bucket),
    then the best ``top_n`` among those candidates. Every row of the day's top
    list is in its bucket's top list, so the result is exact, and no task ever
    sorts all terminals of a day.
    """
    order = [F.col("amount_rub_success").desc(), F.col("terminal_id").asc()]
    bucket = F.pmod(F.xxhash64("terminal_id"), F.lit(spread_buckets))
    local = Window.partitionBy("txn_date", "_b").orderBy(*order)
    candidates = (turnover.withColumn("_b", bucket)
                  .withColumn("_r", F.row_number().over(local))
                  .filter(F.col("_r") <= top_n))
    w = Window.partitionBy("txn_date").orderBy(*order)
    return (candidates.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= top_n)
            .select("txn_date", F.col("position").cast("int"), "terminal_id",
                    "amount_rub_success", "n_success"))


def city_type_daily_rollup(enriched_rub: DataFrame) -> DataFrame:
    """Counts and successful roubles by day, city and terminal type, with subtotals."""
    agg = (enriched_rub.rollup("txn_date", "city", "terminal_type")
           .agg(F.count(F.lit(1)).alias("n_txn"),
                _money_sum(F.when(_success(), F.col("amount_rub"))).alias("amount_rub_success"),
                (F.grouping("txn_date") + F.grouping("city") + F.grouping("terminal_type"))
                .alias("grouping_level")))
    return agg.select(F.col("grouping_level").cast("int"), "txn_date", "city", "terminal_type",
                      "n_txn", "amount_rub_success")


def _payments(df: DataFrame) -> DataFrame:
    return df.filter((F.col("oper_type") == "PAYMENT") & _success())


def monthly_holder_spend(fact_rub: DataFrame, card_dim: DataFrame) -> DataFrame:
    """Monthly successful payments per holder: count, distinct cards and roubles."""
    pay = (_payments(fact_rub)
           .join(card_dim.select("card_no", "holder_id"), "card_no")
           .filter(F.col("holder_id").isNotNull()))
    return (pay.groupBy("holder_id", _month().alias("month"))
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.countDistinct("card_no").alias("n_cards"),
                 _money_sum(F.col("amount_rub")).alias("spend_rub")))


def category_spend_monthly(enriched_rub: DataFrame) -> DataFrame:
    """Monthly successful payments per merchant category ('unknown' when unmapped)."""
    pay = _payments(enriched_rub).withColumn("category", F.coalesce("category", F.lit("unknown")))
    return (pay.groupBy(_month().alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.countDistinct("card_no").alias("n_cards"),
                 _money_sum(F.col("amount_rub")).alias("spend_rub")))


def card_monthly_rank(fact_rub: DataFrame) -> DataFrame:
    """Each card's monthly spend, its rank in the month (ties share) and share of the month."""
    spend = (_payments(fact_rub).filter(F.col("amount_rub").isNotNull())
             .groupBy(_month().alias("month"), "card_no")
             .agg(F.sum("amount_rub").cast(MONEY).alias("spend_rub")))
    totals = spend.groupBy("month").agg(F.sum("spend_rub").alias("_total"))
    ranked = rank_desc(spend, "month", "spend_rub", "spend_rank")
    return (ranked.join(totals, "month")
            .select("month", "card_no", "spend_rub", F.col("spend_rank").cast("int"),
                    (F.col("spend_rub").cast("double") / F.col("_total").cast("double")).alias("share")))


def reject_rate_by_terminal(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("terminal_id")
            .agg(F.count(F.lit(1)).alias("n_txn"),
                 F.count(F.when(F.col("oper_result") == "REJECT", 1)).alias("n_reject"))
            .withColumn("reject_rate", F.col("n_reject") / F.col("n_txn")))


def hourly_activity_filled(fact: DataFrame, first_hour: dt.datetime = dt.datetime(2026, 10, 1, 0),
                           last_hour: dt.datetime = dt.datetime(2026, 12, 31, 23)) -> DataFrame:
    """Counts for every hour of the period, zero for hours without transactions."""
    spark = fact.sparkSession
    hours = spark.range(1).select(F.explode(F.sequence(
        ntz(first_hour), ntz(last_hour),
        F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    counts = (fact.filter(F.col("txn_ts").isNotNull())
              .groupBy(hour_start("txn_ts").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n_txn"), F.count(F.when(_success(), 1)).alias("n_success")))
    return (hours.join(counts, "hour_start", "left")
            .select("hour_start", F.coalesce("n_txn", F.lit(0)).cast("bigint").alias("n_txn"),
                    F.coalesce("n_success", F.lit(0)).cast("bigint").alias("n_success")))


OPER_TYPES = ("PAYMENT", "WITHDRAW", "DEPOSIT")


def oper_type_pivot_daily(fact: DataFrame) -> DataFrame:
    """One row per day with counts per operation type as columns."""
    piv = fact.groupBy("txn_date").pivot("oper_type", list(OPER_TYPES)).count()
    return piv.select("txn_date", *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(f"n_{t.lower()}")
                                    for t in OPER_TYPES])


def currency_mix_daily(fact: DataFrame) -> DataFrame:
    """Per day and currency: count, successful amount and share of the day's count."""
    per = (fact.groupBy("txn_date", "currency")
           .agg(F.count(F.lit(1)).alias("n_txn"),
                _money_sum(F.when(_success(), F.col("amount"))).alias("amount_success")))
    # At most one row per currency and day in each window partition.
    day = Window.partitionBy("txn_date")
    return per.withColumn("share", F.col("n_txn") / F.sum("n_txn").over(day))


def card_first_last_use(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("card_no")
            .agg(F.min("txn_ts").alias("first_ts"), F.max("txn_ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("n_txn"),
                 F.countDistinct("txn_date").alias("n_active_days"),
                 F.count(F.when(_success(), 1)).alias("n_success")))


def new_cards_daily(fact: DataFrame) -> DataFrame:
    """Cards seen for the first time per day and the running total of cards seen."""
    first = fact.groupBy("card_no").agg(F.min("txn_date").alias("txn_date"))
    new = first.groupBy("txn_date").agg(F.count(F.lit(1)).alias("n_new"))
    days = fact.select("txn_date").distinct()
    # One row per calendar day: the running total runs over a small table.
    running = Window.orderBy("txn_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.join(new, "txn_date", "left")
            .withColumn("n_new", F.coalesce("n_new", F.lit(0)).cast("bigint"))
            .withColumn("n_seen", F.sum("n_new").over(running).cast("bigint")))


def weekly_cohort_retention(fact: DataFrame) -> DataFrame:
    """Cards grouped by the week of their first transaction, active share per later week."""
    week = F.date_trunc("week", F.col("txn_date")).cast("date")
    active = fact.select("card_no", week.alias("week")).distinct()
    cohort = active.groupBy("card_no").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active.join(cohort, "card_no")
               .select("cohort_week",
                       (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
               .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("n_active")))
    return (offsets.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "n_active",
                    (F.col("n_active") / F.col("cohort_size")).alias("retention")))


def amount_outliers(fact_rub: DataFrame, min_rows: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Successful transactions more than ``z_limit`` standard deviations above the card's mean.

    Mean and sample variance come from exact sums of integer kopecks (sum and
    sum of squares), so the statistics do not depend on the order in which
    partial sums are combined; only the final division and square root are
    floating point.
    """
    ok = fact_rub.filter(_success() & F.col("amount_rub").isNotNull())
    kop = (F.col("amount_rub") * 100).cast("decimal(38,0)")
    stats = (ok.groupBy("card_no")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(kop).alias("_s1"), F.sum(kop * kop).alias("_s2"))
             .filter(F.col("_n") >= min_rows))
    n = F.col("_n").cast("double")
    spread = (F.col("_n").cast("decimal(20,0)") * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    stats = stats.select(
        "card_no",
        (F.col("_s1").cast("double") / n / 100).alias("card_mean"),
        (F.sqrt(spread / (n * (n - 1))) / 100).alias("card_stddev"))
    z = (F.col("amount_rub").cast("double") - F.col("card_mean")) / F.col("card_stddev")
    return (ok.join(stats.filter(F.col("card_stddev") > 0), "card_no")
            .withColumn("z", z)
            .filter(F.col("z") > z_limit)
            .select("txn_id", "card_no", "amount_rub", "card_mean", "card_stddev", "z"))


def card_sessions(fact: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per card: runs of transactions with gaps of at most ``gap_minutes``.

    Sessions are found with ``(card, gap-wide bucket)`` windows (see
    ``ledgerloom.operators.sequence``). Rows are first summarized into
    session fragments per (card, bucket, session start within the bucket,
    terminal); the carry of sessions that began in an earlier bucket is then
    applied to those fragments, not to individual rows, before the final
    aggregation per session.
    """
    gap = gap_minutes * 60
    rows = fact.select("txn_id", "txn_ts", "card_no", "terminal_id", "oper_result")
    ctx = with_context(rows, "txn_ts", gap)
    w = Window.partitionBy("card_no", "_bucket").orderBy("_us", "txn_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_us = F.lag("_us").over(w)
    starts = (ctx.withColumn("_start", prev_us.isNull() | (F.col("_us") - prev_us > gap * 1_000_000))
              .filter("_own"))
    tagged = starts.withColumn(
        "_in", F.last(F.when(F.col("_start"), F.col("txn_ts")), ignorenulls=True).over(upto))
    fragments = (tagged.groupBy("card_no", "_bucket", "_in", "terminal_id")
                 .agg(F.max("txn_ts").alias("_end"), F.count(F.lit(1)).alias("_n"),
                      F.count(F.when(F.col("oper_result") == "REJECT", 1)).alias("_rej")))
    # Both the carry and the final aggregation read the fragments: materialize them once.
    checkpoint_dir(fact.sparkSession)
    fragments = fragments.checkpoint(eager=True)
    earlier = (Window.partitionBy("card_no").orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (fragments.groupBy("card_no", "_bucket").agg(F.max("_in").alias("_last"))
             .select("card_no", "_bucket",
                     F.last("_last", ignorenulls=True).over(earlier).alias("_carry")))
    return (fragments.join(carry, ["card_no", "_bucket"])
            .withColumn("session_start", F.coalesce("_in", "_carry"))
            .groupBy("card_no", "session_start")
            .agg(F.max("_end").alias("session_end"), F.sum("_n").cast("bigint").alias("n_txn"),
                 F.countDistinct("terminal_id").alias("n_terminals"),
                 F.sum("_rej").cast("bigint").alias("n_reject")))


def approx_distinct_cards_daily(fact: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Estimated distinct cards per day (HyperLogLog++), exact on small days.

    Days whose estimate is small are recounted exactly: the estimate's error
    at these sizes is far below the margin, so every day with fewer than
    ``exact_below`` cards is among them.
    """
    est = fact.groupBy("txn_date").agg(F.approx_count_distinct("card_no", rsd).alias("est"))
    small = est.filter(F.col("est") < exact_below * 1.5).select("txn_date")
    exact = (fact.join(small, "txn_date", "left_semi")
             .groupBy("txn_date").agg(F.countDistinct("card_no").alias("exact")))
    return (est.join(exact, "txn_date", "left")
            .select("txn_date", F.coalesce("exact", "est").cast("double").alias("n_cards_est")))


def approx_amount_quantiles(enriched_rub: DataFrame, error: float = 0.01) -> DataFrame:
    """p50/p90/p99 of successful payments in roubles per merchant category, within ``error`` of the exact value.

    Payments are counted by ranges of amounts, each ``error`` wider than the one
    below. These counts combine before the shuffle and number at most a few
    thousand for each category, however large the feed.
    """
    amount = F.col("amount_rub").cast("double")
    amount_range = F.when(amount > 0, F.ceil(F.log(amount) / math.log1p(error)))
    ranges = (_payments(enriched_rub).filter(F.col("amount_rub").isNotNull())
              .groupBy(F.coalesce("category", F.lit("unknown")).alias("category"), amount_range.alias("_range"))
              .agg(F.count(F.lit(1)).alias("_n"), F.max(amount).alias("_top")))
    category = Window.partitionBy("category")
    upto = category.orderBy("_top").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ranges.withColumns({"_upto": F.sum("_n").over(upto), "_all": F.sum("_n").over(category)})
    return counted.groupBy("category").agg(
        F.sum("_n").alias("n_rows"),
        *(F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * p, F.col("_top"))).alias(f"p{p}")
          for p in (50, 90, 99)))
