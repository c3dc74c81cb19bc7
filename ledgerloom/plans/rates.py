"""Exchange rates: a gap-filled daily rate table and rouble conversion of the fact.

The "latest rate on or before a date" lookup is an as-of join. Rather than a
range join against the fact, the rates are first expanded to one row per
currency and calendar day (as-of resolved with a window over that small
table); the fact then meets it with an equi-join on ``(currency, date)``. The
expanded table grows with the calendar span, not with the transactions, so it
is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASE_CURRENCY = "RUB"


def _daily(rates: DataFrame, first_day: F.Column, last_day: F.Column) -> DataFrame:
    """Per currency of ``rates`` and day in [first_day, last_day]: the latest rate on or before it."""
    days = (rates.select("currency").distinct()
            .select("currency", F.explode(F.sequence(first_day, last_day)).alias("day")))
    published = rates.select("currency", F.col("rate_date").alias("day"), "rate_date", "rate_rub")
    marks = days.join(published, ["currency", "day"], "left")
    w = (Window.partitionBy("currency").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return marks.select(
        "currency", "day",
        F.last("rate_rub", ignorenulls=True).over(w).alias("rate_rub"),
        F.last("rate_date", ignorenulls=True).over(w).alias("source_date"))


def daily_filled_rates(fx_rates: DataFrame) -> DataFrame:
    """A rate for every currency and calendar day between the first and last published date."""
    rates = fx_rates.dropDuplicates(["currency", "rate_date"])
    span = rates.agg(F.min("rate_date").alias("lo"), F.max("rate_date").alias("hi"))
    return _daily(rates, span.select("lo").scalar(), span.select("hi").scalar())


FX_COLUMNS = ("txn_id", "txn_date", "currency", "amount", "rate_date", "rate_rub", "amount_rub")


def convert_to_rub(fact: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Fact rows with the rate in force on their date, its date, and the amount in roubles.

    Rates are multiplied as decimals (rates carry four decimals), so the result
    is exact before rounding half away from zero to kopecks.
    """
    rates = fx_rates.dropDuplicates(["currency", "rate_date"])
    hi = rates.agg(F.max("rate_date")).scalar()
    table = _daily(rates, rates.agg(F.min("rate_date")).scalar(), hi)
    # One row per currency and calendar day: bounded by the calendar span.
    lookup = F.broadcast(table.select(
        "currency", F.col("day").alias("lookup_day"), "rate_rub",
        F.col("source_date").alias("rate_date")))
    # Past the last published date the last rate stays in force.
    facts = fact.withColumn("lookup_day", F.least(F.col("txn_date"), hi))
    joined = facts.join(lookup, ["currency", "lookup_day"], "left")
    is_base = F.col("currency") == BASE_CURRENCY
    rate = F.when(is_base, F.lit(1.0)).otherwise(F.col("rate_rub"))
    rate_date = F.when(is_base, F.col("txn_date")).otherwise(F.col("rate_date"))
    amount_rub = F.round(F.col("amount") * rate.cast("decimal(18,4)"), 2).cast("decimal(20,2)")
    return joined.select(*fact.columns, rate_date.alias("rate_date"), rate.alias("rate_rub"),
                         amount_rub.alias("amount_rub"))
