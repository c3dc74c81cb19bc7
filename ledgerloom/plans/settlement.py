"""Money owed and held: monthly account statements and terminal settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.plans.marts import MONEY
from ledgerloom.plans.rates import convert_to_rub
from ledgerloom.plans.transactions import clean_lines


def account_statements(fact_rub: DataFrame, card_dim: DataFrame) -> DataFrame:
    """Every successful transaction of an account with the running rouble balance of its movements.

    The balance is what the account had at the start of the day plus the day's
    movements so far, so that a busy account is spread over as many tasks as it
    has days.
    """
    amount = F.col("amount_rub").cast(MONEY)
    moves = (fact_rub.filter(F.col("oper_result") == "SUCCESS")
             .join(card_dim.select("card_no", "account_no"), "card_no")
             .select("account_no", F.trunc("txn_date", "month").alias("month"), "txn_id", "txn_ts", "txn_date",
                     "card_no", "oper_type",
                     F.when(F.col("oper_type") == "DEPOSIT", amount).otherwise(-amount).cast(MONEY).alias("movement_rub")))
    earlier = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (moves.groupBy(F.col("account_no").alias("account"), F.col("txn_date").alias("day"))
               .agg(F.sum("movement_rub").alias("moved"))
               .select("account", "day", F.sum("moved").over(earlier).alias("opening")))
    today = (Window.partitionBy("account_no", "txn_date").orderBy("txn_ts", "txn_id")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    balance = F.coalesce("opening", F.lit(0)) + F.coalesce(F.sum("movement_rub").over(today), F.lit(0))
    return (moves.join(opening, moves.account_no.eqNullSafe(opening.account) & (moves.txn_date == opening.day))
            .select("account_no", "month", "txn_id", "txn_ts", "card_no", "oper_type", "movement_rub",
                    balance.cast(MONEY).alias("balance_rub")))


def terminal_settlement(lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Payments per month and terminal as known at month close and now, and the difference owed.

    A month closes at the end of the first day after it. A line was in force at
    the close if it had arrived by then and the transaction's next line had not;
    it is in force now if there is no next line. One pass over the lines so gives both
    views of every month.
    """
    versions = Window.partitionBy("txn_id").orderBy("ingest_ts")
    close = F.date_add(F.add_months("month", 1), 1).cast("timestamp_ntz")
    following = F.col("next_ts")
    payments = (clean_lines(lines).filter(F.col("ingest_ts").isNotNull())
                .select("txn_id", "txn_date", "terminal_id", "oper_type", "oper_result", "amount", "currency", "is_valid",
                        "ingest_ts", F.trunc("txn_date", "month").alias("month"))
                .withColumn("next_ts", F.lead("ingest_ts").over(versions))
                .filter(F.col("is_valid") & (F.col("oper_type") == "PAYMENT") & (F.col("oper_result") == "SUCCESS"))
                .withColumn("settled", (F.col("ingest_ts") < close) & (following.isNull() | (following >= close)))
                .withColumn("restated", following.isNull())
                .filter("settled OR restated"))

    def total(view: str) -> list[F.Column]:
        amount = F.when(F.col(view), F.col("amount_rub"))
        return [F.count_if(view).alias(f"n_{view}"), F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias(f"{view}_rub")]

    return (convert_to_rub(payments, fx_rates).groupBy("month", "terminal_id")
            .agg(*total("settled"), *total("restated"))
            .withColumn("adjustment_rub", (F.col("restated_rub") - F.col("settled_rub")).cast(MONEY)))
