"""Attaching dimension attributes to fact transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENRICHED_COLUMNS = (
    "txn_id", "txn_date", "card_no", "account_no", "holder_id", "terminal_id", "terminal_type",
    "city", "mcc", "category", "oper_type", "oper_result", "amount", "currency",
)


def terminal_on_date(fact: DataFrame, terminal_versions: DataFrame) -> DataFrame:
    """Fact rows with ``terminal_type`` and ``city`` of the terminal version in force on ``txn_date``.

    An equi-join on ``terminal_id`` plus the validity range. A busy terminal
    has few versions, so its side of the join is small; adaptive execution
    splits the skewed fact partition of such a terminal across tasks.
    """
    v = terminal_versions.select(
        F.col("terminal_id").alias("v_terminal_id"), F.col("terminal_type").alias("v_type"),
        F.col("city").alias("v_city"), "valid_from", "valid_to")
    cond = ((fact.terminal_id == v.v_terminal_id) & (v.valid_from <= fact.txn_date)
            & (v.valid_to.isNull() | (fact.txn_date < v.valid_to)))
    return (fact.join(v, cond, "left")
            .drop("v_terminal_id", "valid_from", "valid_to")
            .withColumnRenamed("v_type", "terminal_type")
            .withColumnRenamed("v_city", "city"))


def enrich_transactions(fact: DataFrame, card_dim: DataFrame, terminal_versions: DataFrame,
                        merchant_categories: DataFrame) -> DataFrame:
    """Each fact row with its account, holder, terminal type, city and merchant category.

    Every lookup is a left join on a key that is unique in the dimension (or,
    for terminals, a non-overlapping validity range), so rows are never
    multiplied or dropped. The fact's other columns follow the enriched ones.
    """
    cards = card_dim.select("card_no", "account_no", "holder_id")
    # Merchant category codes are four digits: at most 10,000 rows.
    mcc = F.broadcast(merchant_categories.dropDuplicates(["mcc"]).select("mcc", "category"))
    with_terminal = terminal_on_date(fact, terminal_versions)
    return (with_terminal.join(cards, "card_no", "left")
            .join(mcc, "mcc", "left")
            .select(*ENRICHED_COLUMNS, *(c for c in fact.columns if c not in ENRICHED_COLUMNS)))
