"""Card dimension and card-level views: reissue chains and dormant cards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import clean as C
from ledgerloom.operators.graph import chase_pointers


def card_records(cards: DataFrame) -> DataFrame:
    """One registry row per card number (white space removed).

    Exact repeats collapse; among distinct rows of one card the latest
    ``update_ts`` wins (null lowest), then ``issued_ts``, then ``account_no``.
    """
    rank = F.struct("update_ts", "issued_ts", "account_no", "status", "reissue_of")
    row = F.struct("account_no", "status", "reissue_of", "issued_ts", "update_ts")
    return (cards.select(C.card_number("card_no").alias("card_no"), "account_no", "status",
                         "reissue_of", "issued_ts", "update_ts")
            .groupBy("card_no").agg(F.max_by(row, rank).alias("r"))
            .select("card_no", "r.*"))


def card_dimension(cards: DataFrame, accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """Current card dimension: card, account, account end date, holder and whether the holder exists."""
    acc = accounts.select("account_no", F.col("valid_to").alias("account_valid_to"), "holder_id")
    active = holders.select("holder_id", F.lit(True).alias("_present"))
    return (card_records(cards)
            .join(acc, "account_no", "left")
            .join(active, "holder_id", "left")
            .select("card_no", "account_no", "status", "reissue_of", "account_valid_to", "holder_id",
                    F.when(F.col("holder_id").isNotNull(),
                           F.coalesce("_present", F.lit(False))).alias("holder_active")))


def reissue_chains(cards: DataFrame) -> DataFrame:
    """For every card, its original card, its position in the chain and the card now replacing it.

    Backward links (``reissue_of``) and forward links (the latest-issued
    successor) are each followed with pointer doubling; cards on a reissue
    cycle get nulls.
    """
    rec = card_records(cards).select("card_no", "reissue_of", "issued_ts")
    known = rec.select(F.col("card_no").alias("next"))
    back = (rec.select(F.col("card_no").alias("node"), F.col("reissue_of").alias("next"))
            .join(known, "next", "left_semi")
            .unionByName(rec.select(F.col("card_no").alias("node"), F.col("reissue_of").alias("next"))
                         .join(known, "next", "left_anti")
                         .select("node", F.lit(None).cast("string").alias("next"))))
    successor = (rec.filter(F.col("reissue_of").isNotNull())
                 .groupBy(F.col("reissue_of").alias("node"))
                 .agg(F.max_by("card_no", F.struct("issued_ts", "card_no")).alias("next")))
    fwd = rec.select(F.col("card_no").alias("node")).join(successor, "node", "left")
    root = chase_pointers(back).select(
        "node", F.col("last").alias("root"), F.col("steps").alias("pos"), "on_cycle")
    latest = chase_pointers(fwd).select("node", F.col("last").alias("latest"))
    return (root.join(latest, "node")
            .select(F.col("node").alias("card_no"),
                    F.when(~F.col("on_cycle"), F.col("root")).alias("root_card_no"),
                    F.when(~F.col("on_cycle"), F.col("pos")).cast("int").alias("chain_position"),
                    F.when(~F.col("on_cycle"), F.col("latest")).alias("latest_card_no")))


def dormant_cards(card_dim: DataFrame, fact: DataFrame,
                  period_end: dt.date = dt.date(2026, 12, 31), quiet_days: int = 30) -> DataFrame:
    """Active cards with no transaction in the last ``quiet_days`` days up to ``period_end``."""
    start = period_end - dt.timedelta(days=quiet_days - 1)
    usage = fact.groupBy("card_no").agg(
        F.max("txn_ts").alias("last_txn_ts"),
        F.max(F.col("txn_date").between(F.lit(start), F.lit(period_end)).cast("int")).alias("recent"))
    return (card_dim.filter(F.col("status") == "ACTIVE")
            .join(usage, "card_no", "left")
            .filter(F.coalesce("recent", F.lit(0)) == 0)
            .select("card_no", "account_no", "last_txn_ts"))
