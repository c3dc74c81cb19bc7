"""Fraud rules over the transaction fact and the daily suspicious-transaction report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import clean as C
from ledgerloom.operators.sequence import with_context

HOP_WINDOW_US = 60 * 60 * 1_000_000
PROBE_WINDOW_US = 20 * 60 * 1_000_000


def holder_version_in_force(fact: DataFrame, card_dim: DataFrame, history: DataFrame) -> DataFrame:
    """Fact rows with the holder version valid at ``txn_ts`` (rows without one are dropped).

    Validity periods are cut into months, and rows meet versions by holder and
    month. So a transaction is not held against the whole history of its holder.
    """
    cards = card_dim.select("card_no", "holder_id").filter(F.col("holder_id").isNotNull())
    first, last = (fact.agg(f("txn_date")).scalar() for f in (F.min, F.max))
    start = F.trunc(F.greatest(F.to_date("valid_from"), first), "month")
    end = F.least(F.coalesce(F.to_date("valid_to"), last), last)
    versions = (history.filter(start <= end)
                .select("holder_id", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("month"),
                        "passport_no", "passport_valid_to", "valid_from", "valid_to"))
    with_holder = (fact.select("txn_id", "txn_ts", "txn_date", "card_no", F.trunc("txn_date", "month").alias("month"))
                   .join(cards, "card_no"))
    return (with_holder.join(versions, ["holder_id", "month"])
            .filter((F.col("valid_from") <= F.col("txn_ts"))
                    & (F.col("valid_to").isNull() | (F.col("txn_ts") < F.col("valid_to"))))
            .drop("month"))


def _expired() -> Column:
    return F.col("passport_valid_to") < F.col("txn_date")


def expired_passport(in_force: DataFrame) -> DataFrame:
    """Transactions made while the holder's passport in force had already expired.

    ``in_force`` has fact rows with their ``holder_version_in_force``.
    """
    return (in_force.filter(_expired())
            .select("txn_id", "txn_ts", "card_no", "holder_id", "passport_no", "passport_valid_to"))


def listed_passports(blacklist: DataFrame) -> DataFrame:
    """Blacklisted passports by their digits, with the earliest listing date."""
    return (blacklist.select(C.passport_number("passport_no").alias("passport_no"), "entry_date")
            .groupBy("passport_no").agg(F.min("entry_date").alias("listed_date")))


def blacklisted_passport(in_force: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Transactions whose holder's passport in force was blacklisted by the transaction date."""
    return (in_force.join(listed_passports(blacklist), "passport_no")
            .filter(F.col("listed_date") <= F.col("txn_date"))
            .select("txn_id", "txn_ts", "card_no", "holder_id", "passport_no", "listed_date"))


def passport_events(in_force: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Hits of both passport rules from one lookup of the holders: ``event_type`` and the transaction."""
    listed = F.col("listed_date") <= F.col("txn_date")
    hits = F.array(F.when(_expired(), F.lit("expired_passport")), F.when(listed, F.lit("blacklisted_passport")))
    return (in_force.join(listed_passports(blacklist), "passport_no", "left")
            .select("txn_id", F.explode(F.array_compact(hits)).alias("event_type"), "txn_ts", "card_no"))


def expired_account(fact: DataFrame, card_dim: DataFrame) -> DataFrame:
    """Transactions on a card whose account had already ended."""
    cards = card_dim.select("card_no", "account_no", "account_valid_to")
    return (fact.join(cards, "card_no")
            .filter(F.col("account_valid_to") < F.col("txn_date"))
            .select("txn_id", "txn_ts", "card_no", "account_no", "account_valid_to"))


def city_hop(located: DataFrame) -> DataFrame:
    """Transactions in a different city less than an hour after the card's previous use elsewhere.

    ``located`` holds fact rows with their ``city``. For a transaction ``t``
    the candidate is the latest strictly earlier transaction of the card
    whose city differs from ``t``'s. Runs of consecutive same-city rows make
    that a constant-size lookup: take the latest earlier row ``p``; if its
    city equals ``t``'s, the candidate is the row just before ``p``'s run.
    Windows are partitioned by ``(card, 60-minute bucket)`` with the previous
    bucket as context (see ``ledgerloom.operators.sequence``), which covers
    the 60-minute look-back exactly.
    """
    rows = (located.filter(F.col("city").isNotNull())
            .select("txn_id", "txn_ts", "card_no", "city"))
    ctx = with_context(rows, "txn_ts", HOP_WINDOW_US // 1_000_000)
    part = Window.partitionBy("card_no", "_bucket")
    ordered = part.orderBy("_us", "txn_id")
    me = F.struct(F.col("_us").alias("us"), F.col("txn_id").alias("id"), F.col("city").alias("city"))
    prev_city = F.lag("city").over(ordered)
    run_start = prev_city.isNull() | (prev_city != F.col("city"))
    # At each run start remember the row before it (wrapped, so "no row" is remembered too);
    # later rows of the run inherit it.
    marker = F.when(run_start, F.struct(F.lag(me).over(ordered).alias("p")))
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (ctx.withColumn("_marker", marker)
               .withColumn("_brk", F.last("_marker", ignorenulls=True).over(upto).getField("p")))
    earlier = part.orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.struct(F.col("_us").alias("us"), F.col("txn_id").alias("id"),
                            F.col("city").alias("city"), F.col("_brk").alias("brk"))).over(earlier)
    found = carried.withColumn("_p", latest).filter("_own")
    cand = F.when(F.col("_p.city") != F.col("city"),
                  F.struct(F.col("_p.us").alias("us"), F.col("_p.id").alias("id"),
                           F.col("_p.city").alias("city"))).otherwise(F.col("_p.brk"))
    return (found.withColumn("_c", cand)
            .filter(F.col("_c").isNotNull() & (F.col("_c.us") >= F.col("_us") - HOP_WINDOW_US))
            .select("txn_id", "txn_ts", "card_no", "city",
                    F.col("_c.id").alias("prev_txn_id"), F.col("_c.city").alias("prev_city")))


def amount_probe(fact: DataFrame) -> DataFrame:
    """Successful transactions right after three rejected attempts with falling amounts.

    The three preceding transactions of the card (by ``txn_ts``, then
    ``txn_id``) must all be rejected, strictly falling in amount, all above
    the success's amount, and the first of them no more than 20 minutes
    before it. Windows by ``(card, 20-minute bucket)`` with the previous bucket as
    context.
    """
    rows = fact.select("txn_id", "txn_ts", "card_no", "oper_result", "amount")
    ctx = with_context(rows, "txn_ts", PROBE_WINDOW_US // 1_000_000)
    w = Window.partitionBy("card_no", "_bucket").orderBy("_us", "txn_id")
    me = F.struct(F.col("oper_result").alias("r"), F.col("amount").alias("a"),
                  F.col("_us").alias("us"), F.col("txn_id").alias("id"))
    seq = ctx.select("*", *[F.lag(me, k).over(w).alias(f"_l{k}") for k in (1, 2, 3)]).filter("_own")
    hit = ((F.col("oper_result") == "SUCCESS")
           & (F.col("_l1.r") == "REJECT") & (F.col("_l2.r") == "REJECT") & (F.col("_l3.r") == "REJECT")
           & (F.col("_l3.a") > F.col("_l2.a")) & (F.col("_l2.a") > F.col("_l1.a"))
           & (F.col("_l1.a") > F.col("amount"))
           & (F.col("_l3.us") >= F.col("_us") - PROBE_WINDOW_US))
    return (seq.filter(F.coalesce(hit, F.lit(False)))
            .select("txn_id", "txn_ts", "card_no", "amount", F.col("_l3.id").alias("first_txn_id")))


VELOCITY_WINDOW_US = 10 * 60 * 1_000_000


def card_velocity(fact: DataFrame, max_in_window: int = 5) -> DataFrame:
    """Transactions that bring their card above ``max_in_window`` uses within 10 minutes.

    For each transaction ``t`` counts the card's transactions with ``txn_ts``
    in ``(t - 10 minutes, t]`` (``t`` included, ties on the timestamp
    included); a row is reported when that count exceeds ``max_in_window``.
    A range-framed window over ``(card, 10-minute bucket)`` partitions with
    the previous bucket as context covers the look-back exactly.
    """
    rows = fact.select("txn_id", "txn_ts", "card_no")
    ctx = with_context(rows, "txn_ts", VELOCITY_WINDOW_US // 1_000_000)
    recent = (Window.partitionBy("card_no", "_bucket").orderBy("_us")
              .rangeBetween(-(VELOCITY_WINDOW_US - 1), 0))
    return (ctx.withColumn("n_recent", F.count(F.lit(1)).over(recent))
            .filter(F.col("_own") & (F.col("n_recent") > max_in_window))
            .select("txn_id", "txn_ts", "card_no", "n_recent"))


def fraud_report(passports: DataFrame, events: dict[str, DataFrame], card_dim: DataFrame, holders: DataFrame) -> DataFrame:
    """All rule hits, one row per (transaction, rule), with the holder and their current name.

    ``passports`` has the ``passport_events``, ``events`` the hits of the other rules by name.
    """
    hits = passports
    for event_type, df in events.items():
        hits = hits.unionByName(df.select("txn_id", F.lit(event_type).alias("event_type"), "txn_ts", "card_no"))
    names = holders.select("holder_id", F.concat_ws(" ", "last_name", "first_name", "middle_name")
                           .alias("full_name"))
    return (hits.join(card_dim.select("card_no", "holder_id"), "card_no", "left")
            .join(names, "holder_id", "left")
            .select("txn_id", "event_type", F.to_date("txn_ts").alias("report_date"), "txn_ts",
                    "card_no", "holder_id", "full_name"))
