"""Signs of trouble: stolen card data, account takeover, silent terminals, shifting sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.sequence import with_context

DAY_SECONDS = 24 * 60 * 60


def common_purchase_points(fact: DataFrame, misuses: DataFrame, days: int = 30, min_cards: int = 2) -> DataFrame:
    """Terminals that several cards used in the ``days`` before their first misuse.

    ``misuses`` holds ``card_no`` and ``txn_ts`` of suspicious transactions. The
    first misuse itself does not count.
    """
    first = misuses.groupBy("card_no").agg(F.min("txn_ts").alias("misused_at"))
    since = F.col("misused_at") - F.expr(f"INTERVAL {days} DAY")
    exposed = (fact.join(first, "card_no").filter((F.col("txn_ts") >= since) & (F.col("txn_ts") < F.col("misused_at")))
               .groupBy("terminal_id").agg(F.countDistinct("card_no").alias("n_misused"))
               .filter(F.col("n_misused") >= min_cards))
    users = fact.groupBy("terminal_id").agg(F.countDistinct("card_no").alias("n_cards"))
    return (exposed.join(users, "terminal_id")
            .select("terminal_id", "n_misused", "n_cards", (F.col("n_misused") / F.col("n_cards")).alias("misused_share")))


def contact_churn(history: DataFrame, days: int = 30, more_than: int = 2) -> DataFrame:
    """Holders whose phone, e-mail or passport changed more than ``more_than`` times within ``days``.

    Versions meet their predecessor by number and changes are counted in windows of
    (holder, time bucket), so a long history is never gathered in one task.
    """
    contacts = ("phone", "email", "passport_no")
    before = history.select("holder_id", (F.col("version_no") + 1).alias("version_no"),
                            *(F.col(c).alias(f"old_{c}") for c in contacts))
    same = F.lit(True)
    for c in contacts:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    changes = history.join(before, ["holder_id", "version_no"]).filter(~same).select("holder_id", "valid_from")
    recent = (Window.partitionBy("holder_id", "_bucket").orderBy("_us")
              .rangeBetween(-days * DAY_SECONDS * 1_000_000, 0))
    counted = (with_context(changes, "valid_from", days * DAY_SECONDS)
               .select("holder_id", "_own", F.count(F.lit(1)).over(recent).alias("n_changes"),
                       F.min("valid_from").over(recent).alias("window_start"))
               .filter("_own"))
    # The most changes; among equal counts the earliest start.
    return (counted.groupBy("holder_id", "n_changes").agg(F.min("window_start").alias("window_start"))
            .groupBy("holder_id").agg(F.max_by("window_start", "n_changes").alias("window_start"),
                                      F.max("n_changes").alias("n_changes"))
            .filter(F.col("n_changes") > more_than))


def activity_gaps(fact: DataFrame, terminal_versions: DataFrame, first_day: dt.date = dt.date(2026, 10, 1),
                  last_day: dt.date = dt.date(2026, 12, 31), min_days: int = 7) -> DataFrame:
    """Runs of at least ``min_days`` days on which a terminal was open but had no transaction.

    Only terminals still open are reported. There is at most one row per terminal and
    day, so a window over a terminal is bounded by the period.
    """
    current = terminal_versions.filter(F.col("valid_to").isNull()).select("terminal_id").distinct()
    start = F.greatest("valid_from", F.lit(first_day))
    end = F.least(F.coalesce(F.date_sub("valid_to", 1), F.lit(last_day)), F.lit(last_day))
    open_days = (terminal_versions.join(current, "terminal_id", "left_semi").filter(start <= end)
                 .select("terminal_id", F.explode(F.sequence(start, end)).alias("day")).distinct())
    active = fact.select("terminal_id", F.col("txn_date").alias("day")).distinct()
    silent = open_days.join(active, ["terminal_id", "day"], "left_anti")
    order = Window.partitionBy("terminal_id").orderBy("day")
    # Consecutive days lie equally far from their number in the sequence.
    return (silent.withColumn("run", F.date_sub("day", F.row_number().over(order)))
            .groupBy("terminal_id", "run")
            .agg(F.min("day").alias("gap_start"), F.max("day").alias("gap_end"), F.count("*").cast("int").alias("gap_days"))
            .filter(F.col("gap_days") >= min_days).drop("run"))


def category_share_shift(category_spend: DataFrame) -> DataFrame:
    """Each merchant category's share of a month's payments against the month before."""
    month = Window.partitionBy("month")
    shares = (category_spend.withColumn("total", F.sum("spend_rub").over(month)).filter("total > 0")
              .select("month", "category", (F.col("spend_rub").cast("double") / F.col("total").cast("double")).alias("share")))
    before = shares.select(F.add_months("month", 1).alias("month"), "category", F.col("share").alias("prev_share"))
    months = shares.select("month").intersect(before.select("month"))
    share, prev = (F.coalesce(c, F.lit(0.0)) for c in ("share", "prev_share"))
    return (shares.join(before, ["month", "category"], "full").join(months, "month", "left_semi")
            .select("month", "category", prev.alias("prev_share"), share.alias("share"), (share - prev).alias("share_change")))


def overlapping_card_use(sessions: DataFrame, located: DataFrame, card_dim: DataFrame, minutes: int = 30) -> DataFrame:
    """Sessions of two cards of one holder that overlap in time and have no city in common.

    A card counts as in use until ``minutes`` after a session's end. Sessions are
    dealt out by the hours they touch. Transactions find their session there, and
    two sessions meet in the hour in which their overlap begins, so that each pair
    comes once and a busy holder is spread over many tasks.
    """
    until = F.col("session_end") + F.expr(f"INTERVAL {minutes} MINUTE")
    hours = F.sequence(F.date_trunc("hour", "session_start").cast("timestamp_ntz"),
                       F.date_trunc("hour", until).cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR"))
    by_hour = sessions.select("card_no", "session_start", "session_end", until.alias("until"), F.explode(hours).alias("hour"))
    places = (located.filter("city IS NOT NULL AND txn_ts IS NOT NULL")
              .select("card_no", "txn_ts", "city", F.date_trunc("hour", "txn_ts").cast("timestamp_ntz").alias("hour")))
    cities = (places.join(by_hour, ["card_no", "hour"]).filter(F.col("txn_ts").between(F.col("session_start"), F.col("session_end")))
              .groupBy("card_no", "session_start").agg(F.array_sort(F.collect_set("city")).alias("cities")))
    used = (by_hour.join(cities, ["card_no", "session_start"])
            .join(card_dim.filter("holder_id IS NOT NULL").select("card_no", "holder_id"), "card_no"))
    a, b = (used.select("holder_id", "hour", F.col("card_no").alias(f"card_{k}"), F.col("session_start").alias(f"start_{k}"),
                        F.col("until").alias(f"until_{k}"), F.col("cities").alias(f"cities_{k}")) for k in "ab")
    start, end = F.greatest("start_a", "start_b"), F.least("until_a", "until_b")
    return (a.join(b, ["holder_id", "hour"]).filter(F.col("card_a") < F.col("card_b"))
            .filter((start <= end) & (F.date_trunc("hour", start).cast("timestamp_ntz") == F.col("hour"))
                    & ~F.arrays_overlap("cities_a", "cities_b"))
            .select("holder_id", "card_a", "start_a", "cities_a", "card_b", "start_b", "cities_b",
                    start.alias("overlap_start"), end.alias("overlap_end")))
