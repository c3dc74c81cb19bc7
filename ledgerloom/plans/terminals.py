"""Terminal dimension from weekly full snapshots.

Snapshots are numbered by their date (a tiny table: one row per snapshot
date). A terminal appears at most once per snapshot, so every per-terminal
window below holds at most one row per snapshot date, whatever the volume of
transactions on that terminal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import clean as C

ATTRS = ("terminal_type", "city", "address")


def normalized_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows normalized (type upper-case, city NFC and capitalized, address trimmed), repeats once."""
    return (snapshots.dropDuplicates(["snapshot_date", "terminal_id"])
            .select("snapshot_date", "terminal_id",
                    C.norm_code("terminal_type").alias("terminal_type"),
                    C.city_name("city").alias("city"),
                    C.trim_ws("address").alias("address")))


def snapshot_index(norm: DataFrame) -> DataFrame:
    """Distinct snapshot dates numbered 1..n in date order (one row per snapshot)."""
    dates = norm.select("snapshot_date").distinct()
    # A global ordering over the distinct snapshot dates only: a few rows per year.
    return dates.select("snapshot_date",
                        F.row_number().over(Window.orderBy("snapshot_date")).alias("idx"))


def _differs(prefix: str) -> F.Column:
    cond = F.lit(False)
    for a in ATTRS:
        cond = cond | ~F.col(a).eqNullSafe(F.col(f"{prefix}{a}"))
    return cond


def terminal_history(snapshots: DataFrame) -> DataFrame:
    """Type-2 terminal versions: maximal runs of consecutive snapshots with equal attributes."""
    norm = normalized_snapshots(snapshots)
    idx = snapshot_index(norm)
    rows = norm.join(F.broadcast(idx), "snapshot_date")
    w = Window.partitionBy("terminal_id").orderBy("idx")
    lagged = rows.select("*", F.lag("idx").over(w).alias("prev_idx"),
                         *[F.lag(a).over(w).alias(f"prev_{a}") for a in ATTRS])
    new_run = (F.col("prev_idx").isNull() | (F.col("prev_idx") != F.col("idx") - 1)
               | _differs("prev_"))
    runs = lagged.withColumn("run", F.sum(new_run.cast("int")).over(w))
    versions = (runs.groupBy("terminal_id", "run")
                .agg(F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"),
                     *[F.first(a).alias(a) for a in ATTRS]))
    start = idx.select(F.col("idx").alias("first_idx"), F.col("snapshot_date").alias("valid_from"))
    end = idx.select((F.col("idx") - 1).alias("last_idx"), F.col("snapshot_date").alias("valid_to"))
    return (versions.join(F.broadcast(start), "first_idx")
            .join(F.broadcast(end), "last_idx", "left")
            .select("terminal_id", *ATTRS, "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def current_terminals(snapshots: DataFrame) -> DataFrame:
    """Type-1 terminal table: latest attributes, last snapshot seen, and whether still open."""
    norm = normalized_snapshots(snapshots)
    latest_snapshot = norm.agg(F.max("snapshot_date")).scalar()
    return (norm.groupBy("terminal_id")
            .agg(F.max_by(F.struct(*ATTRS), F.col("snapshot_date")).alias("a"),
                 F.max("snapshot_date").alias("last_seen"))
            .select("terminal_id", *[F.col(f"a.{a}").alias(a) for a in ATTRS], "last_seen",
                    (F.col("last_seen") == latest_snapshot).alias("is_open")))


def weekly_changes(snapshots: DataFrame) -> DataFrame:
    """Terminals opened, closed or changed between each snapshot and the one before."""
    norm = normalized_snapshots(snapshots)
    idx = snapshot_index(norm)
    rows = norm.join(F.broadcast(idx), "snapshot_date").drop("snapshot_date")
    cur = rows.select("terminal_id", "idx", *ATTRS)
    prev = rows.select("terminal_id", (F.col("idx") + 1).alias("idx"),
                       *[F.col(a).alias(f"prev_{a}") for a in ATTRS],
                       F.lit(True).alias("in_prev"))
    both = (cur.withColumn("in_cur", F.lit(True))
            .join(prev, ["terminal_id", "idx"], "full")
            .join(F.broadcast(idx), "idx")
            .filter(F.col("idx") > 1))
    fields = F.array(*[F.when(~F.col(a).eqNullSafe(F.col(f"prev_{a}")), F.lit(a))
                       for a in sorted(ATTRS)])
    change = (F.when(F.col("in_prev").isNull(), "opened")
              .when(F.col("in_cur").isNull(), "closed")
              .when(_differs("prev_"), "changed"))
    return (both.withColumn("change", change)
            .filter(F.col("change").isNotNull())
            .select("snapshot_date", "terminal_id", "change",
                    F.when(F.col("change") == "changed",
                           F.filter(fields, lambda x: x.isNotNull()))
                    .otherwise(F.array().cast("array<string>")).alias("changed_fields")))
