"""Days on which a terminal's daily turnover moves to a new lasting level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def level_starts(amounts: np.ndarray, min_days: int) -> list[int]:
    """Where to cut a series so that its segments lie closest to their means.

    A cut costs ``2 ln n`` times the variance of the whole series of ``n`` days, and
    no segment is shorter than ``min_days``. Among equal costs fewer cuts win, then
    the earlier first differing cut.
    """
    n = len(amounts)
    if n < 2 * min_days or amounts.min() == amounts.max():
        return []
    off = amounts - amounts.mean()
    off /= np.sqrt(np.mean(off ** 2))
    total, squares = np.r_[0, np.cumsum(off)], np.r_[0, np.cumsum(off ** 2)]
    # Cost and number of the segments from each day to the end, and where the first of them ends.
    cost, segments, end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for day in range(n - min_days, -1, -1):
        ends = np.arange(day + min_days, n + 1)
        costs = (squares[ends] - squares[day] - (total[ends] - total[day]) ** 2 / (ends - day)
                 + 2 * np.log(n) + cost[ends])
        equal = ends[costs <= costs.min() + 1e-9]
        end[day] = equal[np.argmin(segments[equal])]
        cost[day], segments[day] = costs[end[day] - day - min_days], segments[end[day]] + 1
    cuts = [int(end[0])]
    while cuts[-1] < n:
        cuts.append(int(end[cuts[-1]]))
    return cuts[:-1]


def turnover_change_points(turnover: DataFrame, min_days: int = 7) -> DataFrame:
    """One row per change of level: its first day, and the mean turnover before and after.

    A terminal's series has one value per calendar day, 0 on days without
    transactions, so that its length is bounded by the period and not by the
    number of transactions.
    """
    @F.pandas_udf("array<struct<place int, before double, after double>>")
    def changes(places: pd.Series, amounts: pd.Series) -> pd.Series:
        found = []
        for place, amount in zip(places, amounts, strict=True):
            series = np.zeros(place[-1] + 1)
            series[place] = amount
            cuts = level_starts(series, min_days)
            means = [float(part.mean()) for part in np.split(series, cuts)]
            found.append([{"place": cut, "before": means[k], "after": means[k + 1]} for k, cut in enumerate(cuts)])
        return pd.Series(found)

    days = F.array_sort(F.collect_list(F.struct("txn_date", F.col("amount_rub_success").cast("double").alias("amount"))))
    return (turnover.groupBy("terminal_id").agg(days.alias("days"), F.min("txn_date").alias("first_day"))
            .withColumn("places", F.transform("days", lambda d: F.datediff(d["txn_date"], F.col("first_day"))))
            .select("terminal_id", "first_day", F.explode(changes("places", "days.amount")).alias("change"))
            .select("terminal_id", F.date_add("first_day", F.col("change.place")).alias("change_day"),
                    F.col("change.before").alias("mean_before"), F.col("change.after").alias("mean_after")))
