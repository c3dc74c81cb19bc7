"""Patterns in the events of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def purchases_after_view(events: DataFrame) -> DataFrame:
    """Per user, the purchases whose latest earlier view or error is a view.

    What a day ends with is carried to the user's next days, so the events of a
    very active user are spread over as many tasks as there are days.
    """
    rows = (events.select("event_id", "ts", "user_id", "event_type").dropna(subset=["ts", "user_id", "event_type"])
            .distinct().withColumn("day", F.to_date("ts")))
    order = ["ts", "event_id", "event_type"]
    mark = F.when(F.col("event_type").isin("view", "error"), F.col("event_type"))
    before = Window.partitionBy("user_id", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("user_id", "day").agg(F.max(F.when(mark.isNotNull(), F.struct(*order))).getField("event_type").alias("last"))
               .select("user_id", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    return (rows.withColumn("latest", F.last(mark, ignorenulls=True).over(before)).filter("event_type = 'purchase'")
            .join(carried, ["user_id", "day"]).filter(F.coalesce("latest", "carried") == "view")
            .groupBy("user_id").agg(F.count("*").alias("n_matches"), F.min("ts").alias("first_match_ts"), F.max("ts").alias("last_match_ts")))


PURCHASES_AFTER_VIEW_SQL = r"""
WITH e AS (SELECT DISTINCT event_id, ts, user_id, event_type FROM events
           WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL),
seen AS (SELECT *, last_value(CASE WHEN event_type IN ('view', 'error') THEN event_type END IGNORE NULLS) OVER (
  PARTITION BY user_id ORDER BY ts, event_id NULLS FIRST, event_type ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM e)
SELECT user_id, count(*) AS n_matches, min(ts) AS first_match_ts, max(ts) AS last_match_ts
FROM seen WHERE event_type = 'purchase' AND latest = 'view' GROUP BY 1"""
