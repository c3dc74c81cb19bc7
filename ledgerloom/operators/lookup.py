"""Left join with a table of keys of which a few may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most this many keys can each hold more than one in HOT_SHARE of all rows.
HOT_SHARE = 1000


def skewed_lookup(rows: DataFrame, table: DataFrame, keys: list[str], n: str = "n") -> DataFrame:
    """Left join of ``rows`` with ``table``, whose column ``n`` counts the rows of each key.

    Keys that hold more than a thousandth of all rows are joined by broadcast:
    there can be at most a thousand of them. The others are joined by shuffle,
    so no task gets more than a small share. ``table`` is read several times and
    should be stored or checkpointed.
    """
    total = table.agg(F.sum(n)).first()[0] or 0
    hot = table.filter(F.col(n) * HOT_SHARE > total).withColumn("_hot", F.lit(True))
    rest = table.filter(F.col(n) * HOT_SHARE <= total)
    marked = rows.join(F.broadcast(hot), keys, "left")
    extra = [c for c in table.columns if c not in keys]
    hits = marked.filter("_hot").drop("_hot")
    others = marked.filter(F.col("_hot").isNull()).drop("_hot", *extra).join(rest, keys, "left")
    return hits.unionByName(others)
