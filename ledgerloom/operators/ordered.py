"""Previous/next row and running position per key, without one task per key.

``lag``/``lead``/``row_number`` over ``Window.partitionBy(key)`` put every row
of a key into one task. Here rows are also split by a *chunk* of the order
column (equal-width ranges of its values), so a key with a huge share of
rows is spread over many window partitions. What crosses a chunk border is
resolved through a summary with one row per (key, non-empty chunk): its
first row, last row and row count. A window over that summary (bounded by
the number of chunks) gives each chunk the last row before it, the first
row after it, and the number of rows before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNKS = 1024


def with_chunks(df: DataFrame, order: str, chunks: int = DEFAULT_CHUNKS) -> DataFrame:
    """Adds ``_chunk``: the equal-width range of ``order`` each row falls in (monotone in ``order``).

    The bounds come from one scalar subquery over ``df``; add the column once
    on a base table and keep it through later steps.
    """
    span = df.agg(F.struct(F.min(order).alias("lo"), F.max(order).alias("hi")).alias("s")).scalar()
    lo, hi = span.getField("lo"), span.getField("hi")
    width = F.greatest((hi - lo) / F.lit(chunks), F.lit(1.0))
    return df.withColumn("_chunk", F.floor((F.col(order) - lo) / width).cast("long"))


def neighbours(df: DataFrame, key: str, order: str, values: list[str],
               count: str | None = None) -> DataFrame:
    """Adds ``_prev`` and ``_next`` (structs of ``values`` of the adjacent rows of the key
    in ``order``, null at the ends) and ``_pos``: the number of rows of the key up to and
    including this one, counting only rows where the boolean column ``count`` is true
    when it is given.

    ``df`` must carry ``_chunk`` (see ``with_chunks``); ``order`` must be
    unique within a key.
    """
    me = F.struct(*[F.col(v) for v in values])
    hit = F.lit(1) if count is None else F.col(count).cast("int")
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(order)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.select("*", F.lag(me).over(in_chunk).alias("_lp"), F.lead(me).over(in_chunk).alias("_ln"),
                      F.sum(hit).over(upto).alias("_lr"))
    summary = (df.groupBy(key, "_chunk")
               .agg(F.min_by(me, F.col(order)).alias("_first"), F.max_by(me, F.col(order)).alias("_last"),
                    F.sum(hit).alias("_n")))
    across = Window.partitionBy(key).orderBy("_chunk")
    carry = summary.select(
        key, "_chunk",
        F.lag("_last").over(across).alias("_cp"),
        F.lead("_first").over(across).alias("_cn"),
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    return (local.join(carry, [key, "_chunk"])
            .withColumn("_prev", F.coalesce("_lp", "_cp"))
            .withColumn("_next", F.coalesce("_ln", "_cn"))
            .withColumn("_pos", F.col("_before") + F.col("_lr"))
            .drop("_lp", "_ln", "_lr", "_cp", "_cn", "_before"))
