"""Mixing the sources of a corpus to target weights.

Each source has a budget of words. Whole passes over a source are taken as
often as they fit; of the rest, the documents with the smallest hashes are
taken until the budget is met. Hash thresholds are found from histograms: words
by source and hash bucket say in which bucket the budget ends, and only that
bucket is divided further. No documents are sorted, and any run takes the same
ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import bounded_broadcast, saved

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
LEVELS = 5


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, max_repeats: int) -> DataFrame:
    """Word budgets of sources: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source. Sources get the weights in turn, in code
    point order with null last, and divide ``share`` times all words by them. No
    target exceeds ``max_repeats`` times its source: with sources in order of
    the level at which they reach that limit, those before some point are at
    their limit and the others share what is left by weight.
    """
    # One row per source, so these windows are small.
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[(F.row_number().over(named) - 1) % len(weights)]
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(share)
    return (sizes.withColumn("weight", turn.cast("double"))
            .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("fills_at", F.col("limit") / F.col("weight"))
            .withColumn("level", (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")).alias("target")))


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned("place", 64 - BUCKET_BITS * (level + 1)).bitwiseAND((1 << BUCKET_BITS) - 1)


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes, and up to which hash (unsigned) a document is taken once more.

    The boundary document is taken if that brings the total nearer to the target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    bounds = saved(targets.withColumn("passes", whole.cast("long"))
                   .withColumn("left", F.col("target") - F.col("passes") * F.col("source_size")))
    inside = sized
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = []
    for level in range(LEVELS):
        histogram = inside.groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        # At most 4096 buckets of a source.
        ends = histogram.withColumn("total", F.sum("words").over(running))
        named = bounds.select(F.col("source").alias("_source"), "left")
        cut = saved(ends.join(bounded_broadcast(named), F.col("source").eqNullSafe(F.col("_source")))
                    .filter("total > left").groupBy("source")
                    .agg(F.min(F.struct("bucket", (F.col("left") - F.col("total") + F.col("words")).alias("left"),
                                        "words")).alias("cut"))
                    .select("source", "cut.*"))
        cuts.append(cut.select(F.col("source").alias("_source"), F.col("bucket").alias(f"bucket{level}")))
        bounds_here = cut.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"))
        inside = saved(inside.join(bounded_broadcast(bounds_here),
                                   F.col("source").eqNullSafe(F.col("_source")) & (_bucket(level) == F.col("_bucket")))
                       .select("source", "size", "place"))
        last = cut.select(F.col("source").alias("_source"), (F.col("left") * 2 >= F.col("words")).alias("boundary"))
        bounds = cut
    out = targets.withColumn("passes", whole.cast("long"))
    for part in [*cuts, last]:
        out = out.join(part, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    prefix = F.lit(0).cast("long")
    for level in range(LEVELS):
        prefix = F.shiftleft(prefix, BUCKET_BITS).bitwiseOR(F.col(f"bucket{level}").cast("long"))
    return saved(out.select("source", "source_size", "target", "passes", prefix.alias("threshold"), "boundary"))


def mix_sources(docs: DataFrame, weights: list[int], share: float = 1.5, max_repeats: int = 2, seed: int = 0,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often each document is taken so that sources meet their targets.

    Returns the columns of ``docs`` and, in the struct ``mix``: ``size`` (words),
    ``source_size``, ``target`` and ``copies`` (0 to ``max_repeats``). A null
    source is a source of its own; null and empty texts have no words and follow
    the copies of their place. Rows that repeat an id are taken together.
    """
    place = F.xxhash64(F.col(doc_id), F.lit(seed))
    sized = saved(docs.select(F.col(source).alias("source"), word_count(text).alias("size"), place.alias("place")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weights, share, max_repeats))
    taken = _thresholds(sized, targets).select(F.struct("*").alias("_cut"))
    place = F.shiftrightunsigned(place, 64 - BUCKET_BITS * LEVELS)
    more = F.coalesce((place < F.col("_cut.threshold")) | ((place == F.col("_cut.threshold")) & F.col("_cut.boundary")),
                      F.lit(False))
    return (docs.join(bounded_broadcast(taken), F.col(source).eqNullSafe(F.col("_cut.source")), "left")
            .withColumn("mix", F.struct(
                word_count(text).alias("size"), F.col("_cut.source_size").alias("source_size"),
                F.col("_cut.target").alias("target"), F.least(F.col("_cut.passes") + more.cast("long"), F.lit(max_repeats)).alias("copies")))
            .drop("_cut"))


def take_mix(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken."""
    return (mixed.filter("mix.copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix.copies"))))
            .drop("_copy", "mix"))
