"""Groups of near-duplicate texts by an exact Jaccard join on word shingles.

Two texts are linked when their sets of distinct shingles (runs of ``size``
words) have a Jaccard similarity of at least ``percent`` / 100. The join finds
every link that decides a group, without comparing all pairs:

* Texts with equal sets are one node, so copies cost nothing.
* Shingles are ordered rare first. Linked texts share one of the first few
  shingles in this order (the prefix), so only texts that meet in a prefix
  shingle are candidates. The order comes from a table of shingle counts by
  hash bucket; collisions in it cost time, never a link.
* Length, positional and suffix filters discard candidates whose overlap
  cannot reach the threshold. The suffix filter compares parity bitmaps of the
  sets: they differ in at most as many bits as the sets in members. Lists carry
  a short form of the bitmap; pairs are held against the whole one.
* In each prefix list, all texts are first compared with one of them (the hub).
  Texts that this has put in one group need no comparison with each other; the
  remaining pairs of different groups are compared in a second step. A list of
  thousands of near copies so costs thousands of comparisons, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import bounded_broadcast, saved
from ledgerloom.llm.textbytes import chunks, mixed, shingle_sets
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.lookup import skewed_lookup

COUNT_BUCKETS = 1 << 20
_SLICES = 64
_BITMAP_LONGS = 8
_U = np.uint64


def _bucket_counts(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """In how many texts a shingle of each hash bucket occurs, over all documents (4 MB)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_BUCKETS, np.int64)
        for chunk in chunks(batches, text):
            grams, _ = shingle_sets(chunk[text], size)
            np.add.at(total, (grams % _U(COUNT_BUCKETS)).astype(np.int64), 1)
        # The counts of one task are small numbers: a byte or two each.
        total = total.astype(np.min_scalar_type(int(total.max())))
        yield pa.record_batch({"part": pa.array(range(_SLICES), pa.int32()),
                               "counts": pa.array([p.tobytes() for p in np.split(total, _SLICES)], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                width = len(counts) * _SLICES // COUNT_BUCKETS
                total[part] = total.get(part, 0) + np.frombuffer(counts, f"u{width}").astype(np.int64)
        yield pa.record_batch({"part": pa.array(total, pa.int32()),
                               "counts": pa.array([c.tobytes() for c in total.values()], pa.binary())})

    schema = "part int, counts binary"
    rows = (docs.select(text).mapInArrow(count, schema)
            .repartition(_SLICES, "part").mapInArrow(add, schema).collect())
    whole = np.zeros((_SLICES, COUNT_BUCKETS // _SLICES), np.int64)
    for row in rows:
        whole[row.part] = np.frombuffer(row.counts, np.int64)
    return np.minimum(whole.ravel(), np.iinfo(np.uint32).max).astype(np.uint32)


def _signatures(docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """Per row: size of its set, a 128-bit digest of the set, its rare-first prefix and parity bitmap.

    The bitmap has a power of two of bits, at least one for each shingle.
    """
    counts = docs.sparkSession.sparkContext.broadcast(_bucket_counts(docs, text, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = counts.value
        for chunk in chunks(batches, text):
            grams, at = shingle_sets(chunk[text], size)
            often = table[(grams % _U(COUNT_BUCKETS)).astype(np.int64)]
            digests = [np.add.reduceat(np.r_[mixed(grams + _U(salt)), _U(0)], at[:-1]) for salt in (1, 2)]
            prefixes, bitmaps = [], []
            for a, b in zip(at[:-1], at[1:], strict=True):
                n = int(b - a)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                prefixes.append(grams[a:b][np.argsort(often[a:b], kind="stable")[:keep]].view(np.int64))
                bits = max(64 * _BITMAP_LONGS, 1 << (n - 1).bit_length())
                odd = np.bincount(((grams[a:b] >> _U(40)) % _U(bits)).astype(np.int64), minlength=bits) & 1
                bitmaps.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            empty = np.diff(at) == 0
            yield pa.record_batch({
                "doc": chunk[doc_id].cast(pa.int64()),
                "n": pa.array(np.diff(at).astype(np.int64)),
                **{f"digest{k}": pa.array(np.where(empty, _U(0), d).view(np.int64)) for k, d in enumerate(digests)},
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "bitmap": pa.array(bitmaps, pa.list_(pa.int64()))})

    return docs.select(doc_id, text).mapInArrow(
        sign, "doc long, n long, digest0 long, digest1 long, prefix array<long>, bitmap array<long>")


def _similar_length(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _folded(bitmap: str, longs: Column | int) -> Column:
    """A parity bitmap as it would be with only ``longs`` words."""
    return F.transform(F.sequence(F.lit(0), longs - F.lit(1)), lambda i: F.aggregate(
        F.sequence(i, F.size(bitmap) - 1, F.lit(longs)), F.lit(0).cast("long"),
        lambda folded, k: folded.bitwiseXOR(F.get(bitmap, k))))


def _few_differ(differ: Column, n_a: str, n_b: str, percent: int) -> Column:
    return differ * (100 + percent) <= (F.col(n_a) + F.col(n_b)) * (100 - percent)


def _bitmaps_allow(a: str, b: str, n_a: str, n_b: str, percent: int) -> Column:
    differ = sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(_BITMAP_LONGS)), F.lit(0))
    return _few_differ(differ, n_a, n_b, percent)


def _with_ends(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """``pairs`` (a saved table) with the columns of ``rows`` for the nodes ``a`` and ``b``, dealt out by ``b`` once.

    Do not aggregate the result by its nodes: Spark could then no longer split the pairs of a frequent one.
    """
    ends = {"a": pairs, "b": saved(pairs.select("b").distinct())}
    first, second = (
        rows.select(F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in rows.columns if c != "node"))
        .join(bounded_broadcast(wanted), end) for end, wanted in ends.items())
    return first.join(second, "b")


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets reach the similarity.

    Texts travel to the comparison, not their sets: the hashes of a text's
    shingles take more room than the text and do not compress. The whole parity
    bitmaps first discard most pairs of long texts that share only a passage.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text_a"):
            (grams_a, at_a), (grams_b, at_b) = (shingle_sets(chunk[c], size) for c in ("text_a", "text_b"))
            common = np.array([len(np.intersect1d(grams_a[i:j], grams_b[k:m], assume_unique=True)) for i, j, k, m
                               in zip(at_a[:-1], at_a[1:], at_b[:-1], at_b[1:], strict=True)], np.int64)
            either = np.diff(at_a) + np.diff(at_b) - common
            yield chunk.select(["a", "b"]).filter(pa.array(common * 100 >= either * percent))

    longs = F.least(F.size("whole_bitmap_a"), F.size("whole_bitmap_b"))
    differ = F.aggregate(
        F.zip_with(_folded("whole_bitmap_a", longs), _folded("whole_bitmap_b", longs),
                   lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    likely = saved(_with_ends(pairs, sets.select("node", "n", "whole_bitmap"))
                   .filter(_few_differ(differ, "n_a", "n_b", percent)).select("a", "b"))
    texts = docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text).alias("text"))
    return (_with_ends(likely, texts).select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Returns ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links. A-Z
    count as a-z; words are separated by ASCII white space. A text of fewer than
    ``size`` words has its whole sequence as the only shingle. Texts without
    words, nulls included, have none and are linked with nothing. Rows that
    share an id are one node with the links of all their texts; a row without an
    id has no component.
    """
    signed = saved(_signatures(docs, doc_id, text, size, percent))
    digest = ["digest0", "digest1"]
    sets = saved(signed.filter("n > 0 AND doc IS NOT NULL").groupBy(*digest, "n")
                 .agg(F.min("doc").alias("node"), F.count("*").alias("copies"),
                      F.first("prefix").alias("prefix"), F.first("bitmap").alias("whole_bitmap"))
                 .withColumn("bitmap", _folded("whole_bitmap", _BITMAP_LONGS)))
    # Dealt out once, for the aggregation and for the join with its result.
    postings = sets.select("node", "n", F.posexplode("prefix").alias("place", "gram")).repartition("gram")
    hubs = (postings.groupBy("gram").agg(F.min(F.struct("node", "n", "place")).alias("hub"), F.count("*").alias("texts"))
            .filter("texts > 1"))
    lists = saved(postings.join(hubs, "gram"))
    bitmaps = sets.select("node", "bitmap")

    overlap = 1 + F.least(F.col("n") - 1 - F.col("place"), F.col("hub_n") - 1 - F.col("hub_place"))
    with_hub = saved(
        lists.filter("node <> hub.node").filter(_similar_length("n", "hub.n", percent))
        .groupBy(F.col("node").alias("a"), F.col("hub.node").alias("b"))
        .agg(F.first("n").alias("n"), F.first("hub.n").alias("hub_n"),
             F.min("place").alias("place"), F.min("hub.place").alias("hub_place"))
        .filter(overlap * (100 + percent) >= (F.col("n") + F.col("hub_n")) * percent)
        .join(bitmaps.select(F.col("node").alias("a"), F.col("bitmap").alias("bits_a")), "a")
        .join(bitmaps.select(F.col("node").alias("b"), F.col("bitmap").alias("bits_b")), "b")
        .filter(_bitmaps_allow("bits_a", "bits_b", "n", "hub_n", percent))
        .select("a", "b"))
    links = saved(_verified(with_hub, sets, docs, doc_id, text, size, percent))

    groups = saved(connected_components(links, "a", "b"))
    known = bounded_broadcast(groups)
    open_lists = (
        lists.filter("texts > 2").select("gram", "node", "n", F.col("hub.node").alias("hub"))
        .join(known.select(F.col("node"), F.col("component").alias("group")), "node", "left")
        .join(known.select(F.col("node").alias("hub"), F.col("component").alias("hub_group")), "hub", "left")
        .withColumns({"group": F.coalesce("group", "node"), "hub_group": F.coalesce("hub_group", "hub")})
        .join(bitmaps, "node"))
    outside = open_lists.filter("group <> hub_group").select(
        "gram", *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "group", "bitmap")))
    members = open_lists.filter("node <> hub")
    across = saved(
        members.join(outside, "gram")
        .filter("group <> other_group AND (group = hub_group OR node < other_node)")
        .filter(_similar_length("n", "other_n", percent))
        .filter(_bitmaps_allow("bitmap", "other_bitmap", "n", "other_n", percent))
        .select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct())
    links = links.union(_verified(across, sets, docs, doc_id, text, size, percent))

    groups = saved(connected_components(links, "a", "b")).withColumnRenamed("component", "reached")
    named = saved(sets.join(groups, "node", "left")
                  .select(*digest, "copies", F.coalesce("reached", "node").alias("component_id")))
    return (skewed_lookup(signed.select("doc", "n", *digest), named, digest, "copies")
            .select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "doc").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the document of the smallest id of each near-duplicate group."""
    groups = near_duplicate_groups(docs, size, percent, doc_id, text)
    repeated = saved(groups.filter(F.col(doc_id) > F.col("component_id")).select(doc_id).distinct())
    return docs.join(bounded_broadcast(repeated), doc_id, "left_anti")
