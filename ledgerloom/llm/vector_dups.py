"""Near-duplicate vectors by refining a graph of nearest neighbours (NN-descent).

Neighbour lists start from blocks of vectors that lie next to each other in
the order of random hyperplanes. Each round then compares the neighbours of
every vector with each other, since a neighbour's neighbour is likely to be one
too, and keeps the best. Slightly changed copies of a sample of vectors take part
in the search, and the share of them that find their original tells how many links
are found. Rounds go on, each with one more random order, until the share is high
enough. The copies have no part in the result.

A list holds only a few neighbours, but links do not depend on it: vectors that
links connect inside a compared block stay connected, whether or not they are
near enough for each other's lists. To count all links, the vectors of a group
are compared in blocks, and only the number of links leaves a block.
Vectors are compared only within the same label and number of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import saved
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.lookup import skewed_lookup

NEIGHBOURS = 8
ORDERS = 4
BLOCK = 256
HYPERPLANES = 48
MEMBERS = 64
MAX_ROUNDS = 30
# Vectors whose changed copies measure the recall.
AUDITED = 1000
# Vectors of a group compared with each other in one step, and rows of cosines held at once.
GROUP_BLOCK, STRIP = 4096, 512

# A pair without cosine is of one group, connected by links of other vectors.
_PAIRS = "a long, b long, cosine double"


def _unit(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _runs(batches: Iterator[pa.RecordBatch], keys: int, most: int | None = None) -> Iterator[pa.Table]:
    """Consecutive rows that agree in the first ``keys`` columns, cut after ``most`` rows."""
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:keys]]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            while a < b:
                room = b - a if most is None else most - sum(h.num_rows for h in held)
                held.append(batch.slice(a, min(room, b - a)))
                a += room
                if most is not None and sum(h.num_rows for h in held) >= most:
                    yield pa.Table.from_batches(held)
                    held = []
    if held:
        yield pa.Table.from_batches(held)


def _pairs(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b, cosine = map(np.concatenate, zip(*parts, strict=True))
    return pa.record_batch({"a": pa.array(a), "b": pa.array(b), "cosine": pa.array(cosine, from_pandas=True)})


def _chains(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups of a symmetric matrix of links, each as a chain of pairs."""
    group = np.arange(len(linked))
    while True:
        least = np.minimum(group, np.where(linked, group, len(group)).min(axis=1))
        least = least[least]
        if (least == group).all():
            break
        group = least
    order = np.argsort(group, kind="stable")
    same = group[order[1:]] == group[order[:-1]]
    return order[:-1][same], order[1:][same]


def _nearest(table: pa.Table, most: int, min_cosine: float, first_copy: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct vector of a block its nearest others, if nearer than ``worst``.

    Where that leaves out links, pairs without cosine keep their groups connected.
    Changed copies, numbered from ``first_copy``, connect nothing.
    """
    ids, first = np.unique(table["node"].to_numpy(), return_index=True)
    x = _unit(table["embedding"].combine_chunks().take(pa.array(first)))
    cosine = x @ x.T
    np.fill_diagonal(cosine, -2)
    k = min(most, len(ids) - 1)
    best = np.argpartition(-cosine, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(ids), 0), np.int64)
    value = np.take_along_axis(cosine, best, axis=1)
    row, column = np.nonzero(value > table["worst"].to_numpy()[first][:, None])
    near, value = best[row, column], value[row, column]
    real = ids < first_copy
    linked = (cosine >= min_cosine) & real & real[:, None]
    left_out = linked.copy()
    left_out[row, near] = False
    if left_out.any():
        a, b = _chains(linked)
        row, near, value = np.r_[row, a], np.r_[near, b], np.r_[value, np.full(len(a), np.nan)]
    return ids[row], ids[near], value


def _compare_runs(keys: int, most: int, nearest: int, min_cosine: float, first_copy: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for block in _runs(batches, keys, most):
            found.append(_nearest(block, nearest, min_cosine, first_copy))
            size += len(found[-1][0])
            if size > 100_000:
                yield _pairs(found)
                found, size = [], 0
        if found:
            yield _pairs(found)
    return run


def _best(pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Neighbour lists: the nearest vectors of each one, how near the last one is, and all found of its group."""
    known = F.when(F.col("cosine").isNotNull(), F.struct("cosine", "b"))
    near = F.slice(F.sort_array(F.collect_set(known), asc=False), 1, NEIGHBOURS)
    linked = F.collect_set(F.when(F.col("cosine").isNull() | (F.col("cosine") >= min_cosine), F.col("b")))
    return (pairs.groupBy("a").agg(near.alias("near"), linked.alias("linked"))
            .withColumn("worst", F.when(F.size("near") == NEIGHBOURS, F.element_at("near", -1)["cosine"]).otherwise(-2.0)))


def _near_in_order(nodes: DataFrame, turns: range, min_cosine: float, first_copy: int) -> DataFrame:
    """Pairs from blocks of vectors that lie next to each other in random orders, one for each turn."""
    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _runs(iter([batch]), 1):
                x = _unit(block["embedding"].combine_chunks())
                for k in turns:
                    planes = np.random.default_rng(k).normal(size=(x.shape[1], HYPERPLANES))
                    side = (x @ planes > 0) @ (1 << np.arange(HYPERPLANES - 1, -1, -1, dtype=np.int64))
                    yield from block.append_column("turn", pa.array(np.full(len(x), k, np.int32))).append_column(
                        "side", pa.array(side)).select(["turn", "label", "size", "side", "node", "embedding"]).to_batches()

    keys = ["turn", "label", "size", "side"]
    return (
        nodes.select("size", "label", "node", "embedding")
        .mapInArrow(order, "turn int, label long, size long, side long, node long, embedding array<double>")
        .withColumn("worst", F.lit(-2.0))
        .repartitionByRange(*keys, "node").sortWithinPartitions(*keys, "node")
        .select("turn", "label", "size", "node", "embedding", "worst")
        .mapInArrow(_compare_runs(3, BLOCK, NEIGHBOURS, min_cosine, first_copy), _PAIRS))


def _refined(lists: DataFrame, nodes: DataFrame, min_cosine: float, first_copy: int) -> DataFrame:
    """Pairs of the lists, and from comparing all vectors that have a neighbour in common or are in each other's lists."""
    links = lists.select("a", F.explode("near").alias("to")).select("a", "to.*")
    met = (links.select(F.col("a").alias("centre"), F.col("b").alias("node"))
           .union(links.select(F.col("b").alias("centre"), F.col("a").alias("node")))
           .union(lists.select(F.col("a").alias("centre"), F.col("a").alias("node"))).distinct())
    # Popular centres are cut into blocks of random members, which ranges spread over tasks.
    found = (met.join(nodes.select("node", "embedding"), "node")
             .join(lists.select(F.col("a").alias("node"), "worst"), "node")
             .withColumn("turn", F.xxhash64("node", "centre"))
             .repartitionByRange("centre", "turn").sortWithinPartitions("centre", "turn")
             .select("centre", "node", "embedding", "worst")
             .mapInArrow(_compare_runs(1, MEMBERS, NEIGHBOURS // 2, min_cosine, first_copy), _PAIRS))
    return links.select("a", "b", "cosine").union(found)


def _changed_copies(nodes: DataFrame, min_cosine: float, first_copy: int) -> tuple[DataFrame, DataFrame]:
    """Copies of a sample of vectors, only just near enough to be linked; and the original of each copy."""
    random, copies, originals = np.random.default_rng(0), [], []
    sample = nodes.orderBy(F.xxhash64("label", "embedding"), "node").limit(AUDITED)
    for k, row in enumerate(sample.select("size", "label", "node", "embedding").collect(), first_copy):
        x = _unit(pa.array([row.embedding]))[0]
        aside = random.normal(size=len(x)) if len(x) > 1 else np.zeros(1)
        aside -= aside @ x * x
        cosine = min_cosine + random.uniform(0.01, 0.5) * (1 - min_cosine)
        copy = cosine * x + np.sqrt(1 - cosine ** 2) * aside / (np.linalg.norm(aside) or 1)
        copies.append((row.size, row.label, k, copy.tolist()))
        originals.append((k, row.node))
    create = nodes.sparkSession.createDataFrame
    return (create(copies, "size long, label long, node long, embedding array<double>"),
            create(originals, "copy long, original long"))


def _count_links(nodes: DataFrame, groups: DataFrame, min_cosine: float) -> DataFrame:
    """Number of vectors (copies included) that each node of a group is linked with."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("blocks"), F.count("*").alias("n"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    rows = (skewed_lookup(groups, saved(sizes), ["component"]).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .join(nodes.select("node", "embedding", "copies"), "node")
            .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "own", "node", "copies", "embedding"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs(batches, 3):
            own, node, copies = (block[c].to_numpy() for c in ("own", "node", "copies"))
            first = own == own[0]
            same = bool(first.all())
            # The other block of the pair may be empty.
            if same and block["low"][0].as_py() != block["high"][0].as_py():
                continue
            x = _unit(block["embedding"].combine_chunks())
            here, there = np.flatnonzero(first), np.flatnonzero(first if same else ~first)
            others, totals = x[there], np.zeros(len(node), np.int64)
            for rows in np.split(here, range(STRIP, len(here), STRIP)):
                linked = x[rows] @ others.T >= min_cosine
                totals[rows] += linked @ copies[there]
                if not same:
                    totals[there] += linked.T @ copies[rows]
            if same:
                totals -= copies
            yield pa.record_batch({"node": pa.array(node), "links": pa.array(totals.astype(np.int64))})

    keys = ["component", "low", "high"]
    return (rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(count, "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))


def _share_found(lists: DataFrame, originals: DataFrame, groups: DataFrame, min_cosine: float) -> float:
    """Share of the changed copies that have found their original or another vector of its group."""
    if not originals.take(1):
        return 1.0
    near = (lists.join(F.broadcast(originals), F.col("a") == F.col("copy"))
            .select("copy", "original", F.explode("near").alias("to")).filter(F.col("to.cosine") >= min_cosine)
            .select("copy", "original", F.col("to.b").alias("found")))
    # At most NEIGHBOURS rows for each copy.
    ends = F.broadcast(near.select(F.col("original").alias("node")).union(near.select("found")).distinct())
    known = F.broadcast(groups.join(ends, "node", "left_semi"))
    same = F.coalesce("of_original", "original") == F.coalesce("of_found", "found")
    found = (near.join(known.select(F.col("node").alias("original"), F.col("component").alias("of_original")), "original", "left")
             .join(known.select(F.col("node").alias("found"), F.col("component").alias("of_found")), "found", "left")
             .filter(same).select("copy").distinct().count())
    return found / originals.count()


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98, min_recall: float = 0.97,
                           vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Vectors of equal label are linked if their cosine, in double precision, is at
    least ``min_cosine``. ``component_id`` is the smallest id that links reach,
    and ``kept`` marks the vector that has it. Vectors that are null, empty, zero
    or hold null or non-finite values, and those without label, have no links.
    Rows that repeat an id count as vectors of their own with the same name.
    Raises an error if less than ``min_recall`` of the links that it knows of are found.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    named = vectors.select(F.col(vec_id).cast("long").alias("vec"), F.col(label).cast("long").alias("label"),
                           F.col(embedding).cast("array<double>").alias("embedding"))
    nodes = saved(named.filter("vec IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0")
                  .filter(finite & F.exists("embedding", lambda v: v != 0))
                  .groupBy("label", "embedding").agg(F.min("vec").alias("node"), F.count("*").alias("copies"))
                  .withColumn("size", F.size("embedding").cast("long")))
    first_copy = (nodes.agg(F.max("node")).first()[0] or 0) + 1
    copies, originals = _changed_copies(nodes, min_cosine, first_copy)
    searched = nodes.select("size", "label", "node", "embedding").union(copies)
    real = (F.col("a") < first_copy) & (F.col("b") < first_copy)
    lists = saved(_best(_near_in_order(searched, range(ORDERS), min_cosine, first_copy), min_cosine))
    known_links = lists.select("a", F.explode("linked").alias("b")).filter(real)
    for turn in range(MAX_ROUNDS):
        pairs = _refined(lists, searched, min_cosine, first_copy)
        if turn:
            pairs = pairs.union(_near_in_order(searched, range(ORDERS + turn, ORDERS + turn + 1), min_cosine, first_copy))
        lists = saved(_best(pairs, min_cosine))
        links = known_links.union(lists.select("a", F.explode("linked").alias("b")).filter(real))
        groups = saved(connected_components(links, "a", "b"))
        known_links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        share = _share_found(lists, originals, groups, min_cosine)
        if share >= min_recall:
            break
    else:
        raise RuntimeError(f"only {share:.2%} of the links were found in {MAX_ROUNDS} rounds, {min_recall:.2%} are wanted")
    counted = _count_links(nodes, groups, min_cosine)
    found = saved(nodes.join(groups, "node", "left").join(counted, "node", "left")
                  .select("label", "embedding", "copies", F.coalesce("component", "node").alias("component"),
                          (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    component = F.coalesce("component", "vec")
    return (skewed_lookup(named, found, ["label", "embedding"], "copies")
            .select(F.col("vec").alias(vec_id), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("vec") == component).alias("kept")))
