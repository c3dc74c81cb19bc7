"""The prefix tree of conversations, and what sharing common beginnings saves.

Conversations that begin with the same turns share a path from the root. Sums
over subtrees come from an Euler tour: each node has an arc that enters it and
one that leaves it, and each arc knows the next one. Ranking this list gives for
each arc the sum of the weights from it to the end of the tour; the sum over a
subtree is the difference between its two arcs.

No step needs a conversation, a node's children or the tour in one task:
conversations are numbered in stretches of turns, siblings are linked in chunks,
and the list is ranked by jumps between arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import saved
from ledgerloom.operators.ordered import neighbours, with_chunks
from ledgerloom.operators.rounds import save_round

# Turn numbers to a stretch.
STRETCH = 1024
# One in so many list items is kept at each level, and lists of at most so many items are ranked in one task.
KEPT_ITEMS = 8
SHORT_LIST = 20_000
_SUMS = ("leaves", "saved")


def _upto(stretch: list[str], *order: str | Column):
    return Window.partitionBy(*stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(order: str):
    return Window.partitionBy("conv_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (1 for the first turn), ``role``, ``text`` and ``_stretch`` of each turn.

    Turns are ordered by ``turn``, null first, then by role and text. A null role or text is empty.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
                        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(np.iinfo(np.int64).min)).alias("_stretch"))
    place = F.count("*").over(_upto(["conv_id", "_stretch"], F.col("turn").asc_nulls_first(), "role", "text"))
    earlier = rows.groupBy("conv_id", "_stretch").agg(F.count("*").alias("n")).select(
        "conv_id", "_stretch", F.coalesce(F.sum("n").over(_before("_stretch")), F.lit(0)).alias("earlier"))
    return (rows.withColumn("place", place).join(earlier, ["conv_id", "_stretch"])
            .select("conv_id", (F.col("earlier") + F.col("place")).alias("depth"), "role", "text", "_stretch"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with a 128-bit digest of its conversation up to it (``a``, ``b``) and up to the turn before.

    The digest joins the hashes of all turns with their places by exclusive or,
    so that stretches of a conversation can be joined too.
    """
    hashed = saved(numbered_turns(turns).select(
        "conv_id", "depth", "_stretch", F.octet_length("text").cast("long").alias("size"),
        F.xxhash64("depth", "role", "text").alias("hash_a"), F.xxhash64("text", "depth", F.lit(1), "role").alias("hash_b")))
    upto = _upto(["conv_id", "_stretch"], "depth")
    inside = hashed.withColumns({k: F.bit_xor(f"hash_{k}").over(upto) for k in "ab"})
    earlier = (hashed.groupBy("conv_id", "_stretch").agg(*(F.bit_xor(f"hash_{k}").alias(k) for k in "ab"))
               .select("conv_id", "_stretch", *(F.coalesce(F.bit_xor(k).over(_before("_stretch")), F.lit(0)).alias(f"earlier_{k}")
                                                for k in "ab")))
    whole = {k: F.col(k).bitwiseXOR(F.col(f"earlier_{k}")) for k in "ab"}
    return inside.join(earlier, ["conv_id", "_stretch"]).select(
        "conv_id", "depth", "size", *(c.alias(k) for k, c in whole.items()),
        *(c.bitwiseXOR(F.col(f"hash_{k}")).alias(f"parent_{k}") for k, c in whole.items()))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 digest of the comma-joined ids of each node; rows come sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in ("depth", "a", "b")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        ids, done = batch["conv_id"].to_pylist(), []
        for first, end in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            text = ",".join(map(str, ids[first:end])).encode()
            if (key := tuple(keys[:, first].tolist())) == node:
                digest.update(b"," + text)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text)
        if done:
            yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["depth", "a", "b", "ends_sha256"])


def _ranked(rows: DataFrame, sums: tuple[str, ...]) -> DataFrame:
    """``list_sums`` of a short list, in one task."""
    def run(table: pa.Table) -> pa.Table:
        item = table["item"].to_numpy()
        order = np.argsort(item)
        following = table["following"].fill_null(-1).to_numpy()[order]
        place = np.where(following < 0, len(item), np.searchsorted(item[order], following))
        totals = np.vstack([np.stack([table[c].to_numpy()[order] for c in sums], axis=1), np.zeros((1, len(sums)), np.int64)])
        place = np.append(place, len(item))
        while (place < len(item)).any():
            totals, place = totals + totals[place], place[place]
        return pa.table({"item": item[order], **{c: totals[:-1, k] for k, c in enumerate(sums)}})

    return rows.withColumn("list", F.lit(0)).groupBy("list").applyInArrow(run, ", ".join(f"{c} long" for c in ("item", *sums)))


def list_sums(links: DataFrame, sums: tuple[str, ...], level: int = 0) -> DataFrame:
    """The sums of some columns from each item of a linked list to its end.

    ``links`` has ``item``, ``following`` (null at the end) and the columns. Some
    items, chosen by hash, are kept. From each item, pointers double their reach
    until they meet a kept item or the end. The kept items are a shorter list, which
    is ranked in the same way; what follows a kept item is then known to all others.
    """
    columns = ["item", "following", *sums]
    rows = save_round(links.select(*columns))
    if rows.count() <= SHORT_LIST:
        return _ranked(rows, sums)

    def kept(item: str) -> Column:
        return F.pmod(F.xxhash64(item, F.lit(level)), F.lit(KEPT_ITEMS)) == 0

    arrived = F.col("following").isNull() | kept("following")
    while (moving := rows.filter(~arrived)).limit(1).count():
        ahead = rows.select(F.col("item").alias("following"), F.col("following").alias("next"),
                            *(F.col(c).alias(f"next_{c}") for c in sums))
        moved = save_round(moving.join(ahead, "following").select(
            "item", F.col("next").alias("following"), *((F.col(c) + F.col(f"next_{c}")).alias(c) for c in sums)))
        rows = save_round(rows.filter(arrived).unionByName(moved))
    ends = save_round(list_sums(rows.filter(kept("item")), sums, level + 1))
    after = ends.select(F.col("item").alias("following"), *(F.col(c).alias(f"next_{c}") for c in sums))
    others = (rows.filter(~kept("item")).join(after, "following", "left")
              .select("item", *((F.col(c) + F.coalesce(f"next_{c}", F.lit(0))).alias(c) for c in sums)))
    return ends.unionByName(others)


def _nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes with a number ``node`` and that of their parent."""
    prefixes = saved(_prefixes(turns))
    nothing = {k: F.lit(0).cast("long").alias(k) for k in ("depth", "size", "a", "b")}
    roots = conversations.select("conv_id", *nothing.values())
    keys = ["depth", "a", "b"]
    members = prefixes.unionByName(roots, allowMissingColumns=True)
    last = members.groupBy("conv_id").agg(F.max(F.struct(*keys)).alias("end")).select("conv_id", "end.*")
    digests = (last.repartition(*keys).sortWithinPartitions(*keys, "conv_id")
               .mapInArrow(_digest_ids, "depth long, a long, b long, ends_sha256 string"))
    nodes = (members.groupBy(*keys).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("size").alias("size"),
        F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"))
        .join(digests, keys, "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))))
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return saved(nodes.join(parents, ["depth", "parent_a", "parent_b"], "left"))


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the Euler tour: the item 2 * node enters a node, the next number leaves it."""
    siblings = (neighbours(with_chunks(nodes.filter("parent IS NOT NULL").select("node", "parent"), "node"), "parent", "node", ["node"])
                .select("node", F.col("_next.node").alias("sibling")))
    enter, leave = (lambda c: F.col(c) * 2), (lambda c: F.col(c) * 2 + 1)
    arcs = nodes.join(siblings, "node", "left").select(F.explode(F.array(
        F.struct(enter("node").alias("item"), F.coalesce(enter("first_child"), leave("node")).alias("following"),
                 F.col("first_child").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved")),
        F.struct(leave("node").alias("item"), F.coalesce(enter("sibling"), leave("parent")).alias("following"),
                 F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")))).alias("arc"))
    return arcs.select("arc.*")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may add ids of conversations without turns. Rows without a ``conv_id`` are left
    out. Repeated rows are turns of their own. Without conversations there are no rows.

    Returns ``conv_id`` (the smallest member's) and ``depth``, which name a node,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes
    without children in the subtree), ``saved_bytes`` (text that the members of the
    subtree's nodes need not repeat) and ``ends_sha256`` (digest of the ids of the
    members that end here, in order and joined by commas).
    """
    turns = turns.filter("conv_id IS NOT NULL")
    ids = [d.select("conv_id").filter("conv_id IS NOT NULL") for d in (turns, conversations) if d is not None]
    nodes = _nodes(turns, reduce(DataFrame.union, ids).distinct())
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children"), F.min("node").alias("first_child"))
    nodes = saved(nodes.join(children.withColumnRenamed("parent", "node"), "node", "left"))
    sums = saved(list_sums(_tour(nodes), _SUMS))
    # A number shifted by one bit is that of the node; the last bit tells its arcs apart.
    sign = 1 - 2 * (F.col("item") % 2)
    below = (sums.groupBy(F.shiftright("item", 1).alias("node"))
             .agg(*(F.sum(F.col(c) * sign).alias(c) for c in _SUMS)))
    return nodes.join(below, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"), "ends_sha256")
