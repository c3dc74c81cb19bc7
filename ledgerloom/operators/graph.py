"""Iterative graph operators on DataFrames: connected components and pointer chasing.

Both run a short driver-side loop of distributed joins. Each round's result is
written to the session's shared checkpoint folder, which cuts the lineage
(so the plan does not grow with the number of rounds) and lets a lost
executor be recovered from the last round instead of from the start. The
driver only sees one count per round, never the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.rounds import save_round


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph given as an edge list.

    Returns ``(node, component)`` with ``component`` the smallest node id of
    the node's component, for every node that appears in an edge. Each round
    takes the smallest label among a node's neighbours, then shortcuts every
    label to its own label (pointer jumping), which makes the number of rounds
    grow with the logarithm of the component diameter rather than with it.
    Runs until no label changes.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    und = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    und = save_round(und)
    labels = save_round(
        und.groupBy("u").agg(F.min("v").alias("m"))
        .select(F.col("u").alias("node"), F.least("u", "m").alias("label")))
    while True:
        neighbour = (und.join(labels.select(F.col("node").alias("v"), F.col("label").alias("nl")), "v")
                     .groupBy("u").agg(F.min("nl").alias("nl")))
        hooked = (labels.join(neighbour, labels.node == neighbour.u, "left")
                  .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        target = hooked.select(F.col("node").alias("t"), F.col("label").alias("tl"))
        jumped = save_round(
            hooked.join(target, hooked.label == target.t, "left")
            .select("node", F.least("label", F.coalesce("tl", "label")).alias("label")))
        changed = (jumped.join(labels.select("node", F.col("label").alias("old")), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def chase_pointers(pointers: DataFrame, node: str = "node", nxt: str = "next") -> DataFrame:
    """Follow a functional graph (each node has at most one ``next``) to its end.

    Returns ``(node, last, steps, on_cycle)``: ``last`` is the node reached by
    following ``next`` until a node without one (``steps`` edges away). Nodes
    whose walk never ends get null ``last``/``steps``; among those,
    ``on_cycle`` marks the nodes that lie on the cycle itself (the rest lead
    into one). Uses pointer doubling: after round ``i`` every pointer has
    jumped ``2**i`` steps, so a chain of length ``n`` takes ``log2(n)`` rounds.
    """
    p = pointers.select(F.col(node).alias("node"), F.col(nxt).alias("next"))
    state = save_round(p.select(
        "node",
        F.coalesce("next", "node").alias("ptr"),
        F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("steps"),
        F.col("next").isNull().alias("done")))
    n_done = state.filter("done").count()
    while True:
        hop = state.select(F.col("node").alias("p_node"), F.col("ptr").alias("p_ptr"),
                           F.col("steps").alias("p_steps"), F.col("done").alias("p_done"))
        nxt_state = save_round(
            state.join(hop, state.ptr == hop.p_node, "left")
            .select("node",
                    F.when(F.col("done"), F.col("ptr")).otherwise(F.col("p_ptr")).alias("ptr"),
                    F.when(F.col("done"), F.col("steps"))
                    .otherwise(F.col("steps") + F.col("p_steps")).alias("steps"),
                    (F.col("done") | F.col("p_done")).alias("done")))
        new_done = nxt_state.filter("done").count()
        state = nxt_state
        if new_done == n_done:
            break
        n_done = new_done
    # Walks that never end: find the cycle nodes as the stable image of the
    # jumping pointers (tail nodes drop out of the image as jumps grow).
    open_walks = save_round(p.join(state.filter(~F.col("done")).select("node"), "node"))
    image = save_round(open_walks.select(F.col("next").alias("node")).distinct())
    size = image.count()
    step = open_walks.select(F.col("node").alias("src"), F.col("next").alias("dst"))
    while size:
        moved = save_round(
            image.join(step, image.node == step.src).select(F.col("dst").alias("node")).distinct())
        moved_size = moved.count()
        image = moved
        if moved_size == size:
            break
        size = moved_size
    cycle = image.select("node", F.lit(True).alias("on_cycle"))
    return (state.join(cycle, "node", "left")
            .select("node",
                    F.when(F.col("done"), F.col("ptr")).alias("last"),
                    F.when(F.col("done"), F.col("steps")).alias("steps"),
                    F.coalesce("on_cycle", F.lit(False)).alias("on_cycle")))
