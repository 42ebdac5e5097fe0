"""Graph jobs: the best chain through block links, and address clusters.

Both iterate joins until a fixpoint. Every round is stored below the session's
checkpoint folder, so lineage stays short and a lost executor recomputes one
round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.sinks.storage import stored


def _persist_round(df: DataFrame) -> DataFrame:
    return stored(df, "graph")


def main_chain(headers: DataFrame) -> DataFrame:
    """Depth of every block and whether it lies on the best chain.

    ``headers`` holds ``(block_id, height, prev_hash)`` of decodable blocks.
    Depth (blocks on the path back to a block without a known parent) is
    found by pointer jumping: each round doubles how far every block looks
    back, so a chain of length n needs about log2(n) joins. The main chain is
    the ancestor set of the deepest tip (ties: higher tip height, then smaller
    hash), grown with the saved jump tables, again in log2(n) joins.
    """
    blocks = headers.groupBy("block_id").agg(F.min("height").alias("height"),
                                             F.first("prev_hash").alias("prev_hash"))
    known = blocks.select(F.col("block_id").alias("prev_hash"))
    nodes = blocks.join(known.withColumn("_has", F.lit(True)), "prev_hash", "left").select(
        "block_id", "height", F.when(F.col("_has"), F.col("prev_hash")).alias("jump"),
        F.lit(1).cast("bigint").alias("acc"))
    nodes = _persist_round(nodes)
    levels = []
    while True:
        level = nodes.select("block_id", "jump").where(F.col("jump").isNotNull())
        if level.limit(1).count() == 0:
            break
        levels.append(level)
        ahead = nodes.select(F.col("block_id").alias("jump"), F.col("jump").alias("jump2"),
                             F.col("acc").alias("acc2"))
        step = nodes.join(ahead, "jump", "left")
        nodes = _persist_round(step.select(
            "block_id", "height",
            F.when(F.col("jump").isNotNull(), F.col("jump2")).alias("jump"),
            (F.col("acc") + F.coalesce(F.col("acc2"), F.lit(0))).alias("acc")))
    depth = nodes.select("block_id", "height", F.col("acc").alias("depth"))
    tip = depth.orderBy(F.col("depth").desc(), F.col("height").desc(), F.col("block_id")).limit(1)
    on_main = tip.select("block_id")
    # after level j the set holds the ancestors at distances [0, 2^(j+1)); each
    # round adds the next, disjoint range, so no de-duplication is needed
    for level in levels:
        up = on_main.join(level, "block_id").select(F.col("jump").alias("block_id"))
        on_main = _persist_round(on_main.unionByName(up))
    flagged = depth.join(on_main.withColumn("main", F.lit(True)), "block_id", "left")
    return flagged.select("block_id", "height", "depth",
                          F.coalesce(F.col("main"), F.lit(False)).alias("main"))


def rooted(links: DataFrame) -> DataFrame:
    """``(node, root, depth)`` in the forest ``links(node, parent)``; each node is listed once.

    A node without a listed parent, or that is its own, is a root of depth 0.
    Nodes whose parents lead into a ring have no root: ``root`` and ``depth`` are NULL.
    Each round doubles how far the nodes still on their way have looked up, and
    those that have arrived take no part in later joins.
    """
    known = links.select(F.col("node").alias("parent"), F.lit(True).alias("inner"))
    inner = F.coalesce(F.col("inner") & (F.col("node") != F.col("parent")), F.lit(False))
    state = _persist_round(links.join(known, "parent", "left").select(
        "node", F.when(inner, F.col("parent")).otherwise(F.col("node")).alias("root"),
        inner.cast("bigint").alias("depth"), inner.alias("on_way")))
    nodes, reach = state.count(), 1
    while not (moving := state.where("on_way")).isEmpty():
        if reach > nodes:  # further up than there are nodes
            lost = moving.select("node", F.lit(None).cast(state.schema["root"].dataType).alias("root"),
                                 F.lit(None).cast("bigint").alias("depth"), "on_way")
            return state.where("not on_way").unionByName(lost).drop("on_way")
        reach *= 2
        above = state.select(F.col("node").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"),
                             F.col("on_way").alias("further"))
        moved = moving.join(above, "root").select(
            "node", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("further").alias("on_way"))
        state = _persist_round(state.where("not on_way").unionByName(moved))
    return state.drop("on_way")


def followed(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Every ``node`` on the paths that lead from ``starts(node)`` along ``links(node, next)``.

    A node has one link at most, and paths neither meet nor form rings. Each
    round doubles how far links reach, so their number grows with the logarithm
    of the longest path.
    """
    reached = _persist_round(starts.select("node"))
    jumps = _persist_round(links.select("node", "next"))
    while not jumps.isEmpty():
        reached = _persist_round(reached.unionByName(reached.join(jumps, "node").select(F.col("next").alias("node"))))
        ahead = jumps.select(F.col("node").alias("next"), F.col("next").alias("after"))
        jumps = _persist_round(jumps.join(ahead, "next").select("node", F.col("after").alias("next")))
    return reached


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph, as ``(node, component)``.

    ``edges`` holds ``(a, b)``; the component is its smallest node. Edges with
    a null end are ignored, self-links only name a node.

    Each round contracts the graph: every node moves to the neighbour (or
    itself) with the smallest hash, links are rewritten to the new nodes, and
    links inside one node vanish. The hash differs per round, so the number of
    nodes falls by a constant factor whatever their order or the graph's
    diameter: rounds grow with the logarithm of the largest component. Every
    join meets a table with one row per node, a shape skew handling splits.
    """
    return _components(edges)[0]


def _components(edges: DataFrame) -> tuple[DataFrame, int]:
    """The components and how many rounds they took."""
    pairs = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = _persist_round(pairs.select("a").unionByName(pairs.select(F.col("b").alias("a"))).distinct())
    links = _persist_round(pairs.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    moves = []
    while not links.isEmpty():
        rank = lambda c, salt=len(moves): F.struct(F.xxhash64(F.lit(salt), c).alias("h"), F.col(c).alias("n"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(rank("b")).alias("r"))
        moved = _persist_round(best.select("a", F.least("r", rank("a"))["n"].alias("to")))
        half = links.join(moved, "a").select(F.col("to").alias("a2"), F.col("b").alias("a"))
        ends = half.join(moved, "a").select("a2", F.col("to").alias("b2")).where("a2 != b2")
        links = _persist_round(ends.select(F.least("a2", "b2").alias("a"),
                                           F.greatest("a2", "b2").alias("b")).distinct())
        moves.append(moved)
    if not moves:
        return nodes.select(F.col("a").alias("node"), F.col("a").alias("component")), 0
    # undo the contraction: a node's final place is the final place of where it moved
    place = moves[-1]
    for moved in reversed(moves[:-1]):
        later = place.select(F.col("a").alias("to"), F.col("to").alias("end"))
        place = _persist_round(moved.join(later, "to", "left").select("a", F.coalesce("end", "to").alias("to")))
    smallest = _persist_round(place.groupBy("to").agg(F.min("a").alias("component")))
    found = place.join(smallest, "to").select("a", "component")
    return nodes.join(found, "a", "left").select(
        F.col("a").alias("node"), F.coalesce("component", "a").alias("component")), len(moves)


def address_owners(memberships: DataFrame) -> DataFrame:
    """``(node, component)``: addresses that share a transaction's inputs are connected.

    ``memberships`` holds ``(tx_id, address)``: one row per input address of a
    transaction. Rather than pairing addresses, each one is linked to the
    smallest address of its transaction.
    """
    rows = _persist_round(memberships.where(F.col("address").isNotNull()).distinct())
    first = rows.groupBy("tx_id").agg(F.min("address").alias("b"))
    links = rows.join(first, "tx_id").select(
        F.col("address").alias("a"), "b")
    return connected_components(links)


def address_clusters(memberships: DataFrame) -> DataFrame:
    """Every address of ``memberships`` with its cluster and the cluster's size."""
    labels = _persist_round(address_owners(memberships))
    sizes = labels.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("address"),
                                                  F.col("component").alias("cluster"), "cluster_size")
