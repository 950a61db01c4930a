"""Connected components of a graph held as a table of edges, by randomised contraction.

Each round every node picks, among itself and its neighbours, the node that
comes first in an order drawn anew for the round; nodes that picked the same
one merge, and only edges between different merged nodes live on.  The number
of nodes falls by a constant factor per round whatever the shape of the graph,
so long chains settle in about log(n) rounds and the rounds together read
little more than the first one.  (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020.)

Every grouping is a minimum, which Spark pre-aggregates on the map side, so a
node on a third of all edges is one partial row per task.  What a round leaves
is written to the shared working folder: plans stay short, a lost executor
recomputes one round at most, and both inputs of a join are plain exchanges,
whose skewed partitions adaptive execution can split.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def connected_components(edges: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """(node, component) for every node on an edge; component is the smallest node reachable.

    Edges run both ways and may repeat.  An edge to the node itself keeps that node in
    the result; an edge with a NULL end links nothing and is left out.
    """
    pairs = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    live = stored(pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "edges")
    picks: list[DataFrame] = []
    for turn in count():
        picked = stored(_pick(live, turn), "picks")
        picks.append(picked)
        ends = (
            live.where("u <> v")
            .join(picked.select(F.col("node").alias("u"), F.col("pick").alias("a")), "u")
            .join(picked.select(F.col("node").alias("v"), F.col("pick").alias("b")), "v")
        )
        live = stored(ends.where("a <> b").select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct(), "edges")
        if live.isEmpty():
            break
    merged = picks.pop()
    while picks:
        later = merged.select(F.col("node").alias("pick"), F.col("pick").alias("later"))
        merged = picks.pop().join(later, "pick", "left").select("node", F.coalesce("later", "pick").alias("pick"))
    merged = stored(merged, "merged")
    smallest = stored(merged.groupBy("pick").agg(F.min("node").alias("component")), "smallest")
    return merged.join(smallest, "pick").select("node", "component")


def attribute_components(pairs: DataFrame, node: str = "node", attr: str = "attr") -> DataFrame:
    """(node, component) where nodes that share a value of ``attr`` are linked, transitively.

    Each value links its nodes to the smallest of them, so a value shared by many nodes
    gives one edge per node.  NULL attributes link nothing, and a node with nothing else
    is left out.
    """
    held = pairs.select(F.col(node).alias("n"), F.col(attr).alias("a")).where("n IS NOT NULL AND a IS NOT NULL")
    held = stored(held.distinct(), "held")
    first = stored(held.groupBy("a").agg(F.min("n").alias("first")), "first")
    return connected_components(held.join(first, "a"), "n", "first").withColumnRenamed("node", node)


def _pick(edges: DataFrame, turn: int) -> DataFrame:
    """(node, pick): the first of each node's closed neighbourhood in this round's order."""

    def ranked(name: str) -> Column:
        return F.struct(F.xxhash64(F.lit(turn), F.col(name)).alias("rank"), F.col(name).alias("node"))

    both = edges.select("u", ranked("v").alias("v")).unionByName(edges.select(F.col("v").alias("u"), ranked("u").alias("v")))
    return both.groupBy("u").agg(F.min("v").alias("near")).select(
        F.col("u").alias("node"), F.least("near", ranked("u"))["node"].alias("pick")
    )
