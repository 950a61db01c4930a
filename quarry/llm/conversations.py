"""Prefix trie of conversations: which openings they share, and what storing each opening once would save.

A node stands for all conversations that begin with the same turns.  It is known
by a hash of those turns, each bound to its place, so a node needs no pointers:
conversations meet in a node by grouping.

Totals over subtrees are rolled up by centroid decomposition, since going from
the leaves to the root level by level would take as many steps as the longest
conversation has turns.  The node below which more than half of a component
lies, while no child of it holds as much, is the component's centroid.  What lies
below it is added up and passed to all nodes between it and the component's top at
once.  Then the component falls apart: into what is above the centroid and one
component for each child, each with half the weight at most.  Components small
enough for one task are summed there, many at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.frames import column
from quarry.session import stored

#: Nodes of a component that one task sums.
_SMALL = 1 << 12
_VALUES = ["n_leaves", "saved_tokens"]
_HASHES = ["hash", "check"]


def number_turns(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, place, role, text): the turns of each conversation numbered from 1.

    They are ordered by ``turn``, NULL first, then by role and text, so repeated turn numbers
    always give the same order.  A NULL role or text becomes empty; a row with a NULL id is
    left out.  Rows are sorted into ranges, so a conversation of any length is spread over tasks.
    """
    rows = turns.where(column(id).isNotNull()).select(
        column(id).alias("conv_id"), column(turn).alias("turn"), *[F.coalesce(column(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    ranged = stored(rows.repartitionByRange("conv_id", *order).withColumn("piece", F.spark_partition_id()), "turn-ranges")
    pieces = ranged.groupBy("conv_id", "piece").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    # Only a conversation that goes on in a later range has turns before it there.
    later = pieces.withColumn("before", F.sum("n").over(before)).where("before IS NOT NULL").select("conv_id", "piece", "before")
    own = F.row_number().over(Window.partitionBy("conv_id", "piece").orderBy(*order))
    numbered = ranged.withColumn("own", own).join(later, ["conv_id", "piece"], "left")
    return numbered.select("conv_id", (F.col("own") + F.coalesce("before", F.lit(0))).cast("long").alias("place"), "role", "text")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, small: int = _SMALL, **names: str) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all conversations, and where each conversation ends in it.

    Nodes: ``node``, ``conv_id`` (the smallest that begins so), ``depth`` (its number of turns),
    ``parent_conv_id`` (the parent's ``conv_id``; NULL for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children below it, itself included) and
    ``saved_tokens`` (bytes of text that its subtree repeats: for each node those of its last
    text, once for every conversation but one).  Ends: ``node``, ``conv_id``.

    ``turns`` are as for ``number_turns``, to which ``names`` go.  ``conversations`` has the ids
    of those that count even without a turn; they end in the root.  Turns are equal if role and
    text are.  Without any conversation there are no nodes.
    """
    held = _prefixes(number_turns(turns, **names), conversations)
    nodes = held.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.first("size").alias("size"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    nodes = stored(nodes, "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = stored(
        nodes.select(
            "*", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")
        ),
        "trie-nodes",
    )
    totals = roll_up(nodes.select("node", "parent", "conv_id", "depth", "weight", "n_leaves", "saved_tokens"), held, small)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(parents, "parent", "left")
    ends = held.where("depth = length").select("node", "conv_id")
    return nodes.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, node, parent, size, length): every beginning of every conversation, the empty one included."""
    # Of each turn two hashes, bound to its place; a beginning is known by those of its turns taken together.
    hashes = [F.xxhash64(F.lit(seed), "place", "role", "text").alias(name) for seed, name in enumerate(_HASHES)]
    hashed = turns.select("conv_id", "place", F.octet_length("text").cast("long").alias("size"), *hashes)
    ranged = stored(hashed.repartitionByRange("conv_id", "place").withColumn("piece", F.spark_partition_id()), "turn-hashes")
    so_far = Window.partitionBy("conv_id", "piece").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranged.groupBy("conv_id", "piece").agg(F.max("place").alias("last"), *[F.bit_xor(h).alias(h) for h in _HASHES])
    pieces = pieces.select(
        "conv_id", "piece", F.max("last").over(Window.partitionBy("conv_id")).alias("length"),
        *[F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"{h}_before") for h in _HASHES],
    )
    with_turn = [F.col(f"{h}_before").bitwiseXOR(F.bit_xor(h).over(so_far)) for h in _HASHES]
    turned = ranged.join(pieces, ["conv_id", "piece"]).withColumns({f"{h}_with": x for h, x in zip(_HASHES, with_turn, strict=True)})
    turned = turned.select(
        "conv_id", F.col("place").alias("depth"), _node(*[F.col(f"{h}_with") for h in _HASHES]).alias("node"),
        _node(*[F.col(f"{h}_with").bitwiseXOR(F.col(h)) for h in _HASHES]).alias("parent"), "size", "length",
    )
    lengths = pieces.select("conv_id", "length").distinct()
    if conversations is not None:
        named = conversations.select(F.col(conversations.columns[0]).alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        lengths = named.join(lengths, "conv_id", "full")
    zero = F.lit(0).cast("long")
    roots = lengths.select(
        "conv_id", zero.alias("depth"), _node(zero, zero).alias("node"), F.lit(None).cast("binary").alias("parent"),
        zero.alias("size"), F.coalesce("length", zero).alias("length"),
    )
    return stored(turned.unionByName(roots), "conversation-prefixes")


def _node(one: Column, two: Column) -> Column:
    """Sixteen bytes from two numbers."""
    return F.unhex(F.concat(F.lpad(F.hex(one), 16, "0"), F.lpad(F.hex(two), 16, "0")))


def roll_up(nodes: DataFrame, held: DataFrame, small: int = _SMALL) -> DataFrame:
    """(node, n_leaves, saved_tokens), each summed over the node's subtree.

    ``nodes`` has ``node``, ``parent``, ``conv_id``, ``depth``, ``weight`` (of the subtree) and the
    two values; ``held`` tells through which node a conversation leaves another.
    """
    zero = F.lit(0).cast("long")
    live = nodes.select("*", _node(zero, zero).alias("part"), *[zero.alias(f"{v}_below") for v in _VALUES])
    settled: list[DataFrame] = []
    while True:
        sizes = live.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("whole"))
        large = stored(sizes.where(F.col("n") > small).drop("n"), "large-components")
        settled.append(live.join(large, "part", "left_anti"))
        if large.isEmpty():
            return _summed(reduce(DataFrame.unionByName, settled))
        live = _split(live.join(large, "part"), held)


def _split(nodes: DataFrame, held: DataFrame) -> DataFrame:
    """The nodes of components, each split at its centroid, whose total goes to the nodes above it.

    A component is named by its top node.
    """
    # The nodes that hold more than half lie on one path from the top; the centroid is its end.
    above = F.col("weight") * 2 > F.col("whole")
    centroids = nodes.where(above).groupBy("part").agg(F.max(F.struct("depth", "node", "weight")).alias("centroid"))
    centroids = stored(centroids, "centroids")
    parts = centroids.select("part", F.col("centroid.node").alias("parent"))
    leaving = held.join(parts, "parent").select("part", "conv_id", F.col("node").alias("child"))
    met = nodes.join(centroids, "part").join(leaving, ["part", "conv_id"], "left")
    is_centroid = F.col("node") == F.col("centroid.node")
    child = F.when(F.col("depth") > F.col("centroid.depth"), F.col("child"))
    met = met.withColumns({"child": child, "above": above, "is_centroid": is_centroid})
    met = stored(met.withColumn("below", F.col("is_centroid") | F.col("child").isNotNull()), "split-components")
    sums = met.where("below").groupBy("part").agg(*[F.sum(v).alias(f"{v}_sum") for v in _VALUES])

    def gained(value: str) -> Column:
        """What lies below the centroid, for the nodes above it and the centroid itself, whose own value stays apart."""
        own = F.when(F.col("is_centroid"), F.col(value)).otherwise(0)
        return F.col(f"{value}_below") + F.when(F.col("above"), F.col(f"{value}_sum") - own).otherwise(0)

    return met.join(sums, "part").select(
        F.when(F.col("is_centroid"), F.col("node")).otherwise(F.coalesce("child", "part")).alias("part"),
        "node", "parent", "conv_id", "depth", *_VALUES,
        (F.col("weight") - F.when(F.col("above") & ~F.col("is_centroid"), F.col("centroid.weight")).otherwise(0)).alias("weight"),
        *[gained(v).alias(f"{v}_below") for v in _VALUES],
    )


def _summed(nodes: DataFrame) -> DataFrame:
    """The totals of all nodes, with each component summed from its deepest nodes up."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting = None, {}
        for batch in batches:
            totals = []
            tops, own, parents, *values = (batch.column(c).to_pylist() for c in range(7))
            for top, node, parent, leaves, saved, leaves_below, saved_below in zip(tops, own, parents, *values, strict=True):
                if top != part:
                    part, waiting = top, {}
                more = waiting.pop(node, (0, 0))
                leaves, saved = leaves + more[0], saved + more[1]
                totals.append((leaves + leaves_below, saved + saved_below))
                more = waiting.get(parent, (0, 0))
                waiting[parent] = more[0] + leaves, more[1] + saved
            leaves, saved = zip(*totals, strict=True) if totals else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())], ["node", *_VALUES])

    rows = nodes.repartition("part").sortWithinPartitions("part", F.desc("depth"))
    rows = rows.select("part", "node", "parent", *_VALUES, *[f"{v}_below" for v in _VALUES])
    return rows.mapInArrow(add, "node binary, n_leaves long, saved_tokens long")


def hash_ends(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of the ids that end in each node, ascending and joined by commas.

    Ids are sorted into ranges and joined there; the digest then takes these pieces in order, so
    a conversation repeated any number of times is never held as one list.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[bytes, list[int]] = {}
            for node, conversation in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                groups.setdefault(node, []).append(conversation)
            rows = [{"node": n, "first": ids[0], "ids": ",".join(map(str, ids))} for n, ids in groups.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield _digests(done)
        if state:
            yield _digests([(node, state.hexdigest())])

    sorted_ends = ends.select("node", F.col("conv_id").cast("long")).repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = sorted_ends.mapInArrow(join, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], pa.binary()), pa.array([d for _, d in rows], pa.string())], ["node", "ends_sha256"])
