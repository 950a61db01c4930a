"""Near-duplicate vectors by binary codes, multi-index tables and exact cosines.

Iterative quantisation turns the principal directions of a sample until the
signs of the coordinates, taken as bits, lie close to the vectors themselves:
balanced codes in which near vectors differ in few bits.  The codes are cut into
short keys, each key with a table of its own.  Near vectors agree in at least
one key, so only those that share a key are compared, by the cosine of the
original vectors.  A pair counts in the first table where its keys agree and
nowhere else.

How long keys are and how many tables there are follows from the number of
vectors and the wanted recall, so that tables stay selective at any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import Links, in_chunks, pieces
from quarry.llm.frames import column
from quarry.operators.graph import connected_components
from quarry.session import stored

#: Vectors that the codes are learned from, on average.
SAMPLE = 20_000
#: Share of pairs at the threshold itself that the tables are laid out to find; nearer ones are found more often.
RECALL = 0.99
_ITERATIONS = 30
_CHUNK = 1 << 11


def near_vectors(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    cosine: float = 0.98, sample: int = SAMPLE, recall: float = RECALL,
) -> DataFrame:
    """Each vector's id, ``n_links`` (other vectors linked to it) and ``component_id`` (the smallest id reachable).

    Vectors of equal, non-NULL label are linked if their cosine in double precision is at least
    ``cosine``.  No link is below it; a pair near the threshold may be missed, see ``recall``.
    Equal vectors are compared once.  A vector that is NULL, zero, or has a NULL or non-finite
    component links with nothing, and vectors of different lengths never link; rows that share
    an id count as one vector each and report the id's smallest component.
    """
    rows = stored(vectors.select(column(id).alias("id"), column(label).alias("label"), column(vector).cast("array<double>").alias("vector")), "vectors")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    good = rows.where(usable)
    classes = stored(good.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    # Each length has codes of its own; a table rarely holds more than one or two.
    lengths = classes.groupBy(F.size("vector").alias("n")).count().where("count > 1").orderBy("n").collect()
    kind = classes.schema["first"].dataType.simpleString()
    none = vectors.sparkSession.createDataFrame([], f"first {kind}, other {kind}, n long")
    pairs = [_compared(classes.where(F.size("vector") == row["n"]), cosine, sample, recall) for row in lengths]
    found = stored(reduce(DataFrame.unionByName, pairs, none), "vector-links")

    links = found.where("other IS NULL").groupBy("first").agg(F.sum("n").alias("n"))
    joined = connected_components(found.where("other IS NOT NULL"), "first", "other").withColumnRenamed("node", "first")
    per_class = classes.join(links, "first", "left").join(joined, "first", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("component", "first").alias("component")
    )
    named = good.join(stored(per_class, "vector-components"), ["label", "vector"]).select("id", "n", "component")
    rest = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n"), F.col("id").alias("component"))
    return named.unionByName(rest).select(F.col("id").alias(id), F.col("n").alias("n_links"), F.col("component").alias("component_id"))


def _compared(classes: DataFrame, cosine: float, sample: int, recall: float) -> DataFrame:
    """Rows (first, n): links of a vector found in one place; and (first, other): links that keep components together."""
    total = classes.count()
    bits, tables = layout(total, cosine, recall)
    drawn = classes.where(F.pmod(F.xxhash64("first"), F.lit(1 << 30)) / (1 << 30) * total < sample).select("vector")
    known = np.array([row["vector"] for row in drawn.collect()])  # bounded by the sample
    turns = learn_codes(known if len(known) else np.array([classes.first()["vector"]]), bits * tables)
    kind = classes.schema["first"].dataType.simpleString()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = table_keys(_unit(batch.column(1)), turns, bits, tables)
            n = len(batch)
            row = pa.array(np.repeat(np.arange(n), tables))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(tables), n), pa.int32()), pa.array(keys.ravel()), *(c.take(row) for c in batch.columns)],
                ["slot", "key", "label", "vector", "first", "copies"],
            )

    label = classes.schema["label"].dataType.simpleString()
    shape = f"slot int, key long, label {label}, vector array<double>, first {kind}, copies long"
    dealt = classes.select("label", "vector", "first", "copies").mapInArrow(keyed, shape)
    dealt = dealt.withColumn("bucket", F.xxhash64("slot", "key", "label")).withColumn("home", F.lit(True))
    dealt = stored(dealt.select("bucket", "home", "slot", "vector", "first", "copies"), "vector-tables")
    sizes = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here: list[tuple] = []
        links, counts = Links(), {}
        for anew, home, piece in pieces(batches, 2):
            if anew:
                here = []
            units = _unit(piece.column(4))
            own = (units, table_keys(units, turns, bits, tables), piece.column(5).to_numpy(), piece.column(6).to_numpy(), int(piece.column(3)[0].as_py()))
            for other in [*here, *([own] if home else [])]:
                _meet(own, other, own is other, cosine, links, counts)
            if home:
                here.append(own)
        edges = links.batch()
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.array(list(counts), pa.int64()), edges.column(0)]),
                pa.concat_arrays([pa.nulls(len(counts), pa.int64()), edges.column(1)]),
                pa.concat_arrays([pa.array(list(counts.values()), pa.int64()), pa.nulls(len(edges), pa.int64())]),
            ],
            ["first", "other", "n"],
        )

    met = in_chunks(dealt, sizes, ["bucket"], "first", _CHUNK)
    return met.mapInArrow(compare, f"first {kind}, other {kind}, n long")


def _meet(a: tuple, b: tuple, same: bool, cosine: float, links: Links, counts: dict[int, int]) -> None:
    """Links between two blocks of one bucket, each counted in the first table that brings the pair together."""
    (units_a, keys_a, ids_a, copies_a, slot), (units_b, keys_b, ids_b, copies_b, _) = a, b
    near = units_a @ units_b.T >= cosine
    if same:
        near = np.triu(near, 1)
    i, j = np.nonzero(near)
    if not len(i):
        return
    first = (keys_a[i, :slot] != keys_b[j, :slot]).all(axis=1)
    i, j = i[first], j[first]
    links.add(ids_a[i], ids_b[j])
    for ids, own, others in ((ids_a, i, copies_b[j]), (ids_b, j, copies_a[i])):
        sums = np.bincount(own, others, len(ids)).astype(np.int64)
        for k in np.flatnonzero(sums).tolist():
            counts[int(ids[k])] = counts.get(int(ids[k]), 0) + int(sums[k])


def layout(total: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a key and number of tables, for tables with few strangers to a bucket.

    A bit differs with the angle's share of a half turn, as for random directions; learned
    ones do better.  A few vectors share one bucket, so all of them are compared.
    """
    if total <= 2 * _CHUNK:
        return 0, 1
    bits = min(48, max(8, math.ceil(math.log2(total / 16))))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree)))


def learn_codes(known: np.ndarray, bits: int) -> np.ndarray:
    """Directions whose signs are the codes' bits: as many rotations as it takes, each learned from its own start."""
    known = known / np.linalg.norm(known, axis=1, keepdims=True)
    width = known.shape[1]
    # Through the origin and not the mean, which may lie right between near copies.
    _, axes = np.linalg.eigh(known.T @ known)
    seen = known @ axes
    random = np.random.default_rng(7)
    turns = []
    for _ in range(max(1, math.ceil(bits / width))):
        turn, _ = np.linalg.qr(random.standard_normal((width, width)))
        for _ in range(_ITERATIONS):
            left, _, right = np.linalg.svd(np.where(seen @ turn >= 0, 1.0, -1.0).T @ seen)
            turn = (left @ right).T
        turns.append(axes @ turn)
    return np.hstack(turns)[:, :bits]


def table_keys(units: np.ndarray, turns: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The key of each vector in each table."""
    return (units @ turns >= 0).reshape(len(units), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)
