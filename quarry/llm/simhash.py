"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint takes the majority of each bit over the hashes of a document's
word shingles, so texts that share most shingles differ in few bits.  Distinct
fingerprints are laid out in tiles by the population counts of their four
16-bit quarters.  One differing bit changes one count by one, so tiles whose
counts differ by more than the radius in total cannot hold a pair and never
meet.  Tiles that can are compared in full by exclusive-or and bit counts: no
pair within the radius is missed, at any number of bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import Links, in_chunks, pieces
from quarry.llm.frames import column
from quarry.operators.graph import connected_components
from quarry.session import stored

_QUARTERS = 4
_COUNTS = 17  # a quarter has 0 to 16 bits set
#: Fingerprints that a task holds at a time, and comparisons made at once.
_CHUNK = 1 << 14
_AT_ONCE = 1 << 21


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Each document's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in ``radius`` bits or fewer are linked;
    ``component_id`` is the smallest id reachable by links.  A text with fewer words than a
    shingle is hashed whole.  One without words, or NULL, has fingerprint zero and is linked
    like any other.  A row with a NULL id is linked too but never names a component; it
    stands alone, with a NULL component, if no other row is in its component.
    """
    rows = docs.select(column(id).alias("id"), column(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint((t or "").encode(), shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(marks, np.uint64).view(np.int64))], ["id", "mark"])

    marked = stored(rows.mapInArrow(fingerprints, f"id {kind}, mark long"), "fingerprints")
    distinct = stored(marked.groupBy("mark").agg(F.min("id").alias("first")), "distinct-fingerprints")
    joined = connected_components(_links(distinct.select("mark"), radius)).withColumnRenamed("node", "mark")
    named = distinct.join(joined, "mark", "left").withColumn("component", F.coalesce("component", "mark"))
    named = stored(named, "marked-components")
    smallest = stored(named.groupBy("component").agg(F.min("first").alias("component_id")), "smallest-ids")
    components = stored(named.join(smallest, "component").select("mark", "component_id"), "components")
    return marked.join(components, "mark").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's words, A to Z taken as lower case."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(at, min(n, at + (1 << 16)))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _links(marks: DataFrame, radius: int) -> DataFrame:
    """Links (left, right) that join every two fingerprints within the radius, directly or through others."""
    counts = [F.bit_count(F.shiftrightunsigned("mark", 16 * q).bitwiseAND(0xFFFF)) for q in range(_QUARTERS)]
    own = marks.select("mark", F.array(*counts).alias("counts"))
    # Of two tiles that must meet, the lower one visits the other.
    steps = [s for s in product(range(-radius, radius + 1), repeat=_QUARTERS) if sum(map(abs, s)) <= radius and s >= (0,) * _QUARTERS]
    moves = F.array(*[F.array(*[F.lit(x) for x in s]) for s in steps])
    there = own.withColumn("move", F.explode(moves)).withColumn("there", F.zip_with("counts", "move", lambda a, b: a + b))
    there = there.where(F.forall("there", lambda c: c.between(0, _COUNTS - 1)))
    tile = sum((F.col("there")[q] * _COUNTS**q for q in range(_QUARTERS)), F.lit(0))
    visits = there.select(tile.cast("int").alias("tile"), "mark", F.forall("move", lambda x: x == 0).alias("home"))
    home = sum((c * _COUNTS**q for q, c in enumerate(counts)), F.lit(0))
    # At most 17**4 tiles, whatever the number of documents: small enough to broadcast.
    sizes = F.broadcast(marks.groupBy(home.cast("int").alias("tile")).agg(F.count(F.lit(1)).alias("n")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, here = Links(), np.empty(0, np.uint64)
        for anew, home, piece in pieces(batches, 2):
            marks = piece.column(3).to_numpy().view(np.uint64)
            if anew:
                here = marks[:0]
            if home:
                _meet(marks, marks, radius, links)
            _meet(marks, here, radius, links)
            if home:
                here = np.concatenate([here, marks])
        yield links.batch()

    return in_chunks(visits, sizes, ["tile"], "mark", _CHUNK).mapInArrow(compare, "left long, right long")


def _meet(a: np.ndarray, b: np.ndarray, radius: int, links: Links) -> None:
    if not len(a) or not len(b):
        return
    step = max(1, _AT_ONCE // len(b))
    for at in range(0, len(a), step):
        near = np.bitwise_count(a[at : at + step, None] ^ b) <= radius
        i, j = np.nonzero(near)
        links.add(a[at + i].view(np.int64), b[j].view(np.int64))
