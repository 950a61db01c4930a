"""Packing of documents into training sequences of several permitted lengths.

Sequences of one fixed length waste space on short documents and cut long ones.
Here every sequence may take any of a few lengths, each with a cost.  A new
sequence is tried in every length that holds the longest document left: each
trial is filled best-fit, always with the longest document that still fits, and
the length with the least cost per unit of text is opened.  At the end a
sequence shrinks to the cheapest length that holds what is in it.

Documents are dealt at random to shares of a few megabytes, so each share has the
same mix of lengths, and a task holds one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.frames import column
from quarry.operators.integrate import checked_broadcast
from quarry.session import stored

#: Permitted lengths in units and their costs.  Attention makes long sequences dearer per unit.
LENGTHS = {2_048: 1.0, 4_096: 2.02, 8_192: 4.1, 16_384: 8.5}
#: Bytes that are packed together, on average.
_SHARE = 1 << 22

_SEQUENCE = "sequence_id long, capacity int, used int, doc_ids array<{kind}>, starts array<long>, lengths array<int>, content binary, apart string"


def pack_documents(
    docs: DataFrame, lengths: Mapping[int, float] = LENGTHS, id: str = "doc_id", text: str = "text", end: bytes = b"\0", apart: str | None = None
) -> DataFrame:
    """One row per sequence: its id, ``capacity``, units ``used``, the pieces in it and their ``content``.

    ``text`` holds texts, whose units are UTF-8 bytes, or binary token ids as ``encode`` gives
    them; a unit then has as many bytes as ``end``, the mark put after every document.  So an
    empty or NULL document still takes its place.  ``content`` is all pieces one after another:
    ``used`` units.  A piece is a document's id, the unit where it starts there, and its length,
    so the sequences alone give back every document.

    A document longer than the largest length is cut into pieces of that length and a rest; no
    other is cut.  Every row is packed once, whatever its id; an empty table gives no sequences.

    Documents with different values of the text column ``apart`` never share a sequence, which
    then has that column too.
    """
    largest, width = max(lengths), len(end)
    whole = F.concat(F.coalesce(column(text).cast("binary"), F.lit(b"")), F.lit(end))
    kept_apart = column(apart).cast("string") if apart else F.lit(None).cast("string")
    rows = docs.select(column(id).alias("id"), whole.alias("whole"), kept_apart.alias("apart"))
    places = F.sequence(F.lit(0), F.octet_length("whole") - 1, F.lit(largest * width))
    cut = rows.select("id", "apart", F.posexplode(F.transform(places, lambda at: F.substring("whole", at + 1, F.lit(largest * width)))).alias("nth", "content"))
    cut = cut.withColumn("row", F.monotonically_increasing_id())
    if apart:
        cut = cut.join(_shares(rows), F.col("apart").eqNullSafe(F.col("of")))
    else:
        total = rows.agg(F.sum(F.octet_length("whole").cast("long"))).first()[0] or 0
        cut = cut.withColumns({"first": F.lit(0).cast("long"), "shares": F.lit(int(total) // _SHARE + 1)})
    pieces = cut.select(
        (F.col("first") + F.pmod(F.xxhash64("row"), F.col("shares"))).alias("share"), "id",
        (F.col("nth").cast("long") * largest).alias("start"), (F.octet_length("content") / width).cast("int").alias("length"), "content", "apart",
    )
    kind = pieces.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            shares = batch.column(0).to_numpy()
            for own in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(shares)) + 1):
                if held and held[0].column(0)[0].as_py() != shares[own[0]]:
                    yield sequences_of(held)
                    held = []
                held.append(batch.slice(own[0], len(own)))
        if held:
            yield sequences_of(held)

    def sequences_of(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        sizes = table.column("length").to_numpy()
        sequences = best_fit(sizes, lengths)
        order = pa.array(np.concatenate([members for _, members in sequences]))
        bounds = pa.array(np.cumsum([0, *(len(members) for _, members in sequences)]), pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, table.column(c).take(order).combine_chunks()) for c in ("id", "start", "length", "content")]
        return pa.RecordBatch.from_arrays(
            [
                pa.array((table.column("share")[0].as_py() << 32) + np.arange(len(sequences))),
                pa.array([capacity for capacity, _ in sequences], pa.int32()),
                pa.array([int(sizes[members].sum()) for _, members in sequences], pa.int32()),
                *lists[:3],
                pc.binary_join(lists[3], b""),
                pa.array([table.column("apart")[0].as_py()] * len(sequences), pa.string()),
            ],
            ["sequence_id", "capacity", "used", "doc_ids", "starts", "lengths", "content", "apart"],
        )

    # A task takes many shares, one after another.
    packed = pieces.repartition("share").sortWithinPartitions("share").mapInArrow(pack, _SEQUENCE.format(kind=kind))
    return packed.withColumnRenamed("apart", apart) if apart else packed.drop("apart")


def _shares(rows: DataFrame) -> DataFrame:
    """For each value of ``apart``, how many shares its documents are dealt to and the number of the first."""
    sizes = rows.groupBy(F.col("apart").alias("of")).agg((F.floor(F.sum(F.octet_length("whole").cast("long")) / _SHARE) + 1).alias("shares"))
    before = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)  # over a row for each value
    return checked_broadcast(stored(sizes.withColumn("first", F.coalesce(F.sum("shares").over(before), F.lit(0))), "shares"))


def best_fit(sizes: np.ndarray, lengths: Mapping[int, float]) -> list[tuple[int, np.ndarray]]:
    """Packs pieces; each sequence is its length and the numbers of its pieces."""
    order = np.argsort(sizes, kind="stable")
    # Of each size, which pieces are left: ``ends[s]`` goes down to ``begins[s]``.
    places = np.searchsorted(sizes[order], np.arange(max(lengths) + 2))
    begins, ends = places[:-1].tolist(), places[1:].tolist()
    present = sum(1 << s for s in np.unique(sizes).tolist())  # bit s: a piece of size s is left
    sequences = []
    while present:
        longest = present.bit_length() - 1
        best: tuple[float, int, list[int]] | None = None
        for capacity in (c for c in lengths if c >= longest):
            content = _fill(capacity, present, begins, ends)
            used = sum(content)
            shrunk = min((c for c in lengths if c >= used), key=lengths.__getitem__)
            if best is None or lengths[shrunk] / used < best[0]:
                best = (lengths[shrunk] / used, shrunk, content)
        _, capacity, content = best
        members = []
        for size in content:
            ends[size] -= 1
            members.append(ends[size])
            if ends[size] == begins[size]:
                present ^= 1 << size
        sequences.append((capacity, order[members]))
    return sequences


def _fill(capacity: int, present: int, begins: list[int], ends: list[int]) -> list[int]:
    """Sizes that fill a sequence: always the largest that fits."""
    content: list[int] = []
    free = capacity
    while fitting := present & ((1 << (free + 1)) - 1):
        size = fitting.bit_length() - 1
        times = min(free // size, ends[size] - begins[size])
        content += [size] * times
        free -= times * size
        present &= ~(1 << size)
    return content
