"""Comparing the members of many groups in blocks, and keeping only what joins them.

Rows are dealt to groups that must meet.  A group has a bounded number of rows
at home in each of its chunks; all others that must meet those rows visit them
and are streamed past.  So a group of any size is spread over many tasks, and a
task holds one chunk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_chunks(rows: DataFrame, sizes: DataFrame, group: list[str], spread: str, most: int) -> DataFrame:
    """Each row in every chunk of its group where it has to be, sorted for ``pieces``.

    ``rows`` has a boolean ``home``: whether the row belongs to the group or visits it.
    ``sizes`` has the groups that matter and their number of rows at home, ``n``.  A row at
    home in one chunk visits the later ones, so that any two rows meet exactly once.
    ``spread`` names the column that decides a row's chunk.
    """
    chunks = F.ceil(F.col("n") / most).cast("int")
    own = F.when(F.col("home"), F.pmod(F.xxhash64(spread), chunks)).otherwise(0).cast("int")
    dealt = rows.join(sizes, group).withColumn("own", own).withColumn("chunk", F.explode(F.sequence("own", chunks - 1)))
    dealt = dealt.withColumn("home", F.col("home") & (F.col("chunk") == F.col("own"))).drop("own", "n")
    keys = [*group, "chunk"]
    return dealt.select(*keys, "home", *[c for c in rows.columns if c not in (*group, "home")]).repartition(*keys).sortWithinPartitions(
        *keys, F.desc("home")
    )


def pieces(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[bool, bool, pa.RecordBatch]]:
    """Runs of rows with equal values in the first ``keys`` columns and in ``home``, the next one.

    Each comes with whether it begins a new group and whether the rows are at home.
    """
    before: list[int] = []
    for batch in batches:
        if not len(batch):
            continue
        marks = np.stack([c.cast(pa.int64()).to_numpy() for c in batch.columns[: keys + 1]])
        cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            key = marks[:keys, begin].tolist()
            yield key != before, bool(marks[keys, begin]), batch.slice(begin, end - begin)
            before = key


class Links:
    """Pairs found so far, held as no more links than keep together what they join."""

    def __init__(self) -> None:
        self.left, self.right = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self.left, self.right = np.concatenate([self.left, left]), np.concatenate([self.right, right])
        if len(self.left) > 1 << 20:
            self.left, self.right = spanning(self.left, self.right)

    def batch(self) -> pa.RecordBatch:
        left, right = spanning(self.left, self.right)
        return pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["left", "right"])


def spanning(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link from each node to the smallest that it is joined to, itself left out."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        lower = root.copy()
        np.minimum.at(lower, root[a], low)
        np.minimum.at(lower, root[b], low)
        while (lower[lower] != lower).any():
            lower = lower[lower]
        root = lower[root]
    joined = root != np.arange(len(nodes))
    return nodes[joined], nodes[root[joined]]
