"""Joins: size-checked broadcast, reference (orphan) checks.

Broadcasting is only ever decided on a measured size: ``checked_broadcast``
counts the rows and text bytes of the candidate side in one small job and
broadcasts it only under both limits; beyond them the plain join stays, which
Spark runs as a shuffle join with adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import stored

# Broadcast limits: a side must be under both to be shipped to every executor.
BROADCAST_MAX_ROWS = 5_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def _size_row(df: DataFrame, tag: int) -> DataFrame:
    widths = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            widths.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)).cast("long"))
        else:
            widths.append(F.lit(8).cast("long"))
    width = widths[0]
    for w in widths[1:]:
        width = width + w
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).select(
        F.lit(tag).alias("tag"), "rows", "bytes"
    )


def estimated_sizes(*frames: DataFrame) -> list[tuple[int, int]]:
    """Rows and an upper estimate of bytes (text lengths plus 8 bytes per other value and
    16 per row) of each frame, measured together in one job."""
    parts = [_size_row(df, i) for i, df in enumerate(frames)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found = {r["tag"]: (int(r["rows"]), int(r["bytes"])) for r in union.collect()}
    return [(found[i][0], found[i][1] + 16 * found[i][0]) for i in range(len(frames))]


def estimated_size(df: DataFrame) -> tuple[int, int]:
    """Rows and an upper estimate of bytes of one frame."""
    return estimated_sizes(df)[0]


def all_fit_broadcast(*frames: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> list[bool]:
    """Whether each frame is under both broadcast limits, measured in one job."""
    return [rows <= max_rows and size <= max_bytes for rows, size in estimated_sizes(*frames)]


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df``'s measured size is under both broadcast limits (one small job)."""
    rows, size = estimated_size(df)
    return rows <= max_rows and size <= max_bytes


def checked_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """``df`` marked for broadcast when its measured size is under both limits, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def missing_keys(keys: DataFrame, parents: DataFrame) -> DataFrame:
    """The distinct values of the one column of ``keys`` that the one column of ``parents`` lacks.

    Joining these back to the child rows is cheap however often a key occurs: they are
    few, so the child rows mostly need no shuffle, and as a stored table they let
    adaptive execution split a hot key where they are too many to broadcast.
    """
    name, parent = keys.columns[0], parents.columns[0]
    absent = keys.distinct().join(parents, F.col(name) == F.col(parent), "left_anti")
    return checked_broadcast(stored(absent, "missing_keys"))


def find_orphans(
    child: DataFrame,
    child_key: str | Column,
    parent: DataFrame,
    parent_key: str,
    nulls: str = "report",
    parent_is_small: bool = False,
) -> DataFrame:
    """Child rows whose key equals no parent key; repeats are kept.

    ``nulls='report'``: a NULL child key is never an orphan (exact comparison).
    ``nulls='sql'``: SQL ``NOT IN`` semantics — a NULL parent key makes every
    comparison unknown (no orphans), and an empty parent makes every child an
    orphan, NULL keys included.
    """
    key = F.col(child_key) if isinstance(child_key, str) else child_key
    tagged = child.withColumn("__ck", key)
    parents = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    keyed = tagged.where(F.col("__ck").isNotNull())
    if parent_is_small and fits_broadcast(parents):
        anti = keyed.join(F.broadcast(parents), F.col("__ck") == F.col("__pk"), "left_anti")
    else:
        anti = keyed.join(missing_keys(keyed.select("__ck"), parents).withColumnRenamed("__ck", "__mk"), F.col("__ck") == F.col("__mk"), "left_semi")
    if nulls == "report":
        return anti.drop("__ck")
    if nulls != "sql":
        raise ValueError("nulls must be 'report' or 'sql'")
    stats = parent.agg(F.count(F.lit(1)).alias("n"), F.count(F.col(parent_key)).alias("nn")).first()
    if stats["n"] == 0:
        return child
    if stats["nn"] < stats["n"]:
        return child.where(F.lit(False))
    return anti.drop("__ck")
