"""Where two versions of a large table differ, without joining all of their rows.

Rows are dealt to leaves by a hash of their key, and each leaf gets a checksum
that does not depend on the rows' order.  Equal checksums mean equal rows, so
only the leaves whose checksums differ are compared row by row.  Tables that are dealt
to tasks by a part of the key already are stored that way and compared in place instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import stored, stored_by

_HALF = (1 << 31) - 1


def table_differences(left: DataFrame, right: DataFrame, keys: Sequence[str], leaves: int = 1 << 16, by: str | None = None) -> DataFrame:
    """The keys of all rows that differ, with ``difference`` and ``changed_columns``.

    ``difference`` is ``only_left``, ``only_right`` or ``changed``; ``changed_columns`` are the sorted
    names of the columns that differ, none unless ``changed``.  NULL equals NULL, in keys too.
    Both tables need the same columns and must hold no key twice.

    Both are read twice, so store them first.  Or name in ``by`` a key column that both come dealt by, as
    after a join on it: they are then stored together in buckets of it, and compared without any shuffle.
    All rows with one value of that column fall to one task.
    """
    keys = list(keys)
    names = sorted(c for c in left.columns if c not in keys)
    sides = [df.select(*keys, *names, F.lit(side).alias("side")) for side, df in enumerate((left, right))]
    rows = stored_by(by, sides, "compared") if by else _in_differing_leaves(sides[0].unionByName(sides[1]), keys, names, leaves)
    own = [F.first(F.when(F.col("side") == side, F.struct(*names)), ignorenulls=True).alias(name) for side, name in enumerate("ab")]
    both = rows.groupBy(*keys).agg(*own)
    changed = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in names]))
    found = both.select(
        *keys,
        F.when(F.col("b").isNull(), "only_left").when(F.col("a").isNull(), "only_right").otherwise("changed").alias("difference"),
        F.when(F.col("a").isNull() | F.col("b").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )
    return found.where((F.col("difference") != "changed") | (F.size("changed_columns") > 0))


def _in_differing_leaves(rows: DataFrame, keys: list[str], names: list[str], leaves: int) -> DataFrame:
    rows = rows.withColumn("leaf", F.pmod(F.xxhash64(*keys), F.lit(leaves)).cast("int"))
    sums = _checksums(rows, [*keys, *names])
    differing = sums.groupBy("leaf", "rows", "low", "high").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("leaf").distinct()
    differing = F.broadcast(stored(differing, "differing-leaves"))  # no more rows than there are leaves
    return rows.join(differing, "leaf", "left_semi")


def _checksums(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows and two sums of row hashes for each leaf of each side; sums, unlike an exclusive-or, count repeated rows."""
    missing: Column = reduce(F.concat, [F.col(c).isNull().cast("string") for c in columns])  # a hash alone passes over NULL
    row = F.xxhash64(*columns, missing)
    return df.groupBy("side", "leaf").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row.bitwiseAND(_HALF)).alias("low"), F.sum(F.shiftrightunsigned(row, 33)).alias("high")
    )
