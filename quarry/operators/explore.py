"""Exploration operators: projections, lookups, searches, previews and top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_columns(df: DataFrame, mapping: Mapping[str, str | Column] | Sequence[str]) -> DataFrame:
    """Project columns, optionally renamed or derived: ``{"out": "in" or Column}``."""
    if isinstance(mapping, Mapping):
        return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])
    return df.select(*mapping)


def reshape_columns(
    df: DataFrame,
    add: Mapping[str, T.DataType] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add typed NULL columns, drop and rename."""
    if add:
        df = df.withColumns({n: F.lit(None).cast(t) for n, t in add.items()})
    if drop:
        df = df.drop(*drop)
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    return df


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order columns to a declared schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def lookup_rows(df: DataFrame, column: str, value) -> DataFrame:
    """Rows where a column equals a value exactly; pushed down to the scan."""
    return df.where(F.col(column) == F.lit(value))


def search_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows matching a SQL ``LIKE`` pattern (case-sensitive, no trimming)."""
    return df.where(F.col(column).like(pattern))


def search_regex(df: DataFrame, column: str, pattern: str, negate: bool = False, ignore_case: bool = False) -> DataFrame:
    """Rows with (or without) an unanchored regular-expression match; NULL never matches."""
    rx = f"(?i){pattern}" if ignore_case else pattern
    hit = F.col(column).rlike(rx)
    return df.where(~hit if negate else hit)


def rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def preview(df: DataFrame, n: int = 30, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Any ``n`` rows: a quick look, reading only as many files as it needs.  With
    ``order_by``, the first ``n`` rows under that order (a per-task top-n, no full sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as a per-task top-k and a merge, not a full sort."""
    return df.orderBy(*order).limit(k)
