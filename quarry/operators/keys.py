"""Key enforcement and keep-one-per-key selection.

``guard_unique`` enforces a declared key inside the plan: rows are grouped by the
key (one shuffle, with map-side partial counts, which a later join on the same
key reuses) and the job fails with an error as soon as a NULL or repeated key
is met, before anything downstream is written.  ``key_report`` and
``assert_key`` are the eager forms that answer or fail immediately.

``latest_per_key`` keeps the greatest row per key under an explicit order by
taking the maximum of a struct: a partial aggregate, so a key holding a third
of all rows is collapsed on the map side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.integrate import checked_broadcast
from quarry.session import stored


class KeyViolation(ValueError):
    """A declared key is NULL or repeated."""


def _key_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def guard_unique(df: DataFrame, keys: str | Sequence[str], what: str = "table") -> DataFrame:
    """The same rows, failing the job on a NULL or repeated key."""
    keys = _key_list(keys)
    others = [c for c in df.columns if c not in keys]
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__copies"), *[F.first(c).alias(c) for c in others]
    )
    return grouped.where(unique_or_fail(keys, "__copies", what)).select(*df.columns)


def unique_or_fail(keys: Sequence[str], copies: str, what: str) -> Column:
    """True for each group of ``keys``; fails the job where ``copies`` rows hold a NULL or repeated key."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    label = ", ".join(keys)
    return (
        F.when(null_key & (F.col(copies) > 0), F.raise_error(F.lit(f"{what}: NULL key ({label})")))
        .when(
            F.col(copies) > 1,
            F.raise_error(F.concat(F.lit(f"{what}: repeated key ({label}) "), F.concat_ws("|", *keys))),
        )
        .otherwise(F.lit(True))
    )


def repeated_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """The key values that more than one row holds, with their rows ``n``; NULL equals NULL.

    Rows are counted by a hash of the key first.  Only rows whose hash comes again are then
    grouped by the key itself, so a table whose key holds is never shuffled by long texts.
    """
    keys = _key_list(keys)
    hashed = df.select(*keys, row_hash(keys).alias("__hash"))
    again = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__hash")
    suspects = hashed.join(checked_broadcast(stored(again, "repeated-hashes")), "__hash", "left_semi")
    return suspects.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def row_hash(columns: Sequence[str]) -> Column:
    """A hash of several columns that tells NULL from a value, whichever column holds it."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def key_report(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One row: null_keys (rows with a NULL key part) and repeated_keys (key values held twice or more)."""
    keys = _key_list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(null_key.cast("int")).alias("has_null"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("has_null") == 1, F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if((F.col("has_null") == 0) & (F.col("n") > 1)).cast("long").alias("repeated_keys"),
    )


def assert_key(df: DataFrame, keys: str | Sequence[str], what: str = "table") -> None:
    """Fail now, before any write, when the key has a NULL part or repeats."""
    row = key_report(df, keys).first()
    if row["null_keys"] or row["repeated_keys"]:
        raise KeyViolation(
            f"{what}: {row['null_keys']} rows with a NULL key and {row['repeated_keys']} repeated key values"
        )


def assert_keys(checks: Sequence[tuple[DataFrame, str | Sequence[str], str]]) -> None:
    """``assert_key`` for several tables, measured together in one job."""
    reports = [
        key_report(df, keys).select(F.lit(i).alias("i"), "null_keys", "repeated_keys")
        for i, (df, keys, _) in enumerate(checks)
    ]
    union = reports[0]
    for r in reports[1:]:
        union = union.unionByName(r)
    for row in union.collect():
        what = checks[row["i"]][2]
        if row["null_keys"] or row["repeated_keys"]:
            raise KeyViolation(
                f"{what}: {row['null_keys']} rows with a NULL key and {row['repeated_keys']} repeated key values"
            )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the greatest under ``order`` (NULLs lowest), then greatest payload.

    ``order`` columns are compared first, in turn; the remaining columns break
    any further tie so the choice is deterministic.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_names = [o for o in order if isinstance(o, str)]
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in order_names]
    fields = [c.alias(f"__o{i}") for i, c in enumerate(order_cols)] + [F.col(p) for p in payload]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("__best"))
    out_cols = [F.col(k) for k in keys]
    out_cols += [F.col(f"__best.__o{i}").alias(name) for i, name in enumerate(order) if isinstance(name, str)]
    out_cols += [F.col(f"__best.{p}").alias(p) for p in payload]
    return best.select(*out_cols)
