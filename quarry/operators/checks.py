"""Check operators: rows that violate a rule, and distinct violating values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import rules as R
from quarry.functions.dates import ACCEPTED_DATE_SHAPES
from quarry.functions.ids import CODE_BAD_CHARACTER


def violations(df: DataFrame, rule: Column) -> DataFrame:
    """Rows where the rule is true (a NULL rule is no violation)."""
    return df.where(F.coalesce(rule, F.lit(False)))


def violating_values(
    df: DataFrame, table_name: str, checks: Sequence[tuple[str, Column]], value_name: str = "value"
) -> DataFrame:
    """Distinct (table_name, column_name, value) violating each (column, rule), with ``rows``.

    All checked columns of one table are read in one scan; the per-column
    results are unpivoted into rows and counted with partial aggregation.
    """
    entries = [
        F.when(F.coalesce(rule, F.lit(False)), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias(value_name)))
        for c, rule in checks
    ]
    exploded = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
    return exploded.groupBy(F.col("e.column_name").alias("column_name"), F.col(f"e.{value_name}").alias(value_name)).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit(table_name).alias("table_name"), "column_name", value_name, "rows")


def violating_rows(
    df: DataFrame, table_name: str, checks: Sequence[tuple[str, Column]], value_name: str = "value"
) -> DataFrame:
    """One row per (table row, violating column): table_name, column_name, value."""
    entries = [
        F.when(F.coalesce(rule, F.lit(False)), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias(value_name)))
        for c, rule in checks
    ]
    exploded = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
    return exploded.select(F.lit(table_name).alias("table_name"), F.col("e.column_name").alias("column_name"), F.col(f"e.{value_name}").alias(value_name))


# Table-level checks: each returns the violating rows of ``df``. --------------------------


def check_whitespace(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any listed column has a leading or trailing space."""
    return violations(df, R.any_of(R.padded(c) for c in columns))


def check_email(df: DataFrame, column: str) -> DataFrame:
    """Rows whose e-mail is not shaped like something@something.something."""
    return violations(df, R.not_email_shaped(column))


def check_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    return violations(df, R.missing_prefix(column, prefix))


def check_suffix(df: DataFrame, column: str, suffix: str, ignore: Sequence[str] = ("NULL",)) -> DataFrame:
    return violations(df, R.missing_suffix(column, suffix, ignore))


def check_constant(df: DataFrame, column: str, constant: str) -> DataFrame:
    """Rows whose value is not ``constant``, ignoring letter case."""
    return violations(df, R.not_constant_ignoring_case(column, constant))


def check_enclosed(df: DataFrame, column: str, left: str, right: str, ignore: Sequence[str] = ("NULL",)) -> DataFrame:
    return violations(df, R.not_enclosed(column, left, right, ignore))


def check_length(df: DataFrame, column: str, n: int, ignore: Sequence[str] = ()) -> DataFrame:
    return violations(df, R.wrong_length(column, n, ignore))


def check_charset(df: DataFrame, column: str, bad_pattern: str = CODE_BAD_CHARACTER) -> DataFrame:
    return violations(df, R.bad_characters(column, bad_pattern))


def check_date_format(
    df: DataFrame, column: str, shapes: Sequence[str] = ACCEPTED_DATE_SHAPES, ignore: Sequence[str] = ()
) -> DataFrame:
    """Rows whose text has none of the accepted date shapes (shape only, not validity)."""
    return violations(df, R.no_accepted_shape(column, shapes, ignore))


def check_epoch(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value, as text, is not all digits."""
    return violations(df, R.not_digits(column))


def check_uuid(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is NULL or not a version 1-5 UUID."""
    return violations(df, R.uuid_v1_to_v5(column))


def check_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return violations(df, R.any_of(R.negative(c) for c in columns))


def check_positive(df: DataFrame, column: str, key: str) -> DataFrame:
    """Distinct (key, value) pairs whose value is NULL or at most zero."""
    return violations(df, R.not_positive(column)).select(key, column).distinct()


def check_date_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows that start after they end; equal dates pass."""
    return violations(df, R.starts_after_ends(start, end))


def check_future(df: DataFrame, columns: Sequence[str], as_of: dt.datetime) -> DataFrame:
    """Rows with a date after the as-of date or a timestamp after the as-of instant."""
    types = dict(df.dtypes)
    rules = [
        R.after_date(c, as_of.date()) if types[c] == "date" else R.after_instant(c, as_of) for c in columns
    ]
    return violations(df, R.any_of(rules))


def check_too_old(df: DataFrame, column: str, floor: dt.date = dt.date(1970, 1, 1)) -> DataFrame:
    return violations(df, R.before_date(column, floor))
