"""Profiling operators: counts, value frequencies, missing values, duplicates.

Every operator here is an aggregate with map-side partial aggregation, so a
value or a group of identical rows holding a third of the table costs one
partial row per task in the shuffle.  Several measures of one table are fused
into a single ``agg`` so the table is scanned once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import null_token

# Largest number of copies of one row that a single task expands when numbering copies.
COPIES_PER_TASK = 200_000


def row_count(df: DataFrame, where: Column | None = None) -> DataFrame:
    """One row, ``rows``: all rows, or those where the condition is true."""
    if where is None:
        return df.agg(F.count(F.lit(1)).alias("rows"))
    return df.agg(F.count_if(F.coalesce(where, F.lit(False))).cast("long").alias("rows"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value; SQL NULL is a value of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()


def duplicate_groups(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Groups of two or more rows equal in ``columns`` (all by default; NULLs equal), with ``copies``."""
    columns = list(columns or df.columns)
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with ``occurrences``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def surplus_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``surplus_rows`` (copies beyond the first, over all groups) and ``groups`` (groups of 2+)."""
    columns = list(columns or df.columns)
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
        F.count_if(F.col("n") > 1).cast("long").alias("groups"),
    )


def number_copies(df: DataFrame, columns: Sequence[str] | None = None, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Every row with ``row_num`` 1..n inside its group of n identical rows.

    Copies are counted per group (partial aggregation), a large group is cut
    into slices of at most ``per_task`` copies, slices are spread over tasks,
    and each slice is expanded back into numbered rows.  No task ever sorts or
    expands a whole hot group.
    """
    columns = list(columns or df.columns)
    return _expanded(df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n")), columns, per_task).select(*df.columns, "row_num")


def _expanded(groups: DataFrame, columns: Sequence[str], per_task: int) -> DataFrame:
    """Each group's ``__n`` copies as numbered rows."""
    slices = groups.select(
        *columns,
        "__n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__n") - 1) / per_task).cast("long"))).alias("__s"),
    ).repartition(F.col("__s"), *[F.col(c) for c in columns])
    first = F.col("__s") * per_task + 1
    last = F.least(F.col("__n"), (F.col("__s") + 1) * per_task)
    return slices.select(*columns, F.explode(F.sequence(first, last)).alias("row_num")).withColumn("row_num", F.col("row_num").cast("int"))


def surplus_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every copy after the first of each group of identical rows.

    Rows without a copy, usually nearly all, are dropped before the rest are expanded.
    """
    columns = list(columns or df.columns)
    surplus = df.groupBy(*columns).agg((F.count(F.lit(1)) - 1).alias("__n")).where(F.col("__n") > 0)
    return _expanded(surplus, columns, COPIES_PER_TASK).select(*df.columns)


def missing_profile(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: total_rows, sql_null, null_text (exactly ``NULL``) and empty_text (exactly ``''``).

    Non-text columns are compared as text, so they can only be SQL NULL.  All
    columns are measured in one aggregate over one scan.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        text = F.col(c).cast("string")
        aggs += [
            F.count_if(F.col(c).isNull()).cast("long").alias(f"n{i}"),
            F.count_if(text == "NULL").cast("long").alias(f"t{i}"),
            F.count_if(text == "").cast("long").alias(f"e{i}"),
        ]
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("sql_null"),
            F.col(f"t{i}").alias("null_text"),
            F.col(f"e{i}").alias("empty_text"),
        )
        for i, c in enumerate(columns)
    ]
    return one.select(F.col("__rows").cast("long").alias("total_rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        "total_rows",
        F.col("e.sql_null").alias("sql_null"),
        F.col("e.null_text").alias("null_text"),
        F.col("e.empty_text").alias("empty_text"),
    )



def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row comparing rows extracted with rows loaded: source_rows, target_rows, matches.

    Both sides are tagged and counted in a single aggregate over their union.
    """
    tagged = source.select(F.lit(1).alias("s"), F.lit(0).alias("t")).unionByName(
        target.select(F.lit(0).alias("s"), F.lit(1).alias("t"))
    )
    sums = tagged.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("target_rows"),
    )
    return sums.withColumn("matches", F.col("source_rows") == F.col("target_rows"))


def quality_summary(
    df: DataFrame,
    keys: Sequence[str],
    critical: Sequence[str] = (),
    date_order: tuple[str, str] | None = None,
    future: Column | None = None,
) -> DataFrame:
    """One row: total_rows, nulls_in_critical (rows with a NULL critical column, the keys by
    default), duplicate_rows (key groups holding 2+ rows), invalid_dates (start after end)
    and future_dates (rows where ``future`` holds).  Counts over no rows are 0.

    One grouping by key carries every per-row count, so the table is shuffled once.
    """
    critical = list(critical or keys)
    null_crit = F.lit(False)
    for c in critical:
        null_crit = null_crit | F.col(c).isNull()
    invalid = F.coalesce(F.col(date_order[0]) > F.col(date_order[1]), F.lit(False)) if date_order else F.lit(False)
    fut = F.coalesce(future, F.lit(False)) if future is not None else F.lit(False)
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(null_crit).alias("nulls"),
        F.count_if(invalid).alias("invalid"),
        F.count_if(fut).alias("future"),
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("nulls_in_critical"),
        F.count_if(F.col("n") > 1).cast("long").alias("duplicate_rows"),
        F.coalesce(F.sum("invalid"), F.lit(0)).cast("long").alias("invalid_dates"),
        F.coalesce(F.sum("future"), F.lit(0)).cast("long").alias("future_dates"),
    )


def row_hash(df: DataFrame, separator: str = "\u001f") -> Column:
    """Lower-case hex SHA-256 of the row's column texts in table order, SQL NULL as ``\\N``.

    Timestamps are written as ISO-8601 UTC with microseconds and ``Z``.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        parts.append(null_token(c))
    return F.sha2(F.concat_ws(separator, *parts), 256)
