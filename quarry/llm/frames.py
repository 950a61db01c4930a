"""Carrying a caller's columns through an operator without meeting their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def column(name: str, within: str | None = None) -> Column:
    """A column by its exact name, whatever characters it holds."""
    quoted = "`" + name.replace("`", "``") + "`"
    return F.col(f"{within}.{quoted}" if within else quoted)


def carried(df: DataFrame, text: str, **named: str) -> DataFrame:
    """``text``, the ``named`` columns under their new names, and all columns but the text as
    one struct ``carried``, where no name can clash."""
    rest = [column(c) for c in df.columns if c != text] or [F.lit(True).alias("none")]
    return df.select(
        F.struct(*rest).alias("carried"), column(text).alias("text"), *[column(old).alias(new) for new, old in named.items()]
    )


def with_carried(rows: DataFrame, others: str) -> StructType:
    """The schema of ``carried`` and the ``others``, given as in a table definition."""
    return StructType([rows.schema["carried"], *DataType.fromDDL(others).fields])


def restored(out: DataFrame, columns: list[str], text: str, results: list[str]) -> DataFrame:
    """The caller's columns back in their order, then the results; a column of the caller's
    with a result's name gives way to the result."""
    own = [column("text").alias(c) if c == text else column(c, "carried") for c in columns if c not in results]
    return out.select(*own, *results)
