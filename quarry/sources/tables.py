"""Catalog tables: staging copies, declared tables, appends and full refreshes.

These are the table-level verbs of a load.  Staging never mutates an input:
a stage is a new table (or, in a pipeline, simply the lazy projection).
Declared keys are enforced by checks before writing, since Parquet tables
do not enforce them.  Whole-table replacement that must survive a failed run
uses ``quarry.sources.store.VersionedTable``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.keys import KeyViolation, key_report, repeated_keys
from quarry.session import stored


def stage_table(df: DataFrame, name: str, with_data: bool = True) -> DataFrame:
    """Create catalog table ``name`` with ``df``'s schema, filled or empty, and return it."""
    source = df if with_data else df.where("false")
    source.write.mode("errorifexists").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def create_table(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """Create a declared Parquet table unless it exists; returns the table."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet")
    return spark.table(name)


def append_table(df: DataFrame, name: str, keys: Sequence[str] = ()) -> None:
    """Append rows by column name.  With ``keys``, old and new rows are checked together
    first, and a NULL or repeated key refuses the append before anything is written."""
    spark = df.sparkSession
    target = spark.table(name)
    rows = df.select(*target.columns)
    if keys:
        both = target.select(*keys).unionByName(rows.select(*keys))
        report = key_report(both, list(keys)).first()
        if report["null_keys"] or report["repeated_keys"]:
            raise KeyViolation(f"append to {name} refused: {report['null_keys']} NULL keys, {report['repeated_keys']} repeated keys")
    rows.write.mode("append").insertInto(name)


@dataclass(frozen=True)
class AppendReport:
    """What was found in a batch, whether it was appended, and the table's rows afterwards."""

    offered: int
    null_keys: int
    repeated_keys: int
    unreadable: int
    accepted: bool
    stored: int


def append_batch(batch: DataFrame, name: str, keys: Sequence[str]) -> AppendReport:
    """Append a batch of texts to a declared table, as a whole or not at all.

    Columns are matched by name and read in the table's types.  A text that its type
    cannot hold, a NULL in a key, or a key that table and batch together hold twice
    refuses the batch before anything is written.  The batch is stored first, so the
    rows checked are the rows appended.
    """
    spark = batch.sparkSession
    target = spark.table(name)
    staged = stored(batch, "staged_batch")
    fields = target.schema.fields
    typed = staged.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])
    unreadable = [F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull() for f in fields]
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    found = staged.agg(
        F.count(F.lit(1)).alias("offered"),
        F.count_if(no_key).alias("null_keys"),
        F.count_if(reduce(lambda a, b: a | b, unreadable)).alias("unreadable"),
    ).first()
    repeated = repeated_keys(typed.where(~no_key).select(*keys).unionByName(target.select(*keys)), keys).count()
    accepted = not (found["null_keys"] or found["unreadable"] or repeated)
    if accepted:
        typed.write.mode("append").insertInto(name)
    return AppendReport(found["offered"], found["null_keys"], repeated, found["unreadable"], accepted, spark.table(name).count())
