"""Reading raw spreadsheet exports back into the declared all-text tables.

``load_raw_exports`` reads one CSV export per raw table by column position with
the table's declared schema and compares the rows read with the table as
stored, as multisets: SQL NULL, ``''`` and ``NULL`` must stay distinct and
every space, tab, quote, ``#`` and non-ASCII character must survive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.schemas import AUDITED_TABLES, RAW_SCHEMAS
from quarry.session import prepare
from quarry.sources.csv import load_csv, rows_compared
from quarry.sources.raw import read_raw


def export_path(csv_dir: str, table: str) -> str:
    return f"{csv_dir.rstrip('/')}/{table}.csv"


def load_raw_export(spark: SparkSession, csv_dir: str, table: str) -> DataFrame:
    """One raw export, read by position under the table's declared schema."""
    return load_csv(spark, export_path(csv_dir, table), RAW_SCHEMAS[table])


def load_raw_exports(spark: SparkSession, csv_dir: str, data_dir: str, tables=AUDITED_TABLES) -> DataFrame:
    """Per table: rows read from its CSV export and whether they equal the stored table."""
    prepare(spark)
    rows = []
    for t in tables:
        loaded = load_raw_export(spark, csv_dir, t)
        stored = read_raw(spark, data_dir, t)
        rows.append((t, *rows_compared(loaded, stored)))
    return spark.createDataFrame(rows, "table_name string, rows_read long, rows_equal boolean")
