"""Stored staging tables: every raw export cleaned once, so later jobs read clean rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.cleaning import (
    CLEAN_APPLICATIONS_SQL,
    CLEAN_COHORTS_SQL,
    CLEAN_LEARNERS_SQL,
    CLEAN_MARKETING_SQL,
    CLEAN_OPPORTUNITIES_SQL,
    CLEAN_USERS_SQL,
    CleanTables,
)
from quarry.schemas import AUDITED_TABLES
from quarry.session import table_root
from quarry.sources.store import TableSet


def stage_exports(spark: SparkSession, data_dir: str, target: TableSet | None = None) -> TableSet:
    """Clean all six exports into staging tables named like them, replacing earlier ones together.

    If any table fails to clean, all earlier staging tables stay.  The exports are only read.
    """
    target = target or TableSet(spark, table_root(spark, "staging", data_dir))
    clean = CleanTables(spark, data_dir)
    tables = (clean.users, clean.learners, clean.applications, clean.opportunities, clean.cohorts, clean.marketing)
    target.replace(dict(zip(AUDITED_TABLES, tables, strict=True)))
    return target


def build_staging_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all exports and count, for each, its raw rows, staged rows and NULL cells."""
    staged, raw = stage_exports(spark, data_dir), CleanTables(spark, data_dir).raw
    counts = []
    for name in AUDITED_TABLES:
        table = staged.read(name)
        nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in table.columns])
        found = table.agg(F.count(F.lit(1)).alias("staged_rows"), nulls.cast("long").alias("null_cells"), F.lit(0).cast("long").alias("raw_rows"))
        rows = raw[name].agg(F.lit(0).cast("long").alias("staged_rows"), F.lit(0).cast("long").alias("null_cells"), F.count(F.lit(1)).alias("raw_rows"))
        counts.append(found.unionByName(rows).withColumn("table_name", F.lit(name)))
    sums = [F.sum(c).alias(c) for c in ("raw_rows", "staged_rows", "null_cells")]
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(*sums)


_CLEAN = (CLEAN_USERS_SQL, CLEAN_LEARNERS_SQL, CLEAN_APPLICATIONS_SQL, CLEAN_OPPORTUNITIES_SQL, CLEAN_COHORTS_SQL, CLEAN_MARKETING_SQL)
BUILD_STAGING_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}', (SELECT count(*) FROM {t}), (SELECT count(*) FROM ({sql})), (SELECT count(*) FILTER (value IS NULL) "
    f"FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ({sql})) UNPIVOT INCLUDE NULLS (value FOR name IN (*)))"
    for t, sql in zip(AUDITED_TABLES, _CLEAN, strict=True)
)
