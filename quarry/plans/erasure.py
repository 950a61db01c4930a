"""Erasing people from every table that holds their data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.integrate import checked_broadcast
from quarry.session import run_dir, stored
from quarry.sources.buckets import BucketedTable, Version

# The column of each table that names the person a row is about.
PERSON_COLUMNS = {
    "portal_users": "user_id",
    "profile_updates": "user_id",
    "learner_profiles": "learner_id",
    "applications": "enrollment_id",
    "master": "user_id",
}


def person(column: str) -> Column:
    """The person an id stands for: letter case and the ``Learner#`` prefix do not matter."""
    return F.replace(F.lower(F.col(column)), F.lit("learner#"), F.lit(""))


def erase_people(tables: Mapping[str, DataFrame], requests: DataFrame, folder: str | None = None) -> DataFrame:
    """Write every table without the rows of the requested people, and count what went.

    ``requests`` has one column, ``person``; NULL is nobody.  The copies go to one
    folder per table name under ``folder`` (by default a new one in the shared working folder).
    The inputs are left as they are.
    """
    # Stored first, so that a join too large to broadcast can still split a person with very many rows.
    wanted = stored(requests.select("person").where("person IS NOT NULL").distinct(), "erasure_requests")
    spark = wanted.sparkSession
    folder = folder or run_dir(spark, "erase_people")
    wanted = checked_broadcast(wanted)
    reports = []
    for name, table in tables.items():
        same = person(PERSON_COLUMNS[name]) == F.col("person")
        table.join(wanted, same, "left_anti").write.mode("errorifexists").parquet(f"{folder}/{name}", compression="zstd")
        left = spark.read.schema(table.schema).parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("rows_left"))
        rows = table.groupBy(person(PERSON_COLUMNS[name]).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
        erased = F.col("person").isNotNull()
        before = rows.join(wanted, F.col("id") == F.col("person"), "left").agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_before"),
            F.coalesce(F.sum(F.when(erased, F.col("rows"))), F.lit(0)).alias("rows_erased"),
            F.count_if(erased).alias("persons_erased"),
        )
        reports.append(
            before.withColumn("rows_left", F.lit(left.first()["rows_left"])).select(
                F.lit(name).alias("table_name"), "rows_before", "rows_erased", "rows_left", "persons_erased"
            )
        )
    return reduce(DataFrame.unionByName, reports)


def erase_from_master(master: BucketedTable, requests: DataFrame) -> Version:
    """Take the requested people out of a stored master, of which only the buckets with their rows are rewritten."""
    wanted = checked_broadcast(stored(requests.select("person").where("person IS NOT NULL").distinct(), "erasure_requests"))
    rows = master.read().join(wanted, person("user_id") == F.col("person"), "left_semi")
    return master.remove(rows, ["user_id"])
