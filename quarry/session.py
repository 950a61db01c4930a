"""Session settings and the shared working folder.

Every job runs with the session time zone pinned to UTC, because calendar
months, dates of instants and zone-less timestamp texts are all defined in UTC.

Stored tables, stream checkpoints and scratch outputs live under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage on a cluster).  When
that setting is absent, a session on one machine uses a folder under its
warehouse directory; a session on a cluster fails, since a folder that its
machines do not share would lose rows.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_SUBDIR = "quarry"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on: UTC session zone, adaptive execution, and a
    reliable checkpoint folder for jobs that cut lineage."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints, read from the session."""
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        try:
            found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        except Exception:
            found = None
    if not found:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        found = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(found)
    return found.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique name for one run's outputs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{checkpoint_dir(spark)}/{_SUBDIR}/runs/{job}/{new_run_id()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to a fresh folder of the shared working folder and read back.

    Cuts the plan's lineage without holding rows on executors, so losing one loses nothing.
    The folder is removed when the session ends.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    _delete_on_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(column: str, frames: Sequence[DataFrame], name: str) -> DataFrame:
    """All rows of ``frames``, like ``stored``, in Spark's buckets by ``column``: grouping by it, or by more columns, needs no shuffle.

    Meant for rows that come out of a join or a grouping on ``column``, where a task holds whole
    buckets.  From other plans, each task writes a file for every bucket.
    """
    spark = frames[0].sparkSession
    path, table = run_dir(spark, name), f"stored_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))  # as a join deals its rows
    for df in frames:
        df.write.bucketBy(buckets, column).saveAsTable(table, format="parquet", mode="append", path=path, compression="zstd")
    _delete_on_exit(spark, path)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only its name: the files are not the catalog's
    return rows


def _delete_on_exit(spark: SparkSession, path: str) -> None:
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(folder)


def table_root(spark: SparkSession, name: str, source: str) -> str:
    """Where a stored table built from ``source`` lives, stable across runs."""
    tag = hashlib.md5(source.encode("utf-8")).hexdigest()[:10]
    return f"{checkpoint_dir(spark)}/{_SUBDIR}/tables/{name}-{tag}"
