"""A versioned Parquet table: whole-table replacement that a failed run cannot damage.

Each write goes to a fresh version folder; only after the data is fully
written is a one-row commit record appended to the table's commit log.
Readers take the newest committed version, so a run that fails half-way
leaves the previous version current.  Nothing is ever deleted or rewritten
in place: old versions stay until an operator removes them.

Layout under the table root::

    versions/<version>/part-*.parquet   data of one version
    commits/part-*.parquet              one row per committed version
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_id

log = logging.getLogger(__name__)


class NoCommittedVersion(LookupError):
    """The table has never been committed."""


def is_missing_path(err: AnalysisException) -> bool:
    condition = ""
    for getter in ("getCondition", "getErrorClass"):
        if hasattr(err, getter):
            condition = getattr(err, getter)() or ""
            if condition:
                break
    return condition == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


@dataclass(frozen=True)
class Commit:
    version: str
    path: str
    rows: int


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/commits"

    def version_path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def commit(
        self,
        df: DataFrame,
        partition_by: tuple[str, ...] = (),
        sort_within: tuple[str, ...] = (),
        options: dict[str, str] | None = None,
        repartition_by: tuple[str, ...] = (),
        validate=None,
    ) -> Commit:
        """Write ``df`` as a new version and make it current; returns the rows written.

        ``validate``, if given, is called with the written version read back and
        must raise to stop the commit; the staged version then never becomes current.
        """
        version = new_run_id()
        path = self.version_path(version)
        seen = Observation(f"rows_{version.replace('-', '_')}")
        out = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        if repartition_by:
            out = out.repartition(*[F.col(c) for c in repartition_by])
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("errorifexists").format("parquet").option("compression", "zstd")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        rows = int(seen.get.get("rows", 0))
        if validate is not None:
            validate(self.spark.read.parquet(path))
        self.record(version, rows)
        log.info("committed %s rows to %s as version %s", rows, self.root, version)
        return Commit(version, path, rows)

    def record(self, version: str, rows: int) -> None:
        """Make a written version the current one."""
        record = self.spark.createDataFrame([(version, rows)], "version string, rows long").withColumn("committed_at", F.current_timestamp())
        record.coalesce(1).write.mode("append").parquet(self._commits)

    def current(self) -> Commit:
        try:
            log_df = self.spark.read.parquet(self._commits)
        except AnalysisException as err:
            # Only a commit log that does not exist means "never committed"; any other
            # failure (storage errors, permissions) must surface, not look like an empty table.
            if is_missing_path(err):
                raise NoCommittedVersion(self.root) from err
            raise
        row = log_df.orderBy(F.col("version").desc()).select("version", "rows").first()
        if row is None:
            raise NoCommittedVersion(self.root)
        return Commit(row["version"], self.version_path(row["version"]), int(row["rows"]))

    def exists(self) -> bool:
        try:
            self.current()
            return True
        except NoCommittedVersion:
            return False

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current().path)


class TableSet:
    """Several tables that are replaced together: all of them by one commit, or none.

    A version holds a folder for each table under ``versions/<version>``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._log = VersionedTable(spark, root)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Write all tables, and only then make them current."""
        version = new_run_id()
        for name, table in tables.items():
            table.write.parquet(f"{self._log.version_path(version)}/{name}")
        self._log.record(version, len(tables))

    def read(self, name: str) -> DataFrame:
        return self._log.spark.read.parquet(f"{self._log.current().path}/{name}")
