"""A stored table in buckets by key, of which a merge rewrites only those that a batch touches.

Rows are dealt to buckets by a hash of their key, so all rows that a batch can
change lie in the buckets of the batch's own keys.  A merge reads and writes
these alone.  One commit record names the current folder of every bucket: the
untouched ones keep theirs, and a merge that fails leaves the record, and with it
the table, as it was.

Layout under the table root::

    data/<version>/key_bucket=<n>/part-*.parquet   what one commit wrote
    commits/part-*.parquet                     one row per commit
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quarry.operators.integrate import checked_broadcast
from quarry.session import new_run_id, stored
from quarry.sources.store import NoCommittedVersion, is_missing_path

log = logging.getLogger(__name__)

_RECORD = "version string, buckets int, folders map<int,string>, columns string"


@dataclass(frozen=True)
class Version:
    """The folder of each bucket that has rows, by number."""

    name: str
    buckets: int
    folders: dict[int, str]
    schema: StructType


class BucketedTable:
    """Rows of one table under ``root``, in ``buckets`` by ``keys``.

    Take as many buckets as leave a bucket of some gigabytes; a table keeps the number that
    it began with.  Key parts may be NULL, and NULL parts are equal.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = 32):
        self.spark, self.root, self.keys, self.buckets = spark, root.rstrip("/"), list(keys), buckets

    def dealt(self, df: DataFrame) -> DataFrame:
        """``df`` dealt to tasks as ``replace`` needs it, for columns that are cheaper to add afterwards than to shuffle."""
        return df.withColumn("key_bucket", self._bucket(self.buckets)).hint("rebalance", "key_bucket")

    def replace(self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None) -> Version:
        """Store ``df`` as the whole table; rows that were ``dealt`` are not shuffled again."""
        return self._commit(df if "key_bucket" in df.columns else self.dealt(df), {}, self.buckets, validate)

    def merge(
        self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], validate: Callable[[DataFrame], None] | None = None
    ) -> Version:
        """Store ``combine(rows, batch)`` in place of the rows of all buckets that the batch has keys in.

        What it returns must have keys of these rows only.  A table that was never written
        starts empty; an empty batch changes nothing.  ``validate`` gets the rows written and
        must raise to stop the commit.
        """
        before, staged, touched = self._staged(batch)
        if not touched and before.name:
            return before
        # Large buckets are written by several tasks, small ones by one.
        merged = combine(self._rows(before, touched), staged.drop("key_bucket")).withColumn("key_bucket", self._bucket(before.buckets))
        return self._commit(merged.hint("rebalance", "key_bucket"), self._others(before, touched), before.buckets, validate)

    def merge_best(
        self, batch: DataFrame, best: Callable[[DataFrame, list[str]], DataFrame], validate: Callable[[DataFrame], None] | None = None
    ) -> Version:
        """Like ``merge``, where one row of each key is chosen among the stored rows and the batch.

        ``best`` gets all these rows and the columns to group them by, which it must return too.  The
        rows are dealt to tasks by bucket before it, so choosing and writing need one shuffle together.
        Stored rows and batch should hold a key few times each, as a key falls to one task.
        """
        before, staged, touched = self._staged(batch)
        if not touched and before.name:
            return before
        both = self._rows(before, touched).unionByName(staged.drop("key_bucket"))
        both = both.withColumns({"key_bucket": self._bucket(before.buckets), "key_hash": F.xxhash64(*self.keys)})
        chosen = best(both.repartitionByRange("key_bucket", "key_hash"), ["key_bucket", "key_hash", *self.keys])
        return self._commit(chosen.drop("key_hash"), self._others(before, touched), before.buckets, validate)

    def remove(self, batch: DataFrame, on: Sequence[str]) -> Version:
        """Take out the stored rows that equal a row of ``batch`` in the columns ``on``, in the buckets of the batch's keys.

        Rows that stay are written by the tasks that read them, so none is shuffled unless ``batch`` is large.
        """
        before, staged, touched = self._staged(batch.select(*dict.fromkeys([*self.keys, *on])))
        if not touched:
            return before
        kept = self._rows(before, touched).join(checked_broadcast(staged.select(*on).distinct()), list(on), "left_anti")
        return self._commit(kept.withColumn("key_bucket", self._bucket(before.buckets)), self._others(before, touched), before.buckets, None)

    def read(self, version: Version | None = None) -> DataFrame:
        version = version or self.current()
        return self._rows(version, sorted(version.folders))

    def difference(self, old: Version, new: Version) -> DataFrame:
        """The rows of both versions with a column ``sign``, -1 for the old and 1 for the new.

        Buckets that no commit between the two wrote are not read, so all sums weighted by
        ``sign`` are the changes from one version to the other.
        """
        changed = [b for b in sorted(old.folders.keys() | new.folders.keys()) if old.folders.get(b) != new.folders.get(b)]
        gone, come = (self._rows(v, [b for b in changed if b in v.folders]).withColumn("sign", F.lit(sign)) for v, sign in ((old, -1), (new, 1)))
        return gone.unionByName(come)

    def versions(self) -> list[Version]:
        """All commits, the oldest first."""
        try:
            rows = self.spark.read.schema(_RECORD).parquet(f"{self.root}/commits").orderBy("version").collect()
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            return []
        return [Version(r["version"], r["buckets"], r["folders"], StructType.fromJson(json.loads(r["columns"]))) for r in rows]

    def current(self) -> Version:
        if not (found := self.versions()):
            raise NoCommittedVersion(self.root)
        return found[-1]

    def exists(self) -> bool:
        return bool(self.versions())

    def _staged(self, batch: DataFrame) -> tuple[Version, DataFrame, list[int]]:
        """The current version, the batch as stored with its buckets, and the numbers of these."""
        before = self.current() if self.exists() else Version("", self.buckets, {}, batch.schema)
        staged = stored(batch.withColumn("key_bucket", self._bucket(before.buckets)), "merged-batch")
        return before, staged, sorted(row["key_bucket"] for row in staged.select("key_bucket").distinct().collect())  # no more than there are buckets

    def _others(self, version: Version, touched: Sequence[int]) -> dict[int, str]:
        return {b: f for b, f in version.folders.items() if b not in touched}

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def _rows(self, version: Version, buckets: Sequence[int]) -> DataFrame:
        folders = [version.folders[b] for b in buckets if b in version.folders]
        if not folders:
            return self.spark.createDataFrame([], version.schema)
        return self.spark.read.schema(version.schema).parquet(*folders)

    def _commit(self, df: DataFrame, kept: dict[int, str], buckets: int, validate: Callable[[DataFrame], None] | None) -> Version:
        name = new_run_id()
        path = f"{self.root}/data/{name}"
        df.write.partitionBy("key_bucket").parquet(path)
        columns = StructType([f for f in df.schema.fields if f.name != "key_bucket"])
        written = self.spark.read.schema(StructType([*columns.fields, StructField("key_bucket", IntegerType())])).parquet(path)
        if validate is not None:
            validate(written.drop("key_bucket"))
        found = [row["key_bucket"] for row in written.select("key_bucket").distinct().collect()]
        folders = kept | {b: f"{path}/key_bucket={b}" for b in found}
        record = self.spark.createDataFrame([(name, buckets, folders, columns.json())], _RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        log.info("committed %s: %d of %d buckets written", self.root, len(found), buckets)
        return Version(name, buckets, folders, columns)
