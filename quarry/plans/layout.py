"""A stored layout of the master that makes filters on seven columns cheap.

Instead of secondary indexes, the files are arranged so Parquet readers skip
what a filter cannot match:

* an encoded copy of ``category`` (a handful of values) names the folders, so a
  category filter opens only one; the column itself stays in the files, where NULL,
  the empty text and ``007`` keep their difference;
* rows are range-partitioned and sorted by gender and degree first, which have a
  few values each, and then by opportunity, cohort and user.  So each gender and each
  degree lies in a few stretches of the files, and within a stretch so do
  opportunities and cohorts: row-group minima and maxima prune filters on any of
  them.  Range partitioning samples the data, so an opportunity holding a tenth of
  all rows spreads over many files instead of one;
* Bloom filters on user_id, email, opportunity_code and cohort_code let point
  lookups skip row groups that statistics cannot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import month_start
from quarry.plans.master import MASTER_SQL, current_master, exports_state
from quarry.schemas import MASTER_COLUMNS
from quarry.session import prepare, stored, table_root
from quarry.sources.store import Commit, VersionedTable

LOOKUP_COLUMNS = ("user_id", "opportunity_code", "cohort_code", "email", "gender", "degree", "category")
BLOOM_COLUMNS = ("user_id", "email", "opportunity_code", "cohort_code")
EXTRACT_COLUMNS = ("gender", "country", "degree", "category")


def write_for_lookup(
    df: DataFrame,
    target: VersionedTable,
    partition_by: tuple[str, ...] = ("category",),
    range_by: tuple[str, ...] = ("category", "gender", "degree", "opportunity_code", "user_id"),
    sort_by: tuple[str, ...] = ("gender", "degree", "opportunity_code", "cohort_code", "user_id"),
    bloom: tuple[str, ...] = BLOOM_COLUMNS,
) -> Commit:
    """Store ``df`` as a new version arranged for lookups (defaults suit the master).

    Encoded copies of the ``partition_by`` columns become folders; rows are range-partitioned on
    ``range_by`` (sampled boundaries, so a hot value spreads over files) and
    sorted within files by ``sort_by``; ``bloom`` columns get Parquet Bloom filters.
    """
    options = {f"parquet.bloom.filter.enabled#{c}": "true" for c in bloom}
    options["parquet.enable.dictionary"] = "true"
    arranged = df.repartitionByRange(*range_by) if range_by else df
    arranged = arranged.withColumns({f"{c}_folder": folder(F.col(c)) for c in partition_by})
    return target.commit(arranged, partition_by=tuple(f"{c}_folder" for c in partition_by), sort_within=sort_by, options=options)


def folder(value: Column) -> Column:
    """The folder name of a value: text that no reader takes for a number or a NULL."""
    return F.coalesce(F.concat(F.lit("is-"), F.url_encode(value)), F.lit("none"))


def lookup(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """Master rows whose ``column`` equals ``value``; the filter is pushed into the scan."""
    rows = spark.read.parquet(path).where(F.col(column) == F.lit(value))
    if f"{column}_folder" in rows.columns:
        rows = rows.where(F.col(f"{column}_folder") == folder(F.lit(value)))
    return rows.select(*MASTER_COLUMNS)


def rows_per_category(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).groupBy("category").agg(F.count(F.lit(1)).alias("rows"))


def _lookup_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """The layout of the exports as they are now: changed files have a table of their own."""
    return VersionedTable(prepare(spark), table_root(spark, "master_lookup", f"{data_dir} {exports_state(spark, data_dir)}"))


def write_master_lookup(spark: SparkSession, data_dir: str, target: VersionedTable | None = None) -> Commit:
    """Store the master of the exports under ``data_dir`` for lookups."""
    return write_for_lookup(current_master(spark, data_dir), target or _lookup_table(spark, data_dir))


def stored_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master stored for lookups; it is built only if it never was or an export changed since."""
    target = _lookup_table(spark, data_dir)
    if not target.exists():
        write_master_lookup(spark, data_dir, target)
    return target.read()


def dashboard_extract(master: DataFrame) -> DataFrame:
    """Applications per month, gender, country, degree and category together: any chart of the
    dashboard, filtered by the others, is a sum over these rows."""
    return master.groupBy(month_start("apply_date").alias("apply_month"), *EXTRACT_COLUMNS).agg(
        F.count(F.lit(1)).alias("applications")
    )


def refresh_extract(extract: VersionedTable, moved: DataFrame) -> DataFrame:
    """Bring the stored extract up to date with a changed master, and return what changed.

    ``moved`` holds master rows with a ``sign``: -1 for rows that went, 1 for rows that came.  Rows
    that are the same before and after may be in it or not, as their signs add up to nothing.
    Returns a row for each combination whose count changed, with ``applications_before`` and
    ``applications_after``; the stored extract keeps combinations that still have rows.
    """
    columns = ["apply_month", *EXTRACT_COLUMNS]
    changes = moved.select(month_start("apply_date").alias("apply_month"), *EXTRACT_COLUMNS, F.lit(0).cast("long").alias("before"), F.col("sign").cast("long"))
    before = extract.read().select(*columns, F.col("applications").alias("before"), F.lit(0).cast("long").alias("sign"))
    both = before.unionByName(changes).groupBy(*columns).agg(F.sum("before").alias("applications_before"), F.sum("sign").alias("sign"))
    both = stored(both.withColumn("applications_after", F.col("applications_before") + F.col("sign")).drop("sign"), "extract-changes")
    extract.commit(both.where("applications_after > 0").select(*columns, F.col("applications_after").alias("applications")))
    return both.where("applications_before <> applications_after")


def write_master_lookup_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows_per_category(spark, write_master_lookup(spark, data_dir).path)


def dashboard_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the extract as a table of its own and returns it."""
    extract = dashboard_extract(stored_lookup(spark, data_dir))
    target = VersionedTable(spark, table_root(spark, "dashboard_extract", data_dir))
    return spark.read.parquet(target.commit(extract).path)


DASHBOARD_EXTRACT_SQL = f"""
SELECT CAST(date_trunc('month', apply_date) AS DATE) AS apply_month, gender, country, degree, category, count(*) AS applications
FROM ({MASTER_SQL}) GROUP BY ALL
"""
