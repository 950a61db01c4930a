"""Column profiles of a growing export, kept per file and merged.

A profile of each file is stored once: counts, least and greatest value, and a
sketch of the distinct values.  All of these merge, so the state of the table at
the end of any month is put together from profiles, and a new file is the only
one that is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import month_start
from quarry.operators.discover import MISSING
from quarry.schemas import APPLICATIONS_TEXT_COLUMNS, RAW_SCHEMAS
from quarry.session import prepare, table_root
from quarry.sources.raw import read_raw
from quarry.sources.store import is_missing_path

#: Sketches of 2**14 registers: a standard error below 1 %.
_REGISTERS = 14
_PROFILE = (
    "file string, export_month date, column_name string, total_rows long, missing long, least_value string, greatest_value string, sketch binary"
)


def profile_new_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored profiles of all files of the application export, after adding those of files not seen before.

    A file is known by its name, size and time; a file written anew is read again, and its old
    profile no longer counts.
    """
    raw = read_raw(prepare(spark), data_dir, "applications")
    root = root or table_root(spark, "application_profiles", data_dir)
    file = F.concat_ws(" ", "_metadata.file_path", F.unix_micros("_metadata.file_modification_time"), "_metadata.file_size")
    present = raw.select(F.col("_metadata.file_path").alias("path"), file.alias("file")).distinct()
    known = _stored(spark, root)
    new = [row["path"] for row in present.join(known.select("file").distinct(), "file", "left_anti").collect()]
    if new:
        rows = spark.read.schema(RAW_SCHEMAS["applications"]).parquet(*new).withColumn("file", file)
        _profiles(rows).write.mode("append").parquet(root)
        known = _stored(spark, root)
    return known.join(present.select("file"), "file", "left_semi")


def _stored(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_PROFILE).parquet(root)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], _PROFILE)


def _profiles(rows: DataFrame) -> DataFrame:
    """One row per file, export month and text column."""
    values = {c: F.when(~F.col(c).isin(*MISSING), F.col(c)) for c in APPLICATIONS_TEXT_COLUMNS}
    measures = {
        c: F.struct(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("total_rows"), F.count_if(v.isNull()).alias("missing"),
            F.min(v).alias("least_value"), F.max(v).alias("greatest_value"), F.hll_sketch_agg(v, _REGISTERS).alias("sketch"),
        )
        for c, v in values.items()
    }
    found = rows.groupBy("file", month_start("exported_at").alias("export_month")).agg(*[m.alias(c) for c, m in measures.items()])
    return found.select("file", "export_month", F.explode(F.array(*measures)).alias("own")).select("file", "export_month", "own.*")


def profile_history(profiles: DataFrame) -> DataFrame:
    """For each export month and column, the profile of all rows exported up to its end."""
    months = profiles.select(F.col("export_month").alias("month")).distinct()
    upto = profiles.join(F.broadcast(months), F.col("export_month") <= F.col("month"))  # a row for each month
    return upto.groupBy(F.col("month").alias("export_month"), "column_name").agg(
        F.sum("total_rows").alias("total_rows"), F.sum("missing").alias("missing"), F.min("least_value").alias("least_value"),
        F.max("greatest_value").alias("greatest_value"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
    )


def export_profile_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality and range of each application column, month by month."""
    return profile_history(profile_new_files(spark, data_dir))
