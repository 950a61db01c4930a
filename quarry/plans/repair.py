"""Repair of references that miss their parent only by letter case, white space or prefix.

The joins of the master compare keys exactly, so such a reference loses its
rows.  It is mended only where a single parent fits: guessing between two would
give one person's rows to another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ids import LEARNER_PREFIX
from quarry.functions.text import col, nullify, remove_token
from quarry.operators.integrate import fits_broadcast
from quarry.plans.cleaning import CleanTables, clean_applications, clean_learners
from quarry.plans.master import accept_master, assert_load_keys, build_master
from quarry.plans.quality import FIND_ORPHAN_ROWS_SQL, find_orphan_rows
from quarry.session import run_dir, stored, table_root
from quarry.sources.raw import RawTables, raw_path, read_raw
from quarry.sources.store import VersionedTable

# The parent table and key that each reference points to.
PARENTS = {
    "learner_user": ("users", "user_id"),
    "application_user": ("users", "user_id"),
    "application_opportunity": ("opportunities", "opportunity_id"),
    "application_cohort": ("cohorts", "cohort_code"),
}


def plain_key(c: str | Column) -> Column:
    """A key without letter case, white space and ``learner#``."""
    return F.replace(F.regexp_replace(F.lower(col(c)), r"(?U)\s+", ""), F.lit("learner#"), F.lit(""))


def match_orphans(orphans: DataFrame, clean: CleanTables) -> DataFrame:
    """Per relationship and distinct ``child_key`` of the orphan rows: ``orphan_rows``, how many parent keys
    have the same plain form (``candidates``), and the ``parent_key`` if it is the only one."""
    table_of = F.create_map(*[F.lit(x) for relationship, (table, _) in PARENTS.items() for x in (relationship, table)])
    counted = orphans.groupBy("relationship", "child_key").agg(F.count(F.lit(1)).alias("orphan_rows"))
    keys = [
        getattr(clean, table).select(F.lit(table).alias("parent"), F.col(key).alias("key")).where("key IS NOT NULL").distinct()
        for table, key in sorted(set(PARENTS.values()))
    ]
    parents = reduce(DataFrame.unionByName, keys).groupBy("parent", plain_key("key").alias("plain")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("key").alias("key")
    )
    wanted = counted.withColumn("parent", table_of[F.col("relationship")]).withColumn("plain", plain_key("child_key"))
    return wanted.join(parents, ["parent", "plain"], "left").select(
        "relationship", "child_key", "orphan_rows", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("key")).alias("parent_key"),
    )


def repaired_exports(raw: RawTables, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The raw learner profiles and applications with every matched reference put right; all else stays."""
    fixes = matches.where("parent_key IS NOT NULL")
    small = fits_broadcast(fixes)

    def mend(table: DataFrame, relationship: str, column: str, key: Column, prefix: str = "") -> DataFrame:
        own = fixes.where(F.col("relationship") == relationship).select(F.col("child_key").alias("_from"), F.col("parent_key").alias("_to"))
        joined = table.join(F.broadcast(own) if small else own, key == F.col("_from"), "left")
        return joined.withColumn(column, F.coalesce(F.concat(F.lit(prefix), "_to"), column)).select(*table.columns)

    learners = mend(raw.learners, "learner_user", "learner_id", remove_token("learner_id", LEARNER_PREFIX), LEARNER_PREFIX)
    apps = mend(raw.applications, "application_user", "enrollment_id", remove_token("enrollment_id", LEARNER_PREFIX), LEARNER_PREFIX)
    apps = mend(apps, "application_opportunity", "learner_id", F.col("learner_id"))
    return learners, mend(apps, "application_cohort", "assigned_cohort", nullify("assigned_cohort", ("NULL", "")))


def repair_orphan_references(
    spark: SparkSession, data_dir: str, folder: str | None = None, target: VersionedTable | None = None
) -> DataFrame:
    """Write repaired copies of the learner profiles and applications, load the master from them,
    and return what was found for each orphan key.

    The copies go to ``folder`` (by default a new one in the shared working folder), named like the
    exports, which are only read.  The master becomes a new version of ``target``; the regular master stays.
    """
    clean = CleanTables(spark, data_dir)
    assert_load_keys(clean.raw)
    matches = stored(match_orphans(find_orphan_rows(spark, data_dir), clean), "orphan_matches")
    folder = folder or run_dir(spark, "repaired_exports")
    names = ("learner_profiles", "applications")
    for name, copy in zip(names, repaired_exports(clean.raw, matches), strict=True):
        copy.write.mode("errorifexists").parquet(raw_path(folder, name))
    learners, applications = (read_raw(spark, folder, name) for name in names)
    master = build_master(
        clean.users, clean_learners(learners), clean_applications(applications), clean.opportunities, clean.cohorts, keep_choice=True
    )
    target = target or VersionedTable(spark, table_root(spark, "repaired_master", data_dir))
    target.commit(master, validate=accept_master)
    return matches


def repair_orphan_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_orphan_references(spark, data_dir)


def _plain_sql(key: str) -> str:
    return f"replace(regexp_replace(lower({key}), '[\\s\\x0B\\x{{85}}\\p{{Z}}]+', '', 'g'), 'learner#', '')"


REPAIR_ORPHAN_REFERENCES_SQL = f"""
WITH orphans AS (SELECT relationship, child_key, count(*) AS orphan_rows FROM ({FIND_ORPHAN_ROWS_SQL}) GROUP BY ALL),
parents AS (
  SELECT DISTINCT unnest(['learner_user', 'application_user']) AS relationship, user_id AS key FROM portal_users
  UNION SELECT 'application_opportunity', opportunity_id FROM opportunities
  UNION SELECT 'application_cohort', cohort_code FROM cohorts)
SELECT o.relationship, child_key, orphan_rows, count(key) AS candidates, CASE WHEN count(key) = 1 THEN min(key) END AS parent_key
FROM orphans o LEFT JOIN parents p ON o.relationship = p.relationship AND {_plain_sql("child_key")} = {_plain_sql("key")}
GROUP BY 1, 2, 3
"""
