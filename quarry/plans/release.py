"""A release of the master for outsiders: no ids, names or e-mails, and nobody stands out.

Personal details are blanked one after another, until each user shares what is
left with at least nine others.  Users are counted per combination of details,
so the rounds run over combinations, never over users or master rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.integrate import checked_broadcast
from quarry.plans.master import MASTER_SQL, current_master
from quarry.session import stored, table_root
from quarry.sources.store import VersionedTable

#: Details in the order in which they are blanked, the last first.
DETAILS = ("gender", "country", "state", "birth_decade", "city")
LEAST_USERS = 10


def _same(left: DataFrame, right: DataFrame, columns) -> F.Column:
    """Equal in all columns, NULL equal to NULL; those of ``right`` begin with ``_``."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"_{c}"]) for c in columns])


def blanked_details(users: DataFrame, least: int = LEAST_USERS) -> DataFrame:
    """What to release for each combination of details: ``_gender`` to ``_city`` give the combination.

    ``users`` has one row per user.  A round releases every combination held by ``least`` users or more;
    all others lose one more detail, are counted together anew and go on to the next round.
    """
    groups = stored(users.groupBy(*DETAILS).agg(F.count(F.lit(1)).alias("users")), "detail_groups")
    found, left, shown = groups, groups, F.lit(None).cast("int")
    for kept in range(len(DETAILS), 0, -1):
        columns = DETAILS[:kept]
        left = left.groupBy(*columns).agg(F.sum("users").alias("users"))
        enough = left.where(F.col("users") >= least).select(*[F.col(c).alias(f"_{c}") for c in columns], F.lit(kept).alias(f"kept_{kept}"))
        left = left.where(F.col("users") < least)
        found = found.join(enough, _same(found, enough, columns), "left").select(*found.columns, f"kept_{kept}")
        shown = F.coalesce(shown, F.col(f"kept_{kept}"))
    return found.select(
        *[F.col(c).alias(f"_{c}") for c in DETAILS],
        *[F.when(shown > i, F.col(c)).alias(c) for i, c in enumerate(DETAILS)],
    )


def release_master(master: DataFrame, target: VersionedTable, least: int = LEAST_USERS) -> DataFrame:
    """Store one row per master row, with its user's released details and no other personal data."""
    year = F.year("birth_date")
    rows = master.withColumn("birth_decade", year - year % 10)
    details = checked_broadcast(stored(blanked_details(rows.select("user_id", *DETAILS).distinct(), least), "released_details"))
    released = rows.join(details, _same(rows, details, DETAILS)).select(
        *[details[c] for c in ("gender", "country", "state", "city", "birth_decade")],
        "category", "status", F.trunc(F.to_date("apply_date"), "month").alias("apply_month"),
    )
    target.commit(released)
    return target.read()


def public_master_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_master(current_master(spark, data_dir), VersionedTable(spark, table_root(spark, "public_master_release", data_dir)))


PUBLIC_MASTER_RELEASE_SQL = f"""
WITH m AS (SELECT *, CAST(year(birth_date) - year(birth_date) % 10 AS INTEGER) AS birth_decade FROM ({MASTER_SQL})),
p AS (SELECT DISTINCT user_id, gender, country, state, city, birth_decade FROM m),
r1 AS (SELECT *, count(*) OVER (PARTITION BY gender, country, state, city, birth_decade) AS n FROM p),
r2 AS (SELECT * REPLACE (CAST(NULL AS VARCHAR) AS city, count(*) OVER (PARTITION BY gender, country, state, birth_decade) AS n)
       FROM r1 WHERE n < 10),
r3 AS (SELECT * REPLACE (CAST(NULL AS INTEGER) AS birth_decade, count(*) OVER (PARTITION BY gender, country, state) AS n)
       FROM r2 WHERE n < 10),
r4 AS (SELECT * REPLACE (CAST(NULL AS VARCHAR) AS state, count(*) OVER (PARTITION BY gender, country) AS n) FROM r3 WHERE n < 10),
r5 AS (SELECT * REPLACE (CAST(NULL AS VARCHAR) AS country, count(*) OVER (PARTITION BY gender) AS n) FROM r4 WHERE n < 10),
released AS (
  SELECT * FROM r1 WHERE n >= 10 UNION ALL SELECT * FROM r2 WHERE n >= 10 UNION ALL SELECT * FROM r3 WHERE n >= 10
  UNION ALL SELECT * FROM r4 WHERE n >= 10 UNION ALL SELECT * REPLACE (CASE WHEN n >= 10 THEN gender END AS gender) FROM r5)
SELECT r.gender, r.country, r.state, r.city, r.birth_decade, m.category, m.status, CAST(date_trunc('month', m.apply_date) AS DATE) AS apply_month
FROM m JOIN released r USING (user_id)
"""
