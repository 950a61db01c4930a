"""Jobs about what learners do: how far they get from account to completed
opportunity, and which opportunities draw the same learners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import month_start
from quarry.operators.integrate import checked_broadcast
from quarry.plans.applications import DEDUPLICATE_APPLICATIONS_SQL, deduplicate_applications
from quarry.plans.cleaning import CLEAN_APPLICATIONS_SQL, CLEAN_LEARNERS_SQL, CLEAN_USERS_SQL, CleanTables
from quarry.plans.master import MASTER_SQL, current_master
from quarry.session import stored

COMPLETED = "Completed"
DROPPED_OUT = "Dropped Out"


def learner_journey_funnel(users: DataFrame, learners: DataFrame, apps: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per signup month: accounts, and how many of them reached each further step.

    A step counts only users who took the one before.  A placed application is one
    whose cohort exists.  Applications shrink to one row per user before they meet
    the users, so a user with very many of them weighs no more than any other.
    """
    codes = cohorts.select(F.col("cohort_code").alias("known_cohort")).where("known_cohort IS NOT NULL").distinct()
    latest = deduplicate_applications(apps).where(F.col("user_id").isNotNull())
    placed = F.col("known_cohort").isNotNull()
    progress = (
        latest.join(checked_broadcast(codes), F.col("assigned_cohort") == F.col("known_cohort"), "left")
        .groupBy("user_id")
        .agg(
            F.lit(True).alias("applied"),
            F.max(placed).alias("placed"),
            F.max(placed & F.col("status").eqNullSafe(COMPLETED)).alias("completed"),
            F.max(placed & F.col("status").eqNullSafe(DROPPED_OUT)).alias("dropped_out"),
        )
    )
    profiles = learners.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("profile", F.lit(True))
    reached = users.select("user_id", "user_create_date").join(profiles, "user_id", "left").join(progress, "user_id", "left")
    has_profile = F.col("profile").isNotNull()
    return reached.groupBy(month_start("user_create_date").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(has_profile).alias("with_profile"),
        F.count_if(has_profile & F.col("applied")).alias("applied"),
        F.count_if(has_profile & F.col("placed")).alias("placed"),
        F.count_if(has_profile & F.col("completed")).alias("completed"),
        F.count_if(has_profile & F.col("dropped_out") & ~F.col("completed")).alias("dropped_out"),
    )


def opportunities_applied_together(apps: DataFrame) -> DataFrame:
    """Pairs of opportunities that share learners, with the lift over chance.

    Learners who applied to the same set of opportunities are counted together first,
    and pairs are made once per set.  A set holds each opportunity once at most, so
    it is bounded by the opportunity list however often a learner applied.
    """
    held = (
        apps.where(F.col("user_id").isNotNull() & F.col("learner_id").isNotNull())
        .select("user_id", F.col("learner_id").alias("opportunity"))
        .distinct()
    )
    sets = stored(
        held.groupBy("user_id")
        .agg(F.array_sort(F.collect_list("opportunity")).alias("opportunities"))
        .groupBy("opportunities")
        .agg(F.count(F.lit(1)).alias("learners")),
        "opportunity_sets",
    )
    everyone = sets.agg(F.sum("learners")).first()[0] or 0
    per_opportunity = checked_broadcast(
        sets.select(F.explode("opportunities").alias("opportunity"), "learners")
        .groupBy("opportunity")
        .agg(F.sum("learners").alias("n"))
    )
    pairs = (
        sets.select("opportunities", "learners", F.posexplode("opportunities").alias("place", "opportunity_a"))
        .select(
            "opportunity_a",
            F.explode(F.slice("opportunities", F.col("place") + 2, F.size("opportunities"))).alias("opportunity_b"),
            "learners",
        )
        .groupBy("opportunity_a", "opportunity_b")
        .agg(F.sum("learners").alias("shared_learners"))
    )
    first = per_opportunity.select(F.col("opportunity").alias("opportunity_a"), F.col("n").alias("learners_a"))
    second = per_opportunity.select(F.col("opportunity").alias("opportunity_b"), F.col("n").alias("learners_b"))
    chance = F.col("learners_a").cast("double") * F.col("learners_b")
    return (
        pairs.join(first, "opportunity_a")
        .join(second, "opportunity_b")
        .select(
            "opportunity_a", "opportunity_b", "learners_a", "learners_b", "shared_learners",
            (F.col("shared_learners").cast("double") * F.lit(everyone) / chance).alias("lift"),
        )
    )


def learner_cohort_overlaps(master: DataFrame) -> DataFrame:
    """Learners who are in two cohorts or more on some day.

    ``cohorts``: all of theirs; ``peak_cohorts``: the most on one day, first on ``peak_day``;
    ``overlap_days``: days with two or more.  A learner is in a cohort from its first to its last
    day, once.  Counts go up on first days and down after last days, so days are never listed.
    """
    dated = master.where("start_date IS NOT NULL AND end_date >= start_date")
    stays = dated.select("user_id", "cohort_code", "start_date", "end_date").distinct()
    turns = F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("step")), F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("step"))
    )
    days = stays.select("user_id", F.explode(turns).alias("turn")).groupBy("user_id", "turn.day").agg(
        F.sum("turn.step").alias("step"), F.count_if(F.col("turn.step") == 1).alias("begun")
    )
    along = Window.partitionBy("user_id").orderBy("day")
    counted = days.select("user_id", "day", "begun", F.sum("step").over(along).alias("at_once"), F.lead("day").over(along).alias("until"))
    most = F.max(F.struct("at_once", (-F.unix_date("day")).alias("earliest"), "day"))
    found = counted.groupBy("user_id").agg(
        F.sum("begun").alias("cohorts"), most.alias("most"),
        F.sum(F.when(F.col("at_once") >= 2, F.date_diff("until", "day"))).cast("long").alias("overlap_days"),
    )
    return found.where("most.at_once >= 2").select(
        "user_id", "cohorts", F.col("most.at_once").alias("peak_cohorts"), F.col("most.day").alias("peak_day"), "overlap_days"
    )


def learner_cohort_overlaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learner_cohort_overlaps(current_master(spark, data_dir))


def learner_journey_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return learner_journey_funnel(t.users, t.learners, t.applications, t.raw.cohorts)


def opportunities_applied_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opportunities_applied_together(CleanTables(spark, data_dir).applications)


LEARNER_JOURNEY_FUNNEL_SQL = f"""
WITH u AS ({CLEAN_USERS_SQL}), l AS ({CLEAN_LEARNERS_SQL}), d AS ({DEDUPLICATE_APPLICATIONS_SQL}),
placed AS (SELECT * FROM d WHERE assigned_cohort IN (SELECT cohort_code FROM cohorts WHERE cohort_code IS NOT NULL)),
s AS (SELECT CAST(date_trunc('month', user_create_date) AS DATE) AS signup_month,
    EXISTS (SELECT 1 FROM l WHERE l.user_id = u.user_id) AS profile,
    EXISTS (SELECT 1 FROM d WHERE d.user_id = u.user_id) AS applied,
    EXISTS (SELECT 1 FROM placed p WHERE p.user_id = u.user_id) AS placed,
    EXISTS (SELECT 1 FROM placed p WHERE p.user_id = u.user_id AND p.status = 'Completed') AS completed,
    EXISTS (SELECT 1 FROM placed p WHERE p.user_id = u.user_id AND p.status = 'Dropped Out') AS dropped
  FROM u)
SELECT signup_month, count(*), count(*) FILTER (profile), count(*) FILTER (profile AND applied),
  count(*) FILTER (profile AND placed), count(*) FILTER (profile AND completed),
  count(*) FILTER (profile AND dropped AND NOT completed)
FROM s GROUP BY signup_month
"""
OPPORTUNITIES_APPLIED_TOGETHER_SQL = f"""
WITH a AS ({CLEAN_APPLICATIONS_SQL}),
h AS (SELECT DISTINCT user_id, learner_id AS o FROM a WHERE user_id IS NOT NULL AND learner_id IS NOT NULL),
n AS (SELECT o, count(*) AS n FROM h GROUP BY o),
p AS (SELECT x.o AS a, y.o AS b, count(*) AS shared FROM h x JOIN h y ON x.user_id = y.user_id AND x.o < y.o GROUP BY ALL)
SELECT p.a, p.b, na.n, nb.n, shared, shared * (SELECT count(DISTINCT user_id) FROM h)::DOUBLE / (na.n * nb.n)
FROM p JOIN n na ON na.o = p.a JOIN n nb ON nb.o = p.b
"""
LEARNER_COHORT_OVERLAPS_SQL = f"""
WITH s AS (SELECT DISTINCT user_id, cohort_code, start_date, end_date FROM ({MASTER_SQL}) WHERE end_date >= start_date),
d AS (SELECT user_id, CAST(day AS DATE) AS day, count(*) AS n
  FROM (SELECT user_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day FROM s) GROUP BY ALL)
SELECT user_id, (SELECT count(*) FROM s WHERE s.user_id = d.user_id), max(n), arg_max(day, (n, -epoch(day))), count(*) FILTER (n >= 2)
FROM d GROUP BY user_id HAVING max(n) >= 2
"""
