"""Reports over the master table: the dashboard charts and the analyses built on them.

Every report is an aggregate over the master plan.  Windows appear only over
already-aggregated rows (one per country, category, month, ...), never over
master rows, so no task ever holds more than one small group's summary.
Each function takes the master DataFrame; the ``*_job`` forms read the stored one of a
raw folder.  The ``*_SQL`` constants state each result in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import month_start, whole_years_between
from quarry.plans.layout import stored_lookup
from quarry.plans.master import MASTER_SQL, current_master

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _count(name: str = "applications"):
    return F.count(F.lit(1)).alias(name)


def gender_distribution(master: DataFrame) -> DataFrame:
    """Master rows per gender as cleaned (``Male`` and ``male`` are separate)."""
    return master.groupBy("gender").agg(_count())


def applications_by_country(master: DataFrame) -> DataFrame:
    """Master rows per country, with a competition rank (ties share a rank), leaders first."""
    counts = master.groupBy("country").agg(_count())
    return counts.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("applications").desc())).cast("long")
    ).orderBy("rank", "country")


def education_breakdown(master: DataFrame) -> DataFrame:
    return master.groupBy("degree").agg(_count())


def category_popularity(master: DataFrame) -> DataFrame:
    """Which opportunity categories draw the most applications."""
    return master.groupBy("category").agg(_count()).orderBy(F.col("applications").desc(), "category")


def application_trend(master: DataFrame, grain: str = "month") -> DataFrame:
    """Master rows per UTC calendar period of apply time (``grain``: day, week, month, quarter
    or year; the period's first day); NULL apply times form one row."""
    return master.groupBy(F.to_date(F.date_trunc(grain, "apply_date")).alias(grain)).agg(_count())


def application_trend_monthly(master: DataFrame) -> DataFrame:
    """Master rows per UTC calendar month of apply time; NULL apply times form one row."""
    return application_trend(master, "month")


def country_category_matrix(master: DataFrame) -> DataFrame:
    counts = master.groupBy("country", "category").agg(_count())
    per_country = Window.partitionBy("country")
    return counts.withColumn("share", F.col("applications") / F.sum("applications").over(per_country))


def monthly_trend_by_category(master: DataFrame) -> DataFrame:
    """Master rows per (month, category) with a running total per category over months."""
    counts = master.groupBy(month_start("apply_date").alias("month"), "category").agg(_count())
    running = Window.partitionBy("category", F.col("month").isNull()).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumn(
        "cumulative", F.when(F.col("month").isNotNull(), F.sum("applications").over(running)).cast("long")
    )


def status_by_category(master: DataFrame) -> DataFrame:
    counts = master.groupBy("category", "status").agg(_count())
    return counts.withColumn(
        "share", F.col("applications") / F.sum("applications").over(Window.partitionBy("category"))
    )


def cohort_fill_rates(master: DataFrame) -> DataFrame:
    """Distinct learners placed in each cohort against its declared size."""
    per = master.groupBy("cohort_code").agg(
        _count(),
        F.count_distinct("user_id").alias("learners"),
        F.max("size").alias("size"),
    )
    positive = F.col("size").isNotNull() & (F.col("size") > 0)
    return per.select(
        "cohort_code",
        "applications",
        "learners",
        "size",
        F.when(positive, F.col("learners") / F.col("size")).alias("fill_ratio"),
        F.coalesce(positive & (F.col("learners") > F.col("size")), F.lit(False)).alias("over_capacity"),
    )


def application_trend_weekly(master: DataFrame) -> DataFrame:
    """Master rows per UTC week of apply time (weeks start on Monday); NULL apply times form one row."""
    return master.groupBy(F.to_date(F.date_trunc("week", "apply_date")).alias("week")).agg(_count())


def cohort_capacity_alerts(master: DataFrame) -> DataFrame:
    """Cohorts with more distinct learners placed than their positive declared size:
    the excess and how many opportunities feed the cohort."""
    per = master.groupBy("cohort_code").agg(
        F.count_distinct("user_id").alias("learners"),
        F.max("size").alias("size"),
        F.count_distinct("opportunity_code").alias("opportunities"),
    )
    over = per.where((F.col("size") > 0) & (F.col("learners") > F.col("size")))
    return over.select("cohort_code", "size", "learners", (F.col("learners") - F.col("size")).alias("excess"), "opportunities")


def gender_by_degree(master: DataFrame) -> DataFrame:
    return master.groupBy("gender", "degree").agg(_count(), F.count_distinct("user_id").alias("learners"))


def repeat_applicants(master: DataFrame, threshold: int = 5) -> DataFrame:
    """Users with at least ``threshold`` master rows: breadth and time span of their applications."""
    per = master.groupBy("user_id").agg(
        _count(),
        F.count_distinct("opportunity_code").alias("opportunities"),
        F.count_distinct("category").alias("categories"),
        F.min("apply_date").alias("first_apply"),
        F.max("apply_date").alias("last_apply"),
    )
    return per.where(F.col("applications") >= threshold)


def opportunity_demand_rank(master: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most applied-to opportunities per category, ties kept."""
    counts = master.groupBy("category", "opportunity_code").agg(
        F.max("opportunity_name").alias("opportunity_name"), _count()
    )
    ranked = counts.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("category").orderBy(F.col("applications").desc())).cast("long"),
    )
    return ranked.where(F.col("rank") <= top)


AGE_BANDS = (("under_18", 0, 18), ("18_24", 18, 25), ("25_34", 25, 35), ("35_44", 35, 45), ("45_plus", 45, None))


def age_band(birth_date: str = "birth_date", at: str = "apply_date") -> F.Column:
    age = whole_years_between(F.col(birth_date), F.to_date(F.col(at)))
    out = F.when(age.isNull() | (age < 0), F.lit("unknown"))
    for name, lo, hi in AGE_BANDS:
        cond = age >= lo if hi is None else (age >= lo) & (age < hi)
        out = out.when(cond, F.lit(name))
    return out


def age_band_distribution(master: DataFrame) -> DataFrame:
    return master.groupBy(age_band().alias("band")).agg(_count())


def lead_days(master: DataFrame) -> DataFrame:
    """Rows with both dates, with lead_days = cohort start minus the UTC apply date."""
    rows = master.where(F.col("apply_date").isNotNull() & F.col("start_date").isNotNull())
    return rows.withColumn("lead_days", F.datediff("start_date", F.to_date("apply_date")))


def lead_time_to_cohort_start(master: DataFrame) -> DataFrame:
    return lead_days(master).groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("lead_days").alias("min_days"),
        F.max("lead_days").alias("max_days"),
        F.avg("lead_days").alias("avg_days"),
        F.avg((F.col("lead_days") < 0).cast("double")).alias("late_share"),
    )


def approx_lead_time_quantiles(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of lead days per category, from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the rows) and always returns an observed value.
    """
    q = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    per = lead_days(master).groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return per.select("category", "rows", F.col("q")[0].cast("int").alias("p50_days"), F.col("q")[1].cast("int").alias("p90_days"))


def signup_to_first_application(master: DataFrame) -> DataFrame:
    """Per signup month: users who applied, mean days to their first application, same-day share."""
    firsts = master.where(F.col("apply_date").isNotNull()).groupBy("user_id").agg(
        F.min("apply_date").alias("first_apply"), F.max("user_created_date").alias("created")
    )
    delay = (F.unix_micros("first_apply") - F.unix_micros("created")) / F.lit(86_400_000_000.0)
    same_day = F.coalesce(F.to_date("first_apply") == F.to_date("created"), F.lit(False)).cast("double")
    return firsts.groupBy(month_start("created").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("users"), F.avg(delay).alias("avg_delay_days"), F.avg(same_day).alias("same_day_share")
    )


def master_rows_missing_demographics(master: DataFrame) -> DataFrame:
    cond = F.col("gender").isNull() | F.col("city").isNull() | F.col("country").isNull()
    return master.where(cond).select("user_id", "opportunity_code", "cohort_code", "gender", "city", "country")


def lookup_opportunity_applications(master: DataFrame, code: str) -> DataFrame:
    """All master rows for one opportunity code, compared exactly."""
    return master.where(F.col("opportunity_code") == F.lit(code)).select("user_id", "cohort_code", "apply_date", "status")


def most_applied_code(master: DataFrame) -> str | None:
    """The opportunity code with the most master rows (ties: smallest code)."""
    row = master.groupBy("opportunity_code").agg(_count()).orderBy(F.col("applications").desc(), "opportunity_code").first()
    return None if row is None else row["opportunity_code"]


# (spark, folder) forms ------------------------------------------------------

def _over_master(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(current_master(spark, data_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"{fn.__name__} over the master built from the raw tables under ``data_dir``."
    return job


gender_distribution_job = _over_master(gender_distribution)
applications_by_country_job = _over_master(applications_by_country)
education_breakdown_job = _over_master(education_breakdown)
category_popularity_job = _over_master(category_popularity)
application_trend_monthly_job = _over_master(application_trend_monthly)
country_category_matrix_job = _over_master(country_category_matrix)
monthly_trend_by_category_job = _over_master(monthly_trend_by_category)
status_by_category_job = _over_master(status_by_category)
cohort_fill_rates_job = _over_master(cohort_fill_rates)
gender_by_degree_job = _over_master(gender_by_degree)
application_trend_weekly_job = _over_master(application_trend_weekly)
cohort_capacity_alerts_job = _over_master(cohort_capacity_alerts)
repeat_applicants_job = _over_master(repeat_applicants)
opportunity_demand_rank_job = _over_master(opportunity_demand_rank)
age_band_distribution_job = _over_master(age_band_distribution)
lead_time_to_cohort_start_job = _over_master(lead_time_to_cohort_start)
approx_lead_time_quantiles_job = _over_master(approx_lead_time_quantiles)
signup_to_first_application_job = _over_master(signup_to_first_application)
master_rows_missing_demographics_job = _over_master(master_rows_missing_demographics)


def lookup_opportunity_applications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup for the most applied-to opportunity's code, the hardest value to serve."""
    master = stored_lookup(spark, data_dir)
    return lookup_opportunity_applications(master, most_applied_code(master) or "")


# DuckDB statements ------------------------------------------------------------

_M = f"WITH master AS ({MASTER_SQL})\n"

GENDER_DISTRIBUTION_SQL = _M + "SELECT gender, count(*) AS applications FROM master GROUP BY gender"
APPLICATIONS_BY_COUNTRY_SQL = _M + (
    "SELECT country, applications, rank() OVER (ORDER BY applications DESC) AS rank FROM "
    "(SELECT country, count(*) AS applications FROM master GROUP BY country)"
)
EDUCATION_BREAKDOWN_SQL = _M + "SELECT degree, count(*) AS applications FROM master GROUP BY degree"
CATEGORY_POPULARITY_SQL = _M + "SELECT category, count(*) AS applications FROM master GROUP BY category"
APPLICATION_TREND_MONTHLY_SQL = _M + (
    "SELECT CAST(date_trunc('month', apply_date) AS DATE) AS month, count(*) AS applications FROM master GROUP BY 1"
)
COUNTRY_CATEGORY_MATRIX_SQL = _M + (
    "SELECT country, category, applications, applications / sum(applications) OVER (PARTITION BY country) AS share "
    "FROM (SELECT country, category, count(*) AS applications FROM master GROUP BY country, category)"
)
MONTHLY_TREND_BY_CATEGORY_SQL = _M + (
    "SELECT month, category, applications, CASE WHEN month IS NOT NULL THEN CAST(sum(applications) OVER "
    "(PARTITION BY category, month IS NULL ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END "
    "AS cumulative FROM (SELECT CAST(date_trunc('month', apply_date) AS DATE) AS month, category, count(*) AS applications "
    "FROM master GROUP BY 1, 2)"
)
STATUS_BY_CATEGORY_SQL = _M + (
    "SELECT category, status, applications, applications / sum(applications) OVER (PARTITION BY category) AS share "
    "FROM (SELECT category, status, count(*) AS applications FROM master GROUP BY category, status)"
)
COHORT_FILL_RATES_SQL = _M + (
    "SELECT cohort_code, applications, learners, size, CASE WHEN size > 0 THEN learners / size END AS fill_ratio, "
    "coalesce(size > 0 AND learners > size, false) AS over_capacity FROM (SELECT cohort_code, count(*) AS applications, "
    "count(DISTINCT user_id) AS learners, max(size) AS size FROM master GROUP BY cohort_code)"
)
APPLICATION_TREND_WEEKLY_SQL = _M + (
    "SELECT CAST(date_trunc('week', apply_date) AS DATE) AS week, count(*) AS applications FROM master GROUP BY 1"
)
COHORT_CAPACITY_ALERTS_SQL = _M + (
    "SELECT cohort_code, size, learners, learners - size AS excess, opportunities FROM (SELECT cohort_code, "
    "count(DISTINCT user_id) AS learners, max(size) AS size, count(DISTINCT opportunity_code) AS opportunities "
    "FROM master GROUP BY cohort_code) WHERE size > 0 AND learners > size"
)
GENDER_BY_DEGREE_SQL = _M + (
    "SELECT gender, degree, count(*) AS applications, count(DISTINCT user_id) AS learners FROM master GROUP BY gender, degree"
)
REPEAT_APPLICANTS_SQL = _M + (
    "SELECT user_id, count(*) AS applications, count(DISTINCT opportunity_code) AS opportunities, "
    "count(DISTINCT category) AS categories, min(apply_date) AS first_apply, max(apply_date) AS last_apply "
    "FROM master GROUP BY user_id HAVING count(*) >= 5"
)
OPPORTUNITY_DEMAND_RANK_SQL = _M + (
    "SELECT * FROM (SELECT category, opportunity_code, max(opportunity_name) AS opportunity_name, count(*) AS applications, "
    "rank() OVER (PARTITION BY category ORDER BY count(*) DESC) AS rank FROM master GROUP BY category, opportunity_code) "
    "WHERE rank <= 5"
)
AGE_BAND_DISTRIBUTION_SQL = _M + """
SELECT band, count(*) AS applications FROM (
  SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 18 THEN 'under_18' WHEN age < 25 THEN '18_24'
              WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44' ELSE '45_plus' END AS band
  FROM (SELECT year(d) - year(birth_date) - CASE WHEN month(d) < month(birth_date)
               OR (month(d) = month(birth_date) AND day(d) < day(birth_date)) THEN 1 ELSE 0 END AS age
        FROM (SELECT birth_date, CAST(apply_date AS DATE) AS d FROM master)))
GROUP BY band
"""
LEAD_TIME_TO_COHORT_START_SQL = _M + """
SELECT category, count(*) AS rows, min(lead_days) AS min_days, max(lead_days) AS max_days,
  avg(lead_days) AS avg_days, avg(CASE WHEN lead_days < 0 THEN 1.0 ELSE 0.0 END) AS late_share
FROM (SELECT category, CAST(start_date - CAST(apply_date AS DATE) AS INTEGER) AS lead_days FROM master
      WHERE apply_date IS NOT NULL AND start_date IS NOT NULL)
GROUP BY category
"""
SIGNUP_TO_FIRST_APPLICATION_SQL = _M + """
SELECT CAST(date_trunc('month', created) AS DATE) AS signup_month, count(*) AS users,
  avg((epoch_us(first_apply) - epoch_us(created)) / 86400000000.0) AS avg_delay_days,
  avg(CASE WHEN CAST(first_apply AS DATE) = CAST(created AS DATE) THEN 1.0 ELSE 0.0 END) AS same_day_share
FROM (SELECT user_id, min(apply_date) AS first_apply, max(user_created_date) AS created FROM master
      WHERE apply_date IS NOT NULL GROUP BY user_id)
GROUP BY 1
"""
MASTER_ROWS_MISSING_DEMOGRAPHICS_SQL = _M + (
    "SELECT user_id, opportunity_code, cohort_code, gender, city, country FROM master "
    "WHERE gender IS NULL OR city IS NULL OR country IS NULL"
)
WRITE_MASTER_LOOKUP_LAYOUT_SQL = _M + "SELECT category, count(*) AS rows FROM master GROUP BY category"
MERGE_MASTER_INCREMENT_SQL = MASTER_SQL
LOOKUP_OPPORTUNITY_APPLICATIONS_SQL = _M + (
    "SELECT user_id, cohort_code, apply_date, status FROM master WHERE opportunity_code = "
    "(SELECT opportunity_code FROM master GROUP BY opportunity_code ORDER BY count(*) DESC, opportunity_code LIMIT 1)"
)
