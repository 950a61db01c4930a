"""The advertising analysis, kept apart from the master (the export has no join key):
the cleaned CSV export and the spend and result summaries over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.cleaning import CLEAN_MARKETING_SQL, CleanTables
from quarry.session import run_dir
from quarry.sources.csv import export_csv, load_csv, same_rows


class RoundTripError(AssertionError):
    """A written CSV did not read back equal to the rows written."""


def write_clean_export(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Write the cleaned rows as CSV, read them back by position and check they are unchanged."""
    export_csv(clean, path)
    back = load_csv(spark, path, clean.schema)
    if not same_rows(clean, back):
        raise RoundTripError(f"CSV at {path} does not read back equal to the cleaned rows")
    return back


def marketing_summary(marketing: DataFrame, by: tuple[str, ...] = ("ad_account_name", "result_type")) -> DataFrame:
    """Per group (ad account and result type by default): campaigns, reach, clicks, results
    and spend.  Results are added only within one result type, since their units differ,
    so ``result_type`` is always part of the grouping."""
    keys = list(by) + ([] if "result_type" in by else ["result_type"])
    per = marketing.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("reach").alias("total_reach"),
        F.sum("outbound").alias("total_outbound"),
        F.sum("result").alias("total_results"),
        F.sum("amount_spent_aed").alias("total_spend"),
    )
    return per.withColumn(
        "spend_per_result",
        F.when(F.col("total_results") != 0, F.col("total_spend").cast("double") / F.col("total_results")),
    )


def campaign_status_mix(marketing: DataFrame) -> DataFrame:
    """Per (ad account, delivery status): campaigns, spend and the share of the account's spend."""
    per = marketing.groupBy("ad_account_name", "delivery_status").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("amount_spent_aed").alias("spend")
    )
    total = F.sum("spend").over(Window.partitionBy("ad_account_name"))
    return per.withColumn("spend_share", F.when(total != 0, F.col("spend").cast("double") / total.cast("double")))


def campaign_cost_efficiency(marketing: DataFrame, result_type: str = "Website applications") -> DataFrame:
    """Spend per submitted application and clicks-to-applications, per ad account."""
    rows = marketing.where(F.col("result_type") == result_type)
    per = rows.groupBy("ad_account_name").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("amount_spent_aed").alias("spend"),
        F.sum("result").alias("applications"),
        F.sum("outbound").alias("clicks"),
    )
    return per.select(
        "*",
        F.when(F.col("applications") != 0, F.col("spend").cast("double") / F.col("applications")).alias("cost_per_application"),
        F.when(F.col("clicks") != 0, F.col("applications") / F.col("clicks")).alias("click_to_application"),
    )


def clean_marketing_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = CleanTables(spark, data_dir).marketing
    return write_clean_export(spark, clean, f"{run_dir(spark, 'clean_marketing_export')}/campaigns_cleaned.csv")


def marketing_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing_summary(CleanTables(spark, data_dir).marketing)


def campaign_status_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_status_mix(CleanTables(spark, data_dir).marketing)


def campaign_cost_efficiency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_cost_efficiency(CleanTables(spark, data_dir).marketing)


_K = f"WITH k AS ({CLEAN_MARKETING_SQL})\n"
CLEAN_MARKETING_EXPORT_SQL = CLEAN_MARKETING_SQL
MARKETING_SUMMARY_SQL = _K + """
SELECT ad_account_name, result_type, count(*) AS campaigns, CAST(sum(reach) AS BIGINT) AS total_reach,
  CAST(sum(outbound) AS BIGINT) AS total_outbound, CAST(sum(result) AS BIGINT) AS total_results,
  CAST(sum(amount_spent_aed) AS DECIMAL(28,6)) AS total_spend,
  CASE WHEN sum(result) <> 0 THEN CAST(sum(amount_spent_aed) AS DOUBLE) / sum(result) END AS spend_per_result
FROM k GROUP BY ad_account_name, result_type
"""
CAMPAIGN_STATUS_MIX_SQL = _K + """
SELECT ad_account_name, delivery_status, campaigns, spend,
  CASE WHEN sum(spend) OVER (PARTITION BY ad_account_name) <> 0
       THEN CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY ad_account_name) AS DOUBLE) END AS spend_share
FROM (SELECT ad_account_name, delivery_status, count(*) AS campaigns, CAST(sum(amount_spent_aed) AS DECIMAL(28,6)) AS spend
      FROM k GROUP BY ad_account_name, delivery_status)
"""
CAMPAIGN_COST_EFFICIENCY_SQL = _K + """
SELECT ad_account_name, campaigns, spend, applications, clicks,
  CASE WHEN applications <> 0 THEN CAST(spend AS DOUBLE) / applications END AS cost_per_application,
  CASE WHEN clicks <> 0 THEN applications / clicks END AS click_to_application
FROM (SELECT ad_account_name, count(*) AS campaigns, CAST(sum(amount_spent_aed) AS DECIMAL(28,6)) AS spend,
        CAST(sum(result) AS BIGINT) AS applications, CAST(sum(outbound) AS BIGINT) AS clicks
      FROM k WHERE result_type = 'Website applications' GROUP BY ad_account_name)
"""
