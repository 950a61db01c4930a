"""The daily job: audit the raw exports, load the master, validate it and write the
dashboard reports, all under one output folder.

The master is built and stored once by the load; validation and every report
then read the stored version, so the five raw tables are cleaned and joined a
single time per run.  Each output is a Parquet folder named after its report;
a failed step stops the run before later outputs are written, and a failed
load leaves the previous stored master current.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import marketing, quality, reports, validate
from quarry.plans.cleaning import CleanTables
from quarry.plans.master import run_master_etl

log = logging.getLogger(__name__)

# Reports written from the stored master, by output name.
MASTER_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "gender_distribution": reports.gender_distribution,
    "applications_by_country": reports.applications_by_country,
    "education_breakdown": reports.education_breakdown,
    "category_popularity": reports.category_popularity,
    "application_trend_monthly": reports.application_trend_monthly,
    "status_by_category": reports.status_by_category,
    "cohort_fill_rates": reports.cohort_fill_rates,
    "validate_master": validate.validate_master,
    "master_quality_summary": validate.master_quality_summary,
}


def run_daily(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Run the whole daily job; returns the folder written for each output."""
    out_dir = out_dir.rstrip("/")
    written: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> None:
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written[name] = path
        log.info("wrote %s", path)

    write("audit_raw_tables", quality.audit_raw_tables(spark, data_dir))
    write("orphan_report", quality.orphan_report(spark, data_dir))
    stored_master = run_master_etl(spark, data_dir)
    for name, report in MASTER_REPORTS.items():
        write(name, report(stored_master))
    write("marketing_summary", marketing.marketing_summary(CleanTables(spark, data_dir).marketing))
    return written
