"""What cleaning does to every raw column, so that values lost on the way show before a load."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.cleaning import (
    clean_applications,
    clean_cohorts,
    clean_learners,
    clean_marketing,
    clean_opportunities,
    clean_users,
)
from quarry.session import prepare
from quarry.sources.raw import RawTables

# Raw columns that cleaning gives another name.
RENAMED = {"empty": "unnamed"}


def _missing(value: Column) -> Column:
    return value.isNull() | value.isin("NULL", "")


def column_effects(raw: DataFrame, clean: Callable[..., DataFrame], table: str) -> DataFrame:
    """One row per raw column: cells missing before and after ``clean``, lost, filled and rewritten.

    Each raw value travels through the cleaner beside its cleaned one, so rows are
    compared with themselves in one pass and without a join.
    """
    before = {c: f"before_{c}" for c in raw.columns}
    both = clean(raw.withColumns({old: F.col(c).cast("string") for c, old in before.items()}), carry=tuple(before.values()))
    types = dict(both.dtypes)
    effects = []
    for column, old in before.items():
        new = RENAMED.get(column, column)
        is_text = types[new] == "string"
        was_missing = _missing(F.col(old))
        now_missing = _missing(F.col(new)) if is_text else F.col(new).isNull()
        differs = F.col(old) != F.col(new) if is_text else F.lit(False)
        effects.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(was_missing).alias("missing_before"),
                F.count_if(now_missing).alias("missing_after"),
                F.count_if(~was_missing & now_missing).alias("lost"),
                F.count_if(was_missing & ~now_missing).alias("filled"),
                F.count_if(~was_missing & ~now_missing & differs).alias("rewritten"),
            )
        )
    return both.agg(F.array(*effects).alias("effects")).select(F.inline("effects"))


def cleaning_effects(tables: RawTables) -> DataFrame:
    """``column_effects`` of the six exports.  Repeated keys are no matter of this report and do not fail it."""
    reports = [
        column_effects(tables.users, lambda raw, carry: clean_users(raw, enforce_key=False, carry=carry), "portal_users"),
        column_effects(tables.learners, clean_learners, "learner_profiles"),
        column_effects(tables.applications, clean_applications, "applications"),
        column_effects(
            tables.opportunities, lambda raw, carry: clean_opportunities(raw, enforce_key=False, carry=carry), "opportunities"
        ),
        column_effects(tables.cohorts, clean_cohorts, "cohorts"),
        column_effects(tables.campaigns, clean_marketing, "ad_campaigns"),
    ]
    return reduce(DataFrame.unionByName, reports)


def cleaning_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_effects(RawTables(prepare(spark), data_dir))
