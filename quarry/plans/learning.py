"""Learned scores over the master and the education profiles.

* ``dropout_risk_scores``: risk that a recent application ends as dropped out,
  learned from earlier outcomes (applications before 2025) with a smoothed
  log-odds model over categorical master attributes.
* ``impute_missing_degree``: a degree for learners whose degree is missing,
  predicted from their country, institution, major and the user's gender and
  age band with a smoothed multiclass model.

Both fit with one aggregation and score with broadcast joins of the small
fitted tables (see ``quarry.operators.model``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import whole_years_between
from quarry.operators.model import fit_classes, fit_log_odds, predict_classes, score_log_odds
from quarry.plans.cleaning import CleanTables
from quarry.plans.master import current_master
from quarry.plans.reports import age_band

SPLIT_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DROPOUT_STATUS = "Dropped Out"


def dropout_features() -> dict[str, Column]:
    """Master attributes the risk model may use (never the status itself)."""
    lead = F.datediff("start_date", F.to_date("apply_date"))
    return {
        "category": F.col("category"),
        "opportunity": F.col("opportunity_code"),
        "cohort": F.col("cohort_code"),
        "gender": F.col("gender"),
        "degree": F.col("degree"),
        "country": F.col("country"),
        "age_band": age_band(),
        "has_birth_date": F.col("birth_date").isNotNull(),
        "lead_months": F.floor(lead / F.lit(30)),
    }


def dropout_risk_scores(master: DataFrame, split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """(user_id, opportunity_code, cohort_code, risk in [0, 1]) for applications at or after ``split_at``."""
    train = master.where((F.col("apply_date") < F.lit(split_at)) & F.col("status").isNotNull())
    base, weights = fit_log_odds(train, F.col("status") == F.lit(DROPOUT_STATUS), dropout_features())
    scored_rows = master.where(F.col("apply_date") >= F.lit(split_at))
    scored = score_log_odds(scored_rows, base, weights, dropout_features())
    return scored.select("user_id", "opportunity_code", "cohort_code", "risk")


def _degree_missing() -> Column:
    return F.col("degree").isNull() | (F.col("degree") == "")


def degree_features(as_of: dt.date) -> dict[str, Column]:
    age = whole_years_between(F.col("birth_date"), F.lit(as_of))
    return {
        "country": F.col("country"),
        "institution": F.col("institution"),
        "major": F.col("major"),
        "gender": F.col("gender"),
        "age_band": F.when(age < 18, "under_18").when(age < 25, "18_24").when(age < 35, "25_34").when(age < 45, "35_44")
        .when(age >= 45, "45_plus"),
    }


def learner_attributes(learners: DataFrame, users: DataFrame) -> DataFrame:
    """Cleaned learners with the user's gender and birth date (left join: orphans keep theirs NULL)."""
    return learners.join(users.select("user_id", "gender", "birth_date"), "user_id", "left")


def impute_missing_degree(learners: DataFrame, users: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Every learner with a degree: the given one, or a predicted one where it is NULL or ''.

    Columns: learner_id, user_id, degree, imputed, confidence (posterior of the
    predicted degree; 1.0 for given degrees).
    """
    rows = learner_attributes(learners, users)
    features = degree_features(as_of)
    classes, lik = fit_classes(rows.where(~_degree_missing()), F.col("degree"), features)
    missing = rows.where(_degree_missing())
    predicted = predict_classes(missing, "learner_id", classes, lik, features)
    filled = missing.join(predicted, "learner_id", "left").select(
        "learner_id", "user_id", F.col("predicted").alias("degree"), F.lit(True).alias("imputed"), "confidence"
    )
    given = rows.where(~_degree_missing()).select(
        "learner_id", "user_id", "degree", F.lit(False).alias("imputed"), F.lit(1.0).alias("confidence")
    )
    return given.unionByName(filled)


def dropout_risk_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # The master feeds both the fit and the scoring: materialise it once in the
    # checkpoint folder instead of building it twice.
    return dropout_risk_scores(current_master(spark, data_dir))


def impute_missing_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return impute_missing_degree(t.learners, t.users)
