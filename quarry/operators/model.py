"""Count-based classifiers over categorical features, fitted and applied with DataFrame ops.

Both models are smoothed naive Bayes estimators: fitting is one aggregation of
(feature, value, class) counts over the training rows, with map-side partial
counts; the fitted tables have one row per feature value (and class), so they
are small whatever the row count, and scoring joins them back with a
size-checked broadcast.  Fitted tables are checkpointed once, so scoring
never recomputes the fit.  No row leaves the executors and no Python runs per
row.

``fit_log_odds`` / ``score_log_odds``: binary risk, the sum of per-value
log-odds shifts on top of the base rate, through a logistic link.

``fit_classes`` / ``predict_classes``: multiclass, the class maximising the
log prior plus per-value log likelihoods.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.integrate import checked_broadcast, fits_broadcast

# Pseudo-count pulling rare values toward the base rate.
SMOOTHING = 20.0


def _value(c: Column) -> Column:
    """A feature value as text; a missing value is a value of its own."""
    return F.coalesce(c.cast("string"), F.lit("\\N"))


def _features_long(df: DataFrame, features: Mapping[str, Column], keep: list[str], skip_missing: bool = False) -> DataFrame:
    """One row per (kept columns, feature, value).  With ``skip_missing``, NULL and ``''``
    values are left out (the feature is absent for that row) instead of being a value."""
    if skip_missing:
        entries = [
            F.when(c.isNotNull() & (c.cast("string") != ""), F.struct(F.lit(n).alias("feature"), c.cast("string").alias("value")))
            for n, c in features.items()
        ]
        exploded = df.select(*keep, F.explode(F.array(*entries)).alias("f")).where(F.col("f").isNotNull())
        return exploded.select(*keep, "f.feature", "f.value")
    entries = [F.struct(F.lit(n).alias("feature"), _value(c).alias("value")) for n, c in features.items()]
    return df.select(*keep, F.explode(F.array(*entries)).alias("f")).select(*keep, "f.feature", "f.value")


def fit_log_odds(train: DataFrame, label: Column, features: Mapping[str, Column], smoothing: float = SMOOTHING) -> tuple[float, DataFrame]:
    """Base log-odds and a table (feature, value, weight) of smoothed log-odds shifts."""
    labelled = train.select(label.cast("double").alias("__y"), *[c.alias(n) for n, c in features.items()])
    base = labelled.agg(F.avg("__y").alias("p")).first()["p"] or 0.0
    base = min(max(base, 1e-6), 1 - 1e-6)
    long = _features_long(labelled, {n: F.col(n) for n in features}, ["__y"])
    per = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("__y").alias("pos"))
    rate = (F.col("pos") + F.lit(smoothing * base)) / (F.col("n") + F.lit(smoothing))
    base_logit = math.log(base / (1 - base))
    weights = per.select("feature", "value", (F.log(rate / (1 - rate)) - F.lit(base_logit)).alias("weight"))
    return base_logit, weights.checkpoint()


def score_log_odds(
    df: DataFrame, base_logit: float, weights: DataFrame, features: Mapping[str, Column], out: str = "risk"
) -> DataFrame:
    """``df`` with ``out`` = logistic(base + sum of the weights of its feature values).

    Unseen values add nothing.  The whole weight table is measured once; when
    it fits, each feature's weights are broadcast, so the scored table is
    never shuffled for them.
    """
    fits = fits_broadcast(weights)
    scored = df.withColumn("__logit", F.lit(base_logit))
    for name, c in features.items():
        w = weights.where(F.col("feature") == name).select(
            F.col("value").alias(f"__v_{name}"), F.col("weight").alias(f"__w_{name}")
        )
        if fits:
            w = F.broadcast(w)
        scored = (
            scored.withColumn(f"__x_{name}", _value(c))
            .join(w, F.col(f"__x_{name}") == F.col(f"__v_{name}"), "left")
            .withColumn("__logit", F.col("__logit") + F.coalesce(F.col(f"__w_{name}"), F.lit(0.0)))
            .drop(f"__x_{name}", f"__v_{name}", f"__w_{name}")
        )
    return scored.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("__logit")))).drop("__logit")


def fit_classes(
    train: DataFrame, label: Column, features: Mapping[str, Column], smoothing: float = 1.0
) -> tuple[list[tuple[str, float, float]], DataFrame]:
    """Fit the multiclass model.

    Returns the classes as (class, log prior, log floor for unseen values) —
    a short list, one entry per class — and the table (feature, value, class,
    log_lik) of smoothed log likelihoods.
    """
    labelled = train.select(label.alias("__c"), *[c.alias(n) for n, c in features.items()]).where(F.col("__c").isNotNull())
    class_rows = {r["__c"]: int(r["n"]) for r in labelled.groupBy("__c").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(class_rows.values())
    long = _features_long(labelled, {n: F.col(n) for n in features}, ["__c"], skip_missing=True)
    counts = long.groupBy("feature", "value", "__c").agg(F.count(F.lit(1)).alias("k"))
    domain = {r["feature"]: int(r["values"]) for r in long.groupBy("feature").agg(F.count_distinct("value").alias("values")).collect()}
    widest = max(domain.values(), default=1)
    rows_of = F.create_map(*[x for c, n in class_rows.items() for x in (F.lit(c), F.lit(float(n)))])
    values_of = F.create_map(*[x for f, v in domain.items() for x in (F.lit(f), F.lit(float(v)))])
    lik = counts.select(
        "feature", "value", F.col("__c").alias("class"),
        F.log((F.col("k") + F.lit(smoothing)) / (rows_of[F.col("__c")] + F.lit(smoothing) * values_of[F.col("feature")])).alias("log_lik"),
    ).checkpoint()
    classes = [
        (c, math.log(n / total), math.log(smoothing / (n + smoothing * widest))) for c, n in sorted(class_rows.items())
    ]
    return classes, lik


def predict_classes(
    df: DataFrame, key: str, classes: list[tuple[str, float, float]], lik: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """(key, predicted, confidence): the most likely class per row and its posterior probability.

    Missing feature values (NULL or ``''``) are left out; a present value never
    seen with a class costs that class its smoothed floor.
    """
    long = _features_long(df, features, [key], skip_missing=True)
    present = long.groupBy(key).agg(F.count(F.lit(1)).alias("present"))
    matched = (
        long.join(checked_broadcast(lik), ["feature", "value"], "inner")
        .groupBy(key, "class")
        .agg(F.sum("log_lik").alias("ll"), F.count(F.lit(1)).alias("m"))
    )
    options = F.array(
        *[F.struct(F.lit(c).alias("class"), F.lit(p).alias("log_prior"), F.lit(f).alias("floor")) for c, p, f in classes]
    )
    per_class = (
        df.select(key, F.explode(options).alias("o"))
        .select(key, "o.class", "o.log_prior", "o.floor")
        .join(present, key, "left")
    )
    scored = per_class.join(matched, [key, "class"], "left").select(
        key,
        "class",
        (
            F.col("log_prior")
            + F.coalesce(F.col("ll"), F.lit(0.0))
            + F.col("floor") * (F.coalesce(F.col("present"), F.lit(0)) - F.coalesce(F.col("m"), F.lit(0)))
        ).alias("s"),
    )
    best = scored.groupBy(key).agg(F.max(F.struct("s", "class")).alias("b"), F.collect_list("s").alias("all"))
    spread = F.aggregate("all", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("b.s")))
    return best.select(key, F.col("b.class").alias("predicted"), (F.lit(1.0) / spread).alias("confidence"))
