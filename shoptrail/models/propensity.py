"""Propensity models for session conversion and ad click abuse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    signum,
    when,
)

from shoptrail.analysis import ads
from shoptrail.analysis.actions import ID_LIST_COLUMNS, action_type_conditions
from shoptrail.functions import times


def build_session_examples(actions: DataFrame, page_flow: Sequence[int]) -> DataFrame:
    """Return each session's ``start_time``, order ``label`` and browsing ``features``.

    Actions with any order or payment list are excluded from the features to prevent target
    leakage.
    """
    action_types = action_type_conditions()
    is_browsing = coalesce(*ID_LIST_COLUMNS).isNull()
    browsed_at = when(is_browsing, col("action_time"))
    conditions = [
        lit(True),
        action_types["search"],
        action_types["click"],
        col("user_id").isNull(),
        *[col("page_id") == page for page in page_flow],
    ]
    metrics = [count_if(is_browsing & condition) for condition in conditions]
    metrics.append(times.seconds_between(F.min(browsed_at), F.max(browsed_at)))
    return actions.groupBy("session_id").agg(
        F.min("action_time").alias("start_time"),
        bool_or(action_types["order"]).alias("label"),
        _build_log_features([*metrics, *[signum(metric) for metric in metrics]]),
    )


def build_clicker_examples(clicks: DataFrame) -> DataFrame:
    """Build per-user ``features`` for click volume and its concentration by time and ad."""
    click_count = col("click_count")
    per_ad_day = (
        ads.click_counts(clicks, [*ads.USER_KEY, ads.click_minute()])
        .groupBy(*ads.USER_KEY)
        .agg(
            F.sum(click_count).alias("click_count"),
            F.max(click_count).alias("busiest_minute"),
            count("*").alias("minutes"),
        )
    )
    metrics = [
        F.sum(click_count),
        F.max(click_count),
        F.max("busiest_minute"),
        F.sum("minutes"),
        count("*"),
        count_if(click_count > 1),
    ]
    return per_ad_day.groupBy("user_id").agg(_build_log_features(metrics))


def fit(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a lightly regularized logistic regression of ``label`` on ``features``.

    One all-zero example per class acts as a prior, so the fit succeeds and gives probabilities
    strictly between 0 and 1 even when a class is missing from the data.
    """
    zeros = array_repeat(lit(0.0), examples.schema["features"].metadata["size"])
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id") == 1, zeros
    )
    training = examples.select("label", "features").union(prior)
    casts = {
        "label": col("label").cast("double"),
        "features": array_to_vector(col("features")),
    }
    return LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(
        training.withColumns(casts)
    )


def score_examples(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Replace ``features`` with ``score``, the probability of the positive class."""
    terms = [
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    log_odds = sum(terms) + model.intercept
    return examples.withColumn("score", 1 / (1 + exp(-log_odds))).drop("features")


def _build_log_features(metrics: Sequence[Column]) -> Column:
    """Build log-scaled ``features`` so that an outlier session or user cannot dominate the fit."""
    scaled = [log1p(coalesce(metric, lit(0))) for metric in metrics]
    return array(*scaled).alias("features", metadata={"size": len(scaled)})
