"""Detect robot sessions by scoring their deviation from typical human browsing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log,
    percentile,
    struct,
    when,
)

from shoptrail.analysis import sessions
from shoptrail.functions import times
from shoptrail.models.tables import TableModel
from shoptrail.operators.lookups import salted_join
from shoptrail.workspace import materialize

# Metrics that are much higher for robots than for humans.
SIGNAL_COLUMNS = (
    "step_length",
    "active_hours",
    "actions_per_minute",
    "clicks_per_product",
    "account_sessions",
)

# Standardized distance from the baseline at which a session scores 0.5 and is flagged as a robot.
ROBOT_SCORE_THRESHOLD = 4.0

# Lower bound on the log-scale spread (p90 - median), for signals that are nearly constant.
_MIN_SPREAD = 0.7

# Percentile weights must be integers, so fractional session weights are scaled by this factor.
_ACCOUNT_WEIGHT_SCALE = 100_000


def compute_session_signals(actions: DataFrame) -> DataFrame:
    """Compute ``SIGNAL_COLUMNS`` per session; ``account_sessions`` detects session id rotation."""
    hour = times.period_index("action_time", times.SECONDS_PER_HOUR)
    summaries = sessions.summarize_sessions(
        actions,
        count_distinct(hour).alias("active_hours"),
        count("click_product_id").alias("clicks"),
        approx_count_distinct("click_product_id", 0.1).alias("products"),
    )
    metrics = summaries.select(
        "session_id",
        "user_id",
        "step_length",
        "active_hours",
        (col("step_length") / (col("visit_length") / 60 + 1)).alias(
            "actions_per_minute"
        ),
        ((col("clicks") + 1) / (col("products") + 1)).alias("clicks_per_product"),
    )
    signals = materialize(metrics)
    accounts = signals.groupBy("user_id").agg(count("*").alias("account_sessions"))
    joined = salted_join(signals, accounts, ["user_id"], "session_id", "left")
    return materialize(joined.fillna(1, ["account_sessions"]))


@dataclass(frozen=True)
class RobotScorer(TableModel):
    """Unsupervised anomaly scorer with a one-row baseline: each signal's log median and p90.

    All sessions are used, but each account has the same total weight, so a robot that owns a large
    share of all sessions cannot skew the baseline towards itself.
    """

    typical: DataFrame

    @classmethod
    def fit(cls, signals: DataFrame) -> RobotScorer:
        weight = ceil(_ACCOUNT_WEIGHT_SCALE / col("account_sessions"))
        # Rounding leaves a few thousand distinct values, which bounds the exact percentile's state.
        quantiles = [
            percentile(F.round(log(c), 2), [0.5, 0.9], weight) for c in SIGNAL_COLUMNS
        ]
        return cls(signals.agg(*quantiles).toDF(*SIGNAL_COLUMNS))

    def score(self, signals: DataFrame) -> DataFrame:
        """Add ``robot_score`` from 0 to 1, ``is_robot``, and a robot's ``main_signal``.

        Scores are floored at the account's action-weighted mean, so a robot's short sessions are
        flagged along with its long ones. Their main signal is then ``account``.
        """
        baseline = self.typical.first()

        def deviation(name: str) -> Column:
            median, p90 = baseline[name] or (0.0, 0.0)
            return greatest(
                (log(name) - median) / max(p90 - median, _MIN_SPREAD), lit(0.0)
            )

        sq_dist = sum(deviation(c) ** 2 for c in SIGNAL_COLUMNS)
        deviations = [
            struct(deviation(c).alias("by"), lit(c).alias("name"))
            for c in SIGNAL_COLUMNS
        ]
        scored = signals.withColumn(
            "own_score", sq_dist / (sq_dist + ROBOT_SCORE_THRESHOLD**2)
        )
        weighted_mean = F.sum(col("own_score") * col("step_length")) / F.sum(
            "step_length"
        )
        accounts = scored.groupBy("user_id").agg(weighted_mean.alias("account_score"))
        score = greatest("own_score", "account_score")
        main_signal = when(col("own_score") >= 0.5, greatest(*deviations)["name"])
        return salted_join(scored, accounts, ["user_id"], "session_id", "left").select(
            "session_id",
            "user_id",
            *SIGNAL_COLUMNS,
            score.alias("robot_score"),
            (score >= 0.5).alias("is_robot"),
            main_signal.when(score >= 0.5, "account").alias("main_signal"),
        )
