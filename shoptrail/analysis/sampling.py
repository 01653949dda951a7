"""Stratified session sampling: equal allocation across days, proportional across hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    xxhash64,
)

from shoptrail.analysis.sessions import get_session_actions, interest_aggs
from shoptrail.functions import times
from shoptrail.functions.numbers import integer_divide
from shoptrail.operators.ranking import top_n_per_group

STRATUM_COLUMNS = ["start_date", "start_hour"]


def count_sessions_per_hour(sessions: DataFrame) -> DataFrame:
    """Count sessions by start date and hour."""
    return (
        _with_stratum(sessions)
        .groupBy(*STRATUM_COLUMNS)
        .agg(count("*").alias("session_count"))
    )


def compute_hourly_quotas(sessions: DataFrame, sample_size: int) -> DataFrame:
    """Compute the number of sessions to sample from each hour.

    The sample is split equally across days, then across each day's hours in proportion to traffic.
    Both steps use integer division, so the quotas sum to at most ``sample_size``.
    """
    if sample_size < 0:
        raise ValueError("the sample size cannot be negative")
    hourly_counts = count_sessions_per_hour(sessions)
    day_count = hourly_counts.agg(count_distinct("start_date")).scalar()
    daily_quota = integer_divide(lit(sample_size), greatest(day_count, lit(1)))
    hourly_quota = integer_divide(
        col("session_count") * daily_quota, col("day_sessions")
    )
    return hourly_counts.withColumn(
        "day_sessions", F.sum("session_count").over(Window.partitionBy("start_date"))
    ).withColumn("quota", least("session_count", hourly_quota))


def draw_stratified_sample(
    sessions: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample each hour's exact quota without replacement; ``draw_no`` is the rank within the hour.

    Sessions are ordered by a seeded hash of their ID, so the sample is uniform and deterministic
    regardless of row order, partitioning or task retries.
    """
    quotas = compute_hourly_quotas(sessions, sample_size).filter(col("quota") > 0)
    # The quotas sum to at most sample_size, which bounds the number of rows broadcast.
    eligible = _with_stratum(sessions).join(
        broadcast(quotas.select(*STRATUM_COLUMNS, "quota")), STRATUM_COLUMNS
    )
    hash_order = [xxhash64(lit(seed).cast("long"), "session_id"), "session_id"]
    ranked = top_n_per_group(
        eligible, STRATUM_COLUMNS, hash_order, sample_size, "draw_no"
    )
    return ranked.filter(col("draw_no") <= col("quota")).drop("quota")


def build_sample_report(sample: DataFrame, actions: DataFrame) -> DataFrame:
    """Build the sample report, aggregating keywords and categories for sampled sessions only."""
    interests = (
        get_session_actions(actions, sample).groupBy("session_id").agg(*interest_aggs())
    )
    return sample.join(interests, "session_id").select(
        *STRATUM_COLUMNS,
        "draw_no",
        "session_id",
        "start_time",
        "search_keywords",
        "click_category_ids",
    )


def _with_stratum(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {
            "start_date": times.utc_date("start_time"),
            "start_hour": times.hour_of("start_time"),
        }
    )
