"""Activity and retention metrics for signed-in users. Guests are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    sequence,
    trunc,
)

from shoptrail.analysis.actions import action_type_conditions, action_count_aggs
from shoptrail.functions import times
from shoptrail.functions.numbers import argmax, sum_if
from shoptrail.operators.timelines import sessionize_spans, span_aggregates


def sessionize_visits(
    actions: DataFrame, gap_seconds: int = 30 * times.SECONDS_PER_MINUTE
) -> DataFrame:
    """Split each user's actions into visits at inactivity gaps longer than ``gap_seconds``."""
    period = times.period_index("action_time", gap_seconds).alias("period")
    spans = (
        _filter_signed_in(actions)
        .groupBy("user_id", period, "session_id")
        .agg(
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            count("*").alias("weight"),
        )
    )
    visit_numbers = sessionize_spans(spans, ["user_id"], gap_seconds).select(
        "user_id", "period", "run_no"
    )
    return (
        spans.join(visit_numbers, ["user_id", "period"])
        .groupBy("user_id", col("run_no").alias("visit_no"))
        .agg(*span_aggregates(), count_distinct("session_id").alias("session_count"))
        .withColumnRenamed("weight", "step_length")
    )


def count_user_actions(actions: DataFrame) -> DataFrame:
    """Count each user's searches, clicks, orders and payments."""
    return _filter_signed_in(actions).groupBy("user_id").agg(*action_count_aggs())


def build_activity_profiles(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute recency, frequency, action counts and favourite category for every registered user."""
    signed_in = _filter_signed_in(actions)
    count_columns = [f"{action_type}_count" for action_type in action_type_conditions()]
    activity = (
        signed_in.groupBy(
            "user_id", "session_id", times.utc_date("action_time").alias("day")
        )
        .agg(F.max("action_time").alias("last_time"), *action_count_aggs())
        .groupBy("user_id")
        .agg(
            count_distinct("session_id").alias("session_count"),
            count_distinct("day").alias("active_days"),
            F.max("last_time").alias("last_time"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
    )
    favourite_categories = (
        signed_in.filter(col("click_category_id").isNotNull())
        .groupBy("user_id", "click_category_id")
        .count()
        .groupBy("user_id")
        .agg(argmax("click_category_id", "count").alias("favourite_category"))
    )
    return (
        users.select("user_id")
        .join(activity, "user_id", "left")
        .join(favourite_categories, "user_id", "left")
        .fillna(0, ["session_count", "active_days", *count_columns])
    )


def compute_weekly_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by their first active week."""
    week = trunc(times.utc_date("action_time"), "week").alias("week")
    cohorts = (
        _filter_signed_in(actions)
        .select("user_id", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .withColumn("week_no", (datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_no")
        .agg(count("*").alias("active_users"))
    )
    cohort_size = first("active_users").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    return cohorts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", col("active_users") / col("cohort_size")
    )


def count_rolling_active_users(
    actions: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new users, and exact distinct users over the trailing ``window_days``, per active day.

    Each user is counted only via their most recent active day, which avoids double counting. Users
    are pre-aggregated into a histogram of (active day, days until the next) before exploding by day.
    """
    max_window_days = max(window_days)
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_until_next = datediff(lead("day").over(user_window), "day")
    histogram = (
        _filter_signed_in(actions)
        .select("user_id", times.utc_date("action_time").alias("day"))
        .distinct()
        .select(
            "day",
            least(days_until_next, lit(max_window_days)).alias("latest_for"),
            lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "latest_for", "is_new")
        .agg(count("*").alias("users"))
    )
    days_since_active = col("age")
    return (
        histogram.withColumn("age", explode(sequence(lit(0), col("latest_for") - 1)))
        .groupBy(date_add("day", days_since_active).alias("action_day"))
        .agg(
            *[
                sum_if(days_since_active < days, "users").alias(f"users_{days}d")
                for days in window_days
            ],
            sum_if((days_since_active == 0) & col("is_new"), "users").alias(
                "new_users"
            ),
            bool_or(days_since_active == 0).alias("has_actions"),
        )
        .filter("has_actions")
        .drop("has_actions")
    )


def _filter_signed_in(actions: DataFrame) -> DataFrame:
    return actions.filter(col("user_id").isNotNull())
