"""Sessions: what each one amounts to, which belong to a segment, and how long they are."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    get,
    lit,
    percentile_approx,
    posexplode,
)

from shoptrail.functions import labels, lists, times
from shoptrail.functions.numbers import rounded_ratio
from shoptrail.operators.lookups import broadcast_or_salted_join
from shoptrail.operators.timelines import join_to_spans
from shoptrail.tasks import Task

Buckets = Mapping[str, Sequence[labels.Bucket]]

LENGTH_BUCKETS: Buckets = {
    "visit_length": labels.VISIT_LENGTH_BUCKETS,
    "step_length": labels.STEP_LENGTH_BUCKETS,
}
PROFILE_COLUMNS = ("age", "professional", "city", "sex")


def summarize_sessions(actions: DataFrame, *extras: Column) -> DataFrame:
    """One row per session: its user, first and last time, seconds and actions, plus ``extras``.

    The user is the session's smallest account, and null for a guest. Every measure is combined
    within the scanning tasks, so a huge session sends just one row per task to the shuffle.
    """
    return (
        actions.groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            count("*").alias("step_length"),
            *extras,
        )
        .withColumn("visit_length", times.seconds_between("start_time", "end_time"))
    )


def interest_aggs() -> list[Column]:
    """Aggregates: a session's distinct keywords and clicked categories, as sorted lists."""
    return [
        lists.concat_distinct("search_keyword").alias("search_keywords"),
        lists.concat_distinct("click_category_id").alias("click_category_ids"),
    ]


def join_user_profiles(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's age, profession, city and sex. Guests and unknown users drop out."""
    profiles = users.select("user_id", *PROFILE_COLUMNS)
    return broadcast_or_salted_join(sessions, profiles, ["user_id"], "session_id")


def filter_users(users: DataFrame, task: Task) -> DataFrame:
    """The users who pass the task's filters on age, profession, city and sex."""
    if task.min_age is not None:
        users = users.filter(col("age") >= task.min_age)
    if task.max_age is not None:
        users = users.filter(col("age") <= task.max_age)
    if task.professionals:
        users = users.filter(col("professional").isin(*task.professionals))
    if task.cities:
        users = users.filter(col("city").isin(*task.cities))
    if task.sex:
        users = users.filter(col("sex") == task.sex)
    return users


def segment(actions: DataFrame, users: DataFrame, task: Task) -> DataFrame:
    """The summaries of the sessions that pass all the task's filters other than its dates.

    Keywords and categories are tested row by row into one flag, so no session's values are listed.
    """
    wanted = {"search_keyword": task.keywords, "click_category_id": task.category_ids}
    passes = lit(True)
    for column, values in wanted.items():
        if values:
            passes &= bool_or(col(column).isin(*values))
    sessions = (
        summarize_sessions(actions, passes.alias("passes"))
        .filter("passes")
        .drop("passes")
    )
    members = filter_users(users, task).select("user_id")
    chosen = broadcast_or_salted_join(
        sessions, members, ["user_id"], "session_id", "semi"
    )
    return chosen.select(sessions.columns)


def get_session_actions(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every action of the given sessions, which were summarized from the same actions."""
    spans = sessions.select("session_id", "start_time", "end_time", "step_length")
    return join_session_summaries(actions, spans, "left_semi")


def join_session_summaries(
    actions: DataFrame, sessions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join actions to the summaries of their sessions, spreading long and busy sessions."""
    return join_to_spans(
        actions, sessions, ["session_id"], "action_time", how, "step_length"
    )


def compute_length_ratios(
    sessions: DataFrame, buckets: Buckets = LENGTH_BUCKETS
) -> DataFrame:
    """One row: the number of sessions, and the share in each bucket of duration and depth."""
    total = count("*")
    shares = [
        rounded_ratio(count_if(bucket.holds(col(measure))), total).alias(
            f"{measure}_{bucket.name}_ratio"
        )
        for measure, ranges in buckets.items()
        for bucket in ranges
    ]
    return sessions.agg(total.alias("session_count"), *shares)


def compute_daily_histograms(
    sessions: DataFrame, buckets: Buckets = LENGTH_BUCKETS
) -> DataFrame:
    """Sessions per starting day and bucket of duration or depth."""
    named = [
        labels.bucket_name(col(name), buckets[name]).alias(name) for name in buckets
    ]
    return (
        sessions.select(times.utc_date("start_time").alias("start_date"), *named)
        .unpivot("start_date", list(buckets), "measure", "bucket")
        .filter(col("bucket").isNotNull())
        .groupBy("start_date", "measure", "bucket")
        .agg(count("*").alias("session_count"))
    )


def compute_daily_quantiles(
    sessions: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Percentiles of duration and depth per starting day, off by ``1 / accuracy`` in rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        sessions.withColumn("start_date", times.utc_date("start_time"))
        .unpivot("start_date", list(LENGTH_BUCKETS), "measure", "value")
        .groupBy("start_date", "measure")
        .agg(
            count("*").alias("session_count"),
            percentile_approx("value", fractions, accuracy).alias("estimates"),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percentile"))
        .withColumn("estimate", get("estimates", "position"))
        .select("start_date", "measure", "percentile", "session_count", "estimate")
    )
