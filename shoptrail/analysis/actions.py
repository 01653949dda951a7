"""Validate the raw action log and parse it into typed actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
)

from shoptrail.functions import lists, times
from shoptrail.tasks import Task

# The raw log uses -1 as a null sentinel in the optional id columns.
NULL_ID_SENTINEL = -1
OPTIONAL_ID_COLUMNS = ("user_id", "click_category_id", "click_product_id", "city_id")
ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def filter_by_date_range(actions: DataFrame, task: Task) -> DataFrame:
    """Filter raw or typed actions to the task's dates. The predicate is pushed down to the scan."""
    return actions.filter(col("action_date").between(task.start_date, task.end_date))


def has_session() -> Column:
    return col("session_id").isNotNull() & (col("session_id") != "")


def is_valid_action() -> Column:
    """Return whether a raw action has a session id and a valid timestamp."""
    return has_session() & times.is_valid_timestamp(col("action_time"))


def get_rejected_actions(raw: DataFrame) -> DataFrame:
    """Return invalid raw actions with their original values and a rejection ``reason``."""
    reason = when(has_session(), "bad_time").otherwise("no_session")
    return raw.filter(~is_valid_action()).withColumn("reason", reason)


def parse_action_times(raw: DataFrame) -> DataFrame:
    """Filter to valid actions and parse ``action_time``, leaving the other columns raw."""
    return raw.filter(is_valid_action()).withColumn(
        "action_time", times.parse_timestamp(col("action_time"))
    )


def with_typed_values(raw: DataFrame) -> DataFrame:
    """Convert -1 ids and empty keywords to null, and id lists to arrays. No rows are dropped."""
    return raw.withColumns(
        {name: nullif(col(name), lit(NULL_ID_SENTINEL)) for name in OPTIONAL_ID_COLUMNS}
        | {name: lists.parse_ids(name) for name in ID_LIST_COLUMNS}
        | {"search_keyword": nullif(col("search_keyword"), lit(""))}
    )


def get_valid_actions(raw: DataFrame) -> DataFrame:
    """Return typed actions with a session id and a valid timestamp. Duplicates are retained."""
    return with_typed_values(parse_action_times(raw))


def action_type_conditions() -> dict[str, Column]:
    """Return a predicate for each action type. A typed action may match several or none."""
    return {
        "search": col("search_keyword").isNotNull(),
        "click": col("click_product_id").isNotNull(),
        "order": lists.has_items("order_product_ids"),
        "pay": lists.has_items("pay_product_ids"),
    }


def action_count_aggs() -> list[Column]:
    """Return ``search_count``, ``click_count``, ``order_count`` and ``pay_count`` aggregates."""
    return [
        count_if(condition).alias(f"{kind}_count")
        for kind, condition in action_type_conditions().items()
    ]


def compute_traffic_per_minute(actions: DataFrame) -> DataFrame:
    """Count actions and distinct sessions per minute, with the standard reporting keys."""
    minute_counts = actions.groupBy(
        times.period_index("action_time", times.SECONDS_PER_MINUTE)
    ).agg(
        F.min("action_time").alias("first_time"),
        count("*").alias("action_count"),
        count_distinct("session_id").alias("session_count"),
    )
    return minute_counts.select(
        *[key.alias(name) for name, key in times.reporting_keys("first_time").items()],
        times.format_timestamp("first_time").alias("first_time"),
        "action_count",
        "session_count",
    )
