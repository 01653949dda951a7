"""Jobs that return a report's underlying rows, for investigating unexpected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.analysis import categories, pages, regions, sampling, sessions
from shoptrail.plans import inputs
from shoptrail.sources.tables import CITIES
from shoptrail.tasks import DEFAULT_TASK, Task, as_task


def action_scan(
    spark: SparkSession, data_dir: str, task: Task | str = DEFAULT_TASK
) -> DataFrame:
    """Read the raw actions in the task's date range, skipping files outside it."""
    return inputs.raw_actions(spark, data_dir, as_task(task))


def session_segment(
    spark: SparkSession, data_dir: str, task: Task | str = DEFAULT_TASK
) -> DataFrame:
    """List the sessions that match the task's filters, with their user, times and lengths."""
    return inputs.segment(spark, data_dir, as_task(task))


def sessions_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all sessions, including guest sessions, by start date and hour."""
    return sampling.count_sessions_per_hour(
        sessions.summarize_sessions(inputs.actions(spark, data_dir))
    )


def category_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode clicks, orders and payments into one row per category event."""
    passthrough_columns = ["session_id", "user_id", "action_time"]
    return categories.explode_item_events(
        inputs.actions(spark, data_dir), "category", passthrough_columns
    )


def active_categories(
    spark: SparkSession, data_dir: str, task: Task | str = DEFAULT_TASK
) -> DataFrame:
    """List the categories that were clicked, ordered or paid for in the task's date range."""
    return categories.get_active_categories(
        inputs.actions(spark, data_dir, as_task(task))
    )


def category_session_clicks(
    spark: SparkSession, data_dir: str, task: Task | str = DEFAULT_TASK
) -> DataFrame:
    """Count a segment's clicks, orders and payments per session and category."""
    task = as_task(task)
    actions = inputs.actions(spark, data_dir, task)
    segment = inputs.segment(spark, data_dir, task)
    return categories.count_session_category_events(actions, segment)


def page_transitions(
    spark: SparkSession, data_dir: str, task: Task | str = DEFAULT_TASK
) -> DataFrame:
    """Count each session's page transitions in the task's date range."""
    transitions = pages.page_moves(inputs.actions(spark, data_dir, as_task(task)))
    counts = pages.count_transitions(
        transitions.filter(col("to_page").isNotNull()), ["session_id"]
    )
    return counts.withColumnRenamed("weight", "transition_count")


def city_product_clicks(
    spark: SparkSession, data_dir: str, task: Task | str = DEFAULT_TASK
) -> DataFrame:
    """Count the clicks per known city and catalogue product, with names, area and seller type."""
    actions = inputs.all_actions(spark, data_dir, as_task(task))
    clicks = regions.city_clicks(actions, CITIES.read(spark, data_dir), "product_id")
    return clicks.join(
        regions.catalogue(inputs.products(spark, data_dir)), "product_id"
    )
