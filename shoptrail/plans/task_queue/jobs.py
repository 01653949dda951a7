"""Jobs that process every task in the task table. Invalid tasks are reported and skipped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from shoptrail.analysis import task_queue
from shoptrail.plans import inputs
from shoptrail.sinks.reports import JobRun
from shoptrail.sources.tables import TASKS
from shoptrail.workspace import materialize

UNUSABLE_TASKS = "unusable_task"


def task_session_segments(
    spark: SparkSession, data_dir: str, run: JobRun | None = None
) -> DataFrame:
    """Select each task's sessions by age, profession, city, sex, keywords and categories."""
    tasks, date_filter = _validate_tasks(spark, data_dir, run or JobRun(spark))
    actions = inputs.actions(spark, data_dir).filter(date_filter)
    return task_queue.segments(actions, inputs.users(spark, data_dir), tasks)


def task_top_categories(
    spark: SparkSession, data_dir: str, run: JobRun | None = None
) -> DataFrame:
    """Export the top ten categories of each task's segment, keyed by task id."""
    run = run or JobRun(spark)
    tasks, date_filter = _validate_tasks(spark, data_dir, run)
    actions = inputs.actions(spark, data_dir).filter(date_filter)
    segments = task_queue.segments(actions, inputs.users(spark, data_dir), tasks)
    return run.export(
        "task_top_category", task_queue.top_categories(actions, segments, tasks)
    )


def task_page_conversion(
    spark: SparkSession, data_dir: str, run: JobRun | None = None
) -> DataFrame:
    """Export the conversion rates of each task's page flow, keyed by task id."""
    run = run or JobRun(spark)
    tasks, date_filter = _validate_tasks(spark, data_dir, run, needs_flow=True)
    actions = inputs.actions(spark, data_dir).filter(date_filter)
    return run.export(
        "task_page_conversion", task_queue.compute_flow_conversion(actions, tasks)
    )


def _validate_tasks(
    spark: SparkSession, data_dir: str, run: JobRun, needs_flow: bool = False
) -> tuple[DataFrame, Column]:
    """Export the invalid tasks. Returns the valid tasks and a filter covering their date ranges."""
    parsed = materialize(
        task_queue.parse_tasks(TASKS.read(spark, data_dir), needs_flow)
    )
    analysis_type = "page_flow" if needs_flow else "segment"
    run.export(
        f"{UNUSABLE_TASKS}/{analysis_type}", task_queue.get_invalid_tasks(parsed)
    )
    tasks = task_queue.get_valid_tasks(parsed)
    return tasks, task_queue.build_date_pushdown_filter(tasks)
