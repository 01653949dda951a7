"""Page view analysis jobs. Only a task's date range and page flow are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analysis import pages
from shoptrail.plans import inputs
from shoptrail.sinks.reports import JobRun
from shoptrail.sources.tables import CITIES
from shoptrail.tasks import DEFAULT_TASK, Task, as_task
from shoptrail.workspace import materialize

STEP_REPORT = "page_conversion_step"
PACKED_REPORT = "page_conversion"


def page_conversion_job(
    spark: SparkSession,
    data_dir: str,
    task: Task | str = DEFAULT_TASK,
    run: JobRun | None = None,
) -> DataFrame:
    """Write the page flow's per-step and packed conversion reports, and return the former."""
    steps, _ = _write_conversion_reports(
        spark, data_dir, as_task(task), run or JobRun(spark)
    )
    return steps


def conversion_report(
    spark: SparkSession,
    data_dir: str,
    task: Task | str = DEFAULT_TASK,
    run: JobRun | None = None,
) -> DataFrame:
    """Write both conversion reports and return the packed one, e.g. ``1_2=0.5|2_3=0.25``."""
    _, packed = _write_conversion_reports(
        spark, data_dir, as_task(task), run or JobRun(spark)
    )
    return packed


def area_page_conversion(
    spark: SparkSession, data_dir: str, task: Task | str = DEFAULT_TASK
) -> DataFrame:
    """Compute conversion rates for the task's page flow by area."""
    task = as_task(task)
    actions = inputs.actions(spark, data_dir, task)
    cities = CITIES.read(spark, data_dir)
    return pages.compute_conversion_by_area(actions, cities, task.page_flow).drop(
        "from_page", "to_page"
    )


def audience_page_conversion(
    spark: SparkSession, data_dir: str, task: Task | str = DEFAULT_TASK
) -> DataFrame:
    """Compute conversion rates for the task's page flow by age band and sex."""
    task = as_task(task)
    actions = inputs.actions(spark, data_dir, task)
    users = inputs.users(spark, data_dir)
    return pages.compute_conversion_by_demographic(actions, users, task.page_flow).drop(
        "from_page", "to_page"
    )


def ordered_page_funnel(
    spark: SparkSession, data_dir: str, task: Task | str = DEFAULT_TASK
) -> DataFrame:
    """Count the sessions that follow the task's flow in order, allowing other pages in between."""
    task = as_task(task)
    return pages.compute_ordered_funnel(
        inputs.actions(spark, data_dir, task), task.page_flow
    )


def page_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between every pair of pages, so that any flow can be analysed."""
    return pages.build_transition_matrix(
        pages.page_moves(inputs.actions(spark, data_dir))
    )


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 four-page paths by session count."""
    return pages.get_top_paths(inputs.actions(spark, data_dir))


def page_entry_exit_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entry, exit, bounce and dwell time metrics for each page."""
    return pages.compute_entry_exit_stats(
        pages.page_moves(inputs.actions(spark, data_dir))
    )


def page_click_depth(
    spark: SparkSession, data_dir: str, entry_page: int = DEFAULT_TASK.page_flow[0]
) -> DataFrame:
    """Compute each page's click depth from the entry page, following frequent transitions."""
    return pages.compute_click_depth(
        _load_transition_counts(spark, data_dir), entry_page
    )


def page_goal_probability(
    spark: SparkSession, data_dir: str, goal_page: int = DEFAULT_TASK.page_flow[-1]
) -> DataFrame:
    """Compute the probability of reaching the goal page from each page."""
    return pages.goal_probability(_load_transition_counts(spark, data_dir), goal_page)


def _load_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        pages.count_transitions(pages.page_moves(inputs.actions(spark, data_dir)))
    )


def _write_conversion_reports(
    spark: SparkSession, data_dir: str, task: Task, run: JobRun
) -> tuple[DataFrame, DataFrame]:
    pages.validate_flow(task.page_flow)
    transitions = pages.page_moves(inputs.validated_actions(spark, data_dir, task, run))
    steps = run.report(
        STEP_REPORT, pages.compute_flow_conversion(transitions, task.page_flow)
    )
    return steps, run.report(PACKED_REPORT, pages.format_conversion_rates(steps))
