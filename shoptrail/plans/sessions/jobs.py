"""Session jobs: the full segment analysis and standalone jobs for each of its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analysis import categories, sampling, sessions
from shoptrail.analysis.actions import ID_LIST_COLUMNS, parse_action_times
from shoptrail.plans import inputs
from shoptrail.sinks.reports import JobRun
from shoptrail.sources.tables import USERS
from shoptrail.tasks import DEFAULT_TASK, EXPORT_TASK, Task, as_task
from shoptrail.workspace import caching, materialize, run_concurrently

SAMPLE_SIZE = 1000
SAMPLE_SEED = 1

RATIO_REPORT = "session_aggr_stat"
SAMPLE_REPORT = "session_random_extract"
DETAIL_REPORT = "session_detail"
TOP_CATEGORY_REPORT = "top10_category"
TOP_SESSION_REPORT = "top10_session"

DETAIL_COLUMNS = (
    "session_id",
    "user_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    *ID_LIST_COLUMNS,
)
_ANALYSED_COLUMNS = (
    "session_id",
    "user_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "order_category_ids",
    "pay_category_ids",
)


def session_analysis_job(
    spark: SparkSession,
    data_dir: str,
    task: Task | str = DEFAULT_TASK,
    run: JobRun | None = None,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Analyse a user segment and write its four reports under one task id.

    The reports are the length ratios, a stratified sample, the top ten categories and the top ten
    sessions by clicks in each. Returns those sessions joined with their category's counts.
    """
    task, run = as_task(task), run or JobRun(spark)
    inputs.check_schemas(spark, data_dir, USERS)
    projected_df = inputs.validated_actions(spark, data_dir, task, run).select(
        *_ANALYSED_COLUMNS
    )
    actions = inputs.materialize_if_raw(spark, data_dir, projected_df)
    segment = materialize(
        sessions.segment(actions, inputs.users(spark, data_dir), task)
    )

    def write_top_ten_reports() -> DataFrame:
        with caching() as cache:
            counts = cache(categories.count_session_category_events(actions, segment))
            top_ten = categories.get_top_categories(
                categories.sum_category_counts(counts)
            )
            top_categories = run.report(TOP_CATEGORY_REPORT, top_ten)
            top_sessions = run.report(
                TOP_SESSION_REPORT, categories.get_top_sessions(counts, top_categories)
            )
        return top_sessions.join(top_categories, "category_id")

    report_writers = (
        write_top_ten_reports,
        lambda: run.report(RATIO_REPORT, sessions.compute_length_ratios(segment)),
        lambda: _write_sample_report(run, actions, segment, sample_size, seed),
    )
    top_sessions, *_ = run_concurrently(
        lambda write_report: write_report(), report_writers
    )
    return top_sessions.select(
        "category_id",
        "session_id",
        "category_rank",
        *categories.COUNT_COLUMNS,
        "session_rank",
        "session_clicks",
    )


def session_ratio_report(
    spark: SparkSession,
    data_dir: str,
    task: Task | str = DEFAULT_TASK,
    run: JobRun | None = None,
) -> DataFrame:
    """Report the share of a segment's sessions in each duration and depth bucket."""
    segment = inputs.segment(spark, data_dir, as_task(task))
    return (run or JobRun(spark)).report(
        RATIO_REPORT, sessions.compute_length_ratios(segment)
    )


def session_sample_report(
    spark: SparkSession,
    data_dir: str,
    task: Task | str = DEFAULT_TASK,
    run: JobRun | None = None,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Write a stratified sample of a segment's sessions, equal per day and proportional by hour."""
    task, run = as_task(task), run or JobRun(spark)
    actions = inputs.actions(spark, data_dir, task)
    segment = inputs.segment(spark, data_dir, task)
    report, _ = _write_sample_report(
        run, actions, materialize(segment), sample_size, seed
    )
    return report


def sampled_session_detail(
    spark: SparkSession,
    data_dir: str,
    task: Task | str = DEFAULT_TASK,
    run: JobRun | None = None,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Write a session sample and all of its raw actions under the same task id."""
    task, run = as_task(task), run or JobRun(spark)
    actions = inputs.actions(spark, data_dir, task)
    segment = inputs.segment(spark, data_dir, task)
    _, sample_df = _write_sample_report(
        run, actions, materialize(segment), sample_size, seed
    )
    summaries = sample_df.select(
        "session_id", "start_time", "end_time", "step_length", *sampling.STRATUM_COLUMNS
    )
    raw_df = parse_action_times(inputs.raw_actions(spark, data_dir, task))
    detail = sessions.join_session_summaries(raw_df, summaries)
    return run.report(
        DETAIL_REPORT, detail.select(*sampling.STRATUM_COLUMNS, *DETAIL_COLUMNS)
    )


def sample_quotas(
    spark: SparkSession,
    data_dir: str,
    task: Task | str = DEFAULT_TASK,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Count a segment's sessions by start hour and compute each hour's sampling quota."""
    segment = inputs.segment(spark, data_dir, as_task(task))
    return sampling.compute_hourly_quotas(segment, sample_size)


def segment_top_categories(
    spark: SparkSession, data_dir: str, task: Task | str = DEFAULT_TASK
) -> DataFrame:
    """Return a segment's top ten categories by clicks, orders and payments; writes no report."""
    task = as_task(task)
    actions = inputs.actions(spark, data_dir, task)
    segment = inputs.segment(spark, data_dir, task)
    counts = categories.count_session_category_events(actions, segment)
    return categories.get_top_categories(categories.sum_category_counts(counts))


def top_categories_report(
    spark: SparkSession,
    data_dir: str,
    task: Task | str = DEFAULT_TASK,
    run: JobRun | None = None,
) -> DataFrame:
    """Write a report of a segment's top ten categories by clicks, orders and payments."""
    top_categories = segment_top_categories(spark, data_dir, task)
    return (run or JobRun(spark)).report(TOP_CATEGORY_REPORT, top_categories)


def segment_actions_export(
    spark: SparkSession,
    data_dir: str,
    task: Task | str = EXPORT_TASK,
    run: JobRun | None = None,
) -> DataFrame:
    """Export all raw actions of a segment's sessions, not only those that matched the filters."""
    task = as_task(task)
    segment = inputs.segment(spark, data_dir, task)
    raw_df = parse_action_times(inputs.raw_actions(spark, data_dir, task))
    segment_actions = sessions.get_session_actions(raw_df, segment).select(
        *DETAIL_COLUMNS
    )
    return (run or JobRun(spark)).export("segment_actions", segment_actions)


def session_summary(
    spark: SparkSession, data_dir: str, task: Task | str = DEFAULT_TASK
) -> DataFrame:
    """Summarize sessions in the task's date range: duration, depth, interests and user profile."""
    actions = inputs.actions(spark, data_dir, as_task(task))
    summaries = sessions.summarize_sessions(actions, *sessions.interest_aggs())
    return sessions.join_user_profiles(summaries, inputs.users(spark, data_dir)).select(
        "session_id",
        "user_id",
        "start_time",
        "visit_length",
        "step_length",
        "search_keywords",
        "click_category_ids",
        *sessions.PROFILE_COLUMNS,
    )


def daily_session_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's sessions per duration bucket and per depth bucket."""
    return sessions.compute_daily_histograms(
        sessions.summarize_sessions(inputs.actions(spark, data_dir))
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper quantiles of session duration and depth."""
    return sessions.compute_daily_quantiles(
        sessions.summarize_sessions(inputs.actions(spark, data_dir))
    )


def _write_sample_report(
    run: JobRun, actions: DataFrame, segment: DataFrame, sample_size: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Write a sample of the segment. Returns the report and the sampled sessions' summaries."""
    sample_df = materialize(sampling.draw_stratified_sample(segment, sample_size, seed))
    return (
        run.report(SAMPLE_REPORT, sampling.build_sample_report(sample_df, actions)),
        sample_df,
    )
