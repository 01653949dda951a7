"""Nightly pipeline: load the warehouse, then build the main reports from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from shoptrail.analysis import categories, pages, regions, sampling
from shoptrail.plans import inputs
from shoptrail.plans.pages.jobs import STEP_REPORT, page_conversion_job
from shoptrail.plans.regions.jobs import AREA_REPORT
from shoptrail.plans.sessions import jobs as session_jobs
from shoptrail.plans.warehouse.jobs import warehouse_load_job
from shoptrail.sinks.reports import JobRun
from shoptrail.sources.tables import CATALOG_PREFIX, CITIES
from shoptrail.tasks import DEFAULT_TASK, Task, as_task
from shoptrail.workspace import run_concurrently


def warehouse_reports_job(
    spark: SparkSession,
    data_dir: str,
    task: Task | str = DEFAULT_TASK,
    run: JobRun | None = None,
    catalog_database: str = "reporting",
) -> DataFrame:
    """Load the warehouse, then write the session, conversion and area reports from its tables.

    Only the load reads the raw log. The reports read the task's partitions through the catalog, so
    they exclude quarantined actions and those without a valid date. Returns the reports' key
    metrics with columns ``report``, ``subject``, ``item`` and ``value``.
    """
    task, run = as_task(task), run or JobRun(spark)
    pages.validate_flow(task.page_flow)
    cities = CITIES.read_checked(spark, data_dir)
    warehouse_load_job(spark, data_dir, run, catalog_database)
    catalog_source = f"{CATALOG_PREFIX}{catalog_database}"

    def write_area_report() -> DataFrame:
        actions = inputs.actions(spark, catalog_source, task)
        products = inputs.products(spark, catalog_source)
        return run.report(
            AREA_REPORT, regions.area_top_products(actions, cities, products)
        )

    report_jobs = (
        lambda: session_jobs.session_analysis_job(spark, catalog_source, task, run),
        lambda: page_conversion_job(spark, catalog_source, task, run),
        write_area_report,
    )
    run_concurrently(lambda job: job(), report_jobs)
    return _collect_report_metrics(run)


def _collect_report_metrics(run: JobRun) -> DataFrame:
    ratios = run.filed(session_jobs.RATIO_REPORT)
    sample_counts = (
        run.filed(session_jobs.SAMPLE_REPORT).groupBy(*sampling.STRATUM_COLUMNS).count()
    )
    top_categories = run.filed(session_jobs.TOP_CATEGORY_REPORT)
    counts = top_categories.unpivot(
        "category_id", list(categories.COUNT_COLUMNS), "kind", "count"
    )
    top_sessions = run.filed(session_jobs.TOP_SESSION_REPORT)
    metric_dfs = [
        _to_metric_rows("ratio", ratios, lit("all"), lit("sessions"), "session_count"),
        _to_metric_rows("sample", sample_counts, "start_date", "start_hour", "count"),
        _to_metric_rows(
            "category", counts, "category_id", substring_index("kind", "_", 1), "count"
        ),
        _to_metric_rows(
            "session", top_sessions, "category_id", "session_id", "session_clicks"
        ),
        _to_metric_rows(
            "conversion", run.filed(STEP_REPORT), "from_page", "to_page", "rate"
        ),
        _to_metric_rows(
            "area", run.filed(AREA_REPORT), "area", "product_id", "click_count"
        ),
    ]
    return reduce(lambda acc, df: acc.union(df), metric_dfs)


def _to_metric_rows(
    report: str, df: DataFrame, subject: Column | str, item: Column | str, value: str
) -> DataFrame:
    return (
        df.select(subject, item, value)
        .toDF("subject", "item", "value")
        .select(
            lit(report).alias("report"),
            col("subject").cast("string"),
            col("item").cast("string"),
            col("value").cast("double"),
        )
    )
