"""Jobs that load the raw tables and report on data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shoptrail.analysis import quality
from shoptrail.analysis.actions import (
    ID_LIST_COLUMNS,
    get_rejected_actions,
    compute_traffic_per_minute,
    get_valid_actions,
)
from shoptrail.functions import lists, times
from shoptrail.plans import inputs
from shoptrail.sinks.reports import JobRun
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.tables import ACTIONS, CITIES, PRODUCTS, USERS


def warehouse_load_job(
    spark: SparkSession,
    data_dir: str,
    run: JobRun | None = None,
    catalog_database: str = "shop",
) -> DataFrame:
    """Load actions, users and products into typed warehouse tables, overwriting existing data.

    Actions are partitioned by date, and invalid ones are written unchanged to ``rejected_action``.
    The tables can then be queried as ``<catalog_database>.<name>``. Returns the stored actions,
    with their id arrays formatted as comma-separated strings.
    """
    raw_df = ACTIONS.read_checked(spark, data_dir)
    typed_df = get_valid_actions(raw_df).withColumns(
        {name: when(lists.has_items(name), col(name)) for name in ID_LIST_COLUMNS}
        | {"action_date": times.parse_date(col("action_date"))}
    )
    tables = {
        ACTIONS.name: typed_df,
        USERS.name: USERS.read_checked(spark, data_dir),
        PRODUCTS.name: PRODUCTS.read_checked(spark, data_dir),
        inputs.REJECTED_ACTIONS: get_rejected_actions(raw_df),
    }
    warehouse = Warehouse(
        spark, f"{(run or JobRun(spark)).output_dir}/warehouse", catalog_database
    )
    warehouse.replace(tables, partition_by={ACTIONS.name: "action_date"})
    stored_df = warehouse.table(ACTIONS.name).select(raw_df.columns)
    return stored_df.withColumns(
        {name: lists.join_items(col(name)) for name in ID_LIST_COLUMNS}
    )


def action_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's invalid, late, malformed and duplicate rows in the raw action log."""
    return quality.compute_daily_quality_metrics(inputs.raw_actions(spark, data_dir))


def unknown_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user, product and city ids that have no dimension row, so reports drop them."""
    raw_df = inputs.raw_actions(spark, data_dir)
    return quality.find_orphan_keys(
        raw_df, *[t.read(spark, data_dir) for t in (USERS, PRODUCTS, CITIES)]
    )


def action_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per minute, with day, hour and minute reporting keys."""
    return compute_traffic_per_minute(inputs.actions(spark, data_dir))
