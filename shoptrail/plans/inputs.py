"""Shared readers for job inputs.

Inputs come from the raw tables by default. If ``spark.shoptrail.warehouse`` points to a loaded
warehouse directory, or the source is a warehouse's catalog database, actions, users and products
are read from the warehouse instead. This avoids reparsing and lets date filters prune partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.analysis import ads, sessions
from shoptrail.analysis.actions import (
    has_session,
    filter_by_date_range,
    get_rejected_actions,
    get_valid_actions,
    with_typed_values,
)
from shoptrail.sinks.reports import JobRun
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.tables import (
    ACTIONS,
    AD_BLACKLIST,
    AD_MESSAGES,
    CATALOG_PREFIX,
    PRODUCTS,
    USERS,
    RawTable,
)
from shoptrail.tasks import Task
from shoptrail.workspace import materialize

WAREHOUSE_SETTING = "spark.shoptrail.warehouse"
REJECTED_ACTIONS = "rejected_action"


class RawLogRequiredError(ValueError):
    """Raised when a job that needs raw log values is run against the typed warehouse."""


def raw_actions(
    spark: SparkSession, data_dir: str, task: Task | None = None
) -> DataFrame:
    """Read the raw action log, optionally filtered to the task's date range."""
    if _get_warehouse_reader(spark, data_dir):
        raise RawLogRequiredError(
            "this job needs the raw action log; run it without the warehouse"
        )
    return _filter_by_task_dates(ACTIONS.read(spark, data_dir), task)


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse_reader = _get_warehouse_reader(spark, data_dir)
    return (
        warehouse_reader(USERS.name)
        if warehouse_reader
        else USERS.read(spark, data_dir)
    )


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse_reader = _get_warehouse_reader(spark, data_dir)
    return (
        warehouse_reader(PRODUCTS.name)
        if warehouse_reader
        else PRODUCTS.read(spark, data_dir)
    )


def check_schemas(spark: SparkSession, data_dir: str, *tables: RawTable) -> None:
    """Raise on a raw table schema mismatch. Warehouse tables were validated at load time."""
    validated_tables = (
        (ACTIONS, USERS, PRODUCTS) if _get_warehouse_reader(spark, data_dir) else ()
    )
    for table in tables:
        if table not in validated_tables:
            table.read_checked(spark, data_dir)


def actions(spark: SparkSession, data_dir: str, task: Task | None = None) -> DataFrame:
    """Return the typed actions that have a session id and a valid timestamp."""
    if warehouse_reader := _get_warehouse_reader(spark, data_dir):
        stored_df = _filter_by_task_dates(warehouse_reader(ACTIONS.name), task)
        return stored_df.withColumn("action_date", col("action_date").cast("string"))
    return get_valid_actions(raw_actions(spark, data_dir, task))


def all_actions(
    spark: SparkSession, data_dir: str, task: Task | None = None
) -> DataFrame:
    """Return all actions with typed values, for jobs that need no session id or timestamp."""
    if warehouse_reader := _get_warehouse_reader(spark, data_dir):
        rejected_df = with_typed_values(
            _filter_by_task_dates(warehouse_reader(REJECTED_ACTIONS), task)
        )
        valid_df = actions(spark, data_dir, task).drop("action_time")
        return valid_df.unionByName(rejected_df.select(valid_df.columns))
    return with_typed_values(raw_actions(spark, data_dir, task)).drop("action_time")


def session_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions that have a session id, for jobs that need no timestamp."""
    return all_actions(spark, data_dir).filter(has_session())


def validated_actions(
    spark: SparkSession, data_dir: str, task: Task, run: JobRun
) -> DataFrame:
    """Like :func:`actions`, but first validate the schema and quarantine invalid rows."""
    check_schemas(spark, data_dir, ACTIONS)
    if not _get_warehouse_reader(spark, data_dir):
        run.quarantine(
            ACTIONS.name, get_rejected_actions(raw_actions(spark, data_dir, task))
        )
    return actions(spark, data_dir, task)


def materialize_if_raw(
    spark: SparkSession, data_dir: str, typed_df: DataFrame
) -> DataFrame:
    """Materialize actions for repeated reads, unless they already come from the warehouse."""
    return typed_df if _get_warehouse_reader(spark, data_dir) else materialize(typed_df)


def segment(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    """Return summaries of the sessions that match the task's date range and filters."""
    return sessions.segment(
        actions(spark, data_dir, task), users(spark, data_dir), task
    )


def ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.decode_clicks(AD_MESSAGES.read(spark, data_dir))


def non_blacklisted_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, user and ad of each click by a non-blacklisted user, decoded only once."""
    clicks = materialize(
        ad_clicks(spark, data_dir).select("click_time", "user_id", "ad_id")
    )
    return ads.exclude_blacklisted_users(clicks, AD_BLACKLIST.read(spark, data_dir))


def _filter_by_task_dates(df: DataFrame, task: Task | None) -> DataFrame:
    return filter_by_date_range(df, task) if task else df


def _get_warehouse_reader(
    spark: SparkSession, data_dir: str
) -> Callable[[str], DataFrame] | None:
    """Return a function that reads warehouse tables by name, or None if no warehouse is in use."""
    database = data_dir.removeprefix(CATALOG_PREFIX)
    if database != data_dir and spark.catalog.tableExists(
        f"{database}.{REJECTED_ACTIONS}"
    ):
        return lambda name: spark.table(f"{database}.{name}")
    if path := spark.conf.get(WAREHOUSE_SETTING, None):
        return Warehouse(spark, path).table
    return None
