"""Streaming jobs over the action log. Rows may arrive late and out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    struct,
)

from shoptrail.analysis import categories, pages
from shoptrail.analysis.actions import get_valid_actions
from shoptrail.functions import times
from shoptrail.operators.merges import upsert_counts, semi_join, anti_join
from shoptrail.sinks.serving import Edit, ServingTable
from shoptrail.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    Batch,
    StreamJob,
    StreamConfig,
)
from shoptrail.tasks import DEFAULT_TASK

_COUNTS_SCHEMA = "click_count bigint, order_count bigint, pay_count bigint"
_PAGE_VIEW_SCHEMA = "session_id string, action_time timestamp, page_id bigint"

LIVE_SESSIONS = ServingTable(
    "live_session",
    "session_id string, start_time timestamp, entry_page bigint, "
    "end_time timestamp, exit_page bigint, step_length bigint",
    ("session_id",),
    "start_time",
)
CATEGORY_COUNTS = ServingTable(
    "daily_category_count",
    f"action_day date, category_id bigint, {_COUNTS_SCHEMA}",
    ("action_day", "category_id"),
    "action_day",
)
TOP_CATEGORIES = ServingTable(
    "daily_top_category",
    f"action_day date, category_id bigint, category_rank int, {_COUNTS_SCHEMA}",
    ("action_day", "category_id"),
    "action_day",
)
DAILY_CONVERSION = ServingTable(
    "daily_page_conversion",
    "action_day date, step int, transition_count bigint, base_count bigint, rate double",
    ("action_day", "step"),
    "action_day",
)
PAGE_VIEWS = ServingTable(
    "page_view", _PAGE_VIEW_SCHEMA, ("session_id", "action_time"), "action_time"
)

# The first and last page view per session and hour in each micro-batch.
BOUNDARY_VIEWS = ServingTable(
    "page_view_edge", _PAGE_VIEW_SCHEMA, ("session_id", "action_time"), "action_time"
)


def action_stream_sessions(
    spark: SparkSession, data_dir: str, setup: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Maintain a live table of sessions with their entry page, exit page, duration and depth.

    A session's date partition cannot be derived from its ID. The running aggregates are therefore
    kept in Spark's state store and determine which partitions each batch reads.
    """

    def upsert_sessions(batch: Batch) -> list[Edit]:
        updates = batch.cache(batch.rows)
        existing_rows = batch.cache(batch.stored_for(LIVE_SESSIONS, updates))
        # A late action can move a session's start earlier, leaving a stale row in a later partition.
        later_days = explode(array_remove("days", array_min("days"))).alias(
            "start_time"
        )
        unmatched_keys = anti_join(updates, existing_rows, ["session_id"]).select(
            "session_id", later_days
        )
        stale_rows = existing_rows.unionByName(
            batch.stored_for(LIVE_SESSIONS, unmatched_keys)
        )
        return [LIVE_SESSIONS.swap(batch.cache(stale_rows), updates)]

    view_struct = struct(*pages.PAGE_VIEW_ORDER)
    sessions = (
        get_valid_actions(setup.feed.actions(spark, data_dir))
        .groupBy("session_id")
        .agg(
            F.min(view_struct).alias("first"),
            F.max(view_struct).alias("last"),
            count("*").alias("step_length"),
            collect_set(_action_day()).alias("days"),
        )
        .select("session_id", "first.*", "last.*", "step_length", "days")
    )
    job = StreamJob(spark, "live_sessions", setup)
    job.run(sessions.toDF(*LIVE_SESSIONS.columns, "days"), upsert_sessions, "update")
    return job.store.read(LIVE_SESSIONS).select(
        "session_id",
        "start_time",
        "entry_page",
        "exit_page",
        times.seconds_between("start_time", "end_time").alias("visit_length"),
        "step_length",
    )


def action_stream_top_categories(
    spark: SparkSession, data_dir: str, setup: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Maintain the top ten categories per day."""

    def update_top_categories(batch: Batch) -> list[Edit]:
        group_keys = ["action_day"]
        batch_counts = batch.cache(
            categories.count_item_events(batch.rows, "category", group_keys)
        )
        stored_counts = batch.job.store.read_days_of(CATEGORY_COUNTS, batch_counts)
        totals = upsert_counts(stored_counts, batch_counts, CATEGORY_COUNTS.key)
        top_categories = batch.cache(categories.get_top_categories(totals, group_keys))
        return [
            CATEGORY_COUNTS.add(batch_counts),
            TOP_CATEGORIES.replace_groups(top_categories, group_keys),
        ]

    actions = get_valid_actions(setup.feed.actions(spark, data_dir)).select(
        times.utc_date("action_time").alias("action_day"),
        "click_category_id",
        "order_category_ids",
        "pay_category_ids",
    )
    job = StreamJob(spark, "live_top_categories", setup)
    job.run(actions, update_top_categories)
    return job.store.read(TOP_CATEGORIES)


def action_stream_page_conversion(
    spark: SparkSession,
    data_dir: str,
    setup: StreamConfig = DEFAULT_STREAM_CONFIG,
    flow: Sequence[int] = DEFAULT_TASK.page_flow,
) -> DataFrame:
    """Maintain daily page-flow conversion rates, retracting transitions split by a late view.

    Each batch counts transitions among the adjacent stored views twice, with and without its own
    views, and adds the delta to the daily totals. Spark's state store tracks the dates on which
    each session was active, so only those partitions are read.
    """
    pages.validate_flow(flow)

    def update_conversion(batch: Batch) -> list[Edit]:
        rows = batch.cache(batch.rows)
        views = rows.filter(col("days").isNull()).drop("days")
        session_days = rows.select("session_id", explode("days").alias("day"))
        adjacent_views = batch.cache(_read_adjacent_views(batch, views, session_days))
        retractions = pages.page_moves(adjacent_views).withColumn(
            "weight", -col("weight")
        )
        transitions = pages.page_moves(adjacent_views.unionByName(views)).unionByName(
            retractions
        )
        net_counts = pages.count_transitions(
            transitions, [times.utc_date("action_time").alias("action_day")]
        )
        steps = pages.compute_flow_conversion(
            net_counts.filter(col("weight") != 0), flow, ["action_day"]
        )
        deltas = batch.cache(steps.drop("from_page", "to_page", "rate"))
        stored_counts = batch.stored_for(DAILY_CONVERSION, deltas).drop("rate")
        totals = pages.with_conversion_rate(
            upsert_counts(stored_counts, deltas, DAILY_CONVERSION.key)
        )
        return [
            PAGE_VIEWS.append(views),
            BOUNDARY_VIEWS.append(_get_boundary_views(views)),
            DAILY_CONVERSION.swap(deltas, totals),
        ]

    views = get_valid_actions(setup.feed.actions(spark, data_dir)).select(
        PAGE_VIEWS.columns
    )
    active_days = views.groupBy("session_id").agg(
        collect_set(_action_day()).alias("days")
    )
    job = StreamJob(spark, "live_page_conversion", setup)
    job.run(
        views.unionByName(active_days, allowMissingColumns=True),
        update_conversion,
        "update",
    )
    return job.store.read(DAILY_CONVERSION)


def _action_day() -> Column:
    return times.period_start("action_time", times.SECONDS_PER_DAY)


def _with_hour(views: DataFrame) -> DataFrame:
    return views.withColumn(
        "hour", times.period_index("action_time", times.SECONDS_PER_HOUR)
    )


def _get_boundary_views(views: DataFrame) -> DataFrame:
    view_struct = struct(*pages.PAGE_VIEW_ORDER)
    boundaries = array_distinct(array(F.min(view_struct), F.max(view_struct))).alias(
        "ends"
    )
    session_hours = _with_hour(views).groupBy("session_id", "hour").agg(boundaries)
    return session_hours.select("session_id", inline("ends"))


def _read_adjacent_views(
    batch: Batch, views: DataFrame, session_days: DataFrame
) -> DataFrame:
    """Read a superset of the stored page views that are adjacent to the new views.

    Returns all views in the session-hours affected by the batch, plus the boundary views of those
    sessions' other hours on each affected day and on the session's previous and next active days.
    This avoids rereading a long session in full or scanning old partitions for a new session.
    """
    store = batch.job.store
    join_keys = ["session_id", "hour"]
    affected_hours = _with_hour(views).select(join_keys).distinct()
    same_hour_views = semi_join(
        _with_hour(store.read_days_of(PAGE_VIEWS, views)), affected_hours, join_keys
    )

    affected_days = views.select(
        "session_id", _action_day().alias("day"), lit(True).alias("is_new")
    )
    adjacent_window = Window.partitionBy("session_id").orderBy("day").rowsBetween(-1, 1)
    days_to_read = (
        session_days.join(affected_days.distinct(), ["session_id", "day"], "left")
        .withColumn("is_near", bool_or("is_new").over(adjacent_window))
        .filter("is_near")
        .select(col("day").alias("action_time"))
    )
    boundary_views = semi_join(
        store.read_days_of(BOUNDARY_VIEWS, days_to_read), affected_hours, ["session_id"]
    )
    return same_hour_views.unionByName(
        anti_join(_with_hour(boundary_views), affected_hours, join_keys)
    ).drop("hour")
