"""Streaming jobs for click burst detection and click-to-order attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shoptrail.analysis import ads
from shoptrail.analysis.actions import get_valid_actions
from shoptrail.functions import times
from shoptrail.operators.timelines import (
    forward_range_join,
    sessionize_spans,
    span_aggregates,
)
from shoptrail.sinks.serving import Edit, ServingTable
from shoptrail.streaming.inputs import read_click_stream
from shoptrail.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    Batch,
    StreamJob,
    StreamConfig,
)

MATCH_WINDOW_SECONDS = times.SECONDS_PER_HOUR

CLICK_RUNS = ServingTable(
    "ad_click_run",
    "user_id bigint, ad_id bigint, start_time timestamp, end_time timestamp, weight bigint",
    ("user_id", "ad_id", "start_time"),
    "end_time",
)
SEEN_CLICKS = ServingTable(
    "ad_seen_click",
    "message_id bigint, user_id bigint, ad_id bigint, event_time timestamp",
    ("message_id",),
    "event_time",
)
SEEN_ORDERS = ServingTable(
    "ad_seen_order",
    "user_id bigint, event_time timestamp, weight bigint",
    ("user_id", "event_time"),
    "event_time",
)
ORDER_MATCHES = ServingTable(
    "ad_order_match",
    "message_id bigint, user_id bigint, ad_id bigint, click_time timestamp, "
    "order_count bigint, first_order_time timestamp",
    ("message_id",),
    "click_time",
)


def ad_stream_click_bursts(
    spark: SparkSession,
    data_dir: str,
    setup: StreamConfig = DEFAULT_STREAM_CONFIG,
    gap_seconds: int = 30,
    min_clicks: int = 5,
) -> DataFrame:
    """Detect bursts of at least ``min_clicks`` rapid clicks by one user on one ad.

    Runs of any length are stored as time spans, since a late click can extend a run or merge two.
    """
    group_keys = ["user_id", "ad_id"]

    def merge_runs(batch: Batch) -> list[Edit]:
        clicks = batch.cache(batch.rows)
        adjacent_runs = batch.cache(_read_adjacent_runs(batch, clicks, gap_seconds))
        sessionized = sessionize_spans(
            adjacent_runs.unionByName(clicks), group_keys, gap_seconds
        )
        return [
            CLICK_RUNS.swap(
                adjacent_runs,
                sessionized.groupBy(*group_keys, "run_no").agg(*span_aggregates()),
            )
        ]

    spans = read_click_stream(spark, data_dir, setup).select(
        *group_keys, "click_time", "click_time", lit(1)
    )
    job = StreamJob(spark, "ad_bursts", setup)
    job.run(spans.toDF(*CLICK_RUNS.columns), merge_runs)
    bursts = job.store.read(CLICK_RUNS).filter(col("weight") >= min_clicks)
    return bursts.toDF(*group_keys, "first_click", "last_click", "click_count")


def ad_stream_order_matches(
    spark: SparkSession, data_dir: str, setup: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Match each ad click to the orders placed by the same user within the following hour.

    Both feeds are unioned into one stream. A click-order pair is counted in the batch where the
    second of the two arrives, so they can arrive in either order and with any delay.
    """
    clicks = read_click_stream(spark, data_dir, setup).select(
        "message_id", "user_id", "ad_id", col("click_time").alias("event_time")
    )
    orders = ads.get_order_times(get_valid_actions(setup.feed.actions(spark, data_dir)))
    job = StreamJob(spark, "ad_order_matches", setup)
    job.run(clicks.unionByName(orders, allowMissingColumns=True), _match_orders)
    return job.store.read(ORDER_MATCHES)


def _read_adjacent_runs(batch: Batch, clicks: DataFrame, gap_seconds: int) -> DataFrame:
    """Read the stored runs that could merge with the batch's clicks."""
    time_bounds = clicks.groupBy("user_id", "ad_id").agg(
        times.add_seconds(F.min("start_time"), -gap_seconds).alias("earliest"),
        times.add_seconds(F.max("end_time"), gap_seconds).alias("latest"),
    )
    partition_days = batch.job.store.days(CLICK_RUNS)
    if partition_days:
        (first_day,) = time_bounds.agg(times.day_text(F.min("earliest"))).first()
        partition_days = {
            day for day in partition_days if first_day and day >= first_day
        }
    return (
        batch.job.store.read(CLICK_RUNS, partition_days)
        .join(time_bounds, ["user_id", "ad_id"])
        .filter(
            (col("end_time") >= col("earliest")) & (col("start_time") <= col("latest"))
        )
        .select(CLICK_RUNS.columns)
    )


def _match_orders(batch: Batch) -> list[Edit]:
    events = batch.cache(batch.rows)
    is_click = col("ad_id").isNotNull()
    clicks = events.filter(is_click)
    orders = (
        events.filter(~is_click)
        .groupBy(*SEEN_ORDERS.key)
        .agg(count("*").alias("weight"))
    )

    def read_candidates(table: ServingTable, new_events: DataFrame) -> DataFrame:
        return batch.stored_near(
            table, new_events, ["user_id"], "event_time", MATCH_WINDOW_SECONDS
        )

    def join_clicks_to_orders(
        click_events: DataFrame, order_events: DataFrame
    ) -> DataFrame:
        matches = forward_range_join(
            click_events, order_events, ["user_id"], "event_time", MATCH_WINDOW_SECONDS
        )
        return matches.toDF(*ORDER_MATCHES.columns)

    new_click_matches = join_clicks_to_orders(
        clicks, orders.unionByName(read_candidates(SEEN_ORDERS, clicks))
    )
    deltas = batch.cache(
        join_clicks_to_orders(read_candidates(SEEN_CLICKS, orders), orders)
    )
    stored_click_matches = (
        batch.stored_for(ORDER_MATCHES, deltas)
        .unionByName(deltas)
        .groupBy("message_id", "user_id", "ad_id", "click_time")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.min("first_order_time").alias("first_order_time"),
        )
    )
    return [
        SEEN_CLICKS.append(clicks),
        SEEN_ORDERS.append(orders),
        ORDER_MATCHES.swap(deltas, new_click_matches.unionByName(stored_click_matches)),
    ]
