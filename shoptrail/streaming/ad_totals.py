"""Streaming aggregations of ad clicks by location and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit

from shoptrail.analysis import ads
from shoptrail.functions import times
from shoptrail.operators.merges import upsert_counts, anti_join
from shoptrail.sinks.ad_tables import MINUTE_COUNTS, GEO_COUNTS, TOP_ADS
from shoptrail.sinks.serving import Edit, ServingTable
from shoptrail.streaming.inputs import read_click_stream, filter_blacklisted_clicks
from shoptrail.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    Batch,
    StreamJob,
    StreamConfig,
)

RECENT_MINUTES = ServingTable(
    "ad_recent_trend",
    "minute_start timestamp, ad_id bigint, click_count bigint",
    ("minute_start", "ad_id"),
)
SLIDING_TOTALS = ServingTable(
    "ad_sliding_hour",
    "window_start timestamp, ad_id bigint, click_count bigint, user_count bigint",
    ("window_start", "ad_id"),
    "window_start",
)
SLIDE_CLICKERS = ServingTable(
    "ad_slide_clicker",
    "slide_start timestamp, user_id bigint, ad_id bigint",
    ("slide_start", "user_id", "ad_id"),
    "slide_start",
)
HOURLY_LATENESS = ServingTable(
    "ad_hourly_lateness",
    "hour_start timestamp, on_time_count bigint, late_count bigint, max_delay_ms bigint",
    ("hour_start",),
    "hour_start",
)


def build_geo_edits(batch: Batch, clicks: DataFrame) -> list[Edit]:
    """Build the edits that update click totals per location and the affected provinces' top ads."""
    batch_counts = batch.cache(ads.click_counts(clicks, ads.LOCATION_KEY))
    province_counts = batch.stored_for(
        GEO_COUNTS, batch_counts, ads.PROVINCE_DAY_KEY
    ).unionByName(batch_counts)
    return [
        GEO_COUNTS.add(batch_counts),
        TOP_ADS.replace_groups(
            batch.cache(ads.get_top_ads_by_province(province_counts)),
            ads.PROVINCE_DAY_KEY,
        ),
    ]


def increment_click_counts(table: ServingTable, clicks: DataFrame) -> Edit:
    """Return an edit that adds the clicks to the table's counts."""
    return table.add(ads.click_counts(clicks, table.key))


def ad_stream_geo_daily_clicks(
    spark: SparkSession, data_dir: str, setup: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Maintain click totals per day, province, city and ad, excluding blacklisted users."""
    job = StreamJob(spark, "ad_place_counts", setup)
    job.run(
        read_click_stream(spark, data_dir, setup),
        lambda batch: [
            increment_click_counts(
                GEO_COUNTS, filter_blacklisted_clicks(batch, data_dir)
            )
        ],
    )
    return job.store.read(GEO_COUNTS)


def ad_stream_province_top_ads(
    spark: SparkSession, data_dir: str, setup: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Maintain the top three ads by clicks per province and day, deleting ads that drop out."""
    job = StreamJob(spark, "ad_top_lists", setup)
    job.run(
        read_click_stream(spark, data_dir, setup),
        lambda batch: build_geo_edits(
            batch, filter_blacklisted_clicks(batch, data_dir)
        ),
    )
    return job.store.read(TOP_ADS)


def ad_stream_click_trend(
    spark: SparkSession, data_dir: str, setup: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Maintain click counts per ad and minute. Late clicks update their event-time minute."""
    job = StreamJob(spark, "ad_trend", setup)
    job.run(
        read_click_stream(spark, data_dir, setup),
        lambda batch: [
            increment_click_counts(
                MINUTE_COUNTS, filter_blacklisted_clicks(batch, data_dir)
            )
        ],
    )
    return job.store.read(MINUTE_COUNTS)


def ad_stream_watermarked_trend(
    spark: SparkSession,
    data_dir: str,
    setup: StreamConfig = DEFAULT_STREAM_CONFIG,
    lateness: str = "3 days",
) -> DataFrame:
    """Maintain per-minute counts for billing, finalizing each minute ``lateness`` after it ends.

    The cutoff is checked against the feed's arrival time: a click that arrives after its minute is
    finalized goes to the ``refused_clicks`` side output. The decision is independent of other
    clicks' timestamps and of batch boundaries.
    """
    minute_end = times.add_seconds(
        times.period_start("click_time", times.SECONDS_PER_MINUTE),
        times.SECONDS_PER_MINUTE,
    )
    is_too_late = col("arrived_at") >= times.add_seconds(
        minute_end, times.interval_seconds(lateness)
    )

    def count_on_time_clicks(batch: Batch) -> list[Edit]:
        clicks = batch.cache(filter_blacklisted_clicks(batch, data_dir))
        batch.append("refused_clicks", clicks.filter(is_too_late))
        return [
            increment_click_counts(
                MINUTE_COUNTS, clicks.filter(~is_too_late.eqNullSafe(True))
            )
        ]

    job = StreamJob(spark, "ad_watermarked_trend", setup)
    job.run(read_click_stream(spark, data_dir, setup), count_on_time_clicks)
    return job.store.read(MINUTE_COUNTS)


def ad_stream_recent_trend(
    spark: SparkSession,
    data_dir: str,
    setup: StreamConfig = DEFAULT_STREAM_CONFIG,
    minutes: int = 60,
) -> DataFrame:
    """Retain only the latest ``minutes`` of the trend to keep state small on an unbounded feed."""

    def update_trend(batch: Batch) -> list[Edit]:
        batch_counts = ads.click_counts(
            filter_blacklisted_clicks(batch, data_dir), [ads.click_minute(), "ad_id"]
        )
        totals = batch.cache(
            upsert_counts(
                batch.stored(RECENT_MINUTES), batch_counts, RECENT_MINUTES.key
            )
        )
        age_seconds = times.seconds_between(
            "minute_start", totals.agg(F.max("minute_start")).scalar()
        )
        return [
            RECENT_MINUTES.replace_all(
                totals.filter(age_seconds < minutes * times.SECONDS_PER_MINUTE)
            )
        ]

    job = StreamJob(spark, "ad_recent_trend", setup)
    job.run(read_click_stream(spark, data_dir, setup), update_trend)
    return job.store.read(RECENT_MINUTES)


def ad_stream_sliding_hour(
    spark: SparkSession, data_dir: str, setup: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Count clicks and exact distinct users per ad in one-hour windows sliding every ten minutes.

    User-ad pairs are stored once per slide interval, not once per window. A user is counted in a
    window only if no earlier batch counted them there, so both counts are additive across batches.
    """
    slide_seconds = 10 * times.SECONDS_PER_MINUTE

    def update_window_counts(batch: Batch) -> list[Edit]:
        join_keys = ["user_id", "ad_id"]
        group_keys = [
            times.period_start("click_time", slide_seconds).alias("slide_start"),
            *join_keys,
        ]
        batch_counts = batch.cache(
            ads.click_counts(filter_blacklisted_clicks(batch, data_dir), group_keys)
        )
        seen_users = batch.cache(
            batch.stored_near(
                SLIDE_CLICKERS,
                batch_counts,
                join_keys,
                "slide_start",
                times.SECONDS_PER_HOUR,
            )
        )
        starts = [
            times.add_seconds("slide_start", -offset)
            for offset in range(0, times.SECONDS_PER_HOUR, slide_seconds)
        ]
        deltas = (
            batch_counts.unionByName(seen_users.withColumn("click_count", lit(0)))
            .withColumn("window_start", explode(array(*starts)))
            .groupBy("window_start", "ad_id", "user_id")
            .agg(
                F.sum("click_count").alias("clicks"),
                (F.min("click_count") > 0).alias("is_new"),
            )
            .filter(col("clicks") > 0)
            .groupBy("window_start", "ad_id")
            .agg(
                F.sum("clicks").alias("click_count"),
                count_if("is_new").alias("user_count"),
            )
        )
        return [
            SLIDE_CLICKERS.append(
                anti_join(batch_counts, seen_users, SLIDE_CLICKERS.key)
            ),
            SLIDING_TOTALS.add(deltas),
        ]

    job = StreamJob(spark, "ad_sliding_hour", setup)
    job.run(read_click_stream(spark, data_dir, setup), update_window_counts)
    return job.store.read(SLIDING_TOTALS)


def ad_stream_late_clicks(
    spark: SparkSession,
    data_dir: str,
    setup: StreamConfig = DEFAULT_STREAM_CONFIG,
    max_delay_ms: int = 600_000,
) -> DataFrame:
    """Count on-time and late clicks per hour, and write late clicks to a side output."""

    def update_lateness_stats(batch: Batch) -> list[Edit]:
        clicks = batch.cache(batch.rows)
        is_late = col("delay_ms") > max_delay_ms
        batch.append("late_clicks", clicks.filter(is_late))
        click_stats = clicks.select(
            times.period_start("click_time", times.SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            (~is_late).cast("long").alias("on_time_count"),
            is_late.cast("long").alias("late_count"),
            col("delay_ms").alias("max_delay_ms"),
        )
        hourly_stats = batch.cache(_merge_hourly_lateness(click_stats))
        totals = _merge_hourly_lateness(
            batch.stored_for(HOURLY_LATENESS, hourly_stats).unionByName(hourly_stats)
        )
        return [HOURLY_LATENESS.swap(hourly_stats, totals)]

    delay_ms = times.millis_between("click_time", "arrived_at")
    job = StreamJob(spark, "ad_lateness", setup)
    job.run(
        read_click_stream(spark, data_dir, setup).withColumn("delay_ms", delay_ms),
        update_lateness_stats,
    )
    return job.store.read(HOURLY_LATENESS)


def _merge_hourly_lateness(stats: DataFrame) -> DataFrame:
    return stats.groupBy("hour_start").agg(
        F.sum("on_time_count").alias("on_time_count"),
        F.sum("late_count").alias("late_count"),
        F.max("max_delay_ms").alias("max_delay_ms"),
    )
