"""Streaming jobs that detect and blacklist abusive users.

Arrival time is bucketed into five-second slots. A user is blacklisted in the first slot in which
their daily click count for any ad reaches the limit. Clicks in that slot are still counted; later
clicks are dropped.

The rule depends on its own output, but only per user, and no clicks are dropped before the user is
blacklisted. A cumulative sum can therefore find that slot for a whole batch in one pass. The
blacklist records the slot, so results are independent of batch boundaries, even within a slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptrail.analysis import ads
from shoptrail.functions import times
from shoptrail.operators.lookups import lookup_join
from shoptrail.operators.merges import with_stored_counts, anti_join
from shoptrail.sinks.ad_tables import (
    BLACKLIST,
    MINUTE_COUNTS,
    GEO_COUNTS,
    TOP_ADS,
    USER_COUNTS,
    to_undated_blacklist_entries,
)
from shoptrail.sinks.serving import Edit, Store
from shoptrail.sources.tables import AD_BLACKLIST, AD_GEO_COUNTS, AD_USER_COUNTS
from shoptrail.streaming.ad_totals import increment_click_counts, build_geo_edits
from shoptrail.streaming.inputs import (
    BLACKLIST_STREAM,
    COMBINED_AD_STREAM,
    read_blacklisted_users,
)
from shoptrail.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    Batch,
    StreamJob,
    StreamConfig,
)

SLOT_SECONDS = 5

# Source name under which a store records that it was initialized from the existing tables.
INITIAL_STATE = "opening_state"


def police(
    batch: Batch, clicks: DataFrame, barred: DataFrame, limit: int
) -> tuple[DataFrame, list[Edit]]:
    """Return the accepted clicks and the edits to the blacklist and per-user counts.

    ``barred`` is the externally maintained blacklist; its new entries take effect in this batch.
    """
    stored_blacklist = batch.stored(BLACKLIST)
    new_external_entries = batch.cache(
        to_undated_blacklist_entries(anti_join(barred, stored_blacklist, ["user_id"]))
    )
    blacklist = stored_blacklist.unionByName(new_external_entries)
    slot = times.period_start("arrived_at", SLOT_SECONDS).alias("slot")
    clicks = batch.cache(
        _drop_clicks_after_blacklisting(
            clicks.select(*ads.CLICK_FIELDS, slot), blacklist
        )
    )

    non_blacklisted_clicks = clicks.filter(col("is_listed").isNull())
    stored_counts = batch.stored_for(
        USER_COUNTS, ads.click_counts(non_blacklisted_clicks, ads.USER_KEY)
    )
    # Pre-aggregate per slot so the window size is bounded by elapsed time, even for a hot key.
    slot_counts = ads.click_counts(non_blacklisted_clicks, [*ads.USER_KEY, "slot"])
    running_total = F.sum("click_count").over(
        Window.partitionBy(*ads.USER_KEY).orderBy("slot")
    )
    flagged_users = batch.cache(
        with_stored_counts(slot_counts, stored_counts, ads.USER_KEY, "click_count")
        .withColumn("total", col("stored_count") + running_total)
        .filter(col("total") >= limit)
        .groupBy("user_id")
        .agg(F.min("slot").alias("listed_at"))
    )
    # count() also materializes the cache, so Spark knows whether it is small enough to broadcast.
    accepted_clicks = (
        _drop_clicks_after_blacklisting(clicks, flagged_users)
        if flagged_users.count()
        else clicks
    )
    new_entries = flagged_users.unionByName(new_external_entries)
    return accepted_clicks, [
        BLACKLIST.append(new_entries),
        increment_click_counts(USER_COUNTS, accepted_clicks),
    ]


def ad_click_stream_job(
    spark: SparkSession,
    data_dir: str,
    setup: StreamConfig = DEFAULT_STREAM_CONFIG,
    limit: int = ads.DAILY_CLICK_LIMIT,
) -> DataFrame:
    """Run the full ad pipeline: blacklist abusive users and maintain all five serving tables.

    The tables are initialized from the existing blacklist and counts, then updated in one commit
    per batch. Malformed lines are quarantined. Returns the totals per day, province, city and ad.
    """

    def count_clicks(sub_batch: Batch) -> list[Edit]:
        clicks = ads.decode_clicks(sub_batch.rows)
        accepted, edits = police(
            sub_batch, clicks, read_blacklisted_users(sub_batch, data_dir), limit
        )
        return [
            *edits,
            *build_geo_edits(sub_batch, accepted),
            increment_click_counts(MINUTE_COUNTS, accepted),
        ]

    def process_batch(batch: Batch) -> Sequence[Edit]:
        batch.append("quarantine", ads.get_rejected_messages(batch.rows))
        return batch.in_arrival_steps(count_clicks)

    geo_counts = AD_GEO_COUNTS.read(spark, data_dir)
    initial_geo_edits = [
        GEO_COUNTS.append(geo_counts),
        TOP_ADS.append(ads.get_top_ads_by_province(geo_counts)),
    ]
    job = StreamJob(spark, COMBINED_AD_STREAM, setup)
    job.store.apply(
        INITIAL_STATE, [*_initial_user_edits(spark, data_dir), *initial_geo_edits]
    )
    job.run(setup.feed.in_arrival_order().ad_messages(spark, data_dir), process_batch)
    return job.store.read(GEO_COUNTS)


def ad_stream_user_daily_clicks(
    spark: SparkSession,
    data_dir: str,
    setup: StreamConfig = DEFAULT_STREAM_CONFIG,
    limit: int = ads.DAILY_CLICK_LIMIT,
) -> DataFrame:
    """Maintain running click counts per day, user and ad until the user is blacklisted."""
    return _run_blacklist_stream(spark, data_dir, setup, limit).read(USER_COUNTS)


def ad_stream_blacklist_detect(
    spark: SparkSession,
    data_dir: str,
    setup: StreamConfig = DEFAULT_STREAM_CONFIG,
    limit: int = ads.DAILY_CLICK_LIMIT,
) -> DataFrame:
    """Blacklist users as soon as they click one ad ``limit`` times in a day."""
    return _run_blacklist_stream(spark, data_dir, setup, limit).read(BLACKLIST)


def _run_blacklist_stream(
    spark: SparkSession, data_dir: str, setup: StreamConfig, limit: int
) -> Store:
    def count_clicks(sub_batch: Batch) -> list[Edit]:
        _, edits = police(
            sub_batch,
            sub_batch.rows,
            read_blacklisted_users(sub_batch, data_dir),
            limit,
        )
        return edits

    job = StreamJob(spark, BLACKLIST_STREAM, setup)
    job.store.apply(INITIAL_STATE, _initial_user_edits(spark, data_dir))
    clicks = ads.decode_clicks(
        setup.feed.in_arrival_order().ad_messages(spark, data_dir)
    )
    job.run(clicks, lambda batch: batch.in_arrival_steps(count_clicks))
    return job.store


def _initial_user_edits(spark: SparkSession, data_dir: str) -> list[Edit]:
    return [
        BLACKLIST.append(
            to_undated_blacklist_entries(AD_BLACKLIST.read(spark, data_dir))
        ),
        USER_COUNTS.append(AD_USER_COUNTS.read(spark, data_dir)),
    ]


def _drop_clicks_after_blacklisting(
    clicks: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Drop clicks that arrived after their user's blacklisting slot, and add ``is_listed``."""
    entries = blacklist.withColumn("is_listed", lit(True))
    is_accepted = col("is_listed").isNull() | (col("slot") <= col("listed_at"))
    projected_clicks = clicks.select(*ads.CLICK_FIELDS, "slot")
    return (
        lookup_join(projected_clicks, entries, ["user_id"], "left")
        .filter(is_accepted)
        .drop("listed_at")
    )
