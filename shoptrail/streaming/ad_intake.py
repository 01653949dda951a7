"""Streaming jobs that ingest the ad feed in full, filtered by the blacklist, or deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from shoptrail.analysis import ads
from shoptrail.sinks.serving import Edit, ServingTable
from shoptrail.streaming.inputs import read_click_stream, filter_blacklisted_clicks
from shoptrail.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    Batch,
    StreamJob,
    StreamConfig,
)
from shoptrail.workspace import new_temp_path

DISTINCT_CLICKS = ServingTable(
    "ad_distinct_click",
    "click_time timestamp, province string, city string, user_id bigint, ad_id bigint",
    ads.CLICK_FIELDS,
    "click_time",
)


def ad_stream_ingest(
    spark: SparkSession, data_dir: str, setup: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Ingest each message exactly once, either as a parsed click or as a raw quarantined record."""

    def ingest_batch(batch: Batch) -> list[Edit]:
        messages = batch.cache(batch.rows)
        batch.append("clicks", ads.decode_clicks(messages))
        batch.append("quarantine", ads.get_rejected_messages(messages))
        return []

    stream = setup.feed.ad_messages(spark, data_dir)
    job = StreamJob(spark, "ad_ingest", setup)
    job.run(stream, ingest_batch)
    return job.output("clicks").read(ads.decode_clicks(stream).schema.toDDL())


def ad_stream_blacklist_filter(
    spark: SparkSession, data_dir: str, setup: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Filter out clicks from blacklisted users. New entries take effect in the next batch."""

    def filter_batch(batch: Batch) -> list[Edit]:
        batch.append("clicks", filter_blacklisted_clicks(batch, data_dir))
        return []

    clicks = read_click_stream(spark, data_dir, setup).select(
        "message_id", *ads.CLICK_FIELDS
    )
    job = StreamJob(spark, "ad_filter", setup)
    job.run(clicks, filter_batch)
    return job.output("clicks").read(clicks.schema.toDDL())


def ad_stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, setup: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Deduplicate clicks, regardless of how far apart the duplicates arrive.

    Spark's state store tracks each click's first and last batch time, so stored output is never
    reread. Unlike ``dropDuplicates``, the aggregation combines duplicates before the shuffle.
    """
    clicks = read_click_stream(spark, data_dir, setup).withColumn(
        "batch_time", current_timestamp()
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    new_clicks = clicks.groupBy(*ads.CLICK_FIELDS).agg(is_new).filter("is_new")
    job = StreamJob(spark, "ad_distinct_clicks", setup)
    job.run(new_clicks, lambda batch: [DISTINCT_CLICKS.append(batch.rows)], "update")
    return job.store.read(DISTINCT_CLICKS)


def print_ad_feed(
    spark: SparkSession, data_dir: str, setup: StreamConfig = DEFAULT_STREAM_CONFIG
) -> None:
    """Print the first raw lines of each batch to the console to check that data is arriving."""
    writer = (
        setup.feed.ad_messages(spark, data_dir)
        .select("line")
        .writeStream.format("console")
    )
    writer = writer.trigger(**setup.feed.trigger()).option("truncate", False)
    writer.start(checkpointLocation=new_temp_path(spark, "console")).awaitTermination()
