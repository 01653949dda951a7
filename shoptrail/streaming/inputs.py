"""Ad feed and blacklist readers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analysis import ads
from shoptrail.sinks.ad_tables import BLACKLIST
from shoptrail.sources.tables import AD_BLACKLIST
from shoptrail.streaming.runner import Batch, StreamConfig

# Names of the streaming jobs that blacklist users.
COMBINED_AD_STREAM = "ad_clicks"
BLACKLIST_STREAM = "ad_policing"


def read_click_stream(
    spark: SparkSession, data_dir: str, setup: StreamConfig
) -> DataFrame:
    """Read the ad feed as a stream of parsed clicks, skipping invalid lines."""
    return ads.decode_clicks(setup.feed.ad_messages(spark, data_dir))


def read_blacklisted_users(
    batch: Batch, data_dir: str, *stream_names: str
) -> DataFrame:
    """Return the user IDs currently in the source blacklist, plus those added by jobs.

    Includes entries from batch jobs and ``stream_names`` that share the output folder or database.
    """
    users = AD_BLACKLIST.read(batch.rows.sparkSession, data_dir)
    for store in batch.job.stores_beside(stream_names):
        users = users.union(store.read(BLACKLIST).select("user_id"))
    return users


def filter_blacklisted_clicks(batch: Batch, data_dir: str) -> DataFrame:
    """Return the batch's clicks, excluding those from currently blacklisted users.

    A stream-static join would list the blacklist's files only once and miss files added later.
    """
    blacklisted_users = read_blacklisted_users(
        batch, data_dir, COMBINED_AD_STREAM, BLACKLIST_STREAM
    )
    return ads.exclude_blacklisted_users(batch.rows, blacklisted_users)
