"""Batch jobs on the ad feed's log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shoptrail.analysis import ads, estimates, fraud
from shoptrail.plans import inputs
from shoptrail.sinks.reports import JobRun
from shoptrail.sinks.serving import ServingTable
from shoptrail.sources.feeds import KafkaTopic
from shoptrail.sources.tables import AD_BLACKLIST, AD_MESSAGES
from shoptrail.workspace import caching

REACH_SUMMARIES = ServingTable(
    "ad_reach_summary",
    "ad_id bigint, click_date string, click_count bigint, clickers binary",
    ("click_date", "ad_id"),
    "click_date",
)


def ad_click_publish(
    spark: SparkSession,
    data_dir: str,
    run: JobRun | None = None,
    topic: KafkaTopic | None = None,
) -> DataFrame:
    """Export the clicks in the feed's line format, so that consumers can replay them.

    The lines are written to one directory that a stream can read, and to ``topic`` if given. The
    files are Parquet, since a newline in a place name would split a record in a text file. Returns
    each distinct published line with its count.
    """
    lines = ads.encode_clicks(inputs.ad_clicks(spark, data_dir))
    published = (run or JobRun(spark)).export("ad_click_lines", lines)
    if topic:
        topic.write(published)
    return published.groupBy("line").agg(count("*").alias("copies"))


def ad_line_rejects(
    spark: SparkSession, data_dir: str, run: JobRun | None = None
) -> DataFrame:
    """Quarantine the ad messages that cannot be decoded, each with its rejection reason."""
    rejects = ads.get_rejected_messages(AD_MESSAGES.read(spark, data_dir))
    quarantined = (run or JobRun(spark)).quarantine(AD_MESSAGES.name, rejects)
    return quarantined.select("message_id", "reason", "line")


def ad_blacklist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each ad's daily clicks without blacklisted users, and report the difference."""
    blacklist = AD_BLACKLIST.read(spark, data_dir)
    return ads.compute_blacklist_impact(inputs.ad_clicks(spark, data_dir), blacklist)


def ad_audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each ad's clicks by user age and sex, excluding blacklisted users."""
    blacklist = AD_BLACKLIST.read(spark, data_dir)
    users = inputs.users(spark, data_dir)
    return ads.build_audience_profile(
        inputs.ad_clicks(spark, data_dir), blacklist, users
    )


def ad_click_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which an ad's clicks spike relative to the previous hour."""
    return ads.detect_click_spikes(inputs.ad_clicks(spark, data_dir))


def ad_last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to its user's last ad click in a one-day lookback, and compare ads."""
    clicks = inputs.non_blacklisted_ad_clicks(spark, data_dir)
    return ads.attribute_orders_to_last_click(clicks, inputs.actions(spark, data_dir))


def approx_ad_reach(
    spark: SparkSession, data_dir: str, run: JobRun | None = None
) -> DataFrame:
    """Store a sketch per ad and day, and estimate daily and cumulative reach from the sketches.

    Days stored by earlier runs are retained, so the log only needs to contain new or changed days.
    """
    run = run or JobRun(spark)
    store = run.store()
    clicks = inputs.non_blacklisted_ad_clicks(spark, data_dir)
    with caching() as cache:
        sketches = cache(estimates.build_reach_sketches(clicks))
        edit = REACH_SUMMARIES.replace_groups(sketches, ["click_date"])
        store.apply(f"{REACH_SUMMARIES.name}:{run.task_id}", [edit])
    return estimates.estimate_ad_reach(store.read(REACH_SUMMARIES))


def click_fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rings of accounts that repeatedly click the same ads in the same minutes."""
    return fraud.detect_click_rings(
        inputs.ad_clicks(spark, data_dir), AD_BLACKLIST.read(spark, data_dir)
    )


def blacklist_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the users that each daily click limit would flag, to help tune the limit."""
    return fraud.sweep_click_limits(
        inputs.ad_clicks(spark, data_dir), AD_BLACKLIST.read(spark, data_dir)
    )
