"""Fraud analysis: linked accounts, click rings and blacklist threshold tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, try_divide

from shoptrail.analysis import ads
from shoptrail.operators.components import connected_components
from shoptrail.operators.lookups import lookup_join
from shoptrail.operators.merges import semi_join
from shoptrail.workspace import materialize


def find_linked_accounts(actions: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Group users transitively linked by shared sessions, and count blacklisted users per group."""
    user_sessions = actions.select("session_id", "user_id").dropna()
    components = connected_components(user_sessions, ["session_id"], "user_id")
    groups = materialize(components.toDF("user_id", "group_id", "group_size"))
    blacklisted_counts = (
        semi_join(groups, blacklist, ["user_id"])
        .groupBy("group_id")
        .agg(count("*").alias("blacklisted_users"))
    )
    groups_with_counts = lookup_join(
        groups, blacklisted_counts, ["group_id"], "left"
    ).fillna(0, ["blacklisted_users"])
    return groups_with_counts.select(*groups.columns, "blacklisted_users")


def detect_click_rings(
    clicks: DataFrame, blacklist: DataFrame, min_clicks: int = 3
) -> DataFrame:
    """Detect click rings as connected components of users.

    Users are linked if each clicks the same ad at least ``min_clicks`` times in the same minute.
    """
    counts = ads.click_counts(clicks, ["ad_id", ads.click_minute(), "user_id"])
    click_bursts = counts.filter(col("click_count") >= min_clicks)
    components = connected_components(
        click_bursts, ["ad_id", "minute_start"], "user_id"
    )
    rings = components.toDF("user_id", "ring_id", "ring_size")
    return ads.with_blacklist_flag(
        rings.filter(col("ring_size") > 1), blacklist, "is_blacklisted"
    )


def sweep_click_limits(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute flagged totals, precision and recall against the blacklist per daily click limit.

    The candidate limits are the users' peak daily click counts on a single ad. A limit between two
    candidates flags the same users as the higher one. Users are aggregated into a histogram of
    these peaks, which has fewer than ``sqrt(2 * total clicks)`` rows.
    """
    peak_clicks = F.max("click_count").alias("click_limit")
    user_stats = ads.click_counts(clicks, ads.USER_KEY).groupBy("user_id")
    user_stats = user_stats.agg(peak_clicks, F.sum("click_count").alias("clicks"))
    aggs = {
        "flagged_users": count("*"),
        "flagged_clicks": F.sum("clicks"),
        "listed_users": count_if("is_listed"),
    }
    cumulative_window = Window.orderBy(desc("click_limit"))
    total_blacklisted = F.max("listed_users").over(Window.partitionBy())
    return (
        ads.with_blacklist_flag(user_stats, blacklist, "is_listed")
        .groupBy("click_limit")
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
        .withColumns({name: F.sum(name).over(cumulative_window) for name in aggs})
        .withColumn("precision", col("listed_users") / col("flagged_users"))
        .withColumn("recall", try_divide("listed_users", total_blacklisted))
    )
