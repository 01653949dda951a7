"""Ad click feed decoding, blacklist filtering and reporting.

Decoding and simple counts support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    unix_seconds,
)

from shoptrail.analysis.actions import action_type_conditions
from shoptrail.functions import ad_lines, labels, times
from shoptrail.functions.numbers import sum_if
from shoptrail.operators.lookups import lookup_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.timelines import asof_match

# Users are blacklisted once they reach this many clicks on one ad in one day.
DAILY_CLICK_LIMIT = 10

CLICK_FIELDS = ("click_time", "province", "city", "user_id", "ad_id")
USER_KEY = ("click_date", "user_id", "ad_id")
LOCATION_KEY = ("click_date", "province", "city", "ad_id")
MINUTE_KEY = ("click_date", "click_hour", "click_minute", "ad_id")
PROVINCE_DAY_KEY = ("click_date", "province")


def decode_clicks(messages: DataFrame) -> DataFrame:
    """Parse valid click messages, replacing ``line`` with typed columns."""
    line = col("line")
    clicks = messages.filter(ad_lines.is_valid_click(line))
    return clicks.withColumns(ad_lines.parse_click_fields(line)).drop("line")


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid click messages with their original values and a rejection ``reason``."""
    line = col("line")
    rejected = messages.filter(~ad_lines.is_valid_click(line))
    return rejected.withColumn("reason", ad_lines.reject_reason(line))


def encode_clicks(clicks: DataFrame) -> DataFrame:
    """Serialize each click to a feed ``line`` that round-trips through :func:`decode_clicks`."""
    return clicks.select(ad_lines.format_click_line().alias("line"))


def exclude_blacklisted_users(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop blacklisted users' rows. The blacklist grows, so it is broadcast only while small."""
    return lookup_join(df, blacklist.select("user_id"), ["user_id"], "anti").select(
        df.columns
    )


def with_blacklist_flag(
    df: DataFrame, blacklist: DataFrame, flag_col: str
) -> DataFrame:
    """Flag blacklisted users' rows. Duplicate blacklist entries do not duplicate rows."""
    blacklisted_users = (
        blacklist.select("user_id").distinct().withColumn(flag_col, lit(True))
    )
    return df.join(blacklisted_users, "user_id", "left").fillna(False, [flag_col])


def with_click_keys(clicks: DataFrame) -> DataFrame:
    """Add the UTC date, hour and minute of each click's event time as string columns."""
    return clicks.withColumns(
        {
            "click_date": times.day_text("click_time"),
            "click_hour": times.pad_two_digits(times.hour_of("click_time")),
            "click_minute": times.pad_two_digits(times.minute_of("click_time")),
        }
    )


def click_counts(clicks: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    """Count clicks by ``group_cols``, which may include columns from :func:`with_click_keys`."""
    return (
        with_click_keys(clicks)
        .groupBy(*group_cols)
        .agg(count("*").alias("click_count"))
    )


def click_minute() -> Column:
    return times.period_start("click_time", times.SECONDS_PER_MINUTE).alias(
        "minute_start"
    )


def find_users_over_limit(
    user_counts: DataFrame, limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Return users with at least ``limit`` clicks on one ad in one day."""
    return user_counts.filter(col("click_count") >= limit).select("user_id").distinct()


def get_top_ads_by_province(location_counts: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most clicked ads per day and province, across cities; ties go to the lower id."""
    totals = location_counts.groupBy(*PROVINCE_DAY_KEY, "ad_id").agg(_sum_click_count())
    order_by = [desc("click_count"), "ad_id"]
    top_ads = top_n_per_group(totals, PROVINCE_DAY_KEY, order_by, limit, "ad_rank")
    return top_ads.select(*PROVINCE_DAY_KEY, "ad_id", "ad_rank", "click_count")


def find_count_mismatches(
    user_counts: DataFrame, location_counts: DataFrame
) -> DataFrame:
    """Reconcile user and location click totals per day and ad, returning the mismatches."""
    join_keys = ["click_date", "ad_id"]
    total_cols = ["clicks_by_user", "clicks_by_place"]
    user_totals, location_totals = (
        counts.groupBy(*join_keys).agg(F.sum("click_count").alias(total_col))
        for counts, total_col in zip((user_counts, location_counts), total_cols)
    )
    return (
        user_totals.join(location_totals, join_keys, "full")
        .fillna(0, total_cols)
        .withColumn("difference", col("clicks_by_user") - col("clicks_by_place"))
        .filter(col("difference") != 0)
    )


def compute_blacklist_impact(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Count the clicks kept and dropped by the blacklist filter per day and ad."""
    is_blacklisted = col("is_listed")
    return (
        with_blacklist_flag(click_counts(clicks, USER_KEY), blacklist, "is_listed")
        .groupBy("click_date", "ad_id")
        .agg(
            sum_if(~is_blacklisted, "click_count").alias("kept_clicks"),
            sum_if(is_blacklisted, "click_count").alias("dropped_clicks"),
            count_if(is_blacklisted).alias("dropped_users"),
            (sum_if(is_blacklisted, "click_count") / F.sum("click_count")).alias(
                "dropped_share"
            ),
        )
    )


def build_audience_profile(
    clicks: DataFrame, blacklist: DataFrame, users: DataFrame
) -> DataFrame:
    """Count each ad's clicks and users by age band and sex, excluding blacklisted users."""
    user_counts = exclude_blacklisted_users(
        click_counts(clicks, ["ad_id", "user_id"]), blacklist
    )
    segment_counts = (
        user_counts.join(users, "user_id", "left")
        .groupBy(
            "ad_id",
            labels.age_band(col("age")).alias("age_band"),
            labels.normalize_sex(col("sex")).alias("sex"),
        )
        .agg(_sum_click_count(), count("*").alias("user_count"))
    )
    ad_clicks = F.sum("click_count").over(Window.partitionBy("ad_id"))
    return segment_counts.withColumn("click_share", col("click_count") / ad_clicks)


def detect_click_spikes(
    clicks: DataFrame, min_clicks: int = 10, factor: int = 5
) -> DataFrame:
    """Find minutes in which an ad's clicks exceed ``factor`` times its trailing one-hour mean."""
    minute_counts = clicks.groupBy("ad_id", click_minute()).agg(
        count("*").alias("click_count"), count_distinct("user_id").alias("user_count")
    )
    ad_window = Window.partitionBy("ad_id").orderBy(unix_seconds("minute_start"))
    trailing_clicks = F.sum("click_count").over(
        ad_window.rangeBetween(-times.SECONDS_PER_HOUR, -times.SECONDS_PER_MINUTE)
    )
    current_clicks = col("click_count")
    return (
        minute_counts.withColumn(
            "previous_hour_clicks", coalesce(trailing_clicks, lit(0))
        )
        .filter(
            (current_clicks >= min_clicks)
            & (current_clicks * 60 > col("previous_hour_clicks") * factor)
        )
        .select(
            "ad_id", "minute_start", "click_count", "previous_hour_clicks", "user_count"
        )
    )


def get_order_times(actions: DataFrame) -> DataFrame:
    """Return the ``user_id`` and ``event_time`` of each order placed by a signed-in user."""
    orders = actions.filter(
        action_type_conditions()["order"] & col("user_id").isNotNull()
    )
    return orders.select("user_id", col("action_time").alias("event_time"))


def attribute_orders_to_last_click(
    clicks: DataFrame, actions: DataFrame, lookback_seconds: int = times.SECONDS_PER_DAY
) -> DataFrame:
    """Attribute each order to its user's last ad click in the lookback window, and total per ad."""
    click_events = clicks.select(
        "user_id", col("click_time").alias("event_time"), "ad_id"
    )
    events = click_events.unionByName(
        get_order_times(actions), allowMissingColumns=True
    )
    is_within_lookback = (
        times.millis_between("mark_time", "event_time") <= lookback_seconds * 1000
    )
    attributed_orders = (
        asof_match(events, ["user_id"], "event_time", col("ad_id"))
        .filter(col("ad_id").isNull() & is_within_lookback)
        .groupBy(col("mark").alias("ad_id"))
        .agg(
            F.sum("weight").alias("order_count"),
            count_distinct("user_id").alias("buyer_count"),
        )
    )
    return (
        click_counts(clicks, ["ad_id"])
        .join(attributed_orders, "ad_id", "left")
        .fillna(0, ["order_count", "buyer_count"])
        .withColumn("orders_per_click", col("order_count") / col("click_count"))
    )


def _sum_click_count() -> Column:
    return F.sum("click_count").alias("click_count")
