"""Definitions of the ad pipeline's five serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shoptrail.analysis import ads
from shoptrail.sinks.serving import ServingTable
from shoptrail.sources.tables import AD_GEO_COUNTS, AD_USER_COUNTS

# listed_at is null for users who were blacklisted outside the live stream.
BLACKLIST = ServingTable(
    "ad_blacklist", "user_id bigint, listed_at timestamp", ("user_id",), "listed_at"
)
USER_COUNTS = ServingTable(
    "ad_user_click_count", AD_USER_COUNTS.schema, ads.USER_KEY, "click_date"
)
GEO_COUNTS = ServingTable(
    "ad_stat", AD_GEO_COUNTS.schema, ads.LOCATION_KEY, "click_date"
)
TOP_ADS = ServingTable(
    "ad_province_top3",
    "click_date string, province string, ad_id bigint, ad_rank int, click_count bigint",
    (*ads.PROVINCE_DAY_KEY, "ad_id"),
    "click_date",
)
MINUTE_COUNTS = ServingTable(
    "ad_click_trend",
    "click_date string, click_hour string, click_minute string, ad_id bigint, click_count bigint",
    ads.MINUTE_KEY,
    "click_date",
)


def to_undated_blacklist_entries(users: DataFrame) -> DataFrame:
    """Return one blacklist entry per user, with a null ``listed_at`` to cover all their clicks."""
    return (
        users.select("user_id")
        .distinct()
        .withColumn("listed_at", lit(None).cast("timestamp"))
    )
