"""Search analytics: click attribution, keyword metrics and query refinements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from shoptrail.functions import times
from shoptrail.operators.timelines import with_next_events, asof_match


def attribute_clicks_to_keywords(actions: DataFrame, click_column: str) -> DataFrame:
    """Attribute each click (non-null ``click_column``) to the latest prior search in its session.

    Searches in the same second as the click qualify, and ties go to the smallest keyword. Clicks
    before any search are dropped. Identical clicks are deduplicated, with their count in ``weight``.
    """
    keyword = col("search_keyword")
    is_click = col(click_column).isNotNull()
    events = actions.filter(keyword.isNotNull() | is_click).select(
        "session_id", "action_time", keyword, click_column
    )
    return (
        asof_match(events, ["session_id"], "action_time", keyword)
        .filter(is_click & col("mark").isNotNull())
        .select(col("mark").alias("keyword"), "action_time", click_column, "weight")
    )


def compute_keyword_metrics(actions: DataFrame) -> DataFrame:
    """Count searches, sessions, attributed clicks and distinct clicked products per keyword."""
    search_metrics = (
        actions.filter(col("search_keyword").isNotNull())
        .groupBy(col("search_keyword").alias("keyword"))
        .agg(
            count("*").alias("search_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )
    click_metrics = (
        attribute_clicks_to_keywords(actions, "click_product_id")
        .groupBy("keyword")
        .agg(
            F.sum("weight").alias("click_count"),
            count_distinct("click_product_id").alias("product_count"),
        )
    )
    return search_metrics.join(click_metrics, "keyword", "left").fillna(
        0, ["click_count", "product_count"]
    )


def find_query_refinements(
    actions: DataFrame,
    within_seconds: int = 2 * times.SECONDS_PER_MINUTE,
    min_sessions: int = 2,
) -> DataFrame:
    """Find pairs of different keywords searched consecutively within a session."""
    searches = actions.filter(col("search_keyword").isNotNull())
    keyword = col("search_keyword")
    next_keyword = col("search_keyword_1")
    gap_seconds = times.seconds_between("action_time", "action_time_1")
    return (
        with_next_events(searches, ["session_id"], ["action_time", "search_keyword"])
        .filter((keyword != next_keyword) & (gap_seconds <= within_seconds))
        .groupBy(keyword.alias("keyword"), next_keyword.alias("next_keyword"))
        .agg(
            F.sum("weight").alias("refinement_count"),
            count_distinct("session_id").alias("session_count"),
        )
        .filter(col("session_count") >= min_sessions)
    )
