"""User and search analysis jobs over the full action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analysis import estimates, fraud, products, search, users
from shoptrail.plans import inputs
from shoptrail.sources.tables import AD_BLACKLIST


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions with a 30-minute inactivity gap, regardless of session id."""
    return users.sessionize_visits(inputs.actions(spark, data_dir))


def user_activity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, activity and favourite category for every registered user."""
    return users.build_activity_profiles(
        inputs.actions(spark, data_dir), inputs.users(spark, data_dir)
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention in subsequent weeks for each weekly user cohort."""
    return users.compute_weekly_retention(inputs.actions(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts for each day."""
    return users.count_rolling_active_users(inputs.actions(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts that share sessions, and identify groups with blacklisted users."""
    actions = inputs.session_actions(spark, data_dir)
    return fraud.find_linked_accounts(actions, AD_BLACKLIST.read(spark, data_dir))


def approx_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who click nearly the same products, without an all-pairs comparison."""
    return products.lookalike_users(inputs.all_actions(spark, data_dir))


def search_keyword_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product click-through metrics per search keyword, including those with no clicks."""
    return search.compute_keyword_metrics(inputs.actions(spark, data_dir))


def search_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the queries that immediately follow each keyword, for suggestions and synonyms."""
    return search.find_query_refinements(inputs.actions(spark, data_dir))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most searched keywords in bounded memory, despite a long tail of rare ones."""
    return estimates.find_frequent_keywords(inputs.all_actions(spark, data_dir))
