"""Category analysis jobs over the full action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analysis import categories, estimates, patterns
from shoptrail.plans import inputs


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments for every active category."""
    return categories.count_item_events(inputs.all_actions(spark, data_dir), "category")


def category_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that convert from click to order to payment in each category."""
    return categories.compute_purchase_funnel(inputs.actions(spark, data_dir))


def category_daily_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day changes in each category's clicks and rank."""
    return categories.compute_daily_rank_changes(inputs.actions(spark, data_dir))


def approx_category_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct users and sessions per day in bounded memory."""
    return estimates.estimate_category_visitors(inputs.all_actions(spark, data_dir))


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users each pair of categories shares, for cross-promotion."""
    return estimates.estimate_audience_overlap(inputs.all_actions(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets, of any size, from categories that are ordered together."""
    return patterns.mine_frequent_itemsets(inputs.all_actions(spark, data_dir))


def frequent_category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent category sequences within sessions."""
    return patterns.mine_frequent_sequences(inputs.actions(spark, data_dir))
