"""Frequent itemset and sequential pattern mining over categories, with no limit on pattern size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from shoptrail.analysis.products import baskets
from shoptrail.functions import lists
from shoptrail.workspace import materialize

MIN_SUPPORT_COUNT = 5
MIN_SUPPORT_RATIO = Fraction(2, 1000)


def mine_frequent_itemsets(
    actions: DataFrame,
    min_count: int = MIN_SUPPORT_COUNT,
    min_ratio: Fraction = MIN_SUPPORT_RATIO,
) -> DataFrame:
    """Find category itemsets in at least ``min_count`` orders and ``min_ratio`` of all orders."""
    orders = materialize(baskets(actions, "order_category_ids"))
    num_orders = orders.count()
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=_compute_min_support(num_orders, min_count, min_ratio),
    )
    itemsets = fp_growth.fit(orders).freqItemsets.filter(col("freq") >= min_count)
    return itemsets.select(
        lists.join_items(sort_array("items")).alias("category_ids"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        try_divide("freq", lit(num_orders)).alias("support"),
    )


def mine_frequent_sequences(
    actions: DataFrame,
    min_count: int = MIN_SUPPORT_COUNT,
    min_ratio: Fraction = MIN_SUPPORT_RATIO,
) -> DataFrame:
    """Find click sequences of two or more categories, gaps allowed, that meet the minimum support.

    A session's sequence includes only the first click on each category, so its length is bounded
    by the number of categories, even for very large sessions.
    """
    sorted_clicks = sort_array(
        collect_list(struct("time", array("category").alias("step")))
    )
    sequences = materialize(
        actions.filter(col("click_category_id").isNotNull())
        .groupBy("session_id", col("click_category_id").alias("category"))
        .agg(F.min("action_time").alias("time"))
        .groupBy("session_id")
        .agg(sorted_clicks["step"].alias("sequence"))
        .drop("session_id")
    )
    num_sequences, max_length = sequences.agg(
        count("*"), F.max(size("sequence"))
    ).first()
    min_support = _compute_min_support(num_sequences, min_count, min_ratio)
    prefix_span = PrefixSpan(minSupport=min_support, maxPatternLength=max_length or 1)
    return (
        prefix_span.findFrequentSequentialPatterns(sequences)
        .filter((size("sequence") > 1) & (col("freq") >= min_count))
        .select(
            lists.join_items(flatten("sequence"), "_").alias("pattern"),
            size("sequence").alias("pattern_length"),
            col("freq").alias("session_count"),
        )
    )


def _compute_min_support(total: int, min_count: int, min_ratio: Fraction) -> float:
    """Compute ``minSupport`` from the required count minus 0.5, to avoid floating-point error."""
    required_count = max(min_count, math.ceil(min_ratio * total))
    return min((required_count - 0.5) / max(total, 1), 1.0)
