"""Approximate metrics from mergeable sketches, whose size is bounded regardless of log volume."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from shoptrail.analysis import ads
from shoptrail.workspace import materialize

# Sketches hold 2**13 entries, for a standard error of about 1.1%.
SKETCH_LG_K = 13

# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_TASKS = 256

# Approximate number of audience sketches on each side of the tile that one task computes.
_SKETCHES_PER_TILE = 32


def estimate_category_visitors(actions: DataFrame) -> DataFrame:
    """Count exact clicks and estimate distinct users and sessions per log date and category."""
    session_id = nullif(col("session_id"), lit(""))
    return (
        actions.filter(col("click_category_id").isNotNull())
        .groupBy("action_date", col("click_category_id").alias("category_id"))
        .agg(
            count("*").alias("click_count"),
            hll_sketch_estimate(hll_sketch_agg("user_id", SKETCH_LG_K)).alias(
                "user_estimate"
            ),
            hll_sketch_estimate(hll_sketch_agg(session_id, SKETCH_LG_K)).alias(
                "session_estimate"
            ),
        )
    )


def find_frequent_keywords(actions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all keywords with at least ``min_share`` of searches, and none below half that share.

    Uses a single-pass frequent-items sketch, sized to keep the count error below ``min_share / 8``
    of all searches.
    """
    max_items_tracked = math.ceil(24 / min_share)
    share_threshold = 0.75 * min_share
    sketch = call_function(
        "approx_top_k_accumulate", col("search_keyword"), lit(max_items_tracked)
    )
    merged = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_keywords = call_function(
        "approx_top_k_estimate", merged, lit(math.ceil(2 / min_share))
    )
    return (
        actions.filter(col("search_keyword").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(sketch.alias("sketch"), count("*").alias("searches"))
        .groupBy(lit("all"))
        .agg(top_keywords.alias("leaders"), F.sum("searches").alias("total_searches"))
        .select(inline("leaders").alias("keyword", "search_estimate"), "total_searches")
        .filter(col("search_estimate") >= col("total_searches") * share_threshold)
    )


def build_reach_sketches(clicks: DataFrame) -> DataFrame:
    """Build an exact click count and an HLL sketch of users (a few KB at most) per ad and day."""
    return (
        ads.with_click_keys(clicks)
        .groupBy("ad_id", "click_date")
        .agg(
            count("*").alias("click_count"),
            hll_sketch_agg("user_id", SKETCH_LG_K).alias("clickers"),
        )
    )


def estimate_ad_reach(reach_sketches: DataFrame) -> DataFrame:
    """Estimate each ad's daily and cumulative distinct users from the reach sketches alone."""
    cumulative_sketch = hll_union_agg("clickers").over(
        Window.partitionBy("ad_id").orderBy("click_date")
    )
    return reach_sketches.select(
        "ad_id",
        "click_date",
        "click_count",
        hll_sketch_estimate("clickers").alias("day_reach"),
        hll_sketch_estimate(cumulative_sketch).alias("total_reach"),
    )


def estimate_audience_overlap(actions: DataFrame) -> DataFrame:
    """Estimate the audience intersection and union sizes for every pair of categories.

    The log is aggregated to one sketch per category, avoiding a self-join on user. The result is
    a category-by-category matrix computed in tiles, with one equi-join key per tile.
    """
    sketches = materialize(
        actions.dropna(subset=["user_id", "click_category_id"])
        .groupBy(col("click_category_id").alias("category"))
        .agg(theta_sketch_agg("user_id", SKETCH_LG_K - 1).alias("audience"))
    )
    tiles_per_side = sketches.count() // _SKETCHES_PER_TILE + 1

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return sketches.select(
            pmod(F.hash("category"), tiles_per_side).alias(f"tile_{side}"),
            explode(sequence(lit(0), lit(tiles_per_side - 1))).alias(
                f"tile_{other_side}"
            ),
            col("category").alias(f"category_{side}"),
            col("audience").alias(side),
        )

    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_LG_K - 1))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("shuffle_hash"), ["tile_a", "tile_b"])
        .filter(col("category_a") < col("category_b"))
        .withColumn("union_estimate", union_size)
        .withColumn("shared_estimate", least(intersection_size, "union_estimate"))
        .select("category_a", "category_b", "shared_estimate", "union_estimate")
    )
