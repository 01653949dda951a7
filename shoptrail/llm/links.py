"""Shared helpers for near-duplicate detection: exact deduplication, pair tiling and clustering.

Rows with identical content collapse into one graph *node*, whose ``weight`` is the row count. Node
pairs are compared within tasks and never materialized as rows: each task emits the degree of each
node and just enough edges to preserve the connected components.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.lookups import salted_join
from shoptrail.workspace import TempTables, materialize

TILE_KEY = ["group", "low_block", "high_block"]


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a surrogate key ``row``, unique even for duplicate or null ids."""
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def build_distinct_nodes(
    df: DataFrame, id_column: str, *payload_columns: str
) -> DataFrame:
    """Return one ``node`` per non-null ``digest``, with its ``weight`` and ``first`` row by id."""
    sort_key = struct(
        isnull(id_column).alias("nameless"), col(id_column).alias("id"), "row"
    )
    return (
        df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("row").alias("node"),
            count("*").alias("weight"),
            F.min(sort_key).alias("first"),
            *[any_value(name).alias(name) for name in payload_columns],
        )
    )


def build_self_join_tiles(members: DataFrame, block_count: Column) -> DataFrame:
    """Hash each ``group``'s nodes into ``block_count`` blocks and build one tile per block pair."""
    block = pmod(xxhash64("node"), block_count)
    replicated_df = members.withColumns(
        {"block": block, "partner": explode(sequence(lit(0), block_count - 1))}
    )
    return replicated_df.withColumns(
        {
            "low_block": least("block", "partner"),
            "high_block": greatest("block", "partner"),
        }
    ).drop("partner")


def build_cross_join_tiles(
    left: DataFrame, right: DataFrame, block_size: int, temp_tables: TempTables
) -> DataFrame:
    """Build tiles that cover every ``left``-``right`` node pair within a ``group`` exactly once.

    A tile's low block comes from ``left``. Columns missing from one side are filled with nulls.
    """
    union_df = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False)), allowMissingColumns=True
    )
    is_left = col("is_left")
    left_block_count = col("lefts")
    right_block_count = col("rights")
    block_counts = union_df.groupBy("group").agg(
        ceil(count_if(is_left) / block_size).alias("lefts"),
        ceil(count_if(~is_left) / block_size).alias("rights"),
    )
    matched_groups = temp_tables.save(
        block_counts.filter((left_block_count > 0) & (right_block_count > 0))
    )
    node_hash = xxhash64("node")
    block = when(is_left, -1 - pmod(node_hash, left_block_count)).otherwise(
        pmod(node_hash, right_block_count)
    )
    left_blocks = sequence(-left_block_count, lit(-1))
    right_blocks = sequence(lit(0), right_block_count - 1)
    partner_block = explode(when(is_left, right_blocks).otherwise(left_blocks))
    replicated_df = salted_join(
        union_df, matched_groups, ["group"], "node"
    ).withColumns({"block": block, "partner": partner_block})
    # Left block ids are negative, so tile keys never collide with ``build_self_join_tiles``.
    return replicated_df.withColumns(
        {
            "low_block": least("block", "partner"),
            "high_block": greatest("block", "partner"),
        }
    ).drop("partner", "is_left", "lefts", "rights")


def split_tile(
    block_ids: np.ndarray, low_block: int, high_block: int
) -> tuple[slice, slice, np.ndarray]:
    """Return a tile's left and right row slices and a mask of the pairs to compare.

    Rows must be sorted by block.
    """
    left_size = int(np.count_nonzero(block_ids == low_block))
    if low_block == high_block:
        return slice(0, left_size), slice(0, left_size), ~np.tri(left_size, dtype=bool)
    pair_mask = np.ones((left_size, len(block_ids) - left_size), bool)
    return slice(0, left_size), slice(left_size, len(block_ids)), pair_mask


def compute_weighted_degrees(
    weights: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Sum the weights of each node's neighbours over undirected edges ``(left[i], right[i])``."""
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    return np.bincount(src, weights[dst], len(weights)).astype(np.int64)


def find_component_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's connected component."""
    roots = np.arange(node_count)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def with_duplicate_clusters(
    df: DataFrame,
    id_column: str,
    nodes: DataFrame,
    components: DataFrame,
    partial_degrees: DataFrame,
) -> DataFrame:
    """Add ``n_links``, ``class_id`` (the minimum id in the cluster) and ``kept`` to ``df``.

    ``components`` maps nodes to their ``component``. ``partial_degrees`` holds any number of
    ``links`` counts per node, which are summed. Exactly one row per cluster is marked as kept.
    """
    degrees = partial_degrees.groupBy("node").agg(F.sum("links").alias("links"))
    joined_df = nodes.join(degrees, "node", "left").join(components, "node", "left")
    n_links = coalesce("links", lit(0)) + col("weight") - 1
    component = coalesce("component", "node").alias("component")
    duplicate_nodes = materialize(
        joined_df.select("digest", "first", component, n_links.alias("n_links")).filter(
            "n_links > 0"
        )
    )
    representatives = duplicate_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    cluster_lookup = salted_join(
        duplicate_nodes, representatives, ["component"], "digest"
    )
    return salted_join(df, cluster_lookup, ["digest"], "row", "left").select(
        *df.columns,
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("leader.id", id_column).alias("class_id"),
        coalesce(col("leader.row") == col("row"), lit(True)).alias("kept"),
    )
