"""Low-dimensional product embeddings learned from click co-occurrence within sessions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    getbit,
    lit,
    pmod,
    sqrt,
    transform,
    try_divide,
    xxhash64,
)

from shoptrail.operators.lookups import count_rows_and_find_hot_keys
from shoptrail.workspace import materialize, compute_num_tasks

# Approximate maximum clicks per block. Each task processes one block of complete sessions.
CLICKS_PER_BLOCK = 3_000_000


def train_product_embeddings(
    actions: DataFrame,
    dim: int = 32,
    min_sessions: int = 5,
    passes: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Return a unit ``vector`` and ``session_count`` per product with at least ``min_sessions``.

    Session vectors are initialized with random signs. Product and session vectors are then updated
    alternately as weighted means of each other, so products with similar co-clicks end up close.
    This is power iteration on a random projection (Chen et al., "Fast and Accurate Network
    Embeddings via Very Sparse Random Projection", 2019). No product pairs are generated.

    Sessions are hash-partitioned into blocks. In each pass, a block receives each of its products'
    vectors once and returns one partial sum per product, so no vector is shuffled per click or per
    session. The few hot sessions that would skew a block are averaged across all tasks instead.
    """
    if not 0 < dim <= 64:
        raise ValueError("vectors have 1 to 64 numbers")
    clicks = actions.select(
        "session_id", col("click_product_id").alias("product_id")
    ).dropna()
    session_hash = xxhash64(lit(seed), "session_id").alias("session")
    clicks = materialize(clicks.distinct().select(session_hash, "product_id"))
    dim_cols = [f"x{i}" for i in range(dim)]

    num_clicks, hot_sessions = count_rows_and_find_hot_keys(clicks, col("session"))
    is_hot = col("session").isin(hot_sessions)
    num_blocks = compute_num_tasks(clicks.sparkSession, num_clicks, CLICKS_PER_BLOCK)
    block_clicks = clicks.filter(~is_hot).withColumn(
        "block", pmod("session", lit(num_blocks)).cast("int")
    )
    block_products = materialize(block_clicks.select("product_id", "block").distinct())
    schema = ", ".join(
        ["product_id bigint, sessions bigint", *[f"{c} double" for c in dim_cols]]
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_blocks, "block").groupBy("block")

    def aggregate_embeddings(partials: DataFrame) -> DataFrame:
        sums = partials.groupBy("product_id").agg(
            F.sum("sessions").alias("session_count"),
            *[F.sum(c).alias(c) for c in dim_cols],
        )
        return materialize(
            sums.filter(col("session_count") >= min_sessions)
            .withColumn("vector", array(*dim_cols))
            .withColumn("length", _l2_norm(col("vector")))
            .select(
                "product_id", "session_count", _normalize_vector(dim).alias("vector")
            )
        )

    signs = {c: getbit("session", lit(bit)) * 2.0 - 1 for bit, c in enumerate(dim_cols)}
    embeddings = aggregate_embeddings(clicks.withColumns(signs | {"sessions": lit(1)}))
    for _ in range(passes):
        # Popular products, and sessions that span many products, are weak similarity signals.
        weight = F.pow("session_count", -0.5)
        scaled = [(col("vector")[i] * weight).cast("float") for i in range(dim)]
        weighted = embeddings.select("product_id", array(*scaled).alias("vector"))
        partials = (
            group_by_block(block_clicks)
            .cogroup(
                group_by_block(
                    block_products.join(weighted.hint("merge"), "product_id")
                )
            )
            .applyInArrow(
                lambda block, vectors: _sum_session_means(block, vectors, dim_cols),
                schema,
            )
        )
        if hot_sessions:
            partials = partials.unionByName(
                _with_session_mean(clicks.filter(is_hot), weighted, dim_cols)
            )
        # Each block is already aggregated, so a map-side combine would gain nothing.
        embeddings = aggregate_embeddings(partials.repartition("product_id"))
    return embeddings


def _sum_session_means(
    clicks: pa.Table, vectors: pa.Table, dim_cols: list[str]
) -> pa.Table:
    """For each product in a block, count its ``sessions`` and sum their mean vectors."""
    ids, product_idx = np.unique(clicks["product_id"].to_numpy(), return_inverse=True)
    _, session_idx = np.unique(clicks["session"].to_numpy(), return_inverse=True)
    matrix = np.zeros((len(dim_cols), len(ids)), np.float32)
    has_vector = np.zeros(len(ids))
    for batch in vectors.to_batches():
        indices = np.searchsorted(ids, batch["product_id"].to_numpy())
        matrix[:, indices] = (
            batch["vector"].flatten().to_numpy().reshape(-1, len(dim_cols)).T
        )
        has_vector[indices] = 1
    vector_counts = np.bincount(session_idx, has_vector[product_idx])
    session_counts = np.bincount(
        product_idx[vector_counts[session_idx] > 0], minlength=len(ids)
    )
    sums = {"product_id": ids.astype(np.int64), "sessions": session_counts}
    for name, values in zip(dim_cols, matrix):
        means = (
            np.bincount(session_idx, values[product_idx]) / vector_counts.clip(1)
        ).astype(np.float32)
        sums[name] = np.bincount(product_idx, means[session_idx])
    return pa.table(sums)


def _with_session_mean(
    clicks: DataFrame, vectors: DataFrame, dim_cols: list[str]
) -> DataFrame:
    """Join each click to its session's mean vector. Intended for a small number of hot sessions."""
    means = [
        avg(col("vector")[i]).cast("float").alias(c) for i, c in enumerate(dim_cols)
    ]
    session_means = (
        clicks.join(vectors.hint("merge"), "product_id").groupBy("session").agg(*means)
    )
    joined = clicks.join(broadcast(session_means), "session")
    return joined.select("product_id", lit(1).alias("sessions"), *dim_cols)


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def _normalize_vector(dim: int) -> Column:
    """Return ``vector / length``, falling back to a uniform unit vector if the length is zero."""
    fallback = lit(dim**-0.5)
    return transform("vector", lambda x: coalesce(try_divide(x, "length"), fallback))
