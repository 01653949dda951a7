"""Approximate nearest neighbours by cosine similarity, using locality-sensitive hashing (LSH)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    greatest,
    least,
    lit,
    when,
    zip_with,
)

from shoptrail.functions.numbers import argmax, integer_divide
from shoptrail.operators.lookups import lookup_join
from shoptrail.operators.ranking import with_global_rank
from shoptrail.workspace import materialize, compute_num_tasks

# Target number of vectors that one task compares pairwise. A block can hold up to twice as many.
BLOCK_VECTORS = 1024

_NUM_HYPERPLANES = 60
_COPIES_PER_TASK = 3_000_000


def find_nearest_neighbours(
    vectors: DataFrame, key: str, effort: int = 3, seed: int = 1
) -> DataFrame:
    """Return the approximate nearest ``neighbour_id`` and its ``cosine`` for each unit ``vector``.

    Each LSH table sorts the vectors by random-hyperplane signature (Charikar, 2002) and splits them
    into equal-sized blocks, so a dense bucket is subdivided by further hyperplanes. Each doubling
    of the block count adds ``effort`` tables. A neighbour is always found if another vector exists.

    Vectors are replicated for every table, so the copies are shuffled in single precision. That can
    swap two candidates only if their cosines agree to about seven decimal places. The returned
    ``cosine`` is computed from the original vectors.
    """
    vectors = vectors.select(col(key).alias("id"), "vector")
    num_rows = max(vectors.count(), 1)
    num_blocks = max(num_rows // BLOCK_VECTORS, 1)
    num_tables = effort * num_blocks.bit_length()

    def compute_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = np.stack(batch["vector"])
            rng = np.random.default_rng(seed)
            for table in range(num_tables):
                bits = matrix @ rng.normal(size=(matrix.shape[1], _NUM_HYPERPLANES)) > 0
                yield batch[["id"]].assign(
                    table=table, cell=bits @ (1 << np.arange(_NUM_HYPERPLANES))
                )

    def pack_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                vector=[v.astype("<f4").tobytes() for v in batch["vector"]]
            )

    def find_nearest_in_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        ids = block["id"].to_numpy()
        matrix = (
            np.frombuffer(b"".join(block["vector"]), "<f4")
            .reshape(len(ids), -1)
            .astype(float)
        )
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True).clip(
            np.finfo(float).tiny
        )
        cosines = matrix @ matrix.T
        np.fill_diagonal(cosines, -np.inf)
        nearest_ids = ids[cosines.argmax(axis=1)]
        cosine = cosines.max(axis=1)
        return pd.DataFrame(
            {"id": ids, "other": nearest_ids, "cosine": cosine.clip(-1, 1)}
        )

    signatures = vectors.mapInPandas(
        compute_signatures, "id bigint, table bigint, cell bigint"
    )
    ranked = with_global_rank(signatures, ["table", "cell", "id"], "rank")
    block_idx = integer_divide((col("rank") - 1) % num_rows * num_blocks, lit(num_rows))
    packed = vectors.mapInPandas(pack_vectors, "id bigint, vector binary")
    has_neighbour = bool_or(col("other") != col("id"))
    nearest = (
        ranked.select("id", (col("table") * num_blocks + block_idx).alias("block"))
        .join(packed.hint("merge"), "id")
        .repartition(
            compute_num_tasks(
                vectors.sparkSession, num_rows * num_tables, _COPIES_PER_TASK
            ),
            "block",
        )
        .groupBy("block")
        .applyInPandas(find_nearest_in_block, "id bigint, other bigint, cosine double")
        .groupBy("id")
        .agg(when(has_neighbour, argmax("other", "cosine")).alias("other"))
    )
    terms = zip_with("vector", "other_vector", lambda x, y: x * y)
    cosine = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
    clipped = greatest(lit(-1.0), least(lit(1.0), cosine))
    neighbour_vectors = vectors.toDF("other", "other_vector")
    return (
        lookup_join(materialize(nearest), neighbour_vectors, ["other"], "left")
        .join(vectors, "id")
        .select("id", "other", when(col("other").isNotNull(), clipped))
        .toDF(key, "neighbour_id", "cosine")
    )
