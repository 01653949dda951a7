"""Exact deduplication using a binomial tree merge of sorted runs of digests.

Only built-in Spark functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    translate,
    when,
    xxhash64,
)

from shoptrail.llm import documents
from shoptrail.workspace import materialize, get_shuffle_partitions

Transform = Callable[[Column], Column]


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Transform = lower_ascii,
    keep_largest: bool = False,
    fan_in: int = 8,
    digest: Transform = documents.sha256,
) -> DataFrame:
    """Group documents whose texts are equal after ``normalize``, and mark one per group as kept.

    Returns, for every row, ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``digest`` of
    the normalized text and ``text_hash``. The smallest id is kept, or the largest if
    ``keep_largest`` is set.

    The tree merge runs twice. The first pass shuffles only digests and finds the duplicated ones.
    The second includes the texts for those digests and merges entries at each level only if their
    texts are equal, so a hash collision cannot group different texts. Each group has one entry per
    run, regardless of how many duplicates it contains.

    Null text is treated as empty. Duplicate rows are all counted, and exactly one row per group is
    kept. A null id is kept only if its group has no non-null id. Empty input returns an empty
    DataFrame.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    num_runs = get_shuffle_partitions(docs.sparkSession)
    input_df = docs.select(
        documents.doc_id(),
        documents.text_hash(),
        documents.text(),
        pmod(spark_partition_id(), lit(num_runs)).alias("run"),
    )
    identity = struct("doc_id", "text_hash").alias("identity")

    def normalize_and_hash(df: DataFrame) -> DataFrame:
        normalized_df = df.withColumn("text", normalize(col("text")))
        return normalized_df.withColumn("digest", digest(col("text")))

    digests_df = materialize(normalize_and_hash(input_df).drop("text"))
    leaves_df = _aggregate_within_runs(digests_df, ["digest"], keep_largest)
    duplicates_df = merge_runs(leaves_df, ["digest"], num_runs, fan_in).filter(
        col("group_size") > 1
    )
    duplicate_leaves_df = leaves_df.join(duplicates_df, "digest", "semi").select(
        "run", "digest", "group_size"
    )
    flagged_df = materialize(
        digests_df.join(duplicate_leaves_df, ["run", "digest"], "left")
    )
    is_unique = col("group_size").isNull()
    unique_df = flagged_df.filter(is_unique).withColumns(
        {
            "keep_id": col("doc_id"),
            "group_size": lit(1).cast("bigint"),
            "kept": lit(True),
        }
    )

    candidate_keys_df = flagged_df.filter(~is_unique).select(identity).distinct()
    candidates_df = (
        input_df.select("*", identity)
        .join(candidate_keys_df, "identity", "semi")
        .drop("identity")
    )
    verified_df = _verify_by_full_text(
        materialize(normalize_and_hash(candidates_df)), num_runs, fan_in, keep_largest
    )
    output_cols = ["doc_id", "keep_id", "group_size", "kept", "digest", "text_hash"]
    return unique_df.select(output_cols).unionByName(verified_df.select(output_cols))


def drop_exact_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` marks as kept."""
    return documents.select_documents(
        docs, find_exact_duplicates(docs, **options), col("kept")
    )


def merge_runs(
    df: DataFrame, key_cols: Sequence[str], num_runs: int, fan_in: int
) -> DataFrame:
    """Merge runs ``0 .. num_runs - 1`` into one, keeping the minimum ``winner`` per key.

    In the round with stride ``s``, run ``r`` is merged into ``r - r % (s * fan_in)``. Each set of
    ``fan_in`` runs is sorted together and deduplicated by key, summing ``group_size``. Each run is
    hash-partitioned by digest across all tasks, so the root has the same parallelism as the leaves.
    """
    stripe = pmod(xxhash64("digest"), lit(16 * num_runs))
    key_window = Window.partitionBy("run", "stripe", *key_cols)
    stride = 1
    while stride < num_runs:
        stride *= fan_in
        df = (
            df.withColumns({"run": col("run") - col("run") % stride, "stripe": stripe})
            .repartition("run", "stripe")
            .sortWithinPartitions("run", "stripe", *key_cols, "winner")
            .withColumns(
                {
                    "group_size": F.sum("group_size").over(key_window),
                    "place": row_number().over(key_window.orderBy("winner")),
                }
            )
            .filter(col("place") == 1)
        )
    return df.select(*key_cols, "winner", "group_size")


def _survivor_sort_key(keep_largest: bool) -> Column:
    """Build the sort key for a duplicate group. The row with the smallest key is kept."""
    id_order = bitwise_not("doc_id") if keep_largest else col("doc_id")
    return struct(
        isnull("doc_id").alias("nameless"), id_order.alias("order"), "doc_id", "run"
    )


def _aggregate_within_runs(
    df: DataFrame, key_cols: Sequence[str], keep_largest: bool
) -> DataFrame:
    survivor = F.min(_survivor_sort_key(keep_largest)).alias("winner")
    return df.groupBy("run", *key_cols).agg(survivor, count("*").alias("group_size"))


def _verify_by_full_text(
    candidates_df: DataFrame, num_runs: int, fan_in: int, keep_largest: bool
) -> DataFrame:
    """Run the tree merge on full texts and join each survivor back to its rows via the leaves."""
    key_cols = ["digest", "text"]
    leaves_df = _aggregate_within_runs(candidates_df, key_cols, keep_largest)
    survivors_df = leaves_df.select("run", *key_cols).join(
        merge_runs(leaves_df, key_cols, num_runs, fan_in), key_cols
    )
    leaf_window = Window.partitionBy("run", *key_cols).orderBy(
        _survivor_sort_key(keep_largest)
    )
    is_survivor = (row_number().over(leaf_window) == 1) & (
        col("run") == col("winner.run")
    )
    return candidates_df.join(survivors_df, ["run", *key_cols]).withColumns(
        {"keep_id": col("winner.doc_id"), "kept": is_survivor}
    )
