"""Top-N and ranking operators that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rank, row_number, spark_partition_id

from shoptrail.workspace import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1 in ``rank_col``."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the first ``limit`` rows of each group; with ``keep_ties``, tied rows share a rank.

    Each partition is reduced to its local top rows before the final ranking. Spark's window group
    limit optimization does this for small limits; for larger ones it is done explicitly here.
    """
    rank_expr = rank() if keep_ties else row_number()

    def keep_top_rows(frame: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        ranked = frame.withColumn(
            rank_col,
            rank_expr.over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.filter(col(rank_col) <= limit)

    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        with_partition_id = df.withColumn("_task", spark_partition_id())
        df = keep_top_rows(with_partition_id, [*group_cols, "_task"]).drop(
            "_task", rank_col
        )
    return keep_top_rows(df, group_cols)


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Number all rows from 1 by ``order_by``, which must have no ties.

    Rows are range-partitioned and numbered within each partition. Only the row counts, one per
    shuffle partition, go through a single task to compute the offsets.
    """
    # Range bounds are sampled, so materialize the partitioning before it is read twice.
    partitioned = df.repartitionByRange(*order_by)
    with_range_id = materialize(partitioned.withColumn("_range", spark_partition_id()))
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        with_range_id.groupBy("_range")
        .count()
        .select("_range", offset.alias("_before"))
    )
    local_rank = row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    ranked = with_range_id.join(offsets, "_range").withColumn(
        rank_col, col("_before") + local_rank
    )
    return ranked.drop("_range", "_before")
