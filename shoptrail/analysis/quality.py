"""Data quality checks for the raw action log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    substring_index,
    when,
    xxhash64,
)

from shoptrail.analysis.actions import ID_LIST_COLUMNS, NULL_ID_SENTINEL, has_session
from shoptrail.functions import lists, times
from shoptrail.functions.numbers import sum_if
from shoptrail.operators.lookups import count_rows_and_find_hot_keys
from shoptrail.operators.merges import anti_join
from shoptrail.workspace import compute_num_tasks


def compute_daily_quality_metrics(raw: DataFrame) -> DataFrame:
    """Count invalid, late, malformed and duplicate rows per log date."""
    distinct_rows = _deduplicate_with_counts(raw)
    has_valid_time = times.is_valid_timestamp(col("action_time"))
    checks = {
        "no_session": ~has_session(),
        "bad_time": ~has_valid_time,
        "usable_rows": has_session() & has_valid_time,
        "late_rows": has_valid_time
        & (substring_index("action_time", " ", 1) < col("action_date")),
        "bad_list": greatest(
            *[lists.has_invalid_ids(col(name)) for name in ID_LIST_COLUMNS]
        ),
        "guest_rows": col("user_id") == NULL_ID_SENTINEL,
    }
    return distinct_rows.groupBy("action_date").agg(
        F.sum("copies").alias("row_count"),
        *[
            sum_if(condition, "copies").alias(name)
            for name, condition in checks.items()
        ],
        F.sum(col("copies") - 1).alias("repeated_rows"),
    )


def _deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in ``copies``.

    Map-side aggregation would hold a task's entire input partition in memory, so rows are
    repartitioned first, with a partition count that scales with the log size. Only heavily
    duplicated rows (hot keys) are aggregated map-side, since they need almost no memory there and
    would otherwise skew a shuffle partition.
    """
    row_hash = xxhash64(*raw.columns)
    count_agg = count("*").alias("copies")
    row_count, hot_keys = count_rows_and_find_hot_keys(raw, row_hash)
    repartitioned = raw.filter(~row_hash.isin(hot_keys)).repartition(
        compute_num_tasks(raw.sparkSession, row_count), *raw.columns
    )
    hot_key_counts = (
        raw.filter(row_hash.isin(hot_keys)).groupBy(*raw.columns).agg(count_agg)
    )
    return (
        repartitioned.groupBy(*raw.columns).agg(count_agg).unionByName(hot_key_counts)
    )


def find_orphan_keys(
    raw: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Find user, product and city ids missing from their dimension tables, in one log scan."""
    foreign_keys = {
        "user": ("user_id", users.select("user_id")),
        "product": ("click_product_id", products.select("product_id")),
        "city": ("city_id", cities.select("city_id")),
    }
    key_structs = [
        struct(lit(kind).alias("kind"), col(column).alias("missing_id"))
        for kind, (column, _) in foreign_keys.items()
    ]
    # Spark uses a sort aggregate for the min of a string, but a hash aggregate for a date. Valid
    # dates sort like their strings; invalid ones stay in the grouping key until few rows remain.
    with_dates = raw.withColumn("day", times.parse_date(col("action_date"))).withColumn(
        "odd_date", when(col("day").isNull(), col("action_date"))
    )
    referenced_keys = (
        with_dates.select("day", "odd_date", inline(array(*key_structs)))
        .filter(col("missing_id") != NULL_ID_SENTINEL)
        .groupBy("kind", "missing_id", "odd_date")
        .agg(
            count("*").alias("actions"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    dimension_keys = [
        ids.toDF("missing_id").withColumn("kind", lit(kind))
        for kind, (_, ids) in foreign_keys.items()
    ]
    orphan_keys = anti_join(
        referenced_keys,
        reduce(DataFrame.unionByName, dimension_keys),
        ["kind", "missing_id"],
    )
    return orphan_keys.groupBy("kind", "missing_id").agg(
        F.sum("actions").alias("action_count"),
        F.min(coalesce("odd_date", col("first").cast("string"))).alias("first_date"),
        F.max(coalesce("odd_date", col("last").cast("string"))).alias("last_date"),
    )
