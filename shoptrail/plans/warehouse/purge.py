"""Account erasure for the tables that contain personal data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from shoptrail.analysis import erasure
from shoptrail.functions import times
from shoptrail.sinks.folders import AppendFolder
from shoptrail.sinks.reports import JobRun
from shoptrail.sources.tables import (
    ACTIONS,
    AD_BLACKLIST,
    AD_MESSAGES,
    AD_USER_COUNTS,
    USERS,
    RawTable,
)
from shoptrail.workspace import materialize, run_concurrently

PURGED = "purged"

_PURGE_FUNCTIONS = {
    USERS: erasure.rows_without,
    ACTIONS: erasure.actions_without,
    AD_MESSAGES: erasure.messages_without,
    AD_USER_COUNTS: erasure.rows_without,
}


def account_purge_job(
    spark: SparkSession,
    data_dir: str,
    run: JobRun | None = None,
    accounts_path: str = "",
) -> DataFrame:
    """Purge accounts from profiles, actions, ad messages and click counts, and audit the result.

    Accounts are the ``user_id``s in the Parquet table ``accounts_path`` (default: the blacklist).
    Source tables are not modified. Purged copies are published atomically to the data directory
    ``<output>/purged``, and erased rows are never written there.

    The purge is idempotent. A different purge into the same output raises ``FileExistsError``,
    because the existing copies would still contain the rows to erase. Returns ``kept_rows``
    (counted from the written output) and ``removed_rows`` per table and day.
    """
    output = AppendFolder(spark, (run or JobRun(spark)).output_dir)
    purged_dir = output.path(PURGED)
    if accounts_path:
        requested_accounts = spark.read.parquet(accounts_path)
    else:
        requested_accounts = AD_BLACKLIST.read(spark, data_dir)
    accounts = materialize(erasure.get_distinct_account_ids(requested_accounts))

    def get_retained_rows(table: RawTable) -> DataFrame:
        return _PURGE_FUNCTIONS[table](table.read(spark, data_dir), accounts)

    def write_purged_tables(target_dir: str) -> None:
        def write_table(table: RawTable) -> None:
            get_retained_rows(table).write.parquet(f"{target_dir}/{table.name}.parquet")

        run_concurrently(write_table, _PURGE_FUNCTIONS)

    def is_purged(table: RawTable) -> bool:
        return _compute_checksum(table.read(spark, purged_dir)) == _compute_checksum(
            get_retained_rows(table)
        )

    if PURGED not in output.parts():
        output.publish(PURGED, write_purged_tables)
    elif not all(run_concurrently(is_purged, _PURGE_FUNCTIONS)):
        raise FileExistsError(
            f"{purged_dir} holds another purge; use a new output and remove this one"
        )
    return _build_purge_audit(
        _read_row_dates(spark, data_dir), _read_row_dates(spark, purged_dir)
    )


def _compute_checksum(df: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    return df.agg(count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38)"))).first()


def _read_row_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    date_exprs = {
        USERS: lit("all"),
        ACTIONS: col("action_date"),
        AD_MESSAGES: times.day_text("arrived_at"),
        AD_USER_COUNTS: col("click_date"),
    }
    date_dfs = [
        table.read(spark, data_dir)
        .select(lit(table.name), date_expr)
        .toDF("table_name", "day_text")
        for table, date_expr in date_exprs.items()
    ]
    return reduce(lambda acc, df: acc.union(df), date_dfs)


def _build_purge_audit(source_df: DataFrame, purged_df: DataFrame) -> DataFrame:
    combined_df = source_df.withColumn("is_copy", lit(False))
    combined_df = combined_df.union(purged_df.withColumn("is_copy", lit(True)))
    retained_count = count_if("is_copy")
    source_count = count_if(~col("is_copy"))
    return combined_df.groupBy("table_name", "day_text").agg(
        retained_count.alias("kept_rows"),
        (source_count - retained_count).alias("removed_rows"),
    )
