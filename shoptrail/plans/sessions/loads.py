"""Incremental updates to the session table from daily loads of the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    flatten,
    size,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from shoptrail.analysis import sessions
from shoptrail.analysis.actions import get_valid_actions
from shoptrail.functions import lists, times
from shoptrail.operators.lookups import lookup_join
from shoptrail.operators.merges import semi_join, anti_join
from shoptrail.plans import inputs
from shoptrail.sinks.reports import JobRun
from shoptrail.sinks.serving import ServingTable, Store
from shoptrail.workspace import TempTables, caching

SESSIONS = ServingTable(
    "merged_session",
    "session_id string, user_id bigint, start_time timestamp, end_time timestamp, "
    "step_length bigint, category_ids string, load_days bigint",
    ("session_id",),
    "end_time",
)
# Index of the date partitions that may hold a session: one 8-byte hash per session and load.
SESSION_DAYS = ServingTable(
    "merged_session_day",
    "session_hash bigint, end_time timestamp",
    ("session_hash",),
    "end_time",
)
LOADED_DATES = ServingTable(
    "merged_session_date", "action_date string", ("action_date",)
)


def merge_session_load(store: Store, raw_df: DataFrame) -> None:
    """Merge complete days of raw actions into the session table, skipping dates already loaded.

    The merge is idempotent: dates are recorded in the same commit as the sessions, so redelivered
    data is not counted twice, even if batched differently. Earlier loads are never read again.
    """
    with TempTables() as temp_tables:
        new_dates = temp_tables.save(_find_new_dates(store, raw_df))
        if not new_dates.isEmpty():
            _upsert_sessions(
                store,
                get_valid_actions(
                    lookup_join(raw_df, new_dates, LOADED_DATES.key, "semi")
                ),
                new_dates,
            )


def session_daily_merge(
    spark: SparkSession, data_dir: str, run: JobRun | None = None, loads: int = 3
) -> DataFrame:
    """Update the session table, merging sessions that cross midnight or have late-arriving rows.

    New dates are split across up to ``loads`` commits, so an interrupted run resumes after the
    last commit. A date's data must be complete when it is first merged.
    """
    store = (run or JobRun(spark)).store()
    raw_df = inputs.raw_actions(spark, data_dir)
    date = col("action_date")
    new_dates = _find_new_dates(store, raw_df).repartitionByRange(loads, date)
    dates_by_load = new_dates.withColumn("load", spark_partition_id()).groupBy("load")
    for _, start_date, end_date in sorted(
        dates_by_load.agg(F.min(date), F.max(date)).collect()
    ):
        merge_session_load(store, raw_df.filter(date.between(start_date, end_date)))
    category_count = size(lists.parse_words("category_ids")).cast("long")
    stored_df = store.read(SESSIONS).withColumn("category_ids", category_count)
    return stored_df.withColumnRenamed("category_ids", "category_count")


def _find_new_dates(store: Store, raw_df: DataFrame) -> DataFrame:
    dates = raw_df.select(*LOADED_DATES.key).dropna().distinct()
    return anti_join(dates, store.read(LOADED_DATES), LOADED_DATES.key)


def _upsert_sessions(store: Store, actions: DataFrame, dates: DataFrame) -> None:
    summaries = sessions.summarize_sessions(
        actions,
        lists.concat_distinct("click_category_id").alias("category_ids"),
        size(collect_set("action_date")).alias("load_days"),
    )
    with caching() as cache:
        incoming = cache(summaries.select(SESSIONS.columns))
        end_day = times.period_start("end_time", times.SECONDS_PER_DAY)
        index_entries = incoming.select(xxhash64("session_id"), end_day).toDF(
            *SESSION_DAYS.columns
        )
        candidate_days = semi_join(
            store.read(SESSION_DAYS), index_entries, SESSION_DAYS.key
        )
        existing = cache(
            store.look_up(SESSIONS, incoming, SESSIONS.key, candidate_days)
        )
        merged = _combine_partial_sessions(existing.unionByName(incoming))
        metadata_edits = [
            SESSION_DAYS.append(index_entries),
            LOADED_DATES.append(dates),
        ]
        edits = [SESSIONS.swap(existing, merged), *metadata_edits]
        store.apply(SESSIONS.name, edits, store.next_batch_no(SESSIONS.name))


def _combine_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each session's existing and incoming summaries (at most two rows per session)."""
    categories = array_distinct(
        flatten(collect_list(lists.parse_words("category_ids")))
    )
    return partial_sessions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("step_length").alias("step_length"),
        lists.join_items(sort_array(categories)).alias("category_ids"),
        F.sum("load_days").alias("load_days"),
    )
