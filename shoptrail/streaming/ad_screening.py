"""A streaming job that filters against a shared blacklist, and a nightly job that updates it.

The stream writes out accepted clicks. The nightly job adds only unprocessed parts to its running
counts, so it never rescans the history. Its blacklist entries take effect at the next midnight,
so the result does not depend on when or how often it runs during a day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from shoptrail.analysis import ads
from shoptrail.analysis.actions import NULL_ID_SENTINEL
from shoptrail.functions import times
from shoptrail.functions.numbers import sum_if
from shoptrail.operators.lookups import lookup_join
from shoptrail.operators.merges import with_stored_counts, anti_join
from shoptrail.sinks.ad_tables import BLACKLIST, to_undated_blacklist_entries
from shoptrail.sinks.folders import AppendFolder
from shoptrail.sinks.reports import JobRun
from shoptrail.sinks.serving import Edit, ServingTable, Store
from shoptrail.sources.tables import AD_BLACKLIST, AD_USER_COUNTS
from shoptrail.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    Batch,
    StreamJob,
    StreamConfig,
)
from shoptrail.workspace import TempTables

SCREENING = "ad_screening"
ACCEPTED_CLICKS = "clicks"
ACCEPTED_CLICKS_SCHEMA = (
    "message_id bigint, arrived_at timestamp, click_time timestamp, province string, city string, "
    "user_id bigint, ad_id bigint"
)

ARRIVED_COUNTS = ServingTable(
    "ad_arrived_count", AD_USER_COUNTS.schema, ads.USER_KEY, "click_date"
)
# Only "caught" clicks are counted per user; the rest are aggregated under NULL_ID_SENTINEL.
OUTCOMES = ServingTable(
    "ad_screening_outcome",
    "arrival_date date, ad_id bigint, outcome string, user_id bigint, click_count bigint",
    ("arrival_date", "ad_id", "outcome", "user_id"),
    "arrival_date",
)


def ad_shared_blacklist_job(
    spark: SparkSession,
    data_dir: str,
    setup: StreamConfig = DEFAULT_STREAM_CONFIG,
    limit: int = ads.DAILY_CLICK_LIMIT,
) -> DataFrame:
    """Filter the feed against the shared blacklist and report the effect of nightly additions.

    The blacklist is stored in ``<output>/tables`` or the database, where other jobs may append to it.
    :func:`nightly_blacklist_job` runs at the start of each arrival date and when the feed ends.
    Returns click counts per arrival date and ad for each outcome: ``kept`` (accepted), ``barred``
    (blocked by the source blacklist) and ``caught`` (blocked by later entries, with a user count).
    """
    run = JobRun(spark, setup.output_dir, database=setup.database)
    job = StreamJob(
        spark, SCREENING, StreamConfig(run.output_dir, setup.feed, setup.database)
    )
    blacklist_store = _open_blacklist_store(spark, data_dir, run)

    def filter_clicks(sub_batch: Batch) -> list[Edit]:
        day = sub_batch.arrival_day()
        if day.isoformat() not in job.store.days(OUTCOMES):
            nightly_blacklist_job(spark, data_dir, run, limit)
        blacklist = _get_active_blacklist(
            blacklist_store.read(BLACKLIST), AD_BLACKLIST.read(spark, data_dir), day
        )
        classified = lookup_join(sub_batch.rows, blacklist, ["user_id"], "left").fillna(
            {"outcome": "kept"}
        )
        classified = sub_batch.cache(classified)
        sub_batch.append(
            ACCEPTED_CLICKS,
            classified.filter("outcome = 'kept'").select(sub_batch.rows.columns),
        )
        outcome_user_id = when(col("outcome") == "caught", col("user_id")).otherwise(
            NULL_ID_SENTINEL
        )
        keyed_clicks = classified.withColumns(
            {"arrival_date": lit(day), "user_id": outcome_user_id}
        )
        return [OUTCOMES.add(ads.click_counts(keyed_clicks, OUTCOMES.key))]

    clicks = ads.decode_clicks(
        setup.feed.in_arrival_order().ad_messages(spark, data_dir)
    )
    job.run(clicks, lambda batch: batch.in_arrival_steps(filter_clicks, daily=True))
    nightly_blacklist_job(spark, data_dir, run, limit)
    return _aggregate_daily_outcomes(job.store.read(OUTCOMES))


def nightly_blacklist_job(
    spark: SparkSession, data_dir: str, run: JobRun, limit: int = ads.DAILY_CLICK_LIMIT
) -> None:
    """Permanently blacklist users whose accepted clicks on one ad in one day reach the limit.

    Reads the output of ``ad_shared_blacklist_job``. Counts and blacklist entries are committed
    together, so reruns never double-count clicks or duplicate entries.
    """
    store = _open_blacklist_store(spark, data_dir, run)
    source = ARRIVED_COUNTS.name
    clicks_folder = AppendFolder(
        spark, f"{run.output_dir}/{SCREENING}/{ACCEPTED_CLICKS}"
    )
    parts = clicks_folder.parts()
    if not (unprocessed_parts := parts[store.next_batch_no(source) :]):
        return
    midnight = times.add_seconds(
        times.period_start(F.max("arrived_at"), times.SECONDS_PER_DAY),
        times.SECONDS_PER_DAY,
    )
    with TempTables() as temp_tables:
        new_counts = temp_tables.save(
            ads.with_click_keys(
                clicks_folder.read(ACCEPTED_CLICKS_SCHEMA, *unprocessed_parts)
            )
            .groupBy(*ads.USER_KEY)
            .agg(count("*").alias("click_count"), midnight.alias("listed_at"))
        )
        stored_counts = store.look_up(
            ARRIVED_COUNTS, new_counts, ads.USER_KEY, new_counts
        )
        flagged_users = (
            with_stored_counts(new_counts, stored_counts, ads.USER_KEY, "click_count")
            .filter(col("stored_count") + col("click_count") >= limit)
            .groupBy("user_id")
            .agg(F.min("listed_at").alias("listed_at"))
        )
        new_entries = anti_join(flagged_users, store.read(BLACKLIST), ["user_id"])
        store.apply(
            source,
            [BLACKLIST.append(new_entries), ARRIVED_COUNTS.add(new_counts)],
            len(parts) - 1,
        )


def _open_blacklist_store(spark: SparkSession, data_dir: str, run: JobRun) -> Store:
    return run.store().opened_with(
        BLACKLIST, to_undated_blacklist_entries(AD_BLACKLIST.read(spark, data_dir))
    )


def _get_active_blacklist(
    stored_blacklist: DataFrame, source_blacklist: DataFrame, day: date
) -> DataFrame:
    """Return the users blacklisted as of ``day``, with the ``outcome`` to assign to their clicks."""
    active = stored_blacklist.filter(
        col("listed_at").isNull() | (times.utc_date("listed_at") <= day)
    )
    combined = active.unionByName(
        source_blacklist.withColumn("was_given", lit(True)), allowMissingColumns=True
    )
    outcome = when(bool_or("was_given"), "barred").otherwise("caught")
    return combined.groupBy("user_id").agg(outcome.alias("outcome"))


def _aggregate_daily_outcomes(outcomes: DataFrame) -> DataFrame:
    outcome = col("outcome")
    outcome_names = ("kept", "barred", "caught")
    return outcomes.groupBy("arrival_date", "ad_id").agg(
        *[
            sum_if(outcome == name, "click_count").alias(f"{name}_clicks")
            for name in outcome_names
        ],
        count_if(outcome == "caught").alias("caught_users"),
    )
