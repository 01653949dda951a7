"""Jobs that merge a batch of ad clicks into the stored ad tables.

The first run seeds the run's store from the source tables; the originals are never modified.
Each batch is applied atomically and idempotently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from shoptrail.analysis import ads
from shoptrail.operators.lookups import lookup_join
from shoptrail.operators.merges import with_stored_counts, anti_join
from shoptrail.plans import inputs
from shoptrail.sinks.ad_tables import (
    BLACKLIST,
    GEO_COUNTS,
    TOP_ADS,
    USER_COUNTS,
    to_undated_blacklist_entries,
)
from shoptrail.sinks.reports import JobRun
from shoptrail.sinks.serving import Edit, ServingTable, Store
from shoptrail.sources.tables import (
    AD_BLACKLIST,
    AD_MESSAGES,
    AD_GEO_COUNTS,
    AD_USER_COUNTS,
)
from shoptrail.workspace import caching

COUNTED_FILES = ServingTable("ad_counted_file", "digest string", ("digest",))


def blacklist_append(
    spark: SparkSession,
    data_dir: str,
    run: JobRun | None = None,
    limit: int = ads.DAILY_CLICK_LIMIT,
) -> DataFrame:
    """Append users over the daily click limit for any one ad to the blacklist, without duplicates."""
    run = run or JobRun(spark)
    initial_blacklist = AD_BLACKLIST.read(spark, data_dir)
    store = run.store().opened_with(
        BLACKLIST, to_undated_blacklist_entries(initial_blacklist)
    )
    offenders = ads.find_users_over_limit(
        _count_clicks_by_table_key(spark, data_dir, USER_COUNTS), limit
    )
    new_offenders = ads.exclude_blacklisted_users(offenders, store.read(BLACKLIST))
    updated_blacklist = _deliver(
        store,
        run.task_id,
        BLACKLIST.append(to_undated_blacklist_entries(new_offenders)),
    )
    flagged = ads.with_blacklist_flag(updated_blacklist, initial_blacklist, "was_given")
    return flagged.select("user_id", (~col("was_given")).alias("is_new"))


def click_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored count of every day, user and ad that occurs in the incoming clicks."""
    keys = (
        ads.with_click_keys(inputs.ad_clicks(spark, data_dir))
        .select(*ads.USER_KEY)
        .distinct()
    )
    return with_stored_counts(
        keys, AD_USER_COUNTS.read(spark, data_dir), ads.USER_KEY, "click_count"
    )


def click_count_upsert_add(
    spark: SparkSession, data_dir: str, run: JobRun | None = None
) -> DataFrame:
    """Upsert the clicks into the per-user daily counts: insert new keys, increment existing ones.

    Reprocessing a file would double-count it, so each log file is identified by a digest of its
    messages, computed in the same scan as the counts. When the log grows, only its new files are
    added.
    """
    run = run or JobRun(spark)
    store = run.store().opened_with(USER_COUNTS, AD_USER_COUNTS.read(spark, data_dir))
    messages = AD_MESSAGES.read(spark, data_dir)
    hashed_messages = messages.withColumns(
        {"digest": xxhash64("*"), "file": col("_metadata.file_path")}
    )
    clicks_by_file = ads.with_click_keys(ads.decode_clicks(hashed_messages)).groupBy(
        "file", *ads.USER_KEY
    )
    digest = F.sum(col("digest").cast("decimal(38)")).alias("digest")
    with caching() as cache:
        counts = cache(clicks_by_file.agg(count("*").alias("click_count"), digest))
        file_digests = counts.groupBy("file").agg(digest.cast("string").alias("digest"))
        new_files = cache(
            anti_join(file_digests, store.read(COUNTED_FILES), COUNTED_FILES.key)
        )
        if new_files.count():
            incoming = lookup_join(counts, new_files, ["file"], "semi").groupBy(
                *ads.USER_KEY
            )
            totals = incoming.agg(F.sum("click_count").alias("click_count"))
            edits = [USER_COUNTS.add(totals), COUNTED_FILES.append(new_files)]
            store.apply(
                COUNTED_FILES.name, edits, store.next_batch_no(COUNTED_FILES.name)
            )
    return store.read(USER_COUNTS)


def ad_stat_upsert_replace(
    spark: SparkSession, data_dir: str, run: JobRun | None = None
) -> DataFrame:
    """Upsert recomputed totals into the ad statistics, overwriting only the matching keys."""
    run = run or JobRun(spark)
    store = run.store().opened_with(GEO_COUNTS, AD_GEO_COUNTS.read(spark, data_dir))
    with caching() as cache:
        totals = cache(_count_clicks_by_table_key(spark, data_dir, GEO_COUNTS))
        return _deliver(store, run.task_id, GEO_COUNTS.overwrite(totals))


def province_top_ads_replace_groups(
    spark: SparkSession, data_dir: str, run: JobRun | None = None
) -> DataFrame:
    """Replace the top three ads per day and province as a group, so that stale ads are removed."""
    run = run or JobRun(spark)
    initial_top_ads = ads.get_top_ads_by_province(AD_GEO_COUNTS.read(spark, data_dir))
    store = run.store().opened_with(TOP_ADS, initial_top_ads)
    with caching() as cache:
        top_ads = cache(
            ads.get_top_ads_by_province(
                _count_clicks_by_table_key(spark, data_dir, TOP_ADS)
            )
        )
        return _deliver(
            store, run.task_id, TOP_ADS.replace_groups(top_ads, ads.PROVINCE_DAY_KEY)
        )


def ad_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days and ads for which the per-user counts do not match the ad statistics."""
    user_counts = AD_USER_COUNTS.read(spark, data_dir)
    geo_counts = AD_GEO_COUNTS.read(spark, data_dir)
    return ads.find_count_mismatches(user_counts, geo_counts)


def _count_clicks_by_table_key(
    spark: SparkSession, data_dir: str, table: ServingTable
) -> DataFrame:
    return ads.click_counts(inputs.ad_clicks(spark, data_dir), table.key)


def _deliver(store: Store, batch_id: str, edit: Edit) -> DataFrame:
    store.apply(f"{edit.table.name}:{batch_id}", [edit])
    return store.read(edit.table)
