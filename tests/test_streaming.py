"""Streaming results match batch results regardless of micro-batch size, restarts or crashes."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from shoptrail import catalog
from shoptrail.analysis import ads
from shoptrail.plans.ads.reports import ad_click_publish, ad_line_rejects
from shoptrail.plans.ads.upkeep import blacklist_append
from shoptrail.plans.inputs import ad_clicks
from shoptrail.sinks import ad_tables, open_store
from shoptrail.sinks.database import Database
from shoptrail.sinks.folder_store import FolderStore
from shoptrail.sinks.folders import AppendFolder
from shoptrail.sinks.reports import JobRun
from shoptrail.sinks.serving import Store
from shoptrail.sources.feeds import FeedConfig, to_ad_messages
from shoptrail.sources.tables import ACTIONS, AD_BLACKLIST, AD_MESSAGES
from shoptrail.streaming import actions, ad_intake, ad_policing, ad_sequences, ad_totals
from shoptrail.streaming.runner import StreamConfig
from tests.awkward import generate_edge_case_tables
from tests.support import (
    DatasetBuilder,
    action,
    assert_matches_sql,
    assert_results_equal,
    at,
    query_duckdb_rows,
    make_dataframe,
    to_epoch_millis,
    collect_sorted_rows,
)

STREAMING_JOBS = {
    name: job for name, job in catalog.discover_jobs().items() if "_stream_" in name
}
NOON = at("2020-12-28 12:00:00")


def click(
    message_id: int, offset_s: float, user: int = 1, arrives: float | None = None
) -> tuple:
    """Build a message for a click on ad 1, ``offset_s`` seconds after noon."""
    event_time = NOON + timedelta(seconds=offset_s)
    arrival_time = event_time if arrives is None else NOON + timedelta(seconds=arrives)
    return message_id, arrival_time, f"{to_epoch_millis(event_time)} 7 7 {user} 1"


def make_single_file_batch_setup(
    output_dir: str, database: Database | None = None
) -> StreamConfig:
    return StreamConfig(output_dir, FeedConfig(files_per_batch=1), database)


@pytest.fixture(scope="module")
def shop_in_thirds(tmp_path_factory) -> str:
    """Write the edge-case dataset with each feed split into three files and return its path."""
    builder = DatasetBuilder(tmp_path_factory.mktemp("thirds"))
    for table, rows in generate_edge_case_tables().items():
        for part in range(3):
            builder.add(
                table, rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3]
            )
    return builder.path


def inject_crash_once(monkeypatch, batch: int, after_commit: bool) -> None:
    original_apply = Store.apply
    crash_pending = [True]

    def apply_with_crash(store, source, edits, batch_no=0):
        if batch_no != batch or not crash_pending:
            return original_apply(store, source, edits, batch_no)
        crash_pending.clear()
        if after_commit:
            original_apply(store, source, edits, batch_no)
        raise OSError("the machine went down")

    monkeypatch.setattr(Store, "apply", apply_with_crash)


@pytest.mark.parametrize("in_database", [False, True], ids=["folders", "database"])
def test_ad_click_job_recovers_all_five_tables_after_crash(
    spark, shop_in_thirds, output_dir, monkeypatch, in_database
):
    data_dir = shop_in_thirds
    database = Database.for_session(spark) if in_database else None
    config = make_single_file_batch_setup(output_dir, database)
    inject_crash_once(monkeypatch, batch=2, after_commit=False)
    with pytest.raises(StreamingQueryException, match="the machine went down"):
        ad_policing.ad_click_stream_job(spark, data_dir, config)
    ad_policing.ad_click_stream_job(spark, data_dir, config)

    read = open_store(spark, f"{output_dir}/ad_clicks/tables", database).read
    assert_matches_sql(
        ad_policing.ad_click_stream_job, read(ad_tables.GEO_COUNTS), data_dir
    )
    assert_matches_sql(
        ad_policing.ad_stream_blacklist_detect, read(ad_tables.BLACKLIST), data_dir
    )
    assert_matches_sql(
        ad_policing.ad_stream_user_daily_clicks, read(ad_tables.USER_COUNTS), data_dir
    )
    assert_results_equal(
        read(ad_tables.TOP_ADS), ads.get_top_ads_by_province(read(ad_tables.GEO_COUNTS))
    )
    assert collect_sorted_rows(read(ad_tables.MINUTE_COUNTS)) == query_duckdb_rows(
        data_dir,
        """SELECT click_date, strftime(click_time, '%H'), strftime(click_time, '%M'), ad_id,
            count(*) FROM policed_clicks GROUP BY ALL""",
    )
    quarantine = AppendFolder(spark, f"{output_dir}/ad_clicks/quarantine")
    rejected_df = quarantine.read("message_id bigint, reason string, line string")
    assert_matches_sql(ad_line_rejects, rejected_df, data_dir)


@pytest.mark.parametrize(
    "job", [actions.action_stream_sessions, ad_sequences.ad_stream_click_bursts]
)
def test_database_sink_moves_rows_between_dates(spark, shop_in_thirds, output_dir, job):
    config = make_single_file_batch_setup(output_dir, Database.for_session(spark))
    assert_matches_sql(job, job(spark, shop_in_thirds, config), shop_in_thirds)


def test_rejects_mismatched_tables_and_checkpoint(spark, shop, output_dir):
    job = ad_totals.ad_stream_click_trend
    database = Database.for_session(spark)
    job(
        spark,
        shop.add(AD_MESSAGES, [click(1, 0)]).path,
        make_single_file_batch_setup(output_dir, database),
    )
    shop.add(AD_MESSAGES, [click(2, 0)])
    with pytest.raises(RuntimeError, match="checkpoint is missing"):
        job(
            spark,
            shop.path,
            make_single_file_batch_setup(f"{output_dir}/elsewhere", database),
        )
    with pytest.raises(StreamingQueryException, match="checkpoint is at batch 1"):
        job(spark, shop.path, make_single_file_batch_setup(output_dir))


def test_blacklisting_matches_sequential_slot_processing(spark, awkward_shop):
    blacklist = dict.fromkeys(
        user for (user,) in query_duckdb_rows(awkward_shop, "FROM ad_blacklist")
    )
    counts = {
        row[:3]: row[3]
        for row in query_duckdb_rows(awkward_shop, "FROM ad_user_click_count")
    }
    slots_sql = "SELECT slot, list({d: click_date, u: user_id, a: ad_id}) FROM clicks GROUP BY slot"
    for slot, clicks in query_duckdb_rows(awkward_shop, slots_sql):
        accepted_keys = [
            tuple(event.values()) for event in clicks if event["u"] not in blacklist
        ]
        for key in accepted_keys:
            counts[key] = counts.get(key, 0) + 1
        blacklist |= {key[1]: slot for key in accepted_keys if counts[key] >= 10}
    assert sum(slot is not None for slot in blacklist.values()) >= 3
    assert (
        dict(
            collect_sorted_rows(
                ad_policing.ad_stream_blacklist_detect(spark, awkward_shop)
            )
        )
        == blacklist
    )
    actual = collect_sorted_rows(
        ad_policing.ad_stream_user_daily_clicks(spark, awkward_shop)
    )
    assert {row[:3]: row[3] for row in actual} == counts


def test_counts_all_clicks_when_blacklisting_slot_spans_batches(
    spark, shop, output_dir
):
    shop.add(AD_MESSAGES, [click(1, 0), click(2, 5), click(3, 6)])
    shop.add(AD_MESSAGES, [click(4, 9.999), click(5, 10)])
    job = ad_policing.ad_stream_user_daily_clicks
    counts_df = job(spark, shop.path, make_single_file_batch_setup(output_dir), limit=3)
    assert collect_sorted_rows(counts_df) == [("2020-12-28", 1, 1, 4)]


def test_backlog_is_split_by_bytes_only_for_order_independent_jobs(
    spark, shop, output_dir
):
    shop.add(AD_MESSAGES, [click(1, 60)]).add(AD_MESSAGES, [click(2, 0)])
    config = StreamConfig(output_dir, FeedConfig(bytes_per_batch=1))
    ad_intake.ad_stream_ingest(spark, shop.path, config)
    assert len(AppendFolder(spark, f"{output_dir}/ad_ingest/clicks").parts()) == 2
    blacklist_df = ad_policing.ad_stream_blacklist_detect(
        spark, shop.path, config, limit=1
    )
    assert collect_sorted_rows(blacklist_df) == [(1, NOON)]


def test_ad_click_job_applies_manual_blacklist_entries(spark, shop, output_dir):
    job = ad_policing.ad_click_stream_job
    config = StreamConfig(output_dir)
    job(spark, shop.add(AD_MESSAGES, [click(1, 0)]).path, config)
    shop.add(AD_BLACKLIST, [(1,)]).add(
        AD_MESSAGES, [click(2, 60), click(3, 60, user=2)]
    )
    assert collect_sorted_rows(job(spark, shop.path, config)) == [
        ("2020-12-28", "7", "7", 1, 2)
    ]


def test_running_filter_picks_up_new_blacklist_entry(spark, shop, output_dir):
    sink = AppendFolder(spark, f"{output_dir}/ad_filter/clicks")
    config = StreamConfig(output_dir, FeedConfig(interval="200 milliseconds"))
    shop.add(AD_MESSAGES, [click(1, 0, user=1), click(2, 0, user=2)])

    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 60
        while (
            len(sink.parts()) < count
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ad_intake.ad_stream_blacklist_filter, spark, shop.path, config
        )
        try:
            wait_for_batches(1)
            shop.add(AD_BLACKLIST, [(2,)])
            shop.add(AD_MESSAGES, [click(3, 1, user=1), click(4, 1, user=2)])
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result().select("message_id")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_late_click_merges_two_click_sequences_across_midnight(spark, shop, output_dir):
    midnight = 12 * 3600
    offsets = (-40, -30, 30, 60, 90.001)
    shop.add(
        AD_MESSAGES, [click(n, midnight + offset) for n, offset in enumerate(offsets)]
    )
    shop.add(AD_MESSAGES, [click(9, midnight, arrives=3 * midnight)])
    bursts_df = ad_sequences.ad_stream_click_bursts(
        spark, shop.path, make_single_file_batch_setup(output_dir)
    )
    assert collect_sorted_rows(bursts_df) == [
        (1, 1, at("2020-12-28 23:59:20"), at("2020-12-29 00:01:00"), 5)
    ]


def test_late_view_retracts_multi_day_page_transition(spark, shop, output_dir):
    shop.add(
        ACTIONS,
        [action("s", "2020-12-01 9:00:00", 1), action("s", "2020-12-09 9:00:00", 2)],
    )
    job = actions.action_stream_page_conversion
    config = StreamConfig(output_dir)
    assert collect_sorted_rows(job(spark, shop.path, config, flow=(1, 2)))[0][1:] == (
        1,
        1,
        1,
        1.0,
    )
    shop.add(ACTIONS, [action("s", "2020-12-05 9:00:00", 8)])
    assert collect_sorted_rows(job(spark, shop.path, config, flow=(1, 2)))[0][1:] == (
        1,
        0,
        1,
        0.0,
    )


def test_watermarked_trend_does_not_update_closed_windows(spark, shop, output_dir):
    for message in (
        click(1, 0),
        click(2, 3600),
        click(3, 3601),
        click(4, 1, arrives=3602),
    ):
        shop.add(AD_MESSAGES, [message])
    job = ad_totals.ad_stream_watermarked_trend
    trend_df = job(
        spark,
        shop.path,
        make_single_file_batch_setup(output_dir),
        lateness="10 minutes",
    )
    assert collect_sorted_rows(trend_df.select("click_hour", "click_count")) == [
        ("12", 1),
        ("13", 2),
    ]


@pytest.mark.parametrize("files_per_batch", [1, 9])
def test_future_dated_click_does_not_drop_on_time_clicks(
    spark, shop, output_dir, files_per_batch
):
    seconds_per_year = 365 * 86_400
    shop.add(AD_MESSAGES, [click(1, seconds_per_year, arrives=0)]).add(
        AD_MESSAGES, [click(2, 1)]
    )
    shop.add(
        AD_MESSAGES,
        [click(3, 2), click(4, 3, arrives=659.999), click(5, 59, arrives=660)],
    )
    config = StreamConfig(output_dir, FeedConfig(files_per_batch=files_per_batch))
    trend_df = ad_totals.ad_stream_watermarked_trend(
        spark, shop.path, config, lateness="10 minutes"
    )
    assert collect_sorted_rows(trend_df.select("click_count")) == [(1,), (3,)]
    rejected_sink = AppendFolder(
        spark, f"{output_dir}/ad_watermarked_trend/refused_clicks"
    )
    assert collect_sorted_rows(rejected_sink.read("message_id bigint")) == [(5,)]


def test_small_batch_writes_few_rows_to_large_tables(spark, shop, output_dir):
    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(file).num_rows for file in Path(output_dir).rglob("part-*")
        )

    def make_messages(count: int, first_id: int) -> list[tuple]:
        timestamps_ms = [
            to_epoch_millis(NOON) + n % 3 * 86_400_000 + n * 7000 for n in range(count)
        ]
        lines = [
            f"{timestamp} p{n % 31} c {n} {n % 97}"
            for n, timestamp in enumerate(timestamps_ms)
        ]
        return [(n, NOON, line) for n, line in enumerate(lines, first_id)]

    job = ad_policing.ad_click_stream_job
    config = StreamConfig(output_dir)
    job(spark, shop.add(AD_MESSAGES, make_messages(5000, 0)).path, config)
    rows_before = count_rows_on_disk()
    totals_df = job(spark, shop.add(AD_MESSAGES, make_messages(3, 5000)).path, config)
    assert rows_before > 14_000 and count_rows_on_disk() - rows_before <= 3 * 9
    assert_matches_sql(job, totals_df, shop.path)


def test_blacklisting_processes_backlog_in_bounded_chunks_and_resumes_after_crash(
    spark, shop, output_dir, monkeypatch
):
    shop.add(AD_MESSAGES, [click(n, 60 * n, user=n % 2) for n in (5, 2, 0, 4, 1, 3)])
    original_police, chunks = ad_policing.police, []

    def fail_on_second_chunk(batch, clicks, *args):
        chunks.append(
            [
                message_id
                for (message_id,) in collect_sorted_rows(clicks.select("message_id"))
            ]
        )
        if len(chunks) == 2:
            raise OSError("the machine went down")
        return original_police(batch, clicks, *args)

    monkeypatch.setattr(ad_policing, "police", fail_on_second_chunk)
    job = ad_policing.ad_stream_user_daily_clicks
    config = StreamConfig(output_dir, FeedConfig(messages_per_batch=2))
    with pytest.raises(StreamingQueryException, match="the machine went down"):
        job(spark, shop.path, config, limit=2)
    counts_df = job(spark, shop.path, config, limit=2)
    assert chunks == [[0, 1], [2, 3], [2, 3], [4, 5]]
    assert collect_sorted_rows(counts_df) == [
        ("2020-12-28", 0, 1, 2),
        ("2020-12-28", 1, 1, 2),
    ]


@pytest.mark.parametrize("in_database", [False, True], ids=["folders", "database"])
def test_filter_drops_users_blacklisted_by_other_jobs(
    spark, shop, output_dir, in_database
):
    database = Database.for_session(spark) if in_database else None
    config = StreamConfig(output_dir, database=database)
    shop.add(
        AD_MESSAGES, [click(n, 0, user) for n, user in enumerate((1, 1, 1, 2, 2, 3))]
    )
    ad_intake.ad_stream_blacklist_filter(spark, shop.path, config)
    blacklist_append(
        spark, shop.path, JobRun(spark, output_dir, database=database), limit=3
    )
    ad_policing.ad_stream_blacklist_detect(spark, shop.path, config, limit=2)
    shop.add(AD_MESSAGES, [click(10 + user, 60, user) for user in (1, 2, 3)])
    filtered_df = ad_intake.ad_stream_blacklist_filter(spark, shop.path, config)
    assert collect_sorted_rows(filtered_df.select("message_id")) == [
        (n,) for n in (*range(6), 13)
    ]


def test_new_session_does_not_read_historical_partitions(
    spark, shop, output_dir, monkeypatch
):
    job = actions.action_stream_page_conversion
    config = StreamConfig(output_dir)
    shop.add(ACTIONS, [action("old", f"2020-12-0{day} 9:00:00") for day in range(1, 6)])
    job(spark, shop.path, config)
    original_read = FolderStore.read
    partitions_read = set()

    def read_and_track_partitions(store, table, days=None):
        if table == actions.BOUNDARY_VIEWS:
            partitions_read.update(store.days(table) if days is None else days)
        return original_read(store, table, days)

    monkeypatch.setattr(FolderStore, "read", read_and_track_partitions)
    job(spark, shop.add(ACTIONS, [action("new", "2020-12-08 9:00:00")]).path, config)
    assert not partitions_read
    job(spark, shop.add(ACTIONS, [action("old", "2020-12-09 9:00:00")]).path, config)
    assert partitions_read == {"2020-12-05"}


def test_caller_provided_spark_session_uses_rocksdb_state_store(
    spark, shop, output_dir
):
    caller_spark = spark.newSession()
    caller_spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    shop.add(ACTIONS, [action("s", "2020-12-01 9:00:00")])
    actions.action_stream_sessions(caller_spark, shop.path, StreamConfig(output_dir))
    assert (
        "RocksDB" in Path(output_dir, "live_sessions/checkpoint/offsets/0").read_text()
    )


def test_published_clicks_round_trip_through_stream(spark, awkward_shop, output_dir):
    ad_click_publish(spark, awkward_shop, JobRun(spark, output_dir))
    lines_df = AppendFolder(spark, f"{output_dir}/ad_click_lines").read_stream(
        "line string"
    )
    writer = ads.decode_clicks(lines_df).writeStream.trigger(availableNow=True)
    writer.start(
        f"{output_dir}/replay", checkpointLocation=f"{output_dir}/seen"
    ).awaitTermination()
    expected_df = ad_clicks(spark, awkward_shop).select(*ads.CLICK_FIELDS)
    assert_results_equal(spark.read.parquet(f"{output_dir}/replay"), expected_df)


def test_converts_kafka_records_to_messages_with_distinct_ids(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value string"
    records_df = make_dataframe(
        spark, schema, [(0, 5, NOON, "1 未知 - 7 1"), (1, 5, NOON, None)]
    )
    messages_df = to_ad_messages(
        records_df.withColumn("value", col("value").cast("binary"))
    )
    assert collect_sorted_rows(messages_df) == [
        (5, NOON, "1 未知 - 7 1"),
        (2**48 + 5, NOON, None),
    ]


def test_console_stream_consumes_backlog_and_stops(spark, shop):
    ad_intake.print_ad_feed(spark, shop.add(AD_MESSAGES, [click(1, 0)]).path)
    assert not spark.streams.active
