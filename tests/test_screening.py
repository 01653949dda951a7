"""Test the streaming filter and the nightly job that share a blacklist, using synthetic clicks."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.sinks.ad_tables import BLACKLIST, to_undated_blacklist_entries
from shoptrail.sinks.folders import AppendFolder
from shoptrail.sinks.reports import JobRun
from shoptrail.sinks.serving import Store
from shoptrail.sources.tables import AD_BLACKLIST, AD_MESSAGES
from shoptrail.streaming import ad_screening
from shoptrail.streaming.ad_screening import (
    ad_shared_blacklist_job,
    nightly_blacklist_job,
)
from shoptrail.streaming.runner import StreamConfig
from tests.support import at, make_dataframe, to_epoch_millis, collect_sorted_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2020, 12, day) for day in (28, 29, 30))


def click(user: int, arrives: date, event_date: date = MONDAY) -> tuple:
    return (
        0,
        at(f"{arrives} 23:59:59"),
        f"{to_epoch_millis(at(f'{event_date} 12:00:00'))} 7 7 {user} 1",
    )


def test_nightly_entries_apply_at_midnight_and_undated_entries_immediately(
    spark, shop, output_dir
):
    config = StreamConfig(output_dir)
    run = JobRun(spark, output_dir)
    shop.add(AD_BLACKLIST, [(9,), (9,)])
    shop.add(AD_MESSAGES, [click(user, MONDAY) for user in (1, 1, 2, 9)])
    ad_shared_blacklist_job(spark, shop.path, config, limit=2)
    nightly_blacklist_job(spark, shop.path, run, limit=2)
    manual_entries = to_undated_blacklist_entries(
        make_dataframe(spark, "user_id bigint", [(2,)])
    )
    run.store().apply("by hand", [BLACKLIST.append(manual_entries)])

    shop.add(
        AD_MESSAGES, [click(1, MONDAY), click(2, MONDAY), *[click(1, TUESDAY)] * 2]
    )
    outcomes = ad_shared_blacklist_job(spark, shop.path, config, limit=2)
    assert collect_sorted_rows(outcomes) == [
        (MONDAY, 1, 4, 1, 1, 1),
        (TUESDAY, 1, 0, 0, 2, 1),
    ]
    assert collect_sorted_rows(run.store().read(BLACKLIST)) == [
        (1, at("2020-12-29")),
        (2, None),
        (9, None),
    ]


def test_recovers_from_crash_between_write_and_commit(
    spark, shop, output_dir, monkeypatch
):
    shop.add(AD_MESSAGES, [click(1, day) for day in (MONDAY, TUESDAY, WEDNESDAY)])
    original_apply, backlog_batches = Store.apply, []

    def fail_on_second_batch(store, source, edits, batch_no=0):
        if source.endswith(":backlog"):
            backlog_batches.append(batch_no)
            if len(backlog_batches) == 2:
                raise OSError("the machine went down")
        return original_apply(store, source, edits, batch_no)

    monkeypatch.setattr(Store, "apply", fail_on_second_batch)
    with pytest.raises(StreamingQueryException, match="the machine went down"):
        ad_shared_blacklist_job(spark, shop.path, StreamConfig(output_dir), limit=2)
    outcomes = ad_shared_blacklist_job(
        spark, shop.path, StreamConfig(output_dir), limit=2
    )
    assert [row[2:] for row in collect_sorted_rows(outcomes)] == [
        (1, 0, 0, 0),
        (1, 0, 0, 0),
        (0, 0, 1, 1),
    ]
    accepted_df = AppendFolder(spark, f"{output_dir}/ad_screening/clicks").read(
        ad_screening.ACCEPTED_CLICKS_SCHEMA
    )
    assert [
        arrival_time.date() for _, arrival_time, *_ in collect_sorted_rows(accepted_df)
    ] == [MONDAY, TUESDAY]
