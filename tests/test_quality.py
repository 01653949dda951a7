"""Test that data quality checks on the raw log never hold a whole partition in memory."""

from __future__ import annotations

import re

from shoptrail import workspace
from shoptrail.plans.warehouse import jobs
from shoptrail.sources.tables import ACTIONS
from tests.support import action, assert_matches_sql, collect_sorted_rows


def test_duplicate_count_bounds_partition_size_and_aggregates_hot_keys_locally(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 30, raising=False)
    rows = [action(f"s{n}", "2020-12-01 9:00:00") for n in range(990)]
    hot_key_rows = [action("robot", None)] * 2000
    report = jobs.action_quality_report(
        spark, shop.add(ACTIONS, rows + rows[:10] + hot_key_rows).path
    )
    assert collect_sorted_rows(
        report.select("row_count", "bad_time", "repeated_rows")
    ) == [(3000, 2000, 2009)]
    assert_matches_sql(jobs.action_quality_report, report, shop.path)
    plan = report._jdf.queryExecution().executedPlan().toString()
    num_partitions, child_node = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM.*\n(.*)", plan
    )[0]
    assert int(num_partitions) >= 100 and "Filter NOT" in child_node


def test_unknown_key_audit_compares_dates_as_strings_without_sorting_log(spark, shop):
    # The malformed dates are synthetic test values.
    dates_by_user = {
        1: ["2020-12-02", "2020-10-01", "2020-11-31"],
        2: ["2020-12-02", "2020-9-1", "", "2020-12-02"],
        3: ["0001-01-01", "9999-12-31", "1582-10-10"],
        4: ["2020-12-02 ", "2020-12-02", None],
        5: [None],
    }
    rows = [
        action("s", None, user_id=n, action_date=day)
        for n in dates_by_user
        for day in dates_by_user[n]
    ]
    audit = jobs.unknown_key_audit(spark, shop.add(ACTIONS, rows).path)
    assert collect_sorted_rows(audit.filter("kind = 'user'").drop("kind")) == [
        (1, 3, "2020-10-01", "2020-12-02"),
        (2, 4, "", "2020-9-1"),
        (3, 3, "0001-01-01", "9999-12-31"),
        (4, 3, "2020-12-02", "2020-12-02 "),
        (5, 1, None, None),
    ]
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan.split("LeftAnti", 1)[1]
    assert_matches_sql(jobs.unknown_key_audit, audit, shop.path)
