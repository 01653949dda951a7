"""Boundary tests for report logic, using synthetic rows and hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date

from shoptrail import Task
from shoptrail.plans.ads.reports import (
    ad_click_spikes,
    ad_last_click_attribution,
    blacklist_limit_sweep,
)
from shoptrail.plans.task_queue.jobs import task_session_segments
from shoptrail.plans.users.jobs import inactivity_visits, weekly_retention
from shoptrail.sources.tables import (
    ACTIONS,
    AD_BLACKLIST,
    AD_MESSAGES,
    CITIES,
    PRODUCTS,
    TASKS,
    USERS,
)
from tests.support import action, at, to_epoch_millis, collect_sorted_rows


def make_ad_messages(clicks: list[tuple[str, int, int]]) -> list[tuple]:
    """Build one ad message per (time, user, ad) tuple."""
    lines = [
        f"{to_epoch_millis(at(time))} a b {user} {ad}" for time, user, ad in clicks
    ]
    return [(n, at("2021-01-01"), line) for n, line in enumerate(lines)]


def test_visit_ends_only_when_inactivity_exceeds_1800_seconds(spark, shop):
    times = ["2020-12-01 23:45:00", "2020-12-02 00:15:00", "2020-12-02 00:45:01"]
    actions = [
        *map(action, "abb", times),
        action("b", "2020-12-02 00:30:00", user_id=-1),
    ]
    assert collect_sorted_rows(
        inactivity_visits(spark, shop.add(ACTIONS, actions).path)
    ) == [
        (1, 1, at(times[0]), at(times[1]), 2, 2),
        (1, 2, at(times[2]), at(times[2]), 1, 1),
    ]


def test_attribution_uses_last_click_within_24_hours_and_lowest_ad_id_on_ties(
    spark, shop
):
    clicks = [
        ("2020-12-01 12:00:00", 1, 1),
        ("2020-12-01 11:59:59.999", 2, 2),
        *[
            ("2020-12-02 11:00:00", 3, 3),
            ("2020-12-02 12:00:00", 3, 5),
            ("2020-12-02 12:00", 3, 4),
        ],
        ("2020-12-02 12:00:00.001", 3, 6),
        ("2020-12-02 11:00:00", 4, 7),
    ]
    noon = "2020-12-02 12:00:00"
    orders = [action("s", noon, user_id=n, order_product_ids="9") for n in range(5)]
    shop.add(AD_MESSAGES, make_ad_messages(clicks)).add(ACTIONS, orders).add(
        AD_BLACKLIST, [(4,)]
    )
    attributed = ad_last_click_attribution(spark, shop.path).select(
        "ad_id", "order_count"
    )
    assert dict(collect_sorted_rows(attributed)) == {1: 1, 2: 0, 3: 0, 4: 1, 5: 0, 6: 0}


def test_spike_must_exceed_five_times_trailing_60_minute_mean(spark, shop):
    cases = {1: ("11:00:00", 119, 10), 2: ("11:00:00", 120, 10), 3: ("10:59:59", 9, 10)}
    clicks = [("2020-12-01 12:00:00", 1, 4)] * 9
    for ad, (prior_time, prior_count, current_count) in cases.items():
        clicks += [(f"2020-12-01 {prior_time}", 1, ad)] * prior_count
        clicks += [("2020-12-01 12:00:59.999", n % 2, ad) for n in range(current_count)]
    spikes = collect_sorted_rows(
        ad_click_spikes(spark, shop.add(AD_MESSAGES, make_ad_messages(clicks)).path)
    )
    noon = at("2020-12-01 12:00:00")
    assert [row for row in spikes if row[1] == noon] == [
        (1, noon, 10, 119, 2),
        (3, noon, 10, 0, 2),
    ]


def test_retention_weeks_start_on_monday_across_year_boundary(spark, shop):
    times_by_user = {
        1: ["2020-12-27 23:59:59", "2021-01-04 00:00:00"],
        2: ["2020-12-21 00:00:00", "2020-12-28 00:00:00", "2021-01-03 23:59:59"],
        3: ["2021-01-01 10:00:00"],
    }
    actions = [
        action("s", time, user_id=user)
        for user, times in times_by_user.items()
        for time in times
    ]
    assert collect_sorted_rows(
        weekly_retention(spark, shop.add(ACTIONS, actions).path)
    ) == [
        (date(2020, 12, 21), 0, 2, 2, 1.0),
        (date(2020, 12, 21), 1, 1, 2, 0.5),
        (date(2020, 12, 21), 2, 1, 2, 0.5),
        (date(2020, 12, 28), 0, 1, 1, 1.0),
    ]


def test_limit_sweep_includes_max_daily_click_count(spark, shop):
    clicks = [
        ("2020-12-01", user, 1) for user, n in enumerate((2, 2, 449)) for _ in range(n)
    ]
    shop.add(AD_MESSAGES, make_ad_messages(clicks)).add(AD_BLACKLIST, [(1,), (2,)])
    sweep = collect_sorted_rows(blacklist_limit_sweep(spark, shop.path))
    assert sweep == [(2, 3, 453, 2, 2 / 3, 1.0), (449, 1, 449, 1, 1.0, 0.5)]


def test_task_accepts_negative_and_very_large_category_ids(spark, shop):
    dates = {"startDate": "2020-12-01", "endDate": "2020-12-01"}
    large_id = 10**18
    tasks = [
        json.dumps(dates | {"categoryIds": ids})
        for ids in ("-5", f",{large_id}", "junk", ",")
    ]
    actions = [
        action(str(n), "2020-12-01 9:00:00", click_category_id=n)
        for n in (-5, large_id)
    ]
    shop.add(TASKS, enumerate(tasks)).add(ACTIONS, actions).add(USERS, [(1,)])
    actual = collect_sorted_rows(
        task_session_segments(spark, shop.path).select("task_id", "session_id")
    )
    assert actual == [(0, "-5"), (1, str(large_id)), (3, "-5"), (3, str(large_id))]
    assert [Task.from_json(task).category_ids for task in tasks[:2]] == [
        (-5,),
        (large_id,),
    ]
