"""Test that each ML job recovers a known signal from small synthetic data with edge-case rows."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest

from shoptrail.plans.learning import jobs
from shoptrail.sources.tables import ACTIONS, AD_BLACKLIST, AD_MESSAGES
from tests.support import (
    DatasetBuilder,
    action,
    at,
    to_epoch_millis,
    collect_sorted_rows,
)

BEFORE = "2020-12-23 23:59:59"
AFTER = "2020-12-24 0:00:00"
EDGE_CASE_ACTIONS = [action(None, BEFORE, user_id=-1), action("", AFTER, user_id=-1)]


def test_order_model_learns_from_browsing_without_label_leakage(spark, tmp_path):
    def train_and_score(name: str, held_out_order: str) -> list[tuple]:
        rows = [action(f"s{n}", BEFORE, page=4 if n % 2 else 2) for n in range(60)]
        rows += [action(f"s{n}", AFTER, order_product_ids="5") for n in range(1, 60, 2)]
        rows += [
            action("cart", AFTER, page=4),
            action("idle", AFTER, page=2),
            action("x", "soon"),
        ]
        rows += [
            action(session, AFTER, order_product_ids=held_out_order)
            for session in ("idle", "y")
        ]
        shop = DatasetBuilder(tmp_path / name).add(ACTIONS, rows + EDGE_CASE_ACTIONS)
        return collect_sorted_rows(jobs.session_order_model(spark, shop.path))

    with_orders, without_orders = train_and_score("ordering", "5"), train_and_score(
        "junk", "#5,"
    )
    assert [row[:2] for row in with_orders] == [
        ("cart", False),
        ("idle", True),
        ("y", True),
    ]
    assert with_orders[0][2] > 0.9 and with_orders[1][2] < 0.1
    assert not any(label for _, label, _ in without_orders)
    assert [row[2] for row in without_orders] == pytest.approx(
        [row[2] for row in with_orders]
    )


def test_fraud_model_learns_from_clicks_without_label_leakage(spark, shop):
    noon = at("2020-12-28 12:00:00")
    fraud_users = range(0, 40, 2)
    click_user_ids = [
        user for user in range(40) for _ in range(12 if user in fraud_users else 1)
    ]
    lines = [
        f"{to_epoch_millis(noon) + n} 7 7 {user} 1"
        for n, user in enumerate(click_user_ids)
    ] + [None, "1 2"]
    shop.add(AD_MESSAGES, [(n, noon, line) for n, line in enumerate(lines)])
    shop.add(AD_BLACKLIST, [(user,) for user in fraud_users if user % 5] * 2)
    scores = [
        row[-1] for row in collect_sorted_rows(jobs.ad_fraud_model(spark, shop.path))
    ]
    assert [user for user, score in enumerate(scores) if score > 0.5] == list(
        fraud_users
    )

    shop.add(AD_BLACKLIST, [(5,), (15,)])
    rerun_scores = [
        row[-1] for row in collect_sorted_rows(jobs.ad_fraud_model(spark, shop.path))
    ]
    assert rerun_scores == pytest.approx(scores)


@pytest.mark.parametrize("kinds", [2, 5])
def test_each_user_type_gets_its_own_cluster(spark, shop, kinds):
    rows = [
        action(None, None, user_id=user, click_product_id=7, pay_product_ids="null")
        for user in range(20)
        for _ in range(3 ** (user % kinds))
    ]
    actual = jobs.user_behaviour_clusters(
        spark, shop.add(ACTIONS, rows + EDGE_CASE_ACTIONS).path
    )
    assert collect_sorted_rows(actual) == [
        (n, 0, 3 ** (n % kinds), 0, 0, n % kinds) for n in range(20)
    ]


@pytest.fixture
def four_aisles(shop) -> str:
    """Build sessions confined to one of four 10-product groups, plus a crawler clicking all 40."""
    rng = Random(5)
    session_clicks = {
        f"s{n}": rng.sample(range(n % 4 * 10, n % 4 * 10 + 10), 5) for n in range(200)
    }
    rows = [
        action(
            session,
            str(at("2020-12-01 10:00:00") + timedelta(seconds=step)),
            click_product_id=product,
            click_category_id=3 if product == 0 else product // 10,
        )
        for session, products in (session_clicks | {"crawler": range(40)}).items()
        for step, product in enumerate(products)
    ]
    return shop.add(ACTIONS, rows + rows[:9] + EDGE_CASE_ACTIONS).path


def test_nearest_neighbour_is_in_same_product_group(spark, four_aisles):
    actual = collect_sorted_rows(jobs.product_vectors(spark, four_aisles))
    assert [neighbour // 10 for _, _, neighbour, _ in actual] == [
        n // 10 for n in range(40)
    ]


def test_single_product_has_no_nearest_neighbour(spark, shop):
    shop.add(
        ACTIONS, [action(f"s{n}", None, click_product_id=n // 5) for n in range(9)]
    )
    assert collect_sorted_rows(jobs.product_vectors(spark, shop.path)) == [
        (0, 5, None, None)
    ]


def test_detects_bots_with_fixed_or_rotating_session_ids(spark, shop):
    start = at("2020-12-01 10:00:00")

    def make_session(session: str, user: int, num_actions: int) -> list[dict]:
        timestamps = (
            str(start + timedelta(seconds=40 * step)) for step in range(num_actions)
        )
        return [action(session, timestamp, user_id=user) for timestamp in timestamps]

    human_rows = [
        row for n in range(100) for row in make_session(f"person{n}", n, 2 + n % 9)
    ]
    rotating_bot_rows = [
        row for n in range(100) for row in make_session(f"hop{n}", 500, 4)
    ]
    shop.add(
        ACTIONS,
        human_rows
        + rotating_bot_rows
        + make_session("stuck", -1, 3000)
        + EDGE_CASE_ACTIONS,
    )
    bot_sessions = jobs.robot_session_scores(spark, shop.path).filter("is_robot")
    actual = collect_sorted_rows(bot_sessions.groupBy("user_id", "main_signal").count())
    assert actual == [(None, "step_length", 1), (500, "account_sessions", 100)]
