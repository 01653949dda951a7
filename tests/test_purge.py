"""Test the account purge job on synthetic data."""

from __future__ import annotations

import pytest

from shoptrail.plans.warehouse.purge import account_purge_job
from shoptrail.sinks.reports import JobRun
from shoptrail.sources.tables import ACTIONS, AD_BLACKLIST, AD_MESSAGES, USERS
from tests.support import action, at, collect_sorted_rows

NOON = "2020-12-01 12:00:00"


def test_purges_accounts_with_their_guest_actions_and_malformed_messages(
    spark, shop, output_dir
):
    purged_actions = [("s", 7), ("s", -1), ("", 7), (None, 7)]
    retained_actions = [(None, -1), ("", -1), ("s", 8), ("s", 8), ("t", -1)]
    shop.add(
        ACTIONS,
        [
            action(session, NOON, user_id=user)
            for session, user in purged_actions + retained_actions
        ],
    )
    purged_lines = ["1 a b 7 1", "x\ta\tb\t007", "   7 too many fields"]
    retained_lines = [None, "1 a  b 7 1", "1 a b +7 1", "1 a b 7\n", "1 a b 77 1"]
    shop.add(
        AD_MESSAGES,
        [(n, at(NOON), line) for n, line in enumerate(purged_lines + retained_lines)],
    )
    shop.add(USERS, [(7,), (8,)]).add(AD_BLACKLIST, [(7,), (7,), (-1,)])

    for _ in range(2):
        assert collect_sorted_rows(
            account_purge_job(spark, shop.path, JobRun(spark, output_dir))
        ) == [
            ("ad_click_log", "2020-12-01", 5, 3),
            ("user_info", "all", 1, 1),
            ("user_visit_action", "2020-12-01", 5, 4),
        ]
    purged_dir = f"{output_dir}/purged"
    assert (
        collect_sorted_rows(
            ACTIONS.read(spark, purged_dir).select("session_id", "user_id")
        )
        == retained_actions
    )
    assert [
        line
        for (line,) in collect_sorted_rows(
            AD_MESSAGES.read(spark, purged_dir).select("line")
        )
    ] == retained_lines

    shop.add(AD_BLACKLIST, [(8,)])
    with pytest.raises(FileExistsError, match="another purge"):
        account_purge_job(spark, shop.path, JobRun(spark, output_dir))
