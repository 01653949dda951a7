"""A small synthetic shop dataset with many ties, boundary cases and malformed values.

The data is skewed: one session has a third of the actions, and one user a third of the ad clicks.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from shoptrail.sources import tables
from tests.support import action, at, to_epoch_millis

BASE_TIMESTAMPS = [
    at(text)
    for text in (
        "2020-09-30 23:30:00",
        "2020-12-06 23:00:00",
        "2020-12-15 09:59:59",
        "2020-12-23 23:30:00",
        "2020-12-30 23:00:00",
        "2020-12-31 23:00:00",
    )
]
GAP_SECONDS = (0, 0, 1, 2, 3, 30, 31, 60, 1799, 1800, 1801, 3599, 3600, 3601, 7200)
USER_IDS = (-1, *range(1, 15), -9, 2**40)
PRODUCT_IDS = (*range(10, 20), -2, 2**41, 2**62)
CATEGORY_IDS = (*range(9), 12, 49, -5, 2**62)
KEYWORDS = (
    "",
    "tea",
    "Tea",
    "tea ",
    "te",
    "苹果",
    "苹果手机",
    "a,b",
    "ｚ",
    "😀",
    "x" * 3000,
)
MALFORMED_IDS = ("", "null", "#12", "-1", " 7", "7\n", "007", "9" * 19, "１２")
INVALID_TIMES = (
    None,
    "",
    "2020-12-01",
    "2020-11-31 10:00:00",
    "2021-02-29 10:00:00",
    "2020-12-01 24:00:00",
    "2020-12-01 10:00:60",
    "2020-12-01 010:00:00",
    "2020-12-1 10:00:00",
    "2020-12-01 10:00:00.5",
    "2020-12-01 10:00:00\n",
    " 2020-12-01 10:00:00",
    "2020-12-01T10:00:00",
    "0000-00-00 0:00:00",
)
EXTREME_TIMES = (
    "1500-03-01 1:02:03",
    "1969-12-31 23:59:59",
    "2020-02-29 0:00:00",
    "9000-01-01 12:00:00",
)
MALFORMED_LINES = (
    None,
    "",
    " ",
    "1 2 3",
    "x 1 1 7 1",
    "1 1 1 7 1 ",
    "1 1  7 1",
    "1 1 1 7 1\n",
    "+1 1 1 7 1",
    "1 1 1 -7 1",
    "1 1 1 7 1.0",
    f"{'9' * 14} 1 1 7 1",
    f"{'9' * 18} 1 1 7 1",
    f"1 1 1 {'9' * 19} 1",
    "1\t1\t1\t7\t1",
)
EDGE_CASE_CITIES = ("a\tb", "a\nb", "a\rb", "../..")
PRODUCT_DETAILS = (
    '{"product_status": 1}',
    '{"product_status": "1"}',
    '{"former": {"product_status": 0}, "product_status": 1}',
    '{"former": {"product_status": 1}}',
    '{"product_status": 1.0}',
    '{"product_status": 10}',
    '{"product_status": 1',
    '{"product_status": 1} and more',
    "{'product_status': 1}",
    '[{"product_status": 1}]',
    "",
    None,
)
TASK_FILTERS = (
    {},
    {"startAge": 20, "endAge": 50, "targetPageFlow": "1,2,3"},
    {"startAge": "", "endAge": 20, "sex": None, "targetPageFlow": "1,1,2,1,1"},
    {
        "sex": "male",
        "professionals": "cook,,nurse",
        "cities": ",",
        "targetPageFlow": "2,777,3",
    },
    {
        "cities": "north",
        "keywords": "tea,苹果",
        "categoryIds": "12,12,3,",
        "targetPageFlow": "1,2,",
    },
    {"categoryIds": "shoes", "targetPageFlow": "7"},
    {"startDate": "2020-12-07", "endDate": "2020-12-16", "targetPageFlow": "2,3,4"},
    {
        "startDate": "2020-12-31",
        "endDate": "2020-12-31",
        "keywords": "te",
        "targetPageFlow": "1,2",
    },
    {"startDate": "2020-12-31", "endDate": "2020-01-01", "targetPageFlow": "1,2"},
    {"endDate": "", "targetPageFlow": "1,2"},
)


def generate_edge_case_tables(seed: int = 7) -> dict[tables.RawTable, list]:
    """Generate rows for every raw table. Ad messages are in arrival order; actions are shuffled."""
    rng = Random(seed)
    choice = rng.choice
    dates = {"startDate": "2020-10-01", "endDate": "2021-01-03"}
    tasks = [json.dumps(dates | filters) for filters in TASK_FILTERS]
    return {
        tables.ACTIONS: _generate_actions(rng),
        tables.AD_MESSAGES: _generate_ad_messages(rng),
        tables.USERS: [
            (
                user_id,
                "login",
                None,
                choice((None, 19, 20, 35, 35, 50, 51)) if user_id > 1 else 35,
                choice((None, "cook", "Cook", "nurse")),
                choice((None, "", "north", "north")),
                choice((None, "male", "male", "female", "MALE ")),
            )
            for user_id in USER_IDS
            if user_id not in (4, 9)
        ],
        tables.PRODUCTS: [
            (product_id, choice((None, "kettle")), details)
            for product_id, details in zip(PRODUCT_IDS[1:], PRODUCT_DETAILS)
        ],
        tables.CITIES: [
            (1, "上海", "华东"),
            (11, "上海", "华东"),
            (2, "西安", "西北"),
            (3, "岛", "外岛"),
        ],
        tables.TASKS: list(
            enumerate([*tasks, None, tasks[1][:-1], tasks[1] + "}", "[]"])
        ),
        tables.AD_BLACKLIST: [(3,), (3,), (14,), (999,)],
        tables.AD_USER_COUNTS: [
            ("2020-12-15", 5, 1, 9),
            ("2020-12-15", 6, 2, 40),
            ("2020-11-01", 7, 1, 40),
            ("2020-12-6", 8, 1, 40),
            ("not/a=date", 8, 1, 2),
        ],
        tables.AD_GEO_COUNTS: [
            *[("2020-12-15", "7", "-", ad, 50 - ad) for ad in range(1, 9)],
            *[("2020-11-01", "07", city, ad, 3) for city in "ab" for ad in range(1, 6)],
            ("", "7", "-", 1, 1),
        ],
    }


def _generate_actions(rng: Random) -> list[dict]:
    choice = rng.choice

    def with_prob(probability: float, value: object, default: object = None) -> object:
        return value if rng.random() < probability else default

    def generate_id_list(ids: tuple[int, ...]) -> str | None:
        elements = [
            with_prob(0.2, choice(MALFORMED_IDS), str(choice(ids)))
            for _ in range(choice(range(6)))
        ]
        return with_prob(0.2, ",".join(elements))

    rows = []
    for _ in range(1500):
        session = with_prob(1 / 3, 0, choice(range(1, 130)))
        base_time = (
            BASE_TIMESTAMPS[session % len(BASE_TIMESTAMPS)]
            if session
            else choice(BASE_TIMESTAMPS)
        )
        event_time = base_time + timedelta(
            seconds=choice(GAP_SECONDS[: session % len(GAP_SECONDS) or None])
        )
        log_date = event_time.date() + timedelta(days=with_prob(0.1, choice((1, 3)), 0))
        user_id = USER_IDS[(session + 1) % len(USER_IDS)]
        row = action(
            with_prob(0.02, choice((None, "")), f"s{session}"),
            with_prob(
                0.04,
                choice(INVALID_TIMES + EXTREME_TIMES),
                _format_timestamp(event_time, choice((True, False))),
            ),
            choice((*range(1, 8), 1, 2, 3, 10, -4, 2**33)),
            action_date=with_prob(
                0.02, choice(("2020-11-31", "2020-12-1x", "")), str(log_date)
            ),
            user_id=with_prob(0.006, choice(USER_IDS), with_prob(0.1, -1, user_id)),
            search_keyword=with_prob(0.25, choice(KEYWORDS)),
            click_category_id=with_prob(0.6, choice(CATEGORY_IDS), -1),
            click_product_id=with_prob(0.6, choice(PRODUCT_IDS), -1),
            order_category_ids=generate_id_list(CATEGORY_IDS),
            order_product_ids=generate_id_list(PRODUCT_IDS),
            pay_category_ids=generate_id_list(CATEGORY_IDS),
            pay_product_ids=generate_id_list(PRODUCT_IDS),
            city_id=choice((-1, 1, 1, 11, 2, 3, 99)),
        )
        rows += [row] * with_prob(0.03, choice((2, 3, 9)), 1)
    rng.shuffle(rows)
    return rows


def _generate_ad_messages(rng: Random) -> list[tuple]:
    choice, messages = rng.choice, []
    for _ in range(900):
        event_time = choice(BASE_TIMESTAMPS[2:]) + timedelta(
            seconds=choice(GAP_SECONDS), milliseconds=choice((0, 0, 1, -1))
        )
        user_id = choice((1, choice(USER_IDS[1:]), choice(USER_IDS[1:])))
        location = f"{choice(('7', '07', '未知'))} {choice(('-', '1'))}"
        line = f"{to_epoch_millis(event_time)} {location} {choice(('', '00'))}{user_id} {choice((1, 1, 1, 1, 2, 3, 4, 5))}"
        for _ in range(choice((1,) * 9 + (2,))):
            delay = choice((-2, 0, 0.5, 1, 4, 6, 600, 600.0009, 600.001, 200_000))
            messages.append((event_time + timedelta(seconds=delay), line))
    messages += [(choice(BASE_TIMESTAMPS), line) for line in MALFORMED_LINES]
    messages += [
        (BASE_TIMESTAMPS[2], f"{to_epoch_millis(BASE_TIMESTAMPS[2])} 7 {city} 2 1")
        for city in EDGE_CASE_CITIES
    ]
    messages.sort(key=lambda message: message[0])
    ids = rng.sample(range(10**6), len(messages))
    return [(message_id, *message) for message_id, message in zip(ids, messages)]


def _format_timestamp(timestamp: datetime, pad_hour: bool) -> str:
    return f"{timestamp:%Y-%m-%d} {timestamp.hour:0{2 if pad_hour else 1}}:{timestamp:%M:%S}"
