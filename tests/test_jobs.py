"""Tests for jobs that write output, using a synthetic log small enough to verify by hand."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest

from shoptrail import InvalidTask, Task
from shoptrail.analysis import categories, sessions
from shoptrail.cli import main
from shoptrail.plans import inputs
from shoptrail.plans.ads import upkeep
from shoptrail.plans.pages import jobs as page_jobs
from shoptrail.plans.sessions import jobs as session_jobs
from shoptrail.plans.sessions import loads
from shoptrail.plans.task_queue.jobs import task_page_conversion, task_top_categories
from shoptrail.plans.warehouse.jobs import warehouse_load_job
from shoptrail.sinks.database import Database
from shoptrail.sinks.reports import JobRun
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources import tables
from shoptrail.tasks import DEFAULT_TASK
from tests.support import (
    DatasetBuilder,
    action,
    assert_matches_sql,
    at,
    make_dataframe,
    collect_sorted_rows,
)

TASK_PARAMS_JSON = json.dumps(
    {
        "startDate": "2020-10-01",
        "endDate": "2020-12-30",
        "startAge": 20,
        "endAge": 50,
        "sex": "",
        "targetPageFlow": "1,2,3,4",
    }
)
TOP_CATEGORIES = [(5, 1, 2, 1, 0), (6, 2, 1, 1, 0), (7, 3, 0, 0, 1)]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    def click_fields(category_id: int, product_id: int) -> dict:
        return {"click_category_id": category_id, "click_product_id": product_id}

    actions = [
        action("s1", "2020-10-27 7:00:00", 1, search_keyword="苹果手机"),
        action("s1", "2020-10-27 7:00:01", 2, search_keyword="苹果"),
        action("s1", "2020-10-27 7:00:02", 3, **click_fields(5, 10)),
        action("s1", "2020-10-27 07:00:03", 1, **click_fields(5, 10), city_id=2),
        action("s2", "2020-10-27 9:59:50", 1, **click_fields(6, 11), user_id=2),
        action("s2", "2020-10-27 10:00:10", 2, order_category_ids="5,6", user_id=2),
        action("s2", "2020-10-27 10:00:20", 9, pay_category_ids="7", user_id=2),
        action(
            "s3", "2020-10-27 10:30:00", 1, **click_fields(6, 11), user_id=3, city_id=0
        ),
        action(
            "s4", "2020-10-27 11:00:00", 2, **click_fields(6, 99), user_id=9, city_id=0
        ),
        action("s5", "2021-01-01 0:00:00", 1, **click_fields(5, 10), city_id=0),
        action("", "2020-10-27 12:00:00"),
        action("s1", "2020-10-27 25:00:00"),
    ]
    products = [
        (10, "kettle", '{"product_status": 1}'),
        (11, "pan", '{"product_status": 0}'),
    ]
    return (
        DatasetBuilder(tmp_path_factory.mktemp("by_hand"))
        .add(tables.ACTIONS, actions)
        .add(
            tables.USERS,
            [{"user_id": n, "age": age} for n, age in enumerate((20, 50, 51), 1)],
        )
        .add(tables.PRODUCTS, products)
        .add(
            tables.CITIES,
            [(0, "北京", "华北"), (1, "上海", "华东"), (2, "南京", "华东")],
        )
        .add(
            tables.TASKS,
            [
                (1, TASK_PARAMS_JSON),
                (2, "{"),
                (3, "{}"),
                (4, TASK_PARAMS_JSON.replace("1,2,3,4", "1,cart")),
            ],
        )
        .path
    )


def stored(spark, path: str) -> list[tuple]:
    return collect_sorted_rows(spark.read.parquet(path, recursiveFileLookup=True))


@pytest.mark.parametrize("in_database", [False, True], ids=["folders", "database"])
def test_session_analysis_writes_four_reports_with_same_task_id(
    spark, data, output_dir, in_database
):
    database = Database.for_session(spark) if in_database else None
    session_jobs.session_analysis_job(
        spark, data, TASK_PARAMS_JSON, JobRun(spark, output_dir, "t", database)
    )

    def read_report(table: str) -> list[tuple]:
        rows = (
            collect_sorted_rows(database.read(table))
            if database
            else stored(spark, f"{output_dir}/{table}")
        )
        assert {row[0] for row in rows} == {"t"}
        return [row[1:] for row in rows]

    assert read_report("session_aggr_stat") == [
        (2, 0.5, 0, 0, 0.5, 0, 0, 0, 0, 0, 0.5, 0.5, 0, 0, 0, 0)
    ]
    assert read_report("top10_category") == TOP_CATEGORIES
    assert read_report("top10_session") == [(5, "s1", 2, 1), (6, "s2", 1, 1)]
    assert [row[1:] for row in read_report("session_random_extract")] == [
        (7, 1, "s1", at("2020-10-27 07:00:00"), "苹果,苹果手机", "5"),
        (9, 1, "s2", at("2020-10-27 09:59:50"), "", "6"),
    ]
    quarantined_rows = stored(spark, f"{output_dir}/quarantine/user_visit_action")
    assert [row[-1] for row in quarantined_rows] == ["no_session", "bad_time"]


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, ["a", "b", "c"]),
        ({"min_age": 30}, ["b"]),
        ({"max_age": 29}, ["a"]),
        ({"sex": "male", "cities": ("north", "south")}, ["a"]),
        ({"professionals": ("Cook",)}, ["b"]),
        ({"keywords": ("te", "pot")}, ["b"]),
        ({"keywords": ("tea",), "category_ids": (1, 2)}, ["a"]),
    ],
)
def test_segment_applies_each_filter(spark, shop, filters, expected):
    user_rows = [
        (1, "", "", 29, "cook", "north", "male"),
        (2, "", "", 30, "Cook", "north ", "male"),
    ]
    action_time = "2020-12-01 10:00:00"
    shop.add(tables.USERS, [*user_rows, (3,)]).add(
        tables.ACTIONS,
        [
            action("a", action_time, search_keyword="tea", user_id=-1),
            action("a", action_time, click_category_id=2),
            action(
                "b", action_time, search_keyword="pot", click_category_id=1, user_id=2
            ),
            action(
                "c", action_time, search_keyword="tea", click_category_id=12, user_id=3
            ),
            action("guest", action_time, user_id=-1),
        ],
    )
    task = Task("2020-12-01", "2020-12-01", **filters)
    users_df = tables.USERS.read(spark, shop.path)
    segment_df = sessions.segment(inputs.actions(spark, shop.path), users_df, task)
    assert [
        session_id
        for (session_id,) in collect_sorted_rows(segment_df.select("session_id"))
    ] == expected


def test_length_ratios_handle_bucket_boundaries_and_rounding_ties(spark):
    seconds = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800] + [
        1801
    ] * 23
    steps = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60] + [61] * 30
    lengths_df = make_dataframe(
        spark, "visit_length bigint, step_length bigint", zip(seconds, steps)
    )
    assert collect_sorted_rows(sessions.compute_length_ratios(lengths_df)) == [
        (40, *[0.05] * 8, 0.58, *[0.05] * 5, 0.75)
    ]


def test_page_conversion_writes_rates_in_step_order(spark, data, output_dir):
    task = TASK_PARAMS_JSON.replace("1,2,3,4", "1,2,3,4,5")
    report_df = page_jobs.conversion_report(
        spark, data, task, JobRun(spark, output_dir, "t")
    )
    expected_rates = "1_2=0.5|2_3=0.5|3_4=0.0|4_5=null"
    assert collect_sorted_rows(report_df) == [(expected_rates,)]
    assert stored(spark, f"{output_dir}/page_conversion") == [("t", expected_rates)]


def test_single_page_flow_is_rejected_before_writing_output(spark, data, output_dir):
    task = TASK_PARAMS_JSON.replace("1,2,3,4", "4")
    with pytest.raises(InvalidTask, match="two pages"):
        page_jobs.page_conversion_job(spark, data, task, JobRun(spark, output_dir))
    assert not Path(output_dir).exists()


def test_funnel_with_repeated_page_requires_one_view_per_step(spark, shop):
    earlier = "2020-12-01 10:00:00"
    later = "2020-12-03 10:00:00"
    views = [
        ("a", earlier, 1),
        ("a", earlier, 1),
        ("a", later, 2),
        ("b", earlier, 1),
        ("b", later, 2),
    ]
    shop.add(tables.ACTIONS, [action(*view) for view in views])
    task = replace(DEFAULT_TASK, page_flow=(1, 1, 2))
    funnel_df = page_jobs.ordered_page_funnel(spark, shop.path, task)
    assert collect_sorted_rows(funnel_df) == [
        (1, 2, None, 1.0),
        (2, 1, 0.5, 0.5),
        (3, 1, 1.0, 0.5),
    ]


def test_invalid_tasks_are_reported_and_valid_tasks_are_processed(
    spark, data, output_dir
):
    steps_df = task_page_conversion(spark, data, JobRun(spark, output_dir))
    assert collect_sorted_rows(steps_df.select("task_id", "step", "rate")) == [
        (1, 1, 0.5),
        (1, 2, 0.5),
        (1, 3, 0),
    ]
    task_errors = [
        (row[0], row[-1]) for row in stored(spark, f"{output_dir}/unusable_task")
    ]
    assert task_errors == [(2, "bad_json"), (3, "missing_date"), (4, "bad_page_flow")]


def test_warehouse_reload_leaves_queryable_tables_without_duplicates(
    spark, data, output_dir
):
    for _ in range(2):
        warehouse_load_job(spark, data, JobRun(spark, output_dir), "twice")
    table_names = ("user_visit_action", "rejected_action", "user_info", "product_info")
    assert [spark.table(f"twice.{name}").count() for name in table_names] == [
        10,
        2,
        3,
        2,
    ]
    warehouse_dir = f"{output_dir}/warehouse"
    assert Warehouse(spark, warehouse_dir).expired(keep=1) == [
        f"{warehouse_dir}/load-000001"
    ]

    actions_df = spark.table("twice.user_visit_action").filter(
        "action_date <= '2020-12-30'"
    )
    assert (
        "PartitionFilters: [isnotnull(action_date"
        in actions_df._jdf.queryExecution().toString()
    )
    segment_df = sessions.segment(
        actions_df, spark.table("twice.user_info"), DEFAULT_TASK
    )
    totals_df = categories.sum_category_counts(
        categories.count_session_category_events(actions_df, segment_df)
    )
    assert (
        collect_sorted_rows(categories.get_top_categories(totals_df)) == TOP_CATEGORIES
    )
    assert collect_sorted_rows(categories.get_active_categories(actions_df)) == [
        (5,),
        (6,),
        (7,),
    ]


def test_jobs_read_catalog_tables_and_warehouse_load_does_not_drop_them(spark, data):
    spark.sql("CREATE DATABASE raw")
    for table in (tables.ACTIONS, tables.USERS):
        table.read(spark, data).write.saveAsTable(f"raw.{table.name}")
    with pytest.raises(ValueError, match="could delete data"):
        warehouse_load_job(spark, data, catalog_database="raw")
    assert (
        collect_sorted_rows(session_jobs.segment_top_categories(spark, "catalog:raw"))
        == TOP_CATEGORIES
    )


def test_read_checked_raises_on_schema_mismatch(spark, tmp_path):
    make_dataframe(spark, "product_id string", [("1",)]).write.parquet(
        f"{tmp_path}/product_info.parquet"
    )
    with pytest.raises(
        tables.SchemaMismatchError, match="bigint but is string.*extend_info.*missing"
    ):
        tables.PRODUCTS.read_checked(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job",
    [
        upkeep.blacklist_append,
        upkeep.click_count_upsert_add,
        upkeep.ad_stat_upsert_replace,
        upkeep.province_top_ads_replace_groups,
    ],
)
def test_batch_replay_is_idempotent(spark, awkward_shop, output_dir, job):
    job(spark, awkward_shop, JobRun(spark, output_dir))
    assert_matches_sql(
        job, job(spark, awkward_shop, JobRun(spark, output_dir)), awkward_shop
    )


def test_click_count_upsert_adds_only_new_clicks(spark, shop, output_dir):
    for message_ids in (range(12), [12]):
        shop.add(
            tables.AD_MESSAGES,
            [(n, at("2020-12-28 12:00:00"), "5 a b 7 1") for n in message_ids],
        )
        counts_df = upkeep.click_count_upsert_add(
            spark, shop.path, JobRun(spark, output_dir)
        )
    assert collect_sorted_rows(counts_df) == [("1970-01-01", 7, 1, 13)]


def test_daily_merge_handles_overlapping_and_out_of_order_loads(
    spark, awkward_shop, output_dir
):
    run = JobRun(spark, output_dir)
    raw_df = tables.ACTIONS.read(spark, awkward_shop)
    for dates in (["2020-12-31", "2020-12-07"], ["2020-12-07", "2020-12-06"]):
        loads.merge_session_load(
            run.store(), raw_df.filter(raw_df["action_date"].isin(dates))
        )
    merged_df = loads.session_daily_merge(spark, awkward_shop, run, loads=2)
    assert_matches_sql(loads.session_daily_merge, merged_df, awkward_shop)


def test_task_from_json_parses_lists_and_treats_empty_strings_as_unset():
    fields = {
        "cities": "north,,south ",
        "categoryIds": "12,007,",
        "startAge": "",
        "endAge": "24",
    }
    assert Task.from_json(json.dumps(json.loads(TASK_PARAMS_JSON) | fields)) == Task(
        "2020-10-01",
        "2020-12-30",
        max_age=24,
        cities=("north", "south "),
        category_ids=(12, 7),
        page_flow=(1, 2, 3, 4),
    )


def test_task_from_json_accepts_unquoted_keys():
    text = (
        '{startDate:"2020-10-01", endDate : "2020-12-30", keywords: "size: \\"a: b\\""}'
    )
    assert Task.from_json(text) == Task(
        "2020-10-01", "2020-12-30", keywords=('size: "a: b"',)
    )


# These invalid tasks are synthetic test cases.
@pytest.mark.parametrize(
    "text",
    [
        None,
        "[]",
        TASK_PARAMS_JSON[:-1],
        TASK_PARAMS_JSON.replace("endDate", "until"),
        TASK_PARAMS_JSON.replace("2020-10-01", "2020-02-30"),
        TASK_PARAMS_JSON.replace("50", '"old"'),
        TASK_PARAMS_JSON.replace("3,4", "cart"),
    ],
)
def test_task_from_json_rejects_invalid_input(text):
    with pytest.raises(InvalidTask):
        Task.from_json(text)


def test_cli_runs_batch_and_streaming_jobs(spark, data, shop, output_dir, capsys):
    main(
        [
            "top_categories_report",
            "--data",
            data,
            "--output",
            output_dir,
            "--task",
            TASK_PARAMS_JSON,
        ]
    )
    task_id = capsys.readouterr().out.split()[2]
    assert stored(spark, f"{output_dir}/top10_category") == [
        (task_id, *row) for row in TOP_CATEGORIES
    ]

    noon = at("2020-12-28 12:00:00")
    shop.add(tables.AD_MESSAGES, [(1, noon, "5 a b 7 1"), (2, noon, "6 a b 7 1")])
    options = ["--output", output_dir, "--limit", "2", "--save", f"{output_dir}/result"]
    main(["ad_stream_blacklist_detect", "--data", shop.path, *options])
    assert stored(spark, f"{output_dir}/result") == [(7, noon)]
