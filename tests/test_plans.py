"""Test how jobs execute on Spark: scan pushdown, shuffles and skew handling."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from shoptrail import workspace
from shoptrail.analysis import pages, search, sessions
from shoptrail.files import HadoopPath
from shoptrail.operators import overlaps
from shoptrail.plans import inputs
from shoptrail.plans.sessions.jobs import segment_top_categories, session_analysis_job
from shoptrail.plans.task_queue import jobs as task_jobs
from shoptrail.sources.tables import ACTIONS, CITIES, PRODUCTS, TASKS, USERS
from shoptrail.tasks import DEFAULT_TASK
from tests.support import (
    action,
    get_data_dir,
    capture_physical_plans,
    collect_sorted_rows,
)

DATA_DIR = get_data_dir("sf0.001")


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def as_on_large_tables(settings) -> None:
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def test_scans_push_down_filters_and_prune_columns(spark):
    plan = get_executed_plan(segment_top_categories(spark, DATA_DIR))
    assert "LessThanOrEqual(action_date,2020-12-30)" in plan
    assert "GreaterThanOrEqual(age,20)" in plan
    assert "search_keyword" not in plan and "product" not in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "analysis",
    [
        pages.page_moves,
        lambda actions: search.attribute_clicks_to_keywords(
            actions, "click_product_id"
        ),
    ],
    ids=["following", "as of"],
)
def test_timelines_scan_log_once_and_stay_in_jvm(spark, analysis):
    plan = get_executed_plan(analysis(inputs.actions(spark, DATA_DIR)))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_page_moves_shuffles_and_sorts_log_once(spark):
    plan = get_executed_plan(pages.page_moves(inputs.actions(spark, DATA_DIR)))
    exchanges = re.findall(r"- Exchange hashpartitioning\((.*)\), (\w+)", plan)
    assert [origin for _, origin in exchanges].count("REPARTITION_BY_COL") == 1
    # The other two exchanges shuffle only one row per slice: by session, then back by slice.
    assert len(exchanges) == 3 and not any("action_time" in key for key, _ in exchanges)
    assert len(re.findall(r"Sort \[.*action_time", plan)) == 1
    assert len(re.findall(r"Window \[.*lead\(", plan)) == 1


@pytest.mark.parametrize(
    "job",
    [
        task_jobs.task_session_segments,
        task_jobs.task_top_categories,
        task_jobs.task_page_conversion,
        session_analysis_job,
    ],
)
def test_job_pushes_down_date_filter_and_scans_log_at_most_twice(
    spark, shop, settings, job
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "10m",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    settings({"spark.sql.adaptive.enabled": "false"})
    tasks = [
        json.dumps(
            {
                "startDate": day,
                "endDate": day,
                "keywords": "tea",
                "targetPageFlow": "1,2",
            }
        )
        for day in ("2020-12-01", "2020-12-30")
    ]
    shop.add(TASKS, enumerate(tasks)).add(ACTIONS, [action("s", "2020-12-01 9:00:00")])
    plans = capture_physical_plans(spark, lambda: job(spark, shop.path).collect())
    scans = re.findall(r"FileScan.*user_visit_action\.parquet.*", plans)
    assert 1 <= len(scans) <= 2
    assert all("LessThanOrEqual(action_date,2020-12-30)" in scan for scan in scans)


@pytest.mark.parametrize(
    "analysis",
    [
        pages.page_moves,
        lambda actions: search.attribute_clicks_to_keywords(actions, "page_id"),
        lambda actions: sessions.get_session_actions(
            actions, sessions.summarize_sessions(actions)
        ),
    ],
    ids=["following", "as of", "join"],
)
def test_single_session_log_is_spread_across_partitions(spark, analysis):
    actions = spark.range(200_000).selectExpr(
        "'robot' AS session_id",
        "1 AS user_id",
        "timestamp_seconds(id * 15) AS action_time",
        "id % 7 AS page_id",
        "IF(id = 0, 'tea', NULL) AS search_keyword",
    )
    partition_ids = (
        analysis(actions).withColumn("task", spark_partition_id()).toPandas()["task"]
    )
    assert len(partition_ids) == 200_000
    assert partition_ids.value_counts(normalize=True).max() < 0.2


def get_max_partition_share(df: DataFrame) -> float:
    partition_ids = df.select(spark_partition_id().alias("task")).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


def test_one_second_burst_is_spread_across_partitions(spark):
    actions = spark.range(0, 20_000, numPartitions=64).selectExpr(
        "IF(id % 10 = 0, string(id), 'robot') AS session_id",
        "1 AS user_id",
        "timestamp_seconds(0) AS action_time",
    )
    joined = sessions.get_session_actions(actions, sessions.summarize_sessions(actions))
    assert joined.count() == 20_000
    assert get_max_partition_share(joined) < 0.3


@pytest.mark.parametrize(
    "analysis",
    [
        lambda actions, users: sessions.join_user_profiles(
            sessions.summarize_sessions(actions), users
        ),
        lambda actions, users: sessions.segment(actions, users, DEFAULT_TASK),
    ],
    ids=["profile", "segment"],
)
def test_single_user_sessions_are_spread_across_partitions(spark, shop, analysis):
    users = USERS.read(spark, shop.add(USERS, [{"user_id": 1, "age": 35}]).path)
    actions = spark.range(20_000).selectExpr(
        "string(id) AS session_id",
        "least(id, 1) AS user_id",
        "timestamp_seconds(0) AS action_time",
    )
    joined = analysis(actions, users)
    assert joined.count() == 19_999
    assert get_max_partition_share(joined) < 0.5


def test_hot_item_pairs_are_spread_across_partitions(spark):
    members = spark.range(1, 5001).selectExpr(
        "id AS group", "explode(array(id, 9999)) AS item", "1 AS weight"
    )
    pairs = overlaps.find_frequent_pairs(members, min_shared=1)
    assert pairs.where("item_b = 9999 AND total_b = 5000").count() == 5000
    assert get_max_partition_share(pairs) < 0.5


def test_materialize_writes_to_checkpoint_dir(spark):
    df = workspace.materialize(spark.range(3))
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_temp_tables_are_deleted_on_replace_and_exit(spark):
    def files_exist(df: DataFrame) -> bool:
        return all(HadoopPath(spark, file).exists() for file in df.inputFiles())

    with workspace.TempTables() as temp_tables:
        first = temp_tables.replace(spark.range(3))
        second = temp_tables.replace(first.where("id > 0"))
        assert collect_sorted_rows(second) == [(1,), (2,)] and not files_exist(first)
    assert not files_exist(second)


def test_new_temp_path_raises_on_cluster_without_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.shoptrail.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.new_temp_path(spark, "table")
