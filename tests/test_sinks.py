"""Test that sink writes are atomic and idempotent, and never delete files they did not create."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from shoptrail.sinks import folder_store, open_store
from shoptrail.sinks.database import Database
from shoptrail.sinks.folders import AppendFolder
from shoptrail.sinks.reports import JobRun
from shoptrail.sinks.serving import ServingTable, Store
from tests.support import at, make_dataframe, collect_sorted_rows

COUNTS_TABLE = ServingTable(
    "counts", "day string, ad bigint, clicks bigint", ("day", "ad"), "day"
)
OTHER_TABLE = ServingTable("other", COUNTS_TABLE.schema, COUNTS_TABLE.key)
MONDAY, TUESDAY = "2020-12-28", "2020-12-29"
INITIAL_ROWS = [(MONDAY, 1, 3), (MONDAY, 2, 8), (TUESDAY, 1, 4), ("some day", 1, 1)]
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture(params=["folders", "database"])
def database(request, spark) -> Database | None:
    return Database.for_session(spark) if request.param == "database" else None


@pytest.fixture
def counts(spark):
    return lambda *rows: make_dataframe(spark, COUNTS_TABLE.schema, rows)


@pytest.fixture
def store(spark, output_dir, database, counts) -> Store:
    store = open_store(spark, output_dir, database)
    store.apply("opening", [COUNTS_TABLE.append(counts(*INITIAL_ROWS))])
    return store


def inject_write_failure(df):
    return df.repartition(1).withColumn("clicks", raise_error("no disk").cast("long"))


def test_add_applies_batch_exactly_once(store, counts):
    edit = COUNTS_TABLE.add(
        counts((MONDAY, 1, 2), (MONDAY, 2**40, 1), ("some day", 1, 1))
    )
    assert [store.apply("feed", [edit]), store.apply("feed", [edit])] == [True, False]
    expected = [
        (MONDAY, 1, 5),
        INITIAL_ROWS[1],
        (MONDAY, 2**40, 1),
        INITIAL_ROWS[2],
        ("some day", 1, 2),
    ]
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == expected


def test_overwrite_upserts_and_preserves_other_keys(store, counts):
    store.apply(
        "feed", [COUNTS_TABLE.overwrite(counts((MONDAY, 1, 2), (MONDAY, 0, 1)))]
    )
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [
        (MONDAY, 0, 1),
        (MONDAY, 1, 2),
        *INITIAL_ROWS[1:],
    ]


def test_replace_groups_deletes_stale_rows(store, counts):
    store.apply(
        "feed",
        [COUNTS_TABLE.replace_groups(counts((MONDAY, 2, 1), (MONDAY, 4, 1)), ["day"])],
    )
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [
        (MONDAY, 2, 1),
        (MONDAY, 4, 1),
        *INITIAL_ROWS[2:],
    ]
    assert collect_sorted_rows(store.read(COUNTS_TABLE, [TUESDAY])) == [INITIAL_ROWS[2]]
    store.apply("feed", [COUNTS_TABLE.replace_all(counts())], batch_no=1)
    assert store.read(COUNTS_TABLE).isEmpty()


def test_failed_batch_leaves_tables_unchanged(
    spark, output_dir, database, store, counts
):
    valid_df = counts((MONDAY, 1, 2))
    with pytest.raises(SPARK_ERRORS, match="no disk"):
        store.apply(
            "feed",
            [
                COUNTS_TABLE.add(valid_df),
                OTHER_TABLE.append(inject_write_failure(valid_df)),
            ],
        )
    reopened = open_store(spark, output_dir, database)
    assert collect_sorted_rows(reopened.read(COUNTS_TABLE)) == INITIAL_ROWS
    assert reopened.applied() == {"opening": 0}


def test_batch_writes_only_affected_day_partitions(spark, output_dir, counts):
    store = open_store(spark, output_dir)
    store.apply("opening", [COUNTS_TABLE.append(counts(*INITIAL_ROWS))])
    files_before = set(store.read(COUNTS_TABLE).inputFiles())
    store.apply("feed", [COUNTS_TABLE.add(counts((MONDAY, 1, 2)))])
    assert all(
        MONDAY in file
        for file in files_before ^ set(store.read(COUNTS_TABLE).inputFiles())
    )


def test_mixed_edits_match_in_place_updates(spark, output_dir, counts, monkeypatch):
    monkeypatch.setattr(folder_store, "MAX_WRITES_PER_DAY", 2)
    rng, store, expected = Random(5), open_store(spark, output_dir), {}
    keys = [(day, ad) for day in (MONDAY, TUESDAY) for ad in range(3)]
    for batch, operation in enumerate(
        "add add set add drop add add add group add set add".split()
    ):
        updates = {key: rng.randrange(1, 9) for key in rng.sample(keys, 2)}
        df = counts(*[(*key, clicks) for key, clicks in updates.items()])
        if operation == "add":
            edit = COUNTS_TABLE.add(df)
            expected |= {
                key: expected.get(key, 0) + clicks for key, clicks in updates.items()
            }
        elif operation == "set":
            edit, expected = COUNTS_TABLE.overwrite(df), expected | updates
        elif operation == "drop":
            edit = COUNTS_TABLE.swap(df, counts())
            expected = {
                key: clicks for key, clicks in expected.items() if key not in updates
            }
        else:
            edit, days = COUNTS_TABLE.replace_groups(df, ["day"]), {
                day for day, _ in updates
            }
            expected = {
                key: n for key, n in expected.items() if key[0] not in days
            } | updates
        store.apply("feed", [edit], batch)
        assert collect_sorted_rows(store.read(COUNTS_TABLE)) == sorted(
            (*key, n) for key, n in expected.items()
        )
    store.compact(COUNTS_TABLE)
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == sorted(
        (*key, n) for key, n in expected.items()
    )
    assert len(store.read(COUNTS_TABLE).inputFiles()) == 2


def test_supports_long_string_keys(store, counts):
    prefix = "省" * 300
    store.apply(
        "feed", [OTHER_TABLE.add(counts((f"{prefix}a", 1, 2), (f"{prefix}A", 1, 1)))]
    )
    store.apply("feed", [OTHER_TABLE.add(counts((f"{prefix}a", 1, 3)))], batch_no=1)
    assert collect_sorted_rows(store.read(OTHER_TABLE)) == [
        (f"{prefix}A", 1, 1),
        (f"{prefix}a", 1, 5),
    ]


def test_cleanup_deletes_only_files_from_current_run(
    spark, output_dir, counts, monkeypatch
):
    monkeypatch.setattr(folder_store, "MAX_WRITES_PER_DAY", 2)
    monkeypatch.setattr(folder_store, "COMMITS_RETAINED", 1)
    open_store(spark, output_dir).apply(
        "opening", [COUNTS_TABLE.append(counts((MONDAY, 0, 1)))]
    )
    existing_paths = set(Path(output_dir).rglob("*"))
    store = open_store(spark, output_dir)
    for batch in range(1, 8):
        store.apply("feed", [COUNTS_TABLE.append(counts((MONDAY, batch, 1)))], batch)
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [
        (MONDAY, ad, 1) for ad in range(8)
    ]
    assert all(path.exists() for path in existing_paths)
    assert len(list(Path(output_dir, COUNTS_TABLE.name).iterdir())) <= 4


def test_failed_append_is_not_visible_and_can_be_retried(spark, output_dir, counts):
    folder = AppendFolder(spark, output_dir)
    folder.append("first", counts(INITIAL_ROWS[0]))
    with pytest.raises(SPARK_ERRORS, match="no disk"):
        folder.append("second", inject_write_failure(counts(INITIAL_ROWS[1])))
    assert collect_sorted_rows(folder.read(COUNTS_TABLE.schema)) == INITIAL_ROWS[:1]
    folder.append("second", counts(INITIAL_ROWS[1]))
    assert collect_sorted_rows(folder.read(COUNTS_TABLE.schema)) == INITIAL_ROWS[:2]


def test_reports_are_written_once_per_task_id_and_round_trip(
    spark, output_dir, database
):
    schema = "id bigint, name string, seen timestamp"
    rows = [
        (1, None, None),
        (2**62 + 1, "哈尔滨 '😀' " * 500, at("2020-12-28 23:59:59.001")),
    ]
    for task_id in ("a/'1'*", "b", "b"):
        run = JobRun(spark, output_dir, task_id, database)
        assert (
            collect_sorted_rows(
                run.report("history", make_dataframe(spark, schema, rows))
            )
            == rows
        )
    reader = spark.read.option("recursiveFileLookup", True)
    history = (
        database.read("history")
        if database
        else reader.parquet(f"{output_dir}/history")
    )
    assert collect_sorted_rows(history) == [
        (task_id, *row) for task_id in ("a/'1'*", "b") for row in rows
    ]


def test_database_errors_propagate_and_roll_back_transaction(spark, counts):
    database = Database.for_session(spark)
    JobRun(spark, task_id="first", database=database).report(
        "history", counts(*INITIAL_ROWS)
    )
    with pytest.raises(
        SPARK_ERRORS, match="(?i)missing"
    ), database.transaction() as execute:
        execute("DELETE FROM history")
        execute("DELETE FROM missing")
    assert database.read("history").count() == len(INITIAL_ROWS)


def test_duplicates_from_task_retry_do_not_reach_target_table(
    spark, counts, monkeypatch
):
    database = Database.for_session(spark)
    original_load = Database._load
    pending_duplicates = [1]

    def load_with_duplicate(self, table, rows, key):
        should_duplicate = (
            table.startswith("staging")
            and pending_duplicates
            and pending_duplicates.pop()
        )
        original_load(
            self, table, rows.union(rows.limit(1)) if should_duplicate else rows, key
        )

    monkeypatch.setattr(Database, "_load", load_with_duplicate)
    assert (
        collect_sorted_rows(
            JobRun(spark, database=database).report("history", counts(*INITIAL_ROWS))
        )
        == INITIAL_ROWS
    )
    assert not pending_duplicates
