"""Tests for exact deduplication against a reference that groups by the full text."""

from __future__ import annotations

import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import length

from shoptrail.llm import jobs
from shoptrail.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import documents, sort_rows, build_edge_case_rows
from tests.support import assert_results_equal, get_data_dir, capture_physical_plans

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def expected(rows: list[tuple], select_id) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    results = []
    for ids in groups.values():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        results += [
            (doc_id, keep_id, len(ids), n == ids.index(keep_id))
            for n, doc_id in enumerate(ids)
        ]
    return sort_rows(results)


@pytest.mark.parametrize("pick", [min, max])
def test_edge_case_rows_match_reference(spark, no_broadcasts, pick):
    rows = [
        *build_edge_case_rows(),
        (7, "Äpfel UND"),
        (8, "äpfel und"),
        (9, "Äpfel und"),
    ]
    result_df = find_exact_duplicates(documents(spark, rows), keep_largest=pick is max)
    assert sort_rows(result_df.select(DEDUP_COLUMNS).collect()) == expected(rows, pick)


def test_hash_collisions_do_not_merge_distinct_texts_in_any_round(spark):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 50}") for n in range(600)]
    result_df = find_exact_duplicates(
        documents(spark, rows, 11), fan_in=2, digest=lambda text: length(text) % 2
    )
    assert sort_rows(result_df.select(DEDUP_COLUMNS).collect()) == expected(rows, min)


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = documents(spark, build_edge_case_rows())
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_ids = [
        (doc_id,)
        for doc_id, _, _, is_kept in expected(build_edge_case_rows(), min)
        if is_kept
    ]
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(expected_ids)


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference_sql_without_python_udfs(spark):
    data_dir, results = get_data_dir("sf0.01"), []
    plans = capture_physical_plans(
        spark, lambda: results.append(jobs.exact_copies(spark, data_dir).toArrow())
    )
    assert "Window" in plans and not re.search(
        "EvalPython|InArrow|InPandas|ExistingRDD", plans
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected_table = connection.sql(
            jobs.load_reference_sql(jobs.exact_copies)
        ).to_arrow_table()
    assert_results_equal(results[0], expected_table)
