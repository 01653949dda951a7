"""Tests for URL rules and learned templates, using synthetic URLs."""

from __future__ import annotations

import re

import duckdb
from pyspark.sql.functions import col

from shoptrail.llm import jobs
from shoptrail.llm.url_filter import TemplateTree, filter_urls
from tests.llm.corpus import sort_rows, with_conflicting_columns
from tests.support import (
    assert_results_equal,
    get_data_dir,
    make_dataframe,
    capture_physical_plans,
)

PAGES_SCHEMA = "page_id bigint, url string, label boolean"


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    long_path = "/x" * 20_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "HTTP://M.Example.NET/en/a?b=/#c",
            "m.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?x=/y", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("a://net/b://c", "net", "/b://c", "net/", "block"),
        ("http://Ä.ORG/fr/\nx", "Ä.org", "/fr/\nx", "org/fr/", "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (f"http://a.net{long_path}", "a.net", long_path, "net/", "block"),
    ]
    cases = [
        (None, *cases[3]),
        (4, *cases[4]),
        *[(n, *case) for n, case in enumerate(cases)],
    ]
    pages = with_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, [case[:2] for case in cases])
    )
    actual = filter_urls(
        pages, jobs.URL_RULES, tree=TemplateTree(max_depth=2)
    ).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        (n, *rest) for n, _, *rest in cases
    )


def test_templates_generalise_merge_and_reject(spark, no_broadcasts):
    labelled = [
        *[(f"a.test/ads/user-{chr(97 + n)}/{n}", True) for n in range(6)],
        *[(f"a.test/promo/user-{chr(97 + n)}/{n}", True) for n in range(6)],
        *[(f"a.test/news/{n}.html", False) for n in range(30)],
        *[(f"a.test/forum/{n}", n % 2 == 0) for n in range(40)],
        *[(f"b.test/ads/user-{chr(97 + n)}/{n}", True) for n in range(3)],
    ]
    unseen = {
        "a.test/promo/user-z/99": ("/{ads..promo}/*/{n}", 13 / 14, "block"),
        "a.test/news/777.html": ("/news/{n}.html", 1 / 32, "allow"),
        "a.test/forum/777": ("/forum/{n}", 0.5, "allow"),
        "a.test/about": ("/*", 0.5, "allow"),
        "b.test/ads/user-z/99": ("/*/*/*", 0.8, "allow"),
        **{f"c.test/{n:x}{'f' * 20}": ("/{id}", 0.5, "allow") for n in range(10, 15)},
    }
    rows = [(n, f"https://{url}", label) for n, (url, label) in enumerate(labelled)]
    rows += [(-1, f"https://{url}", None) for url in unseen]
    actual = filter_urls(
        make_dataframe(spark, PAGES_SCHEMA, rows), unwanted=col("label")
    ).where("page_id = -1")
    assert {
        r.host + r.path: (r.template, r.purity, r.verdict) for r in actual.collect()
    } == unseen


def test_templates_keep_deep_segments_that_can_affect_verdict(spark, no_broadcasts):
    prefix = "/a/b/c/d/e/f/g/h"
    long_path = "/x" * 2000
    cases = [
        ("ninth.test", "/ads", True, "/ads", "block"),
        ("ninth.test", "/news/world", False, "/news/**", "allow"),
        ("ninth.test", "", False, "", "allow"),
        ("far.test", f"{long_path}/ads", True, f"{long_path}/ads", "block"),
        (
            "far.test",
            f"{long_path}/forum/spam",
            True,
            f"{long_path}/forum/spam",
            "block",
        ),
        (
            "far.test",
            f"{long_path}/forum/help",
            False,
            f"{long_path}/forum/help",
            "allow",
        ),
        ("far.test", f"{long_path}/forum", False, f"{long_path}/forum", "allow"),
        ("partly.test", "/ads", True, "/ads", "block"),
        ("partly.test", "/news", None, "/news", "allow"),
        ("clean.test", "/news", False, "/**", "allow"),
        ("clean.test", long_path, False, "/**", "allow"),
        ("alike.test", long_path, True, "/**", "allow"),
        ("alike.test", long_path, False, "/**", "allow"),
    ]
    rows = [
        (n, f"https://{case[0]}{prefix}{case[1]}", case[2])
        for n, case in enumerate(cases)
    ]
    actual = filter_urls(
        make_dataframe(spark, PAGES_SCHEMA, rows * 10), unwanted=col("label")
    ).collect()
    expected = [
        (n, verdict, prefix + suffix) for n, (*_, suffix, verdict) in enumerate(cases)
    ]
    assert sort_rows((r.page_id, r.verdict, r.template) for r in actual) == sort_rows(
        expected * 10
    )


def test_empty_input(spark):
    assert (
        filter_urls(make_dataframe(spark, PAGES_SCHEMA, []), jobs.URL_RULES).count()
        == 0
    )


def test_job_rules_match_reference_sql_without_python_udfs(spark):
    data_dir, results = get_data_dir("sf0.1"), []
    plans = capture_physical_plans(
        spark, lambda: results.append(jobs.url_verdicts(spark, data_dir).toArrow())
    )
    assert "Window" in plans and not re.search(
        "EvalPython|InArrow|InPandas|ExistingRDD", plans
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        connection.register("found", results[0])
        actual_sql = """SELECT page_id, host, path, rule, if(rule IS NULL, NULL, verdict) AS verdict
            FROM found"""
        assert_results_equal(
            connection.sql(actual_sql).to_arrow_table(),
            connection.sql(jobs.RULE_VERDICTS_SQL).to_arrow_table(),
        )
