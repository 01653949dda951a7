"""Test every job against its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from shoptrail import catalog
from tests.support import DatasetBuilder, assert_matches_sql, get_data_dir

JOBS = catalog.discover_queries()
CASES = [(data, name) for data in ("sf0.001", "awkward", "empty") for name in JOBS]


@pytest.fixture(scope="module")
def folders(awkward_shop, tmp_path_factory) -> dict[str, str]:
    empty_dir = DatasetBuilder(tmp_path_factory.mktemp("empty")).path
    return {
        "sf0.001": get_data_dir("sf0.001"),
        "awkward": awkward_shop,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a (rows, plan) future per selected case. Jobs are small, so four run concurrently."""

    def run_job(data: str, name: str) -> tuple[pa.Table, str]:
        result = JOBS[name](spark, folders[data])
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    selected = [item for item in request.session.items if item.module is request.module]
    test_params = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(4)
    yield {
        (params["data"], params["name"]): pool.submit(run_job, **params)
        for params in test_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_job_avoids_slow_operators_and_matches_reference_sql(
    outcomes, folders, data, name
):
    rows, plan = outcomes[data, name].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    if catalog.load_reference_sql(JOBS[name]):
        assert_matches_sql(JOBS[name], rows, folders[data])
