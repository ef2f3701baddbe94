"""Run every job end to end on edge-case data and empty tables, comparing with its reference SQL where available."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, connect_duckdb
from tillwise.crosscheck import get_job_sql
from tillwise.jobs import get_all_jobs

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]
# DuckDB-to-Spark mapping for types whose names differ.
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def to_spark_type(dtype: str) -> str:
    return (
        f"array<{to_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else SPARK_TYPES.get(dtype, dtype.lower())
    )


@pytest.fixture(scope="module")
def outcome(spark, request):
    """Yield a function that returns a job's dtypes and rows for a shop dataset.

    The selected test cases run concurrently because most of their time is spent on query planning.
    """

    def run_job(name, data_dir):
        df = JOBS[name](spark, data_dir)
        return df.dtypes, df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {
        (case["name"], case["shop"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["shop"])
        )
        for case in cases
    }
    yield lambda name, shop: futures[name, shop].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("shop", ["odd_shop", "empty_shop"])
def test_job_matches_reference_sql(outcome, request, name, shop):
    dtypes, rows = outcome(name, shop)
    expected = connect_duckdb(request.getfixturevalue(shop)).sql(
        get_job_sql(JOBS[name])
    )
    assert dtypes == [
        (column, to_spark_type(str(dtype)))
        for column, dtype in zip(expected.columns, expected.types)
    ]
    assert rows or shop == "empty_shop"
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
@pytest.mark.parametrize("shop", ["odd_shop", "empty_shop"])
def test_job_without_sql_has_results_only_if_there_are_orders(outcome, name, shop):
    _, rows = outcome(name, shop)
    empty_result = [("[]",)] if name == "growth_top_json" else []
    assert (rows == empty_result) == (shop == "empty_shop")
