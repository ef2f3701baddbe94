"""Test that job results match their reference SQL."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql
from tillwise.crosscheck import get_job_sql
from tillwise.llm import queries


@pytest.mark.parametrize(
    "job",
    [
        queries.benchmark_overlap,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.boilerplate_lines,
        queries.ranked_search,
    ],
)
def test_job_matches_reference_sql(spark, medium_shop, job):
    assert_matches_sql(job(spark, medium_shop), medium_shop, get_job_sql(job))
