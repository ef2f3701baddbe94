"""Test shuffle-loss recovery for jobs that number rows, sample range boundaries or drop temporary tables."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, losing_shuffles
from tillwise.llm import queries


@pytest.mark.parametrize(
    "job",
    [
        queries.balanced_shards,
        queries.packed_sequences,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.web_archive,
        queries.dataset_manifest,
        queries.ranked_search,
        queries.nearest_neighbours,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_shop, job):
    expected = job(spark, small_shop).collect()
    with losing_shuffles(spark) as shuffle_losses:
        actual = job(spark, small_shop).collect()
    assert shuffle_losses
    assert_same_rows(actual, expected)
