"""Tests for ranking and next-row lookups across range partitions, and for the graph algorithms."""

from __future__ import annotations

import random
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.support import assert_same_rows, create_dataframe, overridden
from tillwise.operators.graph import communities, connected_components, page_rank
from tillwise.operators.ordering import with_next, with_rank, with_running_total

EDGE_SCHEMA = "a bigint, b bigint, weight bigint"


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that small tables keep multiple range partitions."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_rank_and_running_total(spark, many_ranges):
    rows = [(i, i * 7 % 5) for i in range(200)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    order_by = [desc("count"), "id"]
    ranked_df = with_rank(
        create_dataframe(spark, rows, "id bigint, count bigint"), order_by
    )
    totals = accumulate(count for _, count in sorted_rows)
    assert_same_rows(
        with_running_total(ranked_df, order_by, col("count"), "total").collect(),
        [
            (*row, rank, total)
            for rank, (row, total) in enumerate(zip(sorted_rows, totals), 1)
        ],
    )


@pytest.mark.parametrize("n_rows", [3, 300])
def test_with_next_handles_key_spanning_partitions(spark, many_ranges, n_rows):
    rows = sorted((5 if i % 3 else i, i // 10, i) for i in range(n_rows))
    result_df = with_next(
        create_dataframe(spark, rows, "key bigint, day bigint, id bigint"),
        "key",
        ["day", "id"],
        "id",
        "next",
    )
    expected = [
        (*row, next_row[2] if next_row[0] == row[0] else None)
        for row, next_row in pairwise([*rows, (None,) * 3])
    ]
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(0).sample(range(1000, 1300), 300)
    edges = [(*sorted(pair), 1) for pair in pairwise(chain)] + [
        (leaf, 99, 1) for leaf in range(-5, 40)
    ]
    actual = dict(
        connected_components(create_dataframe(spark, edges, EDGE_SCHEMA)).collect()
    )
    assert actual == dict.fromkeys(chain, 1000) | dict.fromkeys(
        [*range(-5, 40), 99], -5
    )


def test_very_long_chain_does_not_stall_query_planner(spark):
    components_df = connected_components(
        spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert components_df.groupBy("component").count().collect() == [(0, 50_001)]


def test_page_rank_matches_exact_solution(spark):
    # Star and path graphs are bipartite, which is the worst case for convergence.
    edges = [(0, leaf, leaf) for leaf in range(1, 20)] + [
        (node, node + 1, 2) for node in range(20, 39)
    ]
    weights = np.zeros((40, 40))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.linalg.solve(
        np.eye(40) - 0.85 * weights / weights.sum(axis=0), np.full(40, 0.15 / 40)
    )
    actual = (
        page_rank(create_dataframe(spark, edges, EDGE_SCHEMA), 0.85, 1e-6)
        .orderBy("item")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-5)
    assert [row.n_links for row in actual] == list((weights > 0).sum(axis=0))


def test_communities_match_cliques_in_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 24, 6)]
    edges = [
        (a, b, 5 if a // 2 == b // 2 else 4)
        for clique in cliques
        for a, b in combinations(clique, 2)
    ]
    edges += [(5, 6, 1), (11, 12, 1), (17, 18, 1), (0, 23, 1)]
    actual = dict(
        communities(create_dataframe(spark, edges, EDGE_SCHEMA), min_gain=0).collect()
    )
    assert actual == {node: clique[0] for clique in cliques for node in clique}
