"""Test graph-based nearest neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import add_conflicting_columns
from tests.support import create_dataframe
from tillwise.llm import neighbours
from tillwise.llm.arrays import to_list_array
from tillwise.llm.graph_cells import NODE_MASK
from tillwise.llm.neighbours import build_graph, exact_neighbours, search_graph
from tillwise.llm.queries import nearest_neighbours


@pytest.fixture
def graph_only(monkeypatch):
    """Fail the test if graph search falls back to exact search."""
    monkeypatch.delattr(neighbours, "_exact")


@pytest.fixture
def visits(monkeypatch):
    """Record the number of query rows routed to cells at each search step."""
    counts, original_meet = [], neighbours._meet

    def meet_spy(nodes, probes, *args, **kwargs):
        if "beam" in probes.columns:
            counts.append(probes.count())
        return original_meet(nodes, probes, *args, **kwargs)

    monkeypatch.setattr(neighbours, "_meet", meet_spy)
    return counts


def brute_force_neighbours(vectors, query_stride):
    scores = vectors[::query_stride] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), query_stride)] = -np.inf
    return scores, np.argsort(-scores)[:, :20]


def embeddings(spark, rows, element_type="float"):
    return add_conflicting_columns(
        create_dataframe(
            spark, rows, f"vec_id long, embedding array<{element_type}>"
        ).repartition(3)
    )


@pytest.mark.parametrize("clusters", [0, 40])
def test_recall_across_multiple_cells(spark, graph_only, visits, clusters):
    rng = np.random.default_rng(clusters)
    vectors = rng.normal(size=(6000, 24)) * rng.uniform(0.5, 1.5, (6000, 1))
    if clusters:
        vectors += (
            3 * rng.normal(size=(clusters, 24))[rng.integers(clusters, size=6000)]
        )
    df = embeddings(spark, list(enumerate(vectors.tolist())), "double")
    graph = build_graph(df, cell_size=300)
    actual = search_graph(graph, df.where("vec_id % 50 = 0"), beam=64).collect()
    scores, expected = brute_force_neighbours(vectors, 50)
    assert graph.nodes.count() == 6000 and len(actual) == 120 * 20
    assert (
        np.mean([row.vec_id in expected[row.query_id // 50] for row in actual]) >= 0.95
    )
    assert all(
        math.isclose(row.score, scores[row.query_id // 50, row.vec_id], rel_tol=1e-12)
        for row in actual
    )
    assert not clusters or max(visits) < 120 * graph.layout.cells / 3


def test_job_recall_on_large_high_dimensional_dataset(spark, graph_only, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(30_000, 256)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = pa.table(
        {
            "vec_id": range(30_000),
            "embedding": to_list_array(vectors.ravel(), np.full(30_000, 256)),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet", row_group_size=4000)
    actual, (_, expected) = nearest_neighbours(
        spark, str(tmp_path)
    ).collect(), brute_force_neighbours(vectors, 20)
    assert (
        len(actual) == expected.size
        and np.mean([row.vec_id in expected[row.query_id // 20] for row in actual])
        >= 0.94
    )


def test_descent_finds_true_neighbours_across_cells(spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = build_graph(
        embeddings(spark, list(enumerate(vectors.tolist()))), degree=10, settled=0.1
    )
    nodes = sorted(graph.nodes.collect(), key=lambda row: row.node)
    matrix = np.array([row.vector for row in nodes])
    expected = np.argsort(-matrix @ matrix.T)[:, 1:11]
    adjacency = [
        {link & NODE_MASK for link in row.links} | set(row.far) for row in nodes
    ]
    is_found = np.array(
        [
            [node in actual_ids for node in expected_ids]
            for actual_ids, expected_ids in zip(adjacency, expected)
        ]
    )
    is_cross_cell = (
        expected // graph.layout.cell_size
        != np.arange(1500)[:, None] // graph.layout.cell_size
    )
    assert (
        is_found.mean() >= 0.9
        and is_found[is_cross_cell].mean() >= 0.8
        and is_cross_cell.mean() > 0.2
    )


def test_ties_duplicates_and_invalid_vectors(spark):
    valid = dict.fromkeys(range(100, 400), [1.0, 1.0]) | {
        1: [2.0, 0.0],
        2: [0.0, 2.0],
        3: [-1.0],
        4: [5.0, 1.0],
    }
    invalid = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf, 1.0]),
    ]
    df = embeddings(
        spark, [*valid.items(), *invalid, (None, [9.0, 9.0]), (1, valid[1])]
    )
    queries_df = df.where("vec_id IS NULL OR vec_id <= 100 OR vec_id = 399")

    def rank_neighbours(query_id):
        scores = {
            vec_id: sum(a * b for a, b in zip(valid[query_id], valid[vec_id]))
            for vec_id in valid
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:6]
        return [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]

    for result_df in (
        search_graph(build_graph(df, 6), queries_df, 6),
        exact_neighbours(df, queries_df, 6, cell_size=2),
    ):
        assert sorted(result_df.collect()) == [
            row
            for query_id in (1, 2, 3, 4, 100, 399)
            for row in rank_neighbours(query_id)
        ]


def test_splits_skewed_cell_across_tasks_and_falls_back_to_exact_search(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(neighbours, "VISITORS_PER_NODE", 0.1)
    vectors = np.random.default_rng(4).normal(size=(600, 8)) * 1e100
    df = embeddings(spark, list(enumerate(vectors.tolist())), "double")
    result_df = search_graph(
        build_graph(df, degree=2, settled=1),
        df.where("vec_id % 5 = 0"),
        recall=2,
        beam=600,
    )
    assert [
        row.vec_id for row in sorted(result_df.collect())
    ] == brute_force_neighbours(vectors, 5)[1].ravel().tolist()


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_than_k_candidates(spark, count):
    df = embeddings(spark, [(vec_id, [1.0, vec_id]) for vec_id in range(count)])
    assert len(search_graph(build_graph(df), df).collect()) == count * (count - 1)
