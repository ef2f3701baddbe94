"""Per-task operations on one cell (partition) of a nearest-neighbour graph: NN-Descent local joins and search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import to_list_array, mix64, concat_ranges, run_bounds
from tillwise.llm.regions import as_matrix, normalize_rows

# A link is packed into one integer that sorts by score: quantised score in the high bits, node id in the low bits.
SCORE_BITS = 20
NODE_BITS = 63 - SCORE_BITS
NODE_MASK = (1 << NODE_BITS) - 1
# Within a task, a candidate link also encodes the node it would update, and both endpoints are row indices.
ROW_BITS = 21
# Candidate links kept per node in each local join. A node takes part in dozens of local joins per pass.
SAMPLES_PER_LOCAL_JOIN = 8
LOCAL_JOINS_PER_STEP = 128
QUERIES_PER_STEP = 128
EXPANSIONS_PER_STEP = 4


@dataclass(frozen=True)
class GraphLayout:
    """Graph parameters shared by all cells. Nodes are range-partitioned into cells of ``cell_size``.

    ``width`` is the maximum vector dimension and ``largest`` is the maximum absolute value of any component.
    """

    nodes: int
    cell_size: int
    degree: int
    width: int
    largest: float

    @property
    def cells(self) -> int:
        return max(-(-self.nodes // self.cell_size), 1)

    def single(self, matrix: np.ndarray) -> np.ndarray:
        """Cast vectors to float32, scaled so products cannot overflow. For candidate selection, not final scores."""
        return (matrix / self.largest).astype(np.float32)


def local_join(
    layout: GraphLayout, residents: pa.RecordBatch, guests: pa.RecordBatch, seed: int
) -> pa.Table:
    """Return ``(node, near_offers, far_offers)``: each node's top candidate links that outscore its worst link.

    ``residents`` are this cell's nodes and ``guests`` are nodes from other cells. Each resident is the pivot of a
    pairwise comparison of its neighbours and as many reverse neighbours, sampled from the residents and from the
    guests that list it in ``entries``. If there are no links yet, neighbours are initialised at random.
    """
    n_local = len(residents)
    degree = layout.degree
    rng = np.random.default_rng(seed)
    rows = pa.concat_batches(
        [side.select(["node", "vector", "worst_far"]) for side in (residents, guests)]
    )
    node_ids = rows["node"].to_numpy()
    vectors = layout.single(as_matrix(rows["vector"], layout.width))
    pivot, neighbour = _ends(residents["links"], layout)
    if not len(pivot):
        pivot = np.repeat(np.arange(n_local), degree)
        neighbour = rng.integers(n_local, size=n_local * degree)
    guest_idx, entry_point = _ends(guests["entries"], layout)
    is_one_way = ~np.isin(neighbour * n_local + pivot, pivot * n_local + neighbour)
    reverse_links = np.hstack(
        [[neighbour[is_one_way], pivot[is_one_way]], [entry_point, n_local + guest_idx]]
    )
    pairs = np.hstack(
        [
            [np.arange(n_local)] * 2,
            [pivot, neighbour],
            reverse_links[:, rng.permutation(reverse_links.shape[1])],
        ]
    )
    neighbourhoods = _pad_rows(*pairs, n_local, 2 * degree + 1)

    # A guest's intra-cell links are updated by the task for its own cell.
    worst_links = np.stack(
        [np.full(len(rows), np.iinfo(np.int64).max), rows["worst_far"].to_numpy()],
        axis=1,
    )
    worst_links[:n_local, 0] = residents["worst_near"].to_numpy()
    top_n, cell_ids, updates = (
        min(SAMPLES_PER_LOCAL_JOIN, 2 * degree),
        node_ids // layout.cell_size,
        [],
    )
    for batch in np.split(
        neighbourhoods, range(LOCAL_JOINS_PER_STEP, n_local, LOCAL_JOINS_PER_STEP)
    ):
        batch_vectors = vectors[batch]
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1).copy()
        scores[(batch[:, None, :] < 0) | (batch[:, None, :] == batch[:, :, None])] = (
            -np.inf
        )
        thresholds = np.maximum(
            np.partition(scores, -top_n)[:, :, -top_n], np.finfo(np.float32).min
        )
        join_idx, src, dst = (
            scores >= np.where(batch < 0, np.inf, thresholds)[:, :, None]
        ).nonzero()
        score, src, dst = (
            _to_sortable_ints(scores[join_idx, src, dst]),
            batch[join_idx, src],
            batch[join_idx, dst],
        )
        list_idx = 2 * src + (cell_ids[src] != cell_ids[dst])
        is_better = (score << NODE_BITS | node_ids[dst]) > worst_links.ravel()[list_idx]
        updates.append(((list_idx << SCORE_BITS | score) << ROW_BITS | dst)[is_better])

    updates = np.sort(np.concatenate(updates))
    updates = updates[run_bounds(updates)[:-1]]
    bounds = np.searchsorted(
        updates >> (SCORE_BITS + ROW_BITS), np.arange(2 * len(rows) + 1)
    )

    def select_top_links(kind: int) -> pa.ListArray:
        lengths = np.minimum(np.diff(bounds)[kind::2], degree)
        score, dst = np.divmod(
            updates[concat_ranges(bounds[kind + 1 :: 2] - lengths, lengths)],
            1 << ROW_BITS,
        )
        return to_list_array(
            score % (1 << SCORE_BITS) << NODE_BITS | node_ids[dst], lengths
        )

    return pa.table(
        {
            "node": node_ids,
            "near_offers": select_top_links(0),
            "far_offers": select_top_links(1),
        }
    )


def walk_cell(
    layout: GraphLayout, residents: pa.RecordBatch, queries: pa.RecordBatch, k: int
) -> pa.Table:
    """Run a beam search over the cell for each query, starting from its ``entries`` with width ``beam``."""
    cell = _Cell(layout, residents, k)
    adjacency = _build_adjacency(residents["links"], layout)
    vectors = layout.single(cell.vectors)
    # Use local hash minima as landmarks: every cluster, however isolated, has a node that hashes below its neighbours.
    hashes = mix64(residents["node"].to_numpy().view(np.uint64))
    is_local_min = ((adjacency < 0) | (hashes[adjacency] > hashes[:, None])).all(axis=1)
    landmarks = np.flatnonzero(is_local_min | (np.arange(len(residents)) < cell.enough))
    queries, results = queries.sort_by("beam"), []
    for batch in (
        queries[start : start + QUERIES_PER_STEP]
        for start in range(0, len(queries), QUERIES_PER_STEP)
    ):
        query_vectors, (query_idx, entry_point) = as_matrix(
            batch["vector"], layout.width
        ), _ends(batch["entries"], layout)
        entry_points = _deduplicate_within_rows(
            _pad_rows(query_idx, entry_point, len(batch), np.bincount(query_idx).max())
        )
        nodes = _beam_search(
            vectors,
            adjacency,
            landmarks,
            entry_points,
            normalize_rows(query_vectors),
            batch["beam"].to_numpy(),
            cell.enough,
        )
        results.append(cell.answers(batch, query_vectors, nodes[:, : 2 * cell.enough]))
    return pa.concat_tables(results)


def scan_cell(
    layout: GraphLayout, residents: pa.RecordBatch, queries: pa.RecordBatch, k: int
) -> pa.Table:
    """Run a brute-force search that scores every node in the cell against each query."""
    cell, results = _Cell(layout, residents, k), []
    id_order = np.argsort(cell.lowest_id, kind="stable")
    for batch in (
        queries[start : start + QUERIES_PER_STEP]
        for start in range(0, len(queries), QUERIES_PER_STEP)
    ):
        query_vectors = as_matrix(batch["vector"], layout.width)
        score_order = np.argsort(
            -(query_vectors @ cell.vectors.T)[:, id_order], kind="stable"
        )
        results.append(
            cell.answers(
                batch, query_vectors, id_order[score_order[:, : 2 * cell.enough]]
            )
        )
    return pa.concat_tables(results)


class _Cell:
    """A cell's original vectors and ids. The top ``enough`` nodes cover ``k`` ids, excluding the query's own."""

    def __init__(self, layout: GraphLayout, residents: pa.RecordBatch, k: int):
        self.rows = residents
        self.vectors = as_matrix(residents["vector"], layout.width)
        ids = residents["ids"].flatten().to_numpy()
        self.lowest_id = residents["ids"].values.to_numpy()[
            residents["ids"].offsets.to_numpy()[:-1]
        ]
        self.enough = min(k + 1 + len(ids) - len(np.unique(ids)), len(residents))
        self.rounding = 1e-12 * layout.largest

    def answers(
        self, queries: pa.RecordBatch, query_vectors: np.ndarray, nodes: np.ndarray
    ) -> pa.Table:
        """Return ``(query, vec_id, score, node, far)`` for each query's top ``nodes`` scoring at least ``floor``."""
        scores = np.where(
            nodes < 0,
            -np.inf,
            np.einsum("qd,qnd->qn", query_vectors, self.vectors[nodes]),
        )
        top_idx = np.lexsort((self.lowest_id[nodes], -scores, nodes < 0))[
            :, : self.enough
        ]
        nodes, scores = (
            np.take_along_axis(values, top_idx, axis=1) for values in (nodes, scores)
        )
        min_scores = queries["floor"].to_numpy() - self.rounding * np.abs(
            query_vectors
        ).sum(axis=1)
        query_idx, rank = (~(scores < min_scores[:, None])).nonzero()
        ids = self.rows["ids"].take(nodes[query_idx, rank])
        query_idx, rank = (
            values[ids.value_parent_indices().to_numpy()]
            for values in (query_idx, rank)
        )
        node_ids, far_links = (
            self.rows.select(["node", "far"]).take(nodes[query_idx, rank]).columns
        )
        matches = {
            "query": queries["query"].take(query_idx),
            "vec_id": ids.flatten(),
            "score": scores[query_idx, rank],
        }
        is_not_self = (
            queries["vec_id"].to_numpy()[query_idx] != matches["vec_id"].to_numpy()
        )
        return pa.table({**matches, "node": node_ids, "far": far_links}).filter(
            is_not_self
        )


def _beam_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    landmarks: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_widths: np.ndarray,
    min_results: int,
) -> np.ndarray:
    """Run a best-first search for a batch of queries until every node in each query's beam has been expanded.

    Returns at least ``min_results`` of the best visited nodes per query, by descending score and padded with -1.
    """
    rows = np.arange(len(queries))[:, None]
    nodes = np.tile(landmarks, (len(queries), 1))
    scores = np.einsum("qd,nd->qn", queries, vectors[landmarks])
    pending = np.ones(nodes.shape, bool)
    expansions = [entry_points]
    # The extra last column is a sentinel for the -1 padding.
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, landmarks] = visited[:, -1] = True
    while True:
        for candidates in expansions:
            is_new = ~visited[rows, candidates]
            new_scores = np.full(candidates.shape, -np.inf, np.float32)
            visited[rows, candidates] = True
            new_scores[is_new] = np.einsum(
                "nd,nd->n", queries[is_new.nonzero()[0]], vectors[candidates[is_new]]
            )
            nodes = np.hstack([nodes, np.where(is_new, candidates, -1)])
            scores = np.hstack([scores, new_scores])
            pending = np.hstack([pending, is_new])
        top_idx = np.argsort(-scores, kind="stable")[
            :, : max(beam_widths.max(), 2 * min_results)
        ]
        nodes = nodes[rows, top_idx]
        scores = scores[rows, top_idx]
        pending = pending[rows, top_idx] & (
            np.arange(top_idx.shape[1]) < beam_widths[:, None]
        )
        if not pending.any():
            return nodes
        expand_idx = np.argsort(~pending, kind="stable")[:, :EXPANSIONS_PER_STEP]
        expansions = np.where(
            pending[rows, expand_idx, None], adjacency[nodes[rows, expand_idx]], -1
        ).swapaxes(0, 1)
        pending[rows, expand_idx] = False


def _ends(links: pa.ListArray, layout: GraphLayout) -> tuple[np.ndarray, np.ndarray]:
    """Return the source row and the cell-local target index of each link or entry point."""
    return (
        links.value_parent_indices().to_numpy(),
        (links.flatten().to_numpy() & NODE_MASK) % layout.cell_size,
    )


def _build_adjacency(links: pa.ListArray, layout: GraphLayout) -> np.ndarray:
    """Build each node's in-cell adjacency list of distinct forward and nearest reverse neighbours, padded with -1."""
    score_order = np.argsort(-links.flatten().to_numpy(), kind="stable")
    src, dst = (endpoint[score_order] for endpoint in _ends(links, layout))
    forward = _pad_rows(src, dst, len(links), layout.degree)
    return _deduplicate_within_rows(
        np.hstack([forward, _pad_rows(dst, src, len(links), 2 * layout.degree)])
    )


def _deduplicate_within_rows(table: np.ndarray) -> np.ndarray:
    table = np.sort(table)
    table[:, 1:][table[:, 1:] == table[:, :-1]] = -1
    return table


def _pad_rows(
    row_idx: np.ndarray, values: np.ndarray, n_rows: int, width: int
) -> np.ndarray:
    """Group values by row into a matrix, keeping the first ``width`` per row and padding with -1."""
    order = np.argsort(row_idx, kind="stable")
    row_idx, values = row_idx[order], values[order]
    col_idx = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
    padded = np.full((n_rows, width), -1)
    in_bounds = col_idx < width
    padded[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return padded


def _to_sortable_ints(scores: np.ndarray) -> np.ndarray:
    """Quantise float32 scores to their leading bits, encoded as order-preserving non-negative integers."""
    high_bits = scores.view(np.int32).astype(np.int64) >> (32 - SCORE_BITS)
    return np.where(high_bits < 0, ~high_bits, high_bits + (1 << (SCORE_BITS - 1)))
