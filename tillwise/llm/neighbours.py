"""Nearest-neighbour search by inner product, on a graph built with NN-descent (Dong, Moses and Li 2011).

Identical vectors are merged into one node. Nodes are numbered so that similar directions get nearby ids, then
partitioned into equal-sized *cells*. A single graph spans all cells: each node has intra-cell ``links``, which keep
the cell navigable, and ``far`` links to other cells. In each NN-descent pass, a Spark join routes every node to its
own cell and to the few cells targeted by its best far links, where it is compared with its neighbours' neighbours.

Search is iterative. Each query is routed to cells based on its direction, its best nodes so far and their far links,
and runs a greedy search in each. The beam width doubles at every step until a sample of queries with exact ground
truth reaches the target recall. Each pass or step shuffles a node a fixed number of times.

Input rows are ``(vec_id, embedding)``; other columns are ignored. Rows are dropped if the id is null or the vector is
null, empty, all zeros or contains a null or non-finite component. Shorter vectors are zero-padded. Duplicate rows
count once, and an id with several vectors gets the highest of their scores.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_size,
    array_union,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    exists,
    explode,
    expr,
    flatten,
    floor,
    forall,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    transform,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.arrays import to_list_array, lengths_to_offsets
from tillwise.llm.frames import let, shared
from tillwise.llm.graph_cells import (
    NODE_MASK,
    GraphLayout,
    local_join,
    scan_cell,
    walk_cell,
)
from tillwise.llm.regions import Regions, as_matrix
from tillwise.operators.ordering import top_k, with_rank
from tillwise.operators.stored import (
    MaterialisedFrame,
    checkpointed,
    materialise_with_stats,
    store,
    tidy,
    written,
)

MAX_CELL_SIZE = 100_000
# For parallelism, small tables are still split into this many cells, provided each gets at least this many nodes.
LEAST_CELLS, LEAST_CELL_SIZE = 8, 256
REGIONS_PER_CELL = 2
VISITS_PER_PASS = 3
# Rows routed to a cell are salted into lanes. Each lane is a task with a copy of the cell and about this many
# routed rows per node.
VISITORS_PER_NODE = 4
BEAM_PER_ENTRY_POINT = 32
RESULT_SCHEMA = "query long, vec_id long, score double, node long, far array<long>"
BEST_CANDIDATES_TYPE = (
    "array<struct<loss double, vec_id long, node long, far array<long>>>"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighbourGraph:
    """Graph index serving up to ``max_results`` per query. ``nodes`` has ``(node, vector, ids, links, far)``."""

    nodes: DataFrame
    layout: GraphLayout
    regions: Regions
    max_results: int


def build_graph(
    vectors: DataFrame,
    max_results: int = 20,
    degree: int = 24,
    cell_size: int = 16_384,
    settled: float = 0.1,
    sample_rows: int = 16_384,
) -> NeighbourGraph:
    """Index all valid vectors, refining random links until a pass changes at most a fraction ``settled`` of them.

    The node ordering is fitted on at most ``sample_rows`` vectors. The settings only affect how much work a search
    needs to reach its target recall.
    """
    if not (degree > 0 and settled > 0):
        raise ValueError(
            f"degree and settled must be positive, got {degree} and {settled}"
        )
    graph = _build_unlinked_graph(vectors, max_results, degree, cell_size, sample_rows)
    return (
        replace(graph, nodes=_link_nodes(graph, settled))
        if graph.layout.nodes
        else graph
    )


@tidy
def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    beam: int = 64,
    sample_queries: int = 200,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``(query_id, rank, vec_id, score)``, excluding its own id.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller id.
    A query with fewer than ``k`` candidates returns all of them, or no rows if it has none.

    The beam width grows from ``beam`` until recall on a sample of ``sample_queries`` queries is two standard errors
    above ``recall``. If a beam as wide as the graph still misses the target, all queries fall back to exact search.
    """
    if not (0 < k <= graph.max_results and beam > 0 and sample_queries > 0):
        raise ValueError(
            f"k, the beam and the sample must be positive, and k at most {graph.max_results}"
        )
    valid_queries = _assign_query_ids(queries)
    sample = checkpointed(
        valid_queries.frame.orderBy(xxhash64("vec_id", "vector")).limit(sample_queries)
    )
    ground_truth = store(
        _rank_results(_scan_all_cells(graph, sample, k), "query", k)
        .groupBy("query")
        .agg(collect_list("vec_id"))
    )
    state = valid_queries.frame.join(
        ground_truth.lookup.toDF("query", "truth"), "query", "left"
    )
    state = state.withColumn("best", array().cast(BEST_CANDIDATES_TYPE))
    query_recall = array_size(array_intersect("best.vec_id", "truth")) / array_size(
        "truth"
    )
    recall_aggs = {
        "mean": avg(query_recall),
        "error": stddev_pop(query_recall) / sqrt(F.count(query_recall)),
    }
    is_complete = F.min(array_size("best")) >= F.min(array_size("truth"))
    while ground_truth.rows:
        state, stats = materialise_with_stats(
            _search_step(graph, state, k, beam),
            written,
            complete=is_complete,
            **recall_aggs,
        )
        log.info(
            "a beam of %d has a recall of %.4f on %d queries",
            beam,
            stats["mean"],
            ground_truth.rows,
        )
        if stats["complete"] and stats["mean"] - 2 * stats["error"] >= recall:
            results = state.selectExpr("vec_id AS query_id", "inline(best)").withColumn(
                "score", 0 - col("loss")
            )
            return _rank_results(results, "query_id", k)
        if beam >= graph.layout.nodes:
            break
        beam *= 2
    return _exact(graph, valid_queries, k)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, cell_size: int = 16_384
) -> DataFrame:
    """Return the exact top ``k`` in the ``search_graph`` schema by scoring query batches against every cell."""
    return _exact(
        _build_unlinked_graph(vectors, k, degree=1, cell_size=cell_size, sample_rows=1),
        _assign_query_ids(queries),
        k,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(vector_type).alias("vector")
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    return typed.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    ).distinct()


def _assign_query_ids(queries: DataFrame) -> MaterialisedFrame:
    return store(
        _filter_valid_vectors(queries).withColumn(
            "query", monotonically_increasing_id()
        )
    )


def _build_unlinked_graph(
    vectors: DataFrame, max_results: int, degree: int, cell_size: int, sample_rows: int
) -> NeighbourGraph:
    """Deduplicate vectors and assign node ids in ``district`` order."""
    if not (0 < cell_size <= MAX_CELL_SIZE and max_results > 0 and sample_rows > 0):
        raise ValueError(
            f"all settings must be positive, and cell_size at most {MAX_CELL_SIZE}"
        )
    # Ties are broken by the smaller id, so only these ids of a duplicated vector can ever be returned.
    smallest_ids = top_k(
        _filter_valid_vectors(vectors), ["vec_id"], max_results + 1, by=["vector"]
    )
    distinct = store(
        smallest_ids.groupBy("vector").agg(
            sort_array(collect_list("vec_id")).alias("ids")
        ),
        width=F.max(size("vector")),
        largest=F.max(
            greatest(array_max("vector"), -array_min("vector")).cast("double")
        ),
    )
    num_cells = max(
        math.ceil(distinct.rows / cell_size),
        min(LEAST_CELLS, distinct.rows // LEAST_CELL_SIZE),
        1,
    )
    dim = distinct.stats["width"] or 1
    max_abs = distinct.stats["largest"]
    layout = GraphLayout(
        distinct.rows,
        max(math.ceil(distinct.rows / num_cells), 1),
        degree,
        dim,
        max_abs,
    )

    sample_key = pmod(xxhash64("vector"), lit(max(distinct.rows, 1)))
    sample = (
        distinct.frame.where(sample_key < sample_rows + LEAST_CELL_SIZE)
        .orderBy(sample_key, "vector")
        .limit(sample_rows)
    )
    regions = Regions.fit(
        as_matrix(sample.toArrow()["vector"].combine_chunks(), dim),
        REGIONS_PER_CELL * num_cells,
    )
    get_regions = shared(vectors.sparkSession, regions)

    @arrow_udf("long")
    def find_district(batch: pa.Array) -> pa.Array:
        return pa.array(get_regions().districts(batch))

    clustered = checkpointed(
        distinct.frame.withColumn("district", find_district("vector"))
    )
    district_ids, sizes = (
        column.to_numpy()
        for column in clustered.groupBy("district").count().toArrow().columns
    )
    starts = lengths_to_offsets(
        np.bincount(district_ids, sizes, len(regions.centres) ** 2)
    )
    nodes = with_rank(clustered, ["district", xxhash64("vector")]).selectExpr(
        "rank_no - 1 AS node", "vector", "ids"
    )
    nodes = nodes.withColumns(
        dict.fromkeys(("links", "far"), array().cast("array<long>"))
    )
    return NeighbourGraph(
        checkpointed(nodes), layout, replace(regions, starts=starts), max_results
    )


@tidy
def _link_nodes(graph: NeighbourGraph, settled: float) -> DataFrame:
    """Run NN-descent, then reduce ``far`` to the cross-cell node ids among each node's top ``degree`` neighbours."""
    layout = graph.layout
    nodes = written(
        graph.nodes.withColumn(
            "entries",
            _find_entry_points(graph, REGIONS_PER_CELL * (VISITS_PER_PASS + 1)),
        )
    )
    for iteration in count():
        nodes, stats = materialise_with_stats(
            _run_nn_descent_pass(nodes, layout, iteration),
            written,
            changed=F.sum("changed"),
        )
        if stats["changed"] <= settled * 2 * layout.degree * layout.nodes:
            break
    top_links = F.slice(sort_array(concat("links", "far"), asc=False), 1, layout.degree)
    return nodes.withColumn(
        "far", _link_targets(array_intersect(top_links, "far"))
    ).select(*graph.nodes.columns)


def _run_nn_descent_pass(
    nodes: DataFrame, layout: GraphLayout, iteration: int
) -> DataFrame:
    """Update each node's links from local joins in its own cell and the first few other cells in its ``entries``."""
    worst = {
        name: zeroifnull(get(name, layout.degree - 1)) for name in ("links", "far")
    }
    with_cutoffs = nodes.withColumns(
        {"worst_near": worst["links"], "worst_far": worst["far"]}
    )
    remote_cells = F.slice(
        array_remove(_entry_cell_ids(layout), _cell_id(col("node"), layout)),
        1,
        VISITS_PER_PASS,
    )
    routed_nodes = _replicate_to_cells(
        with_cutoffs.select("node", "vector", "worst_far", "entries"),
        remote_cells,
        layout,
    )
    local_nodes = with_cutoffs.select(
        "node", "vector", "worst_far", "worst_near", "links"
    )
    schema = "node long, near_offers array<long>, far_offers array<long>"
    joined = _meet(
        local_nodes,
        routed_nodes,
        layout,
        partial(local_join, layout, seed=iteration),
        schema,
        everywhere=True,
    )
    candidates = joined.groupBy("node").agg(
        *(flatten(collect_list(name)).alias(name) for name in joined.columns[1:])
    )

    def merge_top_links(links_col: str, candidates_col: str) -> Column:
        return F.slice(
            sort_array(array_union(links_col, candidates_col), asc=False),
            1,
            layout.degree,
        ).alias(links_col)

    updated = nodes.join(candidates.hint("merge"), "node").select(
        "node",
        "vector",
        "ids",
        merge_top_links("links", "near_offers"),
        merge_top_links("far", "far_offers"),
        expr("links || far AS old"),
    )
    num_changed = size(array_except(concat("links", "far"), "old"))
    return updated.withColumns(
        {"entries": _link_targets(col("far")), "changed": num_changed}
    ).drop("old")


def _search_step(
    graph: NeighbourGraph, state: DataFrame, k: int, beam: int
) -> DataFrame:
    """Recompute each query's ``best``, splitting its beam across cells in proportion to its entry points in each."""
    layout = graph.layout
    entries = concat(
        _find_entry_points(graph, beam // BEAM_PER_ENTRY_POINT),
        "best.node",
        flatten("best.far"),
    ).alias("entries")
    min_score = coalesce(-get("best.loss", k - 1), lit(-math.inf)).alias("floor")
    queries = checkpointed(
        state.select("query", "vec_id", "vector", min_score, entries)
    )
    routed = _replicate_to_cells(
        queries.withColumn("in_all", size("entries")), _entry_cell_ids(layout), layout
    )
    routed = routed.withColumn("beam", ceil(size("entries") / col("in_all") * beam))
    results = _meet(
        graph.nodes, routed, layout, partial(walk_cell, layout, k=k), RESULT_SCHEMA
    )

    def take_top_k_distinct(candidates: Column) -> Column:
        ids = F.slice(array_distinct(candidates["vec_id"]), 1, k)
        return transform(
            ids,
            lambda vec_id: element_at(
                candidates, array_position(candidates["vec_id"], vec_id).cast("int")
            ),
        )

    sorted_candidates = sort_array(
        collect_list(expr("struct(0 - score AS loss, vec_id, node, far)"))
    )
    best = results.groupBy("query").agg(
        let(sorted_candidates, take_top_k_distinct).alias("best")
    )
    updated = state.drop("best").join(best.hint("merge"), "query", "left")
    return updated.withColumn("best", coalesce("best", array()))


def _exact(graph: NeighbourGraph, queries: MaterialisedFrame, k: int) -> DataFrame:
    results = _rank_results(_scan_all_cells(graph, queries.frame, k), "query", k)
    return _rank_results(
        results.join(queries.lookup.selectExpr("query", "vec_id AS query_id"), "query"),
        "query_id",
        k,
    )


def _scan_all_cells(graph: NeighbourGraph, queries: DataFrame, k: int) -> DataFrame:
    all_cells_expr = f"explode(sequence(0L, {graph.layout.cells - 1}L)) AS cell"
    routed = queries.selectExpr(
        "query", "vec_id", "vector", "double('-inf') AS floor", all_cells_expr
    )
    return _meet(
        graph.nodes.drop("links"),
        routed,
        graph.layout,
        partial(scan_cell, graph.layout, k=k),
        RESULT_SCHEMA,
    )


def _rank_results(results: DataFrame, query: str, k: int) -> DataFrame:
    max_scores = results.groupBy(query, "vec_id").agg(F.max("score").alias("score"))
    return top_k(max_scores, [desc("score"), "vec_id"], k, [query]).selectExpr(
        query, "rank_no AS rank", "vec_id", "score"
    )


def _meet(
    nodes: DataFrame,
    visitors: DataFrame,
    layout: GraphLayout,
    task: Callable[[pa.RecordBatch, pa.RecordBatch], pa.Table],
    columns: str,
    everywhere: bool = False,
) -> DataFrame:
    """Cogroup by cell and lane and apply ``task``. Cells with no ``visitors`` are skipped unless ``everywhere``."""

    def apply_task(local_nodes: pa.Table, routed_rows: pa.Table) -> pa.Table:
        tables = (
            local_nodes.sort_by("node"),
            routed_rows.sort_by(routed_rows.column_names[0]),
        )
        return task(
            *(
                pa.record_batch(
                    [column.combine_chunks() for column in table], table.column_names
                )
                for table in tables
            )
        )

    rows_per_lane = VISITORS_PER_NODE * max(layout.cell_size, LEAST_CELL_SIZE)
    lane_counts = store(
        visitors.groupBy("cell").agg(ceil(F.count("*") / rows_per_lane).alias("lanes"))
    ).lookup
    salted = visitors.join(lane_counts, "cell").withColumn(
        "lane", pmod(F.hash(visitors.columns[0]), "lanes")
    )
    cell_nodes = nodes.withColumn("cell", _cell_id(col("node"), layout))
    cell_nodes = cell_nodes.join(lane_counts, "cell", "left" if everywhere else "inner")
    replicated = cell_nodes.selectExpr(
        "*", "explode(sequence(0L, coalesce(lanes, 1) - 1)) AS lane"
    )
    # Both sides may share lineage, so re-alias their columns to avoid ambiguous references.
    left, right = (
        side.toDF(*side.columns).groupBy("cell", "lane")
        for side in (replicated, salted)
    )
    return left.cogroup(right).applyInArrow(apply_task, columns)


def _find_entry_points(graph: NeighbourGraph, num_entry_points: int) -> Column:
    get_regions = shared(graph.nodes.sparkSession, graph.regions)

    @arrow_udf("array<long>")
    def lookup_entry_points(vectors: pa.Array) -> pa.Array:
        entry_points = get_regions().doors(vectors, num_entry_points)
        return to_list_array(
            entry_points.ravel(), np.full(len(entry_points), entry_points.shape[1])
        )

    return lookup_entry_points("vector")


def _replicate_to_cells(
    rows: DataFrame, cell_ids: Column, layout: GraphLayout
) -> DataFrame:
    """Emit each row once per ``cell`` in ``cell_ids``, keeping only the ``entries`` in that cell."""
    cell_entries = F.filter(
        "entries", lambda node: _cell_id(node, layout) == col("cell")
    )
    return rows.withColumn("cell", explode(cell_ids)).withColumn(
        "entries", cell_entries
    )


def _entry_cell_ids(layout: GraphLayout) -> Column:
    return array_distinct(transform("entries", lambda node: _cell_id(node, layout)))


def _cell_id(node: Column, layout: GraphLayout) -> Column:
    return floor(node / layout.cell_size)


def _link_targets(links: Column) -> Column:
    return transform(links, lambda link: link.bitwiseAND(NODE_MASK))
