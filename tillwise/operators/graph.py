"""Algorithms on the undirected co-purchase graph.

``links`` is a list of unique edges ``(a, b, weight)`` with ``a < b``. A best seller is adjacent to nearly
every node, so neighbours are only joined and aggregated, never collected into an adjacency list. Iterations
are checkpointed to keep query plans short and limit recomputation to a few steps if an executor is lost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillwise.operators.pairs import symmetrise_pairs, with_item_columns
from tillwise.operators.stored import (
    MaterialisedFrame,
    checkpointed,
    store,
    tidy,
    written,
)
from tillwise.session import task_count

STEPS_PER_CHECKPOINT = 6


@tidy
def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(item, component)``, labelling each connected component with its smallest item.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which contract a path of any
    length into a star in a logarithmic number of passes. The minima are materialised before the join;
    otherwise adaptive query execution could not split the skewed partition of a high-degree node.
    """
    edges = store(links.select("a", "b").distinct())
    while True:
        min_neighbours = store(
            edges.frame.groupBy("b").agg(F.min("a")).toDF("a", "lowest")
        )
        is_forest = min_neighbours.rows == edges.rows
        if (
            is_forest
            and not edges.frame.join(min_neighbours.lookup, "a", "left_semi").count()
        ):
            return edges.frame.selectExpr(
                "explode(array(a, b)) AS item", "a AS component"
            ).distinct()
        edges = store(
            _small_star(_large_star(edges.frame, min_neighbours)).distinct(), written
        )


def page_rank(links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute weighted PageRank as ``(item, n_links, score)``, to a relative error of about ``tolerance``.

    On an undirected graph the iteration matrix has real eigenvalues of magnitude at most ``damping``. This
    allows the three-term Chebyshev iteration (Golub and Varga 1961), which needs under a third of the
    iterations of the power method, and whose iteration count is known in advance.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError(
            f"damping and tolerance lie between 0 and 1, got {damping} and {tolerance}"
        )
    edges = checkpointed(symmetrise_pairs(links)).withColumnsRenamed(
        {"a": "item", "b": "target"}
    )
    nodes = store(
        edges.groupBy("item").agg(
            count("*").alias("n_links"), F.sum("weight").alias("total")
        )
    )
    normalised_edges = edges.join(nodes.lookup, "item").selectExpr(
        "item", "target", "weight / total AS share"
    )
    # Zero-weight self-loops carry each node's last two scores into the next iteration.
    self_loops = nodes.frame.selectExpr("item", "item AS target", "0D AS share")
    # Partition by target to avoid shuffling edges in each iteration. A target has at most one edge per source.
    transitions = (
        normalised_edges.union(self_loops)
        .repartition(task_count(links.sparkSession), "target")
        .cache()
    )
    transitions.count()

    uniform_score = 1 / max(nodes.rows, 1)
    update_exprs = _chebyshev_step(damping, uniform_score)
    scores = nodes.frame.select(
        "item", *map(lit, (uniform_score, uniform_score, 1.0))
    ).toDF("item", "score", "earlier", "relaxation")
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    for steps_left in reversed(
        range(math.ceil(math.log(tolerance / 2, convergence_rate)))
    ):
        contributions = transitions.join(nodes.like(scores), "item")
        scores = (
            contributions.groupBy("target")
            .agg(*update_exprs)
            .withColumnRenamed("target", "item")
        )
        if steps_left % STEPS_PER_CHECKPOINT == 0:
            scores = checkpointed(scores)
    transitions.unpersist()
    return scores.join(nodes.lookup, "item").select("item", "n_links", "score")


@tidy
def communities(links: DataFrame, min_gain: float) -> DataFrame:
    """Detect communities by deterministic greedy modularity optimisation and return ``(item, community)``.

    Each item is first grouped with its highest-weight neighbour. Each pass then merges the communities with
    the largest modularity gain (based on Clauset, Newman and Moore 2004), until a pass gains no more than
    ``min_gain``. Each community is labelled with its smallest item.
    """
    edges = store(symmetrise_pairs(links), volume=coalesce(F.sum("weight"), lit(1)))
    max_weight_edges = edges.frame.groupBy("a").agg(
        min_by("b", struct(-col("weight"), "b")).alias("b")
    )
    seeds = connected_components(
        max_weight_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
    assignments = store(seeds.withColumnRenamed("component", "community"))
    community_edges = edges.frame
    members = assignments.frame
    gain = math.inf
    while gain > min_gain:
        community_edges = _aggregate_communities(community_edges, assignments)
        assignments = _best_merges(
            community_edges, assignments, float(edges.stats["volume"])
        )
        merge_mapping = assignments.lookup.selectExpr(
            "item AS community", "community AS merged"
        )
        members = checkpointed(
            members.join(merge_mapping, "community").selectExpr(
                "item", "merged AS community"
            )
        )
        gain = assignments.stats["gain"] or 0
    labels = assignments.like(
        members.groupBy("community").agg(F.min("item").alias("name"))
    )
    return members.join(labels, "community").selectExpr("item", "name AS community")


def _large_star(edges: DataFrame, min_neighbours: MaterialisedFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(min_neighbours.lookup, "a", "left").selectExpr(
        "coalesce(lowest, a) AS a", "b"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("b").agg(F.min("a").alias("lowest"))
    return edges.join(min_neighbours.hint("merge"), "b").selectExpr(
        "lowest AS a", "if(a = lowest, b, a) AS b"
    )


def _chebyshev_step(damping: float, uniform_score: float) -> list[Column]:
    """Return aggregates for a node's next state: a power iteration over-relaxed from the second-to-last score.

    The relaxation factor is carried as a column so that every iteration reuses the same generated code.
    """
    power_score = (1 - damping) * uniform_score + damping * F.sum(
        col("share") * col("score")
    )
    current_score, previous_score = (
        expr(f"max(if(item = target, {name}, NULL))") for name in ("score", "earlier")
    )
    relaxation = F.max("relaxation")
    return [
        (previous_score + relaxation * (power_score - previous_score)).alias("score"),
        current_score.alias("earlier"),
        (
            1 / (1 - damping**2 * when(relaxation == 1, 2).otherwise(relaxation) / 4)
        ).alias("relaxation"),
    ]


def _aggregate_communities(
    edges: DataFrame, assignments: MaterialisedFrame
) -> DataFrame:
    """Contract the graph to one node per community. Edges within a community become a self-loop."""
    labelled_edges = with_item_columns(edges, assignments, "community")
    by_community_pair = labelled_edges.groupBy(
        col("community_a").alias("a"), col("community_b").alias("b")
    )
    return written(by_community_pair.agg(F.sum("weight").alias("weight")))


def _best_merges(
    edges: DataFrame, nodes: MaterialisedFrame, volume: float
) -> MaterialisedFrame:
    """Run one merge pass and return ``(item, community)`` for every node, with the modularity ``gain``.

    Each node selects its highest-gain neighbour. When two nodes select each other, the one with the larger
    weighted degree becomes a merge target. Nodes that selected it are merged in descending order of gain per
    unit of degree, as long as their gain stays positive after the preceding merges. Targets are never
    reassigned, so the gains within a pass are additive and modularity never decreases.
    """
    degree_shares = nodes.like(
        edges.groupBy("a").agg((F.sum("weight") / volume).alias("share"))
    )
    candidates = (
        edges.join(degree_shares, "a")
        .join(degree_shares.selectExpr("a AS b", "share AS share_b"), "b")
        .selectExpr(
            "*", f"if(a = b, 0D, 2 * (weight / {volume!r}D - share * share_b)) AS gain"
        )
    )
    best_candidate = max_by(struct("b", "share_b", "gain"), struct("gain", "b"))
    proposals = (
        candidates.groupBy("a", "share")
        .agg(best_candidate.alias("best"))
        .select("a", "share", "best.*")
    )
    reversed_proposals = nodes.like(proposals.selectExpr("b AS a", "a AS b"))
    merge_targets = proposals.where(
        "share > share_b OR share = share_b AND a < b"
    ).join(reversed_proposals, ["a", "b"], "left_semi")

    merge_window = Window.partitionBy("b").orderBy(
        desc(col("gain") / col("share")), "a"
    )
    preceding_share = F.sum("share").over(merge_window) - col("share")
    return store(
        proposals.join(
            nodes.like(merge_targets.selectExpr("a AS b", "true AS hosted")),
            "b",
            "left",
        )
        .withColumn(
            "gain",
            when(col("hosted"), col("gain") - 2 * col("share") * preceding_share),
        )
        .selectExpr(
            "a AS item", "if(gain > 0, b, a) AS community", "greatest(gain, 0D) AS gain"
        ),
        gain=F.sum("gain"),
    )
