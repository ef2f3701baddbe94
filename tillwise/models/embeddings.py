"""Product embeddings computed by propagating random vectors over the co-purchase graph (after Chen et al. 2019).

Each iteration is a join and an aggregation over the edges, so nothing has to fit on one machine. Unlike with
stochastic gradient methods, the result does not depend on the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    lit,
    log,
    sequence,
    sqrt,
    transform,
)

from tillwise.functions.measures import lift
from tillwise.functions.statistics import uniform
from tillwise.operators.baskets import Baskets
from tillwise.operators.pairs import (
    symmetrise_pairs,
    frequent_items,
    frequent_pairs,
    with_item_columns,
)
from tillwise.operators.stored import checkpointed, store

# Self-loop weight: the fraction of its own vector that an item retains in each iteration.
SELF_WEIGHT = 0.3


def embed_items(
    baskets: Baskets,
    min_count: int,
    dimensions: int,
    iterations: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return ``(item, freq, embedding)`` with a unit vector for each item in at least ``min_count`` baskets.

    Edges are weighted by co-occurrence count times log lift, so co-occurrence explained by chance,
    such as with a best seller, carries no weight.
    """
    items = frequent_items(baskets, col("freq") >= min_count)
    pairs = with_item_columns(
        frequent_pairs(baskets, items, col("freq") >= 2), items, "freq"
    )
    edge_weight = (col("freq") - 1) * log(
        lift(col("freq"), col("freq_a"), col("freq_b"), baskets.count)
    )
    edges = checkpointed(
        symmetrise_pairs(
            pairs.select("a", "b", edge_weight.alias("pull")).where("pull > 0")
        )
    )
    weighted_degrees = items.like(edges.groupBy("a").agg(F.sum("pull").alias("total")))
    transitions = checkpointed(
        edges.join(weighted_degrees, "a")
        .select(
            "a",
            col("b").alias("item"),
            ((1 - SELF_WEIGHT) * col("pull") / col("total")).alias("share"),
        )
        .union(items.frame.select("item", "item", lit(SELF_WEIGHT)))
    )

    dims = sequence(lit(1), lit(dimensions))
    vectors = items.frame.select(
        "item", transform(dims, lambda dim: uniform(lit(seed), "item", dim) - 0.5)
    )
    weighted_sum = expr(
        "array({})".format(
            ", ".join(f"sum(share * vector[{dim}])" for dim in range(dimensions))
        )
    )
    for _ in range(iterations):
        vectors = (
            transitions.join(store(_normalise_vectors(vectors)).lookup, "item")
            .groupBy("a")
            .agg(weighted_sum)
        )
    embedding = col("vector").cast("array<float>").alias("embedding")
    return (
        _normalise_vectors(vectors)
        .join(items.lookup, "item")
        .select("item", "freq", embedding)
    )


def _normalise_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalise the arrays in a two-column DataFrame of items and arrays, returning ``(item, vector)``."""
    unit_vector = aggregate(
        "raw",
        lit(0.0),
        lambda acc, value: acc + value * value,
        lambda squared_norm: transform("raw", lambda value: value / sqrt(squared_norm)),
    )
    return vectors.toDF("item", "raw").select("item", unit_vector.alias("vector"))
