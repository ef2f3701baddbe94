"""Predict a product's category from its price and the categories of co-purchased products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log,
    min_by,
    rint,
    struct,
)

from tillwise.functions.literals import typed_literal
from tillwise.operators.baskets import Baskets
from tillwise.operators.stored import MaterialisedFrame, checkpointed, store

# Votes are fixed-point integers (millionths), so their sums and differences are exact.
VOTE_SCALE = 1_000_000
# Pseudo-count for additive smoothing.
PRIOR_COUNT = 0.5
# Each price band spans a factor of about 1.4.
BANDS_PER_LOG_PRICE = 3


def predict_leaves(
    baskets: Baskets, products: MaterialisedFrame, leaves: list[str]
) -> DataFrame:
    """Return naive Bayes ``(item, predicted)`` for products ``(item, own, price_cents)``; ``own`` may be null.

    The model counts price bands per leaf category and co-occurrences between leaves. Scoring is leave-one-out:
    a product's contribution is subtracted from those counts, so its ``own`` leaf does not leak into its prediction.
    """
    candidates = explode(typed_literal(leaves, "array<string>")).alias("candidate")
    price_band = coalesce(
        floor(BANDS_PER_LOG_PRICE * log("price_cents")), lit(-1)
    ).alias("band")
    banded_df = products.frame.select("item", "own", price_band)
    band_counts = products.like(
        banded_df.groupBy("band", col("own").alias("candidate")).count()
    )
    price_score = expr(
        f"ln(coalesce(count, 0) - int(candidate <=> own) + {PRIOR_COUNT})"
    )
    return (
        banded_df.select("*", candidates)
        .join(band_counts, ["band", "candidate"], "left")
        .select("item", "candidate", price_score.alias("score"))
        .union(
            _cooccurrence_scores(
                checkpointed(_cooccurrence_votes(baskets, products)), leaves
            )
        )
        .groupBy("item", "candidate")
        .agg(rint(F.sum("score") * 1e6).alias("score"))
        .groupBy("item")
        .agg(min_by("candidate", struct(-col("score"), "candidate")).alias("predicted"))
    )


def _cooccurrence_votes(baskets: Baskets, products: MaterialisedFrame) -> DataFrame:
    """Return ``(item, own, leaf, votes)``. Each product has one vote per basket, split across the other items."""
    basket_items = baskets.frame.selectExpr(
        "row", "size(items) - 1 AS others", "explode(items) AS item"
    )
    basket_items = basket_items.join(products.lookup.select("item", "own"), "item")
    leaf_counts = (
        basket_items.dropna(subset="own")
        .groupBy("row", col("own").alias("leaf"))
        .count()
    )
    return (
        basket_items.join(leaf_counts.hint("merge"), "row")
        .withColumn("count", expr("count - int(leaf <=> own)"))
        .where("count > 0")
        .groupBy("item", "own", "leaf")
        .agg(expr(f"sum(count * ({VOTE_SCALE} div others)) AS votes"))
    )


def _cooccurrence_scores(votes: DataFrame, leaves: list[str]) -> DataFrame:
    """Return ``(item, candidate, score)``: the log-likelihood of a product's votes given each candidate leaf.

    Co-occurrence is symmetric, so a product's votes appear in both the matrix row and column of its own leaf.
    """
    prior = PRIOR_COUNT * VOTE_SCALE
    all_leaves = explode(typed_literal(leaves, "array<string>"))
    observed = votes.dropna(subset="own").selectExpr(
        "own AS candidate", "leaf", "votes"
    )
    cells = observed.union(
        votes.select("leaf").distinct().select(all_leaves, "leaf", lit(0))
    )
    cooccurrence = cells.groupBy("candidate", "leaf").agg(F.sum("votes").alias("cell"))
    cooccurrence = store(
        cooccurrence.withColumn(
            "total", F.sum("cell").over(Window.partitionBy("candidate"))
        )
    )
    return (
        votes.join(cooccurrence.lookup, "leaf")
        .withColumn("cell", expr("cell - if(candidate <=> own, votes, 0)"))
        .groupBy("item", "own", "candidate", "total")
        .agg(
            F.sum("votes").alias("given"),
            expr("sum(if(leaf = candidate AND own IS NOT NULL, votes, 0)) AS received"),
            expr(
                f"sum(if(leaf <=> own, 0, votes * ln(cell + {prior}D))) AS other_columns"
            ),
            expr("max(if(leaf <=> own, votes, NULL)) AS own_votes"),
            expr("max(if(leaf <=> own, cell, NULL)) AS own_cell"),
        )
        .withColumn(
            "own_column",
            expr(f"coalesce(own_votes * ln(own_cell - received + {prior}D), 0)"),
        )
        .withColumn(
            "total",
            expr(
                f"total - received - if(candidate <=> own, given, 0) + {prior * len(leaves)}D"
            ),
        )
        .selectExpr(
            "item",
            "candidate",
            f"(other_columns + own_column - given * ln(total)) / {VOTE_SCALE}",
        )
    )
