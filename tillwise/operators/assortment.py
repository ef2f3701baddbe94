"""Select a subset of products that maximises the revenue of fully covered baskets.

This is the densest subhypergraph problem, for which no efficient exact algorithm is known. The heuristic greedily
eliminates the lowest-contributing products, then swaps products for as long as covered revenue improves.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    getbit,
    inline,
    lit,
    shiftright,
    size,
    struct,
)

from tillwise.functions.literals import typed_literal
from tillwise.operators.baskets import weight_if
from tillwise.operators.ordering import with_rank
from tillwise.operators.stored import MaterialisedFrame, checkpointed, store

# Tests whether an item code is in the assortment.
ItemPredicate = Callable[[Column], Column]


def choose_assortment(
    amounts: DataFrame, keep_fraction: float, max_swap_rounds: int
) -> DataFrame:
    """Return ``(item, revenue, kept, served)`` from distinct ``(basket, item, amount)`` rows with positive amounts.

    Keeps ``keep_fraction`` of the items, rounded up. ``served`` is an item's revenue from baskets whose items are
    all kept. Items are integer-encoded, each basket is aggregated into one row once, and an assortment is a bitmask
    over the items. Each pass therefore evaluates baskets locally and shuffles only the per-item sums.
    """
    amounts = checkpointed(amounts)
    items = store(
        with_rank(amounts.select("item").distinct(), ["item"]).withColumnRenamed(
            "rank_no", "code"
        )
    )
    encoded_df = amounts.join(
        items.lookup.withColumnRenamed("item", "listed"), expr("item <=> listed")
    )
    entries = collect_list(struct("code", "amount")).alias("entries")
    baskets = checkpointed(
        encoded_df.groupBy("basket")
        .agg(entries, F.sum("amount").alias("value"))
        .drop("basket")
    )
    target_size = math.ceil(items.rows * Fraction(str(keep_fraction)))

    best = _evaluate_assortment(baskets, _greedy_eliminate(baskets, items, target_size))
    for _ in range(max_swap_rounds):
        candidate = _evaluate_assortment(
            baskets, _select_top_items(best.frame, target_size, desc("kept"))
        )
        if (candidate.stats["total"] or 0) <= (best.stats["total"] or 0):
            break
        best = candidate
    return best.frame.join(items.lookup, "code").select(
        "item", "revenue", "kept", "served"
    )


def _greedy_eliminate(
    baskets: DataFrame, items: MaterialisedFrame, target_size: int
) -> ItemPredicate:
    """Repeatedly halve the item set, scoring each item by an equal share of every covered basket that contains it."""
    remaining, n_remaining = items.frame, items.rows
    while True:
        weights = baskets.selectExpr(
            "entries.code AS codes", "value div size(entries) AS weight"
        )
        weights = weights.select(explode("codes").alias("code"), "weight").union(
            remaining.select("code", lit(0))
        )
        n_remaining = max(n_remaining // 2, target_size)
        is_kept = _select_top_items(
            weights.groupBy("code").agg(F.sum("weight").alias("score")), n_remaining
        )
        if n_remaining == target_size:
            return is_kept
        baskets = checkpointed(baskets.where(_count_missing_items(is_kept) == 0))
        remaining = items.frame.where(is_kept(col("code")))


def _evaluate_assortment(
    baskets: DataFrame, is_kept: ItemPredicate
) -> MaterialisedFrame:
    """Compute per-item metrics. ``score`` is the covered revenue lost by dropping, or gained by adding, that item."""
    entries = baskets.withColumn("missing", _count_missing_items(is_kept)).select(
        "value", "missing", inline("entries")
    )
    affects_coverage = col("missing") == (~col("kept")).cast("int")
    item_metrics = (
        entries.withColumn("kept", is_kept(col("code")))
        .groupBy("code")
        .agg(
            F.sum("amount").alias("revenue"),
            F.max("kept").alias("kept"),
            F.sum(weight_if(col("missing") == 0, col("amount"))).alias("served"),
            F.sum(weight_if(affects_coverage, col("value"))).alias("score"),
        )
    )
    return store(item_metrics, total=F.sum("served"))


def _select_top_items(
    scores: DataFrame, n_items: int, *tiebreakers: Column
) -> ItemPredicate:
    top_items = with_rank(scores, [desc("score"), *tiebreakers, "code"]).where(
        col("rank_no") <= n_items
    )
    words = dict(
        top_items.groupBy(expr("code div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(code % 64)))"))
        .collect()
    )
    bitmask = typed_literal(
        [words.get(index, 0) for index in range(max(words, default=0) + 1)],
        "array<bigint>",
    )

    def is_kept(code: Column) -> Column:
        return getbit(
            get(bitmask, shiftright(code, 6).cast("int")), (code % 64).cast("int")
        ).eqNullSafe(1)

    return is_kept


def _count_missing_items(is_kept: ItemPredicate) -> Column:
    return size(F.filter("entries.code", lambda code: ~is_kept(code)))
