"""Exact counts of frequent items and pairs over a large vocabulary.

Throughout, ``is_frequent`` is a monotone predicate on the summed weights: once true, it stays true as they
increase. It is typically ``freq >= threshold``. If an itemset fails it, so do all of its supersets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    least,
    posexplode,
    struct,
)

from tillwise.functions.measures import count_threshold, lift
from tillwise.operators.baskets import Baskets, sum_weights
from tillwise.operators.stored import MaterialisedFrame, checkpointed, store


def frequent_items(baskets: Baskets, is_frequent: Column) -> MaterialisedFrame:
    """Return ``(item, *weights)`` for frequent items. Even a hot item needs only one counter per task."""
    exploded = baskets.frame.select(explode("items").alias("item"), *baskets.weights)
    return store(
        exploded.groupBy("item").agg(*sum_weights(baskets.weights)).where(is_frequent)
    )


def frequent_pairs(
    baskets: Baskets, items: MaterialisedFrame, is_frequent: Column
) -> DataFrame:
    """Return ``(a, b, *weights)`` with ``a < b`` for the pairs of ``items`` that satisfy ``is_frequent``."""
    counts = count_pairs(baskets.narrow, baskets.weights, among=items)
    if baskets.wide_members:
        narrow_counts = checkpointed(counts)
        combined = narrow_counts.unionByName(
            _count_wide_pairs(baskets, items, narrow_counts, is_frequent)
        )
        counts = combined.groupBy("a", "b").agg(*sum_weights(baskets.weights))
    return counts.where(is_frequent)


def co_purchases(
    baskets: Baskets, min_support: float = 0, min_count: int = 1
) -> DataFrame:
    """Return ``(a, b, freq, freq_a, freq_b, lift)`` for the pairs that meet both thresholds."""
    is_frequent = col("freq") >= count_threshold(min_support, baskets.count, min_count)
    items = frequent_items(baskets, is_frequent)
    pairs = with_item_columns(
        frequent_pairs(baskets, items, is_frequent), items, "freq"
    )
    return pairs.withColumn(
        "lift", lift(col("freq"), col("freq_a"), col("freq_b"), baskets.count)
    )


def count_pairs(
    baskets: DataFrame,
    weights: Sequence[str],
    by: Sequence[str] = (),
    among: MaterialisedFrame | None = None,
) -> DataFrame:
    """Count pairs in bounded-width baskets as ``(*by, a, b, *weights)``, optionally limited to items in ``among``."""
    return (
        explode_pairs(baskets, [*by, *weights], among)
        .groupBy(*by, "a", "b")
        .agg(*sum_weights(weights))
    )


def explode_pairs(
    baskets: DataFrame, columns: Sequence[str], among: MaterialisedFrame | None = None
) -> DataFrame:
    """Explode baskets into the ``(*columns, a, b)`` rows used by ``count_pairs``. Aggregate them before any shuffle."""

    def filter_items(frame: DataFrame, side: str) -> DataFrame:
        if among is None:
            return frame
        return frame.join(
            among.lookup.select(col("item").alias(side)), side, "left_semi"
        )

    left_items = filter_items(
        baskets.select(*columns, "items", posexplode("items").alias("at", "a")), "a"
    )
    right_item = expr("explode(slice(items, at + 2, size(items))) AS b")
    return filter_items(left_items.select(*columns, "a", right_item), "b")


def all_pairs(baskets: Baskets, among: MaterialisedFrame | None = None) -> DataFrame:
    """Explode baskets of any width into weighted pairs, in the format of ``explode_pairs``."""
    pairs = explode_pairs(baskets.narrow, baskets.weights, among)
    return (
        pairs.unionByName(baskets.wide_pairs(among)) if baskets.wide_members else pairs
    )


def with_item_columns(
    pairs: DataFrame, items: MaterialisedFrame, *columns: str
) -> DataFrame:
    """Join ``<column>_a`` and ``<column>_b`` from a table keyed by ``item``, dropping unmatched pairs."""
    for side in ("a", "b"):
        renamed = (col(name).alias(f"{name}_{side}") for name in columns)
        pairs = pairs.join(items.lookup.select(col("item").alias(side), *renamed), side)
    return pairs


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, swapping ``a`` with ``b`` and ``<column>_a`` with ``<column>_b``."""
    prefixes = [
        name[:-1] for name in pairs.columns if name == "a" or name.endswith("_a")
    ]
    swap_map = {
        prefix + side: prefix + other_side
        for prefix in prefixes
        for side, other_side in ("ab", "ba")
    }
    swapped = struct(
        *(col(swap_map.get(name, name)).alias(name) for name in pairs.columns)
    )
    return pairs.select(inline(array(struct(*pairs.columns), swapped)))


def _count_wide_pairs(
    baskets: Baskets,
    items: MaterialisedFrame,
    narrow_counts: DataFrame,
    is_frequent: Column,
) -> DataFrame:
    """Return the wide baskets' contributions to every pair that could satisfy ``is_frequent``.

    An item is *core* if it is frequent in the wide baskets alone. Only two core items can form a frequent
    pair without a narrow basket, so only their pairs are enumerated, in tiles. Any other frequent pair
    appears in ``narrow_counts`` and is looked up in the few wide baskets containing its non-core item.
    A single very large basket therefore costs one lookup per candidate, distributed across the cluster.
    """
    weights = baskets.weights
    wide_members = baskets.wide_members.frame.join(
        items.lookup.select("item"), "item", "left_semi"
    )
    wide_totals = store(
        wide_members.groupBy("item")
        .agg(*sum_weights(weights))
        .withColumn("core", is_frequent)
    )
    upper_bounds = {
        name: col(name) + least(f"{name}_a", f"{name}_b") for name in weights
    }
    candidates = (
        with_item_columns(narrow_counts, wide_totals, "core", *weights)
        .withColumns(upper_bounds)
        .where(is_frequent & ~(col("core_a") & col("core_b")))
        .selectExpr("a", "b", "if(core_a, b, a) AS rare", "if(core_a, a, b) AS other")
    )
    matches = baskets.wide_holders(candidates, "rare", "other").select(
        "a", "b", *weights
    )
    return baskets.wide_pairs(wide_totals.where(col("core"))).unionByName(matches)
