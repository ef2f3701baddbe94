"""Exact frequent itemset mining for itemsets of any length.

Uses pattern growth (Han, Pei and Yin 2000) with conditional baskets stored as DataFrame rows, so the
baskets of a hot prefix are distributed across the cluster instead of forming an FP-tree in one task:

1. Count the items. If few are frequent, as with categories, count all their subsets in one more pass.
2. Otherwise count the pairs of frequent items.
3. Assign each itemset to its least frequent item, and project that item's baskets onto its frequent extensions.
   Duplicate projections are merged; the original baskets are not read again.
4. Count pairs in the projections and project again, until they are narrow enough to finish in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
)

from tillwise.functions.literals import Vocabulary
from tillwise.functions.measures import count_threshold
from tillwise.operators.baskets import Baskets, merge_duplicates
from tillwise.operators.pairs import (
    count_pairs,
    frequent_items,
    frequent_pairs,
    with_item_columns,
)
from tillwise.operators.stored import MaterialisedFrame, store, task_count_for_rows
from tillwise.operators.subsets import count_subsets, number_of_subsets

# Count all subsets of the frequent items in one pass if a task needs at most this many counters.
MAX_COUNTERS = 1 << 16
# Finish mining in one pass if no conditional basket has more subsets than this.
MAX_FINAL_SUBSETS = 1 << 12
# Maximum copies of a basket per batch passed to MLlib, so a common basket is spread across tasks.
MAX_RUN = 20
# Approximate maximum number of baskets per MLlib task.
BASKETS_PER_TASK = 1_000_000


def frequent_itemsets(
    baskets: Baskets,
    min_support: float,
    min_count: int = 1,
    max_length: int | None = None,
) -> DataFrame:
    """Return ``(items, freq, n_baskets, support)`` for every itemset that meets both thresholds."""
    is_frequent = col("freq") >= count_threshold(min_support, baskets.count, min_count)
    return with_support(mine(baskets, is_frequent, max_length), baskets.count)


def mine(
    baskets: Baskets, is_frequent: Column, max_length: int | None = None
) -> DataFrame:
    """Return ``(items, *weights)`` for every itemset whose summed weights satisfy ``is_frequent``.

    ``is_frequent`` must be monotone (stay true as the weights increase), e.g. ``(before >= 10) | (after >= 12)``.
    """
    if max_length is not None and max_length < 1:
        raise ValueError(f"max_length must be at least 1, got {max_length}")
    items = frequent_items(baskets, is_frequent)
    length_limit = min(max_length or baskets.widest, baskets.widest, items.rows)
    singletons = items.frame.select(array("item").alias("items"), *baskets.weights)
    if length_limit <= 1:
        return singletons
    if (
        number_of_subsets(items.rows, min(length_limit, MAX_COUNTERS.bit_length()))
        <= MAX_COUNTERS
    ):
        return count_subsets(
            baskets.frame, length_limit, baskets.weights, among=items
        ).where(is_frequent)
    pairs = frequent_pairs(baskets, items, is_frequent)
    return union_all(
        [singletons, *grow_pairs(baskets, items, pairs, is_frequent, length_limit)]
    )


def grow_pairs(
    baskets: Baskets,
    items: MaterialisedFrame,
    pairs: DataFrame,
    is_frequent: Column,
    max_length: int,
) -> Iterator[DataFrame]:
    """Yield ``(items, *weights)`` DataFrames for the given pairs and their frequent supersets."""
    weights = baskets.weights
    sort_weight = weights[0]
    a_is_rarer = f"{sort_weight}_a <= {sort_weight}_b"
    extensions = with_item_columns(pairs, items, sort_weight).selectExpr(
        f"array(if({a_is_rarer}, a, b)) AS prefix",
        f"if({a_is_rarer}, b, a) AS item",
        *weights,
    )
    conditional = baskets.narrow.select(
        F.slice("items", 1, 0).alias("prefix"), "items", *weights
    )
    for prefix_length in range(1, max_length - 1):
        stored_extensions = store(extensions)
        yield _assemble_itemsets(stored_extensions.frame, array("item"), weights)
        rows = _project_baskets(conditional, stored_extensions, weights)
        if prefix_length == 1 and baskets.wide_members:
            rows = rows.unionByName(_project_wide_baskets(baskets, stored_extensions))
        projected = Baskets.of(
            merge_duplicates(rows.where(size("items") > 1), weights), *weights
        )
        remaining = min(max_length - prefix_length, projected.widest)
        if remaining < 2:
            return
        if number_of_subsets(projected.widest, remaining) <= MAX_FINAL_SUBSETS:
            counts = count_subsets(projected.frame, remaining, weights, by=["prefix"])
            yield _assemble_itemsets(
                counts.where(is_frequent & (size("items") > 1)), col("items"), weights
            )
            return
        conditional = projected.frame
        extensions = (
            count_pairs(conditional, weights, by=["prefix"])
            .where(is_frequent)
            .selectExpr("concat(prefix, array(a)) AS prefix", "b AS item", *weights)
        )
    yield _assemble_itemsets(extensions, array("item"), weights)


def counts_by_group(
    baskets: Baskets, group_col: str, min_support: float, max_length: int
) -> DataFrame:
    """Return ``(group_col, items, freq, n_baskets, support)`` per group, for a small vocabulary.

    An itemset that is frequent in any group, or overall, is counted in every group where it occurs.
    """
    totals = store(
        baskets.frame.groupBy(group_col).agg(F.sum("freq").alias("n_baskets"))
    )

    def compute_support(
        length: int, among: MaterialisedFrame | None = None
    ) -> DataFrame:
        counts = count_subsets(baskets.frame, length, by=[group_col], among=among).join(
            totals.lookup, group_col
        )
        return counts.withColumn("support", col("freq") / col("n_baskets"))

    items = (
        compute_support(1)
        .where(col("support") >= min_support)
        .select(explode("items").alias("item"))
    )
    return compute_support(max_length, store(items.distinct()))


def frequent_counts(
    counts: DataFrame, min_support: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's frequent itemsets, using the count of the empty itemset as its basket total."""
    totals = counts.where(size("items") == 0).select(
        *by, col("freq").alias("n_baskets")
    )
    itemsets = counts.where(size("items") > 0)
    itemsets = (
        itemsets.join(totals, list(by))
        if by
        else itemsets.withColumn("n_baskets", totals.scalar())
    )
    return itemsets.withColumn("support", col("freq") / col("n_baskets")).where(
        col("support") >= min_support
    )


def fpgrowth_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Mine itemsets of any length with MLlib's FP-growth, returning the same schema as ``frequent_itemsets``.

    Takes one unweighted row per basket and builds each item's conditional FP-tree in a single task, so it
    is intended as an independent cross-check on a small vocabulary.

    MLlib does not support weights, and every task shuffles its local FP-tree to the task of each item group. Each
    item therefore gets its own group, and baskets are deduplicated and range-partitioned in tree path order before
    being replicated. Each path is shuffled about once, so shuffle reads scale with the number of distinct baskets.
    """
    distinct = Baskets.of(
        baskets.groupBy("items").agg(count("*").alias("freq")).where(size("items") > 0)
    )
    threshold = count_threshold(min_support, distinct.count)
    items = frequent_items(distinct, col("freq") >= threshold).frame
    items_by_freq_desc = [
        item for item, _ in sorted(items.collect(), key=lambda row: -row.freq)
    ]
    vocabulary = Vocabulary(items_by_freq_desc, dict(items.dtypes)["item"])
    encoded = distinct.frame.select(
        sort_array(vocabulary.codes("items")).alias("items"), "freq"
    )
    batches = encoded.selectExpr(
        "items", f"explode(sequence(freq, 1L, -{MAX_RUN}L)) AS rest"
    )
    batches = batches.repartitionByRange(
        task_count_for_rows(baskets.sparkSession, distinct.count, BASKETS_PER_TASK),
        "items",
        "rest",
    )
    replicated = batches.selectExpr(
        "items", f"explode(sequence(1L, least(rest, {MAX_RUN})))"
    )
    # Subtract 0.5 so that MLlib's floating-point product rounds up to exactly the threshold.
    fp_growth = FPGrowth(
        minSupport=(threshold - 0.5) / max(distinct.count, 1),
        numPartitions=vocabulary.base,
    )
    itemsets = fp_growth.fit(replicated.select("items")).freqItemsets
    return with_support(
        itemsets.withColumn("items", sort_array(transform("items", vocabulary.name))),
        distinct.count,
    )


def with_support(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Add ``n_baskets`` and ``support`` columns. Support is null if there are no baskets."""
    total = lit(n_baskets).cast("bigint")
    return itemsets.withColumns(
        {"n_baskets": total, "support": try_divide("freq", total)}
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _project_baskets(
    conditional: DataFrame, extensions: MaterialisedFrame, weights: list[str]
) -> DataFrame:
    """Extend the prefix by each item in turn, and project the basket onto the new prefix's frequent extensions."""
    extensions_by_prefix = (
        extensions.lookup.groupBy("prefix")
        .agg(collect_list("item").alias("partners"))
        .where(size("partners") > 1)
    )
    return (
        conditional.withColumn("item", explode("items"))
        .withColumn("prefix", concat("prefix", array("item")))
        .join(extensions_by_prefix, "prefix")
        .select("prefix", array_intersect("items", "partners").alias("items"), *weights)
    )


def _project_wide_baskets(baskets: Baskets, pairs: MaterialisedFrame) -> DataFrame:
    """Build the first projection of the wide baskets by grouping each basket's frequent pairs by prefix."""
    matches = baskets.wide_holders(
        pairs.frame.selectExpr("prefix", "prefix[0] AS rare", "item"), "rare", "item"
    )
    projected = matches.groupBy("row", "prefix", *baskets.weights).agg(
        sort_array(collect_list("item")).alias("items")
    )
    return projected.drop("row")


def _assemble_itemsets(
    counts: DataFrame, suffix: Column, weights: list[str]
) -> DataFrame:
    return counts.select(sort_array(concat("prefix", suffix)).alias("items"), *weights)
