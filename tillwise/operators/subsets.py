"""Subset enumeration over baskets.

Subsets are extended one item at a time, as nested loops in generated code, so a subset can be pruned along
with all its extensions. The rows are pipelined into an aggregation or a join in the same task and are
never collected into an array.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    col,
    collect_set,
    count,
    explode,
    get,
    size,
)

from tillwise.operators.baskets import Baskets, sum_weights
from tillwise.operators.stored import MaterialisedFrame, store

# Vocabularies up to this size are collected to the driver and dictionary-encoded for counting.
MAX_CODED_ITEMS = 1000
# Candidate itemsets are joined on a prefix of up to this length; remaining items are checked against the basket.
MAX_PREFIX_LENGTH = 3


def number_of_subsets(n_items: int, max_length: int) -> int:
    """Return the number of non-empty subsets of ``n_items`` items with at most ``max_length`` elements."""
    if max_length >= n_items:
        return 2**n_items - 1
    return sum(math.comb(n_items, length) for length in range(1, max_length + 1))


def count_subsets(
    baskets: DataFrame,
    max_length: int,
    weight_cols: Sequence[str] = ("freq",),
    by: Sequence[str] = (),
    among: MaterialisedFrame | None = None,
    with_empty: bool = False,
) -> DataFrame:
    """Return ``(*by, items, *weight_cols)`` for every observed itemset, optionally limited to items in ``among``.

    No support threshold is applied. Intended for a small vocabulary, such as a taxonomy: each task keeps one
    counter per possible itemset, and only the counters are shuffled. For products, use ``itemsets.mine``.
    ``with_empty`` adds the empty set, which occurs in every basket and therefore holds the totals.
    """
    subsets, items = explode_subsets(
        baskets.select(*by, "items", *weight_cols), max_length, among, with_empty
    )
    return (
        subsets.groupBy(*by, "subset")
        .agg(*sum_weights(weight_cols))
        .select(*by, items.alias("items"), *weight_cols)
    )


def explode_subsets(
    baskets: DataFrame,
    max_length: int,
    among: MaterialisedFrame | None = None,
    with_empty: bool = False,
) -> tuple[DataFrame, Column]:
    """Return one row per basket and subset, and an expression that decodes the ``subset`` key to an item array.

    The key is encoded as a single integer when ``among`` has few enough items.
    """
    vocabulary = among.vocabulary if among and among.rows <= MAX_CODED_ITEMS else None
    if vocabulary and vocabulary.fits(max_length):
        subsets, item_exprs = _enumerate_subsets(
            baskets.withColumn("items", vocabulary.codes("items")),
            max_length,
            with_empty,
        )
        terms = (
            f"coalesce({expr}, 0) * {vocabulary.base**power}L"
            for power, expr in enumerate(item_exprs[::-1])
        )
        key_sql = " + ".join(terms)
        decoded = vocabulary.spell("subset", max_length)
    else:
        subsets, item_exprs = _enumerate_subsets(baskets, max_length, with_empty, among)
        key_sql = f"array({', '.join(item_exprs)})"
        decoded = array_compact("subset")
    return subsets.select(*baskets.columns, F.expr(key_sql).alias("subset")), decoded


def explode_candidates(
    baskets: Baskets, candidates: DataFrame, max_length: int | None = None
) -> DataFrame:
    """Join each basket to the ``candidates`` whose ``subset``, a sorted non-empty array, it contains.

    ``max_length`` is an upper bound on the candidate length, if known. Wide baskets keep their other columns
    but have null ``items``, as the array is too large to duplicate for every match.
    """
    prefix_length = min(max_length or MAX_PREFIX_LENGTH, MAX_PREFIX_LENGTH)
    itemsets = store(candidates)
    contains_subset = size(array_intersect("items", "subset")) == size("subset")
    narrow_matches = (
        _explode_prefixes(baskets.narrow, itemsets, prefix_length)
        .join(
            itemsets.lookup.withColumn(
                "_beginning", F.slice("subset", 1, prefix_length)
            ),
            "_beginning",
        )
        .where((size("subset") <= prefix_length) | contains_subset)
        .drop("_beginning")
    )
    if not baskets.wide_members:
        return narrow_matches
    items = (
        itemsets.frame.select("subset").distinct().withColumn("item", explode("subset"))
    )
    overlaps = (
        items.join(baskets.wide_members.lookup, "item")
        .groupBy("row", "subset")
        .agg(count("*").alias("_held"))
    )
    wide_matches = (
        overlaps.where("_held = size(subset)")
        .drop("_held")
        .join(itemsets.lookup, "subset")
    )
    return narrow_matches.unionByName(
        wide_matches.join(store(baskets.wide.drop("items")).lookup, "row"),
        allowMissingColumns=True,
    )


def count_candidates(
    baskets: Baskets, candidates: DataFrame, max_length: int | None = None
) -> DataFrame:
    """Return ``(items, freq)`` for each candidate found in at least one basket. Candidates must be distinct."""
    matches = explode_candidates(
        baskets, candidates.select(col("items").alias("subset")), max_length
    )
    return matches.groupBy(col("subset").alias("items")).agg(
        F.sum("freq").alias("freq")
    )


def _explode_prefixes(
    baskets: DataFrame, itemsets: MaterialisedFrame, prefix_length: int
) -> DataFrame:
    """Return one row per basket and itemset prefix (``_beginning``) it contains, up to ``prefix_length`` items."""
    extensions = itemsets.like(
        itemsets.frame.selectExpr(
            "subset",
            f"explode(sequence(1, least(size(subset), {prefix_length}))) AS length",
        )
        .groupBy(F.expr("slice(subset, 1, length) AS _beginning"))
        .agg(collect_set(get("subset", "length")).alias("_next"))
    )
    prefixes = baskets.withColumn("_item", explode("items")).withColumn(
        "_beginning", array("_item")
    )
    for length in range(1, prefix_length):
        # A null next item terminates the prefix.
        next_items = f"if(size(_beginning) = {length}, concat(array_intersect(_next, items), array(NULL)), array(NULL))"
        prefixes = (
            prefixes.join(extensions, "_beginning")
            .withColumn("_item", explode(F.expr(next_items)))
            .withColumn(
                "_beginning",
                F.expr(
                    "if(_item IS NULL, _beginning, concat(_beginning, array(_item)))"
                ),
            )
            .drop("_next")
        )
    return prefixes.drop("_item")


def _enumerate_subsets(
    baskets: DataFrame,
    max_length: int,
    with_empty: bool,
    among: MaterialisedFrame | None = None,
) -> tuple[DataFrame, list[str]]:
    """Return one row per subset of ``items``, and SQL expressions for the subset's items, padded with nulls.

    A subset is an increasing list of positions in ``items``; a repeated position terminates it.
    """
    subsets = baskets if with_empty else baskets.where("size(items) > 0")
    previous = "-1"
    start = "-1" if with_empty else "0"
    stop = "size(items) - 1"
    item_exprs = []
    for depth in range(max_length):
        position = f"_position_{depth}"
        item_expr = f"if({position} > {previous}, items[{position}], NULL)"
        subsets = subsets.selectExpr(
            "*", f"explode(sequence({start}, {stop})) AS {position}"
        )
        if among:
            allowed_items = among.lookup.select(col("item").alias("_allowed"))
            subsets = subsets.join(
                allowed_items, F.expr(f"{item_expr} = _allowed"), "left"
            )
            subsets = subsets.where(f"{item_expr} <=> _allowed").drop("_allowed")
        item_exprs.append(item_expr)
        previous, start, stop = (
            position,
            position,
            f"if({position} > {previous}, size(items) - 1, {position})",
        )
    return subsets, item_exprs
