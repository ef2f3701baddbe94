"""Condensed representations of frequent itemsets: closed, maximal and top-k itemsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)

from tillwise.functions.measures import count_threshold
from tillwise.operators.baskets import Baskets, merge_duplicates
from tillwise.operators.itemsets import grow_pairs, union_all, with_support
from tillwise.operators.masked_closures import MAX_MASKED_ITEMS, closed_by_masks
from tillwise.operators.ordering import top_k
from tillwise.operators.pairs import (
    symmetrise_pairs,
    frequent_items,
    frequent_pairs,
    with_item_columns,
)
from tillwise.operators.stored import (
    MaterialisedFrame,
    checkpointed,
    store,
    tidy,
    written,
)

STEPS_PER_CHECKPOINT = 5


@tidy
def closed_itemsets(
    baskets: Baskets, min_support: float, min_count: int = 1
) -> DataFrame:
    """Return the frequent itemsets with no equally frequent superset, in the schema of ``frequent_itemsets``.

    If the frequent items fit in a bitmask, the same result is computed without shuffling baskets at each level.
    """
    threshold = count_threshold(min_support, baskets.count, min_count)
    items = frequent_items(baskets, col("freq") >= threshold)
    mine_closed = closed_by_masks if items.rows <= MAX_MASKED_ITEMS else _grow_closed
    return with_support(
        union_all(mine_closed(baskets, items, threshold)), baskets.count
    )


@tidy
def maximal_itemsets(
    baskets: Baskets, min_support: float, min_count: int = 1
) -> DataFrame:
    """Return the frequent itemsets with no frequent superset, in the schema of ``frequent_itemsets``."""
    threshold = count_threshold(min_support, baskets.count, min_count)
    items = frequent_items(baskets, col("freq") >= threshold)
    return with_support(
        union_all(_grow_closed(baskets, items, threshold, only_maximal=True)),
        baskets.count,
    )


def top_itemsets(baskets: Baskets, k: int, min_count: int = 2) -> DataFrame:
    """Return the ``k`` most frequent itemsets of two or more items with ``rank_no``, ranking shorter ones first on ties.

    The threshold is raised in two exact steps. Pairs of the ``k`` most frequent items give a lower bound on
    the ``k``-th pair's count, and a longer itemset can only qualify if all its pairs exceed that count.
    """
    items = frequent_items(baskets, col("freq") >= min_count)

    def find_top_pairs(
        candidate_items: MaterialisedFrame, min_freq: int
    ) -> MaterialisedFrame:
        is_frequent = col("freq") >= min_freq
        pairs = frequent_pairs(baskets, candidate_items.where(is_frequent), is_frequent)
        return store(
            pairs.orderBy(desc("freq"), "a", "b").limit(k), lowest=F.min("freq")
        )

    seed_pairs = find_top_pairs(
        store(items.frame.orderBy(desc("freq"), "item").limit(k)), min_count
    )
    pairs = find_top_pairs(
        items, seed_pairs.stats["lowest"] if seed_pairs.rows == k else min_count
    )
    is_frequent = col("freq") >= (
        pairs.stats["lowest"] + 1 if pairs.rows == k else min_count
    )
    # An itemset ranks below all its subsets of two or more items, so those must also fit in the top k.
    max_length = next(
        length for length in count(2) if 2 ** (length + 1) - length - 2 > k
    )
    candidates = union_all(
        grow_pairs(
            baskets, items, pairs.frame.where(is_frequent), is_frequent, max_length
        )
    )
    tied_pairs = pairs.frame.where(~is_frequent).select(
        array("a", "b").alias("items"), "freq"
    )
    ranked = top_k(
        candidates.unionByName(tied_pairs), [desc("freq"), size("items"), "items"], k
    )
    return with_support(ranked, baskets.count)


def _grow_closed(
    baskets: Baskets,
    items: MaterialisedFrame,
    threshold: int,
    only_maximal: bool = False,
) -> Iterator[DataFrame]:
    """Enumerate closed itemsets by closure extension, skipping non-closed ones (Uno, Kiyomi and Arimura 2004).

    Items are ordered by ascending frequency. An itemset's conditional baskets are ``(node, later, earlier, freq)``
    rows of the items that are frequent together with it. Later items are candidate extensions, and earlier
    items detect whether another branch reaches the same itemset. An itemset with neither is maximal.
    """
    is_frequent = col("freq") >= threshold
    self_pairs = items.frame.selectExpr("item AS a", "item AS b", "freq")
    counts = (
        symmetrise_pairs(frequent_pairs(baskets, items, is_frequent))
        .unionByName(self_pairs)
        .withColumn("node", lit(0))
    )
    closures = _compute_closures(counts, items)
    conditional = None
    for depth in count(1):
        # Checkpointing is faster, but a periodic table write is needed to reset the optimiser's estimates.
        materialise = checkpointed if depth % STEPS_PER_CHECKPOINT else written
        nodes = store(
            closures.withColumn("child", monotonically_increasing_id()),
            materialise,
            growing=F.max(size("to_add")),
        )
        itemsets = (
            nodes.frame.where("size(to_add) + size(passed) = 0")
            if only_maximal
            else nodes.frame
        )
        yield itemsets.select(
            sort_array("items").alias("items"), col("own_freq").alias("freq")
        )
        if not nodes.stats["growing"]:
            return
        nodes = nodes.where(size("to_add") > 0)
        projected = (
            _initial_projection(baskets, nodes)
            if conditional is None
            else _project_baskets(conditional, nodes)
        )
        conditional = materialise(merge_duplicates(projected.where("size(later) > 0")))
        if only_maximal:
            conditional = materialise(
                _prune_by_lookahead(conditional, nodes, threshold)
            )
        counts = (
            conditional.selectExpr(
                "node",
                "freq",
                "concat(later, earlier) AS others",
                "explode(later) AS a",
            )
            .withColumn("b", explode("others"))
            .groupBy("node", "a", "b")
            .agg(F.sum("freq").alias("freq"))
        )
        parents = nodes.lookup.selectExpr("child AS node", "items AS inherited")
        closures = _compute_closures(counts.where(is_frequent), items).join(
            parents, "node"
        )
        closures = closures.withColumn("items", concat("inherited", "items")).drop(
            "inherited"
        )


def _compute_closures(counts: DataFrame, items: MaterialisedFrame) -> DataFrame:
    """Compute the closure of each node extended by ``a``, from the frequent counts ``(node, a, b, freq)``.

    The ``items`` column holds ``a`` and every item present in all its baskets. If that includes an earlier item,
    the itemset belongs to another branch and is dropped. Other frequent co-occurring items go in ``to_add``
    if they sort after ``a``, otherwise in ``passed``.
    """
    return (
        with_item_columns(counts, items, "freq")
        .withColumn("is_earlier", expr("freq_b < freq_a OR freq_b = freq_a AND b < a"))
        .groupBy("node", "a")
        .agg(
            F.max("freq").alias("own_freq"),
            expr(
                "collect_list(struct(b, freq)) FILTER (WHERE NOT is_earlier) AS onward"
            ),
            expr("collect_list(b) FILTER (WHERE is_earlier) AS passed"),
            expr("max(if(is_earlier, freq, 0)) AS passed_freq"),
        )
        .where("passed_freq < own_freq")
        .withColumn(
            "items", expr("filter(onward, partner -> partner.freq = own_freq).b")
        )
        .withColumn(
            "to_add", expr("filter(onward, partner -> partner.freq < own_freq).b")
        )
        .drop("onward", "passed_freq")
    )


def _project_baskets(conditional: DataFrame, nodes: MaterialisedFrame) -> DataFrame:
    return (
        conditional.withColumn("a", explode("later"))
        .join(nodes.lookup, ["node", "a"])
        .selectExpr(
            "child AS node",
            "array_intersect(to_add, later) AS later",
            "array_intersect(passed, concat(later, earlier)) AS earlier",
            "freq",
        )
    )


def _initial_projection(baskets: Baskets, nodes: MaterialisedFrame) -> DataFrame:
    root_baskets = baskets.narrow.selectExpr(
        "0 AS node", "items AS later", "slice(items, 1, 0) AS earlier", "freq"
    )
    narrow_projection = _project_baskets(root_baskets, nodes)
    if not baskets.wide_members:
        return narrow_projection
    node_pairs = nodes.frame.selectExpr(
        "child AS node",
        "a",
        "size(to_add) AS n_later",
        "posexplode(concat(to_add, passed)) AS (place, b)",
    )
    wide_projection = (
        baskets.wide_holders(node_pairs, "a", "b")
        .groupBy("row", "node", "freq")
        .agg(
            expr("collect_list(b) FILTER (WHERE place < n_later) AS later"),
            expr("collect_list(b) FILTER (WHERE place >= n_later) AS earlier"),
        )
    )
    return narrow_projection.unionByName(wide_projection.drop("row"))


def _prune_by_lookahead(
    conditional: DataFrame, nodes: MaterialisedFrame, threshold: int
) -> DataFrame:
    """If an itemset stays frequent with all its later items added, keep only the baskets containing them all.

    No smaller itemset in that branch can be maximal, so the next iteration adds all those items at once.
    """
    joined = conditional.join(
        nodes.lookup.selectExpr("child AS node", "size(to_add) AS n_later"), "node"
    )
    lookahead_counts = (
        joined.where("size(later) = n_later")
        .groupBy("node", "n_later")
        .agg(F.sum("freq").alias("together"))
    )
    prunable_nodes = nodes.like(
        lookahead_counts.where(col("together") >= threshold).drop("together")
    )
    pruned = conditional.join(prunable_nodes, "node", "left").where(
        "n_later IS NULL OR size(later) = n_later"
    )
    return pruned.drop("n_later")
