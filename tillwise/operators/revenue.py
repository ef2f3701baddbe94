"""High-utility itemset mining with revenue as the utility (Liu and Qu 2012).

An itemset's revenue is the revenue of its products in the baskets that contain all of them. It can increase when a
product is added, so pruning uses two upper bounds. ``ceiling`` sums the highest product amounts in the itemset's
baskets and bounds the revenue of every superset. ``prospect`` is the itemset's own revenue plus the highest amounts
that can still be added. Itemsets are extended in descending order of product revenue, so even a very large
order adds little to the ``prospect`` of a low-revenue itemset.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    col,
    collect_set,
    count,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from tillwise.functions.measures import count_threshold
from tillwise.operators.baskets import Baskets, on_first_page, sum_weights
from tillwise.operators.itemsets import union_all
from tillwise.operators.stored import (
    MaterialisedFrame,
    checkpointed,
    repartition_for_compute,
    store,
)


def high_revenue_sets(
    lines: DataFrame, min_share: float, min_count: int, max_length: int
) -> DataFrame:
    """Return ``(items, freq, revenue_cents, revenue_share)`` for the product itemsets that meet both thresholds."""
    baskets = priced_baskets(lines, max_length)
    total_revenue = baskets.totals["value"]
    min_revenue = count_threshold(min_share, total_revenue)
    levels = candidate_itemsets(baskets, min_revenue, min_count, max_length)
    itemsets = union_all(
        level.frame.select("chosen", "freq", "revenue") for level in levels
    )
    return itemsets.where(col("revenue") >= min_revenue).select(
        sort_array("chosen").alias("items"),
        "freq",
        col("revenue").alias("revenue_cents"),
        (col("revenue") / total_revenue).alias("revenue_share"),
    )


def candidate_itemsets(
    baskets: Baskets, min_revenue: int, min_count: int, max_length: int
) -> Iterator[MaterialisedFrame]:
    """Yield ``(chosen, freq, revenue)`` per length for itemsets that meet ``min_revenue`` or could once extended."""
    narrow = baskets.narrow.selectExpr(
        "slice(items.product, 1, 0) AS chosen", "0L AS revenue", "items", "ceiling"
    )
    wide = candidates = None
    wide_members = baskets.wide_members
    wide_bounds = wide_members and _wide_basket_bounds(wide_members)
    for length in range(1, max_length + 1):
        extensions = narrow.select("*", posexplode("items").alias("position", "item"))
        if candidates:
            sibling = expr(
                f"array_append(slice(chosen, 1, {length - 2}), item.product)"
            )
            extensions = extensions.join(
                candidates.lookup.selectExpr("chosen AS sibling"),
                sibling == col("sibling"),
                "left_semi",
            )
        narrow = _extend_itemsets(extensions)
        remaining = max_length - length
        contributions = _revenue_contributions(narrow, remaining)
        is_candidate = (col("freq") >= min_count) & (
            col("ceiling" if remaining else "revenue") >= min_revenue
        )
        if wide_members:
            # The narrow-basket totals also determine which itemsets need a lookup in the wide baskets.
            contributions = checkpointed(
                _prune_by_upper_bound(
                    _sum_contributions(contributions), wide_bounds, length, is_candidate
                )
            )
            wide = _extend_itemsets(
                _wide_basket_extensions(wide_members, wide, contributions, min_count)
            )
            contributions = contributions.unionByName(
                _revenue_contributions(wide, remaining)
            )

        candidates = store(_sum_contributions(contributions).where(is_candidate))
        promising = (
            candidates.where(col("prospect") >= min_revenue)
            if remaining
            else candidates
        )
        yield promising

        narrow = narrow.join(promising.lookup, "chosen", "left_semi")
        narrow = narrow.selectExpr(
            "chosen",
            "revenue",
            "slice(items, position + 2, size(items)) AS items",
            "ceiling",
        )
        if wide_members:
            wide = wide.join(promising.lookup, "chosen", "left_semi")


def priced_baskets(lines: DataFrame, max_length: int) -> Baskets:
    """Collect each order's paid products as ``(place, product, amount, dearest_later)``.

    Normal-sized orders need only one shuffle.
    """
    paid_lines = lines.where("product_id IS NOT NULL AND amount_cents > 0").selectExpr(
        "order_id", "product_id AS product", "amount_cents", "line_no"
    )
    sales = paid_lines.groupBy("product").agg(
        (-F.sum("amount_cents")).alias("place"), count("*").alias("n_lines")
    )
    sort_keys = store(sales, lines=F.sum("n_lines"))
    overflow = (
        paid_lines.where(~on_first_page()).distinct().groupBy("order_id", "product")
    )
    combined_lines = paid_lines.where(on_first_page()).union(
        overflow.agg(F.sum("amount_cents"), F.min("line_no"))
    )
    reverse_window = Window.partitionBy("order_id").orderBy(
        desc("place"), desc("product")
    )
    # Limit the lines per task, since each task sorts and groups them several times and then counts their itemsets.
    orders = (
        repartition_for_compute(
            combined_lines, "order_id", rows=sort_keys.stats["lines"] or 0
        )
        .groupBy("order_id")
        .agg(collect_set(struct("product", "amount_cents", "line_no")).alias("lines"))
        .select("order_id", inline("lines"))
        .groupBy("order_id", "product")
        .agg(F.sum("amount_cents").alias("amount"))
        .join(sort_keys.lookup, "product")
        .withColumn(
            "dearest",
            F.max("amount").over(
                reverse_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy("order_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, product, amount, nvl(dearest, 0) dearest_later))) AS items"
            ),
            F.sum("amount").alias("value"),
        )
    )
    top_amounts = F.slice(sort_array("items.amount", asc=False), 1, max_length)
    ceiling = aggregate(
        top_amounts, lit(0).cast("bigint"), lambda acc, amount: acc + amount
    )
    return Baskets.of(
        orders.select("items", "value", ceiling.alias("ceiling")), "value", "ceiling"
    )


def _extend_itemsets(extensions: DataFrame) -> DataFrame:
    """Append each row's ``item`` to its itemset and update the revenue."""
    updated_cols = {
        "chosen": array_append("chosen", col("item.product")),
        "revenue": col("revenue") + col("item.amount"),
        "dearest_later": col("item.dearest_later"),
    }
    return extensions.withColumns(updated_cols).drop("item")


def _revenue_contributions(occurrences: DataFrame, remaining: int) -> DataFrame:
    """Return each occurrence's contribution to its itemset's totals, with upper bounds if items can still be added."""
    extension_bound = (col("revenue") + remaining * col("dearest_later")).alias(
        "prospect"
    )
    return occurrences.select(
        "chosen",
        lit(1).alias("freq"),
        "revenue",
        *(["ceiling", extension_bound] if remaining else []),
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("chosen").agg(
        *sum_weights(contributions.drop("chosen").columns)
    )


def _wide_basket_bounds(wide_members: MaterialisedFrame) -> MaterialisedFrame:
    """Aggregate ``freq``, ``revenue`` and ``ceiling`` per product over the wide baskets only."""
    by_product = wide_members.frame.groupBy("item.product")
    return store(
        by_product.agg(
            count("*").alias("freq"),
            F.sum("item.amount").alias("revenue"),
            *sum_weights(["ceiling"]),
        )
    )


def _prune_by_upper_bound(
    totals: DataFrame, wide_bounds: MaterialisedFrame, length: int, is_candidate: Column
) -> DataFrame:
    """Filter ``totals`` to itemsets that would be candidates if their products always co-occurred in wide baskets."""
    joined = totals.withColumn("so_far", struct("*"))
    aliases = [f"wide_{i}" for i in range(length)]
    for i, alias in enumerate(aliases):
        product_bounds = wide_bounds.lookup.select(struct("*").alias(alias))
        joined = joined.join(
            product_bounds, col("chosen")[i] == col(f"{alias}.product"), "left"
        )

    def compute_upper_bound(metric: str) -> Column:
        product_totals = [zeroifnull(f"{alias}.{metric}") for alias in aliases]
        return col(metric) + (
            sum(product_totals)
            if metric == "revenue"
            else array_min(array(product_totals))
        )

    upper_bounds = {
        metric: compute_upper_bound(metric)
        for metric in totals.columns
        if metric in wide_bounds.frame.columns
    }
    return joined.withColumns(upper_bounds).where(is_candidate).select("so_far.*")


def _wide_basket_extensions(
    wide_members: MaterialisedFrame,
    occurrences: DataFrame | None,
    narrow_itemsets: DataFrame,
    min_count: int,
) -> DataFrame:
    """Join itemset ``occurrences`` in wide baskets to the later items that could form a frequent extension.

    Unless the itemset and the item each occur in ``min_count`` wide baskets, the extension must also occur in a narrow
    basket. Those extensions, the distinct ``narrow_itemsets``, are looked up in the few wide baskets of the rarer side.
    """
    if occurrences is None:
        return wide_members.frame.selectExpr(
            "*", "cast(array() AS array<bigint>) AS chosen", "0L AS revenue"
        )

    def split_by_frequency(rows: MaterialisedFrame, key: str) -> list[DataFrame]:
        common_keys = rows.like(
            rows.frame.groupBy(key).count().where(col("count") >= min_count)
        )
        return [
            rows.frame.join(common_keys, key, how) for how in ("left_semi", "left_anti")
        ]

    itemsets = store(
        occurrences.selectExpr("row", "chosen", "revenue", "position AS reached")
    )
    items = store(wide_members.frame.withColumn("product", col("item.product")))
    common_itemsets, rare_itemsets = split_by_frequency(itemsets, "chosen")
    common_items, rare_items = split_by_frequency(items, "product")
    narrow_extensions = narrow_itemsets.selectExpr(
        "slice(chosen, 1, size(chosen) - 1) AS chosen",
        "element_at(chosen, -1) AS product",
    )
    return union_all(
        [
            repartition_for_compute(common_itemsets)
            .join(items.like(common_items), "row")
            .where("position > reached"),
            narrow_extensions.join(itemsets.like(rare_itemsets), "chosen").join(
                items.lookup, ["row", "product"]
            ),
            narrow_extensions.join(items.like(rare_items), "product").join(
                itemsets.like(common_itemsets), ["row", "chosen"]
            ),
        ]
    )
