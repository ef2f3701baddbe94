"""Basket representation and builders used by the itemset mining operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tillwise.operators.stored import (
    MaterialisedFrame,
    materialise_with_stats,
    repartition_for_compute,
    store,
)

# Line numbers per page. They are unique within an order, so a page has at most this many distinct lines.
PAGE_LINES = 1024
# Baskets with more items than this are treated as wide.
WIDE_BASKET = 256


@dataclass(frozen=True)
class Baskets:
    """Materialised baskets with a sorted, deduplicated ``items`` array and one or more integer weights.

    A weight is the row's contribution to the count of every itemset it contains. Using one weight column
    per population (e.g. this year and last year) counts several populations in the same passes.

    Operators process a narrow basket within its row. A wide basket is distributed across the cluster:
    it is exploded and joined by item, or split into tiles when its pairs are needed.
    """

    frame: DataFrame
    totals: Mapping[str, int]
    widest: int

    @classmethod
    def of(cls, df: DataFrame, *weights: str) -> Baskets:
        """Materialise baskets with a unique ``row`` ID. The weight defaults to ``freq``, or 1 if that is missing."""
        if not weights and "freq" not in df.columns:
            df = df.withColumn("freq", lit(1))
        weights = weights or ("freq",)
        with_row_id = df.withColumn("row", monotonically_increasing_id())
        df, stats = materialise_with_stats(
            with_row_id,
            _widest=F.max(size("items")),
            **{name: F.sum(name) for name in weights},
        )
        return cls(
            df, {name: stats[name] or 0 for name in weights}, stats["_widest"] or 0
        )

    @property
    def weights(self) -> list[str]:
        return list(self.totals)

    @property
    def count(self) -> int:
        """The number of baskets, i.e. the sum of ``freq``."""
        return self.totals["freq"]

    @property
    def narrow(self) -> DataFrame:
        return self.frame.where(size("items") <= WIDE_BASKET)

    @property
    def wide(self) -> DataFrame:
        return self.frame.where(size("items") > WIDE_BASKET)

    @cached_property
    def wide_members(self) -> MaterialisedFrame | None:
        """The wide baskets exploded to ``(row, position, item, *weights)``, or None if there are none."""
        if self.widest <= WIDE_BASKET:
            return None
        return store(
            repartition_for_compute(
                self.wide.select(
                    "row", posexplode("items").alias("position", "item"), *self.weights
                )
            )
        )

    def wide_pairs(self, allowed_items: MaterialisedFrame | None = None) -> DataFrame:
        """Return ``(*weights, a, b)`` for every pair in the wide baskets, optionally limited to ``allowed_items``.

        Each basket is split into blocks of ``WIDE_BASKET`` items. Every pair of blocks forms a tile, and the
        tiles are repartitioned across all tasks before they are exploded.
        """
        members = self.wide_members.frame
        if allowed_items:
            members = members.join(
                allowed_items.lookup.select("item"), "item", "left_semi"
            )
        blocks = repartition_for_compute(
            members.groupBy(
                "row", expr(f"position div {WIDE_BASKET} AS block"), *self.weights
            )
            .agg(collect_list("item").alias("items"))
            .withColumn("last", F.max("block").over(Window.partitionBy("row")))
        )
        left_blocks = blocks.selectExpr(
            "row",
            "block AS i",
            "explode(sequence(block, last)) AS j",
            "items",
            *self.weights,
        )
        right_blocks = blocks.selectExpr(
            "row", "explode(sequence(0L, block)) AS i", "block AS j", "items AS others"
        )
        tiles = repartition_for_compute(
            left_blocks.join(right_blocks.hint("merge"), ["row", "i", "j"])
        )
        left_exploded = tiles.select(
            *self.weights, "others", explode("items").alias("a")
        )
        return left_exploded.select(
            *self.weights, "a", explode("others").alias("b")
        ).where("a < b")

    def wide_holders(
        self, pairs: DataFrame, first_col: str, second_col: str
    ) -> DataFrame:
        """Join pairs to the wide baskets containing both items. Cost scales with the matches on ``first_col``."""
        members = self.wide_members.lookup
        second_members = members.select("row", col("item").alias(second_col))
        return pairs.join(members.withColumnRenamed("item", first_col), first_col).join(
            second_members, ["row", second_col], "left_semi"
        )


def sum_weights(weights: Sequence[str]) -> list[Column]:
    """Return a sum aggregate for each weight column, aliased to the same name."""
    return [F.sum(name).alias(name) for name in weights]


def weight_if(condition: Column, weight: Column | int = 1) -> Column:
    """Return a population's weight column: ``weight`` where the condition is true, otherwise 0."""
    return when(condition, weight).otherwise(0)


def merge_duplicates(df: DataFrame, weights: Sequence[str] = ("freq",)) -> DataFrame:
    """Deduplicate on the non-weight columns and sum the weights, so downstream steps process each row once."""
    return repartition_for_compute(
        df.groupBy(*(name for name in df.columns if name not in weights)).agg(
            *sum_weights(weights)
        )
    )


def on_first_page() -> Column:
    """Return a predicate for the first ``PAGE_LINES`` line numbers, which cover a typical order in full."""
    return col("line_no").between(0, PAGE_LINES - 1)


def product_baskets(
    lines: DataFrame, item_col: str = "product_id", rows: int | None = None
) -> DataFrame:
    """Return ``(order_id, items)`` with the distinct non-null ``item_col`` values of each order that has any.

    Typical orders need one shuffle. To limit skew, lines beyond an order's first page are deduplicated across
    the cluster first, so even an order with a third of all lines reaches its task as one page plus one
    row per product. Parquet statistics let the scan for those lines skip nearly all the data.

    If ``rows`` is given, the data is repartitioned by order into enough partitions for that row count, and
    a later join on the order reuses that partitioning.
    """
    valid_lines = lines.where(col(item_col).isNotNull())
    overflow = (
        valid_lines.where(~on_first_page()).select("order_id", item_col).distinct()
    )
    entries = (
        valid_lines.where(on_first_page()).select("order_id", item_col).union(overflow)
    )
    if rows is not None:
        entries = repartition_for_compute(entries, "order_id", rows=rows)
    return entries.groupBy("order_id").agg(
        sort_array(collect_set(item_col)).alias("items")
    )


def baskets_with_last_item(
    lines: DataFrame, orders: MaterialisedFrame, rows: int
) -> DataFrame:
    """Return ``(order_id, last_id, items)`` with the last scanned product and distinct products of each order.

    Only the given ``orders``, which must be distinct, are included. As in ``product_baskets``, lines beyond
    the first page are pre-aggregated, and ``rows`` determines the number of partitions.
    """
    valid_lines = lines.where(col("product_id").isNotNull()).select(
        "order_id", "product_id", "line_no"
    )
    overflow_lines = valid_lines.where(~on_first_page() | col("line_no").isNull())
    overflow = overflow_lines.groupBy("order_id", "product_id").agg(F.max("line_no"))
    entries = repartition_for_compute(
        valid_lines.where(on_first_page()).union(overflow), "order_id", rows=rows
    )
    # Use an inner join because Spark would push a semi join below the repartition.
    by_order = entries.join(orders.lookup.select("order_id"), "order_id").groupBy(
        "order_id"
    )
    return by_order.agg(
        max_by("product_id", "line_no").alias("last_id"),
        collect_set("product_id").alias("items"),
    )


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated ``(order_id, line_no, *columns)`` rows.

    Grouping by page bounds the group size and, unlike ``distinct``, keeps an order's lines co-located, so
    a later aggregation by order benefits from partial aggregation before its shuffle.
    """
    page = floor(col("line_no") / PAGE_LINES)
    pages = lines.groupBy("order_id", page).agg(
        collect_set(struct("line_no", *columns)).alias("lines")
    )
    return pages.select("order_id", inline("lines"))
