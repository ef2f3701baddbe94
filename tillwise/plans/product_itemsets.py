"""Product-level frequent itemset mining.

A basket here is the distinct product ids of one order's lines, including uncatalogued products and orders
without a header. Baskets are never filtered or truncated by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, get, lit

from tillwise.operators.condensed import maximal_itemsets, top_itemsets
from tillwise.operators.itemsets import frequent_itemsets
from tillwise.operators.ordering import with_rank, with_running_total
from tillwise.operators.pairs import co_purchases, frequent_items
from tillwise.operators.revenue import high_revenue_sets
from tillwise.operators.stored import store
from tillwise.plans.shop import Shop

PAIR_NAMES = {"a": "product_a", "b": "product_b"}


def product_supports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by support, with the share of baskets fully covered by the products up to each rank."""
    baskets = Shop(spark, data_dir).product_baskets()
    ranked = store(
        with_rank(frequent_items(baskets, lit(True)).frame, [desc("freq"), "item"])
    )
    max_rank_counts = (
        baskets.frame.select("order_id", explode("items").alias("item"))
        .join(ranked.lookup, "item")
        .groupBy("order_id")
        .agg(F.max("rank_no").alias("rank_no"))
        .groupBy("rank_no")
        .count()
    )
    products = ranked.frame.join(
        ranked.like(max_rank_counts), "rank_no", "left"
    ).fillna({"count": 0})
    return with_running_total(products, ["rank_no"], col("count"), "served").select(
        col("item").alias("product_id"),
        "freq",
        (col("freq") / baskets.count).alias("support"),
        "rank_no",
        (col("served") / baskets.count).alias("served_share"),
    )


def product_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.0001,
    min_count: int = 3,
) -> DataFrame:
    """Find frequent product pairs, with support and lift."""
    baskets = Shop(spark, data_dir).product_baskets()
    pairs = co_purchases(baskets, min_support, min_count).withColumn(
        "support", col("freq") / baskets.count
    )
    return pairs.select("a", "b", "freq", "support", "lift").withColumnsRenamed(
        PAIR_NAMES
    )


def product_triples(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.0002,
    min_count: int = 3,
) -> DataFrame:
    """Find frequent triples as candidates for bundles.

    ``all_confidence`` is a triple's count divided by the count of its most frequent item.
    """
    itemsets = store(
        frequent_itemsets(
            Shop(spark, data_dir).product_baskets(),
            min_support,
            min_count,
            max_length=3,
        )
    )
    item_counts = itemsets.lookup.where("size(items) = 1").selectExpr(
        "items[0] AS item", "freq AS own_freq"
    )
    return (
        itemsets.frame.where("size(items) = 3")
        .withColumn("item", explode("items"))
        .join(item_counts, "item")
        .groupBy("items", "freq", "support")
        .agg((col("freq") / F.max("own_freq")).alias("all_confidence"))
        .select(
            *(
                get("items", index).alias(f"product_{suffix}")
                for index, suffix in enumerate("abc")
            ),
            "freq",
            "support",
            "all_confidence",
        )
    )


def product_itemsets_any_length(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.0005,
    min_count: int = 5,
) -> DataFrame:
    """Find all frequent product itemsets, with no length limit."""
    itemsets = frequent_itemsets(
        Shop(spark, data_dir).product_baskets(), min_support, min_count
    )
    return itemsets.selectExpr("items AS product_ids", "freq", "support")


def maximal_product_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.001,
    min_count: int = 5,
) -> DataFrame:
    """Find the maximal frequent product itemsets: those with no frequent superset."""
    itemsets = maximal_itemsets(
        Shop(spark, data_dir).product_baskets(), min_support, min_count
    )
    return itemsets.selectExpr("items AS product_ids", "freq", "support")


def top_product_itemsets(
    spark: SparkSession, data_dir: str, *, top: int = 200, min_count: int = 2
) -> DataFrame:
    """Find the ``top`` most frequent product itemsets, without requiring a support threshold."""
    itemsets = top_itemsets(Shop(spark, data_dir).product_baskets(), top, min_count)
    return itemsets.selectExpr("rank_no", "items AS product_ids", "freq", "support")


def high_revenue_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.001,
    min_count: int = 3,
    max_length: int = 3,
) -> DataFrame:
    """Find product itemsets that account for at least ``min_share`` of the revenue from positive-amount lines."""
    itemsets = high_revenue_sets(
        Shop(spark, data_dir).table("order_lines"), min_share, min_count, max_length
    )
    return itemsets.withColumnRenamed("items", "product_ids")
