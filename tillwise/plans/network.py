"""Analysis of the co-purchase graph, whose edges link products that appear in the same baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillwise.operators.graph import communities, connected_components, page_rank
from tillwise.operators.pairs import co_purchases
from tillwise.operators.stored import store
from tillwise.plans.shop import Shop


def product_affinity_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.0001,
    min_count: int = 3,
    min_lift: float = 3.0,
) -> DataFrame:
    """Group products into the connected components of the high-lift co-purchase graph."""
    members = store(
        connected_components(
            _co_purchase_edges(Shop(spark, data_dir), min_support, min_count, min_lift)
        )
    )
    sizes = members.lookup.groupBy("component").agg(count("*").alias("group_size"))
    groups = members.frame.join(sizes, "component")
    return groups.selectExpr(
        "item AS product_id", "component AS group_id", "group_size"
    )


def product_centrality(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = 2,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Score product centrality in the co-purchase graph with weighted PageRank. The scores sum to 1."""
    scores = page_rank(
        _co_purchase_edges(Shop(spark, data_dir), min_count=min_count),
        damping,
        tolerance,
    )
    return scores.withColumnRenamed("item", "product_id")


def product_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.0001,
    min_count: int = 3,
    min_lift: float = 3.0,
    min_gain: float = 0.001,
) -> DataFrame:
    """Detect communities in the high-lift co-purchase graph, as an alternative to the curated taxonomy."""
    members = communities(
        _co_purchase_edges(Shop(spark, data_dir), min_support, min_count, min_lift),
        min_gain,
    )
    return members.selectExpr("item AS product_id", "community AS community_id")


def _co_purchase_edges(
    shop: Shop, min_support: float = 0.0, min_count: int = 1, min_lift: float = 0.0
) -> DataFrame:
    pairs = co_purchases(shop.product_baskets(), min_support, min_count)
    return pairs.where(col("lift") >= min_lift).selectExpr("a", "b", "freq AS weight")
