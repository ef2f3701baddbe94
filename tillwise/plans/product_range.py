"""Assortment selection and product availability periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, explode

from tillwise.operators.assortment import choose_assortment
from tillwise.operators.availability import selling_periods
from tillwise.operators.baskets import distinct_lines
from tillwise.operators.stored import checkpointed
from tillwise.plans.shop import STUDY_TABLES, Shop, all_not_null


def assortment_selection(
    spark: SparkSession, data_dir: str, *, share: float = 0.1, max_exchanges: int = 3
) -> DataFrame:
    """Select a ``share`` of the products, aiming to maximise the value of fully covered baskets.

    Only lines with a product and a positive amount are included. ``served_cents`` is a product's revenue from baskets
    that contain only selected products.
    """
    if not 0 < share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, got {share}")
    lines = (
        Shop(spark, data_dir)
        .table("order_lines")
        .where("product_id IS NOT NULL AND amount_cents > 0")
    )
    amounts = (
        distinct_lines(lines, "product_id", "amount_cents")
        .groupBy("order_id", "product_id")
        .sum("amount_cents")
    )
    assortment = choose_assortment(
        amounts.toDF("basket", "item", "amount"), share, max_exchanges
    )
    return assortment.toDF("product_id", "revenue_cents", "kept", "served_cents")


def product_selling_periods(
    spark: SparkSession, data_dir: str, *, min_expected: int = 12
) -> DataFrame:
    """Split each product's history into selling periods and gaps in which only the rest of its leaf category sold.

    A gap is a period with no sales in which the product was expected in ``min_expected`` baskets: the time before
    its launch, a suspected stock-out, or the time since it was discontinued.
    """
    shop = Shop(spark, data_dir).require(*STUDY_TABLES)
    baskets = shop.orders_with_products(all_not_null("order_date"))
    order_items = checkpointed(
        baskets.selectExpr("order_id", "to_date(order_date) AS day", "items")
    ).select("order_id", "day", explode("items").alias("product_id"))
    sales = order_items.join(
        shop.catalogue.assignment.lookup, "product_id"
    ).withColumnRenamed("product_id", "item")
    daily_item_counts = sales.groupBy("item", "leaf", "day").agg(
        count("*").alias("freq")
    )
    daily_leaf_counts = sales.groupBy("leaf", "day").agg(
        count_distinct("order_id").alias("baskets")
    )
    return selling_periods(
        daily_item_counts, daily_leaf_counts, min_expected
    ).withColumnRenamed("item", "product_id")
