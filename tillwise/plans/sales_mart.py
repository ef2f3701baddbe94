"""Sales mart combining store orders, web checkouts and franchise receipts, with rollups at every level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    transform,
)

from tillwise.functions.periods import month_label, month_number, quarter_label
from tillwise.functions.tokens import parents
from tillwise.operators.baskets import sum_weights
from tillwise.operators.categories import Catalogue
from tillwise.operators.itemsets import union_all
from tillwise.operators.ordering import last_per_key
from tillwise.operators.stored import checkpointed, repartition_for_compute, store
from tillwise.plans.shop import STUDY_TABLES, Shop, all_not_null
from tillwise.sources.receipts import VERSION_ORDER, parse_receipts
from tillwise.sources.reports import replace_table
from tillwise.sources.workspace import resolve_output_dir

# Dimension value that marks a rollup over all channels, periods or categories.
ALL = "all"
MEASURES = ("n_baskets", "units")


def all_channel_sales_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the line items of all three channels to ``sales``, and basket and unit rollups to ``totals``.

    Undated purchases and uncategorised lines are excluded, and only the latest version of each receipt is used.
    """
    shop = Shop(spark, data_dir).require(*STUDY_TABLES, "web_checkouts", "receipt_feed")
    folder = resolve_output_dir(spark, output_dir, "sales_mart")
    sales = replace_table(sales_lines(shop), folder / "sales")
    return replace_table(sales_totals(sales, shop.catalogue), folder / "totals")


def sales_lines(shop: Shop) -> DataFrame:
    """Return deduplicated lines as ``(channel, purchase, line_no, purchased_at, product_id, leaf, parent, quantity)``.

    A SKU shared by several products resolves to the lowest product id.
    """
    skus = store(
        shop.table("products")
        .groupBy("sku")
        .agg(F.min("product_id").alias("product_id"))
    )

    def explode_cart(
        purchases: DataFrame, key_col: str, time_col: str, cart_col: str
    ) -> DataFrame:
        exploded = purchases.select(key_col, time_col, posexplode(cart_col)).toDF(
            "purchase", "purchased_at", "place", "entry"
        )
        return exploded.selectExpr("*", "place + 1 AS line_no", "entry.*").join(
            skus.lookup, "sku"
        )

    orders = shop.orders(all_not_null("order_date")).selectExpr(
        "order_id", "order_id AS purchase", "order_date purchased_at"
    )
    checkouts = shop.table("web_checkouts").where(all_not_null("checkout_at"))
    # Checkpoint so that the rejection filter does not parse every payload again.
    messages = checkpointed(
        parse_receipts(repartition_for_compute(shop.table("receipt_feed"))).drop(
            "payload"
        )
    )
    receipts = last_per_key(
        messages.where("rejection IS NULL"), "receipt_no", VERSION_ORDER
    )
    lines_by_channel = {
        "store": shop.table("order_lines")
        .dropDuplicates(["order_id", "line_no"])
        .join(orders, "order_id"),
        "web": explode_cart(
            checkouts, "checkout_id", "checkout_at", "cart"
        ).dropDuplicates(["purchase", "line_no"]),
        "franchise": explode_cart(receipts, "receipt_no", "order_date", "lines"),
    }
    columns = ["line_no", "purchased_at", "product_id", "leaf", "parent", "quantity"]
    return union_all(
        lines.join(shop.catalogue.assignment.lookup, "product_id").select(
            lit(channel).alias("channel"), col("purchase").cast("string"), *columns
        )
        for channel, lines in lines_by_channel.items()
    )


def sales_totals(sales: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Roll up sales to ``(channel, period, granularity, category, n_baskets, units, support)``.

    ``units`` sums only positive quantities. Lines are aggregated per channel and month only. Each purchase has
    exactly one channel and one month, so the measures are additive across both dimensions.
    """
    monthly = sales.withColumn("month", month_number("purchased_at"))
    profiles = catalogue.baskets(monthly, "channel", "month", "purchase").profiles(
        "channel", "month"
    )
    units_sold = monthly.groupBy("channel", "month", "leaf", "parent").agg(
        expr("sum(greatest(quantity, 0)) AS units")
    )
    facts = profiles.selectExpr(
        "channel", "month", "categories", "freq AS n_baskets", "0L AS units"
    ).union(
        units_sold.selectExpr(
            "channel", "month", "array(struct(leaf, parent))", "0L", "units"
        )
    )
    levels = concat(
        _category_structs("leaf", col("categories.leaf")),
        _category_structs("parent", parents()),
        _category_structs(ALL, lit([ALL])),
    )
    grouped = facts.select("*", inline(levels)).groupBy(
        "channel", "month", "granularity", "category"
    )

    periods = array(
        month_label(col("month")), quarter_label(expr("month div 3")), lit(ALL)
    )
    total_baskets = F.max("n_baskets").over(Window.partitionBy("channel", "period"))
    return (
        grouped.agg(*sum_weights(MEASURES))
        .withColumn("channel", explode(array("channel", lit(ALL))))
        .withColumn("period", explode(periods))
        .groupBy("channel", "period", "granularity", "category")
        .agg(*sum_weights(MEASURES))
        .withColumn("support", col("n_baskets") / total_baskets)
    )


def _category_structs(granularity: str, names: Column) -> Column:
    return transform(
        names,
        lambda name: struct(
            lit(granularity).alias("granularity"), name.alias("category")
        ),
    )
