"""Basket datasets: the persisted basket table, long-format tokens and size statistics."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    size,
    try_divide,
)

from tillwise.functions.periods import month_label, month_number
from tillwise.functions.tokens import leaf_tokens, parents, tag_token, tagged_leaves
from tillwise.operators.baskets import product_baskets
from tillwise.operators.itemsets import union_all
from tillwise.plans.shop import Shop
from tillwise.plans.studies import ITEMSET_STUDIES, format_itemsets
from tillwise.sources.batch_tables import SUCCESS_MARKER_OPTIONS
from tillwise.sources.workspace import resolve_output_dir

BASKET_SCHEMA = "order_id bigint, year_month string, payment string, status string, leaves array<string>, parents array<string>"
# Basket table partition value for orders with a null order date.
UNKNOWN_MONTH = "unknown"


def basket_table_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    month: str | None = None,
) -> DataFrame:
    """Write one row per basket with its leaf and parent categories, partitioned by month, and return the table.

    If ``month`` is given (e.g. ``2023-04`` or ``unknown``), only that partition is overwritten.
    """
    table_location = resolve_output_dir(spark, output_dir, "basket_table") / "baskets"
    shop = Shop(spark, data_dir)
    baskets = (
        shop.category_baskets()
        if month is None
        else shop.baskets_of(shop.orders(_in_month(month)))
    )
    year_month = coalesce(month_label(month_number("order_date")), lit(UNKNOWN_MONTH))
    baskets_df = baskets.rows().select(
        "order_id",
        year_month.alias("year_month"),
        "payment",
        "status",
        tagged_leaves().alias("leaves"),
        parents().alias("parents"),
    )
    if month is None:
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        writer = baskets_df.hint("rebalance", "year_month").write.partitionBy(
            "year_month"
        )
        writer = writer.options(**SUCCESS_MARKER_OPTIONS)
        target = table_location
    else:
        writer = baskets_df.drop("year_month").hint("rebalance").write
        target = table_location / f"year_month={month}"
    with target.replacement() as staging:
        writer.parquet(staging.path)
    return (
        spark.read.schema(BASKET_SCHEMA)
        .parquet(table_location.path)
        .select(*baskets_df.columns)
    )


def basket_table_studies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: str | None = None,
) -> DataFrame:
    """Mine itemsets for the three studies from the persisted basket table, building it only if it is missing.

    This avoids scanning order lines and shuffling baskets. ``since`` (e.g. ``2025-01``) prunes earlier partitions.
    """
    output_location = resolve_output_dir(spark, output_dir, "basket_table")
    if not (output_location / "baskets" / "_SUCCESS").exists():
        basket_table_build(spark, data_dir, output_location.path)
    baskets_df = spark.read.schema(BASKET_SCHEMA).parquet(
        (output_location / "baskets").path
    )
    if since:
        baskets_df = baskets_df.where(
            (col("year_month") >= since) & (col("year_month") != UNKNOWN_MONTH)
        )
    baskets = (
        Shop(spark, data_dir)
        .catalogue.listed_baskets(baskets_df, "payment", "status")
        .stored("payment", "status")
    )
    return union_all(
        format_itemsets(study.itemsets(baskets)).select(
            lit(study.name).alias("study"), "*"
        )
        for study in ITEMSET_STUDIES
    )


def basket_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each basket into one row per leaf, parent, payment and status token, for ad hoc analysis."""
    tokens_by_kind = {
        "leaf": leaf_tokens(),
        "parent": parents(),
        "payment": array(tag_token("payment")),
        "status": array(tag_token("status")),
    }
    token_map = map_from_arrays(
        lit(list(tokens_by_kind)), array(*tokens_by_kind.values())
    )
    baskets = Shop(spark, data_dir).category_baskets().rows()
    return (
        baskets.select("order_id", explode(token_map).alias("kind", "tokens"))
        .select("order_id", "kind", explode("tokens").alias("token"))
        .dropna(subset="token")
    )


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by their number of distinct products, leaf categories and parent categories, including zero."""
    shop = Shop(spark, data_dir)
    lines = shop.table("order_lines")
    product_counts = product_baskets(lines).select(
        "order_id", size("items").alias("product")
    )
    category_counts = (
        shop.catalogue.baskets(lines, "order_id")
        .rows()
        .select(
            "order_id",
            size("categories").alias("leaf"),
            size(parents()).alias("parent"),
        )
    )
    return (
        shop.orders()
        .select("order_id")
        .join(product_counts, "order_id", "left")
        .join(category_counts, "order_id", "left")
        .fillna(0)
        .unpivot([], ["product", "leaf", "parent"], "granularity", "basket_size")
        .groupBy("granularity", "basket_size")
        .agg(count("*").alias("n_orders"))
        .withColumn(
            "share",
            col("n_orders") / F.sum("n_orders").over(Window.partitionBy("granularity")),
        )
    )


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket count (the support denominator), the distinct count, and the mean and maximum sizes."""
    profiles = Shop(spark, data_dir).category_baskets().profiles()
    n_baskets = coalesce(F.sum("freq"), lit(0))
    return profiles.agg(
        n_baskets.alias("n_baskets"),
        count("*").alias("n_distinct"),
        try_divide(F.sum(col("freq") * size("categories")), n_baskets).alias(
            "mean_leaves"
        ),
        try_divide(F.sum(col("freq") * size(parents())), n_baskets).alias(
            "mean_parents"
        ),
        F.max(size("categories")).alias("max_leaves"),
    )


def _in_month(month: str) -> Column:
    """Build a range predicate on ``order_date``; unlike a label comparison, it can be pushed down to Parquet."""
    if month == UNKNOWN_MONTH:
        return col("order_date").isNull()
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"a month is written like 2023-04, got {month!r}")
    start = lit(f"{month}-01").cast("timestamp_ntz")
    return (col("order_date") >= start) & (
        col("order_date") < start + expr("INTERVAL 1 MONTH")
    )
