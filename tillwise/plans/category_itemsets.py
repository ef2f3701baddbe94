"""Variants of the category study: closed, quarterly, cross-level and contrast itemsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from tillwise.functions.measures import count_threshold, lift
from tillwise.functions.periods import quarter_label, quarter_number
from tillwise.functions.tokens import category_tokens, format_itemset, tagged_leaves
from tillwise.operators.baskets import Baskets, product_baskets, weight_if
from tillwise.operators.condensed import closed_itemsets
from tillwise.operators.itemsets import (
    counts_by_group,
    fpgrowth_itemsets,
    frequent_itemsets,
    mine,
)
from tillwise.operators.pairs import frequent_items
from tillwise.operators.stored import store
from tillwise.operators.subsets import explode_subsets
from tillwise.plans.shop import Shop, is_refund, all_not_null
from tillwise.plans.studies import CATEGORY_STUDY, format_itemsets


def closed_category_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.005,
    min_count: int = 10,
) -> DataFrame:
    """Mine closed category itemsets of any length.

    No support information is lost, and no itemset appears both with and without the parent of one of its leaves.
    """
    return format_itemsets(
        closed_itemsets(Shop(spark, data_dir).token_baskets(), min_support, min_count)
    )


def itemsets_fpgrowth(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = CATEGORY_STUDY.min_support,
) -> DataFrame:
    """Mine category itemsets of any length with MLlib's FP-growth to cross-check the category study."""
    baskets = (
        Shop(spark, data_dir)
        .category_baskets()
        .rows()
        .select(category_tokens().alias("items"))
    )
    return format_itemsets(fpgrowth_itemsets(baskets, min_support))


def itemset_length_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = CATEGORY_STUDY.min_support,
) -> DataFrame:
    """Count frequent category itemsets by length to show what the study's maximum length of three excludes."""
    itemsets = frequent_itemsets(Shop(spark, data_dir).token_baskets(), min_support)
    return itemsets.groupBy(size("items").alias("set_length")).agg(
        count("*").alias("n_itemsets"), F.max("support").alias("max_support")
    )


def support_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    per_mille: Sequence[int] = (1, 2, 5, 10, 20, 50),
    max_length: int = 3,
) -> DataFrame:
    """Count frequent itemsets and the baskets they cover for each support threshold and itemset length.

    Itemsets are mined once, at the lowest threshold. A basket is covered if its most frequent
    itemset of the given length meets the threshold.
    """
    baskets = Shop(spark, data_dir).token_baskets()
    is_frequent = col("freq") >= count_threshold(min(per_mille) / 1000, baskets.count)
    subsets, subset_items = explode_subsets(
        baskets.frame, max_length, frequent_items(baskets, is_frequent)
    )
    counts = (
        subsets.groupBy("subset").agg(F.sum("freq").alias("freq")).where(is_frequent)
    )
    itemsets = store(
        counts.select(
            "subset", size(subset_items).alias("set_length"), col("freq").alias("reach")
        )
    )
    coverage = (
        subsets.join(itemsets.lookup, "subset")
        .groupBy("row", "freq", "set_length")
        .agg(F.max("reach").alias("reach"))
    )

    def build_summary(threshold: int, length: int) -> Column:
        predicate = f"set_length = {length} AND reach >= {count_threshold(threshold / 1000, baskets.count)}"
        return expr(f"""struct(
                {threshold} AS min_per_mille,
                {length} AS set_length,
                coalesce(sum(n_itemsets) FILTER (WHERE {predicate}), 0) AS n_itemsets,
                coalesce(sum(n_covered) FILTER (WHERE {predicate}), 0) AS n_covered
            )""")

    summaries = [
        build_summary(threshold, length)
        for threshold in per_mille
        for length in range(1, max_length + 1)
    ]
    return (
        itemsets.frame.selectExpr("set_length", "reach", "1L AS n_itemsets")
        .unionByName(
            coverage.selectExpr("set_length", "reach", "freq AS n_covered"),
            allowMissingColumns=True,
        )
        .agg(array(*summaries).alias("tallies"))
        .select(inline("tallies"))
    )


def cross_level_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    sku_support: float = 0.001,
    leaf_support: float = 0.005,
    parent_support: float = 0.02,
    min_count: int = 5,
) -> DataFrame:
    """Mine 2- and 3-itemsets across product, leaf and parent levels in which no item is an ancestor of another.

    An itemset must meet the threshold of its most granular item (Srikant and Agrawal 1995; Han and Fu 1995).
    """
    shop = Shop(spark, data_dir)
    thresholds = {"sku": sku_support, "leaf": leaf_support, "parent": parent_support}
    hierarchy_path = array(*(concat(lit(f"{level}:"), level) for level in thresholds))
    product_tokens = shop.catalogue.categorised_products().select(
        "product_id",
        hierarchy_path.alias("lineage"),
        posexplode(hierarchy_path).alias("level", "token"),
    )
    # Dictionary-encode the tokens for mining, then decode only the frequent itemsets.
    ancestors = expr("flatten(collect_set(slice(lineage, level + 2, 2))) AS ancestors")
    tokens = product_tokens.groupBy("token", "level").agg(ancestors)
    dictionary = store(tokens.withColumn("code", monotonically_increasing_id()))
    product_codes = store(
        product_tokens.join(dictionary.lookup, "token").select("product_id", "code")
    )
    encoded_baskets = product_baskets(
        shop.table("order_lines").join(product_codes.lookup, "product_id"), "code"
    )
    baskets = Baskets.of(
        encoded_baskets.join(
            shop.orders().hint("merge"), "order_id", "left_semi"
        ).select("items")
    )

    itemsets = (
        frequent_itemsets(baskets, min(thresholds.values()), min_count, max_length=3)
        .where(size("items") > 1)
        .selectExpr("items AS codes", "explode(items) AS code", "freq", "support")
        .join(dictionary.lookup, "code")
        .groupBy("codes", "freq", "support")
        .agg(
            sort_array(collect_list("token")).alias("items"),
            flatten(collect_list("ancestors")).alias("ancestors"),
            get(lit(list(thresholds.values())), F.min("level")).alias("threshold"),
        )
    )
    return format_itemsets(
        itemsets.where("support >= threshold AND NOT arrays_overlap(items, ancestors)")
    )


def itemsets_by_quarter(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = CATEGORY_STUDY.min_support,
) -> DataFrame:
    """Run the category study per quarter; ``local_only`` flags itemsets that are infrequent over the full history."""
    profiles = (
        Shop(spark, data_dir)
        .dated_category_baskets()
        .profiles(quarter_number("order_date").alias("quarter"))
    )
    baskets = Baskets.of(
        profiles.select("quarter", category_tokens().alias("items"), "freq")
    )
    total_freq = F.sum("freq").over(Window.partitionBy("items"))
    return (
        counts_by_group(baskets, "quarter", min_support, CATEGORY_STUDY.max_length)
        .withColumn(
            "local_only", total_freq < count_threshold(min_support, baskets.count)
        )
        .where(col("support") >= min_support)
        .select(
            quarter_label(col("quarter")).alias("year_quarter"),
            format_itemset("items").alias("itemsets"),
            "freq",
            "support",
            "local_only",
        )
    )


def refund_contrast_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.005,
    min_count: int = 3,
    min_lift: float = 1.5,
) -> DataFrame:
    """Find itemsets of leaf categories and payment method with a refund rate well above the baseline.

    The support and count thresholds apply to refunded orders. Orders with a null status are excluded.
    """
    profiles = (
        Shop(spark, data_dir)
        .category_baskets(all_not_null("status"))
        .profiles("payment", is_refund().alias("refund"))
    )
    n_refunds = weight_if(col("refund"), col("freq")).alias("n_refunds")
    baskets_df = profiles.select(
        tagged_leaves("payment").alias("items"), "freq", n_refunds
    )
    baskets = Baskets.of(baskets_df, "freq", "n_refunds")
    total_refunds = baskets.totals["n_refunds"]
    itemsets = mine(
        baskets,
        col("n_refunds") >= count_threshold(min_support, total_refunds, min_count),
        max_length=3,
    )
    return itemsets.select(
        format_itemset("items").alias("itemsets"),
        "freq",
        "n_refunds",
        (col("n_refunds") / col("freq")).alias("refund_rate"),
        lift(col("n_refunds"), col("freq"), lit(total_refunds), baskets.count).alias(
            "lift"
        ),
    ).where(col("lift") >= min_lift)


def channel_itemset_comparison(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.01
) -> DataFrame:
    """Compare leaf itemsets between store orders and web carts; an itemset frequent in either is counted in both."""
    shop = Shop(spark, data_dir)
    channels = {
        "store_freq": shop.category_baskets(),
        "web_freq": shop.catalogue.cart_baskets(
            shop.table("web_checkouts"), "cart.sku", "checkout_id"
        ),
    }
    store_df, web_df = (
        channel.profiles().select(
            tagged_leaves().alias("items"), col("freq").alias(weight_col)
        )
        for weight_col, channel in channels.items()
    )
    baskets = Baskets.of(
        store_df.unionByName(web_df, allowMissingColumns=True).fillna(0), *channels
    )
    frequent_in_store, frequent_on_web = (
        col(name) >= count_threshold(min_support, total)
        for name, total in baskets.totals.items()
    )
    return mine(baskets, frequent_in_store | frequent_on_web, max_length=3).select(
        format_itemset("items").alias("itemsets"),
        *channels,
        try_divide("store_freq", lit(baskets.totals["store_freq"])).alias(
            "store_support"
        ),
        try_divide("web_freq", lit(baskets.totals["web_freq"])).alias("web_support"),
    )
