"""Product association rules, product pair analysis and cross-sell recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide, when

from tillwise.functions.measures import count_threshold
from tillwise.functions.periods import day_number, years_back
from tillwise.functions.tokens import tagged_leaves
from tillwise.operators.baskets import Baskets, product_baskets, weight_if
from tillwise.operators.dependence import significant_pairs
from tillwise.operators.itemsets import frequent_itemsets, mine
from tillwise.operators.ordering import top_k
from tillwise.operators.pairs import (
    symmetrise_pairs,
    co_purchases,
    frequent_items,
    frequent_pairs,
)
from tillwise.operators.rules import (
    association_rules,
    match_rules,
    single_consequent_rules,
    store_itemsets,
)
from tillwise.operators.stored import store
from tillwise.operators.substitutes import best_substitutes
from tillwise.plans.product_itemsets import PAIR_NAMES
from tillwise.plans.shop import (
    TRAINING_END,
    Shop,
    all_not_null,
    ordered_before,
    ordered_within,
)
from tillwise.sources.reports import replace_table
from tillwise.sources.workspace import resolve_output_dir


def product_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Write product association rules of any length that meet ``min_confidence`` to the ``product_rules`` table."""
    itemsets = frequent_itemsets(
        Shop(spark, data_dir).product_baskets(), min_support, min_count
    )
    rules = association_rules(store_itemsets(itemsets), min_confidence).select(
        "antecedents",
        "consequents",
        "freq",
        "support",
        "confidence",
        "lift",
        "kulczynski",
    )
    return replace_table(
        rules, resolve_output_dir(spark, output_dir, "product_rules") / "product_rules"
    )


def bought_together(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top: int = 5,
    min_count: int = 2,
) -> DataFrame:
    """Write each product's most frequent co-purchases with lift above 1 to the ``bought_together`` table."""
    pairs = co_purchases(Shop(spark, data_dir).product_baskets(), min_count=min_count)
    top_pairs = top_k(
        symmetrise_pairs(pairs.where("lift > 1")), [desc("freq"), "b"], top, by=["a"]
    ).selectExpr(
        "a AS product_id",
        "rank_no",
        "b AS partner_id",
        "freq",
        "freq / freq_a AS confidence",
        "lift",
    )
    return replace_table(
        top_pairs,
        resolve_output_dir(spark, output_dir, "bought_together") / "bought_together",
    )


def product_substitutes(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 3,
    min_support: float = 0.0001,
    min_count: int = 5,
) -> DataFrame:
    """Rank substitutes for each frequent product: same leaf category, similar co-purchases, rarely bought with it."""
    shop = Shop(spark, data_dir)
    baskets = shop.product_baskets()
    product_leaves = shop.catalogue.categorised_products().selectExpr(
        "product_id AS item", "leaf"
    )
    substitutes = best_substitutes(
        baskets,
        product_leaves,
        count_threshold(min_support, baskets.count, min_count),
        top,
    )
    return substitutes.selectExpr(
        "a AS product_id", "rank_no", "b AS substitute_id", "freq", "similarity"
    )


def basket_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 3,
    min_support: float = 0.0005,
    min_count: int = 5,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Recommend the top products not already in each basket, using rules with one or two antecedents."""
    baskets = Shop(spark, data_dir).product_baskets()
    rules = single_consequent_rules(
        store(frequent_itemsets(baskets, min_support, min_count, max_length=3))
    )
    strong_rules = rules.where(col("confidence") >= min_confidence).select(
        "antecedents", "consequent", "confidence"
    )
    suggestions = (
        match_rules(baskets, strong_rules, max_antecedents=2)
        .groupBy("order_id", col("consequent").alias("product_id"))
        .agg(F.max("confidence").alias("confidence"), count("*").alias("n_rules"))
    )
    top_suggestions = top_k(
        suggestions, [desc("confidence"), "product_id"], top, by=["order_id"]
    )
    return top_suggestions.select(
        "order_id", "rank_no", "product_id", "confidence", "n_rules"
    )


def rule_holdout_check(
    spark: SparkSession,
    data_dir: str,
    *,
    training_end: str = TRAINING_END,
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Mine product rules from orders before ``training_end`` and evaluate them on the later orders.

    Holdout baskets are counted in the same passes but do not affect which itemsets are selected.
    """
    is_train = ordered_before(training_end)
    dated_orders = Shop(spark, data_dir).orders_with_products(
        all_not_null("order_date")
    )
    baskets_df = dated_orders.select(
        "items", weight_if(is_train).alias("train"), weight_if(~is_train).alias("test")
    )
    baskets = Baskets.of(baskets_df, "train", "test")
    is_frequent = col("train") >= count_threshold(
        min_support, baskets.totals["train"], min_count
    )
    rules = single_consequent_rules(
        store(mine(baskets, is_frequent, max_length=3)), baskets.weights
    )
    return rules.where(col("confidence") >= min_confidence).selectExpr(
        "antecedents",
        "consequent",
        "confidence AS train_confidence",
        "antecedent_test AS test_fired",
        "test AS test_hits",
        "try_divide(test, antecedent_test) AS test_confidence",
    )


def significant_product_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.0005,
    min_count: int = 5,
    alpha: float = 0.05,
) -> DataFrame:
    """Find statistically significant pairs of frequent products, correcting for multiple comparisons."""
    pairs = significant_pairs(
        Shop(spark, data_dir).product_baskets(), min_support, min_count, alpha
    )
    return pairs.withColumnsRenamed(PAIR_NAMES)


def surprising_product_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.0001,
    min_count: int = 3,
    min_interest: float = 2.0,
) -> DataFrame:
    """Find products in different leaf categories that co-occur far more often than their categories predict.

    The expected count is the leaves' co-occurrence count, scaled by each product's share of its leaf's baskets
    (Srikant and Agrawal 1995). Baskets include only categorised products.
    """
    shop = Shop(spark, data_dir)
    lines = shop.table("order_lines")
    pairs = co_purchases(
        Baskets.of(product_baskets(shop.catalogue.categorise(lines))),
        min_support,
        min_count,
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            shop.catalogue.products.selectExpr(
                f"product_id AS {side}", f"leaf AS leaf_{side}"
            ),
            side,
        )
    profiles = shop.catalogue.baskets(lines, "order_id").profiles()
    leaf_pairs = store(
        symmetrise_pairs(
            co_purchases(
                Baskets.of(profiles.select(tagged_leaves().alias("items"), "freq"))
            )
        ).selectExpr(
            "a AS leaf_a",
            "b AS leaf_b",
            "double(freq) AS leaves_together",
            "double(freq_a) * freq_b AS leaves_apart",
        )
    )
    expected_numerator = col("leaves_together") * col("freq_a") * col("freq_b")
    return (
        pairs.join(leaf_pairs.lookup, ["leaf_a", "leaf_b"])
        .select(
            "a",
            "b",
            "freq",
            (expected_numerator / col("leaves_apart")).alias("expected"),
            (col("freq") * col("leaves_apart") / expected_numerator).alias("interest"),
        )
        .where(col("interest") >= min_interest)
        .withColumnsRenamed(PAIR_NAMES)
    )


def emerging_product_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.0005,
    min_count: int = 3,
    min_factor: float = 2.0,
) -> DataFrame:
    """Find pairs whose support rose or fell by at least ``min_factor`` between the last two 365-day periods.

    Pairs that occur in only one period are included (Dong and Li 1999). The recent period ends on the last basket date.
    """
    shop = Shop(spark, data_dir)
    last_day = _last_basket_day(shop)
    age_years = years_back(day_number("order_date"), last_day)
    period_weights = {
        "freq_earlier": weight_if(age_years == 1),
        "freq_recent": weight_if(age_years == 0),
    }
    orders = (
        shop.orders(ordered_within(2 * 365, last_day))
        .withColumns(period_weights)
        .select("order_id", *period_weights)
    )
    baskets = Baskets.of(shop.products_of(orders).drop("order_id"), *period_weights)
    was_frequent, is_frequent = (
        col(period) >= count_threshold(min_support, total, min_count)
        for period, total in baskets.totals.items()
    )
    frequent_in_either = was_frequent | is_frequent
    pairs = frequent_pairs(
        baskets, frequent_items(baskets, frequent_in_either), frequent_in_either
    )

    # Cross-multiply by the totals to compare whole numbers, so rounding error cannot hide an exact doubling.
    earlier = col("freq_earlier").cast("double") * max(baskets.totals["freq_recent"], 1)
    recent = col("freq_recent").cast("double") * max(baskets.totals["freq_earlier"], 1)
    direction = when(recent >= min_factor * earlier, "rising").when(
        earlier >= min_factor * recent, "falling"
    )
    return (
        pairs.withColumns(
            {"support_ratio": try_divide(recent, earlier), "direction": direction}
        )
        .dropna(subset="direction")
        .withColumnsRenamed(PAIR_NAMES)
    )


def _last_basket_day(shop: Shop) -> int | None:
    """Return the latest day with a non-empty order, scanning the full history only if the last month has none."""
    last_day = F.max(day_number("order_date"))
    in_last_month = ordered_within(
        31, shop.table("order_headers").agg(last_day).first()[0]
    )
    recent_day = (
        shop.products_of(shop.orders(in_last_month).select("order_id", "order_date"))
        .agg(last_day)
        .first()[0]
    )
    return (
        shop.orders_with_products().agg(last_day).first()[0]
        if recent_day is None
        else recent_day
    )
