"""Association rules and dependence tests for categories, payment methods and statuses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lit,
    size,
    when,
)

from tillwise.functions.literals import evaluate_once
from tillwise.functions.measures import RULE_MEASURES, count_threshold, rule_measures
from tillwise.functions.periods import quarter_number
from tillwise.functions.tokens import (
    has_kind,
    format_itemset,
    tagged_leaves,
    typed_tokens,
    strip_token_types,
)
from tillwise.operators.baskets import Baskets, distinct_lines, weight_if
from tillwise.operators.dependence import (
    attribute_dependence,
    negatively_associated_pairs,
)
from tillwise.operators.itemsets import counts_by_group, frequent_itemsets, mine
from tillwise.operators.pairs import symmetrise_pairs
from tillwise.operators.rules import (
    association_rules,
    leave_one_out,
    productive_rules,
    rule_counts,
    store_itemsets,
)
from tillwise.operators.stored import store
from tillwise.operators.value_ranges import best_ranges, value_band
from tillwise.plans.shop import Shop, all_not_null
from tillwise.plans.studies import (
    CATEGORY_STUDY,
    PAYMENT_STUDY,
    REFUND_STUDY,
    ItemsetStudy,
)
from tillwise.sources.reports import format_rule_sides


def category_rules_all(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = CATEGORY_STUDY.min_support,
    min_confidence: float = 0.0,
) -> DataFrame:
    """Return every category association rule with all measures, by default with no confidence threshold."""
    itemsets = replace(CATEGORY_STUDY, min_support=min_support).itemsets(
        Shop(spark, data_dir).category_baskets()
    )
    rules = association_rules(store_itemsets(itemsets), min_confidence)
    return format_rule_sides(rules).select("antecedents", "consequents", *RULE_MEASURES)


def category_rules_nontrivial(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = CATEGORY_STUDY.min_support,
    min_confidence: float = CATEGORY_STUDY.min_confidence,
) -> DataFrame:
    """Return category rules that meet ``min_confidence``, excluding those between a leaf and its own parent."""
    shop = Shop(spark, data_dir)
    study = replace(
        CATEGORY_STUDY, min_support=min_support, min_confidence=min_confidence
    )
    rules = study.rules(
        store_itemsets(study.itemsets(shop.category_baskets())), shop.catalogue
    )
    return format_rule_sides(rules).select(
        "antecedents", "consequents", "support", "confidence", "lift"
    )


def payment_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = PAYMENT_STUDY.min_support,
    min_confidence: float = PAYMENT_STUDY.min_confidence,
) -> DataFrame:
    """Mine rules that predict the payment method from one or two leaf categories."""
    study = replace(
        PAYMENT_STUDY, min_support=min_support, min_confidence=min_confidence
    )
    return _rules_to_attribute(study, Shop(spark, data_dir))


def refund_status_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = REFUND_STUDY.min_support,
    min_confidence: float = REFUND_STUDY.min_confidence,
) -> DataFrame:
    """Mine refunded baskets for rules that predict a full or partial refund from one or two leaf categories."""
    study = replace(
        REFUND_STUDY, min_support=min_support, min_confidence=min_confidence
    )
    return _rules_to_attribute(study, Shop(spark, data_dir))


def rules_with_missing_values(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.01,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Mine rules over leaf categories, payment and status, treating nulls as unknown rather than absent.

    Each rule is evaluated on the baskets where its attributes are non-null; ``representativity`` is
    their share of all baskets (Ragel and Crémilleux 1998).
    """
    populations = {
        "freq": lit(True),
        "with_payment": all_not_null("payment"),
        "with_status": all_not_null("status"),
        "with_both": all_not_null("payment", "status"),
    }
    profiles = Shop(spark, data_dir).category_baskets().profiles("payment", "status")
    weights = (
        weight_if(predicate, col("freq")).alias(name)
        for name, predicate in populations.items()
    )
    baskets = Baskets.of(
        profiles.select(typed_tokens("payment", "status").alias("items"), *weights),
        *populations,
    )
    min_count = count_threshold(
        min_support, min(filter(None, baskets.totals.values()), default=0)
    )
    rules = rule_counts(
        store_itemsets(mine(baskets, col("freq") >= min_count, max_length=3)),
        baskets.weights,
    )

    has_payment, has_status = (
        has_kind("items", name) for name in ("payment", "status")
    )
    population_index = has_payment.cast("int") + 2 * has_status.cast("int")

    def get_population_count(counts: list[Column]) -> Column:
        return get(array(*counts), "population")

    measures = rule_measures(
        col("freq"),
        get_population_count([col(f"antecedent_{name}") for name in populations]),
        get_population_count([col(f"consequent_{name}") for name in populations]),
        lit(baskets.count),
        get_population_count([lit(total) for total in baskets.totals.values()]),
    )
    return (
        _format_rule_sides(
            rules.withColumn("population", population_index).withColumns(measures)
        )
        .where((col("support") >= min_support) & (col("confidence") >= min_confidence))
        .select(
            "antecedents",
            "consequents",
            "support",
            "confidence",
            "lift",
            "representativity",
        )
    )


def productive_leaf_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.002,
    min_count: int = 5,
    max_antecedents: int = 3,
) -> DataFrame:
    """Return leaf rules with higher confidence than every more general rule with the same consequent."""
    itemsets = frequent_itemsets(
        Shop(spark, data_dir).leaf_baskets(),
        min_support,
        min_count,
        max_antecedents + 1,
    )
    return productive_rules(store(itemsets)).withColumn(
        "antecedents", format_itemset("antecedents")
    )


def negative_leaf_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.02,
    max_lift: float = 0.5,
) -> DataFrame:
    """Find negative rules between frequent leaf categories in both directions, including pairs that never co-occur."""
    pairs = negatively_associated_pairs(
        Shop(spark, data_dir).leaf_baskets(), min_support, max_lift
    )
    return symmetrise_pairs(pairs).selectExpr(
        "a AS antecedent",
        "b AS avoided",
        "freq",
        "expected",
        "lift",
        "(freq_a - freq) / freq_a AS absent_confidence",
    )


def rule_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.01,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Count the quarters in which each full-history leaf-to-leaf rule holds, and report its confidence range."""
    profiles = (
        Shop(spark, data_dir)
        .dated_category_baskets()
        .profiles(quarter_number("order_date").alias("quarter"))
    )
    baskets = Baskets.of(
        profiles.select("quarter", tagged_leaves().alias("items"), "freq")
    )
    counts = store(counts_by_group(baskets, "quarter", min_support, max_length=2))
    leaf_counts = counts.lookup.where("size(items) = 1").selectExpr(
        "quarter", "items AS rest", "freq AS leaf_freq"
    )
    leaf_totals = leaf_counts.groupBy("rest").agg(
        count("*").cast("int").alias("n_quarters"),
        F.sum("leaf_freq").alias("leaf_total"),
    )
    confidence = col("freq") / col("leaf_freq")
    meets_thresholds = (col("support") >= min_support) & (confidence >= min_confidence)
    rules = (
        leave_one_out(counts.frame, "consequent")
        .join(leaf_counts, ["quarter", "rest"])
        .join(leaf_totals, "rest")
        .groupBy(
            get("rest", 0).alias("antecedent"), "consequent", "n_quarters", "leaf_total"
        )
        .agg(
            F.sum("freq").alias("joint"),
            count_if(meets_thresholds).cast("int").alias("n_held"),
            when(count("*") < col("n_quarters"), 0.0)
            .otherwise(F.min(confidence))
            .alias("min_confidence"),
            F.max(confidence).alias("max_confidence"),
        )
        .withColumn("confidence", col("joint") / col("leaf_total"))
    )
    is_frequent = col("joint") >= count_threshold(min_support, baskets.count)
    return rules.where(is_frequent & (col("confidence") >= min_confidence)).select(
        "antecedent",
        "consequent",
        "confidence",
        "n_quarters",
        "n_held",
        "min_confidence",
        "max_confidence",
    )


def payment_leaf_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each leaf category against payment method, on baskets with a non-null payment."""
    profiles = (
        Shop(spark, data_dir)
        .category_baskets(all_not_null("payment"))
        .profiles("payment")
    )
    baskets = Baskets.of(
        profiles.select("payment", tagged_leaves().alias("items"), "freq")
    )
    return attribute_dependence(baskets, "payment").selectExpr(
        "item AS leaf", "freq", "chi_square", "cramers_v", "commonest AS top_payment"
    )


def payment_value_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.01,
    bands: int = 20,
    min_coverage: float = 0.1,
) -> DataFrame:
    """Find the order value range with the highest confidence for each frequent leaf category and payment method.

    A basket is an order's categorised lines with a positive amount. Values are binned into ``bands`` approximate
    quantiles, and a range is a set of consecutive bands covering at least ``min_coverage`` of the leaf's baskets.
    """
    shop = Shop(spark, data_dir)
    paid_lines = distinct_lines(
        shop.table("order_lines").where("amount_cents > 0"),
        "product_id",
        "amount_cents",
    )
    baskets = store(
        shop.catalogue.categorise(paid_lines)
        .groupBy("order_id")
        .agg(F.sum("amount_cents").alias("value"), collect_set("leaf").alias("items"))
        .join(shop.orders(all_not_null("payment")).hint("merge"), "order_id")
        .select("value", "items", "payment")
    )
    band_stats = (
        baskets.frame.withColumn("band", evaluate_once(value_band(baskets, bands)))
        .withColumn("item", explode("items"))
        .withColumn("label", explode(array("payment", lit(None))))
        .groupBy("item", "label", "band")
        .agg(
            count("*").alias("freq"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    return best_ranges(
        band_stats, bands, count_threshold(min_support, baskets.rows), min_coverage
    ).toDF(
        "leaf", "payment", "low_cents", "high_cents", "n_baskets", "confidence", "lift"
    )


def _rules_to_attribute(study: ItemsetStudy, shop: Shop) -> DataFrame:
    profiles = study.baskets(shop).profiles(study.attribute)
    baskets = Baskets.of(
        profiles.select(typed_tokens(study.attribute).alias("items"), "freq")
    )
    itemsets = frequent_itemsets(
        baskets, study.min_support, max_length=study.max_length
    )
    rules = association_rules(store_itemsets(itemsets), study.min_confidence)
    predicts_attribute = (size("consequents") == 1) & has_kind(
        "consequents", study.attribute
    )
    return _format_rule_sides(rules.where(predicts_attribute)).select(
        "antecedents", "consequents", "freq", "support", "confidence", "lift"
    )


def _format_rule_sides(rules: DataFrame) -> DataFrame:
    return format_rule_sides(
        rules.withColumns(
            {side: strip_token_types(side) for side in ("antecedents", "consequents")}
        )
    )
