"""Association rules, derived from frequent itemsets without rescanning the baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    bit_get,
    coalesce,
    col,
    explode,
    expr,
    lit,
    size,
)

from tillwise.functions.measures import rule_measures
from tillwise.operators.baskets import Baskets
from tillwise.operators.stored import MaterialisedFrame, store
from tillwise.operators.subsets import explode_candidates

# Longer itemsets are split by searching the itemset table for their subsets, not by enumerating every split.
MAX_SPLIT_LENGTH = 12


def store_itemsets(itemsets: DataFrame) -> MaterialisedFrame:
    """Materialise itemsets for rule generation, which reads them three times."""
    return store(itemsets, longest=coalesce(F.max(size("items")), lit(0)))


def association_rules(
    itemsets: MaterialisedFrame, min_confidence: float = 0
) -> DataFrame:
    """Return rules meeting ``min_confidence``, with counts and measures, from itemsets ``(items, freq, n_baskets)``."""
    rules = rule_counts(itemsets, ["freq"])
    count_cols = map(col, ("freq", "antecedent_freq", "consequent_freq", "n_baskets"))
    return rules.withColumns(rule_measures(*count_cols)).where(
        col("confidence") >= min_confidence
    )


def rules_from_supports(
    itemsets: DataFrame, min_confidence: float = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``association_rules``, for itemsets ``(*by, items, support)`` whose absolute counts are unavailable."""
    rules = rule_counts(store_itemsets(itemsets), ["support"], by)
    support_cols = map(col, ("support", "antecedent_support", "consequent_support"))
    measures = rule_measures(*support_cols, lit(1.0))
    # Derive lift from confidence, as the product of two tiny supports would round to 0.
    measures["lift"] = measures["confidence"] / col("consequent_support")
    return rules.withColumns(measures).where(col("confidence") >= min_confidence)


def rule_counts(
    itemsets: MaterialisedFrame, weight_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per split of an itemset into ``antecedents`` and ``consequents``.

    Both sides must exist as itemsets in the same ``by`` group. Each weight column is returned for the whole
    itemset and for each side, as ``antecedent_<weight>`` and ``consequent_<weight>``.
    """
    rules = _all_splits(itemsets.frame)
    if itemsets.stats["longest"] > MAX_SPLIT_LENGTH:
        rules = rules.unionByName(_listed_splits(itemsets, by))
    rules = rules.withColumn("consequents", array_except("items", "antecedents"))
    for side in ("antecedent", "consequent"):
        rules = _join_side_counts(rules, itemsets, side, weight_cols, by)
    return rules


def single_consequent_rules(
    itemsets: MaterialisedFrame, weight_cols: Sequence[str] = ("freq",)
) -> DataFrame:
    """Return rules with a single-item ``consequent``, adding ``antecedent_<weight>`` for each weight column.

    ``confidence`` is computed from the first weight column.
    """
    rules = leave_one_out(itemsets.frame, "consequent", "antecedents")
    confidence = col(weight_cols[0]) / col(f"antecedent_{weight_cols[0]}")
    return _join_side_counts(rules, itemsets, "antecedent", weight_cols).withColumn(
        "confidence", confidence
    )


def leave_one_out(
    itemsets: DataFrame, item_col: str = "member", remainder_col: str = "rest"
) -> DataFrame:
    """Explode each itemset of two or more items into one row per item, with an array of the remaining items."""
    exploded = itemsets.where(size("items") > 1).withColumn(item_col, explode("items"))
    return exploded.withColumn(remainder_col, array_remove("items", col(item_col)))


def drop_ancestor_rules(rules: DataFrame, item_ancestors: DataFrame) -> DataFrame:
    """Drop rules that have an ``item`` on one side and its ``ancestor`` on the other.

    These rules follow from the taxonomy alone and say nothing about shopper behaviour.
    """
    rule_keys = ["antecedents", "consequents"]
    ancestor_pairs = item_ancestors.selectExpr(
        "stack(2, item, ancestor, ancestor, item) AS (member, relative)"
    )
    ancestor_rules = (
        rules.select(*rule_keys, explode("antecedents").alias("member"))
        .withColumn("relative", explode("consequents"))
        .join(ancestor_pairs, ["member", "relative"], "left_semi")
    )
    return rules.join(ancestor_rules.select(*rule_keys), rule_keys, "left_anti")


def productive_rules(itemsets: MaterialisedFrame) -> DataFrame:
    """Return single-consequent rules with higher confidence than all their generalisations (Webb 2007).

    A generalisation has the same consequent and a proper, possibly empty, subset of the antecedents.
    ``best_simpler`` is the highest confidence among a rule's generalisations.
    """
    baseline_rules = itemsets.frame.where(size("items") == 1).selectExpr(
        "slice(items, 1, 0) AS antecedents",
        "items[0] AS consequent",
        "freq",
        "support AS confidence",
    )
    rules = store(
        single_consequent_rules(itemsets)
        .select(*baseline_rules.columns)
        .unionByName(baseline_rules)
    )
    general_rules = rules.lookup.selectExpr(
        "antecedents AS simpler", "consequent", "confidence AS its_confidence"
    )
    return (
        rules.frame.where(size("antecedents") > 0)
        .withColumn("_choice", _explode_subset_masks("antecedents", first=0))
        .withColumn("simpler", _select_by_mask("antecedents"))
        .join(general_rules, ["simpler", "consequent"])
        .groupBy(*baseline_rules.columns)
        .agg(F.max("its_confidence").alias("best_simpler"))
        .where(col("confidence") > col("best_simpler"))
    )


def match_rules(
    baskets: Baskets, rules: DataFrame, max_antecedents: int | None = None
) -> DataFrame:
    """Join baskets to rules where the basket contains all the ``antecedents`` but not the ``consequent``."""
    matches = explode_candidates(
        baskets, rules.withColumnRenamed("antecedents", "subset"), max_antecedents
    )
    without_consequent = matches.where(
        "items IS NULL OR NOT array_contains(items, consequent)"
    )
    if baskets.wide_members:
        wide_basket_items = baskets.wide_members.lookup.selectExpr(
            "row", "item AS consequent"
        )
        without_consequent = without_consequent.join(
            wide_basket_items, ["row", "consequent"], "left_anti"
        )
    return without_consequent.withColumnRenamed("subset", "antecedents")


def _join_side_counts(
    rules: DataFrame,
    itemsets: MaterialisedFrame,
    side: str,
    weight_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    count_cols = (col(name).alias(f"{side}_{name}") for name in weight_cols)
    return rules.join(
        itemsets.lookup.select(*by, col("items").alias(f"{side}s"), *count_cols),
        [*by, f"{side}s"],
    )


def _all_splits(itemsets: DataFrame) -> DataFrame:
    short_itemsets = itemsets.where(size("items").between(2, MAX_SPLIT_LENGTH))
    with_masks = short_itemsets.withColumn(
        "_choice", _explode_subset_masks("items", first=1)
    )
    return with_masks.withColumn("antecedents", _select_by_mask("items")).drop(
        "_choice"
    )


def _listed_splits(itemsets: MaterialisedFrame, by: Sequence[str]) -> DataFrame:
    """Find the proper subsets of long itemsets in the itemset table, joining on each subset's first item."""
    long_itemsets = itemsets.frame.where(size("items") > MAX_SPLIT_LENGTH).withColumn(
        "_first", explode("items")
    )
    candidates = itemsets.lookup.selectExpr(
        *by, "items AS antecedents", "get(items, 0) AS _first"
    )
    return (
        long_itemsets.join(candidates, [*by, "_first"])
        .where(
            "size(antecedents) < size(items) AND size(array_except(antecedents, items)) = 0"
        )
        .drop("_first")
    )


def _explode_subset_masks(array_col: str, first: int) -> Column:
    """Generate one bitmask per proper subset of an array, starting at mask ``first``."""
    return expr(f"explode(sequence({first}, shiftleft(1, size({array_col})) - 2))")


def _select_by_mask(array_col: str) -> Column:
    return F.filter(array_col, lambda _, position: bit_get("_choice", position) == 1)
