"""Statistical tests for significant associations, negative associations and attribute dependence."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from tillwise.functions.literals import evaluate_once
from tillwise.functions.measures import count_threshold, lift
from tillwise.functions.statistics import fisher_log10_lower_bound, fisher_log10_p
from tillwise.operators.baskets import Baskets
from tillwise.operators.pairs import (
    count_pairs,
    frequent_items,
    frequent_pairs,
    with_item_columns,
)
from tillwise.operators.stored import store


def significant_pairs(
    baskets: Baskets, min_support: float, min_count: int, alpha: float
) -> DataFrame:
    """Return ``(a, b, freq, log10_p)`` for the pairs of frequent items that pass Fisher's exact test.

    ``alpha`` is Bonferroni-corrected over all pairs of frequent items, including those that never co-occur.
    A pair at or below its expected count has a p-value of at least 0.5 and is skipped.
    """
    if not 0 < alpha < 0.5:
        raise ValueError(f"alpha lies between 0 and 0.5, got {alpha}")
    items = frequent_items(
        baskets, col("freq") >= count_threshold(min_support, baskets.count, min_count)
    )
    counts = [col(name) for name in ("freq", "freq_a", "freq_b")]
    pairs = with_item_columns(
        frequent_pairs(baskets, items, col("freq") >= 1), items, "freq"
    )
    max_log10_p = math.log10(alpha / max(math.comb(items.rows, 2), 1))
    candidates = pairs.where(
        (lift(*counts, baskets.count) > 1)
        & (fisher_log10_lower_bound(*counts, baskets.count) <= max_log10_p)
    )
    tested = candidates.select(
        "a",
        "b",
        "freq",
        evaluate_once(fisher_log10_p(*counts, baskets.count)).alias("log10_p"),
    )
    return tested.where(col("log10_p") <= max_log10_p)


def negatively_associated_pairs(
    baskets: Baskets, min_support: float, max_lift: float
) -> DataFrame:
    """Return ``(a, b, freq, freq_a, freq_b, expected, lift)`` for pairs of frequent items with lift up to ``max_lift``.

    A synthetic zero-weight basket of all frequent items ensures that pairs which never co-occur are also
    counted. It stays small: the number of frequent items is at most the mean basket size / ``min_support``.
    """
    items = frequent_items(
        baskets, col("freq") >= count_threshold(min_support, baskets.count)
    )
    synthetic_basket = items.frame.agg(
        sort_array(collect_list("item")).alias("items"), lit(0).alias("freq")
    )
    pairs = count_pairs(
        baskets.frame.select("items", "freq").unionByName(synthetic_basket),
        ["freq"],
        among=items,
    )
    joint_freq, freq_a, freq_b = (col(name) for name in ("freq", "freq_a", "freq_b"))
    return (
        with_item_columns(pairs, items, "freq")
        .withColumn("expected", freq_a.cast("double") * freq_b / baskets.count)
        .withColumn("lift", lift(joint_freq, freq_a, freq_b, baskets.count))
        .where(col("lift") <= max_lift)
    )


def attribute_dependence(baskets: Baskets, attribute: str) -> DataFrame:
    """Return ``(item, freq, chi_square, cramers_v, commonest)``, testing item presence against an attribute.

    Only non-empty contingency table cells are counted. An empty cell's term is proportional to the number of
    baskets with its attribute value, so all of an item's empty cells are added in one step.
    """
    value_counts = store(
        baskets.frame.groupBy(attribute).agg(F.sum("freq").alias("with_value"))
    )
    items = frequent_items(baskets, lit(True))
    support = col("freq") / baskets.count
    observed_cell_terms = F.sum(
        F.pow(col("observed") - col("with_value") * support, 2) / col("with_value")
    )
    empty_cell_terms = (baskets.count - F.sum("with_value")) * support * support
    return (
        baskets.frame.select(explode("items").alias("item"), attribute, "freq")
        .groupBy("item", attribute)
        .agg(F.sum("freq").alias("observed"))
        .join(value_counts.lookup, attribute)
        .join(items.lookup, "item")
        .groupBy("item", "freq")
        .agg(
            coalesce(
                try_divide(
                    observed_cell_terms + empty_cell_terms, support * (1 - support)
                ),
                lit(0.0),
            ).alias("chi_square"),
            min_by(attribute, struct(-col("observed"), attribute)).alias("commonest"),
        )
        .withColumn("cramers_v", sqrt(col("chi_square") / baskets.count))
    )
