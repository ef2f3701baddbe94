"""Purchase patterns across each shopper's order history. Guest orders and undated orders are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit

from tillwise.functions.periods import day_number
from tillwise.operators.ordering import with_next
from tillwise.operators.sequences import sequential_patterns, transition_rules
from tillwise.operators.stored import materialise_with_stats
from tillwise.operators.survival import event_probabilities
from tillwise.plans.shop import Shop, all_not_null


def next_purchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine transition rules between the leaf categories of a shopper's consecutive orders."""
    baskets = Shop(spark, data_dir).category_baskets(
        all_not_null("order_date", "shopper_id")
    )
    orders = baskets.frame.select("shopper_id", "order_date", "order_id", "packed")
    order_pairs = with_next(
        orders, "shopper_id", ["order_date", "order_id"], "packed", "following"
    )
    transitions = order_pairs.where(all_not_null("following")).select(
        baskets.categories("packed")["leaf"].alias("items"),
        baskets.categories("following")["leaf"].alias("next_items"),
        lit(1).alias("freq"),
    )
    return transition_rules(transitions).withColumnsRenamed(
        {"source": "from_leaf", "target": "to_leaf"}
    )


def shopper_sequential_patterns(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.1, max_length: int = 4
) -> DataFrame:
    """Mine frequent sequences of two or more leaf categories that shoppers bought in order, on different days."""
    baskets = Shop(spark, data_dir).category_baskets(
        all_not_null("order_date", "shopper_id")
    )
    purchases = baskets.leaves().select(
        col("shopper_id").alias("owner"),
        col("leaf").alias("item"),
        day_number("order_date").alias("day"),
    )
    patterns = sequential_patterns(purchases, min_support, max_length).where(
        "size(pattern) > 1"
    )
    return patterns.withColumnsRenamed({"pattern": "leaves", "n_owners": "n_shoppers"})


def leaf_repurchase_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = (7, 30, 90, 180, 365),
) -> DataFrame:
    """Estimate the probability that a leaf category is repurchased within each horizon, given in days.

    Each day on which a shopper buys a leaf starts an interval. Intervals still open on the last day of the data
    are right-censored, so recent purchases do not bias the estimate downwards. There is one row per shopper, leaf
    and day, so the date range bounds each window partition, even for a hot key such as a shared store card.
    """
    baskets = Shop(spark, data_dir).category_baskets(
        all_not_null("order_date", "shopper_id")
    )
    purchase_days = (
        baskets.leaves()
        .select("shopper_id", "leaf", day_number("order_date").alias("day"))
        .distinct()
    )
    gap = lead("day").over(
        Window.partitionBy("shopper_id", "leaf").orderBy("day")
    ) - col("day")
    grouped = purchase_days.withColumn("gap", gap).groupBy(
        "leaf", "gap", expr("if(gap IS NULL, day, NULL) AS open_since")
    )
    counts, stats = materialise_with_stats(
        grouped.count(), last_day=F.max("open_since")
    )
    duration = coalesce("gap", lit(stats["last_day"] or 0) - col("open_since"))
    return event_probabilities(
        counts.withColumns({"length": duration, "ended": all_not_null("gap")}),
        "leaf",
        horizons,
    ).toDF("leaf", "horizon_days", "n_waits", "n_repurchased", "repurchase_chance")
