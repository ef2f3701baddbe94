"""Rules whose antecedent includes a range of order values (Fukuda, Morimoto, Morishita and Tokuyama 1996)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, sequence, size

from tillwise.functions.literals import typed_literal
from tillwise.functions.measures import lift
from tillwise.operators.ordering import top_k, with_running_total
from tillwise.operators.stored import MaterialisedFrame, store


def value_band(baskets: MaterialisedFrame, n_bands: int) -> Column:
    """Return the zero-based index of a row's quantile band, numbering only the non-empty bands.

    Bands use the exact fraction of rows with a smaller ``value``. Only their lower bounds are collected to the driver.
    """
    cumulative = with_running_total(
        baskets.frame.groupBy("value").count(), ["value"], col("count"), "up_to"
    )
    minima = cumulative.groupBy(
        expr(f"{n_bands} * (up_to - count) div {max(baskets.rows, 1)}")
    ).agg(F.min("value"))
    lower_bounds = typed_literal(
        [value for _, value in minima.collect()], "array<bigint>"
    )
    return size(F.filter(lower_bounds, lambda bound: bound <= col("value"))) - 1


def best_ranges(
    band_counts: DataFrame, n_bands: int, min_count: int, min_coverage: float
) -> DataFrame:
    """Find the highest-confidence contiguous band range for each item and label with at least ``min_count`` baskets.

    ``band_counts`` has ``(item, label, band, freq, low, high)``; a null label represents all of an item's baskets.
    A range must cover at least ``min_coverage`` of those. Ties are broken by most baskets, then by lowest value.
    Returns ``(item, label, low, high, n_baskets, confidence, lift)``.
    """
    ranges = store(
        band_counts.withColumn(
            "total", F.sum("freq").over(Window.partitionBy("item", "label"))
        )
        .where(col("total") >= min_count)
        .withColumn("first", explode(sequence(lit(0), "band")))
        .withColumn("last", explode(sequence("band", lit(n_bands - 1))))
        .groupBy("item", "label", "total", "first", "last")
        .agg(
            F.sum("freq").alias("freq"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    eligible = ranges.lookup.where(
        col("label").isNull() & (col("freq") / col("total") >= min_coverage)
    )
    candidates = (
        ranges.frame.dropna(subset="label")
        .drop("low", "high")
        .join(
            eligible.selectExpr(
                "item",
                "first",
                "last",
                "low",
                "high",
                "freq AS n_baskets",
                "total AS item_total",
            ),
            ["item", "first", "last"],
        )
        .withColumn("confidence", col("freq") / col("n_baskets"))
        .withColumn(
            "lift", lift(*map(col, ("freq", "n_baskets", "total", "item_total")))
        )
    )
    top_ranges = top_k(
        candidates,
        [desc("confidence"), desc("n_baskets"), "low"],
        1,
        by=["item", "label"],
    )
    return top_ranges.select(
        "item", "label", "low", "high", "n_baskets", "confidence", "lift"
    )
