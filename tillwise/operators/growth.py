"""Growth rates for time series of basket counts.

A series has one ``(*keys, period, n_baskets)`` row per period, where periods are consecutive integers.
Window partitions are therefore bounded by the number of periods, regardless of the number of orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    try_divide,
)

from tillwise.functions.measures import relative_change
from tillwise.operators.categories import CategoryBaskets
from tillwise.operators.ordering import top_k

RATE_DECIMALS = 10


def leaf_series(baskets: CategoryBaskets, period: Column | str) -> DataFrame:
    """Return ``(leaf, period, n_baskets)`` for the periods in which a leaf has baskets."""
    period = col(period) if isinstance(period, str) else period
    return (
        baskets.leaves()
        .groupBy("leaf", period.alias("period"))
        .agg(F.sum("freq").alias("n_baskets"))
    )


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    first_period: int | None,
    last_period: int | None,
) -> DataFrame:
    """Reindex each series from ``first_period`` to ``last_period`` inclusive, filling missing counts with 0."""
    if first_period is None or last_period is None or last_period < first_period:
        return series.limit(0)
    periods = explode(sequence(lit(first_period), lit(last_period))).alias("period")
    grid = series.select(*keys).distinct().select(*keys, periods)
    return grid.join(series, [*keys, "period"], "left").fillna({"n_baskets": 0})


def earlier(value: Column | str, keys: Sequence[str], periods: int = 1) -> Column:
    """Return ``value`` lagged by ``periods``, or null if the series has no row for that period."""
    return F.max(value).over(
        Window.partitionBy(*keys).orderBy("period").rangeBetween(-periods, -periods)
    )


def change_over(keys: Sequence[str], periods: int = 1) -> Column:
    """Return the relative change in ``n_baskets``, or null if the earlier period is missing or has a count of 0."""
    return relative_change(col("n_baskets"), earlier("n_baskets", keys, periods))


def growth_rates(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series with ``n_periods``, ``n_changes`` and three per-period growth rates.

    - ``mean_change``: the mean period-over-period change, or null if no change is defined.
    - ``mean_change_zero_first``: the same mean, treating undefined changes as 0.
    - ``compound_rate``: the compound growth rate from the first count to the last.
    """
    total_growth = try_divide(
        max_by("n_baskets", "period"), min_by("n_baskets", "period")
    )
    rates = {
        "mean_change": avg("change"),
        "mean_change_zero_first": avg(coalesce("change", lit(0.0))),
        "compound_rate": F.pow(
            total_growth, try_divide(lit(1), F.max("period") - F.min("period"))
        )
        - 1,
    }
    return (
        series.withColumn("change", change_over(keys))
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("n_periods"),
            count("change").cast("int").alias("n_changes"),
            *(F.round(rate, RATE_DECIMALS).alias(name) for name, rate in rates.items()),
        )
    )


def fastest_growing(
    series: DataFrame, k: int, rate_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, leaf, growth_rate, rank_no)`` for the top ``k`` leaves by a ``growth_rates`` column."""
    rates = growth_rates(series, [*by, "leaf"]).select(
        *by, "leaf", col(rate_col).alias("growth_rate")
    )
    return top_k(
        rates.dropna(subset="growth_rate"), [desc("growth_rate"), "leaf"], k, by
    )
