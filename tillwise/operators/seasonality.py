"""Seasonality analysis: counts per period, seasonal indexes, decomposition and daily anomaly scores.

Input time series use the format described in ``growth`` and must have no gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_format,
    date_from_unix_date,
    get,
    lag,
    lead,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    to_date,
    try_divide,
)

from tillwise.functions.periods import explode_calendar, explode_grains, weekday_name
from tillwise.operators.baskets import sum_weights


def calendar_counts(events: DataFrame, time_col: str, **counts: Column) -> DataFrame:
    """Return ``(grain, period, *counts)`` per month, quarter and weekday, ignoring null timestamps.

    Events are scanned once and pre-aggregated by day, so only the daily rows are exploded to the three grains.
    """
    daily = (
        events.where(col(time_col).isNotNull())
        .groupBy(to_date(time_col).alias("day"))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return (
        daily.select(explode_calendar("day"), *counts)
        .groupBy("grain", "period")
        .agg(*sum_weights(list(counts)))
    )


def seasonal_indexes(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the daily mean for each calendar month and weekday, divided by the series' overall daily mean."""
    day = date_from_unix_date("period")
    grains = explode_grains(month=date_format(day, "MM"), day_of_week=weekday_name(day))
    totals = (
        daily.select(*keys, "n_baskets", grains)
        .groupBy(*keys, "grain", "period")
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.sum("n_baskets").alias("n_baskets"),
        )
    )
    grain_window = Window.partitionBy(*keys, "grain")
    overall_mean = F.sum("n_baskets").over(grain_window) / F.sum("n_days").over(
        grain_window
    )
    return totals.withColumn(
        "seasonal_index", try_divide(col("n_baskets") / col("n_days"), overall_mean)
    )


def decompose(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``trend``, ``seasonal_factor`` and ``adjusted`` using classical multiplicative decomposition.

    The trend is a centred 12-month moving average, and is null for the first and last six months.
    """
    series_window = Window.partitionBy(*keys).orderBy("period")
    inner_sum = F.sum("n_baskets").over(series_window.rowsBetween(-5, 5))
    endpoint_sum = lag("n_baskets", 6).over(series_window) + lead("n_baskets", 6).over(
        series_window
    )
    month_window = Window.partitionBy(*keys, col("period") % 12)
    return (
        monthly.withColumn("trend", (inner_sum + endpoint_sum / 2) / 12)
        .withColumn(
            "seasonal_factor", avg(try_divide("n_baskets", "trend")).over(month_window)
        )
        .withColumn("adjusted", try_divide("n_baskets", "seasonal_factor"))
    )


def weekday_scores(daily: DataFrame, keys: Sequence[str], n_weeks: int) -> DataFrame:
    """Add ``baseline``, the median for the same weekday over the previous ``n_weeks``, and an anomaly ``score``.

    The score is the deviation from the baseline in Poisson standard deviations. Days with fewer than
    ``n_weeks`` weeks of history are dropped.
    """
    weekday_window = Window.partitionBy(*keys, pmod("period", lit(7))).orderBy("period")
    history = sort_array(
        collect_list("n_baskets").over(weekday_window.rowsBetween(-n_weeks, -1))
    )
    return (
        daily.withColumn("history", history)
        .where(size("history") == n_weeks)
        .withColumn(
            "baseline",
            (get("history", (n_weeks - 1) // 2) + get("history", n_weeks // 2)) / 2,
        )
        .withColumn(
            "score", (col("n_baskets") - col("baseline")) / sqrt(col("baseline") + 1)
        )
        .drop("history")
    )
