"""Forecast monthly counts as a linear trend times a seasonal factor, for all series at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    regr_slope,
    sequence,
    try_divide,
)

from tillwise.operators.stored import store

# Shrinkage strength: the basket count above which a series' own seasonality outweighs the pooled seasonality.
SEASON_PRIOR_BASKETS = 100


def forecast_months(
    history: DataFrame, key: str, start_period: int, horizon: int
) -> DataFrame:
    """Return ``(key, period, forecast)`` for ``horizon`` months from ``start_period``, given gap-free monthly series.

    The slope is fitted year over year within each calendar month, so seasonality is not mistaken for trend.
    Seasonal factors are shrunk towards the pooled factors of all series, so small series do not overfit noise.
    """
    series_window = Window.partitionBy(key)
    month_window = Window.partitionBy(key, "month")
    centred_period = col("period") - avg("period").over(month_window)
    slope = regr_slope("n_baskets", "apart").over(series_window)
    trend_cols = {
        "level": avg("n_baskets").over(series_window),
        "middle": avg("period").over(series_window),
        "slope": coalesce(slope, lit(0.0)),
    }
    monthly = store(
        history.withColumn("month", col("period") % 12)
        .withColumn("apart", centred_period)
        .withColumns(trend_cols)
        .groupBy(key, "month", *trend_cols)
        .agg(F.sum("n_baskets").alias("observed"), F.sum(_trend()).alias("on_trend"))
    )
    pooled = monthly.lookup.groupBy("month").agg(
        try_divide(F.sum("observed"), F.sum("on_trend")).alias("common")
    )
    adjustment = (col("observed") + SEASON_PRIOR_BASKETS) / (
        col("on_trend") * col("common") + SEASON_PRIOR_BASKETS
    )
    seasonality = monthly.frame.join(pooled, "month").select(
        key, "month", (col("common") * adjustment).alias("season")
    )
    return (
        monthly.frame.select(key, *trend_cols)
        .distinct()
        .withColumn(
            "period",
            explode(sequence(lit(start_period), lit(start_period + horizon - 1))),
        )
        .withColumn("month", col("period") % 12)
        .join(monthly.like(seasonality), [key, "month"], "left")
        .select(
            key, "period", (_trend() * coalesce("season", lit(1.0))).alias("forecast")
        )
    )


def _trend() -> Column:
    return greatest(
        col("level") + col("slope") * (col("period") - col("middle")), lit(0.0)
    )
