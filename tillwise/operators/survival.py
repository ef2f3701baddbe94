"""Survival analysis for right-censored durations (Kaplan and Meier 1958)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, product


def event_probabilities(
    durations: DataFrame, key: str, horizons: Sequence[int]
) -> DataFrame:
    """Estimate the event probability within each horizon, returning ``(key, horizon, n_waits, n_ended, chance)``.

    ``durations`` is a histogram ``(key, length, ended, count)``, so the date range bounds the size of each window
    partition. Censored observations stay in the risk set for as long as they were observed.
    """
    duration_counts = durations.groupBy(key, "length").agg(
        F.sum("count").alias("n_waits"), expr("sum(if(ended, count, 0)) AS n_ended")
    )
    n_at_risk = F.sum("n_waits").over(Window.partitionBy(key).orderBy(desc("length")))
    events_within_horizon = expr("if(length <= horizon, n_ended, 0)")
    return (
        duration_counts.withColumn("still_waiting", n_at_risk)
        .withColumn("horizon", explode(lit(sorted(set(horizons)))))
        .groupBy(key, "horizon")
        .agg(
            F.sum("n_waits").alias("n_waits"),
            F.sum(events_within_horizon).alias("n_ended"),
            (1 - product(1 - events_within_horizon / col("still_waiting"))).alias(
                "chance"
            ),
        )
    )
