"""Infer product availability from the days on which a product had no sales but its category did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from tillwise.operators.stored import store


def selling_periods(
    item_days: DataFrame, leaf_days: DataFrame, min_expected: int
) -> DataFrame:
    """Return ``(item, first_day, last_day, kind, leaf_baskets, freq)`` periods covering each day of the item's leaf.

    ``item_days`` is ``(item, leaf, day, freq)`` and ``leaf_days`` is ``(leaf, day, baskets)``; both omit zero counts.
    A run of days without sales is a gap if, at its average share of the leaf, the item was expected in at least
    ``min_expected`` baskets. Gaps have kind ``not_yet``, ``pause`` or ``ended``; periods between them are ``selling``.

    Days without sales are never materialised: each run is measured as a difference of the leaf's running totals.
    No window partition holds more than one row per day.
    """
    leaf_window = Window.partitionBy("leaf").orderBy("day")
    full_leaf_window = leaf_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumsum, prev_day, next_day = (
        expr.over(leaf_window) for expr in (F.sum("baskets"), lag("day"), lead("day"))
    )
    leaf_calendar = leaf_days.select(
        "leaf",
        "day",
        struct(
            "day", prev_day.alias("eve"), (cumsum - col("baskets")).alias("at")
        ).alias("opens"),
        struct("day", next_day.alias("morrow"), cumsum.alias("at")).alias("closes"),
        F.min("day").over(full_leaf_window).alias("leaf_first"),
        F.max("day").over(full_leaf_window).alias("leaf_last"),
        F.sum("baskets").over(full_leaf_window).alias("leaf_total"),
    )

    def is_gap(leaf_baskets: Column) -> Column:
        return (
            leaf_baskets.cast("decimal(19)") * col("own_total")
            >= col("leaf_total") * min_expected
        )

    item_window = Window.partitionBy("item").orderBy("day")
    sales = item_days.join(store(leaf_calendar).lookup, ["leaf", "day"]).withColumns(
        {
            "own_total": F.sum("freq").over(Window.partitionBy("item")),
            "silence": col("opens.at") - lag("closes.at", default=0).over(item_window),
            "since": lag("closes.morrow").over(item_window),
            "is_last": lead("day").over(item_window).isNull(),
        }
    )
    selling_runs = (
        sales.withColumn("gaps", count_if(is_gap(col("silence"))).over(item_window))
        .groupBy("item", "gaps", "own_total", "leaf_first", "leaf_last", "leaf_total")
        .agg(
            *(
                min_by(name, "day").alias(name)
                for name in ("opens", "silence", "since")
            ),
            *(max_by(name, "day").alias(name) for name in ("closes", "is_last")),
            F.sum("freq").alias("freq"),
        )
        .withColumn(
            "ends", col("is_last") & is_gap(col("leaf_total") - col("closes.at"))
        )
        .withColumn("lasts", F.expr("is_last AND NOT ends"))
    )
    gap_before = (
        "coalesce(since, leaf_first)",
        "opens.eve",
        "if(since IS NULL, 'not_yet', 'pause')",
        "silence",
        "0L",
    )
    gap_after = "closes.morrow", "leaf_last", "'ended'", "leaf_total - closes.at", "0L"
    selling = _period_struct(
        "if(gaps = 0, leaf_first, opens.day)",
        "if(lasts, leaf_last, closes.day)",
        "'selling'",
        "if(lasts, leaf_total, closes.at) - if(gaps = 0, 0, opens.at)",
        "freq",
    )
    periods = array(
        when(col("gaps") > 0, _period_struct(*gap_before)),
        selling,
        when(col("ends"), _period_struct(*gap_after)),
    )
    return selling_runs.select("item", inline(array_compact(periods)))


def _period_struct(*exprs: str) -> Column:
    field_names = ("first_day", "last_day", "kind", "leaf_baskets", "freq")
    return struct(
        *(
            F.expr(expr).alias(name)
            for name, expr in zip(field_names, exprs, strict=True)
        )
    )
