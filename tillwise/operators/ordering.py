"""Ranks, running totals and lead values that avoid shuffling a whole table or a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    size,
    spark_partition_id,
    struct,
)

from tillwise.functions.literals import typed_literal
from tillwise.functions.periods import epoch_micros
from tillwise.operators.stored import checkpointed

SortOrder = Sequence[Column | str]


def top_k(
    frame: DataFrame, order: SortOrder, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows, overall or per group, with a 1-based ``rank_no``.

    In both cases Spark keeps only ``k`` rows per task and group before the shuffle.
    """
    if not by:
        frame = frame.orderBy(*order).limit(k)
    ranked = frame.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.where(col("rank_no") <= k)


def last_per_key(frame: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Partial aggregation reduces hot keys before the shuffle."""
    last_row = max_by(
        struct(*(name for name in frame.columns if name != key)), struct(*order)
    )
    return frame.groupBy(key).agg(last_row.alias("last")).select(key, "last.*")


def filter_newer_rows(
    incoming: DataFrame, existing: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return incoming rows that are newer than the existing row for their key, attaching that row as ``replaced``.

    Both inputs must have one row per key. A missing existing row, or one with null ``order`` columns, counts as older.
    """
    replaced = existing.select(key, struct(*existing.columns).alias("replaced"))
    is_newer = struct(*order) > struct(*(f"replaced.{name}" for name in order))
    return incoming.join(replaced, key, "left").where(is_newer)


def arrival_slice(events: DataFrame, n_slices: int) -> Column:
    """Return a 0-based index that buckets events by ``received_at`` into slices of roughly equal row count."""
    if n_slices < 1:
        raise ValueError(f"at least one slice is needed, got {n_slices}")
    arrival_micros = epoch_micros(col("received_at"))
    quantiles = typed_literal(
        [i / n_slices for i in range(1, n_slices + 1)], "array<double>"
    )
    upper_bounds = (
        events.agg(
            percentile_approx(arrival_micros, quantiles, 100 * n_slices)
        ).first()[0]
        or []
    )
    return size(
        F.filter(
            typed_literal(upper_bounds[:-1], "array<bigint>"),
            lambda bound: arrival_micros > bound,
        )
    )


def with_rank(frame: DataFrame, order: SortOrder) -> DataFrame:
    """Add a global 1-based row number as ``rank_no``. ``order`` must have no ties."""
    return with_running_total(frame, order, lit(1), "rank_no")


def with_running_total(
    frame: DataFrame, order: SortOrder, value: Column, output_col: str
) -> DataFrame:
    """Add the global cumulative sum of an integer column. ``order`` must have no ties.

    Each range partition is summed independently, then offset by the totals of the preceding partitions.
    Only one total per partition is collected to the driver.
    """
    partitioned = _range_partition(frame, order)
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    offset = get(typed_literal(list(offsets), "array<bigint>"), "_range")
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        output_col, offset + F.sum(value).over(running_window)
    ).drop("_range")


def with_next(
    frame: DataFrame, key: str, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's next row, or null for its last row. ``order`` must have no ties.

    A hot key can span several range partitions. The first row of each partition is temporarily copied to
    the previous one so that ``lead`` works across partition boundaries.
    """
    partitioned = _range_partition(frame, [key, *order])
    boundary_rows = (
        partitioned.groupBy("_range")
        .agg(min_by(struct(*frame.columns), struct(key, *order)).alias("first"))
        .select(
            "first.*", (col("_range") - 1).alias("_range"), lit(True).alias("_lent")
        )
    )
    return (
        partitioned.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(
            output_col,
            lead(value_col).over(Window.partitionBy("_range", key).orderBy(*order)),
        )
        .where(col("_lent").isNull())
        .drop("_range", "_lent")
    )


def _range_partition(frame: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition evenly by ``order``. Boundaries are sampled, so checkpoint to keep them stable."""
    return checkpointed(
        frame.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
