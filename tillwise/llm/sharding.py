"""Assign rows to contiguous, size-balanced shards using global prefix sums. Everything runs in the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillwise.functions.literals import typed_literal
from tillwise.llm.frames import unique_column_name, expand_struct
from tillwise.operators.stored import checkpointed, tidy, written


@dataclass(frozen=True)
class PrefixSums:
    """Globally ordered rows with their prefix sums and size statistics.

    ``stored`` holds each input ``row`` as a struct, with its ``sort_key``, ``size`` and unique tiebreaker ``tie``.
    ``frame`` drops the potentially wide row and adds the exclusive prefix sums ``rows_before`` and ``bytes_before``.
    """

    stored: DataFrame
    frame: DataFrame
    total: int
    largest: int

    def rows_with(self, results_df: DataFrame, *result_cols: Column | str) -> DataFrame:
        """Join results derived from ``frame`` back to the input rows, replacing any columns of the same name."""
        name = unique_column_name(self.stored.select("row.*"), "results")
        joined = self.stored.join(
            results_df.select("tie", struct(*result_cols).alias(name)), "tie"
        )
        return expand_struct(joined.select("row.*", name), col(name)).drop(name)


def prefix_sums(
    rows: DataFrame, order: Sequence[Column | str], size: Column
) -> PrefixSums:
    """Compute global prefix sums of ``size`` in the given order without shuffling to a single partition.

    Rows are range-partitioned, and each partition's running sum is offset by the totals of the preceding
    partitions. Only those totals are collected. Ties are broken arbitrarily and can span partitions.
    Range boundaries are sampled, so a checkpoint fixes them before any aggregation.
    """
    keyed = rows.select(
        struct("*").alias("row"),
        struct(*order).alias("sort_key"),
        monotonically_increasing_id().alias("tie"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    stored = written(keyed)
    range_partitioned = stored.drop("row").repartitionByRange("sort_key", "tie")
    partitioned = checkpointed(
        range_partitioned.withColumn("part", spark_partition_id())
    )
    totals = partitioned.groupBy("part").agg(
        count("*").alias("rows"), F.sum("size").alias("bytes"), F.max("size")
    )
    by_part = {row.part: row for row in totals.collect()}
    num_parts = max(by_part, default=0) + 1
    window = (
        Window.partitionBy("part")
        .orderBy("sort_key", "tie")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def exclusive_prefix_sum(metric: str, value: Column) -> Column:
        offsets = accumulate(
            (
                by_part[part][metric] if part in by_part else 0
                for part in range(num_parts)
            ),
            initial=0,
        )
        return (
            get(typed_literal(list(offsets), "array<bigint>"), "part")
            + F.sum(value).over(window)
            - value
        )

    sums_df = partitioned.repartitionById(num_parts, "part").select(
        "tie",
        "sort_key",
        "size",
        exclusive_prefix_sum("rows", lit(1)).alias("rows_before"),
        exclusive_prefix_sum("bytes", col("size")).alias("bytes_before"),
    )
    stats = by_part.values()
    return PrefixSums(
        stored,
        sums_df,
        sum(row.bytes for row in stats),
        max((row[-1] for row in stats), default=0),
    )


@tidy
def assign_shards(
    rows: DataFrame,
    shards: int,
    size: Column,
    order: Sequence[Column | str],
    group: Column | None = None,
    tolerance: float = 0.03,
) -> DataFrame:
    """Add a zero-based ``shard`` ID and ``slot``, the row's consecutive zero-based index within its shard.

    Rows are sorted by ``order`` and assigned to equal byte ranges by their midpoint offset. Each shard is
    contiguous, and its size differs from the target by at most the size of the largest row.

    If ``group`` is given, it becomes the leading sort key so that each group is contiguous. A shard may then deviate
    from the target by the fraction ``tolerance`` or by the largest row, whichever is greater. Each boundary shifts by
    up to half of that to keep a group intact. Groups that need more are split, since they could exceed any shard.

    Nulls sort first, null or negative sizes count as 0, and duplicate rows get separate slots. Some shards may
    be empty if rows are few or very large. Empty input returns an empty DataFrame.
    """
    if shards < 1:
        raise ValueError(f"at least one shard is needed, got {shards}")
    sums = prefix_sums(
        rows, order if group is None else [group.alias("shard_group"), *order], size
    )
    target = max(-(-sums.total // shards), 1)

    def shard_id_expr(start_col: str, length_col: str) -> Column:
        return expr(
            f"int(least(({start_col} + {length_col} div 2) div {target}L, {shards - 1}))"
        )

    assigned = checkpointed(
        sums.frame.withColumn("shard", shard_id_expr("bytes_before", "size"))
    )
    if group is not None:
        assigned = assigned.withColumn("group", col("sort_key.shard_group"))
        midpoint = (2 * col("first") + col("length")) / 2
        boundary = F.round(midpoint / target) * target
        # At most one group spans each shard boundary, which bounds the broadcast size.
        boundary_groups = (
            assigned.groupBy("group")
            .agg(
                expr("min(bytes_before) first"),
                expr("sum(size) length"),
                expr("min(shard) < max(shard) split"),
            )
            .where(col("split") & (col("length") <= max(target, sums.largest)))
            .where(
                col("length") - 2 * F.abs(midpoint - boundary)
                <= max(tolerance * target, sums.largest)
            )
            .select(
                col("group").alias("moved"),
                shard_id_expr("first", "length").alias("together"),
            )
        )
        joined = assigned.join(
            broadcast(checkpointed(boundary_groups)), expr("group <=> moved"), "left"
        )
        assigned = joined.withColumn("shard", coalesce("together", "shard"))
    shard_starts = assigned.groupBy("shard").agg(F.min("rows_before").alias("first"))
    slot = (col("rows_before") - col("first")).alias("slot")
    return sums.rows_with(
        assigned.join(broadcast(shard_starts), "shard"), "shard", slot
    )
