"""A range-partitioned table of order lines that stays compact across incremental loads."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_distinct, trunc

from tillwise.functions.periods import in_months, quarter_label, quarter_number
from tillwise.operators.stored import ROWS_PER_TASK, task_count_for_rows
from tillwise.plans.shop import Shop
from tillwise.sources.files import Location
from tillwise.sources.range_table import RangeTable
from tillwise.sources.reports import COMPACT_CODEC, write_table
from tillwise.sources.tables import SCHEMAS
from tillwise.sources.workspace import resolve_output_dir

LINE_KEY = ["order_id", "line_no"]


class OrderStore:
    """The deduplicated order lines received so far, in partitions of at most ``part_orders`` orders."""

    def __init__(self, base_dir: Location, part_orders: int):
        self.table = RangeTable(
            base_dir / "orders", SCHEMAS["order_lines"], "order_id", part_orders
        )

    def load(self, lines: DataFrame, batch_id: int, *, is_staged: bool = False) -> None:
        """Append lines to their orders, unless this batch or a later one is already committed."""
        if batch_id > max(self.table.batches(), default=batch_id - 1):
            self.table.extend(lines, batch_id, LINE_KEY, is_staged=is_staged)

    def catch_up(
        self, lines: DataFrame, quarters: Iterable[int], n_lines: int | None = None
    ) -> None:
        """Backfill missing lines, with one batch for each of ``quarters`` in which any were received.

        Pass ``n_lines``, if known, to avoid counting ``lines``.
        """
        last_batch_id = max(self.table.batches(), default=0)
        quarters = set(quarters)
        with self.table.location.staging() as staging_dir:
            if last_batch_id:
                self.table.publish()
                missing = lines.join(self.table.read(), LINE_KEY, "left_anti")
                lines = write_table(
                    missing.sortWithinPartitions("received_at"), staging_dir / "missing"
                )
                n_lines, pending = lines.agg(
                    count("*"), collect_set(quarter_number("received_at"))
                ).first()
                quarters &= set(pending)
            if not quarters:
                return
            staged = self._by_quarter(
                lines, n_lines or lines.count(), len(quarters), staging_dir / "loads"
            )
            for batch_id, quarter in enumerate(sorted(quarters), last_batch_id + 1):
                self.load(
                    staged.where(in_months("quarter_start", 3 * quarter, 3)),
                    batch_id,
                    is_staged=True,
                )

    def orders(self) -> DataFrame:
        """Return each order's line count, amount, latest arrival quarter and the lowest id of its partition."""
        totals = (
            self.table.read()
            .groupBy("order_id")
            .agg(
                count("*").alias("n_lines"),
                F.sum("amount_cents").alias("amount_cents"),
                quarter_label(F.max(quarter_number("received_at"))).alias("last_load"),
            )
        )
        return totals.withColumn("part_id", self.table.part_of_key())

    def _by_quarter(
        self, lines: DataFrame, n_lines: int, n_batches: int, staging_dir: Location
    ) -> DataFrame:
        """Stage the lines of all batches in one shuffle, partitioned by ``quarter_start`` and sorted by key.

        Spark does not push ``timestamp_ntz`` predicates down to Parquet, so filtering a batch by ``received_at``
        would scan all other batches too. The range key includes ``line_no`` to avoid skew from very large orders.
        """
        start = trunc("received_at", "quarter")
        # Each task sorts about one table partition of rows, with the task count capped by the average batch size.
        max_tasks = n_batches * task_count_for_rows(
            staging_dir.spark, n_lines // n_batches, ROWS_PER_TASK
        )
        shuffled = lines.repartitionByRange(
            min(math.ceil(n_lines / self.table.task_rows), max_tasks), start, *LINE_KEY
        )
        sorted_lines = shuffled.withColumn("quarter_start", start).sortWithinPartitions(
            "quarter_start", *LINE_KEY
        )
        sorted_lines.write.parquet(
            staging_dir.path, partitionBy="quarter_start", compression=COMPACT_CODEC
        )
        return staging_dir.spark.read.schema(sorted_lines.schema).parquet(
            staging_dir.path
        )


def order_store_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    full_parts: int = 50,
    min_part_orders: int = 500,
    max_part_orders: int = 1_000_000,
) -> DataFrame:
    """Load order lines into the ``orders`` table, one batch per arrival quarter, and return the stored orders.

    A batch rewrites only partitions with new lines, splits oversized ones and merges small adjacent ones.
    Partitions are sized so that ``full_parts`` of them would hold all orders, within the given bounds. A rerun on
    the same directory resumes after the last committed batch and backfills late-arriving lines for earlier quarters.
    """
    lines = Shop(spark, data_dir).table("order_lines")
    n_orders, n_lines, quarters = lines.agg(
        count_distinct("order_id"),
        count("*"),
        collect_set(quarter_number("received_at")),
    ).first()
    part_orders = min(
        max(math.ceil(n_orders / full_parts), min_part_orders), max_part_orders
    )
    store = OrderStore(
        resolve_output_dir(spark, output_dir, "order_store"), part_orders
    )
    store.catch_up(lines, quarters, n_lines)
    return store.orders()
