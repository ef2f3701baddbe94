"""Streaming jobs for store orders: counts by calendar period and basket assembly from headers and lines."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    first,
    lit,
    zeroifnull,
)

from tillwise.functions.periods import hours
from tillwise.functions.tokens import as_set
from tillwise.operators.baskets import on_first_page
from tillwise.operators.seasonality import calendar_counts
from tillwise.operators.spans import ColumnRanges
from tillwise.operators.stored import checkpointed, materialise_with_stats
from tillwise.plans.shop import Shop
from tillwise.sources.batch_tables import CountTable, DatedEventLedger, EventLedger
from tillwise.sources.files import Location
from tillwise.sources.range_table import DEFAULT_PART_KEYS, RangeTable
from tillwise.sources.reports import write_table
from tillwise.sources.tables import SCHEMAS
from tillwise.streaming.job import StreamJob

# Lateness threshold: the maximum delay from purchase to order arrival, and the maximum gap between line and header.
ON_TIME_HOURS = 24


class SeasonalCounts(StreamJob):
    """Counts orders per month, quarter and weekday. Late orders update their periods regardless of the delay."""

    streams = ("order_headers",)

    @cached_property
    def orders(self) -> EventLedger:
        schema = "order_id bigint, order_date timestamp_ntz, received_at timestamp_ntz"
        return EventLedger(self.folder / "orders", schema, "order_id")

    @cached_property
    def counts(self) -> CountTable:
        return CountTable(
            self.folder / "counts",
            "grain string, period string",
            ["n_orders", "n_late"],
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        is_late = col("received_at") > col("order_date") + hours(ON_TIME_HOURS)
        new_orders = self.orders.admit(batch_df, batch)
        self.counts.add(
            calendar_counts(
                new_orders, "order_date", n_orders=count("*"), n_late=count_if(is_late)
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class BasketAssembly(StreamJob):
    """Joins the order line stream to the order header stream, regardless of arrival order.

    A line is joined to its header in the batch where the later of the two arrives. Their ``received_at`` values must
    be at most a day apart, so each batch scans only that time range of the other side. After every batch, each line
    received is either aggregated into its order's row in ``baskets`` or held in ``set_aside`` until a header matches.
    Both tables use range partitions of at most ``part_orders`` orders, and a batch rewrites only those it changes.
    """

    streams = ("order_headers", "order_lines")

    def __init__(
        self,
        shop: Shop,
        folder: Location,
        inbox: Location | None = None,
        part_orders: int = DEFAULT_PART_KEYS,
    ):
        super().__init__(shop, folder, inbox)
        order_schema = "order_id bigint, order_date timestamp_ntz"
        line_schema = SCHEMAS["order_lines"]
        self.headers = DatedEventLedger(
            folder / "headers", f"{order_schema}, received_at timestamp_ntz", "order_id"
        )
        # Store every line, flagged by whether it was on time for a header already received when it was processed.
        flagged_line_schema = (
            f"{line_schema}, order_date timestamp_ntz, on_time boolean"
        )
        self.lines = DatedEventLedger(
            folder / "lines", flagged_line_schema, "order_id", "line_no"
        )
        basket_schema = f"{order_schema}, n_lines bigint, product_ids array<bigint>"
        self.baskets = RangeTable(
            folder / "baskets", basket_schema, "order_id", part_orders
        )
        self.set_aside = RangeTable(
            folder / "set_aside", line_schema, "order_id", part_orders
        )

    def stream(self) -> DataFrame:
        headers, lines = (
            self.source(table).withColumn("origin", lit(table))
            for table in self.streams
        )
        return headers.select("origin", *self.headers.schema.names).unionByName(
            lines, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        # Collect the affected partitions in the same pass that materialises the lines.
        is_on_time = col("on_time")
        basket_partitions_agg = self.baskets.touched_by(is_on_time, batch)
        with self.folder.staging() as staging_dir:
            new_headers, unseen_lines = self._new_events(batch_df, batch, staging_dir)
            new_lines, new_stats = materialise_with_stats(
                unseen_lines,
                partial(self.lines.write, batch=batch),
                baskets=basket_partitions_agg,
                set_aside=self.set_aside.touched_by(~is_on_time, batch),
            )
        matched, matched_stats = materialise_with_stats(
            _flag_on_time_lines(
                self.set_aside.read(batch, near=new_headers), new_headers
            ).where(is_on_time),
            checkpointed,
            baskets=basket_partitions_agg,
            set_aside=self.set_aside.touched_by(is_on_time, batch),
        )
        affected = {
            name: {*(new_stats[name] or []), *(matched_stats[name] or [])}
            for name in ("baskets", "set_aside")
        }
        on_time = new_lines.where(is_on_time).unionByName(matched)
        unmatched = new_lines.where(~is_on_time)

        def update_unmatched_lines(stored: DataFrame) -> DataFrame:
            return stored.join(matched, self.lines.key, "left_anti").unionByName(
                unmatched.select(*stored.columns)
            )

        self.baskets.merge(
            affected["baskets"],
            batch,
            lambda stored: _merge_lines_into_baskets(stored, on_time),
        )
        self.set_aside.merge(affected["set_aside"], batch, update_unmatched_lines)

    def result(self) -> DataFrame:
        return self.baskets.read()

    def _new_events(
        self, batch_df: DataFrame, batch: int, staging_dir: Location
    ) -> tuple[DataFrame, DataFrame]:
        """Store a batch's new headers and return them with its new lines, flagged against all headers received so far.

        Lines on an order's first page are deduplicated and joined to their header in one shuffle on ``order_id``.
        Overflow lines may be too many for one task, so they are deduplicated across the cluster.

        Filters are not pushed down to a micro-batch's files, so every use of ``batch_df`` scans both streams in full.
        A single pass therefore computes the arrival time ranges and copies all but first-page lines to ``staging_dir``.
        """
        is_line = col("origin") == "order_lines"
        is_first_page_line = is_line & on_first_page().eqNullSafe(True)
        time_ranges, staged = ColumnRanges.while_keeping(
            batch_df,
            "received_at",
            lambda events: write_table(events.where(~is_first_page_line), staging_dir),
        )
        new_headers = self.headers.admit(staged.where(~is_line), batch, time_ranges)
        all_headers = self.headers.within(time_ranges, batch + 1, hours(ON_TIME_HOURS))
        line_groups = batch_df.where(is_first_page_line).repartition(
            "order_id"
        ), staged.where(is_line)
        unseen = self.lines.unseen_in(
            [lines.drop("origin", "order_date") for lines in line_groups],
            batch,
            time_ranges,
        )
        first_page, overflow = (
            _flag_on_time_lines(lines, all_headers) for lines in unseen
        )
        return new_headers, first_page.union(overflow)


def stream_seasonal_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally count orders per month, quarter and weekday, and how many arrived more than a day late."""
    return SeasonalCounts.run(Shop(spark, data_dir), output_dir, inbox)


def stream_basket_assembly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    part_orders: int = DEFAULT_PART_KEYS,
) -> DataFrame:
    """Assemble each order's basket from the lines that arrive up to a day before or after its header."""
    return BasketAssembly.run(
        Shop(spark, data_dir), output_dir, inbox, part_orders=part_orders
    )


def _flag_on_time_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Left join lines to their headers, adding ``order_date`` and an ``on_time`` flag."""
    tolerance = hours(ON_TIME_HOURS)
    headers = headers.selectExpr("order_id", "order_date", "received_at AS opened_at")
    is_on_time = col("received_at").between(
        col("opened_at") - tolerance, col("opened_at") + tolerance
    )
    joined = lines.join(headers, "order_id", "left")
    return joined.withColumn("on_time", coalesce(is_on_time, lit(False))).drop(
        "opened_at"
    )


def _merge_lines_into_baskets(baskets: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge lines into the existing baskets, creating baskets for new orders."""
    basket_updates = lines.groupBy("order_id").agg(
        first("order_date").alias("added_date"),
        count("*").alias("n_added"),
        collect_set("product_id").alias("added"),
    )
    return baskets.join(basket_updates, "order_id", "full").select(
        "order_id",
        coalesce("order_date", "added_date").alias("order_date"),
        (zeroifnull("n_lines") + zeroifnull("n_added")).alias("n_lines"),
        as_set(*(coalesce(name, array()) for name in ("product_ids", "added"))).alias(
            "product_ids"
        ),
    )
