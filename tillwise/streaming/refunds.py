"""Streaming jobs for status changes: matching refunds to orders and incrementally updating refund support."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions.periods import hours
from tillwise.functions.tokens import tagged_leaves
from tillwise.operators.ordering import last_per_key, filter_newer_rows
from tillwise.plans.shop import CHANGE_ORDER, Shop, is_refund, all_not_null
from tillwise.sources.batch_tables import BatchTable, UpsertTable, EventLedger
from tillwise.sources.tables import SCHEMAS
from tillwise.streaming.job import StreamJob
from tillwise.streaming.tallies import LeafBasketCounter


class RefundMatching(StreamJob):
    """Joins each refund to its order if it took effect within 30 days of the purchase.

    Either side can arrive arbitrarily late, so no watermark could safely evict a stream-stream join's state.
    Both sides are stored in tables instead, and each batch joins its new rows to the other side's stored rows.
    """

    streams = ("order_headers", "status_changes")
    MAX_DELAY_HOURS = 30 * 24

    @cached_property
    def orders(self) -> EventLedger:
        schema = "order_id bigint, order_date timestamp_ntz, payment string, received_at timestamp_ntz"
        return EventLedger(self.folder / "orders", schema, "order_id")

    @cached_property
    def refunds(self) -> EventLedger:
        return EventLedger(
            self.folder / "refunds", SCHEMAS["status_changes"], "change_id"
        )

    @cached_property
    def matches(self) -> BatchTable:
        schema = "change_id bigint, order_id bigint, status string, payment string, delay_seconds bigint"
        return BatchTable(self.folder / "matches", schema)

    def stream(self) -> DataFrame:
        orders = self.source("order_headers").where(all_not_null("order_date"))
        return orders.unionByName(
            self.source("status_changes").where(is_refund()), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        new_orders = self.orders.admit(
            batch_df.where(~all_not_null("change_id")), batch
        )
        new_refunds = self.refunds.admit(
            batch_df.where(all_not_null("change_id")), batch
        )
        # Each pair is emitted exactly once, in the batch where the later of its two rows arrives.
        all_orders = self.orders.near(new_refunds, "order_id", before=batch + 1).drop(
            "batch"
        )
        prior_refunds = self.refunds.near(new_orders, "order_id", before=batch).drop(
            "batch"
        )
        pairs = new_refunds.join(all_orders, "order_id").union(
            prior_refunds.join(new_orders, "order_id")
        )
        delay = col("changed_at") - col("order_date")
        pairs_in_window = pairs.where(
            delay.between(hours(0), hours(self.MAX_DELAY_HOURS))
        )
        self.matches.write(
            pairs_in_window.withColumn("delay_seconds", delay.cast("bigint")), batch
        )

    def result(self) -> DataFrame:
        return self.matches.read()


class RefundSupports(StreamJob):
    """Counts refunded baskets per leaf category and refund status, adjusting the counts as order statuses change."""

    streams = ("status_changes",)
    tables = ("order_headers", "order_lines", "products", "taxonomy")

    @cached_property
    def baskets(self) -> UpsertTable:
        schema = (
            "order_id bigint, leaves array<string>, status string, changed_at timestamp_ntz, change_id bigint, "
            "status_before string"
        )
        return UpsertTable(self.folder / "baskets", schema, "order_id")

    @cached_property
    def tally(self) -> LeafBasketCounter:
        return LeafBasketCounter(self.folder / "counts", "status")

    def prepare(self) -> None:
        if not self.tally.batches():
            baskets = (
                self.shop.category_baskets()
                .rows()
                .select("order_id", tagged_leaves().alias("leaves"), "status")
            )
            self._record(baskets, 0)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        latest = last_per_key(
            batch_df.where(all_not_null("status")), "order_id", CHANGE_ORDER
        )
        newer = filter_newer_rows(
            latest, self.baskets.read(batch, keys=batch_df), "order_id", CHANGE_ORDER
        )
        updates = newer.where(all_not_null("replaced")).selectExpr(
            "*", "replaced.leaves", "replaced.status AS status_before"
        )
        self._record(updates, batch)

    def result(self) -> DataFrame:
        return self.tally.supports()

    def _record(self, baskets: DataFrame, batch: int) -> None:
        upserted = self.baskets.write(baskets, batch)
        previous = upserted.withColumn("status", col("status_before"))
        self.tally.move(
            entering=upserted.where(is_refund()),
            leaving=previous.where(is_refund()),
            batch=batch,
        )


def stream_refund_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Match refunds made within 30 days of purchase to their orders, regardless of arrival order."""
    return RefundMatching.run(Shop(spark, data_dir), output_dir, inbox)


def stream_refund_supports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally update each leaf category's share of refunded baskets, handling out-of-order status changes."""
    return RefundSupports.run(Shop(spark, data_dir), output_dir, inbox)
