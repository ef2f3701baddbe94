"""Streaming job for raw receipts, where a correction retracts the receipt it replaces."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.tokens import tagged_leaves
from tillwise.operators.ordering import last_per_key, filter_newer_rows
from tillwise.operators.stored import repartition_for_compute
from tillwise.plans.shop import Shop, all_not_null
from tillwise.sources.batch_tables import BatchTable, UpsertTable, EventLedger
from tillwise.sources.receipts import VERSION_ORDER, parse_receipts
from tillwise.sources.tables import SCHEMAS
from tillwise.streaming.job import StreamJob
from tillwise.streaming.tallies import LeafBasketCounter


class ReceiptPaymentCounts(StreamJob):
    """Counts receipts per leaf category and payment method, using only each receipt's latest valid message."""

    streams = ("receipt_feed",)
    tables = ("products", "taxonomy")

    @cached_property
    def messages(self) -> EventLedger:
        parsed_schema = "rejection string, receipt_no string, payment string, lines array<struct<sku string>>"
        return EventLedger(
            self.folder / "messages",
            f"{SCHEMAS['receipt_feed']}, {parsed_schema}",
            "message_id",
        )

    @cached_property
    def quarantine(self) -> BatchTable:
        return BatchTable(
            self.folder / "quarantine", f"{SCHEMAS['receipt_feed']}, rejection string"
        )

    @cached_property
    def receipts(self) -> UpsertTable:
        fields = "payment string, leaves array<string>"
        schema = f"receipt_no string, message_id bigint, received_at timestamp_ntz, {fields}, replaced struct<{fields}>"
        return UpsertTable(self.folder / "receipts", schema, "receipt_no")

    @cached_property
    def tally(self) -> LeafBasketCounter:
        return LeafBasketCounter(self.folder / "counts", "payment")

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        parsed = self.messages.write(
            parse_receipts(
                repartition_for_compute(self.messages.unseen(batch_df, batch))
            ),
            batch,
        )
        self.quarantine.write(parsed.where(all_not_null("rejection")), batch)

        valid = parsed.where(~all_not_null("rejection"))
        baskets = self.shop.catalogue.cart_baskets(
            valid, "lines.sku", "message_id"
        ).rows()
        latest = last_per_key(
            valid.select("receipt_no", "payment", *VERSION_ORDER),
            "receipt_no",
            VERSION_ORDER,
        )
        candidates = latest.join(
            baskets.select("message_id", tagged_leaves().alias("leaves")),
            "message_id",
            "left",
        )
        stored = self.receipts.read(batch, keys=valid).drop("replaced")
        upserted = self.receipts.write(
            filter_newer_rows(candidates, stored, "receipt_no", VERSION_ORDER), batch
        )

        is_complete = all_not_null("payment", "leaves")
        self.tally.move(
            entering=upserted.where(is_complete),
            leaving=upserted.select("replaced.*").where(is_complete),
            batch=batch,
        )

    def result(self) -> DataFrame:
        return self.tally.supports()


def stream_receipt_payment_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally count receipts per leaf category and payment method from the raw JSON messages."""
    return ReceiptPaymentCounts.run(Shop(spark, data_dir), output_dir, inbox)
