"""Ingestion of raw franchise point-of-sale receipts into header and line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, posexplode, when

from tillwise.operators.ordering import last_per_key, filter_newer_rows
from tillwise.operators.stored import checkpointed, repartition_for_compute, store
from tillwise.plans.shop import Shop
from tillwise.sources.batch_tables import BatchTable, EventLedger
from tillwise.sources.files import Location
from tillwise.sources.range_table import DEFAULT_PART_KEYS, RangeTable
from tillwise.sources.receipts import VERSION_ORDER, parse_receipts
from tillwise.sources.workspace import resolve_output_dir


class ReceiptTables:
    """Tables for the latest version of each receipt, the processed messages and the rejected messages."""

    def __init__(self, base_dir: Location, part_receipts: int = DEFAULT_PART_KEYS):
        meta_ddl = "message_id bigint, received_at timestamp_ntz"
        self.messages = EventLedger(
            base_dir / "messages",
            f"{meta_ddl}, receipt_no string, rejection string",
            "message_id",
        )
        self.quarantine = BatchTable(
            base_dir / "quarantine", f"{meta_ddl}, payload string, rejection string"
        )
        self.headers = RangeTable(
            base_dir / "receipt_headers",
            f"receipt_no string, {meta_ddl}, order_date timestamp_ntz, payment string, status string",
            "receipt_no",
            part_receipts,
        )
        self.lines = RangeTable(
            base_dir / "receipt_lines",
            "receipt_no string, line_no int, sku string, quantity int, product_id bigint",
            "receipt_no",
            part_receipts,
        )

    def load(self, feed: DataFrame, products: DataFrame) -> None:
        """Ingest unprocessed messages. A correction replaces its receipt's header and all of its lines.

        The message ledger is written last, so an interrupted load is reprocessed in full.
        """
        batch_id = self.messages.next_batch()
        parsed = store(
            parse_receipts(repartition_for_compute(self.messages.unseen(feed)))
        )
        if not parsed.rows:
            return
        valid = parsed.frame.where(col("rejection").isNull()).drop("payload")
        latest = last_per_key(valid, "receipt_no", VERSION_ORDER)
        existing = self.headers.read(batch_id, near=valid)
        receipts = checkpointed(
            filter_newer_rows(latest, existing, "receipt_no", VERSION_ORDER)
        )
        lines = (
            receipts.select("receipt_no", posexplode("lines").alias("position", "line"))
            .select("receipt_no", (col("position") + 1).alias("line_no"), "line.*")
            .join(
                products.groupBy("sku").agg(F.min("product_id").alias("product_id")),
                "sku",
                "left",
            )
        )
        self.lines.upsert(lines, batch_id)
        self.headers.upsert(receipts, batch_id)
        self.quarantine.write(
            parsed.frame.where(col("rejection").isNotNull()), batch_id
        )
        self.messages.write(parsed.frame, batch_id)
        self.messages.compact(before=batch_id)

    def outcomes(self) -> DataFrame:
        """Return one row per message with its outcome: ``loaded``, ``superseded`` or the rejection reason."""
        counts = (
            self.lines.read()
            .groupBy("receipt_no")
            .agg(
                count("*").cast("int").alias("n_lines"),
                count("product_id").cast("int").alias("n_known"),
            )
        )
        loaded = (
            self.headers.read()
            .join(counts, "receipt_no")
            .select("message_id", "order_date", "n_lines", "n_known")
        )
        outcome = coalesce(
            "rejection", when(col("n_lines").isNull(), "superseded").otherwise("loaded")
        )
        return (
            self.messages.read()
            .join(loaded, "message_id", "left")
            .select(
                "message_id",
                outcome.alias("outcome"),
                "receipt_no",
                "order_date",
                "n_lines",
                "n_known",
            )
        )


def receipt_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    part_receipts: int = DEFAULT_PART_KEYS,
) -> DataFrame:
    """Load the receipt feed into header and line tables, and return the outcome of each message.

    Rejected messages are written to ``quarantine`` with their payload. Loading is idempotent. A correction
    rewrites one partition of each table, holding at most ``part_receipts`` receipts.
    """
    shop = Shop(spark, data_dir)
    tables = ReceiptTables(
        resolve_output_dir(spark, output_dir, "receipts"), part_receipts
    )
    tables.load(shop.table("receipt_feed"), shop.table("products"))
    return tables.outcomes()
