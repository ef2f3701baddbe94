"""Incremental updates of persisted results from order status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when

from tillwise.functions.measures import count_threshold
from tillwise.functions.tokens import format_itemset, tagged_leaves
from tillwise.operators.baskets import Baskets
from tillwise.operators.itemsets import mine
from tillwise.operators.ordering import arrival_slice, last_per_key
from tillwise.operators.stored import checkpointed, store
from tillwise.plans.shop import CHANGE_ORDER, Shop, is_refund, all_not_null
from tillwise.plans.studies import REFUND_STUDY
from tillwise.sources.batch_tables import (
    BatchTable,
    UpsertTable,
    EventLedger,
    PublishedTable,
)
from tillwise.sources.files import Location
from tillwise.sources.tables import SCHEMAS
from tillwise.sources.workspace import resolve_output_dir


class OrderStatuses:
    """Tables holding each order's current status and the status change log."""

    def __init__(self, base_dir: Location):
        self.orders = UpsertTable(
            base_dir / "orders",
            "order_id bigint, status string, changed_at timestamp_ntz, change_id bigint, n_changes bigint",
            "order_id",
        )
        self.changes = EventLedger(
            base_dir / "changes", SCHEMAS["status_changes"], "change_id"
        )
        self.set_aside = BatchTable(
            base_dir / "set_aside", SCHEMAS["status_changes"] + ", reason string"
        )

    def start(self, orders: DataFrame) -> None:
        """Initialise the table with the distinct orders and their header status, unless it already exists."""
        if not self.orders.batches():
            self.orders.write(
                orders.select("order_id", "status", lit(0).alias("n_changes")), 0
            )

    def pending(self, changes: DataFrame) -> DataFrame:
        """Return the changes not yet merged by a committed batch."""
        return self.changes.unseen(changes, self.orders.next_batch())

    def merge(self, changes: DataFrame) -> None:
        """Merge one batch of changes, writing only the affected orders. That write commits the batch."""
        batch = self.orders.next_batch()
        new_changes = self.changes.admit(changes, batch)
        target = self.orders.read(batch, keys=new_changes)
        reason = when(col("status").isNull(), "no_status").when(
            col("n_changes").isNull(), "unknown_order"
        )
        flagged = new_changes.join(
            target.select("order_id", "n_changes"), "order_id", "left"
        ).withColumn("reason", reason)
        self.set_aside.write(flagged.where(all_not_null("reason")), batch)

        version = struct(*CHANGE_ORDER, "status")
        by_order = new_changes.where(all_not_null("status")).groupBy("order_id")
        merged = target.join(
            by_order.agg(F.max(version).alias("offer"), count("*").alias("n_new")),
            "order_id",
        )
        updated_orders = merged.select(
            "order_id",
            greatest(version, "offer").alias("winner"),
            (col("n_changes") + col("n_new")).alias("n_changes"),
        )
        self.orders.write(
            updated_orders.select("order_id", "winner.*", "n_changes"), batch
        )
        for table in (self.orders, self.changes):
            table.compact(before=batch)


def order_status_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Merge status changes into the orders table in arrival order, keeping the latest status per order.

    Changes with a null status or an unknown order are quarantined in ``set_aside``. A rerun with the same
    output directory merges only unprocessed changes.
    """
    shop = Shop(spark, data_dir).require("status_changes")
    statuses = OrderStatuses(resolve_output_dir(spark, output_dir, "order_statuses"))
    statuses.start(shop.orders())
    pending = store(statuses.pending(shop.table("status_changes")))
    if pending.rows:
        arrival_batch = arrival_slice(pending.frame, batches)
        for batch_index in range(batches):
            statuses.merge(pending.frame.where(arrival_batch == batch_index))
    return statuses.orders.read().drop("change_id")


def refund_study_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_support: float = REFUND_STUDY.min_support,
) -> DataFrame:
    """Refresh the persisted refund itemsets from the status changes and return a before/after comparison.

    The ``refund_itemsets`` table is initialised from the order header statuses. The merge writes only the
    itemsets to insert, update or delete. The before and after states are counted in the same passes, so an
    itemset has an exact count even in a state where it is infrequent.
    """
    baskets = _refund_baskets_in_both_states(Shop(spark, data_dir))
    was_frequent, is_frequent = (
        col(freq_col) >= count_threshold(min_support, total)
        for freq_col, total in baskets.totals.items()
    )
    outcome = (
        when(~was_frequent, "added").when(~is_frequent, "dropped").otherwise("kept")
    )
    itemsets = mine(baskets, was_frequent | is_frequent, REFUND_STUDY.max_length)
    changes = checkpointed(
        itemsets.select(
            format_itemset("items").alias("itemsets"),
            "freq_before",
            "freq_after",
            outcome.alias("outcome"),
        )
    )

    base_dir = resolve_output_dir(spark, output_dir, "refund_refresh")
    table = PublishedTable(
        base_dir / "refund_itemsets",
        "itemsets string, freq bigint",
        "itemsets",
        "freq IS NOT NULL",
    )
    if not table.current.batches():
        table.write(
            changes.where(was_frequent).withColumnRenamed("freq_before", "freq"), 0
        )
    batch = table.current.next_batch()
    refreshed = changes.where(is_frequent).selectExpr("itemsets", "freq_after AS freq")
    merged = (
        table.read(batch)
        .withColumnRenamed("freq", "stored")
        .join(refreshed, "itemsets", "full")
    )
    table.write(merged.where("freq IS DISTINCT FROM stored"), batch)
    return changes


def _refund_baskets_in_both_states(shop: Shop) -> Baskets:
    latest_changes = last_per_key(
        shop.table("status_changes").where(all_not_null("status")),
        "order_id",
        CHANGE_ORDER,
    )
    orders = (
        shop.orders()
        .join(
            latest_changes.selectExpr("order_id", "status AS changed"),
            "order_id",
            "left",
        )
        .selectExpr(
            "order_id", "status AS before", "coalesce(changed, status) AS after"
        )
        .where(is_refund("before") | is_refund("after"))
    )
    profiles = shop.baskets_of(orders).profiles("before", "after")
    unpivoted = profiles.selectExpr(
        "categories",
        "stack(2, before, freq, 0L, after, 0L, freq) AS (status, freq_before, freq_after)",
    )
    weights = ("freq_before", "freq_after")
    return Baskets.of(
        unpivoted.where(is_refund()).select(
            tagged_leaves("status").alias("items"), *weights
        ),
        *weights,
    )
