"""Access to the orders, catalogue and baskets that jobs read from a shop's data folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, expr, lit

from tillwise.functions.tokens import category_tokens, tagged_leaves
from tillwise.operators.baskets import Baskets, product_baskets
from tillwise.operators.categories import Catalogue, CategoryBaskets
from tillwise.operators.stored import MaterialisedFrame, repartition_for_compute, store
from tillwise.sources.tables import read_table

# Tables required to build category baskets.
STUDY_TABLES = ("order_headers", "order_lines", "products", "taxonomy")
# Statuses of a fully or partially refunded order.
REFUND_STATUSES = ("refunded", "line_refunded")
# Sort key for an order's status changes; later changes supersede earlier ones.
CHANGE_ORDER = ("changed_at", "change_id")
# Default training cutoff (exclusive) for jobs that are evaluated on later orders.
TRAINING_END = "2025-01-01"


def is_refund(status_col: str = "status") -> Column:
    return col(status_col).isin(*REFUND_STATUSES)


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true where none of the columns is null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def ordered_before(cutoff_date: str) -> Column:
    return col("order_date") < lit(cutoff_date).cast("timestamp_ntz")


def ordered_within(days: int, last_day: int | None) -> Column:
    """Match orders in the window of ``days`` days that ends on epoch day ``last_day`` (inclusive).

    Uses a range predicate so it can be pushed down to the Parquet scan. Matches nothing if ``last_day`` is None.
    """
    end_date = date_from_unix_date(lit(last_day).cast("int") + 1)
    start_ts, end_ts = (
        day.cast("timestamp_ntz") for day in (end_date - days, end_date)
    )
    return (col("order_date") >= start_ts) & (col("order_date") < end_ts)


@dataclass(frozen=True)
class Shop:
    """The input tables in one folder. ``where`` predicates are pushed down to the order header scan.

    Each table's schema is validated on first use, and a mismatch raises a ``SchemaError``.
    """

    spark: SparkSession
    data_dir: str
    _tables: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def require(self, *names: str) -> Shop:
        """Validate tables eagerly, in parallel. Call this if a job writes output before it has read them all."""
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    self.table, [name for name in names if name not in self._tables]
                )
            )
        return self

    @cached_property
    def catalogue(self) -> Catalogue:
        return Catalogue(
            self.table("products").select("product_id", "sku", "leaf"),
            self.table("taxonomy"),
        )

    @cached_property
    def order_rows(self) -> int:
        """The combined row count of headers and lines, an upper bound on the input to a join of the two."""
        return (
            self.table("order_lines")
            .select("order_id")
            .union(self.headers().select("order_id"))
            .count()
        )

    def headers(self, where: Column | None = None) -> DataFrame:
        """Return the order headers, including duplicates."""
        headers = self.table("order_headers")
        return headers if where is None else headers.where(where)

    def orders(self, where: Column | None = None) -> DataFrame:
        """Return the order headers, deduplicated by ``order_id``."""
        return self.headers(where).dropDuplicates(["order_id"])

    def category_baskets(self, where: Column | None = None) -> CategoryBaskets:
        """Return the distinct leaf categories of each order that has a header and a categorised line."""
        self.require(*STUDY_TABLES)
        return self.catalogue.baskets(self.table("order_lines"), "order_id").of_orders(
            self.orders(where)
        )

    def baskets_of(self, orders: DataFrame) -> CategoryBaskets:
        """Build category baskets for a small, deduplicated subset of orders, with their columns as attributes."""
        selected_orders, lines = self.lines_of(orders)
        return self.catalogue.baskets(lines, "order_id").of_orders(
            selected_orders.frame
        )

    def products_of(self, orders: DataFrame) -> DataFrame:
        """Like ``orders_with_products``, for a small, deduplicated subset of orders."""
        selected_orders, lines = self.lines_of(orders)
        return product_baskets(lines).join(selected_orders.lookup, "order_id")

    def lines_of(self, orders: DataFrame) -> tuple[MaterialisedFrame, DataFrame]:
        """Materialise the given orders and prune other orders' lines as far as possible without a shuffle.

        The order id range is pushed down to the scan. If the orders can be broadcast, a semi join filters the rest.
        """
        selected_orders = store(
            orders, lowest=F.min("order_id"), highest=F.max("order_id")
        )
        in_range = col("order_id").between(
            selected_orders.stats["lowest"], selected_orders.stats["highest"]
        )
        lines = self.table("order_lines").where(in_range)
        return selected_orders, (
            lines.join(selected_orders.lookup, "order_id", "left_semi")
            if selected_orders.is_small
            else lines
        )

    def dated_category_baskets(self) -> CategoryBaskets:
        return self.category_baskets(all_not_null("order_date"))

    def token_baskets(self) -> Baskets:
        """Return category baskets for mining, with ``<parent>`` and ``<parent>_<leaf>`` as items."""
        return Baskets.of(
            self.category_baskets()
            .profiles()
            .select(category_tokens().alias("items"), "freq")
        )

    def leaf_baskets(self) -> Baskets:
        """Return category baskets for mining, with unqualified leaf names as items."""
        return Baskets.of(
            self.category_baskets()
            .profiles()
            .select(tagged_leaves().alias("items"), "freq")
        )

    def product_baskets(self) -> Baskets:
        """Return a basket of product ids for each ``order_id`` in the lines, including uncatalogued products."""
        return Baskets.of(product_baskets(self.table("order_lines")))

    def orders_with_products(self, where: Column | None = None) -> DataFrame:
        """Return the orders that have a header and at least one product, with their product ids as ``items``.

        Both tables are co-partitioned on the join key, and the partition count scales with their row count.
        """
        baskets = product_baskets(self.table("order_lines"), rows=self.order_rows)
        orders = repartition_for_compute(
            self.headers(where), "order_id", rows=self.order_rows
        ).dropDuplicates(["order_id"])
        return baskets.join(orders.hint("merge"), "order_id")
