"""Streaming jobs for web checkouts: frequent itemsets, sliding windows, trending leaf categories and suggestions."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, to_date, trunc

from tillwise.functions.measures import relative_change
from tillwise.functions.periods import hours, month_label, month_number
from tillwise.functions.tokens import category_tokens, tagged_leaves
from tillwise.operators.categories import CategoryBaskets
from tillwise.operators.growth import earlier, leaf_series
from tillwise.operators.itemsets import frequent_counts
from tillwise.operators.ordering import top_k
from tillwise.operators.pairs import symmetrise_pairs, co_purchases
from tillwise.operators.subsets import count_subsets
from tillwise.plans.shop import Shop, all_not_null
from tillwise.plans.studies import CATEGORY_STUDY, format_itemsets
from tillwise.sources.batch_tables import (
    BatchTable,
    CountTable,
    UpsertTable,
    EventLedger,
    PublishedTable,
    SnapshotTable,
)
from tillwise.sources.tables import SCHEMAS
from tillwise.streaming.job import StreamJob


class CheckoutJob(StreamJob):
    """Base class for jobs that deduplicate checkouts within and across micro-batches."""

    streams = ("web_checkouts",)
    tables = ("products", "taxonomy")

    @cached_property
    def checkouts(self) -> EventLedger:
        return EventLedger(
            self.folder / "checkouts", SCHEMAS["web_checkouts"], "checkout_id"
        )

    def baskets_of(self, checkouts: DataFrame) -> CategoryBaskets:
        return self.shop.catalogue.cart_baskets(
            checkouts, "cart.sku", "checkout_id", "checkout_at"
        )


class CategoryItemsets(CheckoutJob):
    """Maintain category itemsets over all checkouts. Infrequent ones are counted too, as they may become frequent."""

    @cached_property
    def counts(self) -> CountTable:
        return CountTable(self.folder / "counts", "items array<string>")

    @cached_property
    def itemsets(self) -> SnapshotTable:
        return SnapshotTable(
            self.folder / "itemsets", "itemsets string, freq bigint, support double"
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        profiles = self.baskets_of(self.checkouts.admit(rows, batch)).profiles()
        baskets = profiles.select(category_tokens().alias("items"), "freq")
        new_counts = count_subsets(
            baskets,
            CATEGORY_STUDY.max_length,
            among=self.shop.catalogue.tokens,
            with_empty=True,
        )
        total_counts = self.counts.add(new_counts, batch)
        self.itemsets.write(
            format_itemsets(frequent_counts(total_counts, CATEGORY_STUDY.min_support)),
            batch,
        )

    def result(self) -> DataFrame:
        return self.itemsets.read()


class SlidingPairs(CheckoutJob):
    """Count leaf category pairs in four-week windows starting each Monday; a batch rewrites only affected windows."""

    MAX_DELAY_HOURS = 7 * 24
    MIN_SUPPORT = 0.02
    MIN_COUNT = 2

    @cached_property
    def windows(self) -> UpsertTable:
        """Pair counts per window, with the window's total basket count stored under the empty itemset."""
        schema = "window_start date, items array<string>, freq bigint"
        return UpsertTable(self.folder / "windows", schema, "window_start")

    @cached_property
    def set_aside(self) -> BatchTable:
        return BatchTable(self.folder / "set_aside", SCHEMAS["web_checkouts"])

    def apply(self, rows: DataFrame, batch: int) -> None:
        new_checkouts = self.checkouts.admit(rows, batch)
        event_time = col("checkout_at")
        is_on_time = all_not_null("checkout_at") & col("received_at").between(
            event_time, event_time + hours(self.MAX_DELAY_HOURS)
        )
        self.set_aside.write(new_checkouts.where(~is_on_time), batch)

        # Aggregate baskets by week first, so only the counts are exploded into the four overlapping windows.
        week = trunc(to_date(event_time), "week").alias("week")
        window_start = expr(
            "explode(array(week, week - 7, week - 14, week - 21)) AS window_start"
        )
        profiles = self.baskets_of(new_checkouts.where(is_on_time)).profiles(week)
        weekly_counts = count_subsets(
            profiles.withColumn("items", tagged_leaves()),
            2,
            by=["week"],
            with_empty=True,
        )
        new_counts = weekly_counts.where("size(items) != 1").select(
            window_start, "items", "freq"
        )
        affected_windows = (
            new_checkouts.where(is_on_time).select(week).select(window_start)
        )
        grouped = new_counts.unionByName(
            self.windows.read(batch, keys=affected_windows)
        ).groupBy("window_start", "items")
        self.windows.write(grouped.agg(F.sum("freq").alias("freq")), batch)

    def result(self) -> DataFrame:
        pairs = frequent_counts(
            self.windows.read(), self.MIN_SUPPORT, by=["window_start"]
        )
        return pairs.where(col("freq") >= self.MIN_COUNT).selectExpr(
            "window_start",
            "items[0] AS leaf_a",
            "items[1] AS leaf_b",
            "freq",
            "support",
        )


class TrendingLeaves(CheckoutJob):
    """Rank the fastest-growing leaf categories per month. A late checkout re-ranks its month and the next."""

    TOP = 5

    @cached_property
    def counts(self) -> CountTable:
        return CountTable(
            self.folder / "counts", "leaf string, period int", ["n_baskets"]
        )

    @cached_property
    def rankings(self) -> PublishedTable:
        schema = "year_month string, rank_no int, leaf string, n_baskets bigint, n_previous bigint, growth_rate double"
        return PublishedTable(self.folder / "rankings", schema, "year_month")

    def apply(self, rows: DataFrame, batch: int) -> None:
        valid_checkouts = self.checkouts.admit(rows, batch).where(
            all_not_null("checkout_at")
        )
        month = month_number("checkout_at")
        affected_months = valid_checkouts.select(
            explode(array(month, month + 1)).alias("period")
        ).distinct()
        candidates = (
            self.counts.add(leaf_series(self.baskets_of(valid_checkouts), month), batch)
            .withColumn("n_previous", earlier("n_baskets", ["leaf"]))
            .withColumn(
                "growth_rate", relative_change(col("n_baskets"), col("n_previous"))
            )
            .where(all_not_null("growth_rate"))
            .join(affected_months, "period", "left_semi")
        )
        top_leaves = top_k(
            candidates, [desc("growth_rate"), "leaf"], self.TOP, by=["period"]
        )
        self.rankings.write(
            top_leaves.withColumn("year_month", month_label(col("period"))), batch
        )

    def result(self) -> DataFrame:
        return self.rankings.current.read()


class CartSuggestions(CheckoutJob):
    """Suggest one product per checkout using product-to-product association rules mined from store orders."""

    tables = ("products", "taxonomy", "order_lines")
    MIN_SUPPORT = 0.0005
    MIN_COUNT = 5
    MIN_CONFIDENCE = 0.3

    @cached_property
    def rules(self) -> SnapshotTable:
        return SnapshotTable(
            self.folder / "rules",
            "because_of bigint, product_id bigint, confidence double",
        )

    @cached_property
    def suggestions(self) -> BatchTable:
        schema = "checkout_id bigint, product_id bigint, because_of bigint, confidence double"
        return BatchTable(self.folder / "suggestions", schema)

    def prepare(self) -> None:
        if not self.rules.batches():
            pairs = symmetrise_pairs(
                co_purchases(
                    self.shop.product_baskets(), self.MIN_SUPPORT, self.MIN_COUNT
                )
            )
            rules = pairs.selectExpr(
                "a AS because_of", "b AS product_id", "freq / freq_a AS confidence"
            )
            self.rules.write(rules.where(col("confidence") >= self.MIN_CONFIDENCE), 0)

    def apply(self, rows: DataFrame, batch: int) -> None:
        cart_items = self.checkouts.admit(rows, batch).select(
            "checkout_id", explode("cart.sku").alias("sku")
        )
        cart_products = cart_items.join(self.shop.catalogue.products, "sku").select(
            "checkout_id", "product_id"
        )
        candidates = (
            cart_products.withColumnRenamed("product_id", "because_of")
            .join(self.rules.read(), "because_of")
            .join(cart_products, ["checkout_id", "product_id"], "left_anti")
        )
        top_suggestions = top_k(
            candidates,
            [desc("confidence"), "product_id", "because_of"],
            1,
            by=["checkout_id"],
        )
        self.suggestions.write(top_suggestions, batch)

    def result(self) -> DataFrame:
        return self.suggestions.read()


def stream_category_itemsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain frequent category itemsets for web checkouts, publishing them after each batch."""
    return CategoryItemsets.run(Shop(spark, data_dir), output_dir, inbox)


def stream_sliding_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain frequent leaf category pairs over four-week windows, quarantining checkouts over a week late."""
    return SlidingPairs.run(Shop(spark, data_dir), output_dir, inbox)


def stream_trending_leaves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain each month's top five leaf categories by month-over-month growth in web checkouts."""
    return TrendingLeaves.run(Shop(spark, data_dir), output_dir, inbox)


def stream_cart_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Suggest a product for each new checkout using the highest-confidence matching rule from store orders."""
    return CartSuggestions.run(Shop(spark, data_dir), output_dir, inbox)
