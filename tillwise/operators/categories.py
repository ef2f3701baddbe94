"""Build category baskets by mapping order lines or carts to sets of leaf categories via the catalogue.

Grouping lines by order is the only step whose cost scales with the input size, so a basket's leaves
are encoded as a bitmask to keep it cheap. The masks are partially aggregated before the shuffle and
have a fixed size, however many lines or duplicates an order has. Most downstream work runs on *profiles*
(distinct baskets with their counts), which grow far more slowly than the number of orders.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from tillwise.functions.literals import typed_literal, content_digest
from tillwise.functions.tokens import leaf_token
from tillwise.operators.stored import (
    MaterialisedFrame,
    checkpointed,
    repartition_for_compute,
    store,
)

# Baskets over a larger taxonomy are sparse, so they are encoded as leaf names instead of a bitmask.
MAX_MASKED_LEAVES = 256
CATEGORIES = "array<struct<leaf string, parent string>>"


class _BitmaskEncoding:
    """Encodes the leaves of a small taxonomy as an array of 64-bit words, with one bit per leaf."""

    def __init__(self, categories: list[tuple[str, str]]):
        self._categories = [
            {"leaf": leaf, "parent": parent} for leaf, parent in sorted(categories)
        ]

    def coded_products(self, catalogue: Catalogue) -> DataFrame:
        """Return the categorised products with their bit index as ``code``.

        Avoids a join so that Spark's size estimate for the result stays that of the product files.
        """
        columns = catalogue.category_columns
        category_array = typed_literal(
            self._categories,
            f"array<struct<{', '.join(f'{name} string' for name in columns)}>>",
        )
        code = array_position(category_array, struct(*columns)).cast("int") - 1
        return catalogue.products.withColumn("code", code).where("code >= 0")

    def pack(self) -> Column:
        words = range(len(self._categories) // 64 + 1)
        return array(
            *(
                expr(f"bit_or(if(code div 64 = {word}, shiftleft(1L, code % 64), 0L))")
                for word in words
            )
        )

    def unpack(self, packed_col: str) -> Column:
        """Decode the bitmask four bits at a time using 16-entry lookup tables, which stays within codegen."""
        decoded_chunks = []
        for start in range(0, max(len(self._categories), 1), 4):
            chunk = self._categories[start : start + 4]
            lookup_table = [
                [category for bit, category in enumerate(chunk) if nibble >> bit & 1]
                for nibble in range(16)
            ]
            nibble = expr(
                f"int(shiftright({packed_col}[{start // 64}], {start % 64}) & 15)"
            )
            decoded_chunks.append(
                typed_literal(lookup_table, f"array<{CATEGORIES}>")[nibble]
            )
        return concat(*decoded_chunks)


class _NameArrayEncoding:
    """Encodes leaves as a sorted array of names, whose length is bounded by the taxonomy size."""

    def coded_products(self, catalogue: Catalogue) -> DataFrame:
        return store(
            catalogue.categorised_products().withColumn(
                "code", struct("leaf", "parent")
            )
        ).lookup

    def pack(self) -> Column:
        return sort_array(collect_set("code"))

    def unpack(self, packed_col: str) -> Column:
        return col(packed_col)


@dataclass(frozen=True)
class CategoryBaskets:
    """Non-empty baskets of leaf categories. ``frame`` has their attributes, ``packed`` and the weight ``freq``."""

    frame: DataFrame
    _packing: _BitmaskEncoding | _NameArrayEncoding

    def of_orders(self, orders: DataFrame) -> CategoryBaskets:
        """Filter to the given orders, which must be distinct, and add their columns as attributes."""
        return replace(self, frame=self.frame.join(orders.hint("merge"), "order_id"))

    def where(self, condition: Column) -> CategoryBaskets:
        return replace(self, frame=self.frame.where(condition))

    def categories(self, packed_col: str = "packed") -> Column:
        """Decode a packed column to ``array<struct<leaf, parent>>``, sorted by leaf."""
        return self._packing.unpack(packed_col)

    def rows(self) -> DataFrame:
        """Return one row per basket, with its attributes, ``freq`` and ``categories``."""
        return self.frame.withColumn("categories", self.categories()).drop("packed")

    def leaves(self) -> DataFrame:
        """Return one row per basket and leaf, with its attributes, ``freq``, ``leaf`` and ``parent``."""
        return self.frame.select("*", inline(self.categories())).drop("packed")

    def profiles(self, *by: Column | str) -> DataFrame:
        """Return one ``(*by, freq, categories)`` row per distinct combination of ``by`` and leaf set."""
        return replace(self, frame=repartition_for_compute(self._merged(*by))).rows()

    def stored(self, *by: Column | str) -> CategoryBaskets:
        """Aggregate the baskets on ``by`` and leaf set, and checkpoint them for reuse across studies."""
        return replace(self, frame=checkpointed(self._merged(*by)))

    def _merged(self, *by: Column | str) -> DataFrame:
        # Baskets are unique by order_id. Grouping on it would merge nothing but hold every basket in two hash tables.
        if "order_id" in (name for name in by if isinstance(name, str)):
            return self.frame.select(*by, "packed", "freq")
        return self.frame.groupBy(*by, "packed").agg(F.sum("freq").alias("freq"))


@dataclass(frozen=True)
class Catalogue:
    """Products with a ``leaf`` category, and the ``(leaf, parent)`` taxonomy that defines the valid leaves.

    If the products also have a ``parent`` column, the same leaf name may appear under several parents.
    Products are broadcast only if they are small enough. Otherwise a shuffle join is used, and adaptive
    query execution splits the skewed partitions of best sellers.
    """

    products: DataFrame
    taxonomy: DataFrame

    def categorise(self, entries: DataFrame, on: str = "product_id") -> DataFrame:
        """Add the product columns and parent to each entry, dropping entries with no leaf in the taxonomy."""
        return entries.join(self.products, on).join(
            self.taxonomy, self.category_columns
        )

    def categorised_products(self) -> DataFrame:
        """Return the products whose leaf is in the taxonomy, with their parent category."""
        return self.products.join(self.taxonomy, self.category_columns)

    def baskets(
        self, entries: DataFrame, *keys: str, on: str = "product_id"
    ) -> CategoryBaskets:
        """Build one basket for each value of ``keys`` that has a categorised entry."""
        packed = (
            entries.join(self._coded_products, on)
            .groupBy(*keys)
            .agg(self._packing.pack().alias("packed"))
        )
        return CategoryBaskets(
            packed.withColumn("freq", lit(1).cast("bigint")), self._packing
        )

    def cart_baskets(
        self, carts: DataFrame, skus_col: str, *keys: str
    ) -> CategoryBaskets:
        """Build baskets from the SKU array in ``skus_col``. Duplicate rows are counted once."""
        return self.baskets(
            carts.select(*keys, explode(skus_col).alias("sku")), *keys, on="sku"
        )

    def listed_baskets(self, baskets: DataFrame, *attributes: str) -> CategoryBaskets:
        """Build baskets from rows that already have a ``leaves`` array, merging identical rows before any shuffle."""
        profiles = baskets.groupBy("leaves", *attributes).count()
        leaf_catalogue = replace(self, products=self.taxonomy.select("leaf"))
        packed = leaf_catalogue.baskets(
            profiles.withColumn("leaf", explode("leaves")), *profiles.columns, on="leaf"
        )
        return replace(
            packed,
            frame=packed.frame.select(
                *attributes, "packed", col("count").alias("freq")
            ),
        )

    def kinship(self) -> DataFrame:
        """Return ``(item, ancestor)``, mapping each leaf token in the category study to its parent token."""
        return self.taxonomy.select(
            leaf_token("parent", "leaf").alias("item"), col("parent").alias("ancestor")
        )

    @cached_property
    def tokens(self) -> MaterialisedFrame:
        """All distinct tokens in the category study as ``item``, including those never purchased."""
        return store(
            self.kinship()
            .selectExpr("explode(array(item, ancestor)) AS item")
            .distinct()
        )

    @cached_property
    def assignment(self) -> MaterialisedFrame:
        """``(product_id, leaf, parent)`` for the categorised products, which fully determines a basket's categories."""
        columns = ("product_id", "leaf", "parent")
        return store(
            self.categorised_products().select(*columns),
            digest=content_digest(*columns),
        )

    @property
    def digest(self) -> str:
        """A content hash that matches between catalogues only if they have the same ``assignment``."""
        return self.assignment.stats["digest"]

    @property
    def category_columns(self) -> list[str]:
        return [name for name in ("leaf", "parent") if name in self.products.columns]

    @cached_property
    def _coded_products(self) -> DataFrame:
        return self._packing.coded_products(self)

    @cached_property
    def _packing(self) -> _BitmaskEncoding | _NameArrayEncoding:
        categories = self.taxonomy.select("leaf", "parent").take(MAX_MASKED_LEAVES + 1)
        return (
            _BitmaskEncoding(categories)
            if len(categories) <= MAX_MASKED_LEAVES
            else _NameArrayEncoding()
        )


def reassigned_products(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each ``product_id`` whose leaf or parent was added, removed or changed between two assignments."""
    signed_rows = before.withColumn("side", lit(-1)).unionByName(
        after.withColumn("side", lit(1))
    )
    net_changes = signed_rows.groupBy("product_id", "leaf", "parent").agg(
        F.sum("side").alias("side")
    )
    return net_changes.where("side != 0").select("product_id").distinct()
