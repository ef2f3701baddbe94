"""The category study, updated incrementally as orders arrive and as the catalogue or taxonomy changes."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, explode, expr, when

from tillwise.functions.literals import content_digest
from tillwise.functions.periods import in_months
from tillwise.functions.tokens import (
    as_set,
    category_tokens,
    format_itemset,
    leaf_token,
)
from tillwise.operators.baskets import merge_duplicates
from tillwise.operators.categories import Catalogue, reassigned_products
from tillwise.operators.itemsets import frequent_counts
from tillwise.operators.ordering import top_k
from tillwise.operators.spans import ColumnRanges
from tillwise.operators.stored import MaterialisedFrame, store
from tillwise.operators.subsets import count_subsets
from tillwise.plans.shop import STUDY_TABLES, Shop
from tillwise.plans.studies import CATEGORY_STUDY
from tillwise.sources.batch_tables import CountTable, UpsertTable, SnapshotTable
from tillwise.sources.files import Location
from tillwise.sources.tables import table_location
from tillwise.sources.workspace import resolve_output_dir


class StoredCategoryStudy:
    """Persisted baskets and itemset counts, updated per load. Load numbers increase but need not be consecutive.

    ``orders`` holds the state of each order, including those whose header has not arrived yet. ``counts`` holds
    the count of every itemset, however rare, since any of them may become frequent later. ``consumed`` holds a
    commit marker for each completed load, with its input fingerprint and catalogue digest, and ``catalogues``
    holds a snapshot of each catalogue's category assignments.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self.orders = UpsertTable(
            folder / "orders",
            "order_id bigint, has_header boolean, items array<string>, counted_before array<string>",
            "order_id",
        )
        self.counts = CountTable(folder / "counts", "items array<string>")

    def apply(
        self,
        load: int,
        catalogue: Catalogue,
        headers: DataFrame,
        lines: DataFrame,
        prior_lines: DataFrame,
        fingerprint: str,
    ) -> None:
        """Apply a load by retracting the old counts of the baskets it changes and adding their new counts.

        ``headers`` and ``lines`` belong to this load, and ``prior_lines`` holds the lines of all earlier loads.
        Those are read only if a product's category has changed since the previous load, to rebuild the orders
        that contain such a product.

        ``fingerprint`` identifies every input that the counts after this load depend on. A load already committed
        with the same fingerprint is skipped; otherwise it is reprocessed from the preceding state.
        """
        if self._note(load).get("fingerprint") == fingerprint:
            return
        # Invalidate this load and all later loads, which depend on it.
        for stale_load in reversed(
            [load, *(batch for batch in self.counts.batches() if batch > load)]
        ):
            self._write_note(load=stale_load)
        reassigned, tokens = self._compare(load, catalogue)
        rebuilt_ids = prior_lines.select("order_id").limit(0)
        if reassigned:
            stale_ids = store(
                prior_lines.join(reassigned.lookup, "product_id", "left_semi")
                .select("order_id")
                .distinct()
            )
            rebuilt_ids = stale_ids.frame
            lines = lines.unionByName(
                prior_lines.join(stale_ids.lookup, "order_id", "left_semi")
            )
        added_items = (
            catalogue.baskets(lines, "order_id")
            .rows()
            .select("order_id", category_tokens().alias("added"))
        )
        upserted = self.orders.write(
            self._changed_orders(load, headers, added_items, rebuilt_ids), load
        )
        deltas = upserted.where("has_header").selectExpr(
            "stack(2, items, 1L, counted_before, -1L) AS (items, freq)"
        )
        baskets = merge_duplicates(deltas.where("size(items) > 0")).where("freq != 0")
        self.counts.add(
            count_subsets(
                baskets, CATEGORY_STUDY.max_length, among=tokens, with_empty=True
            ),
            load,
        )
        self._write_note(load, fingerprint=fingerprint, catalogue=catalogue.digest)

    def history(self, loads: Sequence[int], min_support: float) -> DataFrame:
        """Return the frequent itemsets as of each load, as ``(batch, items, freq, n_baskets, support)``."""
        return frequent_counts(self.counts.history(loads), min_support, by=["batch"])

    def movements(self, loads: range, min_support: float) -> DataFrame:
        """Return ``(batch, items, freq, previous_freq, support)`` for itemsets frequent before or after each load."""
        counts = self.counts.history(loads)
        itemset_keys = self.history(loads, min_support).selectExpr(
            "explode(array(batch, batch + 1)) AS batch", "items"
        )
        return (
            itemset_keys.where(col("batch") < loads.stop)
            .distinct()
            .join(counts, ["batch", "items"], "left")
            .join(
                counts.selectExpr(
                    "batch + 1 AS batch", "items", "freq AS previous_freq"
                ),
                ["batch", "items"],
                "left",
            )
            .join(
                counts.where("size(items) = 0").selectExpr(
                    "batch", "freq AS n_baskets"
                ),
                "batch",
                "left",
            )
            .fillna({"freq": 0, "previous_freq": 0})
            .withColumn(
                "previous_freq", when(col("batch") > loads.start, col("previous_freq"))
            )
            .selectExpr(
                "batch", "items", "freq", "previous_freq", "freq / n_baskets AS support"
            )
        )

    def _compare(
        self, load: int, catalogue: Catalogue
    ) -> tuple[MaterialisedFrame | None, MaterialisedFrame]:
        """Snapshot the catalogue and return the reassigned products, if any, and the union of old and new tokens."""
        if not (snapshot := self._assignment(catalogue.digest)).batches():
            snapshot.write(catalogue.assignment.frame, 0)
        for previous_load in self.counts.batches(load)[-1:]:
            if not (marker := self._note(previous_load)):
                raise ValueError(
                    f"load {previous_load} has to be finished before load {load}"
                )
            if marker["catalogue"] != catalogue.digest:
                previous = self._assignment(marker["catalogue"]).read()
                current = catalogue.assignment.frame
                tokens = previous.union(current).select(
                    explode(array("parent", leaf_token("parent", "leaf")))
                )
                return store(reassigned_products(previous, current)), store(
                    tokens.toDF("item").distinct()
                )
        return None, catalogue.tokens

    def _changed_orders(
        self,
        load: int,
        headers: DataFrame,
        added_items: DataFrame,
        rebuilt_ids: DataFrame,
    ) -> DataFrame:
        events = headers.selectExpr("order_id", "true AS opens").union(
            rebuilt_ids.selectExpr("order_id", "false")
        )
        flags = events.groupBy("order_id").agg(
            expr("any(opens) AS new_header"), expr("any(NOT opens) AS rebuilt")
        )
        updates = ColumnRanges.checkpointed(
            added_items.join(flags, "order_id", "full"), "order_id"
        )
        versions = self.orders.within(updates, load).hint("merge")
        latest = top_k(
            updates.rows.join(versions, "order_id", "left"),
            [desc("batch")],
            1,
            by=["order_id"],
        )
        empty_array = array().cast("array<string>")
        prior_items = coalesce("items", empty_array)
        return latest.fillna(False).select(
            "order_id",
            (col("has_header") | col("new_header")).alias("has_header"),
            as_set(
                when(col("rebuilt"), empty_array).otherwise(prior_items),
                coalesce("added", empty_array),
            ).alias("items"),
            when(col("has_header"), prior_items)
            .otherwise(empty_array)
            .alias("counted_before"),
        )

    def _assignment(self, digest: str) -> SnapshotTable:
        return SnapshotTable(
            self.folder / "catalogues" / digest,
            "product_id bigint, leaf string, parent string",
        )

    def _note(self, load: int) -> dict[str, str]:
        """Read a load's commit marker; return an empty dict if the load is not committed."""
        file = self.folder / "consumed" / f"{load}.json"
        return json.loads(file.read_text()) if file.exists() else {}

    def _write_note(self, load: int, **metadata: str) -> None:
        (self.folder / "consumed" / f"{load}.json").write_text(json.dumps(metadata))


def category_study_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_support: float = CATEGORY_STUDY.min_support,
) -> DataFrame:
    """Run the category study with one load per arrival year, and return the frequent itemsets after each load.

    Lines are not counted until their header arrives, and late-arriving lines update baskets already counted. A
    rerun on the same folder reprocesses from the first year whose rows or line categories have changed. Changes to
    names, prices or products that were never sold trigger no reprocessing. For smaller batches, call
    ``StoredCategoryStudy.apply`` with your own load numbers.
    """
    shop = Shop(spark, data_dir).require(*STUDY_TABLES)
    study = StoredCategoryStudy(
        resolve_output_dir(spark, output_dir, "incremental_study")
    )
    headers = shop.table("order_headers")
    lines = shop.table("order_lines")
    categorised = lines.join(shop.catalogue.assignment.lookup, "product_id", "left")
    events = headers.select("order_id", "received_at").unionByName(
        categorised, allowMissingColumns=True
    )
    digests = events.groupBy(F.year("received_at")).agg(
        content_digest("order_id", "line_no", "leaf", "parent")
    )
    digest_by_year = dict(digests.collect())
    fingerprint = ""
    # A stored year that is no longer in the input is processed as an empty load.
    loads = sorted({*digest_by_year, *study.orders.batches()})
    for year in loads:
        fingerprint = _chain_fingerprint(fingerprint, digest_by_year.get(year, ""))
        in_year = in_months("received_at", 12 * year, 12)
        prior_lines = lines.where(
            in_months("received_at", 12 * loads[0], 12 * (year - loads[0]))
        )
        study.apply(
            year,
            shop.catalogue,
            headers.where(in_year),
            lines.where(in_year),
            prior_lines,
            fingerprint,
        )
    return study.history(list(digest_by_year), min_support).select(
        col("batch").cast("int").alias("load_year"),
        format_itemset("items").alias("itemsets"),
        "freq",
        "support",
    )


def catalogue_change_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    revisions: str | None = None,
    min_support: float = CATEGORY_STUDY.min_support,
) -> DataFrame:
    """Restate the stored baskets and itemsets for each catalogue revision, and report how itemset counts change.

    Version 1 is the catalogue in the data folder. Later versions are the subfolders of ``revisions``, sorted by
    name, each containing the ``products`` and ``taxonomy`` tables.
    """
    shop = Shop(spark, data_dir)
    folders = Location(spark, revisions).glob("[^_.]*") if revisions else []
    catalogues = [
        shop.catalogue,
        *(Shop(spark, folder.path).catalogue for folder in folders),
    ]
    return restate(
        shop,
        catalogues,
        resolve_output_dir(spark, output_dir, "restatement"),
        min_support,
    )


def restate(
    shop: Shop, catalogues: Sequence[Catalogue], folder: Location, min_support: float
) -> DataFrame:
    """Apply each catalogue version and return ``(version_no, itemsets, freq, previous_freq, support)``.

    The result covers itemsets frequent in a version or its predecessor. After the first version, only orders with a
    reassigned product are rebuilt. Versions already stored in the folder for the same order files are skipped.
    """
    study = StoredCategoryStudy(folder)
    source_tables = ("order_headers", "order_lines")
    headers, lines = map(shop.table, source_tables)
    prior_lines = lines.limit(0)
    fingerprint = " ".join(
        table_location(shop.spark, shop.data_dir, name).fingerprint()
        for name in source_tables
    )
    for version_no, catalogue in enumerate(catalogues, 1):
        fingerprint = _chain_fingerprint(fingerprint, catalogue.digest)
        study.apply(version_no, catalogue, headers, lines, prior_lines, fingerprint)
        headers = headers.limit(0)
        lines = lines.limit(0)
        prior_lines = shop.table("order_lines")
    return study.movements(range(1, len(catalogues) + 1), min_support).select(
        expr("int(batch) AS version_no"),
        format_itemset("items").alias("itemsets"),
        "freq",
        "previous_freq",
        "support",
    )


def _chain_fingerprint(fingerprint: str, digest: str) -> str:
    return hashlib.sha256(f"{fingerprint} {digest}".encode()).hexdigest()
