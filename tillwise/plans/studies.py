"""The five standard studies and their ten result files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillwise.functions.measures import RULE_MEASURES
from tillwise.functions.periods import quarter_number
from tillwise.functions.tokens import category_tokens, format_itemset, tagged_leaves
from tillwise.operators.baskets import Baskets
from tillwise.operators.categories import Catalogue, CategoryBaskets
from tillwise.operators.growth import fastest_growing, leaf_series
from tillwise.operators.itemsets import frequent_itemsets, union_all
from tillwise.operators.rules import (
    association_rules,
    store_itemsets,
    drop_ancestor_rules,
)
from tillwise.operators.seasonality import calendar_counts
from tillwise.operators.stored import MaterialisedFrame, checkpointed
from tillwise.plans.shop import STUDY_TABLES, Shop, is_refund, all_not_null
from tillwise.sources import reports
from tillwise.sources.files import Location
from tillwise.sources.tables import table_location
from tillwise.sources.workspace import resolve_output_dir

# Result files for the seasonal study (keyed by grain) and the growth study.
SEASONAL_FILES = {
    "year_month": "seasonal/monthly_trend.csv",
    "year_quarter": "seasonal/quarterly_stats.csv",
    "day_of_week": "seasonal/weekly_density.csv",
}
GROWTH_FILE = "category/top_categories.json"
GROWTH_RATE = "mean_change_zero_first"
GROWTH_TOP = 5


@dataclass(frozen=True)
class ItemsetStudy:
    """A frequent itemset and association rule study of categories that are bought together.

    If ``attribute`` is set, each basket contains its unqualified leaf names and that order attribute. Otherwise it
    contains its leaf and parent categories, and rules implied by the taxonomy are dropped.
    """

    name: str
    file_prefix: str
    min_support: float
    min_confidence: float
    attribute: str | None = None
    refunds_only: bool = False
    max_length: int = 3

    @property
    def itemset_file(self) -> str:
        return f"{self.file_prefix}_frequent_itemsets.csv"

    @property
    def rule_file(self) -> str:
        return f"{self.file_prefix}_association_rules.csv"

    def baskets(self, shop: Shop) -> CategoryBaskets:
        shop.require(*STUDY_TABLES)
        if self.refunds_only:
            return shop.baskets_of(
                shop.orders(is_refund()).select("order_id", "status")
            )
        return shop.category_baskets()

    def itemsets(self, baskets: CategoryBaskets) -> DataFrame:
        if self.refunds_only:
            baskets = baskets.where(is_refund())
        if self.attribute:
            profiles = baskets.profiles(self.attribute)
            tokens = tagged_leaves(self.attribute)
        else:
            profiles = baskets.profiles()
            tokens = category_tokens()
        token_baskets = Baskets.of(profiles.select(tokens.alias("items"), "freq"))
        return frequent_itemsets(
            token_baskets, self.min_support, max_length=self.max_length
        )

    def rules(self, itemsets: MaterialisedFrame, catalogue: Catalogue) -> DataFrame:
        rules = association_rules(itemsets, self.min_confidence)
        return (
            rules if self.attribute else drop_ancestor_rules(rules, catalogue.kinship())
        )

    def publish(
        self, baskets: CategoryBaskets, catalogue: Catalogue, folder: Location
    ) -> DataFrame:
        """Write the itemset and rule files, and return the itemsets formatted as strings."""
        itemsets = store_itemsets(self.itemsets(baskets))
        reports.write_itemsets(itemsets.frame, folder / self.itemset_file)
        reports.write_rules(self.rules(itemsets, catalogue), folder / self.rule_file)
        return format_itemsets(itemsets.frame)

    def run(self, shop: Shop, output_dir: str | None) -> DataFrame:
        return self.publish(
            self.baskets(shop),
            shop.catalogue,
            resolve_output_dir(shop.spark, output_dir, self.name),
        )


CATEGORY_STUDY = ItemsetStudy(
    "category_study", "category", min_support=0.02, min_confidence=0.5
)
PAYMENT_STUDY = ItemsetStudy(
    "payment_study",
    "payment_and_category",
    min_support=0.01,
    min_confidence=0.2,
    attribute="payment",
)
REFUND_STUDY = ItemsetStudy(
    "refund_study",
    "refund_analysis",
    min_support=0.005,
    min_confidence=0.51,
    attribute="status",
    refunds_only=True,
)
ITEMSET_STUDIES = (CATEGORY_STUDY, PAYMENT_STUDY, REFUND_STUDY)


def format_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return ``(itemsets, freq, support)``, with each itemset formatted as a string."""
    return itemsets.select(format_itemset("items").alias("itemsets"), "freq", "support")


def category_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_support: float = CATEGORY_STUDY.min_support,
    min_confidence: float = CATEGORY_STUDY.min_confidence,
) -> DataFrame:
    """Find the parent and leaf categories that are bought together; write the itemset and rule files."""
    study = replace(
        CATEGORY_STUDY, min_support=min_support, min_confidence=min_confidence
    )
    return study.run(Shop(spark, data_dir), output_dir)


def payment_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_support: float = PAYMENT_STUDY.min_support,
    min_confidence: float = PAYMENT_STUDY.min_confidence,
) -> DataFrame:
    """Find co-occurring leaf categories and payment methods; write the itemset and rule files.

    A basket without a payment method has no payment token, but still counts towards the basket total.
    """
    study = replace(
        PAYMENT_STUDY, min_support=min_support, min_confidence=min_confidence
    )
    return study.run(Shop(spark, data_dir), output_dir)


def refund_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_support: float = REFUND_STUDY.min_support,
    min_confidence: float = REFUND_STUDY.min_confidence,
) -> DataFrame:
    """Find co-occurring leaf categories and refund types; write the itemset and rule files.

    Support is relative to refunded baskets only.
    """
    study = replace(
        REFUND_STUDY, min_support=min_support, min_confidence=min_confidence
    )
    return study.run(Shop(spark, data_dir), output_dir)


def seasonal_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the dated orders per month, quarter and weekday; write one file for each grain."""
    return _publish_seasonality(
        Shop(spark, data_dir), resolve_output_dir(spark, output_dir, "seasonal_study")
    )


def growth_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top: int = GROWTH_TOP,
    rate: str = GROWTH_RATE,
) -> DataFrame:
    """Rank leaf categories by quarter-over-quarter growth; write the top results as a JSON array.

    ``rate`` names one of ``operators.growth.growth_rates``. A partial final quarter is included and lowers
    every rate; use ``category_growth_full_periods`` to avoid this.
    """
    baskets = Shop(spark, data_dir).dated_category_baskets()
    folder = resolve_output_dir(spark, output_dir, "growth_study")
    return _publish_growth(
        leaf_series(baskets, quarter_number("order_date")), folder, top, rate
    )


def growth_top_json(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = GROWTH_TOP,
    rate: str = GROWTH_RATE,
) -> DataFrame:
    """Return the growth study's JSON document as a single value, for callers that do not need a file."""
    series = leaf_series(
        Shop(spark, data_dir).dated_category_baskets(), quarter_number("order_date")
    )
    return reports.to_json_array(_growth_ranking(series, top, rate), "rank_no")


def study_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules of the three itemset studies as one table with all measures, scanning the lines once."""
    shop = Shop(spark, data_dir)
    baskets = shop.category_baskets().stored("payment", "status")
    rules = union_all(
        study.rules(store_itemsets(study.itemsets(baskets)), shop.catalogue).withColumn(
            "study", lit(study.name)
        )
        for study in ITEMSET_STUDIES
    )
    return reports.format_rule_sides(rules).select(
        "study", "antecedents", "consequents", *RULE_MEASURES
    )


def run_all_studies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the five studies into one folder and list the ten result files with their record counts.

    The lines are read once for all studies. Each completed study writes a marker with its input fingerprint to
    ``_finished``, so a rerun on the same input skips studies whose output is complete.
    """
    shop = Shop(spark, data_dir).require(*STUDY_TABLES)
    folder = resolve_output_dir(spark, output_dir, "all_studies")
    fingerprint = "\n".join(
        table_location(spark, data_dir, name).fingerprint() for name in STUDY_TABLES
    )
    record_counts = []
    for step in _study_steps(shop, folder):
        marker = folder / "_finished" / step.study
        outputs_exist = all((folder / file).exists() for file in step.readers)
        if not (
            outputs_exist and marker.exists() and marker.read_text() == fingerprint
        ):
            marker.write_text("")
            step.publish()
            marker.write_text(fingerprint)
        record_counts += [
            reader(folder / file).select(
                lit(file).alias("result_file"),
                lit(step.study).alias("study"),
                count("*").alias("n_records"),
            )
            for file, reader in step.readers.items()
        ]
    return union_all(record_counts)


def category_study_other_source(
    spark: SparkSession,
    data_dir: str,
    *,
    line_table: str = "lineitem",
    order_column: str = "l_orderkey",
    line_product_column: str = "l_partkey",
    product_table: str = "part",
    product_column: str = "p_partkey",
    leaf_column: str = "p_brand",
    parent_column: str = "p_type",
    min_support: float = CATEGORY_STUDY.min_support,
) -> DataFrame:
    """Mine category itemsets from any line table and product table, using the given column names."""
    lines, products = (
        spark.read.parquet(table_location(spark, data_dir, name).path)
        for name in (line_table, product_table)
    )
    lines = lines.select(
        col(order_column).alias("order_id"),
        col(line_product_column).alias("product_id"),
    )
    products = products.select(
        col(product_column).alias("product_id"),
        col(leaf_column).cast("string").alias("leaf"),
        col(parent_column).cast("string").alias("parent"),
    ).where(all_not_null("leaf", "parent"))
    catalogue = Catalogue(products, products.select("leaf", "parent").distinct())
    baskets = catalogue.baskets(lines.where(all_not_null("order_id")), "order_id")
    return format_itemsets(
        replace(CATEGORY_STUDY, min_support=min_support).itemsets(baskets)
    )


def order_counts(shop: Shop) -> DataFrame:
    """Count the dated orders per month, quarter and weekday, as ``(grain, period, count)``."""
    return calendar_counts(
        shop.orders(all_not_null("order_date")), "order_date", count=count("*")
    )


def select_grain(counts: DataFrame, grain: str) -> DataFrame:
    """Select one grain of ``order_counts`` in the schema of its result file, ``(<grain>, count)``."""
    return counts.where(col("grain") == grain).select(
        col("period").alias(grain), "count"
    )


def _publish_seasonality(shop: Shop, folder: Location) -> DataFrame:
    counts = checkpointed(order_counts(shop))
    for grain, file in SEASONAL_FILES.items():
        reports.write_csv(select_grain(counts, grain), folder / file, [grain])
    return counts


def _growth_ranking(series: DataFrame, top: int, rate: str) -> DataFrame:
    return fastest_growing(series, top, rate).selectExpr(
        "rank_no", "leaf AS categories", "growth_rate"
    )


def _publish_growth(
    series: DataFrame, folder: Location, top: int, rate: str
) -> DataFrame:
    top_categories = checkpointed(_growth_ranking(series, top, rate))
    reports.write_json_array(top_categories, folder / GROWTH_FILE, "rank_no")
    return top_categories


@dataclass(frozen=True)
class _StudyStep:
    """One study in a full run, with its publish function and a reader for each result file."""

    study: str
    publish: Callable[[], DataFrame]
    readers: dict[str, Callable[[Location], DataFrame]]


def _study_steps(shop: Shop, folder: Location) -> list[_StudyStep]:
    @cache
    def get_baskets() -> CategoryBaskets:
        return shop.category_baskets().stored(
            "payment", "status", quarter_number("order_date").alias("quarter")
        )

    def build_itemset_step(study: ItemsetStudy) -> _StudyStep:
        readers = {
            study.itemset_file: reports.read_itemsets,
            study.rule_file: reports.read_rules,
        }
        return _StudyStep(
            study.name,
            lambda: study.publish(get_baskets(), shop.catalogue, folder),
            readers,
        )

    def publish_growth() -> DataFrame:
        series = leaf_series(get_baskets().where(all_not_null("quarter")), "quarter")
        return _publish_growth(series, folder, GROWTH_TOP, GROWTH_RATE)

    seasonal_readers = {
        file: partial(reports.read_csv, schema=f"{grain} string, count bigint")
        for grain, file in SEASONAL_FILES.items()
    }
    read_growth = partial(
        reports.read_json_array, schema="categories string, growth_rate double"
    )
    return [
        *map(build_itemset_step, ITEMSET_STUDIES),
        _StudyStep(
            "seasonal_study",
            partial(_publish_seasonality, shop, folder),
            seasonal_readers,
        ),
        _StudyStep("growth_study", publish_growth, {GROWTH_FILE: read_growth}),
    ]
