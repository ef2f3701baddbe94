"""Import and analyse archived itemset files whose source baskets are no longer available. Each run is one file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    when,
)

from tillwise.functions.literals import evaluate_once
from tillwise.functions.tokens import format_itemset, parse_itemset
from tillwise.operators.itemsets import with_support
from tillwise.operators.rules import leave_one_out, rules_from_supports
from tillwise.operators.stored import checkpointed, repartition_for_compute, store
from tillwise.operators.subsets import count_candidates
from tillwise.plans.shop import Shop
from tillwise.sources import reports
from tillwise.sources.files import Location
from tillwise.sources.tables import SCHEMAS
from tillwise.sources.workspace import resolve_output_dir

# Archived counts are off by a few baskets, so a subset's support may be this much lower than its superset's.
SUPPORT_TOLERANCE = 2e-6


def itemset_file_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Import archived itemset files into one canonical table, quarantining invalid lines.

    ``files`` is a directory of CSV files with the archive schema. If omitted, the archive table is first
    exported in that format to the ``csv`` subdirectory.
    """
    output_location = resolve_output_dir(spark, output_dir, "itemset_import")
    source = Location(spark, files) if files else output_location / "csv"
    if not files:
        archive = Shop(spark, data_dir).table("itemset_archive")
        with source.replacement() as staging:
            archive.write.options(**reports.CSV_OPTIONS).csv(staging.path)
    return import_lines(
        reports.read_csv(source, SCHEMAS["itemset_archive"]), output_location
    )


def import_lines(archive: DataFrame, output_location: Location) -> DataFrame:
    """Validate itemset file lines, split them into two tables, and return the outcome of each line.

    Lines marked ``ok`` are written to ``itemsets``. Lines marked ``bad_text``, ``bad_support`` or
    ``repeat`` (a duplicate of an earlier itemset in the same run) are written to ``quarantine``.
    """
    lines = checkpointed(_parse_lines(archive.distinct()))
    first_lines = (
        lines.where(_is_valid_line())
        .groupBy("run_id", "items")
        .agg(F.min("line_no").alias("line_no"))
    )
    outcome = (
        when(col("items").isNull(), "bad_text")
        .when(col("is_first"), "ok")
        .when(_is_valid_line(), "repeat")
        .otherwise("bad_support")
    )
    first_flags = first_lines.select("run_id", "line_no", lit(True).alias("is_first"))
    classified = checkpointed(
        lines.join(first_flags.hint("merge"), ["run_id", "line_no"], "left").withColumn(
            "outcome", outcome
        )
    )
    is_ok = col("outcome") == "ok"
    members = col("items").alias("members")
    reports.replace_table(
        classified.where(is_ok).select(
            "run_id", "line_no", "study", members, "support"
        ),
        output_location / "itemsets",
    )
    reports.replace_table(
        classified.where(~is_ok).drop("items", "is_first"),
        output_location / "quarantine",
    )
    return classified.select(
        "run_id",
        "line_no",
        "outcome",
        members,
        when(is_ok, col("support")).alias("support"),
    )


def itemset_file_audit(
    spark: SparkSession, data_dir: str, *, tolerance: float = SUPPORT_TOLERANCE
) -> DataFrame:
    """Check each run for downward closure: every subset of an itemset is present with at least the same support."""
    archive = Shop(spark, data_dir).table("itemset_archive")
    itemsets = store(_deduplicated_itemsets(archive))
    subsets = itemsets.lookup.selectExpr(
        "run_id", "items AS rest", "support AS rest_support"
    )
    violations = (
        leave_one_out(itemsets.frame)
        .join(subsets, ["run_id", "rest"], "left")
        .groupBy("run_id", "items")
        .agg(
            bool_or(col("rest_support").isNull()).alias("unclosed"),
            bool_or(col("support") - col("rest_support") > tolerance).alias("excess"),
        )
    )
    return (
        archive.select("run_id")
        .unionByName(
            itemsets.frame.select("run_id", lit(True).alias("listed")),
            allowMissingColumns=True,
        )
        .unionByName(violations, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            count_if("listed").alias("n_sets"),
            count_if("unclosed").alias("n_unclosed"),
            count_if("excess").alias("n_excess"),
        )
        .withColumn("sound", expr("n_sets > 0 AND n_unclosed = 0 AND n_excess = 0"))
    )


def archived_itemset_rules(
    spark: SparkSession, data_dir: str, *, min_confidence: float = 0.5
) -> DataFrame:
    """Derive each run's association rules from its uncorrected stored supports; confidence may exceed 1."""
    itemsets = _deduplicated_itemsets(Shop(spark, data_dir).table("itemset_archive"))
    rules = reports.format_rule_sides(
        rules_from_supports(itemsets, min_confidence, by=["run_id"])
    )
    return rules.select(
        "run_id", "antecedents", "consequents", "support", "confidence", "lift"
    )


def archived_itemset_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount archived category itemsets against the current baskets to check which results still hold."""
    shop = Shop(spark, data_dir)
    lines = _valid_lines(
        shop.table("itemset_archive").where(col("study") == "category"), ["run_id"]
    )
    archived = store(
        lines.groupBy("items").agg(
            count_distinct("run_id").alias("n_runs"),
            F.max("support").alias("archived_max"),
        )
    )
    baskets = shop.token_baskets()
    counts = archived.like(count_candidates(baskets, archived.frame))
    recounted = with_support(
        archived.frame.join(counts, "items", "left").fillna({"freq": 0}), baskets.count
    )
    return recounted.select(
        format_itemset("items").alias("itemsets"),
        "n_runs",
        "archived_max",
        "freq",
        "support",
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    return repartition_for_compute(lines).withColumn(
        "items", evaluate_once(parse_itemset(col("itemsets")))
    )


def _is_valid_line() -> Column:
    return col("items").isNotNull() & (col("support") > 0) & (col("support") <= 1)


def _valid_lines(archive: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return (
        _parse_lines(archive)
        .where(_is_valid_line())
        .select(*key_cols, "items", "support")
    )


def _deduplicated_itemsets(archive: DataFrame) -> DataFrame:
    """Return ``(run_id, items, support)``, keeping the first valid line of each itemset within a run."""
    lines = _valid_lines(archive, ["run_id", "line_no"])
    return lines.groupBy("run_id", "items").agg(
        min_by("support", "line_no").alias("support")
    )
