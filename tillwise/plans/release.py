"""Write-audit-publish for study outputs: files are released only after they reconcile with each other."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit

from tillwise.functions.periods import quarter_label, quarter_number
from tillwise.functions.tokens import TAG_PREFIXES, as_set, format_itemset, leaf_token
from tillwise.operators.itemsets import union_all
from tillwise.operators.stored import materialise_with_stats
from tillwise.plans.archive import SUPPORT_TOLERANCE
from tillwise.plans.shop import REFUND_STATUSES, Shop, all_not_null
from tillwise.plans.studies import (
    CATEGORY_STUDY,
    ITEMSET_STUDIES,
    PAYMENT_STUDY,
    REFUND_STUDY,
    SEASONAL_FILES,
    ItemsetStudy,
    run_all_studies,
)
from tillwise.sources.files import Location
from tillwise.sources.reports import read_csv
from tillwise.sources.workspace import resolve_output_dir

# Holds the name of the current release directory. It is replaced atomically, so all files are published together.
POINTER_FILE = "CURRENT"


def study_release_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: float = SUPPORT_TOLERANCE,
) -> DataFrame:
    """Run the five studies into a new directory under ``releases`` and publish it if the outputs reconcile.

    Monthly counts must sum to their quarter, and weekday counts to all dated orders. A leaf must have the same
    support alone, with its parent and in the payment study, and its full and partial refund supports must sum to its
    refund support. If a check fails, or a previously non-empty itemset file would be empty, the previous release
    stays current and the new directory gets a ``HELD_BACK`` marker file. The check results are returned either way.
    """
    base_dir = resolve_output_dir(spark, output_dir, "study_releases")
    candidate = (
        base_dir
        / "releases"
        / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    run_all_studies(spark, data_dir, candidate.path)
    shop = Shop(spark, data_dir)
    passed = coalesce(F.abs(col("expected") - col("found")) <= tolerance, lit(False))
    checks = (
        _calendar_checks(shop, candidate)
        .union(_support_checks(shop, candidate))
        .withColumn("passed", passed)
    )
    results, stats = materialise_with_stats(checks, failed=count_if(~col("passed")))

    reasons = [f"{stats['failed']} checks failed"] if stats["failed"] else []
    if published := current_release(base_dir):
        reasons += [
            f"{study.itemset_file} would become empty"
            for study in ITEMSET_STUDIES
            if _read_supports(candidate, study).isEmpty()
            and not _read_supports(published, study).isEmpty()
        ]
    if reasons:
        (candidate / "HELD_BACK").write_text("\n".join(reasons))
    else:
        (base_dir / POINTER_FILE).write_text(candidate.name)
    return results


def current_release(base_dir: Location) -> Location | None:
    """Return the current release directory, or None before the first release."""
    pointer = base_dir / POINTER_FILE
    return base_dir / "releases" / pointer.read_text() if pointer.exists() else None


def _calendar_checks(shop: Shop, release_dir: Location) -> DataFrame:
    def read_counts(grain: str) -> DataFrame:
        return read_csv(
            release_dir / SEASONAL_FILES[grain], f"{grain} string, count double"
        )

    quarter = quarter_label(quarter_number(col("year_month").try_cast("date"))).alias(
        "year_quarter"
    )
    quarter_totals = (
        read_counts("year_month").groupBy(quarter).agg(F.sum("count").alias("summed"))
    )
    checks = (
        read_counts("year_quarter")
        .join(quarter_totals, "year_quarter", "left")
        .selectExpr(
            "'quarter_sum' AS check_name",
            "year_quarter AS subject",
            "count AS expected",
            "coalesce(summed, 0) AS found",
        )
    )
    n_dated = shop.orders(all_not_null("order_date")).count()
    return checks.union(
        read_counts("day_of_week").selectExpr(
            "'weekday_sum'", "'all'", f"{n_dated}D", "nvl(sum(count), 0)"
        )
    )


def _support_checks(shop: Shop, release_dir: Location) -> DataFrame:
    """Reconcile leaf supports across studies. Join keys use the files' itemset format, so no parsing is needed."""
    token = leaf_token("parent", "leaf")
    tags = [lit(TAG_PREFIXES["status"] + status) for status in REFUND_STATUSES]
    support_lookups = {
        "alone": (CATEGORY_STUDY, [token]),
        "with_parent": (CATEGORY_STUDY, [token, "parent"]),
        "in_payment": (PAYMENT_STUDY, ["leaf"]),
        "refunded": (REFUND_STUDY, ["leaf"]),
        "whole": (REFUND_STUDY, ["leaf", tags[0]]),
        "in_part": (REFUND_STUDY, ["leaf", tags[1]]),
    }
    leaves = shop.table("taxonomy")
    for name, (study, items) in support_lookups.items():
        keyed = leaves.withColumn("itemsets", format_itemset(as_set(array(*items))))
        leaves = keyed.join(
            _read_supports(release_dir, study).withColumnRenamed("support", name),
            "itemsets",
            "left",
        )
    checks = [
        ("leaf_with_parent", "alone", "with_parent", all_not_null("alone")),
        ("leaf_in_payment", "alone", "in_payment", all_not_null("alone")),
        (
            "status_split",
            "refunded",
            "whole + in_part",
            all_not_null("whole", "in_part"),
        ),
    ]
    return union_all(
        leaves.where(cond).selectExpr(
            f"'{name}' AS check_name",
            "leaf",
            f"{expected} AS expected",
            f"{actual} found",
        )
        for name, expected, actual, cond in checks
    )


def _read_supports(release_dir: Location, study: ItemsetStudy) -> DataFrame:
    return read_csv(
        release_dir / study.itemset_file, "itemsets string, support double"
    ).fillna({"itemsets": ""})
