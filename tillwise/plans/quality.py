"""Data quality checks on order headers and lines, for issues that would shrink or distort the baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    size,
    when,
)

from tillwise.operators.stored import checkpointed, store
from tillwise.plans.shop import Shop
from tillwise.sources.reports import replace_table
from tillwise.sources.workspace import resolve_output_dir

# The failure condition of each check, evaluated on each table's distinct rows.
CHECKS = {
    "headers": {
        "header_repeats": "copies > 1",
        "no_date": "order_date IS NULL",
        "no_payment": "payment IS NULL",
        "no_status": "status IS NULL",
        "no_lines": "lonely",
    },
    "lines": {
        "line_repeats": "copies > 1",
        "no_header": "lonely",
        "no_product": "product_id IS NULL",
        "unknown_product": "product_id IS NOT NULL AND catalogued IS NULL",
        "no_category": "catalogued AND parent IS NULL",
        "bad_quantity": "quantity IS NULL OR quantity < 1",
    },
}
# Duplicate checks count every row, and each copy after the first fails. The other checks count distinct rows.
REPEAT_CHECKS = ("header_repeats", "line_repeats")


def input_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicates, missing values and broken references per check; write the failing keys to ``failures``."""
    shop = Shop(spark, data_dir)
    unmatched = _unmatched_orders(shop)
    headers, lines = (
        df.join(unmatched, "order_id", "left")
        for df in (_prepare_headers(shop), _prepare_lines(shop))
    )
    checked = _apply_checks(headers, "headers").unionByName(
        _apply_checks(lines, "lines")
    )
    # Null out the keys of passing rows so they aggregate together and the checkpoint grows only with the failures.
    keys = (
        when(size("failed") > 0, col(name)).alias(name)
        for name in ("order_id", "line_no")
    )
    results = checkpointed(
        checked.groupBy("source", "failed", *keys).agg(
            count("*").alias("rows"), F.sum("copies").alias("copies")
        )
    )
    failures = results.select(
        explode("failed").alias("check_name"), "order_id", "line_no"
    )
    replace_table(
        failures, resolve_output_dir(spark, output_dir, "input_quality") / "failures"
    )
    summaries = [
        _check_summary(source, name)
        for source, checks in CHECKS.items()
        for name in checks
    ]
    return results.agg(array(*summaries).alias("tallies")).select(inline("tallies"))


def _unmatched_orders(shop: Shop) -> DataFrame:
    """Return a join lookup of the order ids that appear only in the headers or only in the lines.

    The ids are aggregated first to avoid skew: a very large order's lines are never shuffled to a single task.
    """
    headers = shop.table("order_headers").selectExpr("order_id", "true AS is_header")
    ids = headers.union(shop.table("order_lines").selectExpr("order_id", "false"))
    flagged_ids = ids.groupBy("order_id").agg(
        (F.min("is_header") == F.max("is_header")).alias("lonely")
    )
    return store(flagged_ids.where("lonely")).lookup


def _prepare_headers(shop: Shop) -> DataFrame:
    grouped = shop.table("order_headers").groupBy(
        "order_id", "order_date", "payment", "status"
    )
    return grouped.agg(
        count("*").alias("copies"), lit(None).cast("int").alias("line_no")
    )


def _prepare_lines(shop: Shop) -> DataFrame:
    return (
        shop.table("order_lines")
        .groupBy("order_id", "line_no", "product_id", "quantity")
        .agg(count("*").alias("copies"))
        .join(
            shop.catalogue.products.withColumn("catalogued", lit(True)),
            "product_id",
            "left",
        )
        .join(shop.catalogue.taxonomy, "leaf", "left")
    )


def _apply_checks(df: DataFrame, source: str) -> DataFrame:
    check_exprs = ", ".join(
        f"if({condition}, '{name}', '')" for name, condition in CHECKS[source].items()
    )
    return df.selectExpr(
        f"'{source}' AS source",
        "order_id",
        "line_no",
        "copies",
        f"array_remove(array({check_exprs}), '') AS failed",
    )


def _check_summary(source: str, name: str) -> Column:
    checked_expr, failed_expr = (
        ("copies", "copies - rows") if name in REPEAT_CHECKS else ("rows", "rows")
    )
    return expr(f"""struct(
            '{name}' AS check_name,
            coalesce(sum({checked_expr}) FILTER (WHERE source = '{source}'), 0) AS n_checked,
            coalesce(sum({failed_expr}) FILTER (WHERE array_contains(failed, '{name}')), 0) AS n_failed
        )""")
