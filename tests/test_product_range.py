"""Tests for blockwise substitute search, assortment selection, selling periods and all-channel sales totals."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from tests.shops import (
    CATALOGUE,
    DAY,
    HONEY,
    NOON,
    TEA,
    make_checkout,
    header,
    lines,
    make_receipt,
    write_shop,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_dataframe,
)
from tillwise.crosscheck import get_job_sql
from tillwise.operators import substitutes
from tillwise.operators.baskets import Baskets
from tillwise.plans.cross_selling import product_substitutes
from tillwise.plans.product_range import assortment_selection, product_selling_periods
from tillwise.plans.sales_mart import all_channel_sales_mart


def test_substitutes_match_sql_with_small_tiles(
    spark, odd_shop, without_broadcasts, monkeypatch
):
    for name, value in {
        "BLOCK_ENTRIES": 1000,
        "LEAST_ENTRIES": 300,
        "MATRIX_CELLS": 200,
    }.items():
        monkeypatch.setattr(substitutes, name, value)
    assert_matches_sql(
        product_substitutes(spark, odd_shop), odd_shop, get_job_sql(product_substitutes)
    )


def test_item_in_every_basket_does_not_produce_all_product_pairs(spark, monkeypatch):
    row_counts, original_top_k = [], substitutes.top_k

    def top_k_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_top_k(df, *args, **kwargs)

    monkeypatch.setattr(substitutes, "top_k", top_k_spy)
    baskets = Baskets.of(
        create_dataframe(
            spark, [([-1, item],) for item in range(3000)], "items array<bigint>"
        )
    )
    leaves_df = create_dataframe(
        spark, [(item, "tea") for item in range(3000)], "item bigint, leaf string"
    )
    actual = (
        substitutes.best_substitutes(baskets, leaves_df, 1, 2)
        .select("a", "rank_no", "b")
        .collect()
    )
    assert sorted(actual) == [
        (a, rank, b)
        for a in range(3000)
        for rank, b in zip((1, 2), sorted({0, 1, 2} - {a}))
    ]
    assert row_counts == [3000 * 3 * 2]


def test_assortment_covers_at_least_as_much_revenue_as_halving_baseline(
    spark, medium_shop
):
    paid_lines = connect_duckdb(medium_shop).sql(
        "FROM order_lines WHERE product_id IS NOT NULL AND amount_cents > 0"
    )
    baskets = defaultdict(Counter)
    for order_id, product, amount in (
        paid_lines.distinct().select("order_id, product_id, amount_cents").fetchall()
    ):
        baskets[order_id][product] += amount

    def get_covered_revenue(assortment, allocate_revenue=lambda basket: basket):
        totals = Counter()
        for basket in baskets.values():
            totals.update(
                allocate_revenue(basket) if basket.keys() <= assortment else {}
            )
        return totals

    baseline = {product for basket in baskets.values() for product in basket}
    revenue = get_covered_revenue(baseline)
    target_size = math.ceil(len(baseline) / 10)
    while len(baseline) > target_size:
        scores = get_covered_revenue(
            baseline,
            lambda basket: dict.fromkeys(basket, basket.total() // len(basket)),
        )
        baseline = set(
            sorted(baseline, key=lambda product: (-scores[product], product))[
                : max(len(baseline) // 2, target_size)
            ]
        )

    rows = assortment_selection(spark, medium_shop).collect()
    selected = {row.product_id for row in rows if row.kept}
    covered_revenue = get_covered_revenue(selected)
    assert_same_rows(
        rows,
        [
            (product, total, product in selected, covered_revenue[product])
            for product, total in revenue.items()
        ],
    )
    assert (
        len(selected) == target_size
        and covered_revenue.total() >= get_covered_revenue(baseline).total()
    )


def test_assortment_prefers_standalone_product_over_higher_priced_bundled_product(
    spark, tmp_path
):
    shop = write_shop(
        tmp_path, order_lines=lines(1, [1, 2, 3], amount=900) + lines(2, [4])
    )
    assert [
        row[::3]
        for row in assortment_selection(spark, shop, share=0.25).where("kept").collect()
    ] == [(4, 100)]


def test_selling_periods_detect_launch_stockout_and_discontinuation(spark, tmp_path):
    # Product 5 appears in 4 of the leaf category's 16 baskets, so one sale is expected per four baskets.
    baskets = [
        [TEA] if char == "." else [TEA, int(char)] for char in "66..5.5....55..."
    ]
    shop = write_shop(
        tmp_path,
        order_headers=[
            header(order_id, NOON + 2 * order_id * DAY) for order_id in range(16)
        ],
        order_lines=[
            line
            for order_id, products in enumerate(baskets)
            for line in lines(order_id, products)
        ],
        products=[(product, str(product), None, "tea", 1) for product in (TEA, 5, 6)],
        taxonomy=CATALOGUE["taxonomy"],
    )
    periods = [
        (TEA, 0, 15, "selling", 16),
        (6, 0, 1, "selling", 2),
        (6, 2, 15, "ended", 0),
    ]
    periods += [
        (5, 0, 3, "not_yet", 0),
        (5, 4, 6, "selling", 2),
        (5, 7, 10, "pause", 0),
        (5, 11, 15, "selling", 2),
    ]
    expected = [
        (
            product,
            *((NOON + 2 * order_id * DAY).date() for order_id in (first, last)),
            status,
            last - first + 1,
            freq,
        )
        for product, first, last, status, freq in periods
    ]
    assert_same_rows(
        product_selling_periods(spark, shop, min_expected=1).collect(), expected
    )


def test_sales_mart_sums_channels_and_counts_only_positive_integer_quantities(
    spark, tmp_path
):
    # The receipts are synthetic, and most quantities in the second one are intentionally invalid.
    receipt_lines = [
        {"sku": "K-tea", "quantity": quantity}
        for quantity in (4, 2.5, "7", True, -3, 2**31, None)
    ]
    shop = write_shop(
        tmp_path / "in",
        order_headers=[header(1), header(2, at=None)],
        order_lines=lines(1, [TEA, TEA, HONEY]) * 2 + lines(2, [TEA]),
        web_checkouts=[make_checkout(1, ["K-tea", "K-tea", "unknown"])] * 2,
        receipt_feed=[
            (1, make_receipt("1", ["K-hose"]), NOON),
            (2, make_receipt("1", [], lines=receipt_lines), NOON),
        ],
        **CATALOGUE,
    )
    for _ in range(2):
        totals_df = all_channel_sales_mart(spark, shop, str(tmp_path))
    quarter_df = totals_df.where("channel = 'all' AND period = '2023Q2'").select(
        "category", "n_baskets", "units", "support"
    )
    expected = [
        ("all", 3, 9, 1.0),
        ("pantry", 3, 9, 1.0),
        ("tea", 3, 8, 1.0),
        ("honey", 1, 1, 1 / 3),
    ]
    assert_same_rows(quarter_df.collect(), expected)
    sales_df = spark.read.parquet(str(tmp_path / "sales"))
    assert dict(sales_df.groupBy("channel").count().collect()) == {
        "store": 3,
        "web": 2,
        "franchise": 7,
    }
