"""Jobs on a handful of made-up orders, against answers worked out by hand."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from tests.shops import (
    CATALOGUE,
    DAY,
    HONEY,
    HOSE,
    LAMP,
    NOON,
    TEA,
    header,
    lines,
    write_shop,
)
from tests.support import assert_same_rows
from tillwise.plans import (
    archive,
    category_itemsets,
    category_rules,
    cross_selling,
    product_itemsets,
    shoppers,
    trends,
)

COINS = "支付方式_coins"
CARD = "支付方式_card"
# Two leaves whose names look like the tokens of a status and of a payment.
SYMBOLS, WALLETS = 5, 6
GREEN_TEA = 7
PRODUCTS = CATALOGUE["products"] + [
    (product, f"K-{product}", None, leaf, 1)
    for product, leaf in [
        (SYMBOLS, "STATUS_x"),
        (WALLETS, "支付方式_x"),
        (GREEN_TEA, "tea"),
    ]
]
TAXONOMY = CATALOGUE["taxonomy"] + [("STATUS_x", "luxury"), ("支付方式_x", "luxury")]
Q1, Q2, Q3 = (datetime(2023, month, 2) for month in (1, 4, 7))


def orders(count: int, *products: int, **fields) -> list[tuple]:
    return [(products, fields)] * count


@pytest.fixture
def run(spark, tmp_path):
    def result(job, *groups, **options):
        numbered = list(enumerate(order for group in groups for order in group))
        shop = write_shop(
            tmp_path / job.__name__,
            order_headers=[
                header(number, **fields) for number, (_, fields) in numbered
            ],
            order_lines=[
                line
                for number, (products, _) in numbered
                for line in lines(number, products)
            ],
            products=PRODUCTS,
            taxonomy=TAXONOMY,
        )
        return job(spark, shop, **options).collect()

    return result


def test_rules_lead_only_to_real_payments(run):
    baskets = (
        orders(2, TEA, WALLETS),
        orders(1, TEA, payment="card"),
        orders(1, TEA, payment=None),
    )
    expected = [
        ("tea", COINS, 2, 0.5, 0.5, 1.0),
        ("tea", CARD, 1, 0.25, 0.25, 1.0),
        ("支付方式_x", COINS, 2, 0.5, 1.0, 2.0),
        ("tea, 支付方式_x", COINS, 2, 0.5, 1.0, 2.0),
    ]
    assert_same_rows(run(category_rules.payment_rules, *baskets), expected)


def test_rules_lead_only_to_real_statuses(run):
    baskets = (
        orders(3, SYMBOLS, status="refunded"),
        orders(1, SYMBOLS, TEA, status="line_refunded"),
        orders(5, TEA),
    )
    expected = [
        ("STATUS_x", "STATUS_refunded", 3, 0.75, 0.75, 1.0),
        ("tea", "STATUS_line_refunded", 1, 0.25, 1.0, 4.0),
        ("STATUS_x, tea", "STATUS_line_refunded", 1, 0.25, 1.0, 4.0),
    ]
    assert_same_rows(run(category_rules.refund_status_rules, *baskets), expected)


def test_missing_values_shrink_only_the_rules_that_name_the_attribute(run):
    baskets = (
        orders(2, SYMBOLS, WALLETS, payment=None, status=None),
        orders(1, SYMBOLS),
        orders(1, TEA, status=None),
    )
    rules = {
        row[:2]: row[2:]
        for row in run(category_rules.rules_with_missing_values, *baskets)
    }
    assert rules["STATUS_x", "支付方式_x"] == pytest.approx((0.5, 2 / 3, 4 / 3, 1))
    assert rules[COINS, "tea"] == pytest.approx((0.5, 0.5, 1, 0.5))
    assert rules["STATUS_x", f"STATUS_paid, {COINS}"] == pytest.approx((1, 1, 1, 0.25))


def test_rule_stability(run):
    baskets = orders(2, TEA, HONEY, at=Q1), orders(2, TEA, at=Q2)
    expected = [
        ("tea", "honey", 0.5, 2, 1, 0.0, 1.0),
        ("honey", "tea", 1.0, 1, 1, 1.0, 1.0),
    ]
    assert_same_rows(run(category_rules.rule_stability, *baskets), expected)


def test_productive_rules_beat_all_their_simpler_rules(run):
    baskets = orders(5, TEA, HONEY, HOSE), orders(5, TEA), orders(5, HONEY)
    expected = [
        *((leaf, "hoses", 5, 0.5, 1 / 3) for leaf in ("tea", "honey")),
        *(("hoses", leaf, 5, 1.0, 2 / 3) for leaf in ("tea", "honey")),
        ("honey, tea", "hoses", 5, 1.0, 0.5),
    ]
    assert_same_rows(run(category_rules.productive_leaf_rules, *baskets), expected)


def test_negative_rules(run):
    found = run(
        category_rules.negative_leaf_rules,
        orders(5, TEA),
        orders(4, HOSE),
        orders(1, TEA, HOSE),
    )
    assert_same_rows(
        found,
        [("tea", "hoses", 1, 3.0, 1 / 3, 5 / 6), ("hoses", "tea", 1, 3.0, 1 / 3, 0.8)],
    )


def test_payment_dependence(run):
    baskets = (
        orders(3, TEA),
        orders(1, TEA, payment="card"),
        orders(4, HOSE, payment="card"),
    )
    # 8 * (3 * 4 - 1 * 0) ** 2 / (4 * 4 * 3 * 5)
    expected = [
        ("tea", 4, 4.8, math.sqrt(0.6), "coins"),
        ("hoses", 4, 4.8, math.sqrt(0.6), "card"),
    ]
    assert_same_rows(run(category_rules.payment_leaf_dependence, *baskets), expected)


def test_cross_level_sets_leave_out_ancestors(run):
    texts = [
        "leaf:honey, leaf:tea",
        "leaf:honey, sku:K-tea",
        "leaf:tea, sku:K-honey",
        "sku:K-honey, sku:K-tea",
    ]
    found = run(
        category_itemsets.cross_level_itemsets, orders(5, TEA, HONEY), orders(5, HOSE)
    )
    assert_same_rows(found, [(text, 5, 0.5) for text in texts])


def test_a_pair_can_earn_enough_although_one_of_its_products_does_not(run):
    found = run(
        product_itemsets.high_revenue_itemsets,
        orders(3, TEA, TEA, HONEY),
        orders(3, HOSE),
        min_share=0.5,
    )
    assert_same_rows(found, [([TEA], 3, 600, 0.5), ([TEA, HONEY], 3, 900, 0.75)])


def test_tiny_stored_supports_give_rules(spark, tmp_path):
    sets = [("a", 1e-200), ("b", 4e-200), ("a, b", 1e-200)]
    shop = write_shop(
        tmp_path,
        itemset_archive=[
            (1, line, "payment", *one) for line, one in enumerate(sets, 2)
        ],
    )
    assert_same_rows(
        archive.archived_itemset_rules(spark, shop).collect(),
        [(1, "a", "b", 1e-200, 1.0, 2.5e199)],
    )


def test_product_rules_partners_and_suggestions(run):
    baskets = orders(6, TEA, HONEY), orders(2, TEA), orders(8, HOSE)
    rules = [
        ([TEA], [HONEY], 6, 0.375, 0.75, 2.0, 0.875),
        ([HONEY], [TEA], 6, 0.375, 1.0, 2.0, 0.875),
    ]
    assert_same_rows(run(cross_selling.product_rules, *baskets), rules)
    partners = [(TEA, 1, HONEY, 6, 0.75, 2.0), (HONEY, 1, TEA, 6, 1.0, 2.0)]
    assert_same_rows(run(cross_selling.bought_together, *baskets), partners)
    assert_same_rows(
        run(cross_selling.basket_suggestions, *baskets),
        [(order, 1, HONEY, 0.75, 1) for order in (6, 7)],
    )
    chance = math.comb(8, 6) / math.comb(16, 6)
    assert_same_rows(
        run(cross_selling.significant_product_pairs, *baskets),
        [(TEA, HONEY, 6, math.log10(chance))],
    )


def test_rules_are_measured_on_later_orders(run):
    later = datetime(2025, 1, 1)
    baskets = (
        orders(5, TEA, HONEY),
        orders(5, TEA),
        orders(1, TEA, HONEY, at=later),
        orders(3, TEA, at=later),
    )
    expected = [([TEA], HONEY, 0.5, 4, 1, 0.25), ([HONEY], TEA, 1.0, 1, 1, 1.0)]
    assert_same_rows(run(cross_selling.rule_holdout_check, *baskets), expected)


def test_the_only_products_of_two_leaves_are_no_surprise(run):
    found = run(
        cross_selling.surprising_product_pairs,
        orders(3, TEA, HOSE),
        orders(9, TEA),
        min_interest=1.0,
    )
    assert_same_rows(found, [(TEA, HOSE, 3, 3.0, 1.0)])


@pytest.mark.parametrize("empty_order_after", [3, 500])
def test_emerging_pairs_count_back_from_the_last_basket(run, empty_order_after):
    baskets = (
        orders(3, TEA, HONEY) + orders(1, HOSE, LAMP, at=NOON - 364 * DAY),
        orders(3, HOSE, LAMP, at=NOON - 365 * DAY)
        + orders(1, HOSE, at=NOON - 729 * DAY),
        orders(9, TEA, HONEY, at=NOON - 730 * DAY)
        + orders(1, at=NOON + empty_order_after * DAY),
    )
    expected = [
        (TEA, HONEY, 0, 3, None, "rising"),
        (HOSE, LAMP, 3, 1, 1 / 3, "falling"),
    ]
    assert_same_rows(run(cross_selling.emerging_product_pairs, *baskets), expected)


def test_top_growing_products(run):
    baskets = (
        orders(8, TEA),
        orders(5, TEA, HOSE, at=NOON - 729 * DAY),
        orders(9, TEA, LAMP, at=NOON - 730 * DAY),
    )
    expected = [("tea", 1, TEA, 5, 8, 0.6), ("hoses", 1, HOSE, 5, 0, -1.0)]
    assert_same_rows(run(trends.top_growing_products, *baskets), expected)


def test_counts_and_growth_over_quarters(run):
    baskets = (
        orders(1, TEA, at=Q1),
        orders(4, TEA, at=Q2),
        orders(2, TEA, at=Q3),
        orders(1, TEA, at=None),
    )
    assert run(trends.monthly_trend, *baskets) == [
        ("2023-01", 1),
        ("2023-04", 4),
        ("2023-07", 2),
    ]
    assert run(trends.quarterly_stats, *baskets) == [
        ("2023Q1", 1),
        ("2023Q2", 4),
        ("2023Q3", 2),
    ]
    assert run(trends.weekly_density, *baskets) == [("Monday", 1), ("Sunday", 6)]
    series = [
        ("tea", "2023Q1", 1, None),
        ("tea", "2023Q2", 4, 3.0),
        ("tea", "2023Q3", 2, -0.5),
    ]
    assert_same_rows(run(trends.category_period_counts, *baskets), series)
    rates = (3, 1.25, 2.5 / 3, math.sqrt(2) - 1)
    expected = [("leaf", "tea", *rates), ("parent", "pantry", *rates)]
    assert_same_rows(run(trends.category_growth_rates, *baskets), expected)


def test_changes_over_months(run):
    counts = {1: 9, 2: 2, 3: 3, 5: 1}
    baskets = [
        orders(count, TEA, at=datetime(2023, month, 15))
        for month, count in counts.items()
    ]
    changes = [(9, None), (2, -7 / 9), (3, 0.5), (0, -1.0), (1, None)]
    expected = [
        ("tea", f"2023-0{month}", *change, None)
        for month, change in enumerate(changes, 1)
    ]
    assert_same_rows(run(trends.category_monthly_changes, *baskets), expected)
    assert_same_rows(
        run(trends.category_growth_full_periods, *baskets), [("tea", 2, -0.25, 1)]
    )


def test_seasonal_index(run):
    baskets = orders(1, TEA, at=datetime(2023, 1, 30)), orders(
        5, TEA, at=datetime(2023, 2, 1)
    )
    periods = [("01", 2, 1, 0.25), ("02", 1, 5, 2.5)]
    weekdays = [("Monday", 1, 1, 0.5), ("Tuesday", 1, 0, 0.0), ("Wednesday", 1, 5, 2.5)]
    expected = [("tea", "month", *row) for row in periods] + [
        ("tea", "day_of_week", *row) for row in weekdays
    ]
    assert_same_rows(run(trends.category_seasonal_index, *baskets), expected)


def test_seasonal_adjustment(run):
    months = [datetime(2023 + number // 12, number % 12 + 1, 1) for number in range(14)]
    baskets = [orders(13 if first.month == 7 else 1, TEA, at=first) for first in months]
    rows = run(trends.category_seasonal_adjustment, *baskets)
    assert len(rows) == 13
    assert_same_rows(
        [row for row in rows if row.trend], [("tea", "2023-07", 13, 2.0, 6.5, 2.0)]
    )


def test_daily_anomalies(run):
    weeks = [orders(3, TEA, at=NOON - 7 * week * DAY) for week in range(1, 9)]
    found = run(trends.daily_category_anomalies, *weeks, orders(11, TEA))
    assert_same_rows(found, [("tea", date(2023, 6, 1), 11, 3.0, 4.0)])


def test_payment_and_refund_trend(run):
    baskets = (
        orders(1, TEA, HONEY, at=Q1),
        orders(1, TEA, at=Q2, status=None)
        + orders(1, TEA, at=Q2, payment="card", status="refunded"),
        orders(2, HONEY, at=Q2, payment="card"),
    )
    expected = [
        ("pantry", "2023Q1", "coins", 1, 1.0, None, 0.0),
        ("pantry", "2023Q2", "coins", 1, 0.25, 1.0, None),
        ("pantry", "2023Q2", "card", 3, 0.75, 0.0, 1 / 3),
    ]
    assert_same_rows(run(trends.payment_refund_trend, *baskets), expected)


def test_growth_drivers_multiply_to_the_revenue_ratio(run):
    baskets = orders(1, TEA, at=Q1), orders(1, HOSE, at=Q1), orders(3, TEA, TEA, at=Q2)
    first = [(leaf, "2023Q1", 100, *[None] * 5) for leaf in ("tea", "hoses")]
    expected = [*first, ("tea", "2023Q2", 600, 6.0, 1.5, 2.0, 2.0, 1.0)]
    assert_same_rows(run(trends.category_growth_drivers, *baskets), expected)


def test_recent_purchases_do_not_lower_the_chance_of_a_repurchase(run):
    # The waits are 5 and 20 days until a repurchase, and 0 and 10 days until the data end.
    baskets = [
        orders(2, TEA, shopper=card, at=NOON + day * DAY)
        for card, day in [(1, 0), (1, 5), (1, 25), (2, 15)]
    ]
    expected = [("tea", 4, 4, 0, 0.0), ("tea", 5, 4, 1, 1 / 3), ("tea", 30, 4, 2, 1.0)]
    assert_same_rows(
        run(shoppers.leaf_repurchase_curves, *baskets, horizons=(4, 5, 30)), expected
    )


def test_value_ranges_prefer_confidence_and_then_size(run):
    payments = ["coins", "card", "card", "coins"]
    baskets = [
        orders(1, *[TEA] * size, payment=payment)
        for size, payment in enumerate(payments, 1)
    ]
    expected = [
        ("tea", "coins", 100, 100, 1, 1.0, 2.0),
        ("tea", "card", 200, 300, 2, 1.0, 2.0),
    ]
    assert_same_rows(run(category_rules.payment_value_ranges, *baskets), expected)


def test_substitutes_share_their_companions(run):
    found = run(
        cross_selling.product_substitutes,
        orders(5, TEA, HONEY),
        orders(5, GREEN_TEA, HONEY, HOSE),
    )
    # The profiles over honey and hoses are (5 / √10, 0) and (5 / √10, 5 / √5).
    assert_same_rows(
        found,
        [
            (TEA, 1, GREEN_TEA, 0, math.sqrt(1 / 3)),
            (GREEN_TEA, 1, TEA, 0, math.sqrt(1 / 3)),
        ],
    )
