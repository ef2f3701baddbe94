"""Check that basket pricing keeps partition sizes bounded and each basket's itemsets are shuffled once."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_max_partition_size,
    recorded_tasks,
)
from tests.test_mining import make_priced_lines
from tillwise.operators import stored
from tillwise.operators.baskets import WIDE_BASKET
from tillwise.operators.revenue import (
    high_revenue_sets,
    priced_baskets,
    candidate_itemsets,
)

# Enough low-priced products to push any basket over the WIDE_BASKET threshold.
FILLER_PRODUCTS = dict.fromkeys(range(10_000, 10_001 + WIDE_BASKET), 1)


def test_pricing_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(stored, "ROWS_PER_TASK", 200)
    columns = (
        "id div 5 AS order_id",
        "int(id % 5) AS line_no",
        "id % 7 AS product_id",
        "10L AS amount_cents",
    )
    baskets = priced_baskets(spark.range(5000).selectExpr(*columns), 3)
    assert baskets.totals == {"value": 50_000, "ceiling": 30_000}
    assert 5 * get_max_partition_size(baskets.frame) <= 2 * 200


def test_wide_basket_does_not_reshuffle_other_baskets(spark, tmp_path):
    def count_shuffled_rows(name, orders):
        baskets = priced_baskets(make_priced_lines(spark, orders), 3)
        with recorded_tasks(spark, tmp_path / name) as tasks:
            levels = list(candidate_itemsets(baskets, 500, 2, 3))
        assert [level.frame.count() for level in levels] == [39 * 39, 0, 0]
        return sum(task.rows_shuffled for task in tasks)

    # Use a grid's rows and columns as baskets, so each product appears in two baskets and each pair in at most one.
    grid = [range(40 * row, 40 * row + 40) for row in range(40)] + [
        range(column, 1600, 40) for column in range(40)
    ]
    orders = [dict.fromkeys(products, 100) for products in grid]
    baseline = count_shuffled_rows("narrow", orders)
    assert (
        count_shuffled_rows("cheap", [*orders, dict.fromkeys(range(1600), 1)])
        < 1.3 * baseline
    )
    assert (
        count_shuffled_rows("dear", [*orders, FILLER_PRODUCTS | {0: 1, 5000: 400}])
        < 1.3 * baseline
    )


@pytest.mark.parametrize("amount, is_listed", [(99, False), (100, True), (5000, True)])
def test_wide_basket_counts_toward_revenue_threshold_with_edge_case_lines(
    spark, without_broadcasts, amount, is_listed
):
    orders = [
        {1: 100, 2: 100},
        {1: 100, 2: 100},
        FILLER_PRODUCTS | {1: 100, 2: amount},
        {3: 600 - len(FILLER_PRODUCTS)},
    ]
    edge_case_lines = [
        (0, 0, 1, 100),
        (0, 7, None, 100),
        (0, 8, 3, None),
        (1, 7, 2, -100),
        (1, None, 2, 100),
        (None, 0, 4, 1200),
    ]
    lines_df = make_priced_lines(spark, orders)
    lines_df = lines_df.union(
        create_dataframe(spark, edge_case_lines, lines_df.schema.toDDL())
    )
    expected = (
        [([1, 2], 3, 500 + amount, (500 + amount) / (2300 + amount))]
        if is_listed
        else []
    )
    assert_same_rows(
        high_revenue_sets(lines_df, 0.25, 3, 2).where("size(items) = 2").collect(),
        expected,
    )


def test_empty_input_returns_no_itemsets(spark):
    assert high_revenue_sets(make_priced_lines(spark, []), 0.25, 3, 3).collect() == []
