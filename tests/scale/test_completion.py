"""Check that basket completion keeps partition sizes bounded as the number of baskets grows."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.shops import NOON, header, lines, write_shop
from tests.support import assert_same_rows, get_max_partition_size
from tillwise.models.associations import AssociationModel
from tillwise.operators import stored
from tillwise.operators.baskets import PAGE_LINES, WIDE_BASKET
from tillwise.plans.learning import basket_completion_model
from tillwise.plans.shop import Shop

LATER = datetime(2025, 6, 1)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")


def test_completion_partition_size_is_bounded(spark, tmp_path, monkeypatch):
    headers = [
        header(order_id, NOON if order_id < 100 else datetime(2025, 6, 1))
        for order_id in range(1100)
    ]
    order_lines = [
        line
        for order_id in range(1100)
        for line in lines(order_id, [order_id % 10, 10 + order_id % 10])
    ]
    monkeypatch.setattr(stored, "ROWS_PER_TASK", 500)
    predictions_df = basket_completion_model(
        spark, write_shop(tmp_path, order_headers=headers, order_lines=order_lines)
    )
    # Each basket produces 13 candidate scores, so a partition fits about 40 baskets.
    assert get_max_partition_size(predictions_df) <= 2 * 40
    assert [row.suggested[0] == row.hidden_id for row in predictions_df.collect()] == [
        True
    ] * 1000


def test_header_join_partition_size_is_bounded(spark, tmp_path, monkeypatch):
    headers = [header(order_id) for order_id in [*range(1000), 0]]
    order_lines = [
        line
        for order_id in range(1001)
        for line in lines(order_id, [10 + order_id % 10, order_id % 10])
    ]
    monkeypatch.setattr(stored, "ROWS_PER_TASK", 90)
    orders_df = Shop(
        spark, write_shop(tmp_path, order_headers=headers, order_lines=order_lines)
    ).orders_with_products()
    # Each order has one header and two lines, so a partition fits about 30 orders.
    assert get_max_partition_size(orders_df) <= 2 * 30
    expected = [
        (order_id, [order_id % 10, 10 + order_id % 10]) for order_id in range(1000)
    ]
    assert_same_rows(orders_df.select("order_id", "items").collect(), expected)


def test_partition_size_is_bounded_before_and_after_scoring_with_wide_basket(
    spark, tmp_path, monkeypatch, either_join
):
    headers = [
        header(order_id, NOON if order_id < 100 else LATER) for order_id in range(1101)
    ]
    order_lines = [
        line
        for order_id in range(1100)
        for line in lines(order_id, [order_id % 10, 10 + order_id % 10])
    ]
    order_lines += lines(1100, [*range(100, 100 + WIDE_BASKET), 3, 13])
    original_suggest = AssociationModel.suggest
    captured_inputs = []

    def spy_suggest(model, items_df, key, k):
        captured_inputs.append(items_df)
        return original_suggest(model, items_df, key, k)

    monkeypatch.setattr(AssociationModel, "suggest", spy_suggest)
    monkeypatch.setattr(stored, "ROWS_PER_TASK", 500)
    predictions_df = basket_completion_model(
        spark, write_shop(tmp_path, order_headers=headers, order_lines=order_lines)
    )
    # A partition fits about 170 orders before scoring (3 rows each) and about 40 after (13 candidate scores each).
    assert (
        get_max_partition_size(captured_inputs[0].where("order_id < 1100")) <= 2 * 170
    )
    assert get_max_partition_size(predictions_df) <= 2 * 40
    assert [row.suggested[0] == row.hidden_id for row in predictions_df.collect()] == [
        True
    ] * 1001


def test_holds_out_last_product_across_pages_and_duplicates(
    spark, tmp_path, either_join
):
    headers = [header(0), *(header(order_id, LATER) for order_id in (1, 1, 2, 3, 5))]
    order_lines = (
        lines(0, [1, 2, 3, 4])
        + 2 * lines(1, [2, 1, 2, None])
        + lines(2, [1] * PAGE_LINES + [3, 2, 3])
    )
    # Order 3 has only one distinct product, and order 4 has no header.
    order_lines += lines(3, [1, 1]) + lines(4, [1, 2]) + lines(5, [4, 1])
    predictions_df = basket_completion_model(
        spark, write_shop(tmp_path, order_headers=headers, order_lines=order_lines)
    )
    assert_same_rows(
        predictions_df.collect(), [(1, 2, [2, 3, 4]), (2, 3, [3, 4]), (5, 1, [1, 2, 3])]
    )
