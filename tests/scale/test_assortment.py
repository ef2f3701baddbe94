"""Check that assortment selection does not reshuffle baskets on each iteration."""

from __future__ import annotations

from tests.support import recorded_tasks
from tillwise.operators.assortment import choose_assortment


def test_baskets_are_shuffled_once_across_iterations(spark, tmp_path):
    amounts_df = spark.range(28_000).selectExpr(
        "id div 2 AS basket", "id % 140 AS item", "1 + id % 140 AS amount"
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        rows = sorted(choose_assortment(amounts_df, 0.1, 3).collect())
    revenue_by_item = {item: 200 * (1 + item) for item in range(140)}
    assert rows == [
        (item, total, item >= 126, total * (item >= 126))
        for item, total in revenue_by_item.items()
    ]
    assert sum(task.rows_shuffled for task in tasks) < 28_000
