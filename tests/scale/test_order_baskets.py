"""Check that the per-order baskets used by the models are materialized without buffering rows in task memory."""

from __future__ import annotations

from dataclasses import replace

from tests.shops import CATALOGUE, HONEY, TEA, header, lines, write_shop
from tests.support import recorded_tasks
from tillwise.operators.stored import checkpointed
from tillwise.plans.shop import Shop, is_refund


def test_storing_baskets_by_order_builds_no_hash_table(spark, tmp_path):
    order_lines = [
        line for order_id in range(50) for line in lines(order_id, [TEA, HONEY])
    ] * 2
    data_dir = write_shop(
        tmp_path,
        order_headers=[*map(header, range(50))] * 2,
        order_lines=order_lines,
        **CATALOGUE,
    )
    baskets = Shop(spark, data_dir).category_baskets()
    baskets = replace(baskets, frame=checkpointed(baskets.frame))
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        baskets_by_order = baskets.stored(is_refund().alias("is_refund"), "order_id")
    assert max(task.memory for task in tasks) == 0
    assert sorted(baskets_by_order.frame.drop("packed").collect()) == [
        (False, order_id, 1) for order_id in range(50)
    ]
    assert baskets.stored("payment").frame.drop("packed").collect() == [("coins", 50)]
