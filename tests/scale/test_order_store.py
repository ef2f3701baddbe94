"""Check that an incremental load shuffles only incoming lines and copies existing lines only once."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.shops import DAY, NOON, TEA, lines, write_shop
from tests.support import create_dataframe, recorded_tasks
from tests.test_range_table import ROWS, assert_table_contents, make_range_table
from tillwise.plans.order_store import OrderStore, order_store_compaction
from tillwise.sources import range_table
from tillwise.sources.files import Location
from tillwise.sources.tables import SCHEMAS


def test_loading_late_lines_does_not_shuffle_existing_lines(spark, tmp_path):
    initial_lines = [
        line for order_id in range(300) for line in lines(order_id, [TEA] * 20)
    ]
    late_lines = [
        line
        for order_id in range(0, 300, 10)
        for line in lines(order_id, [TEA], NOON + DAY, 21)
    ]
    store = OrderStore(Location(spark, str(tmp_path)), 100)
    store.load(create_dataframe(spark, initial_lines, SCHEMAS["order_lines"]), 1)
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        store.load(
            create_dataframe(
                spark, late_lines * 2 + initial_lines[:5], SCHEMAS["order_lines"]
            ),
            2,
        )
    assert 0 < sum(task.rows_shuffled for task in tasks) < len(initial_lines) / 10
    assert_table_contents(store.table, initial_lines + late_lines)


def test_scans_per_line_do_not_grow_with_load_count(spark, tmp_path):
    order_lines = [
        line
        for order_id in range(800)
        for line in lines(order_id, [TEA] * 5, NOON + order_id // 100 * 92 * DAY)
    ]
    data_dir = write_shop(
        tmp_path / "in", order_lines=sorted(order_lines, key=lambda line: line[0] % 100)
    )
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        orders = order_store_compaction(
            spark, data_dir, str(tmp_path), min_part_orders=50
        ).collect()
    assert sorted(row[:2] for row in orders) == [
        (order_id, 5) for order_id in range(800)
    ]
    assert len({row.last_load for row in orders}) == 8 and not list(
        tmp_path.glob("orders/_staging*")
    )
    assert sum(task.rows_scanned for task in tasks) < 12 * len(order_lines)


def test_large_order_is_staged_across_multiple_tasks(spark, tmp_path):
    lines_df = create_dataframe(spark, lines(1, [TEA] * 2000), SCHEMAS["order_lines"])
    location = Location(spark, str(tmp_path))
    store = OrderStore(location, 100)
    rows_per_file = (
        store._by_quarter(lines_df, 2000, 1, location / "loads")
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    )
    assert max(row_count for _, row_count in rows_per_file) <= 2 * store.table.task_rows


def test_edge_case_lines_are_loaded_by_arrival_quarter(spark, tmp_path):
    def run_compaction(name, rows):
        return sorted(
            order_store_compaction(
                spark, write_shop(tmp_path / name, order_lines=rows)
            ).collect()
        )

    q1_end = datetime(2023, 3, 31, 23, 59, 59, 999_999)
    q2_start = datetime(2023, 4, 1)
    order_lines = [
        *[(1, 1, TEA, 1, 10, q1_end)] * 2,
        (1, 1, TEA, 1, 99, q2_start),
        *[(2, None, None, None, None, q2_start)] * 2,
        (3, 1, TEA, 1, 10, None),
        (4, 1, TEA, 1, -5, datetime(1500, 2, 3)),
    ]
    assert run_compaction("odd", order_lines) == [
        (1, 1, 10, "2023Q1", 1),
        (2, 1, None, "2023Q2", 1),
        (4, 1, -5, "1500Q1", 1),
    ]
    assert (
        run_compaction("empty", [])
        == run_compaction("never_received", [(3, 1, TEA, 1, 10, None)])
        == []
    )
    with pytest.raises(ValueError, match="1 rows have no order_id"):
        run_compaction("keyless", [(None, 1, TEA, 1, 10, NOON)])


def test_extend_and_merge_produce_same_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(range_table, "FILE_ROWS", 200)
    skewed_rows = [(key, 0) for key in range(0, 150, 3)] + [
        (61, value) for value in range(450)
    ]
    batches = [
        (60, []),
        (60, [(key, 0) for key in range(50, 160)]),
        (60, skewed_rows),
        (400, [(70, 1)]),
    ]
    expected = set()
    for batch_id, (max_keys, rows) in enumerate(batches):
        extended_table, merged_table = (
            make_range_table(spark, tmp_path / name, max_keys) for name in "ab"
        )
        batch_df = create_dataframe(spark, rows, ROWS)
        extended_table.extend(batch_df, batch_id, ["id", "value"])
        merged_table.merge(
            batch_df,
            batch_id,
            lambda existing_df, batch_df=batch_df: existing_df.union(
                batch_df
            ).distinct(),
        )
        expected |= set(rows)
        assert_table_contents(extended_table, expected)
        assert [part[:3] for part in extended_table.parts()] == [
            part[:3] for part in merged_table.parts()
        ]
    with pytest.raises(ValueError, match="1 rows have no id"):
        extended_table.extend(
            create_dataframe(spark, [(None, 0)], ROWS), 4, ["id", "value"]
        )
