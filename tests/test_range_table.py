"""Test that range tables bound part sizes, limit write amplification and expose only committed batches."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from tests.shops import DAY, NOON, TEA, lines, write_shop
from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    connect_duckdb,
    create_dataframe,
    inject_rename_failure,
)
from tillwise.plans.order_store import order_store_compaction
from tillwise.sources import range_table
from tillwise.sources.files import Location
from tillwise.sources.range_table import (
    Part,
    RangeTable,
    _split_evenly,
    _merge_small_parts,
)

ROWS = "id bigint, value int"


def make_range_table(spark, table_dir, max_keys=100, schema=ROWS):
    return RangeTable(Location(spark, str(table_dir)), schema, "id", max_keys)


def assert_part_sizes_bounded(sizes, max_keys):
    assert all(0 < size <= max_keys for size in sizes)
    assert all(2 * (left + right) > max_keys for left, right in pairwise(sizes))


def assert_table_contents(table, expected_rows):
    """Assert that the data files match the table's parts and hold the expected rows in disjoint, size-bounded ranges."""
    table_dir = Path(table.location.path)
    parts = table.parts()
    assert {file.name for file in table_dir.glob("part-*")} == {
        name for part in parts for name in part.files
    }
    arrow_tables = (
        pq.read_table([table_dir / name for name in part.files]) for part in parts
    )
    rows_by_part = [
        list(zip(*arrow_table.to_pydict().values())) for arrow_table in arrow_tables
    ]
    keys_by_part = [sorted({row[0] for row in rows}) for rows in rows_by_part]
    assert Counter(sum(rows_by_part, [])) == Counter(expected_rows) and sum(
        keys_by_part, []
    ) == sorted({row[0] for row in expected_rows})
    assert [part[:3] for part in parts] == [
        (keys[0], len(keys), len(rows))
        for keys, rows in zip(keys_by_part, rows_by_part)
    ]
    assert_part_sizes_bounded([part.keys for part in parts], table.max_keys)


@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_split_and_merge_keep_part_sizes_bounded(sizes):
    parts = _merge_small_parts(
        _split_evenly(
            [Part(min_key, size, size) for min_key, size in enumerate(sizes)], 40
        ),
        40,
    )
    assert sum(part.keys for part in parts) == sum(sizes)
    assert_part_sizes_bounded([part.keys for part in parts], 40)


def test_upserts_with_late_corrections_have_bounded_write_amplification(
    spark, tmp_path
):
    table = make_range_table(spark, tmp_path)
    rng = random.Random(0)
    expected = {}
    for batch in range(30):
        rows = dict.fromkeys(
            [*range(150 * batch, 150 * batch + 150), rng.randrange(150 * batch + 1)],
            batch,
        )
        parts_before = table.parts()
        table.upsert(create_dataframe(spark, list(rows.items()), ROWS), batch)
        expected |= rows
        assert (
            sum(part.rows for part in table.parts() if part not in parts_before)
            <= 150 + 2 * 100
        )
        assert (
            len(list(tmp_path.glob("_held/part-*"))) <= 2
            and table.batches() == [batch - 1, batch][-batch - 1 :]
        )
    assert_table_contents(table, expected.items())
    assert not table.expired() and not list(tmp_path.glob("_staging*"))


def test_single_key_upsert_reads_and_rewrites_one_part(spark, tmp_path):
    schema = "id string, value int"
    rows = {f"{prefix}{i}": 0 for prefix in "aZ～😀" for i in range(100)}
    table = make_range_table(spark, tmp_path, schema=schema)
    table.upsert(create_dataframe(spark, list(rows.items()), schema), 0)
    parts_before = table.parts()
    update_df = create_dataframe(spark, [("～7", 1)], schema)
    assert len(table.read(near=update_df).inputFiles()) == 1
    table.upsert(update_df, 1)
    assert (
        len([part for part in table.parts() if part not in parts_before]) == 1
        and len(parts_before) >= 4
    )
    assert_table_contents(table, (rows | {"～7": 1}).items())
    assert dict(table.read(before=1).collect()) == rows


def test_undersized_parts_are_merged_and_empty_table_is_readable(spark, tmp_path):
    table = make_range_table(spark, tmp_path)
    df = create_dataframe(spark, [(key, 0) for key in range(1000)], ROWS)
    table.upsert(df, 0)
    table.merge(
        df.where("id < 500"),
        1,
        lambda existing_df: existing_df.where("id % 40 = 0 OR id >= 500"),
    )
    table.merge(
        df.where("id >= 500"), 2, lambda existing_df: existing_df.where("id % 40 = 0")
    )
    assert_table_contents(table, [(key, 0) for key in range(0, 1000, 40)])
    table.merge(df, 3, lambda existing_df: existing_df.limit(0))
    assert (
        table.read().collect()
        == spark.read.parquet(str(tmp_path)).select("id", "value").collect()
        == []
    )


def test_partitioning_handles_unsampled_keys_and_data_skew(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(range_table, "FILE_ROWS", 200)
    keys = spark.range(600).where(xxhash64("id") % 6 != 0).collect()
    rows = [(key, 0) for (key,) in keys] + [
        (keys[250].id, value) for value in range(1, 900)
    ]
    table_a, table_b = (make_range_table(spark, tmp_path / name) for name in "ab")
    table_a.upsert(create_dataframe(spark, rows, ROWS), 0)
    table_b.upsert(create_dataframe(spark, rows[::-1], ROWS).repartition(5), 0)
    assert_table_contents(table_a, rows)
    assert [part[:3] for part in table_a.parts()] == [
        part[:3] for part in table_b.parts()
    ]
    assert max(len(part.files) for part in table_a.parts()) == 5


@pytest.mark.parametrize(
    "target, visible", [("_batches/1.json", 0), ("table/part-", 1)]
)
def test_interrupted_batch_is_atomic_and_retryable(
    spark, tmp_path, monkeypatch, target, visible
):
    def increment_values(table):
        table.merge(
            df, 1, lambda existing_df: existing_df.withColumn("value", col("value") + 1)
        )

    df = create_dataframe(spark, [(key, 0) for key in range(300)], ROWS)
    make_range_table(spark, tmp_path / "table").upsert(df, 0)
    inject_rename_failure(monkeypatch, target)
    with pytest.raises(SimulatedFailure):
        increment_values(make_range_table(spark, tmp_path / "table"))
    reopened_table = make_range_table(spark, tmp_path / "table")
    assert_same_rows(
        reopened_table.read().collect(), [(key, visible) for key in range(300)]
    )
    increment_values(reopened_table)
    assert_table_contents(reopened_table, [(key, 1) for key in range(300)])
    with pytest.raises(ValueError, match="already past"):
        reopened_table.upsert(df, 0)
    with pytest.raises(ValueError, match="1 rows have no id"):
        reopened_table.upsert(create_dataframe(spark, [(None, 0)], ROWS), 2)


def test_expired_files_of_another_process_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    make_range_table(spark, tmp_path).upsert(create_dataframe(spark, [(1, 0)], ROWS), 0)
    monkeypatch.setattr(range_table, "_own_files", defaultdict(dict))
    table = make_range_table(spark, tmp_path)
    (preexisting_file,) = table.parts()[0].files
    for batch in (1, 2, 3):
        table.upsert(create_dataframe(spark, [(1, batch)], ROWS), batch)
    assert [file.name for file in table.expired()] == [preexisting_file, "0.json"]


def test_order_store_resumes_after_failure_and_stays_compacted(
    spark, odd_shop, tmp_path, monkeypatch
):
    inject_rename_failure(monkeypatch, "_batches/9.json")
    with pytest.raises(SimulatedFailure):
        order_store_compaction(spark, odd_shop, str(tmp_path), min_part_orders=2)
    rows = sorted(
        order_store_compaction(
            spark, odd_shop, str(tmp_path), min_part_orders=2
        ).collect()
    )
    orders_sql = """
        SELECT order_id, count(*), sum(amount_cents), max(year(received_at) || 'Q' || quarter(received_at))
        FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id
    """
    assert_same_rows(
        (row[:4] for row in rows), connect_duckdb(odd_shop).sql(orders_sql).fetchall()
    )
    assert rows[0].part_id == rows[0].order_id
    assert all(
        row.part_id in (prev_row.part_id, row.order_id)
        for prev_row, row in pairwise(rows)
    )
    sizes = list(Counter(row.part_id for row in rows).values())
    assert_part_sizes_bounded(sizes, math.ceil(len(rows) / 50))
    assert len(list(tmp_path.glob("orders/part-*"))) == len(sizes)


def test_order_store_deduplicates_lines_and_backfills_past_quarters(spark, tmp_path):
    def run_compaction(order_lines):
        shop = write_shop(tmp_path / "in", order_lines=order_lines)
        return sorted(
            order_store_compaction(spark, shop, str(tmp_path)).collect()
        ), set(tmp_path.glob("orders/**/*"))

    order_lines = (
        lines(5, [TEA, None]) * 2
        + lines(5, [TEA], NOON + 40 * DAY, 3, -30)
        + lines(7, [TEA], amount=None)
    )
    first_run = run_compaction(order_lines)
    assert first_run == run_compaction(order_lines) and first_run[0] == [
        (5, 3, 170, "2023Q3", 5),
        (7, 1, None, "2023Q2", 5),
    ]
    assert run_compaction(order_lines + lines(7, [TEA], first=2))[0] == [
        (5, 3, 170, "2023Q3", 5),
        (7, 2, 100, "2023Q2", 5),
    ]
