"""Check that basket assembly shuffles each order line once and scans it a bounded number of times."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tests.shops import DAY, HONEY, NOON, TEA, header, lines, write_shop
from tests.support import assert_same_rows, create_dataframe, recorded_tasks
from tests.test_upkeep import write_to_inbox
from tillwise.operators.baskets import PAGE_LINES
from tillwise.sources import batch_tables
from tillwise.sources.files import Location
from tillwise.streaming.orders import BasketAssembly, stream_basket_assembly


def run_assembly_batch(spark, base_dir, headers, order_lines):
    """Process one more micro-batch and return all baskets assembled so far."""
    data_dir = write_shop(
        base_dir / "arrived", order_headers=headers, order_lines=order_lines
    )
    for name in BasketAssembly.streams:
        write_to_inbox(
            base_dir / "inbox", name, pq.read_table(Path(data_dir, f"{name}.parquet"))
        )
    return stream_basket_assembly(
        spark,
        data_dir,
        str(base_dir / "out"),
        inbox=str(base_dir / "inbox"),
        part_orders=40,
    )


def test_deduplication_and_header_join_share_one_shuffle(
    spark, tmp_path, without_broadcasts
):
    sizes = [PAGE_LINES + 20] + [50] * 200
    order_lines = [
        line
        for order_id, size in enumerate(sizes)
        for line in lines(order_id, [TEA] * size)
    ]
    duplicates = order_lines[PAGE_LINES - 10 : PAGE_LINES + 10]
    data_dir = write_shop(
        tmp_path,
        order_headers=[*map(header, range(len(sizes)))],
        order_lines=order_lines + duplicates,
    )
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        baskets = sorted(stream_basket_assembly(spark, data_dir).collect())
    assert baskets == [
        (order_id, NOON, size, [TEA]) for order_id, size in enumerate(sizes)
    ]
    assert sum(task.rows_shuffled for task in tasks) < 1.5 * len(order_lines)


def test_lines_are_scanned_twice_from_stream_and_twice_from_ledger(spark, tmp_path):
    run_assembly_batch(spark, tmp_path, [header(0)], lines(0, [TEA]) + lines(1, [TEA]))
    order_lines = [
        line for order_id in range(2, 102) for line in lines(order_id, [TEA] * 100)
    ]
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        baskets_df = run_assembly_batch(
            spark, tmp_path, [*map(header, range(1, 101))], order_lines
        )
    assert sorted(baskets_df.collect()) == [
        (order_id, NOON, 1 if order_id < 2 else 100, [TEA]) for order_id in range(101)
    ]
    assert sum(task.rows_scanned for task in tasks) < 4.5 * len(order_lines)
    assert not list(tmp_path.glob("out/_staging*"))


def test_newly_matched_line_rewrites_one_part_per_table(spark, tmp_path):
    order_lines = [line for order_id in range(200) for line in lines(order_id, [TEA])]
    run_assembly_batch(spark, tmp_path, [*map(header, range(0, 200, 2))], order_lines)
    files_before = set(tmp_path.glob("out/*/part-*"))
    baskets_df = run_assembly_batch(spark, tmp_path, [header(151)], [])
    assert sorted(row.order_id for row in baskets_df.collect()) == sorted(
        [151, *range(0, 200, 2)]
    )
    assert spark.read.parquet(str(tmp_path / "out" / "set_aside")).count() == 99
    replaced_files = files_before - set(tmp_path.glob("out/*/part-*"))
    assert len(files_before) >= 6 and sorted(
        file.parent.name for file in replaced_files
    ) == ["baskets", "set_aside"]


def test_handles_empty_batches_nulls_and_duplicates(spark, tmp_path):
    headers = [header(1), header(1), header(2, None), (3, None, NOON, None, None, None)]
    edge_case_lines = [
        (1, line_no, HONEY, 1, 5, NOON) for line_no in (None, None, -1, PAGE_LINES)
    ]
    unmatched_lines = (
        lines(1, [TEA], None, 2)
        + lines(1, [TEA], NOON + 2 * DAY, PAGE_LINES + 1)
        + lines(3, [TEA])
    )
    order_lines = (
        lines(1, [TEA]) * 2 + lines(2, [None]) + edge_case_lines + unmatched_lines
    )
    expected = [(1, NOON, 4, [TEA, HONEY]), (2, None, 1, [])]
    assert run_assembly_batch(spark, tmp_path, [], []).collect() == []
    assert (
        sorted(run_assembly_batch(spark, tmp_path, headers, order_lines).collect())
        == expected
    )
    assert (
        sorted(run_assembly_batch(spark, tmp_path, [], lines(1, [TEA])).collect())
        == expected
    )
    assert sorted(run_assembly_batch(spark, tmp_path, [], []).collect()) == expected
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "set_aside")).collect(),
        unmatched_lines,
    )


def test_batch_does_not_scan_events_from_other_days(spark, tmp_path):
    order_lines = [
        line for order_id in range(400) for line in lines(order_id, [TEA] * 10)
    ]
    run_assembly_batch(spark, tmp_path, [*map(header, range(400))], order_lines)
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        baskets_df = run_assembly_batch(
            spark,
            tmp_path,
            [header(400, NOON + 2 * DAY)],
            lines(400, [TEA], NOON + 2 * DAY),
        )
    assert baskets_df.count() == 401 and sum(task.rows_scanned for task in tasks) < 400


def test_deduplicates_against_undated_and_compacted_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "MERGED_AT_ONCE", 2)
    location = Location(spark, str(tmp_path))
    schema = "id bigint, received_at timestamp_ntz"
    ledger = batch_tables.EventLedger(location, schema, "id")
    dated_ledger = batch_tables.DatedEventLedger(location, schema, "id")
    events = [
        (1, NOON),
        (2, NOON + 90.5 * DAY),
        (3, NOON + 90.5 * DAY),
        (4, NOON),
        (5, None),
    ]
    ledger.admit(create_dataframe(spark, events[:1], schema), 0)
    assert (
        dated_ledger.admit(create_dataframe(spark, events[:2], schema), 1).collect()
        == events[1:2]
    )
    assert (
        dated_ledger.admit(create_dataframe(spark, events[:3], schema), 2).collect()
        == events[2:3]
    )
    dated_ledger.compact(before=2)
    assert_same_rows(
        dated_ledger.admit(create_dataframe(spark, events * 2, schema), 3).collect(),
        events[3:],
    )
    assert_same_rows(dated_ledger.read().collect(), events)
