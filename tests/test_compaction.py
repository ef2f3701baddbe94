"""Compaction bounds the directory count and write amplification of a long-running job without losing data."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.shops import DAY, NOON
from tests.support import (
    SimulatedFailure,
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
)
from tillwise.crosscheck import get_job_sql
from tillwise.plans.upkeep import order_status_merge
from tillwise.sources import batch_tables
from tillwise.sources.batch_tables import (
    BatchTable,
    CountTable,
    UpsertTable,
    EventLedger,
    PublishedTable,
)
from tillwise.sources.files import Location
from tillwise.streaming.job import StreamJob
from tillwise.streaming.orders import stream_basket_assembly
from tillwise.streaming.refunds import stream_refund_matching, stream_refund_supports

EVENT_SCHEMA = "id bigint, received_at timestamp_ntz"
VALUE_SCHEMA = "id bigint, value int"


@pytest.fixture(autouse=True)
def early_merges(monkeypatch):
    monkeypatch.setattr(batch_tables, "MERGED_AT_ONCE", 2)
    monkeypatch.setattr(batch_tables, "KEPT_SNAPSHOTS", 1)


def list_committed_dirs(table: Path) -> list[str]:
    return sorted(marker.parent.name for marker in table.glob("**/_SUCCESS"))


def make_ledger(spark, path: Path, num_batches: int) -> EventLedger:
    """Create a ledger where batch *n* contains event *n*, with events one day apart."""
    ledger = EventLedger(Location(spark, str(path)), EVENT_SCHEMA, "id")
    for batch_id in range(num_batches):
        ledger.write(
            create_dataframe(spark, [(batch_id, NOON + batch_id * DAY)], EVENT_SCHEMA),
            batch_id,
        )
    return ledger


def test_ledger_compaction_bounds_directory_count_and_preserves_events(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "MERGED_AT_ONCE", 3)
    monkeypatch.setattr(batch_tables, "TOP_TIER", 2)
    ledger = make_ledger(spark, tmp_path, 0)
    rows_per_file = {}
    events = [(event_id, NOON + event_id // 10 * DAY) for event_id in range(310)]
    for batch_id in range(31):
        ledger.write(
            create_dataframe(
                spark, events[10 * batch_id : 10 * batch_id + 10], EVENT_SCHEMA
            ),
            batch_id,
        )
        ledger.compact(before=batch_id)
        rows_per_file |= {
            file: pq.read_metadata(file).num_rows for file in tmp_path.glob("**/part-*")
        }
        assert len(list_committed_dirs(tmp_path)) <= 7
    assert list_committed_dirs(tmp_path) == [
        "0-8-2",
        "18-26-2",
        "27-29-1",
        "9-17-2",
        "batch=30",
    ]
    assert sum(rows_per_file.values()) <= 3 * len(events) and ledger.next_batch() == 31
    assert_same_rows(ledger.read().collect(), events)
    assert_same_rows(
        ledger.unseen(
            create_dataframe(spark, [*events, (999, NOON)], EVENT_SCHEMA)
        ).collect(),
        [(999, NOON)],
    )
    assert_same_rows(
        ledger.admit(create_dataframe(spark, events, EVENT_SCHEMA), 30).collect(),
        events[-10:],
    )


def test_range_lookup_skips_compacted_batches_between_old_and_new_rows(spark, tmp_path):
    ledger = make_ledger(spark, tmp_path, 4)
    ledger.compact(before=3)
    candidates_df = ledger.near(
        create_dataframe(spark, [(0, NOON), (3, NOON + 3 * DAY)], EVENT_SCHEMA),
        "received_at",
    )
    assert_same_rows(candidates_df.select("id", "batch").collect(), [(0, 0), (3, 3)])


def test_compacted_batches_cannot_be_replayed(spark, tmp_path):
    ledger = make_ledger(spark, tmp_path, 3)
    ledger.compact(before=2)
    for operation in (
        lambda: ledger.read(before=1),
        lambda: ledger.write(create_dataframe(spark, [], EVENT_SCHEMA), 1),
    ):
        with pytest.raises(ValueError, match="compacted past batch 1"):
            operation()


@pytest.mark.parametrize("is_written", [False, True])
def test_interrupted_compaction_exposes_each_row_once_and_completes_on_retry(
    spark, tmp_path, monkeypatch, is_written
):
    def raise_failure(*_):
        raise SimulatedFailure

    ledger = make_ledger(spark, tmp_path / "events", 3)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(BatchTable, "_retire", raise_failure)
        ledger.compact(before=2)
    if not is_written:
        (tmp_path / "events" / "merged" / "0-1-1" / "_SUCCESS").unlink()
    for _ in range(2):
        assert sorted(row.id for row in ledger.read().collect()) == [0, 1, 2]
        ledger.compact(before=2)
    assert list_committed_dirs(tmp_path / "events") == ["0-1-1", "batch=2"]


def test_batches_from_another_process_are_compacted_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    ledger = make_ledger(spark, tmp_path / "events", 1)
    monkeypatch.setattr(batch_tables, "_own_folders", set())
    ledger.write(create_dataframe(spark, [], EVENT_SCHEMA), 1)
    ledger.compact(before=2)
    assert (
        list_committed_dirs(tmp_path / "events"),
        list_committed_dirs(tmp_path / "_replaced"),
    ) == (["0-1-1"], ["batch=0"])
    assert_same_rows(ledger.read().collect(), [(0, NOON)])


def test_compaction_keeps_only_latest_rows_per_key(spark, tmp_path):
    table = UpsertTable(Location(spark, str(tmp_path)), VALUE_SCHEMA, "id")
    rng = random.Random(0)
    states = [{}]
    for batch_id in range(5):
        upserts = {
            key: [batch_id, None][: rng.randint(1, 2)]
            for key in rng.sample(range(20), 10)
        }
        table.write(
            create_dataframe(
                spark,
                [(key, value) for key in upserts for value in upserts[key]],
                VALUE_SCHEMA,
            ),
            batch_id,
        )
        table.compact(before=batch_id)
        states.append(states[-1] | upserts)
    previous_rows, current_rows = (
        [(key, value) for key in state for value in state[key]] for state in states[-2:]
    )
    assert_same_rows(table.read().collect(), current_rows)
    assert_same_rows(table.read(before=4).collect(), previous_rows)
    assert_same_rows(
        table.read(keys=spark.range(5)).collect(),
        [row for row in current_rows if row[0] < 5],
    )
    assert pq.read_table(tmp_path / "merged" / "0-3-2").num_rows == len(previous_rows)


def test_published_row_is_replaced_after_its_batch_is_compacted(spark, tmp_path):
    table = PublishedTable(
        Location(spark, str(tmp_path / "values")),
        VALUE_SCHEMA,
        "id",
        "value IS NOT NULL",
    )
    for batch_id, rows in enumerate(
        [[(1, 0), (2, 0), (3, 0)], [(2, None), (4, 1)], [(5, 2)], [(1, 3), (4, None)]]
    ):
        table.write(create_dataframe(spark, rows, VALUE_SCHEMA), batch_id)
        table.compact(before=batch_id)
    for actual_df in (
        table.read(),
        spark.read.parquet(str(tmp_path / "values")).drop("batch"),
    ):
        assert_same_rows(actual_df.collect(), [(1, 3), (3, 0), (5, 2)])


def test_old_snapshots_expire_and_latest_batch_can_be_replayed(spark, tmp_path):
    counts = CountTable(Location(spark, str(tmp_path)), "id bigint")
    for batch_id in (0, 1, 2, 3, 3):
        counts.add(
            create_dataframe(spark, [(7, 1)], "id bigint, freq bigint"), batch_id
        )
        counts.compact(before=batch_id)
    assert counts.batches() == [2, 3] and counts.read().collect() == [(7, 4)]


@pytest.mark.parametrize(
    "job", [stream_basket_assembly, stream_refund_matching, stream_refund_supports]
)
def test_streaming_jobs_match_sql_after_compaction(
    spark, odd_shop, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(StreamJob, "deliveries", lambda _: 4)
    assert_matches_sql(job(spark, odd_shop, str(tmp_path)), odd_shop, get_job_sql(job))
    assert (
        list(tmp_path.glob("*/merged/*/_SUCCESS"))
        and not (tmp_path / "_replaced").exists()
    )


def test_status_changes_are_merged_into_compacted_table(spark, odd_shop, tmp_path):
    merged_df = order_status_merge(spark, odd_shop, str(tmp_path), batches=4)
    assert_matches_sql(merged_df, odd_shop, get_job_sql(order_status_merge))
    assert list_committed_dirs(tmp_path / "orders") == ["0-3-2", "batch=4"]
