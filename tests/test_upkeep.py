"""Tests for incremental and streaming jobs: failure recovery, duplicate delivery, late data and quarantining."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.shops import (
    CATALOGUE,
    DAY,
    HONEY,
    HOSE,
    LAMP,
    NOON,
    TEA,
    TICK,
    make_checkout,
    header,
    lines,
    make_receipt,
    write_shop,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    inject_rename_failure,
    inject_write_failure,
)
from tillwise.crosscheck import get_job_sql
from tillwise.plans.ingest import ReceiptTables, receipt_feed_ingest
from tillwise.plans.stored_study import category_study_incremental
from tillwise.plans.studies import category_study
from tillwise.plans.upkeep import order_status_merge, refund_study_refresh
from tillwise.sources.files import Location
from tillwise.sources.tables import SchemaError
from tillwise.streaming.checkouts import (
    CartSuggestions,
    CategoryItemsets,
    SlidingPairs,
    TrendingLeaves,
    stream_cart_suggestions,
    stream_category_itemsets,
    stream_sliding_pairs,
    stream_trending_leaves,
)
from tillwise.streaming.orders import (
    BasketAssembly,
    SeasonalCounts,
    stream_basket_assembly,
    stream_seasonal_counts,
)
from tillwise.streaming.receipts import (
    ReceiptPaymentCounts,
    stream_receipt_payment_counts,
)
from tillwise.streaming.refunds import (
    RefundMatching,
    RefundSupports,
    stream_refund_matching,
    stream_refund_supports,
)


def write_to_inbox(inbox: Path, stream_name: str, table) -> None:
    folder = inbox / stream_name
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize(
    ("job", "table", "batch"),
    [
        (order_status_merge, "orders", 2),
        (category_study_incremental, "counts", 2023),
        (receipt_feed_ingest, "quarantine", 0),
        (stream_basket_assembly, "lines", 2),
        (stream_refund_supports, "counts", 2),
        (stream_seasonal_counts, "counts", 3),
        (stream_category_itemsets, "itemsets", 2),
        (stream_sliding_pairs, "windows", 2),
        (stream_trending_leaves, "rankings_versions", 2),
        (stream_cart_suggestions, "suggestions", 2),
        (stream_refund_matching, "matches", 2),
        (stream_receipt_payment_counts, "counts", 2),
    ],
)
def test_failed_job_resumes_without_rewriting_committed_batches(
    spark, odd_shop, tmp_path, monkeypatch, job, table, batch
):
    inject_write_failure(monkeypatch, table, batch)
    with pytest.raises(Exception, match="stopped by the test"):
        job(spark, odd_shop, str(tmp_path))
    mtimes = {
        marker: marker.stat().st_mtime_ns
        for marker in tmp_path.glob(f"{table}/*/_SUCCESS")
    }
    assert_matches_sql(job(spark, odd_shop, str(tmp_path)), odd_shop, get_job_sql(job))
    assert mtimes == {marker: marker.stat().st_mtime_ns for marker in mtimes}


@pytest.mark.parametrize(
    ("kind", "job"),
    [
        (SeasonalCounts, stream_seasonal_counts),
        (BasketAssembly, stream_basket_assembly),
        (CategoryItemsets, stream_category_itemsets),
        (SlidingPairs, stream_sliding_pairs),
        (TrendingLeaves, stream_trending_leaves),
        (CartSuggestions, stream_cart_suggestions),
        (RefundMatching, stream_refund_matching),
        (RefundSupports, stream_refund_supports),
        (ReceiptPaymentCounts, stream_receipt_payment_counts),
    ],
)
def test_stream_handles_out_of_order_events_and_cross_batch_duplicates(
    spark, odd_shop, tmp_path, kind, job
):
    for skipped_bucket in (0, 1):
        for name in kind.streams:
            events = pq.read_table(Path(odd_shop, f"{name}.parquet"))
            write_to_inbox(
                tmp_path / "inbox",
                name,
                events.filter(
                    [key % 3 != skipped_bucket for key in events[0].to_pylist()]
                ),
            )
        result = job(
            spark, odd_shop, str(tmp_path / "out"), inbox=str(tmp_path / "inbox")
        )
    assert_matches_sql(result, odd_shop, get_job_sql(job))


def test_basket_assembly_spans_batches_and_quarantines_late_lines(
    spark, tmp_path, monkeypatch
):
    input_batches = [
        ([header(1)], lines(1, [TEA]) + lines(2, [HONEY]) + lines(3, [HOSE])),
        (
            [header(2, received=NOON + DAY), header(1)],
            lines(1, [TEA]) + lines(1, [LAMP, TEA], NOON + DAY, first=2),
        ),
        (
            [header(3, received=NOON + 9 * DAY)],
            lines(1, [HOSE], NOON + 9 * DAY, first=4),
        ),
        (
            [header(4, received=NOON - 90 * DAY)],
            lines(4, [TEA], NOON - 90 * DAY) + lines(5, [TEA], NOON - 90 * DAY),
        ),
    ]
    expected_unmatched = [
        [(2, 1), (3, 1)],
        [(3, 1)],
        [(3, 1), (1, 4)],
        [(3, 1), (1, 4), (5, 1)],
    ]

    def run_stream():
        output_dir = str(tmp_path / "out")
        inbox = str(tmp_path / "inbox")
        return stream_basket_assembly(
            spark, str(tmp_path), output_dir, inbox=inbox, part_orders=2
        )

    for batch, (headers, order_lines) in enumerate(input_batches, 1):
        batch_dir = write_shop(
            tmp_path / "arrived", order_headers=headers, order_lines=order_lines
        )
        for name in BasketAssembly.streams:
            write_to_inbox(
                tmp_path / "inbox",
                name,
                pq.read_table(Path(batch_dir, f"{name}.parquet")),
            )
        for target in (
            ["baskets/_batches/2.json", "baskets/part-", "set_aside/part-"]
            if batch == 2
            else []
        ):
            inject_rename_failure(monkeypatch, target)
            with pytest.raises(Exception, match="stopped by the test"):
                run_stream()
        result = run_stream()
        unmatched_lines = spark.read.parquet(
            str(tmp_path / "out" / "set_aside")
        ).select("order_id", "line_no")
        assert_same_rows(unmatched_lines.collect(), expected_unmatched[batch - 1])
    expected = [(1, NOON, 3, [TEA, LAMP]), (2, NOON, 1, [HONEY]), (4, NOON, 1, [TEA])]
    assert_same_rows(result.collect(), expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "baskets")).drop("batch").collect(),
        expected,
    )


def test_rerun_picks_up_orders_backfilled_into_earlier_years(spark, tmp_path):
    def write_orders(orders):
        headers = [
            header(order_id, NOON + year_offset * 366 * DAY)
            for order_id, (year_offset, _) in enumerate(orders)
        ]
        order_lines = [
            line
            for row, (_, products) in zip(headers, orders)
            for line in lines(row[0], products, row[-1])
        ]
        return write_shop(
            tmp_path / "in", order_headers=headers, order_lines=order_lines, **CATALOGUE
        )

    orders = [(-1, [TEA]), (0, [TEA, HONEY]), (1, [LAMP])]
    category_study_incremental(spark, write_orders(orders), str(tmp_path / "study"))
    stream_seasonal_counts(spark, str(tmp_path / "in"), str(tmp_path / "stream"))
    first_year_marker = tmp_path / "study" / "counts" / "batch=2022" / "_SUCCESS"
    mtime = first_year_marker.stat().st_mtime_ns
    shop = write_orders([*orders, (0, [HOSE])])

    loads = category_study_incremental(spark, shop, str(tmp_path / "study"))
    assert_same_rows(
        loads.where("load_year = 2024").drop("load_year").collect(),
        category_study(spark, shop).collect(),
    )
    assert first_year_marker.stat().st_mtime_ns == mtime
    monthly_counts = stream_seasonal_counts(
        spark, shop, str(tmp_path / "stream")
    ).where("grain = 'year_month'")
    assert dict(monthly_counts.select("period", "n_orders").collect()) == {
        "2022-05": 1,
        "2023-06": 2,
        "2024-06": 1,
    }


def test_stream_accepts_empty_inbox_but_rejects_invalid_schema(
    spark, tmp_path, empty_shop
):
    def run_stream():
        return stream_seasonal_counts(
            spark, empty_shop, str(tmp_path / "out"), inbox=str(tmp_path)
        )

    (tmp_path / "order_headers" / "today").mkdir(parents=True)
    assert run_stream().collect() == []
    write_to_inbox(
        tmp_path,
        "order_headers",
        pq.read_table(Path(empty_shop, "order_lines.parquet")),
    )
    with pytest.raises(SchemaError, match="order_headers.order_date is missing"):
        run_stream()


def test_late_future_dated_and_undated_checkouts_are_quarantined(spark, tmp_path):
    cart = ["K-tea", "K-honey"]
    delays = [0 * DAY, 7 * DAY, 7 * DAY + TICK, -TICK]
    checkouts = [
        make_checkout(checkout_id, cart, received=NOON + delay)
        for checkout_id, delay in enumerate(delays)
    ]
    shop = write_shop(
        tmp_path / "in",
        web_checkouts=[*checkouts, make_checkout(4, cart, at=None)] * 2,
        **CATALOGUE,
    )
    pairs = stream_sliding_pairs(spark, shop, str(tmp_path)).collect()
    assert [(row.leaf_a, row.leaf_b, row.freq) for row in pairs] == [
        ("honey", "tea", 2)
    ] * 4
    assert sorted(
        row.checkout_id
        for row in spark.read.parquet(str(tmp_path / "set_aside")).collect()
    ) == [2, 3, 4]


def test_receipt_ingest_upserts_corrections_and_is_idempotent(spark, tmp_path):
    # The second payload is deliberately malformed.
    payloads = [
        make_receipt("R1", ["K-tea", "K-honey"]),
        "till offline",
        make_receipt("R2", ["K-tea"]),
    ]
    first_batch = [
        (message_id, payload, NOON) for message_id, payload in enumerate(payloads, 1)
    ]
    second_batch = [
        (4, make_receipt("R1", ["other"]), NOON + DAY),
        (5, make_receipt("R2", ["K-hose"]), NOON - DAY),
    ]
    output_dir = tmp_path / "out"
    for load_index, feed in enumerate(
        [first_batch, first_batch + second_batch, second_batch]
    ):
        shop = write_shop(tmp_path / str(load_index), receipt_feed=feed, **CATALOGUE)
        outcomes = receipt_feed_ingest(spark, shop, str(output_dir))
    actual = dict(outcomes.select("message_id", "outcome").collect())
    assert actual == {
        1: "superseded",
        2: "malformed",
        3: "loaded",
        4: "loaded",
        5: "superseded",
    }
    tables = ReceiptTables(Location(spark, str(output_dir)))
    assert tables.messages.batches() == [0, 1]
    current_lines = spark.read.parquet(str(output_dir / "receipt_lines")).drop("batch")
    assert_same_rows(
        current_lines.collect(),
        [("R1", 1, "other", 1, None), ("R2", 1, "K-tea", 1, TEA)],
    )
    assert_same_rows(
        tables.quarantine.read().collect(), [(2, NOON, "till offline", "malformed")]
    )


def test_receipt_correction_rewrites_one_file_per_table_and_expires_old_files(
    spark, tmp_path
):
    def list_part_files(folder):
        return {file.name for file in tmp_path.glob(f"receipt_*/{folder}/part-*")}

    feed = [
        (message_id, make_receipt(f"R{message_id:03d}", ["K-tea"]), NOON)
        for message_id in range(200)
    ]
    for load_index in range(3):
        files_before = list_part_files(".")
        shop = write_shop(tmp_path / "in", receipt_feed=feed, **CATALOGUE)
        receipt_feed_ingest(spark, shop, str(tmp_path), part_receipts=40)
        assert (
            list_part_files("_held") == files_before - list_part_files(".")
            and len(list_part_files(".")) >= 10
        )
        assert (
            not load_index
            or len(list_part_files("_held"))
            == len(list_part_files(".") - files_before)
            == 2
        )
        feed = [
            (
                200 + load_index,
                make_receipt(f"R{load_index}50", ["K-hose", "K-lamp"]),
                NOON + DAY,
            )
        ]
    assert spark.read.parquet(str(tmp_path / "receipt_lines")).count() == 202


def test_streamed_correction_deletes_counts_that_drop_to_zero(spark, tmp_path):
    # The second payload is deliberately malformed.
    payloads = [
        make_receipt("R1", ["K-tea"]),
        "till offline",
        make_receipt("R1", ["K-hose"], payment="voucher"),
    ]
    feed = [
        (message_id, payload, NOON + message_id * DAY)
        for message_id, payload in enumerate(payloads)
    ]
    shop = write_shop(tmp_path / "in", receipt_feed=feed * 2, **CATALOGUE)
    counts = stream_receipt_payment_counts(spark, shop, str(tmp_path))
    assert_same_rows(counts.collect(), [("hoses", "voucher", 1, 1.0)])
    assert (
        spark.read.parquet(str(tmp_path / "counts"))
        .where("batch = 1 AND leaf = 'tea'")
        .count()
        == 1
    )
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "payload", "rejection"
    )
    assert_same_rows(quarantine.collect(), [("till offline", "malformed")])


def test_invalid_status_changes_are_quarantined_once(spark, tmp_path):
    changes = [
        (1, 1, "refunded", NOON, NOON),
        (2, 1, None, NOON + DAY, NOON),
        (3, 9, "paid", NOON, NOON),
    ]
    shop = write_shop(
        tmp_path / "in",
        order_headers=[header(1), header(2, status=None)],
        status_changes=changes * 2,
    )
    for _ in range(2):
        merged = order_status_merge(spark, shop, str(tmp_path), batches=1)
    assert_same_rows(merged.collect(), [(1, "refunded", NOON, 1), (2, None, None, 0)])
    quarantine = spark.read.parquet(str(tmp_path / "set_aside")).select(
        "change_id", "reason"
    )
    assert_same_rows(quarantine.collect(), [(2, "no_status"), (3, "unknown_order")])


def test_refresh_upserts_and_deletes_only_changed_itemsets(spark, tmp_path):
    shop = write_shop(
        tmp_path / "in",
        order_headers=[
            header(1, status="refunded"),
            header(2),
            header(3),
            header(4, status="line_refunded"),
        ],
        order_lines=lines(1, [TEA])
        + lines(2, [HOSE])
        + lines(3, [HOSE])
        + lines(4, [HONEY]),
        status_changes=[
            (order, order, "paid" if order == 1 else "refunded", NOON, NOON)
            for order in (1, 2, 3)
        ],
        **CATALOGUE,
    )
    for _ in range(2):
        refund_study_refresh(spark, shop, str(tmp_path))
    versions = spark.read.parquet(str(tmp_path / "refund_itemsets_versions"))
    initial, delta, rerun_delta = (
        dict(versions.where(f"batch = {batch}").drop("batch").collect())
        for batch in range(3)
    )
    unchanged = {
        "STATUS_line_refunded": 1,
        "honey": 1,
        "STATUS_line_refunded, honey": 1,
    }
    upserted = {"STATUS_refunded": 2, "hoses": 2, "STATUS_refunded, hoses": 2}
    assert (
        initial
        == {"STATUS_refunded": 1, "tea": 1, "STATUS_refunded, tea": 1} | unchanged
    )
    assert (delta, rerun_delta) == (
        upserted | {"tea": None, "STATUS_refunded, tea": None},
        {},
    )
    current = spark.read.parquet(str(tmp_path / "refund_itemsets")).drop("batch")
    assert_same_rows(current.collect(), (upserted | unchanged).items())
