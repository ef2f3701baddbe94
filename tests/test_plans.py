"""Tests for the query plan and execution properties that jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import array, lit, repeat, udf

from tests.shops import DAY, NOON, TICK
from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    create_dataframe,
    overridden,
)
from tillwise.operators.baskets import Baskets
from tillwise.operators.stored import BROADCAST_SETTING, store, tidy, written
from tillwise.plans.cross_selling import emerging_product_pairs
from tillwise.plans.shop import Shop
from tillwise.plans.studies import refund_study
from tillwise.plans.trends import top_growing_products
from tillwise.sources.batch_tables import COMPACTION_THRESHOLD, EventLedger
from tillwise.sources.files import Location


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_order_lines_are_column_pruned_and_partially_aggregated_before_single_shuffle(
    spark, small_shop, plan_of
):
    shop = Shop(spark, small_shop)
    plan = plan_of(shop.catalogue.baskets(shop.table("order_lines"), "order_id").frame)
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    assert "partial_bit_or" in plan
    assert len(re.findall(r"\) Exchange\n", plan)) == 1


@pytest.fixture
def steps_of(spark, small_shop, plan_of, monkeypatch):
    """Return a function that captures the query plans of a job's checkpoints and final result."""

    def capture_plans(job) -> list[str]:
        plans, df_class = [], type(spark.range(0))
        checkpoint = df_class.checkpoint
        monkeypatch.setattr(
            df_class,
            "checkpoint",
            lambda df: plans.append(plan_of(df)) or checkpoint(df),
        )
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plans.append(plan_of(job(spark, small_shop)))
        return plans

    return capture_plans


def test_status_filter_is_pushed_down_to_header_scan(steps_of):
    plans = "".join(steps_of(refund_study))
    assert "In(status, [line_refunded,refunded])" in plans
    assert "ReadSchema: struct<order_id:bigint,status:string>" in plans


@pytest.mark.parametrize("job", [top_growing_products, emerging_product_pairs])
def test_two_year_date_filter_is_pushed_down_to_header_scan(steps_of, job):
    scans = re.findall(r"order_headers.parquet\]\n(.*)", "".join(steps_of(job)))
    assert scans and all(
        "GreaterThanOrEqual(order_date," in scan and "LessThan(order_date," in scan
        for scan in scans
    )


@pytest.mark.parametrize(
    "job", [top_growing_products, emerging_product_pairs, refund_study]
)
def test_order_lines_are_filtered_to_selected_orders_before_shuffle(steps_of, job):
    plans = [plan for plan in steps_of(job) if "order_lines.parquet" in plan]
    for plan in plans:
        pre_shuffle_plan = plan.split("order_lines.parquet")[1].split(") Exchange\n")[0]
        assert (
            "GreaterThanOrEqual(order_id," in pre_shuffle_plan
            and "LeftSemi" in pre_shuffle_plan
        )
    assert plans


def test_stored_dataframe_is_broadcast_only_below_threshold(spark, plan_of):
    def get_join_plan(text_length: int) -> str:
        stored = store(
            spark.range(10).withColumn("texts", array(repeat(lit("x"), text_length)))
        )
        return plan_of(spark.range(100).join(stored.lookup, "id"))

    with overridden(spark, {BROADCAST_SETTING: "5000"}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "BroadcastHashJoin" not in get_join_plan(1000)


def test_task_retries_do_not_double_count_rows(spark):
    @udf("boolean")
    def fail_on_first_attempt(row_id):
        if row_id % 1000 == 900 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")
        return True

    df = spark.range(0, 4000, numPartitions=4).where(fail_on_first_attempt("id"))
    baskets = Baskets.of(df.selectExpr("array(id % 2) AS items"))
    assert baskets.count == baskets.frame.select("row").distinct().count() == 4000


def test_deduplication_limits_ledger_scan_to_batch_time_range(spark, tmp_path, plan_of):
    schema = "id bigint, received_at timestamp_ntz"
    ledger = EventLedger(Location(spark, str(tmp_path)), schema, "id")
    ledger.admit(create_dataframe(spark, [(1, NOON - DAY), (2, NOON)], schema), 0)
    unseen_df = ledger.unseen(
        create_dataframe(spark, [(2, NOON), (3, NOON + TICK), (3, NOON + TICK)], schema)
    )
    assert "GreaterThanOrEqual(received_at,2023-06-01T12:00)" in plan_of(unseen_df)
    assert_same_rows(unseen_df.collect(), [(3, NOON + TICK)])


def test_late_row_does_not_trigger_full_ledger_scan(spark, tmp_path):
    schema = "id bigint, received_at timestamp_ntz"
    ledger = EventLedger(Location(spark, str(tmp_path)), schema, "id")
    events = [
        (1000 * batch, NOON + batch * DAY) for batch in range(COMPACTION_THRESHOLD)
    ]
    for batch, event in enumerate(events):
        ledger.write(create_dataframe(spark, [event], schema), batch)
    for column in ("id", "received_at"):
        scanned_df = ledger.near(
            create_dataframe(spark, [events[0], events[-1]], schema), column
        )
        assert sorted(row.batch for row in scanned_df.collect()) == [
            0,
            COMPACTION_THRESHOLD - 1,
        ]
        assert ledger.near(create_dataframe(spark, [], schema), column).collect() == []


def test_tidy_deletes_intermediate_tables_not_read_by_result(spark, tmp_path):
    @tidy
    def double_ids(df):
        return written(written(df).selectExpr("2 * id AS id"))

    @tidy
    def write_then_fail():
        double_ids(spark.range(3))
        raise SimulatedFailure

    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            result_df = tidy(lambda: double_ids(double_ids(spark.range(3))))()
            with pytest.raises(SimulatedFailure):
                write_then_fail()
    assert len(list(tmp_path.glob("step-*"))) == 1 and sorted(result_df.collect()) == [
        (0,),
        (4,),
        (8,),
    ]
