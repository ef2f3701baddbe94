"""Check that Curveball resampling shuffles one row per basket, regardless of the number of rounds and blocks."""

from __future__ import annotations

from tests.support import assert_same_rows, recorded_tasks
from tillwise.operators import resampling
from tillwise.operators.baskets import Baskets
from tillwise.operators.resampling import CurveballChain


def test_baskets_are_shuffled_in_batches_and_counts_are_independent_of_partitioning(
    spark, tmp_path, monkeypatch
):
    baskets = Baskets.of(
        spark.range(6000).selectExpr("id", "array(id % 5, 5 + id % 7) AS items")
    )
    itemsets_df = spark.range(10).selectExpr("array(id % 5, 5 + id % 7) AS items")
    chain = CurveballChain(shuffles=6, deals=3, block_baskets=100, seed=0)
    with recorded_tasks(spark, tmp_path) as tasks:
        counts = chain.counts(baskets, "id", itemsets_df).collect()
    assert sum(task.rows_shuffled for task in tasks) < 1.5 * 6000 and len(counts) == 60
    monkeypatch.setattr(resampling, "LANE_BASKETS", 400)
    assert_same_rows(chain.counts(baskets, "id", itemsets_df).collect(), counts)
