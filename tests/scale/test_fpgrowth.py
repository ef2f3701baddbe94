"""Check that MLlib FP-Growth processes every basket without skewing shuffle reads toward one task."""

from __future__ import annotations

import random

from tests.support import count_itemsets, create_dataframe, recorded_tasks
from tillwise.operators.itemsets import fpgrowth_itemsets


def test_fp_tree_shuffle_reads_are_not_skewed(spark, tmp_path):
    rng = random.Random(0)
    baskets = [sorted(rng.sample(range(30), 6)) for _ in range(700)] * 2 + [
        [0, 1]
    ] * 100
    baskets_df = create_dataframe(
        spark, [(basket,) for basket in baskets], "items array<bigint>"
    ).coalesce(2)
    with recorded_tasks(spark, tmp_path) as tasks:
        actual = {
            tuple(row["items"]): row.freq
            for row in fpgrowth_itemsets(baskets_df, 0.04).collect()
        }
    assert actual == {
        itemset: count
        for itemset, count in count_itemsets(baskets, 6).items()
        if count >= 60
    }
    assert (
        max(task.bytes_read for task in tasks)
        < sum(task.bytes_read for task in tasks) / 4
    )
