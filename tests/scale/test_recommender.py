"""Check that the recommender keeps partition sizes bounded as the number of shoppers grows."""

from __future__ import annotations

from tests.support import assert_same_rows, get_max_partition_size
from tillwise.models.associations import AssociationModel
from tillwise.operators import stored


def test_scoring_partition_size_is_bounded(spark, monkeypatch):
    rules_df = spark.range(200).selectExpr(
        "id div 20 AS item", "10 + id AS suggestion", "1 / (2 + id) AS score"
    )
    popularity_df = spark.range(210).selectExpr(
        "id AS suggestion", "id + 1 AS rank_no", "1 / (9 + id) AS score"
    )
    model = AssociationModel(rules_df, popularity_df)
    items_df = spark.range(1000).selectExpr(
        "id AS card", "id % 10 AS item", "1 AS weight"
    )
    expected = model.suggest(items_df, "card", 3).collect()
    monkeypatch.setattr(stored, "ROWS_PER_TASK", 1000)
    actual_df = model.suggest(items_df, "card", 3)
    # Each card produces 25 candidate scores, so a partition fits about 40 cards.
    assert get_max_partition_size(actual_df) <= 3 * 2 * 40 and len(expected) == 3000
    assert_same_rows(actual_df.collect(), expected)
