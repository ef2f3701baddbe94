"""Check that Naive Bayes prediction keeps partition sizes bounded as the number of baskets grows."""

from __future__ import annotations

from tests.support import get_max_partition_size
from tillwise.models import classifier
from tillwise.models.classifier import NaiveBayes
from tillwise.operators import stored


def test_scoring_partition_size_is_bounded(spark, monkeypatch):
    def spy_store(df, **stats):
        stored_results.append(stored.store(df, **stats))
        return stored_results[-1]

    stored_results = []
    model = NaiveBayes.fit(
        spark.range(10).selectExpr("array(id) AS items", "id AS label", "5L AS freq")
    )
    monkeypatch.setattr(stored, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(classifier, "store", spy_store)
    rows = model.predict(
        spark.range(1000).selectExpr("id", "array(id % 10, 10 + id) AS items")
    ).collect()
    assert sorted((row.id, row.predicted) for row in rows) == [
        (basket_id, basket_id % 10) for basket_id in range(1000)
    ]
    # With ten labels, a partition fits about 40 baskets.
    assert get_max_partition_size(stored_results[-1].frame) <= 2 * 40
