"""Shopping trip segmentation: k-means over baskets encoded as binary vectors.

MLlib's k-means uses a random initialisation that depends on the partitioning. This version uses a fixed
initialisation and integer sums, so the segments are deterministic. Items must come from a small vocabulary
such as a taxonomy, because the centroids (one share per segment and item) are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_min,
    array_position,
    coalesce,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    struct,
    try_element_at,
    when,
    zip_with,
)

from tillwise.functions.literals import typed_literal
from tillwise.operators.baskets import Baskets
from tillwise.operators.pairs import frequent_items


@dataclass(frozen=True)
class SegmentModel:
    """K-means centroids: ``shares[item][segment]`` is the fraction of a segment's baskets that contain the item."""

    shares: dict[str, list[float]]

    @classmethod
    def fit(cls, baskets: Baskets, k: int, max_iterations: int) -> SegmentModel:
        """Seed one segment for each of the ``k - 1`` most frequent items and one for the rest, then iterate."""
        top_items = (
            frequent_items(baskets, lit(True))
            .frame.orderBy(desc("freq"), "item")
            .take(k - 1)
        )
        seed_segments = (
            when(array_contains("items", row.item), index)
            for index, row in enumerate(top_items)
        )
        model = cls._centred_on(baskets, coalesce(*seed_segments, lit(k - 1)))
        for _ in range(max_iterations):
            model, previous_model = cls._centred_on(baskets, model.nearest()), model
            if model == previous_model:
                break
        return model

    def nearest(self) -> Column:
        """Return the segment whose centroid is closest to ``items``, ignoring out-of-vocabulary items."""
        shares = typed_literal(self.shares, "map<string, array<double>>")
        squared_norms = [
            sum(share * share for share in centroid)
            for centroid in zip(*self.shares.values())
        ]
        # Squared distance to each centroid, omitting the basket size term, which is the same for all centroids.
        return aggregate(
            "items",
            typed_literal(squared_norms, "array<double>"),
            lambda acc, item: coalesce(
                zip_with(
                    acc,
                    try_element_at(shares, item),
                    lambda total, share: total - 2 * share,
                ),
                acc,
            ),
            lambda distances: array_position(distances, array_min(distances)).cast(
                "int"
            )
            - 1,
        )

    @classmethod
    def _centred_on(cls, baskets: Baskets, segment: Column) -> SegmentModel:
        rows = describe_segments(baskets.frame.withColumn("segment", segment)).collect()
        segments = sorted({row.segment for row in rows})
        shares = {
            item: [0.0] * len(segments) for item in sorted({row.item for row in rows})
        }
        for row in rows:
            shares[row.item][segments.index(row.segment)] = row.share
        return cls(shares)


def describe_segments(baskets: DataFrame) -> DataFrame:
    """Aggregate weighted baskets ``(segment, items, freq)`` into ``(segment, n_baskets, item, share)``."""
    counts = (
        baskets.select(
            "segment", "freq", explode(array_append("items", lit(None))).alias("item")
        )
        .groupBy("segment", "item")
        .agg(F.sum("freq").alias("freq"))
    )
    # Every basket has a null sentinel item, so a segment's maximum count is its size.
    segments = counts.groupBy("segment").agg(
        F.max("freq").alias("n_baskets"),
        collect_list(struct("item", "freq")).alias("cells"),
    )
    segment_items = segments.select("segment", "n_baskets", inline("cells")).dropna(
        subset="item"
    )
    return segment_items.selectExpr(
        "segment", "n_baskets", "item", "freq / n_baskets AS share"
    )
