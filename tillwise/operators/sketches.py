"""Approximate pair mining that uses compact sketches instead of a counter for every observed pair."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    pmod,
    size,
    sort_array,
)

from tillwise.functions.measures import count_threshold
from tillwise.functions.statistics import uniform
from tillwise.operators.baskets import Baskets
from tillwise.operators.pairs import (
    all_pairs,
    frequent_items,
    frequent_pairs,
    with_item_columns,
)
from tillwise.operators.subsets import count_candidates

# A frequent-items sketch with m counters overestimates by at most this factor times the stream length / m,
# excluding the heaviest entries, which take one counter each (Anderson et al. 2017).
SKETCH_ERROR_FACTOR = 3.5
SKETCH_COUNTERS = 2048
# Headroom for unevenly loaded shards; the probability of exceeding it is below 1e-18.
SHARD_HEADROOM = 1.5
# Sketches are sized so that a similar pair averages EXPECTED_COLLISIONS; a candidate needs MIN_COLLISIONS.
EXPECTED_COLLISIONS = 12
MIN_COLLISIONS = 3


def heavy_hitter_pairs(
    baskets: Baskets, min_support: float, max_error: float
) -> DataFrame:
    """Return ``(a, b, estimate)`` for all integer item pairs meeting ``min_support``, with possible false positives.

    Estimates never undercount, and overcount by at most ``max_error`` times the basket count. Pairs are sharded
    by hash across fixed-size mergeable sketches. The shard count depends on ``max_error`` and the mean number of
    pairs per basket, so it does not grow with the basket count. The baskets must be unweighted.
    """
    min_count = count_threshold(min_support, baskets.count)
    items = frequent_items(baskets, col("freq") >= min_count)
    exploded = baskets.frame.select("row", explode("items").alias("item")).join(
        items.lookup, "item", "left_semi"
    )
    n_pairs = (
        exploded.groupBy("row")
        .count()
        .agg(expr("sum(count * (count - 1) / 2)"))
        .first()[0]
        or 0
    )
    n_counters = (
        SHARD_HEADROOM
        * SKETCH_ERROR_FACTOR
        * n_pairs
        / max(max_error * baskets.count, 1)
    )
    return (
        all_pairs(baskets, items)
        .groupBy(
            pmod(F.hash("a", "b"), lit(max(math.ceil(n_counters / SKETCH_COUNTERS), 1)))
        )
        .agg(
            expr(
                f"approx_top_k(concat_ws(' ', a, b), {SKETCH_COUNTERS}, {SKETCH_COUNTERS}) AS heaviest"
            )
        )
        .select(inline("heaviest"))
        .where(col("count") >= min_count)
        .selectExpr("cast(split(item, ' ') AS array<bigint>) AS pair", "count")
        .selectExpr("pair[0] AS a", "pair[1] AS b", "count AS estimate")
    )


def similar_pairs(
    baskets: Baskets, key: str, min_jaccard: float, min_count: int
) -> DataFrame:
    """Return ``(a, b, freq, jaccard)``, with exact values, for nearly all item pairs meeting ``min_jaccard``.

    Each item's sketch samples its lowest-hash baskets, a few dozen regardless of item frequency (Cohen et al.
    2001). Similar items share many sampled baskets, so only pairs that collide in the sketches are counted
    exactly. The false negative rate is below 1 in 1,900 at the threshold, and far lower for more similar pairs.
    """
    items = frequent_items(baskets, col("freq") >= min_count)
    sample_rate = EXPECTED_COLLISIONS / min_jaccard / col("freq")
    sketches = (
        baskets.frame.select(key, explode("items").alias("item"))
        .join(items.lookup, "item")
        .where(uniform(key) < sample_rate)
        .groupBy(key)
        .agg(sort_array(collect_list("item")).alias("items"))
        .where(size("items") > 1)
    )
    min_overlap = next(
        n for n in range(1, min_count + 1) if n / (2 * min_count - n) >= min_jaccard
    )
    candidates = frequent_pairs(
        Baskets.of(sketches), items, col("freq") >= min(MIN_COLLISIONS, min_overlap)
    )
    counts = count_candidates(
        baskets, candidates.select(array("a", "b").alias("items")), max_length=2
    )
    return (
        with_item_columns(
            counts.selectExpr("items[0] AS a", "get(items, 1) AS b", "freq"),
            items,
            "freq",
        )
        .selectExpr("a", "b", "freq", "freq / (freq_a + freq_b - freq) AS jaccard")
        .where(col("jaccard") >= min_jaccard)
    )
