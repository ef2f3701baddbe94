"""Closed itemset mining for a small vocabulary, such as a taxonomy, where a basket fits in a 64-bit mask.

An itemset's closure is the intersection of its baskets, i.e. the ``bit_and`` aggregate of their masks. It is computed
in the same pass as the itemset's count, so no pairs are counted and each search level shuffles only its aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, col, explode, expr, sort_array, transform

from tillwise.functions.literals import Vocabulary
from tillwise.operators.baskets import Baskets
from tillwise.operators.itemsets import union_all
from tillwise.operators.stored import (
    MaterialisedFrame,
    checkpointed,
    repartition_for_compute,
    store,
    written,
)

# Leave the sign bit unused so that a later item always has a larger bit value.
MAX_MASKED_ITEMS = 63
# Each level re-traverses the search tree. Materialise basket positions after this many levels to keep query plans small.
LEVELS_PER_WALK = 6


def closed_by_masks(
    baskets: Baskets, items: MaterialisedFrame, threshold: int
) -> Iterator[DataFrame]:
    """Yield closed itemsets as ``(items, freq)``, level by level, over at most ``MAX_MASKED_ITEMS`` frequent ``items``.

    Bits are assigned in ascending frequency order. A closed itemset (``node``) is extended only by items after its
    ``last`` extension. A closure that adds an earlier item belongs to another branch, so each is generated once.
    """
    sorted_items = sorted(items.frame.select("freq", "item").collect())
    vocabulary = Vocabulary(
        [row.item for row in sorted_items], dict(items.frame.dtypes)["item"]
    )
    frontier = checkpointed(_encode_root_baskets(baskets, vocabulary))
    levels = []
    while True:
        candidates = _explode_extensions(_traverse_levels(frontier, levels)).groupBy(
            "node", "bit"
        )
        closures = candidates.agg(
            bit_and("mask").alias("closure"), F.sum("freq").alias("freq")
        )
        level = store(
            closures.where(col("freq") >= threshold).where(
                "(closure ^ node) & (bit - 1) = 0"
            )
        )
        yield level.frame.select(
            _decode_mask("closure", vocabulary).alias("items"), "freq"
        )
        if not level.rows:
            return
        levels.append(level)
        if len(levels) == LEVELS_PER_WALK:
            frontier = written(
                repartition_for_compute(_traverse_levels(frontier, levels))
            )
            levels = []


def _encode_root_baskets(baskets: Baskets, vocabulary: Vocabulary) -> DataFrame:
    """Encode each basket's frequent items as ``bits`` and a combined ``mask``, at the root node (the empty itemset)."""
    return (
        baskets.frame.select(vocabulary.codes("items").alias("codes"), "freq")
        .selectExpr("transform(codes, code -> shiftleft(1L, code - 1)) AS bits", "freq")
        .selectExpr(
            "*",
            "aggregate(bits, 0L, (mask, bit) -> mask | bit) AS mask",
            "0L AS node",
            "0L AS last",
        )
    )


def _explode_extensions(frontier: DataFrame) -> DataFrame:
    """Explode each basket into one row per ``bit`` that can extend its node."""
    return frontier.withColumn("bit", explode("bits")).where(
        "bit > last AND bit & node = 0"
    )


def _traverse_levels(
    frontier: DataFrame, levels: Sequence[MaterialisedFrame]
) -> DataFrame:
    """Advance each basket to every last-level itemset it contains. All steps join the same lookup table."""
    if not levels:
        return frontier
    total_rows = sum(level.rows for level in levels)
    total_size = sum(level.size for level in levels)
    edges = MaterialisedFrame(
        union_all(level.frame.drop("freq") for level in levels),
        total_rows,
        total_size,
        {},
    ).lookup

    def descend_level(parents: DataFrame, _: MaterialisedFrame) -> DataFrame:
        children = _explode_extensions(parents).join(edges, ["node", "bit"])
        return children.selectExpr(
            "bits", "freq", "mask", "closure AS node", "bit AS last"
        )

    return reduce(descend_level, levels, frontier)


def _decode_mask(mask_col: str, vocabulary: Vocabulary) -> Column:
    codes = expr(
        f"filter(sequence(1, {MAX_MASKED_ITEMS}), code -> bit_get({mask_col}, code - 1) = 1)"
    )
    return sort_array(transform(codes, vocabulary.name))
