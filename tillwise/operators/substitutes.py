"""Substitute detection: products that are bought with the same other products but rarely with each other.

Each product's co-occurrence profile is a sparse vector in one row. The profiles in a taxonomy leaf are hashed into
blocks of bounded size. Each pair of blocks forms a tile, whose cosine similarities are one matrix product. A tile
emits only the top k matches per product, so the full set of product pairs is never materialised as rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, greatest, lit, size

from tillwise.operators.baskets import Baskets
from tillwise.operators.ordering import top_k
from tillwise.operators.pairs import (
    symmetrise_pairs,
    frequent_items,
    frequent_pairs,
    with_item_columns,
)
from tillwise.operators.stored import checkpointed, store
from tillwise.session import task_count

# Target number of entries per block. Each profile counts as at least LEAST_ENTRIES, which bounds products per block.
BLOCK_ENTRIES = 1 << 21
LEAST_ENTRIES = 1 << 11
MATRIX_CELLS = 1 << 22
# Similarities that are equal to this many decimal places rank as ties.
RANKED_DECIMALS = 9

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_substitutes(
    baskets: Baskets, leaves: DataFrame, min_count: int, top: int
) -> DataFrame:
    """Return ``(a, b, freq, similarity, rank_no)`` for each item's ``top`` most similar items.

    Both items must occur in at least ``min_count`` baskets, share a leaf in ``leaves`` ``(item, leaf)``, and have
    a lift of at most 1. An item's profile holds its co-occurrence count with each item outside its leaf, divided
    by the square root of that other item's frequency. ``similarity`` is the cosine similarity of two profiles and
    must be positive. Ties are broken by ascending ``b``.
    """
    profiles = checkpointed(_cooccurrence_profiles(baskets, leaves, min_count))
    n_entries = F.sum(greatest(size("companions") + size("rivals"), lit(LEAST_ENTRIES)))
    block_counts = store(
        profiles.groupBy("leaf").agg(ceil(n_entries / BLOCK_ENTRIES).alias("blocks"))
    )
    tiles = (
        profiles.join(block_counts.lookup, "leaf")
        .selectExpr(
            "*",
            "pmod(hash(item), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) AS other",
        )
        .withColumn(
            "tile", expr("least(block, other) * blocks + greatest(block, other)")
        )
        .repartition(task_count(leaves.sparkSession), "leaf", "tile")
        .groupBy("leaf", "tile")
    )
    item_type = profiles.schema["item"].dataType.simpleString()
    schema = (
        f"a {item_type}, b {item_type}, freq bigint, similarity double, rounded double"
    )
    candidates = tiles.applyInArrow(lambda tile: _top_k_in_tile(tile, top), schema)
    return top_k(candidates, [desc("rounded"), "b"], top, by=["a"]).drop("rounded")


def _cooccurrence_profiles(
    baskets: Baskets, leaves: DataFrame, min_count: int
) -> DataFrame:
    """Return each ``(item, leaf)`` with its co-occurring items outside (``companions``) and in (``rivals``) the leaf."""
    items = store(frequent_items(baskets, lit(True)).frame.join(leaves, "item", "left"))
    pairs = symmetrise_pairs(
        with_item_columns(
            frequent_pairs(baskets, items, col("freq") >= 1), items, "freq", "leaf"
        )
    )
    lift_above_one = f"freq * {baskets.count}BD > cast(freq_a AS decimal(19)) * freq_b"
    feature_sql = "struct(b AS item, freq / sqrt(freq_b) AS weight)"
    sibling_sql = f"struct(b AS item, freq, {lift_above_one} AS attracts)"
    return (
        pairs.where(f"freq_a >= {min_count} AND leaf_a IS NOT NULL")
        .groupBy(col("a").alias("item"), col("leaf_a").alias("leaf"))
        .agg(
            expr(
                f"collect_list({feature_sql}) FILTER (WHERE leaf_a IS DISTINCT FROM leaf_b) AS companions"
            ),
            expr(
                f"collect_list({sibling_sql}) FILTER (WHERE leaf_a = leaf_b AND freq_b >= {min_count}) AS rivals"
            ),
        )
        .where("size(companions) > 0")
    )


def _top_k_in_tile(tile: pa.Table, top: int) -> pa.Table:
    (tile,) = tile.sort_by("item").combine_chunks().to_batches()
    block = tile["block"].to_numpy()
    other_block = tile["other"].to_numpy()
    left = tile.filter(block <= other_block)
    right = tile.filter(block >= other_block)
    similarity = _cosine_similarities(left["companions"], right["companions"])
    directions = [(left, right, similarity)] + [(right, left, similarity.T)] * int(
        block[0] != other_block[0]
    )
    return pa.concat_tables(_top_k_per_row(*direction, top) for direction in directions)


def _cosine_similarities(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise cosine similarities, multiplying only the features both sides share, in bounded chunks."""
    shared = np.intersect1d(*(side.flatten().field("item") for side in (left, right)))

    def to_normalised_coo(
        profiles: pa.ListArray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, feature, weight = map(
            np.array, (profiles.value_parent_indices(), *profiles.flatten().flatten())
        )
        is_shared = np.isin(feature, shared)
        norms = np.sqrt(np.bincount(row, weight**2))
        return (
            row[is_shared],
            np.searchsorted(shared, feature[is_shared]),
            (weight / norms[row])[is_shared],
        )

    chunk_size = max(MATRIX_CELLS // (len(left) + len(right)), 1)
    sides = [(len(side), *to_normalised_coo(side)) for side in (left, right)]
    result = np.zeros((len(left), len(right)))
    for start in range(0, len(shared), chunk_size):
        matrices = [
            np.zeros((side[0], min(chunk_size, len(shared) - start))) for side in sides
        ]
        for matrix, (_, row, column, weight) in zip(matrices, sides):
            in_chunk = (column >= start) & (column < start + chunk_size)
            matrix[row[in_chunk], column[in_chunk] - start] = weight[in_chunk]
        result += matrices[0] @ matrices[1].T
    return result


def _top_k_per_row(
    rows: pa.RecordBatch, columns: pa.RecordBatch, similarity: np.ndarray, top: int
) -> pa.Table:
    a_ids = np.array(rows["item"])
    b_ids = np.array(columns["item"])
    eligible = (similarity > 0) & (a_ids[:, None] != b_ids)
    counts = np.zeros(similarity.shape, np.int64)
    sibling_ids, freq, lift_above_one = map(
        np.array, rows["rivals"].flatten().flatten()
    )
    in_block = np.isin(sibling_ids, b_ids)
    indices = rows["rivals"].value_parent_indices().to_numpy()[
        in_block
    ], np.searchsorted(b_ids, sibling_ids[in_block])
    counts[indices] = freq[in_block]
    eligible[indices] &= ~lift_above_one[in_block]
    rounded = np.where(eligible, similarity.round(RANKED_DECIMALS), -1)
    np.put_along_axis(
        eligible, np.argsort(-rounded, kind="stable")[:, top:], False, axis=1
    )
    a, b = eligible.nonzero()
    return pa.table(
        {
            "a": a_ids[a],
            "b": b_ids[b],
            "freq": counts[a, b],
            "similarity": similarity[a, b],
            "rounded": rounded[a, b],
        }
    )
