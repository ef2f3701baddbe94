"""Group near-duplicate documents by min-max hashing (Ji, Li, Yan, Tian and Zhang 2013).

Each document is represented as a set of shingles: n-grams of whitespace-separated words, with A-Z lowercased.
The signature stores both the minimum and maximum hash under each permutation. Each matches between two sets with
probability equal to their Jaccard similarity, so only half as many permutations are needed as in plain MinHash.
Documents that match on a whole band share an LSH bucket and are then verified exactly against their words.

Candidate pairs are never materialised as rows. Documents are compared in bounded-size groups (tiles), and each
tile emits only a spanning forest of its matches.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from tillwise.llm.arrays import (
    GOLDEN,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    split_batches_by_text_size,
    text_slices,
    align_batches_to_groups,
)
from tillwise.llm.frames import row_key, scratch_table
from tillwise.llm.words import Words, ngram_hashes
from tillwise.operators.graph import connected_components
from tillwise.operators.stored import (
    MaterialisedFrame,
    checkpointed,
    store,
    tidy,
    written,
)
from tillwise.session import task_count

PERMUTATIONS_PER_BAND = 3
# Minimum weight of a document, in shingles. This also bounds the number of documents per tile.
MIN_WEIGHT = 1024
MATRIX_CELLS = 1 << 22
# Above this many non-core blocks in a pool, pruning candidates first is cheaper than comparing them all.
CROWDED_BLOCKS = 8
# Sentinel label in ``sides`` for nodes of a pool that are known not to match each other.
UNLINKED = -1
# A text compared with more blocks than this is replicated to their tiles by several tasks, one per lane of blocks.
BLOCKS_PER_LANE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no bucket. ``block_shingles`` is
    the block size used to split large buckets; it does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"unusable settings: {self}")

    @property
    def ratio(self) -> Fraction:
        """The decimal threshold as an exact fraction, for comparisons in integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold ** (2 * PERMUTATIONS_PER_BAND)
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )


@tidy
def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, key, n_shingles, component_id, kept)`` for every row; extra input columns are ignored.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` flags the rows with that id.
    A text shorter than a shingle counts as one shingle. Null, empty or blank texts have no shingles and match
    nothing, and long texts are never truncated. Duplicate rows get the same result. ``component_id`` is null only
    if every id in the group is null. Empty input returns no rows.
    """
    grouped = _group_duplicates(docs, similarity).withColumn(
        "component_id", col("keeper.doc_id")
    )
    return grouped.selectExpr(
        "key.doc_id",
        "key",
        "n_shingles",
        "component_id",
        "key.doc_id <=> component_id AS kept",
    )


@tidy
def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, even with duplicate rows or ids."""
    key_counts = (
        _group_duplicates(docs, similarity)
        .groupBy("key")
        .agg(count_if(col("key") == col("keeper")).alias("copies"))
    )
    duplicate_keys = store(key_counts.where("copies != 1"), most=F.max("copies"))
    flagged = docs.select(row_key().alias("key"), struct("*").alias("row")).join(
        duplicate_keys.lookup, "key", "left"
    )
    deduplicated = flagged.where("copies IS NULL").select("row")
    if duplicate_keys.stats["most"]:
        deduplicated = deduplicated.union(
            flagged.where("copies > 1").dropDuplicates(["key"]).select("row")
        )
    return deduplicated.select("row.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return one hash per distinct shingle of each text. Shingles with colliding hashes keep separate entries."""
    hash_sets = []
    for chunk in text_slices(texts):
        words = Words.of(texts[chunk], lower=True)
        word_hashes = words.hashes()
        shingle_hashes = ngram_hashes(word_hashes, shingle_words)
        for (start, end), codes in zip(
            pairwise(words.bounds.tolist()), shingle_codes(words, shingle_words)
        ):
            if end - start < shingle_words:
                hash_sets.append(ngram_hashes(word_hashes[start:end], end - start)[:1])
            else:
                order = np.argsort(codes)
                hash_sets.append(
                    shingle_hashes[start + order[run_bounds(codes[order])[:-1]]]
                )
    return hash_sets


def shingle_codes(words: Words, shingle_words: int) -> list[np.ndarray]:
    """Encode each text's shingles, in order, as integers that are collision-free within this call.

    Words are dictionary-encoded and used as the digits of the shingle's code. Partial codes are re-encoded before
    they would overflow 63 bits. Texts shorter than a shingle are padded with the digit 0.
    """
    encoded = words.strings().dictionary_encode()
    padded_lengths = np.maximum(words.counts, shingle_words)
    starts = lengths_to_offsets(padded_lengths)
    base = len(encoded.dictionary) + 1
    digits = np.zeros(starts[-1] + shingle_words, np.int64)
    digits[concat_ranges(starts[:-1], words.counts)] = encoded.indices.to_numpy() + 1
    codes, limit = digits[: starts[-1]], base
    for position in range(1, shingle_words):
        if limit * base >= 1 << 63:
            reencoded = pa.array(codes).dictionary_encode()
            codes, limit = reencoded.indices.to_numpy().astype(np.int64), len(
                reencoded.dictionary
            )
        codes, limit = codes * base + digits[position:][: len(codes)], limit * base
    shingle_counts = np.minimum(words.counts, padded_lengths - shingle_words + 1)
    return [
        codes[start : start + count]
        for start, count in zip(starts.tolist(), shingle_counts.tolist())
    ]


def min_max_signatures(
    hash_sets: list[np.ndarray], num_permutations: int
) -> np.ndarray:
    """Return the min and max permuted hashes, indexed by ``[set, permutation, 0 or 1]``. Empty sets get zeros."""
    sizes = np.array([len(hash_set) for hash_set in hash_sets])
    non_empty = sizes > 0
    starts = lengths_to_offsets(sizes)[:-1][non_empty]
    hashes = np.concatenate(hash_sets).astype(np.uint32)
    signatures = np.zeros((len(hash_sets), num_permutations, 2), np.uint32)
    constants = (
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN)
        .view(np.uint32)
        .reshape(-1, 2)
    )
    for i, (mask, multiplier) in enumerate(constants):
        permuted = (hashes ^ mask) * (multiplier | 1)
        signatures[non_empty, i, 0] = np.minimum.reduceat(permuted, starts)
        signatures[non_empty, i, 1] = np.maximum.reduceat(permuted, starts)
    return signatures


def _group_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(key, n_shingles, keeper)`` per row, where ``keeper`` is the key of the group's first document."""
    texts = docs.select(row_key().alias("key"), "text")
    signatures = texts.select("key", _compute_signature(similarity).alias("signature"))
    hashed_docs = written(
        signatures.select(
            "key", "signature.*", monotonically_increasing_id().alias("node")
        )
    )
    # Collapse all documents with identical word sequences into a single node.
    digest_nodes = store(
        hashed_docs.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"))
    )
    nodes = hashed_docs.join(digest_nodes.lookup.select("node"), "node")
    components = _find_connected_components(nodes, texts, similarity)

    digest_components = digest_nodes.frame.join(components.lookup, "node", "left")
    digest_components = store(
        digest_components.selectExpr("digest", "coalesce(component, node) AS component")
    )
    members = checkpointed(
        hashed_docs.join(digest_components.lookup, "digest").select(
            "key", "n_shingles", "component"
        )
    )
    first_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    canonical_keys = store(members.groupBy("component").agg(first_key.alias("keeper")))
    empty_docs = hashed_docs.where("n_shingles = 0").selectExpr(
        "key", "n_shingles", "key AS keeper"
    )
    return (
        members.join(canonical_keys.lookup, "component")
        .drop("component")
        .union(empty_docs)
    )


def _compute_signature(similarity: SimilarityConfig) -> Column:
    num_bands = similarity.bands

    def hash_texts(texts: pa.Array) -> pa.Array:
        hash_sets = shingle_sets(texts, similarity.shingle_words)
        signatures = min_max_signatures(
            hash_sets, num_bands * PERMUTATIONS_PER_BAND
        ).view(np.uint64)
        buckets = (
            mix64(signatures.reshape(-1, PERMUTATIONS_PER_BAND))
            .sum(axis=1)
            .view(np.int64)
        )
        words = Words.of(texts, lower=True)
        normalised = (
            pc.binary_join(to_list_array(words.strings(), words.counts), " ")
            .cast(pa.binary())
            .to_pylist()
        )
        columns = {
            "n_shingles": pa.array(
                [len(hash_set) for hash_set in hash_sets], pa.int64()
            ),
            "digest": pa.array(
                [hashlib.sha256(text).digest() for text in normalised], pa.binary()
            ),
            "buckets": to_list_array(buckets, np.full(len(hash_sets), num_bands)),
        }
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf("n_shingles long, digest binary, buckets array<long>")
    def min_max_hash(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [hash_texts(texts[chunk]) for chunk in text_slices(texts)]
        )

    return min_max_hash("text")


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> MaterialisedFrame:
    """Return ``(node, component)`` for matched nodes. Texts are fetched once, only for nodes that share a bucket."""
    weight = greatest("n_shingles", lit(MIN_WEIGHT)).alias("weight")
    entries = nodes.select("node", weight, explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pool"), F.count("*").alias("size")
    )
    with scratch_table(
        entries.join(store(buckets.where("size > 1").drop("size")).lookup, "bucket")
    ) as members:
        candidate_keys = store(
            nodes.join(members.select("node").distinct(), "node").select("node", "key")
        )
        with scratch_table(
            texts.join(candidate_keys.lookup, "key")
            .drop("key")
            .dropDuplicates(["node"])
        ) as candidates:
            return _resolve_bucket_components(members, candidates, similarity)


def _resolve_bucket_components(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> MaterialisedFrame:
    """Compute connected components in two passes that together cover every pair in a bucket.

    The first pass pools buckets with the same minimum node (the leader), splits each pool into blocks, and compares
    each block internally and against the leader. This resolves small buckets and large groups of true duplicates in
    linear time. The second pass exactly resolves the split buckets that still span several components.
    """
    non_leaders = (
        members.where("node != pool").select("pool", "node", "weight").distinct()
    )
    pools = store(
        non_leaders.groupBy("pool").agg(
            ceil(F.sum("weight") / similarity.block_shingles).alias("blocks")
        )
    )
    block_members = non_leaders.join(pools.lookup, "pool").selectExpr(
        "pool", "pmod(hash(pool, node), blocks) block", "node"
    )
    leaders = _explode_blocks(pools.frame, "blocks").selectExpr(
        "pool", "block", "pool AS node", "lane"
    )
    assignments = block_members.withColumn("lane", lit(0)).union(leaders)
    tiles = assignments.selectExpr("xxhash64(pool, block) AS tile", "node", "lane")
    edges = _confirmed_links(tiles, candidates, similarity)
    components = store(connected_components(edges).toDF("node", "component"))

    split_members = members.join(pools.where(col("blocks") > 1).lookup, "pool").join(
        components.lookup, "node", "left"
    )
    split_members = split_members.selectExpr(
        "bucket", "node", "weight", "coalesce(component, node) AS component"
    )
    component_bounds = split_members.groupBy("bucket").agg(
        F.min("component").alias("pool"), F.max("component").alias("highest")
    )
    unresolved_buckets = store(component_bounds.where("pool < highest").drop("highest"))
    if not unresolved_buckets.rows:
        return components
    unresolved_members = checkpointed(
        split_members.join(unresolved_buckets.lookup, "bucket")
        .drop("bucket")
        .distinct()
    )
    tiles = _build_cross_block_tiles(
        unresolved_members.withColumn("sides", array("component")),
        candidates,
        similarity,
    )
    known_edges = components.frame.where("component < node").select("component", "node")
    edges = _confirmed_links(tiles, candidates, similarity).union(known_edges)
    return store(connected_components(edges).toDF("node", "component"))


def _build_cross_block_tiles(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(tile, node, lane)`` rows pairing each non-core block with every other block in its pool.

    Nodes that share a label in ``sides`` need not be compared. The side with the largest total weight is the
    pool's core, and the remaining nodes are split into ``stray_blocks`` non-core blocks.
    """
    pools = _find_pool_cores(members, similarity)
    if (pools.stats["most"] or 0) > CROWDED_BLOCKS:
        large_pools = pools.where(col("stray_blocks") > CROWDED_BLOCKS).lookup
        pruned = _prune_by_shingle_overlap(
            members.join(large_pools, "pool", "left_semi"), candidates, similarity
        )
        members = checkpointed(
            members.join(large_pools, "pool", "left_anti").unionByName(pruned)
        )
        pools = _find_pool_cores(members, similarity)
    flagged = members.join(pools.lookup, "pool").withColumn(
        "in_core", array_contains("sides", col("core"))
    )
    own_block = expr(
        "if(in_core, stray_blocks + pmod(hash(node), core_blocks), pmod(hash(node), stray_blocks))"
    )
    block_pairs = _explode_blocks(
        flagged.withColumn("own", own_block),
        "stray_blocks + if(in_core, 0, core_blocks)",
    )
    return block_pairs.where("own != block").selectExpr(
        "xxhash64(pool, least(own, block), greatest(own, block)) AS tile",
        "node",
        "lane",
    )


def _explode_blocks(rows: DataFrame, count_expr: str) -> DataFrame:
    """Emit each row once per ``block`` index below ``count_expr``. A ``lane`` is identified by its first block."""
    lanes = rows.selectExpr(
        "*", f"explode(sequence(0L, {count_expr} - 1, {BLOCKS_PER_LANE}L)) AS lane"
    )
    return lanes.selectExpr(
        "*",
        f"explode(sequence(lane, least(lane + {BLOCKS_PER_LANE}, {count_expr}) - 1)) AS block",
    )


def _find_pool_cores(
    members: DataFrame, similarity: SimilarityConfig
) -> MaterialisedFrame:
    """Return ``(pool, core, core_blocks, stray_blocks)`` for pools that have non-core nodes."""
    sides = members.select(
        "pool", "weight", posexplode("sides").alias("place", "side")
    ).groupBy("pool", "side")
    weights = sides.agg(
        F.sum("weight").alias("weight"),
        expr("sum(if(place = 0, weight, 0)) AS counted_once"),
    )
    pools = weights.groupBy("pool").agg(
        max_by("side", struct("weight", "side")).alias("core"),
        ceil(F.max("weight") / similarity.block_shingles).alias("core_blocks"),
        ceil(
            (F.sum("counted_once") - F.max("weight")) / similarity.block_shingles
        ).alias("stray_blocks"),
    )
    return store(pools.where("stray_blocks > 0"), most=F.max("stray_blocks"))


def _prune_by_shingle_overlap(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune candidates losslessly in linear time, by the fraction of their shingles found in other components.

    At threshold ``t``, both documents in a match need a fraction of ``t``, and the smaller needs ``2t / (1 + t)``.
    Pages that only share a template or a long passage fall below these bounds, regardless of how many there are.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            hash_sets = shingle_sets(batch["text"], similarity.shingle_words)
            shingle_lists = to_list_array(
                np.concatenate(hash_sets).view(np.int64),
                np.array([len(hash_set) for hash_set in hash_sets]),
            )
            yield batch.drop_columns("text").append_column("shingles", shingle_lists)

    member_texts = candidates.join(
        store(members.select("node", "component").distinct()).lookup, "node"
    )
    node_shingles = written(
        member_texts.mapInArrow(
            extract_shingles, "node long, component long, shingles array<long>"
        )
    )
    shingles = node_shingles.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(expr("min(component) < max(component) AS crosses"))
        .where("crosses")
    )
    overlap_counts = (
        shingles.join(store(shared_shingles).lookup, "shingle", "left_semi")
        .groupBy("node", "size")
        .count()
    )
    eligible = store(
        overlap_counts.where(f"count * {denominator} >= size * {numerator}")
    )
    sides_expr = f"if(count * {denominator + numerator} >= size * {2 * numerator}, sides, array_append(sides, {UNLINKED}L))"
    return (
        members.join(eligible.lookup, "node")
        .withColumn("sides", expr(sides_expr))
        .drop("size", "count")
    )


def _confirmed_links(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)``, ``a < b``, spanning each tile's components under exact Jaccard similarity."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "tile"):
            node_ids = batch["node"].to_numpy()
            root_ids = node_ids.copy()
            for start, end in pairwise(run_bounds(batch["tile"].to_numpy())):
                codes = shingle_codes(
                    Words.of(batch["text"][start:end], lower=True),
                    similarity.shingle_words,
                )
                code_sets = [
                    sorted_codes[run_bounds(sorted_codes)[:-1]]
                    for sorted_codes in map(np.sort, codes)
                ]
                root_ids[start:end] = node_ids[
                    start
                    + _label_components(
                        _find_similar_pairs(code_sets, similarity.ratio)
                    )
                ]
            yield pa.record_batch({"a": root_ids, "b": node_ids}).filter(
                root_ids < node_ids
            )

    partitioned = _tile_texts(tiles, candidates).repartition("tile")
    return partitioned.sortWithinPartitions("tile", "node").mapInArrow(
        verify_tiles, "a long, b long"
    )


def _tile_texts(tiles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(tile, node, text)``, spreading the replication of high-fan-out texts across tasks to avoid skew."""
    node_tiles = store(
        tiles.groupBy("node", "lane").agg(collect_list("tile").alias("tiles")),
        last_lane=F.max("lane"),
    )
    texts = candidates.join(node_tiles.lookup, "node")
    if node_tiles.stats["last_lane"]:
        extra_lanes = texts.where("lane > 0").repartition(
            task_count(texts.sparkSession), "node", "lane"
        )
        texts = texts.where("lane = 0").union(extra_lanes)
    return texts.select(explode("tiles").alias("tile"), "node", "text")


def _find_similar_pairs(code_sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return a mask of the pairs that meet the Jaccard threshold. Only shared shingles enter the matrix product."""
    sizes = np.array([len(code_set) for code_set in code_sets])
    codes = np.concatenate(code_sets)
    order = np.argsort(codes, kind="stable")
    doc_freqs = np.diff(run_bounds(codes[order]))
    set_indices = np.repeat(np.arange(len(code_sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    chunk_size = MATRIX_CELLS // len(code_sets)
    intersections = np.zeros((len(code_sets), len(code_sets)), np.int64)
    for start in range(0, len(doc_freqs), chunk_size):
        freqs = doc_freqs[start : start + chunk_size]
        incidence = np.zeros((len(code_sets), len(freqs)), np.float32)
        incidence[
            set_indices[offsets[start] : offsets[start + len(freqs)]],
            np.repeat(np.arange(len(freqs)), freqs),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = (adjacency & ~np.eye(len(adjacency), dtype=bool)).any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
