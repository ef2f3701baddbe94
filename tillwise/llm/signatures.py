"""Bit-sliced Bloom signatures for documents (Goodwin et al. 2017) and the score upper bounds derived from them.

A document's signature is a Bloom filter with one key per term and per frequency *tier* that the term reaches.
Documents with the same filter width form a block, which is stored transposed: a *slice* holds one bit position
across all documents in the block. ANDing a key's slices yields a bitmap of the documents that may contain it.
The bitmap can have false positives but no false negatives, so sums over such bitmaps are upper bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import (
    GOLDEN,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from tillwise.llm.words import ALPHANUMERIC, Words

# Minimum term frequency for each tier.
TERM_FREQUENCY_TIERS = np.array([1, 2, 3, 4, 6, 9, 14, 24, 48, 128])
BITS_PER_KEY = 12
NUM_PROBES = 4
MIN_FILTER_WIDTH = 64
TERMS_PER_PRODUCT = 256


@dataclass(frozen=True)
class TermCounts:
    """Term frequencies for a batch: distinct ``terms``, their ``hashes`` and sparse ``(text, term, count)`` entries."""

    terms: pa.Array
    hashes: np.ndarray
    lengths: np.ndarray
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        """Count terms per text. A term is a run of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased."""
        words = Words.of(texts, ALPHANUMERIC, lower=True)
        encoded = words.strings().dictionary_encode()
        packed_pairs = np.sort(
            np.repeat(np.arange(len(texts)), words.counts) << 32
            | encoded.indices.to_numpy()
        )
        runs = run_bounds(packed_pairs)
        text_idx, term_idx = np.divmod(packed_pairs[runs[:-1]], 1 << 32)
        return cls(
            encoded.dictionary,
            term_hashes(encoded.dictionary),
            words.counts,
            text_idx,
            term_idx,
            np.diff(runs),
        )


def term_hashes(terms: pa.Array) -> np.ndarray:
    return Words.of(terms).hashes()


def document_signatures(counts: TermCounts) -> list[np.ndarray]:
    """Return each text's Bloom filter as bytes, sized at ``BITS_PER_KEY`` and rounded up to a power of two."""
    num_tiers = np.searchsorted(TERM_FREQUENCY_TIERS, counts.count, "right")
    text_idx = np.repeat(counts.text, num_tiers)
    tier = concat_ranges(np.zeros_like(num_tiers), num_tiers)
    required_bits = np.maximum(
        BITS_PER_KEY * np.bincount(text_idx, minlength=len(counts.lengths)),
        MIN_FILTER_WIDTH,
    )
    widths = 1 << np.ceil(np.log2(required_bits)).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    bits = np.zeros(offsets[-1], bool)
    filter_starts = offsets[text_idx]
    for positions in _probe_positions(
        np.repeat(counts.hashes[counts.term], num_tiers), tier, widths[text_idx]
    ):
        bits[filter_starts + positions] = True
    return [
        signature.copy()
        for signature in np.split(np.packbits(bits), offsets[1:-1] // 8)
    ]


def to_bit_slices(signatures: list[np.ndarray]) -> bytes:
    """Transpose equal-width Bloom filters into bit slices, each padded to a byte boundary."""
    return np.packbits(np.unpackbits(np.stack(signatures), axis=1), axis=0).T.tobytes()


def score_upper_bounds(
    block: bytes,
    hashes: np.ndarray,
    weights: np.ndarray,
    query: np.ndarray,
    num_queries: int,
    gains: np.ndarray,
) -> np.ndarray:
    """Return a ``[query, document]`` matrix of score upper bounds: weighted sums of the query terms' bitmaps.

    ``hashes``, ``weights`` and ``query`` (sorted ascending) have one entry per query term.
    ``gains[tier, document]`` is the maximum score increase when a term of weight 1 reaches that tier.
    """
    num_docs = gains.shape[1]
    slices = np.frombuffer(block, np.uint8).reshape(-1, (num_docs + 7) // 8)
    bounds = np.zeros((num_queries, num_docs), np.int64)
    bitmaps = np.full((len(hashes), slices.shape[1]), 255, np.uint8)
    for tier, gain in enumerate(gains):
        for positions in _probe_positions(hashes, np.array([tier]), len(slices)):
            bitmaps &= slices[positions]
        has_match = bitmaps.any(axis=1)
        bitmaps, hashes, weights, query = (
            bitmaps[has_match],
            hashes[has_match],
            weights[has_match],
            query[has_match],
        )
        for batch in (
            slice(start, start + TERMS_PER_PRODUCT)
            for start in range(0, len(query), TERMS_PER_PRODUCT)
        ):
            weight_matrix = (np.arange(num_queries)[:, None] == query[batch]) * weights[
                batch
            ].astype(float)
            # Sums of integer weights are exact in double precision.
            sums = weight_matrix @ np.unpackbits(
                bitmaps[batch], axis=1, count=num_docs
            ).astype(float)
            bounds += sums.astype(np.int64) * gain
    return bounds


def _probe_positions(
    hashes: np.ndarray, tier: np.ndarray, width: np.ndarray | int
) -> Iterator[np.ndarray]:
    """Yield the keys' bit positions for each probe, using double hashing (Kirsch and Mitzenmacher 2006)."""
    keys = mix64(hashes + tier.astype(np.uint64) * GOLDEN).view(np.int64)
    stride, mask = keys >> 32 | 1, width - 1
    return ((keys + probe * stride) & mask for probe in range(NUM_PROBES))
