"""Vectorised tokenisation, hashing and fingerprinting of text batches, operating on UTF-8 bytes."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import (
    GOLDEN,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps word bytes (those matching ``pattern``) to 1 and all others to 0."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = byte_class(rb"[A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """A tokenised batch with batch-wide word indices; text ``i`` spans ``[bounds[i], bounds[i + 1])``.

    ``data`` holds the concatenated texts, each preceded by a space and starting at its offset in ``text_starts``.
    ``edges`` holds the interleaved start and end byte offsets of the words.
    """

    data: bytes
    text_starts: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = False
    ) -> Words:
        """Tokenise into maximal runs of ``word_bytes``; null texts have no words. ``lower`` applies to A-Z only."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8])
        text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64))
            + 1
        )
        word_mask = np.frombuffer(data.translate(word_bytes), bool)
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        return cls(
            data.lower() if lower else data,
            text_starts,
            edges,
            np.searchsorted(edges[::2], text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices``, or all words by default."""
        offsets = np.append(self.edges, len(self.data))
        with_gaps = pa.LargeStringArray.from_buffers(
            len(self.edges), pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_gaps.take(
            2 * (np.arange(self.bounds[-1]) if indices is None else indices)
        ).cast(pa.string())

    def lists(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Return the list of words in each ``[start, end)`` span."""
        return to_list_array(
            self.strings(concat_ranges(starts, ends - starts)), ends - starts
        )

    def code_point_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word spans to start and end code point offsets within their texts."""
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 0b10
        )

        def code_points_before(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        base = code_points_before(
            self.text_starts[np.searchsorted(self.bounds, starts, "right") - 1]
        )
        return (
            code_points_before(self.edges[2 * starts]) - base,
            code_points_before(self.edges[2 * ends - 1]) - base,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        starts, ends = self.edges[::2], self.edges[1::2]
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunk(offset: np.ndarray, end: np.ndarray) -> np.ndarray:
            remaining = (end - offset).astype(np.uint64)
            return mix64(
                (uint64_view[offset] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN
            )

        hashes = hash_chunk(starts, ends)
        long_word_idx = np.flatnonzero(ends - starts > 8)
        n_extra = (ends[long_word_idx] - starts[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra)
        np.add.at(
            hashes,
            word_idx,
            hash_chunk(
                starts[word_idx] + 8 * concat_ranges(np.ones_like(n_extra), n_extra),
                ends[word_idx],
            ),
        )
        return hashes


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word. Callers must discard n-grams that cross a text boundary."""
    ngrams = word_hashes.copy()
    for offset in range(1, min(n, len(word_hashes))):
        ngrams *= GOLDEN
        ngrams[:-offset] += word_hashes[offset:]
    return mix64(ngrams)


class Fingerprints(NamedTuple):
    """Selected k-grams: text index, hash, first word index, and the word span of all windows that selected each."""

    text: np.ndarray
    value: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> Fingerprints:
        return Fingerprints(*(column[indexer] for column in self))


def winnow(
    words: Words, word_hashes: np.ndarray, window_size: int, ngram_size: int
) -> Fingerprints:
    """Select the minimum k-gram hash in each sliding window of words (Schleimer, Wilkerson and Aiken 2003).

    The selection depends only on the window's contents, so identical windows have identical fingerprints.
    """
    ngrams = ngram_hashes(word_hashes, ngram_size)
    # Compare on the upper 32 bits of the hash and pack the position into the lower 32, so the leftmost wins ties.
    window_min = (ngrams >> 32 << 32) | np.arange(len(ngrams), dtype=np.uint64)
    width = 1
    ngrams_per_window = window_size - ngram_size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width += step
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window_size + 1, 0)
    )
    min_positions = (window_min[window_starts] & 0xFFFFFFFF).astype(np.int64)
    runs = run_bounds(min_positions)
    position = min_positions[runs[:-1]]
    text_idx = np.searchsorted(words.bounds, position, "right") - 1
    start = window_starts[runs[:-1]]
    end = window_starts[runs[1:] - 1] + window_size
    return Fingerprints(text_idx, ngrams[position].view(np.int64), position, start, end)
