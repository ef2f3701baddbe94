"""Remove passages that occur more than once in a corpus, using relative Lempel-Ziv parsing.

The corpus serves as its own reference. It is split into overlapping passages so that each window of words falls
in exactly one passage. Each passage is indexed by its seed: the minimizer (smallest k-gram) shared by all its
windows. Identical windows have the same seed, so the index identifies the only reference block in which a
passage can have a long factor.

Within a block, each passage is greedily factorized against the rest of the block using a suffix array. Factors
at least one window long are duplicates. A greedy parse can split a repeat, so windows that cross a factor
boundary are also checked, which makes the result exact. Matching compares words rather than their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, count, expr, xxhash64

from tillwise.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_text_size,
    text_slices,
    align_batches_to_groups,
)
from tillwise.llm.frames import merge_spans, row_key, scratch_table, join_findings
from tillwise.llm.words import Fingerprints, Words, ngram_hashes, winnow
from tillwise.operators.stored import store

PASSAGES_PER_BATCH = 10_000


def remove_repeats(
    docs: DataFrame, window: int = 50, max_seed_passages: int = 2000
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``repeat_spans`` and ``kept_text`` (the remaining words, space-separated).

    Text is split on whitespace without normalization. A word is removed if it belongs to a sequence of ``window``
    words that also occurs at another position, in the same document or another. All occurrences are removed.
    Spans are ``(start, end)`` word offsets. If a seed has more than ``max_seed_passages`` passages, they are split
    into individual windows, which limits block size without changing the result.

    Null or empty texts have no words and an empty ``kept_text``. Texts shorter than a window keep all their words,
    and long texts are not truncated. Duplicate rows count as repeats of each other. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, got {window}")

    def factorize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(
            split_batches_by_text_size(batches), "seed"
        ):
            block = ReferenceBlock(batch["text"], batch["copies"].to_numpy() > 1)
            passage_idx, start, end = block.duplicate_spans(window)
            matches = batch.select(["seed", "passage_id"]).take(passage_idx)
            yield matches.append_column("start", pa.array(start)).append_column(
                "end", pa.array(end)
            )

    texts = docs.select(row_key().alias("key"), "text")
    with scratch_table(_index_passages(texts, window, max_seed_passages)) as passages:
        distinct_df = passages.groupBy("seed", "passage_id", "text").agg(
            count("*").alias("copies")
        )
        blocks = distinct_df.repartition("seed").sortWithinPartitions("seed")
        factors = store(
            blocks.mapInArrow(
                factorize_blocks, "seed long, passage_id long, start long, end long"
            )
        )
        spans = collect_set(
            expr("struct(position + start AS start, position + end AS end)")
        )
        merged_df = (
            passages.join(factors.lookup, ["seed", "passage_id"])
            .groupBy("key")
            .agg(merge_spans(spans))
        )
        return join_findings(docs, merged_df, _remove_spans)


class ReferenceBlock:
    """Suffix array over concatenated distinct passages, built by prefix doubling."""

    def __init__(self, passages: pa.Array, has_copy: np.ndarray) -> None:
        words = Words.of(passages)
        self.starts = lengths_to_offsets(words.counts + 1)[:-1]
        self.ends = self.starts + words.counts
        self.has_copy = has_copy
        # End each passage with a unique sentinel so that matches cannot cross passage boundaries.
        rank = np.empty(self.ends[-1] + 1, np.int64)
        rank[self.ends] = np.arange(len(passages))
        rank[concat_ranges(self.starts, words.counts)] = (
            words.strings().dictionary_encode().indices.to_numpy() + len(passages)
        )
        self.ranks = []
        for level in range(int(words.counts.max()).bit_length()):
            self.ranks.append(rank)
            rank = np.unique(
                rank * len(rank) + np.roll(rank, -(1 << level)), return_inverse=True
            )[1]
        self.place = rank
        self.suffixes = np.argsort(rank)

    def longest_match(self, passage_idx: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """For each position, return the length in words of its longest match elsewhere in the block."""
        neighbours = (
            self.suffixes.take(self.place[pos] + step, mode="wrap") for step in (-1, 1)
        )
        longest = np.maximum(
            *(self._common_length(pos, neighbour) for neighbour in neighbours)
        )
        return np.where(
            self.has_copy[passage_idx], self.ends[passage_idx] - pos, longest
        )

    def factors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Greedily parse all passages into ``(passage, position, length)`` arrays. Literals have length 0."""
        parts = []
        passage_idx = np.arange(len(self.starts))
        pos = self.starts
        while len(passage_idx):
            length = self.longest_match(passage_idx, pos)
            parts.append((passage_idx, pos, length))
            pos = pos + np.maximum(length, 1)
            is_active = pos < self.ends[passage_idx]
            passage_idx = passage_idx[is_active]
            pos = pos[is_active]
        return tuple(map(np.concatenate, zip(*parts)))

    def duplicate_spans(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(passage, start, end)`` spans covered by long factors or by repeats crossing factor boundaries."""
        passage_idx, pos, length = self.factors()
        first_crossing = np.maximum(pos, pos + length - window) + 1
        n_crossing = np.maximum(
            np.minimum(pos + length, self.ends[passage_idx] - window + 1)
            - first_crossing,
            0,
        )
        crossing_pos = concat_ranges(first_crossing, n_crossing)
        pos = np.concatenate([pos, crossing_pos])
        length = np.concatenate(
            [
                length,
                self.longest_match(np.repeat(passage_idx, n_crossing), crossing_pos),
            ]
        )
        is_duplicate = length >= window
        mask = _span_mask(
            pos[is_duplicate], (pos + length)[is_duplicate], len(self.place)
        )
        start, end = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        passage_idx = np.searchsorted(self.ends, start)
        return (
            passage_idx,
            start - self.starts[passage_idx],
            end - self.starts[passage_idx],
        )

    def _common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks))):
            length += (rank[left + length] == rank[right + length]) * (1 << level)
        return length


def _index_passages(texts: DataFrame, window: int, max_seed_passages: int) -> DataFrame:
    """Return ``(key, position, seed, text, passage_id)`` rows, skipping passages whose seed occurs only once."""
    ngram_size = window // 3 + 1

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            words = Words.of(batch["text"])
            fingerprints = winnow(words, words.hashes(), window, ngram_size)
            yield pa.record_batch(
                {
                    "owner": batch["owner"].take(fingerprints.text),
                    "seed": fingerprints.value,
                }
            )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            words = Words.of(batch["text"])
            hashes = words.hashes()
            fingerprints = winnow(words, hashes, window, ngram_size)
            shared, hot = (
                fingerprints.select(np.isin(fingerprints.value, batch[name].flatten()))
                for name in ("shared", "hot")
            )
            yield from _iter_passage_batches(batch["key"], words, shared)
            if len(hot.value):
                yield from _iter_passage_batches(
                    batch["key"],
                    words,
                    _split_into_windows(hot, ngram_hashes(hashes, window), window),
                )

    texts = texts.withColumn("owner", xxhash64("key"))
    with scratch_table(
        texts.drop("key").mapInArrow(extract_seeds, "owner long, seed long")
    ) as seeds:
        seed_counts = seeds.groupBy("seed").count().where("count > 1")
        repeated_seeds = store(
            seed_counts.select(
                "seed", (col("count") > max_seed_passages).alias("is_hot")
            )
        )
        seeds_by_doc = (
            seeds.join(repeated_seeds.lookup, "seed")
            .groupBy("owner")
            .agg(
                expr("collect_set(seed) FILTER (WHERE NOT is_hot) AS shared"),
                expr("collect_set(seed) FILTER (WHERE is_hot) AS hot"),
            )
        )
        stored_seeds = store(seeds_by_doc)
    schema = f"key {texts.schema['key'].dataType.simpleString()}, position long, seed long, text string"
    passages = texts.join(stored_seeds.lookup, "owner").mapInArrow(
        extract_passages, schema
    )
    return passages.withColumn("passage_id", xxhash64("text"))


def _split_into_windows(
    fingerprints: Fingerprints, window_hashes: np.ndarray, window: int
) -> Fingerprints:
    """Split passages into one passage per window, using the hash of the whole window as the seed."""
    n_windows = fingerprints.end - fingerprints.start - window + 1
    start = concat_ranges(fingerprints.start, n_windows)
    seeds = window_hashes[start].view(np.int64)
    return Fingerprints(
        np.repeat(fingerprints.text, n_windows), seeds, start, start, start + window
    )


def _iter_passage_batches(
    keys: pa.Array, words: Words, fingerprints: Fingerprints
) -> Iterator[pa.RecordBatch]:
    for offset in range(0, len(fingerprints.value), PASSAGES_PER_BATCH):
        chunk = fingerprints.select(slice(offset, offset + PASSAGES_PER_BATCH))
        yield pa.record_batch(
            {
                "key": keys.take(chunk.text),
                "position": chunk.start - words.bounds[chunk.text],
                "seed": chunk.value,
                "text": pc.binary_join(words.lists(chunk.start, chunk.end), " "),
            }
        )


def _span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_spans(spans: Column) -> Column:
    def remove_from_batch(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
        words = Words.of(texts)
        doc_offsets = np.repeat(words.bounds[:-1], spans.value_lengths().to_numpy())
        starts, ends = (
            doc_offsets + field.to_numpy() for field in spans.flatten().flatten()
        )
        kept_idx = np.flatnonzero(~_span_mask(starts, ends, words.bounds[-1]))
        n_kept = np.diff(np.searchsorted(kept_idx, words.bounds))
        columns = {
            "n_words": words.counts,
            "n_removed": words.counts - n_kept,
            "repeat_spans": spans,
            "kept_text": pc.binary_join(
                to_list_array(words.strings(kept_idx), n_kept), " "
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf(
        "n_words long, n_removed long, repeat_spans array<struct<start long, end long>>, kept_text string"
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [remove_from_batch(texts[part], spans[part]) for part in text_slices(texts)]
        )

    return remove_spans_udf("text", spans)
