"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each word window. Identical windows
have identical fingerprints, so joining the two sides finds every shared window. Each candidate match is expanded
to the surrounding windows that selected its fingerprint, which are then verified by comparing their words.

Identical benchmark windows are deduplicated into one equivalence *class*, whose item ids are stored separately and
joined after verification. A document window therefore matches at most one row, however many items share a prompt.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_set,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    unhex,
)

from tillwise.llm.arrays import concat_ranges, split_batches_by_text_size, text_slices
from tillwise.llm.frames import total_span_length, merge_spans, row_key, join_findings
from tillwise.llm.words import ALPHANUMERIC, Fingerprints, Words, winnow
from tillwise.operators.stored import MaterialisedFrame, checkpointed, store

WINDOW_SCHEMA = "window int, fingerprint long, start long, phrase string"
FINGERPRINTS_PER_BATCH = 10_000
# The bit filter drops most training fingerprints before the join. Saturation only increases false positives.
FILTER_BITS_PER_FINGERPRINT = 1024
MAX_FILTER_BITS = 1 << 28


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``(item_id, text)`` rows.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. ``hit_spans`` holds
    the ``(start, end)`` word index ranges covered by matching windows, ``n_hit`` is their total length,
    and ``item_ids`` holds the sorted ids of the matching items.

    Null or empty documents and items never match. Long texts are searched in full on both sides. Items with a
    null id produce hits but are omitted from ``item_ids``. Duplicate documents are each annotated, and duplicate
    items count once. An empty benchmark produces no hits, and empty ``docs`` returns no rows.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, got {window}")
    windows_df = _fingerprint_benchmark_windows(benchmark, window).groupBy(
        "window", "fingerprint", "phrase"
    )
    windows_df = windows_df.agg(sort_array(collect_set("item_id")).alias("item_ids"))
    windows_df = checkpointed(
        windows_df.withColumn("holders", unhex(sha2(to_json("item_ids"), 256)))
    )
    classes = store(windows_df.drop("item_ids"), windows=collect_set("window"))
    item_id_sets = store(
        windows_df.select("holders", "item_ids").dropDuplicates(["holders"])
    )

    spans = merge_spans(
        collect_set(expr("struct(start, start + window AS end)"))
    ).alias("spans")
    by_document = _confirmed_windows(docs, classes).groupBy("key")
    hits_df = checkpointed(by_document.agg(spans, collect_set("holders").alias("sets")))
    items_df = (
        hits_df.select("key", explode("sets").alias("holders"))
        .join(item_id_sets.lookup, "holders")
        .select("key", explode_outer("item_ids").alias("item_id"))
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )

    def summarise_hits(hits: Column) -> Column:
        hit_spans = flatten(hits["spans"])
        ids = flatten(hits["item_ids"])
        return struct(
            hit_spans.alias("hit_spans"),
            total_span_length(hit_spans).alias("n_hit"),
            ids.alias("item_ids"),
        )

    return join_findings(
        docs,
        hits_df.join(items_df, "key").select("key", array(struct("spans", "item_ids"))),
        summarise_hits,
    )


def word_count(text: Column | str) -> Column:
    """Count words using the same tokenisation as ``hit_spans``. Return 0 for null text."""

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    Words.of(texts[row_slice], ALPHANUMERIC).counts
                    for row_slice in text_slices(texts)
                ]
            )
        )

    return count_words(text)


def _fingerprint_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def fingerprint_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            words = Words.of(batch["text"], ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            window_lengths = np.minimum(words.counts, window)
            for length in np.unique(window_lengths[window_lengths > 0]).tolist():
                fingerprints = winnow(
                    words, hashes, length, _choose_kgram_length(length)
                )
                yield from _expand_to_windows(
                    batch,
                    words,
                    fingerprints.select(window_lengths[fingerprints.text] == length),
                    length,
                )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items_df = benchmark.select("item_id", "text").distinct()
    return items_df.mapInArrow(fingerprint_items, f"item_id {id_type}, {WINDOW_SCHEMA}")


def _confirmed_windows(docs: DataFrame, classes: MaterialisedFrame) -> DataFrame:
    """Return the document windows that match a benchmark window of any length, joined to their class."""
    window_lengths = sorted(classes.stats["windows"] or [])
    bit_filter = docs.sparkSession.sparkContext.broadcast(_build_bit_filter(classes))

    def fingerprint_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitmap = bit_filter.value
        for batch in split_batches_by_text_size(batches):
            words = Words.of(batch["text"], ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            for length in window_lengths:
                fingerprints = winnow(
                    words, hashes, length, _choose_kgram_length(length)
                )
                in_filter = (
                    bitmap[(fingerprints.value >> 6) % len(bitmap)]
                    >> (fingerprints.value & 63)
                    & 1
                )
                yield from _expand_to_windows(
                    batch, words, fingerprints.select(in_filter == 1), length
                )

    texts_df = docs.select(row_key().alias("key"), "text")
    key_type = texts_df.schema["key"].dataType.simpleString()
    windows_df = texts_df.mapInArrow(
        fingerprint_documents, f"key {key_type}, {WINDOW_SCHEMA}"
    )
    return windows_df.join(classes.lookup, ["window", "fingerprint", "phrase"])


def _choose_kgram_length(window: int) -> int:
    """Choose k large enough that k-grams are rare, but small enough that winnowing keeps only a third of them."""
    return window // 2 + 1


def _build_bit_filter(classes: MaterialisedFrame) -> np.ndarray:
    bitmap = np.zeros(
        min(FILTER_BITS_PER_FINGERPRINT * (classes.rows + 1), MAX_FILTER_BITS) // 64,
        np.int64,
    )
    cell_index = pmod(shiftright("fingerprint", 6), lit(len(bitmap))).alias("cell")
    nonzero_cells = (
        classes.frame.groupBy(cell_index)
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _expand_to_windows(
    batch: pa.RecordBatch, words: Words, fingerprints: Fingerprints, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that selected each fingerprint, with their source row's first column and joined words."""
    for offset in range(0, len(fingerprints.value), FINGERPRINTS_PER_BATCH):
        chunk = fingerprints.select(slice(offset, offset + FINGERPRINTS_PER_BATCH))
        window_counts = chunk.end - chunk.start - window + 1
        row_indices = np.repeat(chunk.text, window_counts)
        starts = concat_ranges(chunk.start, window_counts)
        yield pa.record_batch(
            {
                batch.schema.names[0]: batch[0].take(row_indices),
                "window": np.full(len(row_indices), window, np.int32),
                "fingerprint": np.repeat(chunk.value, window_counts),
                "start": starts - words.bounds[row_indices],
                "phrase": pc.binary_join(words.lists(starts, starts + window), " "),
            }
        )
