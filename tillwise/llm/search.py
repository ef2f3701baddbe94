"""Exact top-k BM25 search (Robertson and Zaragoza 2009) with integer arithmetic and Bloom signature pruning.

The index is built in one pass over the texts and is independent of the queries. A search first computes an upper
bound on each document's score from the signatures alone. The documents with the highest bounds are scored
exactly, which gives a lower bound on each query's k-th best score. Every document whose upper bound meets that
threshold is then scored too. No other document can be in the top k, so the ranking is exact.

Given ``N`` documents with at least one term, ``L`` terms in total, and a document of length ``n``, a term with term
frequency ``tf`` and document frequency ``df`` adds ``w * ((10**9 * tf) div (1000 * tf + saturation * m))``, where
``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m = 100 - length_percent + (length_percent * n * N) div L``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    asc_nulls_last,
    col,
    collect_set,
    desc,
    floor,
    lit,
    log,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from tillwise.llm.arrays import concat_ranges, run_bounds, split_batches_by_text_size
from tillwise.llm.frames import row_key, shared
from tillwise.llm.signatures import (
    TERM_FREQUENCY_TIERS,
    TermCounts,
    document_signatures,
    to_bit_slices,
    term_hashes,
    score_upper_bounds,
)
from tillwise.operators.ordering import top_k, with_running_total
from tillwise.operators.stored import (
    checkpointed,
    materialise_with_stats,
    store,
    written,
)

# A block is flushed once it reaches this many signature bytes or this many documents.
BLOCK_BYTES = 1 << 20
BLOCK_DOCUMENTS = 2048
# Number of terms a task buffers before aggregating and flushing their document frequencies.
PENDING_TERMS = 1 << 20
# Queries are broadcast in groups of at most this many terms, excluding those of the group's first query.
TERMS_PER_GROUP = 1 << 18
TERMS_PER_STEP = 512
SEEDS_PER_RESULT = 2


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: ``saturation`` is ``k1`` in tenths, and ``length_percent`` is ``b`` as a percentage."""

    saturation: int = 20
    length_percent: int = 50

    def __post_init__(self) -> None:
        if self.saturation < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(f"unusable settings: {self}")


@dataclass(frozen=True)
class SearchIndex:
    """Indexed documents, their signature ``blocks``, partial ``(term, df)`` counts, and corpus totals."""

    docs: DataFrame
    blocks: DataFrame
    frequencies: DataFrame
    n_documents: int
    n_terms: int


@dataclass(frozen=True)
class _QueryGroup:
    """A group of queries broadcast to tasks. Query ``q`` has its terms and weights at ``bounds[q]:bounds[q + 1]``."""

    numbers: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array
    term: np.ndarray
    weight: np.ndarray
    scoring: BM25Params
    n_documents: int
    n_terms: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return the length normalization ``saturation * m``. The intermediate product may exceed 64 bits."""
        percent = self.scoring.length_percent
        relative_lengths = (
            lengths.astype(object) * (percent * self.n_documents) // self.n_terms
        )
        return self.scoring.saturation * (
            100 - percent + relative_lengths.astype(np.int64)
        )


def build_index(docs: DataFrame) -> SearchIndex:
    """Index the ``text`` of each row without truncation. All other columns except ``doc_id`` are ignored.

    Null or empty texts have no terms and never match. Duplicate rows are indexed as separate documents.
    """
    texts = docs.select(row_key().alias("key"), "text")
    keys_type = pa.list_(to_arrow_type(texts.schema["key"].dataType))
    block_cols = {
        "keys": keys_type,
        "lengths": pa.list_(pa.int64()),
        "slices": pa.binary(),
    }
    schema = pa.schema({**block_cols, "term": pa.string(), "df": pa.int64()})
    index_df = texts.mapInArrow(
        lambda batches: _build_index_rows(batches, schema), from_arrow_schema(schema)
    )
    n_terms = aggregate(
        "lengths", lit(0).cast("long"), lambda total, length: total + length
    )
    index_df, totals = materialise_with_stats(
        index_df, written, n_documents=F.sum(array_size("keys")), n_terms=F.sum(n_terms)
    )
    blocks = index_df.where("slices IS NOT NULL").select(*block_cols)
    frequencies = index_df.select("term", "df")
    return SearchIndex(
        texts, blocks, frequencies, totals["n_documents"] or 0, totals["n_terms"] or 0
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 50,
    params: BM25Params = BM25Params(),
) -> DataFrame:
    """Return each query's top ``k`` documents with a positive score, as ``(item_id, rank, doc_id, score)``.

    ``queries`` has columns ``(item_id, text)``. Rows with the same id, including null, form one query, whose terms
    are deduplicated. Ties are broken by ascending ``doc_id``, nulls last. A query with no indexed terms has no
    results, and an empty index or query table returns no rows.
    """
    if k < 1:
        raise ValueError(f"at least one result is needed, got {k}")
    terms, groups = _weight_query_terms(index, queries)
    results = [
        index.docs.selectExpr("0L AS query", "key.doc_id", "0L AS score").limit(0)
    ]
    for group in groups:
        query_group = _collect_queries(
            terms.where(col("group") == group), index, params
        )
        results.append(
            checkpointed(_search_group(index, query_group, k).drop("rank_no"))
        )
    ranked_df = _top_k_per_query(reduce(DataFrame.union, results), k).join(
        terms.select("query", "item_id").distinct(), "query"
    )
    return ranked_df.selectExpr("item_id", "rank_no AS rank", "doc_id", "score")


def _build_index_rows(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield signature blocks and document frequencies in one schema, so that texts are tokenized only once."""

    def build_block(block_docs: list[tuple]) -> pa.RecordBatch:
        keys, lengths, signatures = zip(*block_docs)
        return pa.RecordBatch.from_pylist(
            [{"keys": keys, "lengths": lengths, "slices": to_bit_slices(signatures)}],
            schema,
        )

    def aggregate_frequencies(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(parts)
            .group_by("term", use_threads=False)
            .aggregate([("df", "sum")])
        )
        for chunk in totals.select(["term", "df_sum"]).to_batches(1 << 16):
            yield pa.record_batch(
                [
                    *(pa.nulls(len(chunk), dtype) for dtype in schema.types[:-2]),
                    *chunk.columns,
                ],
                schema,
            )

    open_blocks, pending = defaultdict(list), []
    for batch in split_batches_by_text_size(batches):
        counts = TermCounts.of(batch["text"])
        for key, length, signature in zip(
            batch["key"].to_pylist(), counts.lengths, document_signatures(counts)
        ):
            if length:
                block_docs = open_blocks[len(signature)]
                block_docs.append((key, length, signature))
                if len(block_docs) >= min(
                    BLOCK_BYTES // len(signature), BLOCK_DOCUMENTS
                ):
                    yield build_block(open_blocks.pop(len(signature)))
        pending.append(
            pa.record_batch({"term": counts.terms, "df": np.bincount(counts.term)})
        )
        if sum(map(len, pending)) >= PENDING_TERMS:
            yield from aggregate_frequencies(pending)
            pending = []
    yield from map(build_block, open_blocks.values())
    if pending:
        yield from aggregate_frequencies(pending)


def _weight_query_terms(
    index: SearchIndex, queries: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Return ``(group, query, item_id, term, weight)`` for indexed query terms with positive IDF, and the group ids."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            counts = TermCounts.of(batch["text"])
            yield pa.record_batch(
                {
                    "item": batch["item"].take(counts.text),
                    "text": counts.terms.take(counts.term),
                }
            )

    items = queries.select(struct("item_id").alias("item"), "text")
    query_terms = store(
        items.mapInArrow(extract_terms, items.schema).toDF("item", "term").distinct()
    )
    idf = floor(
        1000 * log(lit(2.0 * index.n_documents + 2) / (2 * F.sum("df") + 1))
    ).alias("weight")
    weights = (
        index.frequencies.join(query_terms.lookup, "term", "left_semi")
        .groupBy("term")
        .agg(idf)
    )
    weighted_terms = checkpointed(
        query_terms.frame.join(query_terms.like(weights.where("weight > 0")), "term")
    )
    # Use the running total of term counts as each query's numeric id.
    query_ids = with_running_total(
        weighted_terms.groupBy("item").count(), ["item"], col("count"), "query"
    )
    grouped_df = weighted_terms.join(query_ids, "item").selectExpr(
        f"(query - 1) div {TERMS_PER_GROUP} AS group",
        "query",
        "item.item_id",
        "term",
        "weight",
    )
    grouped_df, stats = materialise_with_stats(grouped_df, groups=collect_set("group"))
    return grouped_df, sorted(stats["groups"] or [])


def _collect_queries(
    terms: DataFrame, index: SearchIndex, params: BM25Params
) -> _QueryGroup:
    table = terms.select("query", "term", "weight").toArrow().sort_by("query")
    query_ids = table["query"].to_numpy()
    encoded = table["term"].combine_chunks().dictionary_encode()
    offsets = run_bounds(query_ids)
    entries = (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        table["weight"].to_numpy(),
    )
    return _QueryGroup(
        query_ids[offsets[:-1]],
        offsets,
        *entries,
        params,
        index.n_documents,
        index.n_terms,
    )


def _search_group(index: SearchIndex, queries: _QueryGroup, k: int) -> DataFrame:
    spark = index.docs.sparkSession
    n_seeds = SEEDS_PER_RESULT * k
    thresholds = np.ones(len(queries.numbers), np.int64)
    query_broadcast = shared(spark, (queries, thresholds))
    seed_candidates = top_k(
        _find_candidates(index, query_broadcast, n_seeds),
        [desc("bound")],
        n_seeds,
        by=["query"],
    )
    kth_results = (
        _top_k_per_query(_scores(index, query_broadcast, seed_candidates), k)
        .where(col("rank_no") == k)
        .toArrow()
    )
    thresholds[np.searchsorted(queries.numbers, kth_results["query"].to_numpy())] = (
        kth_results["score"].to_numpy()
    )
    query_broadcast = shared(spark, (queries, thresholds))
    return _top_k_per_query(
        _scores(index, query_broadcast, _find_candidates(index, query_broadcast)), k
    )


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    return top_k(scores, [desc("score"), asc_nulls_last("doc_id")], k, by=["query"])


def _find_candidates(
    index: SearchIndex,
    asked: Callable[[], tuple[_QueryGroup, np.ndarray]],
    highest: int = 0,
) -> DataFrame:
    """Return ``(key, query, bound)`` for documents whose score upper bound meets the query's threshold.

    ``asked`` returns the broadcast queries and their thresholds. If ``highest`` is set, each task prunes a bound
    once it has seen that many others at least as high for the same query.
    """

    def compute_upper_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queries, thresholds = asked()
        hashes = term_hashes(queries.vocabulary)[queries.term]
        entry_query_idx = np.repeat(np.arange(len(thresholds)), np.diff(queries.bounds))
        top_bounds = np.zeros((len(thresholds), highest), np.int64)
        for keys, lengths, slices in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            tier_maxima = _saturate_term_frequency(
                TERM_FREQUENCY_TIERS[1:, None] - 1,
                queries.damping(lengths.values.to_numpy()),
            )
            gains, parts = (
                np.diff(
                    tier_maxima,
                    axis=0,
                    prepend=0,
                    append=_saturate_term_frequency(1, 0),
                ),
                [],
            )
            for start, end in pairwise(
                run_bounds(queries.bounds[:-1] // TERMS_PER_STEP)
            ):
                entry_slice = slice(queries.bounds[start], queries.bounds[end])
                entries = (
                    hashes[entry_slice],
                    queries.weight[entry_slice],
                    entry_query_idx[entry_slice] - start,
                )
                bounds = score_upper_bounds(
                    slices.as_buffer(), *entries, end - start, gains
                )
                is_candidate = bounds >= thresholds[start:end, None]
                if highest:
                    is_candidate &= bounds > top_bounds[start:end, :1]
                    top_bounds[start:end] = np.partition(
                        np.hstack([top_bounds[start:end], bounds]), -highest
                    )[:, -highest:]
                    is_candidate &= bounds >= top_bounds[start:end, :1]
                query, doc_idx = is_candidate.nonzero()
                parts.append(
                    (doc_idx, queries.numbers[start + query], bounds[is_candidate])
                )
                if (
                    end == len(thresholds)
                    or sum(len(part[0]) for part in parts) > PENDING_TERMS
                ):
                    (doc_idx, query, bound), parts = (
                        map(np.concatenate, zip(*parts)),
                        [],
                    )
                    yield pa.record_batch(
                        {
                            "key": keys.values.take(doc_idx),
                            "query": query,
                            "bound": bound,
                        }
                    )

    key_type = index.docs.schema["key"].dataType.simpleString()
    return index.blocks.mapInArrow(
        compute_upper_bounds, f"key {key_type}, query long, bound long"
    )


def _scores(
    index: SearchIndex,
    asked: Callable[[], tuple[_QueryGroup, np.ndarray]],
    candidates: DataFrame,
) -> DataFrame:
    """Score candidates exactly and return the ``(query, doc_id, score)`` rows that meet their query's threshold."""

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, thresholds = asked()
        for batch in split_batches_by_text_size(batches):
            counts = TermCounts.of(batch["text"])
            vocab_idx = (
                pc.index_in(counts.terms, queries.vocabulary)
                .fill_null(-1)
                .to_numpy()[counts.term]
            )
            doc_term_keys = (counts.text << 32 | vocab_idx)[vocab_idx >= 0]
            tf = counts.count[vocab_idx >= 0]
            if not len(doc_term_keys):
                continue
            order = np.argsort(doc_term_keys)
            length_norms = queries.damping(counts.lengths)
            doc_term_keys = doc_term_keys[order]
            tf = tf[order]
            all_doc_idx = batch["queries"].value_parent_indices().to_numpy()
            all_query_idx = np.searchsorted(
                queries.numbers, batch["queries"].flatten().to_numpy()
            )
            query_sizes = np.diff(queries.bounds)[all_query_idx]
            for start, end in pairwise(
                run_bounds(np.cumsum(query_sizes) // PENDING_TERMS)
            ):
                doc_idx = all_doc_idx[start:end]
                query_idx = all_query_idx[start:end]
                sizes = query_sizes[start:end]
                entry_idx = concat_ranges(queries.bounds[query_idx], sizes)
                entry_doc_idx = np.repeat(doc_idx, sizes)
                lookup_keys = entry_doc_idx << 32 | queries.term[entry_idx]
                pos = np.minimum(
                    np.searchsorted(doc_term_keys, lookup_keys), len(doc_term_keys) - 1
                )
                term_scores = (
                    queries.weight[entry_idx]
                    * _saturate_term_frequency(tf[pos], length_norms[entry_doc_idx])
                    * (doc_term_keys[pos] == lookup_keys)
                )
                score = np.add.reduceat(term_scores, np.cumsum(sizes) - sizes)
                columns = {
                    "query": queries.numbers[query_idx],
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "score": score,
                }
                yield pa.record_batch(columns).filter(score >= thresholds[query_idx])

    queries_by_doc = store(
        candidates.groupBy("key").agg(collect_set("query").alias("queries"))
    )
    texts = index.docs.join(queries_by_doc.lookup, "key").select(
        "key.doc_id", "text", "queries"
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(score_texts, f"query long, doc_id {id_type}, score long")


def _saturate_term_frequency(
    tf: np.ndarray | int, length_norm: np.ndarray | int
) -> np.ndarray | int:
    return 10**9 * tf // (1000 * tf + length_norm)
