"""Test that ranked search matches brute-force BM25 while scoring only a small candidate set."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import SimulatedFailure, create_dataframe, inject_rename_failure
from tillwise.llm import search as searching
from tillwise.llm import signatures
from tillwise.llm.index_segments import add_segment, open_index
from tillwise.llm.search import BM25Params, build_index, search
from tillwise.llm.signatures import (
    TERM_FREQUENCY_TIERS,
    TermCounts,
    document_signatures,
    to_bit_slices,
    term_hashes,
    score_upper_bounds,
)
from tillwise.sources.files import Location


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text or "")
    )


def brute_force_search(rows, query_rows, k, scoring):
    docs = [(row[0], Counter(terms(row[1]))) for row in rows if terms(row[1])]
    total_terms = sum(term_freqs.total() for _, term_freqs in docs)
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    queries = defaultdict(set)
    length_percent = scoring.length_percent
    results = []
    for item_id, text in query_rows:
        queries[item_id].update(terms(text))

    def score_document(query, term_freqs):
        length_norm = scoring.saturation * (
            100
            - length_percent
            + length_percent * term_freqs.total() * len(docs) // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
            for term in query & term_freqs.keys()
        )

    for item_id, query in queries.items():
        top_k = sorted(
            (-score_document(query, term_freqs), doc_id is None, doc_id)
            for doc_id, term_freqs in docs
        )[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return Counter(results)


def assert_matches_brute_force(spark, rows, query_rows, k, scoring=BM25Params()):
    queries_df = add_conflicting_columns(
        create_dataframe(spark, query_rows, "item_id long, text string")
    )
    results = search(
        build_index(documents(spark, rows)), queries_df, k, scoring
    ).collect()
    assert Counter(map(tuple, results)) == brute_force_search(
        rows, query_rows, k, scoring
    )
    return results


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé1", min_size=1, max_size=12),
        st.integers(1, 200),
        min_size=1,
        max_size=30,
    )
)
def test_signature_never_underestimates_term_frequency_tier(counts):
    text = " ".join(Counter(counts).elements())
    block = to_bit_slices(document_signatures(TermCounts.of(pa.array([text] * 9))))
    num_terms = len(counts)
    hashes = term_hashes(pa.array(list(counts)))
    gains = np.ones((len(TERM_FREQUENCY_TIERS), 9), np.int64)
    tiers = score_upper_bounds(
        block, hashes, np.ones(num_terms), np.arange(num_terms), num_terms, gains
    )
    assert (
        tiers.T >= np.searchsorted(TERM_FREQUENCY_TIERS, list(counts.values()), "right")
    ).all()


def test_handles_ties_duplicates_and_edge_case_rows(spark):
    texts = (
        [generate_text(i, 5 + i) for i in range(200)]
        + [generate_text(9007, 60)] * 100
        + ["A_b a-B É é 中文"]
    )
    query_rows = [(i, generate_text(300 + i, 12)) for i in range(8)] + [
        (8, generate_text(9007, 60)),
        (9, generate_text(9005, 60)),
    ]
    query_rows += [
        (9, generate_text(9005, 60)),
        (10, None),
        (11, "?!"),
        (12, "unknown"),
        (None, "ECHO"),
        (None, "É b"),
    ]
    query_rows += [(13, "x" * 20_000), (14, generate_text(1, 20_000))]
    results = assert_matches_brute_force(
        spark, make_document_rows(texts) + make_edge_case_rows(), query_rows, 7
    )
    assert [
        row.doc_id
        for row in sorted(results, key=lambda row: row.rank)
        if row.item_id == 8
    ] == list(range(200, 207))


@pytest.mark.parametrize("scoring", [BM25Params(12, 75), BM25Params(0, 0)])
def test_handles_saturated_filters_small_blocks_and_multiple_groups(
    spark, without_broadcasts, monkeypatch, scoring
):
    monkeypatch.setattr(signatures, "BITS_PER_KEY", 1)
    for name, value in {
        "BLOCK_DOCUMENTS": 11,
        "PENDING_TERMS": 50,
        "TERMS_PER_GROUP": 40,
        "TERMS_PER_STEP": 9,
    }.items():
        monkeypatch.setattr(searching, name, value)
    rng = random.Random(0)
    vocabulary = generate_text(0, 30).split()
    texts = [
        " ".join(rng.choices(vocabulary, range(30), k=rng.choice([3, 30, 3000])))
        for _ in range(150)
    ]
    query_rows = [(i, " ".join(rng.sample(vocabulary, 6))) for i in range(12)]
    assert_matches_brute_force(
        spark, make_document_rows(texts), query_rows, 10, scoring
    )


def test_prunes_most_documents_before_exact_scoring(spark, monkeypatch):
    candidate_counts = []
    original_scores = searching._scores

    def spy_on_scores(index, query_terms, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_scores(index, query_terms, candidates_df)

    monkeypatch.setattr(searching, "_scores", spy_on_scores)
    query_rows = [(i, generate_text(5000 + i, 30)) for i in range(10)]
    assert_matches_brute_force(
        spark,
        make_document_rows([generate_text(i, 50 + i % 300) for i in range(3000)]),
        query_rows,
        10,
    )
    assert len(candidate_counts) == 2 and sum(candidate_counts) < 0.02 * 3000 * len(
        query_rows
    )


def test_empty_tables(spark):
    assert not assert_matches_brute_force(
        spark, make_document_rows(["some words", None]), [], 5
    )
    assert not assert_matches_brute_force(spark, [], [(1, "some words")], 5)


def test_stored_segments_match_single_index_and_reject_mismatched_documents(
    spark, tmp_path, monkeypatch
):
    index_dir = Location(spark, str(tmp_path))
    rows = make_document_rows(
        [generate_text(seed, 40) for seed in range(90)]
    ) + make_edge_case_rows(2000)
    segments = {"first": rows[::2], "second": rows[1::2], "empty": []}
    inject_rename_failure(monkeypatch, "first/totals.json")
    with pytest.raises(SimulatedFailure):
        add_segment(index_dir, "first", documents(spark, rows))
    for name, segment_rows in [*segments.items(), ("first", rows[::2])]:
        add_segment(index_dir, name, documents(spark, segment_rows))

    query_rows = [
        (0, generate_text(3, 10)),
        (1, generate_text(9005, 20)),
        (2, "echo"),
        (3, None),
    ]
    index = open_index(index_dir, documents(spark, rows))
    results = search(
        index, create_dataframe(spark, query_rows, "item_id long, text string"), 5
    ).collect()
    assert Counter(map(tuple, results)) == brute_force_search(
        rows, query_rows, 5, BM25Params()
    )
    with pytest.raises(ValueError, match="holds other documents"):
        add_segment(index_dir, "first", documents(spark, rows))
    with pytest.raises(ValueError, match="not those indexed"):
        open_index(
            index_dir, documents(spark, [(0, "edited", "ka", "site0"), *rows[1:]])
        )
