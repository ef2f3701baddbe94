"""Test that relative Lempel-Ziv deduplication removes the same words as brute-force n-gram counting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tillwise.llm.repeats import ReferenceBlock, remove_repeats


def find_repeated_positions(texts, window):
    words_by_doc = [split_on_whitespace(text) for text in texts]
    ngrams_by_doc = [
        [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in ngrams_by_doc
    ]


def assert_matches_brute_force(cleaned_df, window):
    rows = cleaned_df.collect()
    for row, repeated_positions in zip(
        rows, find_repeated_positions([row.text for row in rows], window)
    ):
        words = split_on_whitespace(row.text)
        assert [pos for span in row.repeat_spans for pos in range(*span)] == sorted(
            repeated_positions
        )
        assert row.kept_text == " ".join(
            word for pos, word in enumerate(words) if pos not in repeated_positions
        )
        assert (row.n_words, row.n_removed) == (len(words), len(repeated_positions))
    return rows


def test_detects_repeat_across_factor_boundary():
    block = ReferenceBlock(
        pa.array(["a b c d e", "a b c x", "y b c d e"]), np.zeros(3, bool)
    )
    passage_ids, _, lengths = block.factors()
    assert lengths[passage_ids == 0].tolist() == [3, 2]
    assert list(zip(*block.duplicate_spans(4))) == [(0, 1, 5), (2, 1, 5)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=20).map(" ".join), min_size=1, max_size=5
    ),
    st.integers(1, 7),
)
def test_detects_all_repeats_within_block(texts, window):
    actual = [set() for _ in texts]
    block = ReferenceBlock(pa.array(texts), np.zeros(len(texts), bool))
    for passage_id, start, end in zip(*block.duplicate_spans(window)):
        actual[passage_id].update(range(start, end))
    assert actual == find_repeated_positions(texts, window)


def test_removes_repeats_with_skew_and_edge_case_rows(spark):
    texts = [
        f"{generate_text(n, 1 + n % 40)} u{n}\n{generate_text(-1000, 60)} v{n} {generate_text(100 + n, n % 30)}"
        for n in range(90)
    ]
    texts += [
        f"p{n}x{length} {generate_text(length + 2000, length)} q{n}x{length}"
        for length in (34, 35)
        for n in range(2)
    ]
    texts += [
        f"{generate_text(3000, 36)} and {generate_text(3000, 36)}",
        generate_text(3001, 40),
        generate_text(3001, 40).upper(),
    ]
    texts.append("quoted: " + " ".join(make_edge_case_rows()[4][1].split()[-50:]))
    cleaned_df = remove_repeats(
        documents(spark, make_document_rows(texts) + make_edge_case_rows()),
        35,
        max_seed_passages=20,
    )
    rows = assert_matches_brute_force(cleaned_df, 35)
    removed_counts = {row.doc_id: row.n_removed for row in rows}
    assert len(rows) == len(texts) + len(make_edge_case_rows())
    assert [removed_counts[doc_id] for doc_id in range(89, 98)] == [
        60,
        0,
        0,
        35,
        35,
        72,
        0,
        0,
        50,
    ]
    assert_extra_columns_preserved(cleaned_df, {"n_words", "n_removed"})


@pytest.mark.parametrize("window, max_seed_passages", [(9, 10**6), (12, 25)])
def test_handles_small_vocabulary_without_broadcasts(
    spark, without_broadcasts, window, max_seed_passages
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(50))) for _ in range(50)]
    assert_matches_brute_force(
        remove_repeats(
            documents(spark, make_document_rows(texts)), window, max_seed_passages
        ),
        window,
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
