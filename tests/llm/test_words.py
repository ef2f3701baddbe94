"""Check tokenization, hashing and winnowing on byte arrays against pure Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import ascii_lower, split_on_whitespace
from tillwise.llm.arrays import align_batches_to_groups
from tillwise.llm.words import ALPHANUMERIC, Words, winnow

TEXTS = st.lists(st.none() | st.text("aAbé中 \n\x00.-_9", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_python_reference(texts):
    def to_token_lists(words):
        return words.lists(words.bounds[:-1], words.bounds[1:]).to_pylist()

    column = pa.array(texts, pa.string())
    assert to_token_lists(Words.of(column)) == [
        split_on_whitespace(text) for text in texts
    ]
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
        for text in texts
    ]
    assert to_token_lists(Words.of(column, ALPHANUMERIC, lower=True)) == expected


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", min_size=1, max_size=30), max_size=50))
def test_word_hashes_are_consistent_and_do_not_collide(words):
    words = [*words, *words, "a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    hashes = Words.of(pa.array([" ".join(words)])).hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=30), max_size=5),
    st.integers(1, 4),
    st.integers(0, 6),
)
def test_winnow_selects_one_consistent_fingerprint_per_window(
    texts, ngram_size, extra_words
):
    window_size = ngram_size + extra_words
    words = Words.of(pa.array([" ".join(text) for text in texts], pa.string()))
    tokens = words.strings().to_pylist()
    fingerprints = {}
    window_starts = []
    for text_index, hash_value, position, start, end in zip(
        *winnow(words, words.hashes(), window_size, ngram_size)
    ):
        assert words.bounds[text_index] <= start and end <= words.bounds[text_index + 1]
        for offset in range(start, end - window_size + 1):
            fingerprint = (hash_value, position - offset)
            assert (
                fingerprints.setdefault(
                    tuple(tokens[offset : offset + window_size]), fingerprint
                )
                == fingerprint
            )
            window_starts.append(offset)
    assert (
        len(window_starts)
        == len(set(window_starts))
        == sum(max(len(text) - window_size + 1, 0) for text in texts)
    )


def test_groups_are_not_split_across_batches():
    batches = [
        pa.record_batch({"group": np.array(keys, np.int64)})
        for keys in ([1, 1], [], [1, 2, 3], [3], [4])
    ]
    assert [
        batch["group"].to_pylist()
        for batch in align_batches_to_groups(batches, "group")
    ] == [[1, 1, 1, 2], [3, 3], [4]]
