"""Tests for tokenizer parity, cutting-pattern optimality and lossless sequence packing."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import zlib
from collections import Counter
from itertools import permutations, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    write_tables,
)
from tests.support import create_dataframe
from tillwise.llm import cutting_stock, tokenizing
from tillwise.llm.cutting_stock import (
    _build_greedy_basis,
    _invert_greedy_basis,
    solve_pricing_knapsack,
    cutting_patterns,
    round_up_rare_sizes,
)
from tillwise.llm.packing import assemble_sequences, pack_pieces
from tillwise.llm.queries import packed_sequences, packing_plan, read_corpus_table
from tillwise.llm.tokenizing import CachingTokenizer, tokenize_into_chunks

FRAGMENTS = [*"aZéÀÿß.,!'s1 \t\n\x0b\x1c\x85 ́İΣ中", "<|endoftext|>", "The", "'ll"]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_reference_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_caching_tokenizer_matches_reference_ids(name, by_word, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 40)
    encoder = CachingTokenizer(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    assert encoder.by_word == by_word

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = [encode_reference_ids(encoder.tokenizer, text) for text in texts]
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_reference()
    assert len(encoder.words) <= 40


@pytest.mark.parametrize("part", ["normalizer", "added_tokens"])
def test_multi_word_rules_disable_per_word_encoding(part):
    config = json.loads(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    if part == "normalizer":
        config[part]["normalizers"].append(
            {"type": "Replace", "pattern": {"String": "new york"}, "content": "ny"}
        )
    else:
        config[part].append(config[part][0] | {"id": 49408, "content": "new york"})
    encoder = CachingTokenizer(json.dumps(config))
    assert encoder.encode(pa.array(["in new york"]))[
        0
    ].tolist() == encode_reference_ids(encoder.tokenizer, "in new york")


@given(st.lists(st.integers(0, 1000), min_size=1, max_size=40))
@settings(deadline=None)
def test_inverts_greedy_basis(counts):
    demand = np.array([0, *counts], float)
    basis = _build_greedy_basis(demand)[0][:, demand > 0].T
    assert np.allclose(_invert_greedy_basis(basis) @ basis, np.eye(len(basis)))


def test_cutting_patterns_completes_after_fork():
    script = """
import subprocess, sys
import numpy as np
from tillwise.llm.cutting_stock import cutting_patterns
subprocess.run([sys.executable, "-c", ""], preexec_fn=int)
assert cutting_patterns(np.repeat([0, 5, 0], [1, 250, 262]))
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        timeout=60,
        check=True,
    )


def test_knapsack_finds_highest_value_pattern():
    prices = np.array([0, -0.1, 0.19, 0.31, 0, 0.52, 0.6, 0, 0, 0, 0.9])
    sizes = np.flatnonzero(prices)
    feasible_patterns = [
        counts
        for counts in product(range(6), repeat=len(sizes))
        if sizes @ counts <= 10
    ]
    patterns = solve_pricing_knapsack(sizes, prices[sizes], 10)
    assert (patterns @ sizes <= 10).all()
    assert (patterns @ prices[sizes]).max() == pytest.approx(
        max(prices[sizes] @ counts for counts in feasible_patterns)
    )


def test_patterns_outperform_first_fit_decreasing():
    """Check a classic case where first-fit decreasing uses 11/9 of the optimal sequence count."""
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = [6000, 6000, 6000, 12000]
    assert sum(count for _, count in cutting_patterns(demand)) == 9000


@settings(deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**10), min_size=1, max_size=40))
def test_patterns_meet_demand_exactly(counts):
    demand = np.array([0, *counts])
    plan = cutting_patterns(demand)
    assert all(pattern @ np.arange(len(demand)) <= len(counts) for pattern, _ in plan)
    assert (
        sum((pattern * count for pattern, count in plan), 0 * demand) == demand
    ).all()


@settings(deadline=None, max_examples=30)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=6))
def test_sequence_count_is_within_brute_force_bound(lengths):
    def count_next_fit_sequences(ordered_lengths):
        num_sequences, remaining = 0, 0
        for length in ordered_lengths:
            num_sequences, remaining = (
                (num_sequences, remaining - length)
                if length <= remaining
                else (num_sequences + 1, 30 - length)
            )
        return num_sequences

    planned_count = sum(
        count
        for _, count in cutting_patterns(1000 * np.bincount(lengths, minlength=31))
    )
    assert planned_count <= 1000 * min(
        map(count_next_fit_sequences, permutations(lengths))
    ) + len(lengths)


@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=200))
def test_rounding_preserves_piece_count_within_padding_budget(counts):
    histogram = np.array([0, *counts])
    demand = round_up_rare_sizes(histogram, 0.01)
    sizes = np.arange(len(histogram))
    assert (
        demand.sum() == histogram.sum()
        and (demand.cumsum() <= histogram.cumsum()).all()
    )
    assert demand @ sizes <= 1.01 * (histogram @ sizes)


def test_warns_about_remaining_optimality_gap(monkeypatch):
    monkeypatch.setattr(cutting_stock, "MAX_PRICINGS_PER_SIZE", 0)
    with pytest.warns(UserWarning, match="66.67% above"):
        cutting_patterns(np.bincount([6] * 100, minlength=11))


@pytest.mark.parametrize(
    "words", [range(24), [8], [2048, 2100, 3000]], ids=["short", "equal", "over_half"]
)
def test_padding_is_low_across_length_distributions(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(tokenizing, "PIECES_PER_ROW", 3)
    rng = np.random.default_rng(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    word_counts = rng.choice(words, int(300_000 / (1 + np.mean(words))))
    texts = [
        " ".join(rng.choice(["the", "red", "tea", "cup"], count))
        for count in word_counts
    ]
    rows = make_document_rows(texts) + make_document_rows(texts[:1]) * 20
    pieces = packed_sequences(
        spark, write_tables(tmp_path, documents=documents(spark, rows))
    ).collect()
    ids = [
        np.array([*encode_reference_ids(tokenizer, text), 2], "<u4") for text in texts
    ]
    sequence_lengths = Counter()
    position_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
        position_counts.update(
            (piece.doc_id, piece.start + pos) for pos in range(piece.length)
        )
    assert position_counts == Counter(
        (row[0], pos) for row in rows for pos in range(len(ids[row[0]]))
    )
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 4096
    )
    assert sequence_lengths.total() > 0.98 * 4096 * len(sequence_lengths)


def test_split_pieces_keep_correct_token_slices(spark):
    rows = [
        (
            doc_id,
            0,
            51 + doc_id,
            (1000 * doc_id + np.arange(51 + doc_id, dtype="<u4")).tobytes(),
        )
        for doc_id in range(40)
    ]
    packed_df = pack_pieces(
        create_dataframe(
            spark, rows, "doc_id long, start long, length long, ids binary"
        ),
        100,
    )
    sequences = assemble_sequences(packed_df, 100).collect()
    for row in sequences:
        pieces = zip(row.doc_ids, row.starts, row.piece_lengths)
        expected = [
            1000 * doc_id + start + pos
            for doc_id, start, length in pieces
            for pos in range(length)
        ]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected + [0] * (
            100 - row.n_tokens
        )
    assert (len(sequences), sum(row.n_tokens for row in sequences)) == (29, 2820)


def test_packing_round_trips_all_documents(spark):
    rows = make_document_rows(
        [generate_text(i, i % 90) for i in range(150)]
    ) + make_edge_case_rows(20_000)
    pieces_df = add_conflicting_columns(
        tokenize_into_chunks(
            documents(spark, rows), get_tokenizer_path(), 250, end_id=2
        )
    )
    packed_df = pack_pieces(pieces_df, 250, max_padding=1)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 250, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual = Counter()
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert (
            len(ids) == 250
            and (ids[sequences[piece.sequence_id].n_tokens :] == 7).all()
        )
        actual[
            piece.doc_id,
            piece.start,
            piece.doc_tokens,
            *ids[piece.offset :][: piece.length].tolist(),
        ] += 1
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*encode_reference_ids(tokenizer, text), 2]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 250])
            for start in range(0, len(ids), 250)
        )
    assert actual == expected
    assert_extra_columns_preserved(packed_df, {"start", "ids", "offset"})


def test_padding_is_low_on_sample_corpus(spark, medium_shop):
    pieces = sorted(
        packed_sequences(spark, medium_shop).collect(), key=lambda piece: piece.offset
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    sequence_lengths = Counter()
    docs = read_corpus_table(spark, medium_shop, "documents").collect()
    ids = {
        doc.doc_id: np.array([*encode_reference_ids(tokenizer, doc.text), 2], "<u4")
        for doc in docs
    }
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096 and sequence_lengths.total() == sum(
        map(len, ids.values())
    )
    assert sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert packing_plan(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_dataframe(
                spark,
                [(1, 0, n) for n in (None, 0, 9, 8)],
                "doc_id long, start long, length long",
            ),
            8,
        )
