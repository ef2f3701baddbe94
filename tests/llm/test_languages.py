"""Test the word tagger against brute force, and language identification on held-out, mixed and edge-case texts."""

from __future__ import annotations

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tillwise.llm.crf import chain_posteriors, forward_backward
from tillwise.llm.languages import identify_languages, train_language_tagger
from tillwise.llm.queries import document_languages, read_corpus_table

LANGUAGES = list(SYLLABLES)
TRAINING_ROWS = [
    (
        doc_id,
        generate_text(doc_id, 80, LANGUAGES[doc_id % 3]),
        LANGUAGES[doc_id % 3],
        "s",
    )
    for doc_id in range(90)
]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_language_tagger(
        documents(spark, TRAINING_ROWS + make_edge_case_rows())
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 5, 1, 4])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    posteriors = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        positions, paths = np.arange(start, end), [
            np.array(path) for path in product(range(3), repeat=end - start)
        ]
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            posteriors[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, lengths, transitions)
    assert np.allclose(actual[0], posteriors) and np.allclose(
        actual[1], transition_counts
    )


def test_long_text_posteriors_match_unchunked_chain():
    rng = np.random.default_rng(2)
    lengths = np.array([3000, 7, 0, 512, 513, 1024])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = 5 * np.eye(3) + rng.normal(size=(3, 3))
    expected, _ = forward_backward(scores, lengths[lengths > 0], transitions)
    assert np.allclose(chain_posteriors(scores, lengths, transitions), expected)


def test_training_does_not_truncate_sampled_texts(spark):
    text = "first " * 9 + generate_text(1, 3000) + " last" * 9
    (lexicon,) = train_language_tagger(
        documents(spark, [(1, text, "ka", "s")])
    ).lexicons
    assert {"first", "last"} <= set(lexicon.to_pylist())


def test_learned_transitions_favour_same_language(tagger):
    assert (tagger.transitions.argmax(axis=1) == np.arange(3)).all()


def test_spans_match_language_boundaries(spark, tagger):
    segments = [
        (generate_text(500, 12, "ör"), "ör"),
        (generate_text(501, 60, "ço"), "ço"),
        (generate_text(502, 8, "ka"), "ka"),
    ]
    text = "😀 " + ", ".join(segment for segment, _ in segments) + "."
    rows = [(1, "ñ", None, None), (2, text, "ka", None)]
    row = (
        identify_languages(documents(spark, rows).coalesce(1), tagger)
        .where("doc_id = 2")
        .first()
    )
    assert [
        (text[span.start : span.end], span.lang) for span in row.lang_spans
    ] == segments
    letter_counts = [len(segment.replace(" ", "")) for segment, _ in segments]
    assert (row.lang_pred, row.score) == (
        "ço",
        pytest.approx(letter_counts[1] / sum(letter_counts), abs=0.02),
    )


def test_prediction_uses_full_text(spark, tagger):
    text = generate_text(1, 3000, "ka") + " " + generate_text(2, 9000, "ör")
    assert (
        identify_languages(documents(spark, [(1, text, "ka", "s")]), tagger)
        .first()
        .lang_pred
        == "ör"
    )


def test_every_edge_case_row_gets_a_prediction(spark, tagger):
    result_df = identify_languages(documents(spark, make_edge_case_rows()), tagger)
    rows = result_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if any(char.isalpha() for char in row.text or ""):
            assert (
                row.lang_pred in ([row.lang] if row.lang else LANGUAGES)
                and 0 < row.score <= 1
            )
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])
    assert_extra_columns_preserved(result_df, {"score", "lang_pred"})


def test_empty_training_set_and_empty_input(spark, tagger):
    untrained = train_language_tagger(documents(spark, []))
    assert {
        row.lang_pred
        for row in identify_languages(
            documents(spark, TRAINING_ROWS), untrained
        ).collect()
    } == {"und"}
    assert identify_languages(documents(spark, []), tagger).collect() == []


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path_factory):
    def predict(rows):
        corpus_dir = write_tables(
            tmp_path_factory.mktemp("corpus"), documents=documents(spark, rows)
        )
        return sorted(document_languages(spark, corpus_dir).collect())

    held_out = [zlib.crc32(str(row[0]).encode()) % 4 == 2 for row in TRAINING_ROWS]
    relabelled = [
        (row[0], row[1], "wrong" if is_held_out else row[2], "other")
        for row, is_held_out in zip(TRAINING_ROWS, held_out)
    ]
    predictions = predict(TRAINING_ROWS)
    assert (
        predictions == predict(relabelled)
        and [row.held_out for row in predictions] == held_out
    )


def test_held_out_accuracy_on_the_sample_corpus(spark, medium_shop):
    predictions_df = document_languages(spark, medium_shop).where("held_out")
    rows = predictions_df.join(
        read_corpus_table(spark, medium_shop, "documents"), "doc_id"
    ).collect()
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    )
