"""Toxic sentences are found from labels of whole documents. The insults are made up for the test."""

from __future__ import annotations

import math
import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg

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
from tillwise.llm import noisy_or, toxicity
from tillwise.llm.noisy_or import Bags, NoisyOr, chance
from tillwise.llm.queries import read_corpus_table, toxic_documents
from tillwise.llm.toxicity import train_toxicity_model, score_toxicity

INSULTS = ["grumblefink", "snorkwit", "blathergob", "Dunderplotz"]


def generate_document(seed, num_sentences=8):
    """Return ``(text, label, toxic_sentences)``. Every fourth seed produces one or two toxic sentences."""
    rng = random.Random(seed)
    sentences = [
        generate_text(1000 * seed + i, rng.randint(3, 12), "ör")
        for i in range(num_sentences)
    ]
    toxic_positions = (
        sorted(rng.sample(range(num_sentences), rng.randint(1, 2)))
        if seed % 4 == 0
        else []
    )
    for pos in toxic_positions:
        sentences[pos] = sentences[pos].replace(" ", f" {rng.choice(INSULTS)} ", 1)
    text = "".join(
        sentence + rng.choice([". ", "! ", "?\n", "\n"]) for sentence in sentences
    )
    return text, int(bool(toxic_positions)), [sentences[pos] for pos in toxic_positions]


def make_labelled_documents(spark, rows):
    """Build the documents and labels DataFrames from ``(text, label)`` rows."""
    labels_df = create_dataframe(
        spark,
        [(None, 1), *enumerate(label for _, label in rows)],
        "doc_id long, toxic int",
    )
    return documents(
        spark, make_document_rows([text for text, _ in rows])
    ), add_conflicting_columns(labels_df)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (row[1], label) for row in make_edge_case_rows(20_000) for label in (0, None)
    ] + [("", 1), (None, 1), ("snorkwit", 7)]
    return train_toxicity_model(
        *make_labelled_documents(
            spark,
            [generate_document(seed, 2 + seed % 23)[:2] for seed in range(400)]
            + edge_cases,
        )
    )


def test_bag_is_positive_if_any_instance_is_positive():
    bags = Bags(np.array([3, 0, 1]), np.array([0, 0, 2, 3]), np.array([0, 1, 1, 0]))
    hazards = NoisyOr(np.array([2.0, 0.5]), -1.0, -0.5).hazards(bags)
    instance_probs = [
        1 / (1 + math.exp(1 + 0.5 * math.log(3) - weight_sum))
        for weight_sum in (2.5, 0, 0.5)
    ]
    outcomes = [outcome for outcome in product([False, True], repeat=3) if any(outcome)]
    bag_prob = sum(
        math.prod(
            prob if is_positive else 1 - prob
            for prob, is_positive in zip(instance_probs, outcome)
        )
        for outcome in outcomes
    )
    assert np.allclose(chance(hazards[:3]), instance_probs) and chance(
        hazards[:3].sum()
    ) == pytest.approx(bag_prob)


@pytest.mark.parametrize(
    "hidden_share, is_learned", [(noisy_or.HIDDEN_SHARE, True), (0, False)]
)
def test_instance_dropout_enables_learning_co_occurring_feature(
    monkeypatch, hidden_share, is_learned
):
    monkeypatch.setattr(noisy_or, "HIDDEN_SHARE", hidden_share)
    # Each bag has two instances. The first 200 bags have the common feature; 60 of those also have the rare one.
    instances = np.concatenate([2 * np.arange(200), 2 * np.arange(60) + 1])
    bags = Bags(np.full(1000, 2), instances, instances % 2)
    fitted_model, refitted_model = (
        NoisyOr.fit(bags, np.arange(1000) < 200, np.ones(1000), 2) for _ in range(2)
    )
    rare_only_bag = Bags(np.array([2]), np.array([1]), np.array([1]))
    assert (chance(fitted_model.hazards(rare_only_bag).sum()) >= 0.5) == is_learned
    assert fitted_model.weights.tolist() == refitted_model.weights.tolist()


def test_locates_toxic_sentences_in_unseen_documents(spark, model):
    cases = [generate_document(seed) for seed in range(1000, 1200)]
    for row in score_toxicity(
        documents(spark, make_document_rows([case[0] for case in cases])), model
    ).collect():
        assert (
            row.predicted,
            [row.text[span.start : span.end] for span in row.toxic_spans],
        ) == cases[row.doc_id][1:]


def test_long_documents_are_scored_without_length_bias_or_truncation(spark, model):
    long_text = generate_document(1, 20_000)[0]
    texts = [long_text, f"{long_text}you {' '.join(INSULTS)}", "such grumblefinks"]
    rows = sorted(
        score_toxicity(documents(spark, make_document_rows(texts)), model).collect()
    )
    assert [row.predicted for row in rows] == [0, 1, 1] and rows[1].toxic_spans[
        0
    ].start == len(long_text)


def test_scores_all_edge_case_rows(spark, model):
    scored_df = score_toxicity(documents(spark, make_edge_case_rows()), model)
    rows = scored_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.5 and not row.toxic_spans for row in rows
    )
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}
    assert_extra_columns_preserved(scored_df, {"score"})
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, None, None, None)]), model).first().score
        == 0
    )


@pytest.mark.parametrize(
    "rows", [[], [("snorkwit", 1)], [("fine", 0)], [("", 1), ("...", 0)]]
)
def test_predicts_non_toxic_without_examples_of_both_classes(spark, rows):
    untrained_model = train_toxicity_model(*make_labelled_documents(spark, rows))
    assert (
        score_toxicity(
            documents(spark, make_document_rows(["snorkwit"])), untrained_model
        )
        .first()
        .predicted
        == 0
    )


def test_training_sample_is_bounded_and_importance_weighted(spark):
    rows = [(f"text {i}", int(i < 200)) for i in range(2000)]
    texts, labels, sample_weights = toxicity._sample_training_data(
        *make_labelled_documents(spark, rows), 100
    )
    assert 80 <= len(texts) <= 100 and 0.35 < labels.mean() < 0.65
    assert set(zip(labels, sample_weights)) == {(True, 1), (False, 9)}


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    cases = [generate_document(seed) for seed in range(200)]
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(200)]

    def compute_scores(flip_held_out):
        label_rows = [
            (doc_id, case[1] ^ (flip_held_out and held_out[doc_id]))
            for doc_id, case in enumerate(cases)
        ]
        docs_df = documents(spark, make_document_rows([case[0] for case in cases]))
        labels_df = create_dataframe(spark, label_rows, "doc_id long, toxic int")
        data_dir = tmp_path_factory.mktemp("corpus")
        return sorted(
            toxic_documents(
                spark, write_tables(data_dir, documents=docs_df, labels=labels_df)
            ).collect()
        )

    baseline_rows = compute_scores(False)
    assert (
        baseline_rows == compute_scores(True)
        and [row.held_out for row in baseline_rows] == held_out
    )


def test_held_out_accuracy_on_sample_corpus(spark, large_shop):
    scored_df = toxic_documents(spark, large_shop).join(
        read_corpus_table(spark, large_shop, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.where("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01
