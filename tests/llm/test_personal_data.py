"""Test rule-based PII spans against Python regexes, and learned detection against ground truth.

All names, addresses, numbers and tokens in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import create_dataframe
from tillwise.llm.personal_data import (
    BASE_KINDS,
    _extract_candidates,
    find_personal_data,
    redact_spans,
)
from tillwise.llm.queries import (
    personal_data_spans,
    read_corpus_table,
    redacted_documents,
)
from tillwise.llm.weak_supervision import LabelModel


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        14 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_on_fuzzed_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"a@.-+_ (\n😀é07",
        "b@c.de",
        "10.0.0.255",
        "256",
        "4111 1111-1111 1111",
        "+49 (30) 555.0100",
        "0001",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 30_000,
        "a@" + "b." * 30_000,
        generate_text(1, 50_000) + " last@example.org",
    ]
    result_df = find_personal_data(
        documents(spark, make_document_rows(texts) + make_edge_case_rows())
    )
    rows = result_df.collect()
    assert len(rows) == len(texts) + len(make_edge_case_rows())
    for row in rows:
        assert [
            span[:3] for span in row.pii_spans if span.kind in BASE_KINDS
        ] == find_base_spans(row.text)
    assert {span.kind for row in rows for span in row.pii_spans} >= set(BASE_KINDS)
    assert_extra_columns_preserved(result_df, set())


def test_invalid_matches_are_filtered_before_shuffle(spark):
    numbers = ",".join(map(str, range(10_000, 60_000)))
    candidates_df = _extract_candidates(
        create_dataframe(
            spark, [(1, f"{numbers}, 10.0.0.1")], "doc_id long, text string"
        ).checkpoint()
    )
    assert [row[1:4] for row in candidates_df.collect()] == [
        ("ip", len(numbers) + 2, len(numbers) + 10)
    ]
    plan = (
        candidates_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "Filter" in before_shuffle and "Filter" not in after_shuffle


@pytest.mark.parametrize("prior", [0.5, 0.2, 0.85])
def test_prior_and_reliabilities_are_recovered_without_labels(prior):
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.995, 0.95, 0.85, 0.75, 0.65, 0.5])
    true_labels = rng.choice([-1, 1], (50_000, 1), p=[1 - prior, prior])
    is_correct, has_vote = rng.random((2, 50_000, 6)) < [[reliabilities], [[0.7] * 6]]
    positive_only_votes = rng.random((50_000, 1)) < 0.3
    votes = np.hstack(
        [
            np.where(is_correct, true_labels, -true_labels) * has_vote,
            positive_only_votes,
        ]
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert np.allclose(
        [model.prior, *model.reliabilities], [prior, *reliabilities, 0.5], atol=0.012
    )


def generate_pii_case(rng):
    """Return a random ``(value, is_pii)`` pair. Neither values nor their context come from a word list."""

    def fill_template(template):
        return "".join(
            rng.choice({"9": "0123456789", "h": "0123456789abcdef"}.get(char, char))
            for char in template
        )

    name = " ".join(
        generate_text(rng.random(), 2).replace(" ", "").title() for _ in range(2)
    )
    account = fill_template("9" * 18)
    pii_values = [
        fill_template("(299) 999-9999"),
        fill_template("299.999.9999"),
        fill_template("299-19-1999"),
        fill_template("4999 9999 9999 9999"),
        fill_template("2001:db8:hhhh::hhh:hhhh"),
        fill_template("h" * 32),
        f"DE{98 - int(account + '131400') % 97:02d}{account}",
        f"{name.split()[0].lower()} (at) {generate_text(rng.random(), 1)} (dot) test",
        name,
    ]
    non_pii_values = [
        fill_template("19:39:29"),
        fill_template("1" + "9" * 12),
        fill_template("setting_of_the_layer_99"),
        f"XX00{account}",
    ]
    non_pii_values += [fill_template("000-99-9999"), f"{name} Bridge"]
    return rng.choice(
        [(value, True) for value in pii_values]
        + [(value, False) for value in non_pii_values]
    )


def test_classifier_precision_and_recall_without_cue_words(spark, record_property):
    rng = random.Random(1)
    cases = [(f"{generate_text(i, 6)} ", *generate_pii_case(rng)) for i in range(1500)]
    docs_df = documents(
        spark,
        make_document_rows(
            [f"{prefix}{value} {generate_text(-1, 3)}" for prefix, value, _ in cases]
        ),
    )
    predicted = {
        (row.doc_id, *span[1:3])
        for row in find_personal_data(docs_df).collect()
        for span in row.pii_spans
    }
    expected = {
        (doc_id, len(prefix), len(prefix + value))
        for doc_id, (prefix, value, is_pii) in enumerate(cases)
        if is_pii
    }
    precision, recall = (
        len(predicted & expected) / len(spans) for spans in (predicted, expected)
    )
    record_property("precision and recall", (precision, recall))
    assert precision >= 0.95 and recall >= 0.8


def test_redacts_pii_and_preserves_other_text(spark, tmp_path):
    pii_texts = [
        "we met {Maria Holzbrink} there",
        "ask Dr. {Okoro Vantreese} about it",
        "call {(202) 555-0143} today",
        "write to {kim.lee [at] example [dot] org}",
        "her ssn is {219-45-7801}",
        "pay to {GB82 WEST 1234 5698 7654 32} now",
        "card {4929 1834 7721 0043} was mistyped",
        "from {2001:db8::8a2e:370:7334} again",
        'token = "{f3a9c04be17d55a0c2e8b6149d7f30ab}"',
        "😀 {ann@example.com} and {192.0.2.17}",
    ]
    non_pii_texts = [
        "under the Apache License",
        "they crossed Green River",
        "isbn 9780306406157",
        "at 12:30:45 sharp",
        "the form shows 000-00-0000",
        "see configuration_value_number_1",
        "it weighs 123456789012345 kg",
        generate_text(1, 300),
    ]
    texts = [
        f"{generate_text(i, 4)} {text}"
        for i in range(10)
        for text in pii_texts + non_pii_texts
    ]
    docs_df = documents(
        spark, make_document_rows([re.sub("[{}]", "", text) for text in texts])
    )
    redacted_df = redacted_documents(
        spark, write_tables(tmp_path, documents=docs_df), mask="#"
    )
    assert dict(redacted_df.collect()) == {
        doc_id: re.sub("{.*?}", "#", text) for doc_id, text in enumerate(texts)
    }


def test_span_counts_and_digests_on_sample_corpus(spark, medium_shop):
    docs_df = read_corpus_table(spark, medium_shop, "documents")
    for row in (
        personal_data_spans(spark, medium_shop)
        .join(docs_df, "doc_id", "full")
        .collect()
    ):
        spans = find_base_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert set(serialized_spans) <= set(row.spans.split(",")) and (
            re.search("[0-9]", row.text) or not row.spans
        )


def test_handles_empty_input_and_null_text(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
    result_df = find_personal_data(documents(spark, [(1, None, None, None)]))
    assert result_df.select(redact_spans(col("text"), col("pii_spans"))).collect() == [
        (None,)
    ]
