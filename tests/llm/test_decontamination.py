"""Test that winnowing finds exactly the same matches as a brute-force comparison of all windows."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpora import (
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_dataframe
from tillwise.llm import decontamination
from tillwise.llm.decontamination import mark_contamination, word_count

BENCHMARK_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def assert_matches_brute_force(spark, rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + window]), set()).add(
                item_id
            )
    marked_df = mark_contamination(
        documents(spark, rows), create_dataframe(spark, items, BENCHMARK_SCHEMA), window
    )
    actual = marked_df.withColumn("counted", word_count("text")).collect()
    assert len(actual) == len(rows)
    for row in actual:
        tokens = words(row.text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if matching_ids := ngram_index.get(
                    tuple(tokens[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matching_ids - {None}
        assert [
            position for span in row.hit_spans for position in range(*span)
        ] == sorted(hit_positions)
        assert (row.counted, row.n_hit, row.item_ids) == (
            len(tokens),
            len(hit_positions),
            sorted(item_ids),
        )
    return marked_df


def test_injected_passages_and_edge_case_rows(spark):
    item = generate_text(1, 40).split()
    texts = [
        f"{generate_text(100 + n, 20)} - {' '.join(item[n : n + 9 + n % 2])} - {generate_text(200 + n, 5)}"
        for n in range(30)
    ]
    texts += [",\n".join(item).upper(), "A Short: item!", "a short itemised list"]
    items = [
        (1, " ".join(item)),
        (10, "a short item"),
        (10, "a short item"),
        (2, "a SHORT item"),
        (3, None),
        (4, "?"),
    ]
    items += [
        (None, "echo echo"),
        (5, " ".join(make_edge_case_rows()[4][1].split()[-12:])),
    ]
    assert_extra_columns_preserved(
        assert_matches_brute_force(
            spark, make_document_rows(texts) + make_edge_case_rows(), items, 10
        ),
        {"n_hit"},
    )


@pytest.mark.parametrize("window", [1, 6])
def test_small_vocabulary_with_saturated_filter_and_no_broadcast(
    spark, without_broadcasts, monkeypatch, window
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(80)]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randrange(4, 14))))
        for item_id in range(12)
    ]
    assert_matches_brute_force(spark, make_document_rows(texts), items, window)


@pytest.mark.parametrize("sharing", [50, 200])
def test_items_sharing_a_prompt_do_not_cause_join_fanout(spark, monkeypatch, sharing):
    join_row_counts = []
    original_confirmed_windows = decontamination._confirmed_windows

    def confirmed_windows_spy(docs, classes):
        join_row_counts.append(original_confirmed_windows(docs, classes).count())
        return original_confirmed_windows(docs, classes)

    monkeypatch.setattr(decontamination, "_confirmed_windows", confirmed_windows_spy)
    prompt = [f"prompt{i}" for i in range(12)]
    items = [
        (item_id, f"{' '.join(prompt)} {generate_text(item_id, 12)}")
        for item_id in range(sharing)
    ]
    texts = [
        f"page{i} {' '.join(prompt[: 12 if i < 10 else 9])} end" for i in range(100)
    ]
    assert_matches_brute_force(spark, make_document_rows(texts), items, 10)
    assert join_row_counts == [10 * 3]


def test_empty_tables(spark):
    assert_matches_brute_force(spark, make_document_rows(["some words"]), [], 10)
    assert_matches_brute_force(spark, [], [(1, "some words")], 10)
