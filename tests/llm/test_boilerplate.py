"""Test that lines appearing on enough distinct sites are removed, regardless of sketch estimation error."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import hll_sketch_estimate

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
)
from tillwise.llm.boilerplate import (
    hash_lines,
    build_line_sketches,
    remove_boilerplate,
    find_frequent_lines,
)


def test_removes_only_lines_shared_across_sites(spark):
    cases = [
        ("a", "banner\nfirst\n\nmenu\nbanner", "first\n\nmenu", 2),
        ("b", "second\n  banner\r\n\npair\n", "second\n\npair\n", 1),
        (None, "banner", "", 1),
        (None, "pair\n\n", "pair\n\n", 0),
        (None, "pair\nBanner", "pair\nBanner", 0),
        *[("a", "menu", "menu", 0)] * 20,
    ]
    rows = [(i, text, None, site) for i, (site, text, _, _) in enumerate(cases)]
    cleaned_df = remove_boilerplate(
        documents(spark, rows + make_edge_case_rows()), min_sites=3
    )
    expected = [
        (i, cleaned, text.count("\n") + 1, n_removed)
        for i, (_, text, cleaned, n_removed) in enumerate(cases)
    ]
    expected += [
        (row[0], row[1], 0 if row[1] is None else row[1].count("\n") + 1, 0)
        for row in make_edge_case_rows()
    ]
    assert Counter(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed").collect()
    ) == Counter(expected)
    assert_extra_columns_preserved(cleaned_df, {"n_lines", "n_removed"})


@pytest.mark.parametrize("keep_syndicated", [False, True])
def test_matches_brute_force_on_random_texts(spark, keep_syndicated):
    rng = random.Random(0)
    lines = ["", " ", " line 1\r", *(f"line {i}" for i in range(80))]
    texts = [
        "\n".join(rng.choices(lines, range(83, 0, -1), k=rng.randint(1, 5)))
        for _ in range(300)
    ]
    rows = [
        (doc_id, text, None, rng.choice([None, *"abcdefghijklmnopqrst"]))
        for doc_id, text in enumerate(texts)
    ]
    site_counts = Counter(
        line
        for line, _ in {
            (line.strip(), row[3]) for row in rows for line in row[1].split("\n")
        }
    )

    def clean_text(doc_id, text):
        cleaned = "\n".join(
            line
            for line in text.split("\n")
            if not line.strip() or site_counts[line.strip()] < 10
        )
        is_syndicated = (
            not cleaned.strip() and len({row[3] for row in rows if row[1] == text}) > 1
        )
        return (
            text
            if keep_syndicated and is_syndicated and doc_id == texts.index(text)
            else cleaned
        )

    result_df = remove_boilerplate(
        documents(spark, rows), keep_syndicated=keep_syndicated
    ).select("doc_id", "text")
    assert dict(result_df.collect()) == {
        doc_id: clean_text(doc_id, text) for doc_id, text in enumerate(texts)
    }


def test_exact_counts_correct_sketch_estimates_near_threshold(
    spark, without_broadcasts
):
    site_counts = [2, 100, *range(480, 520), 900]
    rows = [
        (
            n,
            "\n".join(f"on {count}" for count in site_counts if n < count),
            None,
            f"s{n}",
        )
        for n in range(900)
    ]
    docs = documents(spark, rows)
    lines_df = hash_lines(docs)
    estimates = (
        build_line_sketches(lines_df, precision=8)
        .select(hll_sketch_estimate("sketch"))
        .collect()
    )
    assert sorted(row[0] for row in estimates) != site_counts
    frequent_lines = find_frequent_lines(lines_df, 500, precision=8).collect()
    assert sorted(row.n_sites for row in frequent_lines if row.exact) == list(
        range(500, 520)
    )
    assert sum(not row.exact for row in frequent_lines) == 1
    first_doc = remove_boilerplate(docs, 500, precision=8).where("doc_id = 0").first()
    assert first_doc.text.split("\n") == [
        f"on {count}" for count in site_counts if count < 500
    ]


def test_handles_document_with_many_lines(spark):
    rows = [
        (1, "\n".join(f"banner\n{n}" for n in range(50_000)), None, "a"),
        (2, "banner", None, "b"),
    ]
    cleaned = (
        remove_boilerplate(documents(spark, rows), min_sites=2)
        .where("doc_id = 1")
        .first()
    )
    assert cleaned.text == "\n".join(map(str, range(50_000)))


def test_empty_input(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []
