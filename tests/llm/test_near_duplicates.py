"""Test near-duplicate groups against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    edited,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tillwise.llm import near_duplicates
from tillwise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    min_max_signatures,
    near_duplicate_groups,
    shingle_sets,
)
from tillwise.llm.words import Words


def shingles(text):
    words = split_on_whitespace(ascii_lower(text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def assert_matches_brute_force(spark, rows, config):
    sets, groups = [shingles(row[1]) for row in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= round(100 * config.threshold) * (
            len(sets[i]) + len(sets[j]) - overlap
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    expected = Counter()
    for row, row_shingles, group in zip(rows, sets, groups):
        ids = [
            member[0]
            for member, member_group in zip(rows, groups)
            if member_group == group and member[0] is not None
        ]
        expected[
            row[0],
            len(row_shingles),
            min(ids, default=None),
            row[0] == min(ids, default=None),
        ] += 1
    actual = near_duplicate_groups(documents(spark, rows), config).drop("key").collect()
    assert Counter(map(tuple, actual)) == expected
    return Counter(groups)


def test_min_and_max_signatures_estimate_jaccard_similarity():
    texts = [generate_text(1, 400), edited(generate_text(1, 400), 2, 20)]
    left, right = map(shingles, texts)
    signatures = min_max_signatures(shingle_sets(pa.array(texts), 5), 4000)
    agreement = (signatures[0] == signatures[1]).mean(axis=0)
    assert np.allclose(agreement, len(left & right) / len(left | right), atol=0.03)


def test_transitive_matches_threshold_boundary_and_edge_case_rows(spark):
    chain = [generate_text(1, 200)]
    for step in range(12):
        chain.append(edited(chain[-1], step, 2))
    words = [f"w{i}" for i in range(24)]
    # A shingle overlap of 17/20 is exactly at the threshold, and 16/19 is just below it.
    borderline = [
        " ".join(part) for part in (words, words[:21], words[:0:-1], words[:3:-1])
    ]
    short_texts = [
        "Two Words",
        "two\nwords",
        "two words more",
        "Élan",
        "élan",
        generate_text(9007, 60),
    ]
    group_sizes = assert_matches_brute_force(
        spark,
        make_document_rows(chain + borderline + short_texts) + make_edge_case_rows(),
        SimilarityConfig(0.85),
    )
    assert max(group_sizes.values()) == len(chain)


def test_word_hash_collisions_do_not_merge_groups(spark):
    # These two synthetic words are constructed to have colliding hashes.
    word_a, word_b = "1˰1@\xff", "봀1xƋ!"
    assert len(set(Words.of(pa.array([word_a, word_b]), lower=True).hashes())) == 1
    texts = [
        word_a,
        word_b,
        f"a b {word_a} c d e",
        f"a b {word_b} c d e",
        " ".join([word_a] * 5 + [word_b] * 5),
    ]
    assert len(
        assert_matches_brute_force(
            spark, make_document_rows(texts), SimilarityConfig(0.85)
        )
    ) == len(texts)


@pytest.mark.parametrize("crowded_blocks", [0, 1000], ids=["screened", "compared"])
def test_splitting_large_buckets_into_blocks_preserves_matches(
    spark, without_broadcasts, monkeypatch, crowded_blocks
):
    monkeypatch.setattr(near_duplicates, "CROWDED_BLOCKS", crowded_blocks)
    base = generate_text(5, 240)
    outliers = [edited(base, i, 5) for i in range(25)]
    texts = outliers + [
        edited(outlier, 100 + i, 3) for i, outlier in enumerate(outliers)
    ]
    texts += [edited(base, 200 + i, 1) for i in range(30)] + [base] * 40
    group_sizes = assert_matches_brute_force(
        spark, make_document_rows(texts), SimilarityConfig(0.85, block_shingles=3000)
    )
    assert max(group_sizes.values()) >= 70 and list(group_sizes.values()).count(2) > 10


def test_text_compared_with_many_blocks_is_replicated_across_lanes(spark, monkeypatch):
    lane_counts = []
    original_tile_texts = near_duplicates._tile_texts

    def tile_texts_spy(tiles, candidates):
        lane_counts.append(tiles.groupBy("node", "lane").count().collect())
        return original_tile_texts(tiles, candidates)

    monkeypatch.setattr(near_duplicates, "BLOCKS_PER_LANE", 3)
    monkeypatch.setattr(near_duplicates, "_tile_texts", tile_texts_spy)
    base = generate_text(5, 240)
    outliers = [edited(base, i, 5) for i in range(6)]
    texts = (
        [edited(base, 200 + i, 1) for i in range(40)]
        + outliers
        + [f"{text} more" for text in outliers]
    )
    assert_matches_brute_force(
        spark, make_document_rows(texts), SimilarityConfig(0.85, block_shingles=3000)
    )
    assert len(lane_counts) == 2 and all(
        {0, 3, 6} <= {row.lane for row in pass_rows} for pass_rows in lane_counts
    )


def test_pages_sharing_a_template_skip_pairwise_comparison(spark, monkeypatch):
    template = generate_text(7, 184)
    tile_row_counts = []
    original_confirmed_links = near_duplicates._confirmed_links

    def confirmed_links_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_confirmed_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", confirmed_links_spy)
    # Any two pages share 180 of their 220 distinct shingles; only the last two pages have a near duplicate.
    texts = [
        template + "".join(f" own{page}x{word}" for word in range(20))
        for page in range(150)
    ]
    texts += [f"{text} more" for text in texts[-2:]]
    group_sizes = assert_matches_brute_force(
        spark, make_document_rows(texts), SimilarityConfig(0.85, block_shingles=3000)
    )
    assert len(group_sizes) == 150 and tile_row_counts[1] < 10 * len(texts)


def test_keeps_one_row_per_duplicate_group(spark):
    base = generate_text(5, 200)
    rows = [
        (3, base, None, "a"),
        (2, edited(base, 1, 1), None, "b"),
        (None, base, None, "c"),
        *make_edge_case_rows(100),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert Counter(row[:4] for row in deduplicated_df.collect()) == Counter(
        {rows[1], *make_edge_case_rows(100)}
    )
    assert_extra_columns_preserved(deduplicated_df, set())


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
