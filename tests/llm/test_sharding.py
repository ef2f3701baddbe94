"""Test that shards are contiguous, balanced and numbered without gaps."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from pyspark.sql.functions import col, octet_length

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import create_dataframe, overridden
from tillwise.llm.queries import balanced_shards
from tillwise.llm.sharding import assign_shards, prefix_sums

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_contiguous_slots(rows):
    row_counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(row_counts)
        for slot in range(row_counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_prefix_sums_accumulate_across_range_partitions(spark):
    sizes = [random.Random(seed).randrange(1000) for seed in range(400)]
    df = create_dataframe(
        spark, list(enumerate(sizes)), "id long, weight long"
    ).repartition(5)
    with overridden(spark, NO_COALESCE_CONF):
        sums = prefix_sums(df, ["id"], col("weight"))
        actual = sorted(
            sums.rows_with(sums.frame, "rows_before", "bytes_before")
            .drop("weight")
            .collect()
        )
    assert actual == list(zip(range(400), range(400), accumulate(sizes, initial=0)))
    assert (sums.total, sums.largest) == (sum(sizes), max(sizes))


def test_shards_stay_balanced_with_skewed_key(spark):
    rows = [(i, 1 + i % 50) for i in range(600)] + [(7, 8)] * 300
    with overridden(spark, NO_COALESCE_CONF):
        sharded_rows = assign_shards(
            create_dataframe(spark, rows, "id long, weight long"),
            12,
            col("weight"),
            ["id"],
        ).collect()
    assert [
        row[:2] for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ] == sorted(rows)
    shard_sizes = [
        sum(row.weight for row in sharded_rows if row.shard == shard)
        for shard in range(12)
    ]
    assert max(abs(size - sum(shard_sizes) / 12) for size in shard_sizes) <= 50
    assert_contiguous_slots(sharded_rows)


def test_small_duplicate_groups_stay_in_one_shard(spark, tmp_path):
    texts = [generate_text(i // 4, 10) for i in range(800)] + [
        generate_text(-1000, 70),
        None,
        "é",
    ]
    rows = balanced_shards(
        spark,
        write_tables(tmp_path, documents=documents(spark, make_document_rows(texts))),
    ).collect()
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for row in rows:
        text_bytes = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
            "bytes",
        )
        shards_by_text[text_bytes].add(row.shard)
        shard_sizes[row.shard] += row.size
    assert len(rows) == len(texts) and {
        len(shards) for shards in shards_by_text.values()
    } == {1}
    assert max(
        abs(shard_sizes[shard] - shard_sizes.total() / 24) for shard in range(24)
    ) <= max(row.size for row in rows)
    assert_contiguous_slots(rows)


def test_shard_assignment_matches_sequential_reference(spark):
    sizes = [random.Random(seed).choice([0, 3, 40, 900]) for seed in range(500)]
    target_size = -(-sum(sizes) // 7)
    next_slots = Counter()
    expected = []
    for row_id, (size, offset) in enumerate(zip(sizes, accumulate(sizes, initial=0))):
        shard = min((offset + size // 2) // target_size, 6)
        expected.append((row_id, size, shard, next_slots[shard]))
        next_slots[shard] += 1
    df = create_dataframe(
        spark, list(enumerate(sizes)), "id long, weight long"
    ).repartition(5)
    with overridden(spark, NO_COALESCE_CONF):
        assert sorted(assign_shards(df, 7, col("weight"), ["id"]).collect()) == expected


def test_groups_of_small_documents_are_colocated_within_balance_tolerance(
    spark, tmp_path
):
    texts = [f"text number {i // 3:05d}" for i in range(3003)] + [
        "the same for many"
    ] * 1500
    rows = balanced_shards(
        spark,
        write_tables(tmp_path, documents=documents(spark, make_document_rows(texts))),
    ).collect()
    assert (
        len({(row.text_crc32, row.shard) for row in rows if row.doc_id < 3003}) == 1001
    )
    assert all(
        abs(24 * count / len(rows) - 1) <= 0.03
        for count in Counter(row.shard for row in rows).values()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    def shard_documents(rows):
        return assign_shards(
            documents(spark, rows), 24, octet_length("text"), ["doc_id"], col("lang")
        )

    sharded_df = shard_documents(make_edge_case_rows())
    rows = sharded_df.collect()
    assert Counter(row[:4] for row in rows) == Counter(make_edge_case_rows()) and all(
        0 <= row.shard < 24 for row in rows
    )
    assert_contiguous_slots(rows)
    assert_extra_columns_preserved(sharded_df, {"shard", "slot"})
    assert shard_documents([]).collect() == []
