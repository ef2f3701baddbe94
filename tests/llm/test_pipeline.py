"""End-to-end tests that each pipeline stage removes only the data it targets."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tests.llm.test_packing import encode_reference_ids, get_tokenizer_path
from tests.support import create_dataframe

BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_produces_expected_output(spark, tmp_path):
    languages = list(SYLLABLES) * 20
    clean_rows = [
        (n, generate_text(n, 120, lang), lang, f"site{n}")
        for n, lang in enumerate(languages)
    ]
    benchmark_text = generate_text(500, 30)
    rows = [
        (n, f"{text}\nall rights reserved", lang, site)
        for n, text, lang, site in clean_rows
    ] + [
        (100, "12345 !!!", "ka", "a"),
        (101, "all rights reserved", "ka", "a"),
        (102, clean_rows[0][1], "ka", "a"),
        (103, edited(clean_rows[3][1], 1, 1), "ka", "a"),
        (104, f"{generate_text(501, 50)} {benchmark_text}", "ka", "a"),
        (105, generate_text(502, 50, "ör"), None, "a"),
        *(
            (
                200 + n,
                f"{generate_text(503, 40)}\n{generate_text(504, 40)}",
                "ka",
                f"site{n}",
            )
            for n in range(12)
        ),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    data_dir = write_tables(
        tmp_path,
        documents=docs_df,
        benchmark=create_dataframe(spark, [(1, benchmark_text)], BENCHMARK_SCHEMA),
    )
    sequences_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in (docs_df, *stage_dfs)
    ]
    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert {100, 9000, 9001, 9002, 9003} <= dropped_ids[0] and not dropped_ids[0] & {
        *range(100),
        102,
        103,
        104,
        105,
        9004,
        9005,
    }
    assert [
        dropped_ids[1] | dropped_ids[0] & {101},
        dropped_ids[2],
        dropped_ids[3],
    ] == [{101, *range(201, 212)}, {102, 103, 9005}, {104}]

    output_by_id = {row.doc_id: row for row in stage_dfs[-1].collect()}
    assert [
        output_by_id[row[0]][:4] for row in clean_rows
    ] == clean_rows and output_by_id[105].lang == "ör"
    assert all(row.n_chars == len(row.text) for row in output_by_id.values())
    assert (
        output_by_id[200].text == f"{generate_text(503, 40)}\n{generate_text(504, 40)}"
    )
    assert_extra_columns_preserved(stage_dfs[-1], set())

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    token_counts = Counter()
    for row in sequences_df.collect():
        *pieces, padding = np.split(
            np.frombuffer(row.ids, "<u4"), np.cumsum(row.piece_lengths)
        )
        assert padding.tolist() == [0] * (4096 - row.n_tokens)
        for doc_id, start, piece in zip(row.doc_ids, row.starts, pieces):
            token_counts.update(
                (doc_id, *indexed_token)
                for indexed_token in enumerate(piece.tolist(), start)
            )
    encoded_docs = (
        (row.doc_id, [*encode_reference_ids(tokenizer, row.text), 2])
        for row in stage_dfs[-1].collect()
    )
    assert token_counts == Counter(
        (doc_id, *indexed_token)
        for doc_id, token_ids in encoded_docs
        for indexed_token in enumerate(token_ids)
    )


def test_handles_empty_input(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=documents(spark, []),
        benchmark=create_dataframe(spark, [], BENCHMARK_SCHEMA),
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
