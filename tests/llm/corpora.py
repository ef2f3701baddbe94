"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Three synthetic languages with distinct syllable sets.
SYLLABLES = {
    "ka": "ka ki ku ta ti to na ni mo ya shi tsu".split(),
    "ör": "ör sch ung ach ei pf lü berg tz keit ß ä".split(),
    "ço": "ão ço lh nh ra de os em qué ví ça mente".split(),
}
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    key found fields row results size part tie group shard slot first score lang_pred count draw site line number
    n_lines n_removed n_words n_hit node digest component_id kept copies start end window position seed kind value
    votes payload content place original vector ids links rank offset
""".split()


def generate_text(seed: int, n_words: int, lang: str = "ka") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(long_text_words: int = 200_000) -> list[tuple]:
    """Return rows covering nulls in every column, blank and long texts, duplicate rows and ids, and unusual characters."""
    duplicate_row = (9005, generate_text(9005, 60), "ka", "odd")
    return [
        (9000, None, "ka", "odd"),
        (9001, "", None, None),
        (9002, " \t\r\n\x0b\x0c\n", "ka", "odd"),
        (9003, "1234 ... \x00 ©", "ka", "odd"),
        (9004, generate_text(9004, long_text_words), "ka", "odd"),
        duplicate_row,
        duplicate_row,
        (9005, generate_text(9006, 60), "ka", "odd"),
        (None, generate_text(9007, 60), "ka", None),
        (None, None, None, None),
        (-9008, "Ünï CÖDE 中文　😀 é İΣ <|endoftext|> it's.", None, "odd"),
        (9009, "x" * 20_000, None, "odd"),
        (9010, "echo " * 500, None, "odd"),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns whose names collide with operator columns."""
    return add_conflicting_columns(
        create_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    )


def make_document_rows(texts: list[str]) -> list[tuple]:
    return [(doc_id, text, "ka", f"site{doc_id}") for doc_id, text in enumerate(texts)]


def assert_extra_columns_preserved(
    df: DataFrame, overwritten_columns: set[str]
) -> None:
    """Assert that column names are unique and extra columns are unchanged, except for ``overwritten_columns``."""
    assert len(df.columns) == len(set(df.columns))
    (row,) = (
        df.select(*sorted(set(CONFLICTING_COLUMN_NAMES) - overwritten_columns))
        .distinct()
        .collect()
    )
    assert set(row) == {"mine"}


def write_tables(output_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)
