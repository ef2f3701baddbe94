"""A persistent search index that supports incremental appends.

A signature depends only on its own document, and document frequencies and totals are additive. Each batch of
documents is therefore indexed once, as a *segment*, and the combined segments rank exactly like a full rebuild.
Texts are not copied; a row count and checksum verify that a corpus still matches the one that was indexed.
"""

from __future__ import annotations

import json
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from tillwise.llm.frames import row_key
from tillwise.llm.search import SearchIndex, build_index
from tillwise.operators.stored import collect_stats, tidy
from tillwise.sources.files import Location
from tillwise.sources.reports import replace_table

# Commit marker, written last. A segment without this file is incomplete and is ignored.
TOTALS_FILENAME = "totals.json"


def add_segment(index_dir: Location, name: str, docs: DataFrame) -> None:
    """Index a batch of documents as a named segment. Edge cases are handled as in ``build_index``.

    This is idempotent for the same name and documents, so an interrupted job can safely be rerun.
    """
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(f"{name!r} cannot name a segment")
    totals_file = index_dir / "segments" / name / TOTALS_FILENAME
    tally = _compute_count_and_checksum(docs)
    if not totals_file.exists():
        _write_segment(docs, totals_file.parent, tally)
    elif json.loads(totals_file.read_text())["tally"] != tally:
        raise ValueError(f"the segment {name} holds other documents")


def open_index(index_dir: Location, docs: DataFrame) -> SearchIndex:
    """Load all committed segments. Raises ``ValueError`` unless ``docs`` matches their documents, in any order."""
    segments = {
        file.parent: json.loads(file.read_text())
        for file in index_dir.glob(f"segments/*/{TOTALS_FILENAME}")
    }
    indexed_tally = Counter()
    for totals in segments.values():
        indexed_tally.update(totals["tally"])
    if indexed_tally != Counter(_compute_count_and_checksum(docs)):
        raise ValueError(f"the documents are not those indexed in {index_dir.path}")
    if not segments:
        return build_index(docs)

    def read_table(name: str) -> DataFrame:
        return index_dir.spark.read.parquet(
            *((segment / name).path for segment in segments)
        )

    corpus_totals = (
        sum(totals[name] for totals in segments.values())
        for name in ("n_documents", "n_terms")
    )
    return SearchIndex(
        docs.select(row_key().alias("key"), "text"),
        read_table("blocks"),
        read_table("frequencies"),
        *corpus_totals,
    )


@tidy
def _write_segment(
    docs: DataFrame, segment: Location, tally: dict[str, int]
) -> DataFrame:
    index = build_index(docs)
    frequencies = (
        index.frequencies.dropna().groupBy("term").agg(F.sum("df").alias("df"))
    )
    replace_table(frequencies, segment / "frequencies")
    blocks = replace_table(index.blocks, segment / "blocks")
    totals = {
        "n_documents": index.n_documents,
        "n_terms": index.n_terms,
        "tally": tally,
    }
    (segment / TOTALS_FILENAME).write_text(json.dumps(totals))
    return blocks


def _compute_count_and_checksum(docs: DataFrame) -> dict[str, int]:
    """Return the row count and the sum of row hashes. Both are additive across segments."""
    row_hash = xxhash64("doc_id", "text", isnull("doc_id"), isnull("text")).cast(
        "decimal(28, 0)"
    )
    stats = collect_stats(
        docs.select(row_hash.alias("hash")),
        rows=count("*"),
        hashes=F.sum("hash").cast("string"),
    )
    return {name: int(value or 0) for name, value in stats.items()}
