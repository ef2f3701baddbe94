"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, regardless of their names. No stage truncates long texts, and empty input produces empty
output. Stages that send texts to Python workers apply ``ARROW_DEFAULTS`` without overriding existing session settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from tillwise.llm.boilerplate import remove_boilerplate
from tillwise.llm.decontamination import mark_contamination
from tillwise.llm.languages import has_letter, identify_languages, train_language_tagger
from tillwise.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tillwise.llm.queries import read_corpus_table, training_sequences
from tillwise.session import ARROW_DEFAULTS, apply_defaults
from tillwise.sources.reports import write_table
from tillwise.sources.workspace import resolve_output_dir

# Set below 0.5 so that bilingual documents are kept.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language, and fill null ``lang`` values with the prediction.

    Null and empty texts are dropped, and long texts are scored in full. Ties are broken by language name, and
    duplicate rows get the same result. If there are no labels to train on, only texts without letters are dropped.
    """
    apply_defaults(spark, ARROW_DEFAULTS)
    tagger = train_language_tagger(docs)
    if not tagger.languages:
        return docs.where(has_letter("text"))
    accepted_df = identify_languages(_wrap_rows(docs), tagger).where(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unwrap_rows(accepted_df, lang=coalesce("row.lang", "lang_pred"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, recompute ``n_chars``, and drop boilerplate-only documents.

    For a text syndicated across sources, the copy with the smallest id is kept intact. Null and empty texts pass
    through, long texts are checked in full, null counts as a single source, and duplicate rows get the same result.
    """
    cleaned_df = remove_boilerplate(
        _wrap_rows(docs), site="row.source", keep_syndicated=True
    )
    filtered_df = cleaned_df.where((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return _unwrap_rows(
        filtered_df, text=col("text"), n_chars=length("text").cast("long")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, ties are broken by text hash, and identical rows are reduced to one. Null and empty texts
    never match other documents, and long texts are compared in full.
    """
    apply_defaults(spark, ARROW_DEFAULTS)
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, one match anywhere in a long text drops it, and duplicate rows get the same result.
    """
    apply_defaults(spark, ARROW_DEFAULTS)
    marked_df = mark_contamination(
        _wrap_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_rows(marked_df.where(col("n_hit") == 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into padded sequences of 4,096 token ids, each with the ``doc_ids`` of its chunks.

    A null or empty text yields only the end-of-text token, and a long text spans multiple sequences. Chunks of equal
    length are packed in id order, and duplicate rows are each packed.
    """
    apply_defaults(spark, ARROW_DEFAULTS)
    return training_sequences(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output to a new Parquet table for the next to read."""
    output_root = resolve_output_dir(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_root / name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in a ``row`` struct so operator output cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unwrap_rows(wrapped_df: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the ``row`` struct, applying ``updates`` only to columns it already contains."""
    row = col("row")
    for name in updates.keys() & set(wrapped_df.schema["row"].dataType.names):
        row = row.withField(name, updates[name])
    return wrapped_df.select(row.alias("row")).select("row.*")
