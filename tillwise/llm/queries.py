"""Jobs that run the corpus operators on the tables in a data directory and return compact, comparable results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    crc32,
    lit,
    octet_length,
    sha2,
    sort_array,
    transform,
    xxhash64,
)

from tillwise.llm.boilerplate import remove_boilerplate
from tillwise.llm.decontamination import mark_contamination, word_count
from tillwise.llm.languages import identify_languages, train_language_tagger
from tillwise.llm.manifest_versions import (
    diff_manifests,
    get_latest_version,
    read_manifest,
    write_manifest,
)
from tillwise.llm.merkle import build_manifest, document_leaf
from tillwise.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tillwise.llm.neighbours import build_graph, exact_neighbours, search_graph
from tillwise.llm.packing import assemble_sequences, pack_pieces
from tillwise.llm.personal_data import BASE_KINDS, find_personal_data, redact_spans
from tillwise.llm.repeats import remove_repeats
from tillwise.llm.search import build_index, search
from tillwise.llm.sharding import assign_shards
from tillwise.llm.tokenizing import tokenize_into_chunks, with_token_ids
from tillwise.llm.toxicity import train_toxicity_model, score_toxicity
from tillwise.llm.warc import read_archive, write_archive
from tillwise.operators.stored import materialise_with_stats, tidy, written
from tillwise.sources.tables import table_location
from tillwise.sources.workspace import resolve_output_dir

# Per-document storage overhead in a shard, in addition to the text.
RECORD_OVERHEAD_BYTES = 8
# Default tokenizer file under TOKENIZER_DIR, and the end-of-document token id.
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, inferring the schema from its files."""
    return spark.read.parquet(table_location(spark, data_dir, name).path)


def document_languages(
    spark: SparkSession, data_dir: str, *, sample_documents: int = 2000
) -> DataFrame:
    """Predict each document's language. A deterministic 25% split is ``held_out`` of training for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    tagger = train_language_tagger(docs.where(~col("held_out")), sample_documents)
    return identify_languages(docs, tagger).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        array_size("lang_spans").alias("n_spans"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and keeping identical texts adjacent."""
    text = coalesce("text", lit(""))
    sizes_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    sharded_df = assign_shards(
        sizes_df, shards, col("size"), ["doc_id"], group=col("text_hash")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    max_length: int = 4096,
) -> DataFrame:
    """Tokenize the documents into chunks and assign each chunk a training sequence and offset."""
    return packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file, max_length
    )


@tidy
def packing_plan(
    docs: DataFrame, tokenizer_file: str | None = None, max_length: int = 4096
) -> DataFrame:
    """Return the packed chunks of ``docs``, with a checksum in place of their token ids."""
    tokenizer_file = _resolve_tokenizer_path(tokenizer_file)
    checksum = crc32("ids")
    chunks = (
        tokenize_into_chunks(docs, tokenizer_file, max_length, END_ID)
        .withColumn("ids_crc32", checksum)
        .drop("ids")
    )
    packed_df, stats = materialise_with_stats(
        pack_pieces(chunks, max_length), written, cut=count_if("is_cut")
    )
    if stats["cut"]:
        split_df = with_token_ids(
            packed_df.where("is_cut"), docs, tokenizer_file, END_ID
        ).withColumn("ids_crc32", checksum)
        packed_df = packed_df.where("NOT is_cut").unionByName(split_df.drop("ids"))
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


@tidy
def training_sequences(
    docs: DataFrame, tokenizer_file: str | None = None, max_length: int = 4096
) -> DataFrame:
    """Build padded token sequences from ``docs``. See ``assemble_sequences`` for the output schema."""
    tokenizer_file = _resolve_tokenizer_path(tokenizer_file)
    packed_df = written(
        pack_pieces(
            tokenize_into_chunks(docs, tokenizer_file, max_length, END_ID).drop("ids"),
            max_length,
        )
    )
    return assemble_sequences(
        with_token_ids(packed_df, docs, tokenizer_file, END_ID), max_length
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """For each document, count the words in n-grams shared with the benchmark, and the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    word_counts_df = docs.select("doc_id", "text", word_count("text").alias("n_words"))
    return mark_contamination(word_counts_df, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicates, label each cluster with its smallest id, and mark that document as the one to keep."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(threshold)
    ).drop("key")


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = 35
) -> DataFrame:
    """Remove repeated passages and return word counts and a digest of the remaining text."""
    cleaned_df = remove_repeats(read_corpus_table(spark, data_dir, "documents"), window)
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


@tidy
def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_every: int = 20,
    recall: float = 0.95,
    degree: int = 24,
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_every``.

    The search continues until the measured recall reaches ``recall``. A recall of 1 uses brute-force search.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % query_every == 0)
    if recall >= 1:
        return exact_neighbours(vectors, queries, k)
    return search_graph(build_graph(vectors, k, degree), queries, k, recall)


def boilerplate_lines(
    spark: SparkSession, data_dir: str, *, min_sites: int = 10
) -> DataFrame:
    """Remove lines shared by many sources and return each cleaned text with its original and removed line counts."""
    cleaned_df = remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents"), min_sites
    )
    return cleaned_df.select("doc_id", "n_lines", "n_removed", "text")


def web_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, with duplicate payloads as revisit records, and read the records back."""
    archive_dir = resolve_output_dir(spark, output_dir, "web_archive")
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of the base spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(
            _format_spans(filter_by_kind(*BASE_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("pii_spans"), "kind", "start", "end"),
    )


def redacted_documents(
    spark: SparkSession, data_dir: str, *, mask: str = "[redacted]"
) -> DataFrame:
    """Return each text with its PII replaced by ``mask``."""
    pii_df = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return pii_df.select(
        "doc_id", redact_spans(col("text"), col("pii_spans"), mask).alias("text")
    )


def toxic_documents(
    spark: SparkSession, data_dir: str, *, sample_documents: int = 8000
) -> DataFrame:
    """Score each document for toxicity and locate its toxic sentences. A deterministic 20% split is ``held_out``."""
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(
        docs,
        read_corpus_table(spark, data_dir, "labels").where(~held_out),
        sample_documents,
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        _format_spans(col("toxic_spans"), "start", "end"),
    )


@tidy
def dataset_manifest(
    spark: SparkSession, data_dir: str, *, fanout: int = 16
) -> DataFrame:
    """Build a Merkle tree of the corpus and return each document's leaf and inclusion proof."""
    manifest = build_manifest(
        read_corpus_table(spark, data_dir, "documents"), document_leaf(), fanout
    )
    return manifest.proofs().drop("note")


@tidy
def manifest_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a new version of the corpus manifest and list the documents changed since the previous version.

    No version is written if the corpus is unchanged.
    """
    manifest_dir = resolve_output_dir(spark, output_dir, "manifests")
    version = get_latest_version(manifest_dir)
    previous = read_manifest(manifest_dir / f"version={version}") if version else None
    manifest = build_manifest(
        read_corpus_table(spark, data_dir, "documents"), document_leaf()
    )
    if previous is None or previous.root != manifest.root:
        write_manifest(manifest, manifest_dir / f"version={version + 1}")
    return diff_manifests(previous, manifest)


@tidy
def ranked_search(spark: SparkSession, data_dir: str, *, k: int = 50) -> DataFrame:
    """For each benchmark item, find the ``k`` documents with the highest BM25 score."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search(build_index(docs), benchmark, k)


def _resolve_tokenizer_path(file: str | None) -> str:
    return file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    entries = transform(
        spans, lambda span: concat_ws(":", *(span[field] for field in fields))
    )
    return array_join(entries, ",").alias("spans")
