"""Word-level language identification, which handles mixed-language texts.

A word is a lowercased run of letters and non-ASCII characters that contains at least one letter.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64

from tillwise.llm.arrays import to_list_array, run_bounds, text_slices
from tillwise.llm.crf import WordTagger, chain_posteriors
from tillwise.llm.frames import shared, expand_struct
from tillwise.llm.words import ALPHABETIC, Words
from tillwise.operators.stored import store

UNDETERMINED = "und"
# Limit on how much a task processes at once, measured as text bytes times the number of languages.
SLICE_CELLS = 4 << 20


def has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def train_language_tagger(docs: DataFrame, sample_documents: int = 2000) -> WordTagger:
    """Train a tagger on the full ``text`` of rows with a non-null ``lang``, using ``lang`` as every word's label.

    Uses a deterministic sample of at most ``sample_documents`` rows, stratified evenly by language.
    Sampled rows are deduplicated. If there is no labelled text, the tagger has no languages.
    """
    labelled = docs.where(col("lang").isNotNull())
    lang_counts = store(labelled.groupBy("lang").count())
    docs_per_lang = math.ceil(sample_documents / max(lang_counts.rows, 1))
    sample = (
        labelled.select("doc_id", "lang", "text")
        .join(lang_counts.lookup, "lang")
        .withColumn("draw", pmod(xxhash64("doc_id", "text"), "count"))
        .where((col("draw") < docs_per_lang) & has_letter("text"))
        .select("draw", "lang", "text")
        .distinct()
        .orderBy("draw", "lang", "text")
        .limit(sample_documents)
        .toArrow()
    )
    languages = sorted(set(sample["lang"].to_pylist()))
    words, word_counts = _flatten_words(sample["text"].combine_chunks())
    labels = pc.index_in(
        sample["lang"], pa.array(languages, sample["lang"].type)
    ).to_numpy()
    return WordTagger.fit(words, np.repeat(labels, word_counts), languages)


def identify_languages(docs: DataFrame, tagger: WordTagger) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns, using the full ``text`` as the only input.

    The prediction is the language with the largest expected share of word characters, and the score is that
    share. Spans are ``(start, end, lang)`` runs of words with the same most likely language, with offsets in
    code points. A text that is null or has no letters gets ``und``, a score of 0 and no spans, as does every
    text if the tagger had no training data. Ties are broken by language name. Each text is tagged as a single
    sequence, regardless of length. Duplicate rows get the same result, and empty input produces empty output.
    """
    get_tagger = shared(docs.sparkSession, tagger)
    slice_bytes = SLICE_CELLS // max(len(tagger.languages), 4)

    @arrow_udf(
        "lang_pred string, score double, lang_spans array<struct<start long, end long, lang string>>"
    )
    def tag_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _tag_texts(texts[batch], get_tagger())
                for batch in text_slices(texts, slice_bytes)
            ]
        )

    # Mark the UDF nondeterministic so that a filter on its output does not run the tagger a second time.
    return expand_struct(docs, tag_words.asNondeterministic()("text"))


def _flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count per text, tokenizing in batches to limit memory use."""
    chunks = []
    word_counts = np.zeros(len(texts), np.int64)
    for batch in text_slices(texts):
        words, tokens = _tokenize_words(texts[batch])
        chunks.append(tokens.dictionary_decode())
        word_counts[batch] = words.counts
    return pa.chunked_array(chunks, pa.string()).combine_chunks(), word_counts


def _tokenize_words(texts: pa.Array) -> tuple[Words, pa.DictionaryArray]:
    """Return the word offsets and the dictionary-encoded lowercase tokens."""
    runs = Words.of(texts, ALPHABETIC, lower=True)
    encoded = runs.strings().dictionary_encode()
    word_idx = np.flatnonzero(
        pc.match_substring_regex(encoded.dictionary, r"\pL").take(encoded.indices)
    )
    words = replace(
        runs,
        edges=runs.edges.reshape(-1, 2)[word_idx].ravel(),
        bounds=np.searchsorted(word_idx, runs.bounds),
    )
    return words, pa.DictionaryArray.from_arrays(
        encoded.indices.take(word_idx), pc.utf8_lower(encoded.dictionary)
    )


def _tag_texts(texts: pa.Array, tagger: WordTagger) -> pa.Array:
    lang_names = pa.array([*tagger.languages, UNDETERMINED], pa.string())
    words, tokens = _tokenize_words(
        texts if tagger.languages else pa.nulls(len(texts), pa.string())
    )
    posteriors = np.zeros((0, 1))
    if len(tokens):
        posteriors = chain_posteriors(
            tagger.scores(tokens), words.counts, tagger.transitions
        )

    has_words = words.counts > 0
    lengths = pc.utf8_length(tokens.dictionary).take(tokens.indices).to_numpy()
    expected_chars = np.add.reduceat(
        posteriors * lengths[:, None], words.bounds[:-1][has_words]
    )
    pred_idx = np.full(len(texts), len(tagger.languages))
    score = np.zeros(len(texts))
    pred_idx[has_words], score[has_words] = expected_chars.argmax(
        axis=1
    ), expected_chars.max(axis=1) / expected_chars.sum(axis=1)
    spans = _build_language_spans(words, posteriors.argmax(axis=1), lang_names)
    return pa.record_batch(
        {"lang_pred": lang_names.take(pred_idx), "score": score, "lang_spans": spans}
    ).to_struct_array()


def _build_language_spans(
    words: Words, labels: np.ndarray, lang_names: pa.Array
) -> pa.ListArray:
    text_idx = np.repeat(np.arange(len(words.counts)), words.counts)
    runs = run_bounds(text_idx * len(lang_names) + labels)
    start, end = words.code_point_spans(runs[:-1], runs[1:])
    spans = pa.record_batch(
        {"start": start, "end": end, "lang": lang_names.take(labels[runs[:-1]])}
    ).to_struct_array()
    return to_list_array(
        spans, np.bincount(text_idx[runs[:-1]], minlength=len(words.counts))
    )
