"""Score documents for toxicity and locate toxic sentences, using a model trained on document-level labels.

A document is a bag of sentences and is toxic if any sentence is; see ``noisy_or`` for the model. A sentence ends
at a newline, or at ``.``, ``!`` or ``?`` followed by whitespace. Its features are its words, with A-Z lowercased,
and their byte prefixes and suffixes, so the model generalises to other forms of a known word.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    pmod,
    when,
    xxhash64,
)

from tillwise.llm.arrays import (
    GOLDEN,
    to_list_array,
    mix64,
    lengths_to_offsets,
    run_bounds,
    text_slices,
)
from tillwise.llm.frames import shared, expand_struct
from tillwise.llm.noisy_or import Bags, NoisyOr, chance
from tillwise.llm.words import ALPHANUMERIC, Words

FEATURE_BITS = 22
PREFIX_BYTES = (3, 4, 5, 6, 7)
SUFFIX_BYTES = (4, 6)
# Feature selection threshold: the minimum log-likelihood ratio in favour of the toxic class.
MIN_EVIDENCE = 4.0
RESULT_SCHEMA = "score double, predicted int, toxic_spans array<struct<start long, end long, probability double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the ``features`` with positive weight, and a noisy-OR model over their indices."""

    features: np.ndarray
    noisy_or: NoisyOr


@dataclass(frozen=True)
class Sentences:
    """A batch of texts split into sentences. Sentence ``s`` covers word indices ``[bounds[s], bounds[s + 1])``.

    ``spelling`` maps words to vocabulary indices, so ``features[kind, spelling[word]]`` is a word's hashed feature.
    """

    words: Words
    bounds: np.ndarray
    spelling: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        words = Words.of(texts, ALPHANUMERIC, lower=True)
        data = np.frombuffer(words.data, np.uint8)
        terminators = np.flatnonzero(
            (data == ord("."))
            | (data == ord("!"))
            | (data == ord("?"))
            | (data == ord("\n"))
        )
        terminators = terminators[
            (data[terminators] == ord("\n")) | (data[terminators + 1] <= ord(" "))
        ]
        bounds = np.union1d(
            np.searchsorted(words.edges[::2], terminators), words.bounds
        )
        encoded = words.strings().dictionary_encode()
        return cls(
            words,
            bounds,
            encoded.indices.to_numpy(),
            _word_features(encoded.dictionary),
        )

    def bags(self, selected_features: np.ndarray) -> Bags:
        """Convert the texts to bags of sentences, encoding features as indices into ``selected_features``."""
        sentence_idx = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        is_selected = np.isin(self.features, selected_features, kind="table")
        matched_words = np.flatnonzero(is_selected.any(axis=0)[self.spelling])
        kind, match_idx = is_selected[:, self.spelling[matched_words]].nonzero()
        feature_idx = np.searchsorted(
            selected_features,
            self.features[kind, self.spelling[matched_words[match_idx]]],
        )
        return Bags(
            np.diff(np.searchsorted(self.bounds, self.words.bounds)),
            sentence_idx[matched_words[match_idx]],
            feature_idx,
        )

    def holders(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ``(text index, feature)`` pairs."""
        text_idx = np.repeat(np.arange(len(self.words.counts)), self.words.counts)
        pairs = np.sort(
            text_idx << FEATURE_BITS | self.features[:, self.spelling], axis=None
        )
        return np.divmod(pairs[run_bounds(pairs)[:-1]], 1 << FEATURE_BITS)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 8000
) -> ToxicityModel:
    """Train on each document's full ``text``, using ``(doc_id, toxic)`` labels with values 0 or 1.

    Training uses a deterministic stratified sample of at most ``sample_size`` labels, half per class, reweighted
    to the true class distribution. Rows with a null ID, label or text are dropped, and texts are deduplicated.
    If either class is missing, the model predicts everything as non-toxic.
    """
    texts, is_toxic, sample_weights = _sample_training_data(docs, labels, sample_size)
    row_slices = list(text_slices(texts))
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.zeros(0, np.int64), NoisyOr(np.zeros(0), -np.inf, 0))
    selected_features = _select_toxic_features(texts, is_toxic, row_slices)
    bag_batches = [
        Sentences.of(texts[row_slice]).bags(selected_features)
        for row_slice in row_slices
    ]
    offsets = lengths_to_offsets([batch.sizes.sum() for batch in bag_batches])
    all_bags = Bags(
        np.concatenate([batch.sizes for batch in bag_batches]),
        np.concatenate(
            [batch.instance + offset for batch, offset in zip(bag_batches, offsets)]
        ),
        np.concatenate([batch.feature for batch in bag_batches]),
    )
    model = NoisyOr.fit(all_bags, is_toxic, sample_weights, len(selected_features))
    return ToxicityModel(
        selected_features[model.weights > 0],
        replace(model, weights=model.weights[model.weights > 0]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability that any sentence in ``text`` is toxic), ``predicted`` and ``toxic_spans``.

    ``predicted`` is 1 if ``score >= threshold``. For those texts, the spans cover the top-scoring sentence, any ties,
    and every sentence that reaches the threshold on its own, as ``(start, end, probability)`` with code point offsets.

    Long texts are not truncated. Null texts and texts without words score 0. Duplicate rows get the same
    result, and empty input returns an empty DataFrame.
    """
    get_model = shared(docs.sparkSession, model)

    @arrow_udf(RESULT_SCHEMA)
    def score_sentences(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_texts(texts[row_slice], get_model(), threshold)
                for row_slice in text_slices(texts)
            ]
        )

    # Mark the UDF as nondeterministic so that a filter on the result does not evaluate it twice.
    return expand_struct(docs, score_sentences.asNondeterministic()("text"))


def _word_features(vocab: pa.Array) -> np.ndarray:
    """Return ``[kind, word]`` hashes of each word, its prefixes and its suffixes. Affixes are clipped to the word."""
    words = Words.of(vocab)
    starts, ends = words.edges[::2], words.edges[1::2]
    spans = [(starts, ends)]
    spans += [(starts, np.minimum(starts + length, ends)) for length in PREFIX_BYTES]
    spans += [(np.maximum(ends - length, starts), ends) for length in SUFFIX_BYTES]
    hashes = np.stack(
        [
            replace(words, edges=np.stack(edges, axis=1).ravel()).hashes()
            for edges in spans
        ]
    )
    kinds = np.arange(len(spans), dtype=np.uint64)[:, None]
    return (mix64(hashes + kinds * GOLDEN) >> (64 - FEATURE_BITS)).view(np.int64)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return sampled texts, labels and inverse sampling weights, normalised so the minority class has weight 1.

    Labels are sampled before the join with the documents, so only sampled text is shuffled.
    """
    valid = labels.where("doc_id IS NOT NULL AND int(toxic) IN (0, 1)").selectExpr(
        "doc_id", "int(toxic) = 1 AS toxic"
    )
    counts = np.array(valid.agg(count_if(~col("toxic")), count_if("toxic")).first())
    quota = max(size // 2, 1)
    hash_bucket = pmod(
        xxhash64("doc_id"), when(col("toxic"), int(counts[1])).otherwise(int(counts[0]))
    )
    sampled_labels = (
        valid.where(hash_bucket < quota)
        .distinct()
        .orderBy(hash_bucket, "doc_id", "toxic")
        .limit(size)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("toxic", "text")
        .dropna()
    )
    sample = (
        examples.distinct().orderBy(xxhash64("text"), "toxic").limit(size).toArrow()
    )
    is_toxic = sample["toxic"].to_numpy()
    class_weights = np.maximum(counts / quota, 1)
    return (
        sample["text"].combine_chunks(),
        is_toxic,
        (class_weights / class_weights.min())[is_toxic.astype(int)],
    )


def _select_toxic_features(
    texts: pa.Array, labels: np.ndarray, row_slices: list[slice]
) -> np.ndarray:
    """Select features significantly overrepresented in toxic texts, relative to the toxic share of all features."""
    toxic, total = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for row_slice in row_slices:
        text_idx, feature = Sentences.of(texts[row_slice]).holders()
        np.add.at(total, feature, np.int32(1))
        np.add.at(toxic, feature[labels[row_slice][text_idx]], np.int32(1))
    base_rate = toxic.sum() / max(total.sum(), 1)
    candidates = np.flatnonzero(toxic > base_rate * total)
    toxic = toxic[candidates]
    total = total[candidates]
    clean = total - toxic
    llr = toxic * np.log(toxic / (base_rate * total)) + clean * np.log(
        np.maximum(clean, 1) / ((1 - base_rate) * total)
    )
    return candidates[llr >= MIN_EVIDENCE]


def _score_texts(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    sentences = Sentences.of(texts)
    bags = sentences.bags(model.features)
    hazards = model.noisy_or.hazards(bags)
    text_idx = bags.owners
    max_hazards = np.zeros(len(texts))
    score = chance(np.bincount(text_idx, hazards, len(texts)).astype(float))
    np.maximum.at(max_hazards, text_idx, hazards)
    is_toxic = (score[text_idx] >= threshold) & (
        (chance(hazards) >= threshold) | (hazards == max_hazards[text_idx])
    )
    toxic_idx = np.flatnonzero(is_toxic)
    start, end = sentences.words.code_point_spans(
        sentences.bounds[toxic_idx], sentences.bounds[toxic_idx + 1]
    )
    spans = pa.record_batch(
        {"start": start, "end": end, "probability": chance(hazards[toxic_idx])}
    ).to_struct_array()
    columns = {
        "score": score,
        "predicted": (score >= threshold).astype(np.int32),
        "toxic_spans": to_list_array(
            spans, np.bincount(text_idx[toxic_idx], minlength=len(texts))
        ),
    }
    return pa.record_batch(columns).to_struct_array()
