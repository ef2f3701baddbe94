"""A linear-chain conditional random field (Lafferty, McCallum and Pereira 2001) for word-level language tagging."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import to_list_array, mix64, lengths_to_offsets, concat_ranges
from tillwise.llm.words import ngram_hashes

FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
# Each language's lexicon contains its most frequent training words, subject to a minimum count.
LEXICON_WORDS = 1000
LEXICON_MIN_COUNT = 5
# Training texts are split into runs of about this many words, which are shuffled into code-switched chains.
MEAN_RUN_WORDS = 30
TRAINING_CHAIN_WORDS = 48
CHAINS_PER_STEP = 64
EPOCHS = 3
MIN_STEPS = 40
LEARNING_RATE = 0.15
# Long chains are split into blocks of this many words for vectorised processing. This does not affect the result.
BLOCK_WORDS = 512


@dataclass(frozen=True)
class WordTagger:
    """CRF tagger with emission ``weights[feature, language]`` and transition scores ``transitions[language, next]``."""

    languages: Sequence[str]
    lexicons: Sequence[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, words: pa.Array, labels: np.ndarray, languages: Sequence[str]
    ) -> WordTagger:
        """Fit to a sequence of lowercase words and their language indices by maximum likelihood, using AdaGrad."""
        num_labels = len(languages)
        lexicons = [
            _most_common_words(words.filter(labels == label))
            for label in range(num_labels)
        ]
        weights, transitions = (
            np.zeros((num_rows, num_labels), np.float32)
            for num_rows in ((1 << FEATURE_BITS) + num_labels, num_labels)
        )
        tagger = cls(languages, lexicons, weights, transitions)
        weight_sum_sq = np.ones_like(weights)
        transition_sum_sq = np.ones_like(transitions)
        for batch_indices in _iter_training_batches(len(words)):
            features, gradient, transition_gradient = tagger.gradient(
                words.take(batch_indices), labels[batch_indices]
            )
            weight_sum_sq[features] += gradient**2
            weights[features] += (
                LEARNING_RATE * gradient / np.sqrt(weight_sum_sq[features])
            )
            transition_sum_sq += transition_gradient**2
            transitions += (
                3 * LEARNING_RATE * transition_gradient / np.sqrt(transition_sum_sq)
            )
        return tagger

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract ``(word, feature)`` index pairs for character n-grams, prefixes, suffixes and lexicon membership."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        joined_text = pc.binary_join(to_list_array(words, np.array([len(words)])), "")[
            0
        ].as_py()
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        starts = lengths_to_offsets(lengths)[:-1]
        word_indices = []
        hashes = []
        for length in range(1, MAX_AFFIX_LENGTH + 1):
            ngrams = ngram_hashes(code_points, length)
            eligible = np.flatnonzero(lengths >= length)
            ngram_counts = lengths[eligible] - length + 1
            word_indices += [eligible, eligible]
            hashes += [
                mix64(ngrams[starts[eligible]] + 1),
                mix64(ngrams[starts[eligible] + ngram_counts - 1] + 2),
            ]
            if length <= MAX_NGRAM_LENGTH:
                word_indices.append(np.repeat(eligible, ngram_counts))
                hashes.append(ngrams[concat_ranges(starts[eligible], ngram_counts)])
        features = [(np.concatenate(hashes) >> (64 - FEATURE_BITS)).view(np.int64)]
        for label, lexicon in enumerate(self.lexicons):
            word_indices.append(np.flatnonzero(pc.is_in(words, lexicon)))
            features.append(np.full(len(word_indices[-1]), (1 << FEATURE_BITS) + label))
        return np.concatenate(word_indices), np.concatenate(features)

    def scores(self, words: pa.DictionaryArray) -> np.ndarray:
        """Return ``[word, language]`` emission scores, computed once per distinct word."""
        word_indices, features = self.features(words.dictionary)
        vocab_scores = _sum_by_key(
            word_indices, self.weights.take(features, axis=0), len(words.dictionary)
        )
        return vocab_scores.take(words.indices.to_numpy(), axis=0)

    def gradient(
        self, words: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active features, their gradients and the transition gradient (observed minus expected counts)."""
        encoded = words.dictionary_encode()
        num_labels = len(self.languages)
        lengths = chain_lengths(np.array([len(words)]), TRAINING_CHAIN_WORDS)
        posteriors, expected = forward_backward(
            self.scores(encoded), lengths, self.transitions
        )
        one_hot = np.eye(num_labels, dtype=np.float32)[labels]
        errors = _sum_by_key(
            encoded.indices.to_numpy(), one_hot - posteriors, len(encoded.dictionary)
        )
        word_indices, features = self.features(encoded.dictionary)
        active_features, features = np.unique(features, return_inverse=True)
        non_initial = np.flatnonzero(np.arange(len(words)) % TRAINING_CHAIN_WORDS)
        observed = one_hot[non_initial - 1].T @ one_hot[non_initial]
        return (
            active_features,
            _sum_by_key(features, errors[word_indices], len(active_features)),
            observed - expected,
        )


def chain_lengths(lengths: np.ndarray, max_length: int) -> np.ndarray:
    """Split sequences of the given lengths into chains of at most ``max_length`` and return the chain lengths."""
    num_chains = -(-lengths // max_length)
    return np.minimum(
        np.repeat(lengths, num_chains)
        - max_length * concat_ranges(np.zeros_like(num_chains), num_chains),
        max_length,
    )


def chain_posteriors(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the ``forward_backward`` posteriors blockwise, in far fewer steps than the longest chain's length.

    Each block of a long chain is reduced to a transfer matrix from its first label to its last. These matrices
    give the messages between blocks, which are added to the scores of each block's first and last words.
    """
    block_lengths = chain_lengths(lengths, BLOCK_WORDS)
    num_blocks = -(-lengths // BLOCK_WORDS)
    split_blocks = np.flatnonzero(np.repeat(num_blocks > 1, num_blocks))
    starts = lengths_to_offsets(block_lengths)[split_blocks]
    sizes = block_lengths[split_blocks]
    exp_transitions = np.exp(transitions, dtype=float)
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    transfer = emissions[starts, :, None] * np.eye(len(exp_transitions))
    for step in range(1, sizes.max(initial=0)):
        extended = (transfer[sizes > step] @ exp_transitions) * emissions[
            starts[sizes > step] + step, None, :
        ]
        transfer[sizes > step] = extended / extended.sum(axis=(1, 2), keepdims=True)

    forward, backward = np.ones((2, len(split_blocks), len(exp_transitions)))
    non_initial_blocks = np.flatnonzero(
        concat_ranges(np.zeros_like(num_blocks), num_blocks)[split_blocks]
    )
    for block in non_initial_blocks:
        message = forward[block - 1] @ transfer[block - 1] @ exp_transitions
        forward[block] = message / message.max()
    for block in non_initial_blocks[::-1]:
        message = exp_transitions @ transfer[block] @ backward[block]
        backward[block - 1] = message / message.max()
    adjusted_scores = scores.copy()
    adjusted_scores[starts] += np.log(forward)
    adjusted_scores[starts + sizes - 1] += np.log(backward)
    return forward_backward(adjusted_scores, block_lengths, transitions)[0]


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label posteriors and expected transition counts for concatenated chains.

    To vectorise across chains, words are reordered by their position in the chain, longest chains first.
    """
    by_length = np.argsort(-lengths, kind="stable")
    steps = np.arange(lengths.max(initial=0))
    num_active = np.searchsorted(-lengths[by_length], -steps)
    order = lengths_to_offsets(lengths)[by_length][
        concat_ranges(np.zeros_like(num_active), num_active)
    ] + np.repeat(steps, num_active)
    offsets = lengths_to_offsets(num_active)
    exp_transitions = np.exp(transitions)
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))[order]

    forward = emissions.copy()
    for step, count in enumerate(num_active):
        current = forward[offsets[step] :][:count]
        if step:
            current *= forward[offsets[step - 1] :][:count] @ exp_transitions
        current /= current.sum(axis=1, keepdims=True)

    backward = np.ones_like(forward)
    expected = np.zeros_like(exp_transitions)
    for step in steps[:0:-1]:
        current, previous = (
            slice(start, start + num_active[step])
            for start in offsets[[step, step - 1]]
        )
        weighted_backward = emissions[current] * backward[current]
        message = weighted_backward @ exp_transitions.T
        normaliser = np.einsum("ij,ij->i", forward[previous], message)[:, None]
        backward[previous] = message / normaliser
        expected += forward[previous].T @ (weighted_backward / normaliser)

    posteriors = np.empty_like(forward)
    posteriors[order] = forward * backward
    return posteriors, expected * exp_transitions


def _iter_training_batches(num_words: int) -> Iterator[np.ndarray]:
    """Yield word indices for each minibatch, reshuffling runs every epoch. Small datasets get extra epochs."""
    rng = np.random.default_rng(0)
    batch_size = CHAINS_PER_STEP * TRAINING_CHAIN_WORDS
    for _ in range(
        max(EPOCHS, math.ceil(MIN_STEPS / math.ceil(num_words / batch_size)))
        if num_words
        else 0
    ):
        run_ids = np.cumsum(rng.random(num_words) < 1 / MEAN_RUN_WORDS)
        shuffled_indices = np.argsort(
            rng.permutation(run_ids[-1] + 1)[run_ids], kind="stable"
        )
        yield from np.split(shuffled_indices, range(batch_size, num_words, batch_size))


def _most_common_words(words: pa.Array) -> pa.Array:
    vocab, counts = pc.value_counts(words).flatten()
    counts = counts.to_numpy()
    top_indices = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return vocab.take(top_indices[counts[top_indices] >= LEXICON_MIN_COUNT])


def _sum_by_key(keys: np.ndarray, rows: np.ndarray, num_keys: int) -> np.ndarray:
    return np.stack(
        [np.bincount(keys, column, num_keys) for column in rows.T], axis=1
    ).astype(np.float32)
