"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starward.llm.words import Words, sizes_to_offsets, offsets_to_parent_indices

_HASH_BITS = 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
_WEIGHT_STEP, _TRANSITION_STEP = 0.1, 0.3


class LinearChainCRF:
    """Sequence tagger using affix, character n-gram and lexicon features, plus label transitions.

    Label `i` corresponds to `lexicons[i]`. Affixes and n-grams are hashed, so model size is fixed.
    """

    def __init__(self, lexicons: Sequence[pa.Array]):
        self._lexicons = lexicons
        self.weights = np.zeros((len(lexicons), (1 << _HASH_BITS) + len(lexicons)))
        self.transitions = np.zeros((len(lexicons), len(lexicons)))

    def posteriors(self, words: Words) -> np.ndarray:
        """Return each word's posterior label probabilities given the full text."""
        encoded = words.values.dictionary_encode()
        potentials = self._potentials(*self._features(encoded.dictionary))
        word_potentials = potentials.take(encoded.indices.to_numpy(), axis=0)
        return forward_backward(
            word_potentials, np.exp(self.transitions), words.bounds
        )[0]

    def fit(self, batches: Iterable[tuple[Words, np.ndarray]]) -> None:
        """Maximize the conditional likelihood of the labels, taking one Adagrad step per batch."""
        weight_grad_sq = np.full_like(self.weights, 1.0)
        transition_grad_sq = np.full_like(self.transitions, 1.0)
        for words, labels in batches:
            features, word_idx = self._features(words.values)
            expected, expected_transitions = forward_backward(
                self._potentials(features, word_idx),
                np.exp(self.transitions),
                words.bounds,
                True,
            )
            observed = np.eye(len(self.weights))[labels]
            pair_starts = np.flatnonzero(
                np.diff(offsets_to_parent_indices(words.bounds)) == 0
            )
            gradient = (
                observed[pair_starts].T @ observed[pair_starts + 1]
                - expected_transitions
            )
            transition_grad_sq += gradient**2
            self.transitions += (
                _TRANSITION_STEP * gradient / np.sqrt(transition_grad_sq)
            )

            active, feature_idx = np.unique(features, return_inverse=True)
            errors = (observed - expected).T
            gradient = np.array(
                [np.bincount(feature_idx, error[word_idx]) for error in errors]
            )
            weight_grad_sq[:, active] += gradient**2
            self.weights[:, active] += (
                _WEIGHT_STEP * gradient / np.sqrt(weight_grad_sq[:, active])
            )

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of active feature ids and their word indices."""
        text = "".join(words.to_numpy(zero_copy_only=False))
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
        lengths = pc.utf8_length(words).to_numpy()
        offsets = sizes_to_offsets(lengths)
        word_idx = offsets_to_parent_indices(offsets)
        hashes = np.zeros(len(chars) + 1, np.uint32)
        features = []
        for n in range(1, _MAX_AFFIX_LENGTH + 1):
            hashes = (hashes[:-1] + chars[n - 1 :]) * _HASH_FACTOR
            eligible_idx = np.flatnonzero(lengths >= n)
            features.append(
                (_hash_buckets(hashes[offsets[eligible_idx]] + 1), eligible_idx)
            )
            features.append(
                (_hash_buckets(hashes[offsets[eligible_idx + 1] - n] + 2), eligible_idx)
            )
            if n <= _MAX_NGRAM_LENGTH:
                within_word = word_idx[: len(hashes)] == word_idx[n - 1 :]
                features.append(
                    (_hash_buckets(hashes[within_word]), word_idx[n - 1 :][within_word])
                )
        for feature_id, lexicon in enumerate(self._lexicons, start=1 << _HASH_BITS):
            matched_idx = np.flatnonzero(pc.is_in(words, lexicon))
            features.append((np.full(len(matched_idx), feature_id), matched_idx))
        return tuple(np.concatenate(part, dtype=np.intp) for part in zip(*features))

    def _potentials(self, features: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        scores = np.array(
            [np.bincount(word_idx, weights.take(features)) for weights in self.weights]
        )
        return np.exp(scores - scores.max(axis=0)).T.copy()


def forward_backward(
    potentials: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
    count_moves: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and, if `count_moves` is set, expected transition counts.

    `potentials` (words by labels) and `transitions` (labels by labels) are positive factors. All
    sequences are processed together in a packed, time-major layout: step `t` holds word `t` of
    every sequence that is long enough, longest first.
    """
    seq_idx = offsets_to_parent_indices(offsets)
    lengths = np.diff(offsets)
    step = np.arange(len(seq_idx)) - offsets[seq_idx]
    step_offsets = sizes_to_offsets(np.bincount(step))
    packed_idx = step_offsets[step] + np.argsort(np.argsort(-lengths))[seq_idx]
    word_idx = np.empty_like(packed_idx)
    word_idx[packed_idx] = np.arange(len(packed_idx))
    emissions = potentials.take(word_idx, axis=0)
    spans = list(pairwise(step_offsets.tolist()))
    step_pairs = [
        (slice(a, a + end - b), slice(b, end)) for (a, _), (b, end) in pairwise(spans)
    ]

    ones = np.ones((len(transitions), 1))
    alpha = emissions.copy()
    beta = np.ones_like(emissions)
    for prev, curr in step_pairs:
        message = alpha[prev].dot(transitions) * emissions[curr]
        alpha[curr] = message / message.dot(ones)
    transition_counts = np.zeros_like(transitions)
    for prev, curr in reversed(step_pairs):
        weighted_beta = beta[curr] * emissions[curr]
        message = weighted_beta.dot(transitions.T)
        beta[prev] = message / message.dot(ones)
        if count_moves:
            transition_counts += (
                alpha[prev] / (alpha[prev] * message).dot(ones)
            ).T.dot(weighted_beta)
    alpha *= beta
    return (alpha / alpha.dot(ones)).take(
        packed_idx, axis=0
    ), transition_counts * transitions


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 15) * _HASH_FACTOR >> 32 - _HASH_BITS
