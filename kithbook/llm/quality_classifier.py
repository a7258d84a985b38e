"""Logistic regression on hashed word n-grams, trained with follow-the-regularized-leader (FTRL).

See McMahan et al., "Ad click prediction: a view from the trenches" (2013). Learning rates are
per-coordinate, and L1 regularization keeps the weights sparse. The model is fitted on a bounded
sample and has a fixed size, so scoring a corpus takes one pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kithbook.llm.batches import (
    chunk_slices,
    hash_ngrams,
    parent_indices,
    run_starts,
    split_words,
)
from kithbook.llm.examples import TrainingExamples, sigmoid
from kithbook.llm.scoring import Classifier

FEATURE_BITS = 20
NGRAM_SIZES = (1, 2)
_REPEATED_WORD_HASH = np.uint64(1)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters, named as in the paper."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3


@dataclass(frozen=True)
class QualityModel(Classifier):
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        indices, values, offsets = extract_sparse_features(texts)
        return sigmoid(
            np.add.reduceat(self.weights[indices] * values, offsets[:-1]) + self.bias
        )


def extract_sparse_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log-scaled, L2-normalized n-gram counts as a CSR matrix (indices, values, offsets).

    A word equal to the previous one gets a sentinel hash, so repetition is learned once rather than
    per word. No row is empty, since a text without words produces the empty n-gram.
    """
    words = split_words(texts)
    word_run_starts = run_starts(words.ids, parent_indices(words.per_text))
    hashes = np.full(len(words.ids), _REPEATED_WORD_HASH)
    keys = []
    hashes[word_run_starts] = words.hashes()[word_run_starts]
    for size in NGRAM_SIZES:
        ngrams, counts = hash_ngrams(hashes, words.per_text, size)
        keys.append(
            parent_indices(counts) << FEATURE_BITS
            | (ngrams >> 64 - FEATURE_BITS).view(np.int64)
        )
    keys = np.sort(np.concatenate(keys))
    key_starts = run_starts(keys)
    values = 1 + np.log(np.diff(key_starts, append=len(keys)))
    keys = keys[key_starts]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values**2, offsets[:-1])), np.diff(offsets)
    )
    return (keys % 2**FEATURE_BITS).astype(np.int32), values.astype(np.float32), offsets


def train_quality_model(
    examples: TrainingExamples, settings: FtrlConfig = FtrlConfig()
) -> QualityModel:
    """Train with online FTRL updates. With no examples, the model always predicts the base rate."""
    bias_index = 2**FEATURE_BITS
    z, n = np.zeros((2, bias_index + 1))

    def compute_weights(z_i: np.ndarray, n_i: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z_i, -settings.l1, settings.l1) - z_i
        return thresholded / (
            (settings.beta + np.sqrt(n_i)) / settings.alpha + settings.l2
        )

    for _ in range(settings.epochs):
        for label, (indices, values) in zip(examples.labels, _rows(examples.texts)):
            indices = np.append(indices, bias_index)
            values = np.append(values, 1.0)
            z_i, n_i = z[indices], n[indices]
            weights = compute_weights(z_i, n_i)
            gradient = (sigmoid(weights @ values) - label) * values
            n[indices] = new_n_i = n_i + gradient**2
            sigma = (np.sqrt(new_n_i) - np.sqrt(n_i)) / settings.alpha
            z[indices] = z_i + gradient - sigma * weights
    weights = compute_weights(z, n)
    return QualityModel(
        weights[:bias_index], weights[bias_index] + examples.prior_shift()
    )


def _rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in chunk_slices(texts):
        indices, values, offsets = extract_sparse_features(texts[chunk])
        for start, end in pairwise(offsets):
            yield indices[start:end], values[start:end]
