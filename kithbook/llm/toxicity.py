"""Toxicity scoring with a recurrent network over overlapping windows of text.

Each word is represented by a word embedding and the sum of its character n-gram embeddings, which
generalises to unseen forms and misspellings. Both embedding tables use feature hashing, so the model
has a fixed size. Window logits are pooled with log-mean-exp, a smooth maximum, so one toxic passage
in a long text still raises its score. Labels are per text, and training learns which windows are
responsible (multiple-instance learning).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithbook.llm import recurrent
from kithbook.llm.batches import (
    to_byte_buffer,
    chunk_slices,
    hash_ngrams,
    hash_words,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
)
from kithbook.llm.examples import TrainingExamples, sigmoid
from kithbook.llm.scoring import Classifier

WINDOW_WORDS = 32
STRIDE = 24
CHARACTER_NGRAM = 5
HIDDEN_SIZE = 12
WORD_WIDTH, CHARACTER_WIDTH = 4, 8
EMBEDDING_TABLE_ROWS = 2**18
_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The embedding tables use SGD and the network uses Adam."""

    steps: int = 500
    batch_bytes: int = 2**15
    network_rate: float = 0.01
    table_rate: float = 1.0
    seed: int = 0


class WindowBatch(NamedTuple):
    """A batch of texts encoded as network input.

    ``words`` has shape (step, window) and indexes the distinct words, padded with -1 past the end of
    a text. Each distinct word has one entry in ``word_rows`` and ``ngram_counts`` entries in
    ``ngram_rows``.
    """

    words: np.ndarray
    per_text: np.ndarray
    word_rows: np.ndarray
    ngram_rows: np.ndarray
    ngram_counts: np.ndarray


def split_into_windows(texts: pa.Array) -> WindowBatch:
    """Split texts into sliding windows that cover every word.

    The last window is aligned to the end of its text. An empty text still gets one window.
    """
    words = split_words(texts)
    normalized = pc.ascii_trim(pc.utf8_lower(words.distinct), string.punctuation).cast(
        pa.string()
    )
    tokens = pc.binary_join_element_wise("<", normalized, ">", "").dictionary_encode()
    utf32_bytes = (
        to_byte_buffer(tokens.dictionary)[0].tobytes().decode().encode("utf-32-le")
    )
    lengths = pc.utf8_length(tokens.dictionary).to_numpy()
    ngrams, ngram_counts = hash_ngrams(
        np.frombuffer(utf32_bytes, "<u4"), lengths, CHARACTER_NGRAM
    )

    last_start = np.maximum(words.per_text - WINDOW_WORDS, 0)
    window_counts = -(-last_start // STRIDE) + 1
    text_ids = parent_indices(window_counts)
    starts = np.minimum(
        STRIDE * concat_ranges(np.zeros_like(window_counts), window_counts),
        last_start[text_ids],
    )
    positions = starts + np.arange(WINDOW_WORDS)[:, None]
    flat_indices = np.where(
        positions < words.per_text[text_ids],
        lengths_to_offsets(words.per_text)[text_ids] + positions,
        -1,
    )
    return WindowBatch(
        np.append(tokens.indices.to_numpy()[words.ids], -1)[flat_indices],
        window_counts,
        (hash_words(tokens.dictionary) % EMBEDDING_TABLE_ROWS).view(np.int64),
        (ngrams % EMBEDDING_TABLE_ROWS).view(np.int64),
        ngram_counts,
    )


@dataclass(frozen=True)
class ToxicityModel(Classifier):
    word_table: np.ndarray
    ngram_table: np.ndarray
    network: recurrent.Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        windows = split_into_windows(texts)
        logits = self.window_logits(self.word_vectors(windows), windows.words)
        return sigmoid(_log_mean_exp_pool(logits, windows.per_text)[0])

    def word_vectors(self, windows: WindowBatch) -> np.ndarray:
        """Return one embedding row per distinct word, followed by a zero row for padding."""
        word_ids = parent_indices(windows.ngram_counts)
        num_words = len(windows.word_rows)
        ngram_sums = [
            np.bincount(word_ids, row[windows.ngram_rows], num_words)
            for row in self.ngram_table
        ]
        embeddings = np.zeros((num_words + 1, WORD_WIDTH + CHARACTER_WIDTH), np.float32)
        embeddings[:-1] = np.vstack(
            [self.word_table[:, windows.word_rows], *ngram_sums]
        ).T
        return embeddings

    def window_logits(self, embeddings: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        blocks = (
            _lookup_embeddings(embeddings, word_ids[:, block])
            for block in _blocks(word_ids)
        )
        return np.concatenate(
            [recurrent.forward(self.network, inputs).logits for inputs in blocks]
        )


def train_toxicity_model(
    examples: TrainingExamples, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train by minimising text-level log loss. With no examples, the model predicts the base rate."""
    rng = np.random.default_rng(config.seed)
    model = ToxicityModel(
        np.zeros((WORD_WIDTH, EMBEDDING_TABLE_ROWS), np.float32),
        np.zeros((CHARACTER_WIDTH, EMBEDDING_TABLE_ROWS), np.float32),
        recurrent.init_weights(WORD_WIDTH + CHARACTER_WIDTH, HIDDEN_SIZE, rng),
    )
    optimizer = recurrent.Adam(model.network)
    for step, batch_indices in enumerate(
        islice(_generate_batches(examples, config, rng), config.steps)
    ):
        windows = split_into_windows(examples.texts.take(batch_indices))
        d_network, d_embeddings = _compute_gradients(
            model, windows, examples.labels[batch_indices]
        )
        lr_decay = 1 - step / config.steps
        optimizer.step(d_network, config.network_rate * lr_decay)
        updates = np.clip(
            -config.table_rate * lr_decay * d_embeddings[:, :-1], -0.1, 0.1
        )
        for row, update in zip(model.word_table, updates[:WORD_WIDTH]):
            np.add.at(row, windows.word_rows, update)
        for row, update in zip(model.ngram_table, updates[WORD_WIDTH:]):
            np.add.at(row, windows.ngram_rows, np.repeat(update, windows.ngram_counts))
    model.network["bias"] += examples.prior_shift()
    return model


def _generate_batches(
    examples: TrainingExamples, config: TrainingConfig, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    while len(examples.labels):
        order = rng.permutation(len(examples.labels))
        for rows in chunk_slices(examples.texts.take(order), config.batch_bytes):
            yield order[rows]


def _compute_gradients(
    model: ToxicityModel, windows: WindowBatch, labels: np.ndarray
) -> tuple[recurrent.Weights, np.ndarray]:
    """Return gradients of the summed loss with respect to network weights and word embeddings."""
    embeddings = model.word_vectors(windows)
    logits, pool_weights = _log_mean_exp_pool(
        model.window_logits(embeddings, windows.words), windows.per_text
    )
    d_logits = (
        np.repeat(sigmoid(logits) - labels, windows.per_text) * pool_weights
    ).astype(np.float32)
    d_network = {name: np.zeros_like(values) for name, values in model.network.items()}
    d_embeddings = np.zeros(embeddings.shape[::-1], np.float32)
    for block in _blocks(windows.words):
        word_ids = windows.words[:, block]
        trace = recurrent.forward(
            model.network, _lookup_embeddings(embeddings, word_ids), keep_steps=True
        )
        gradients, d_inputs = recurrent.backward(model.network, trace, d_logits[block])
        for name, gradient in gradients.items():
            d_network[name] += gradient
        for feature, d_feature in enumerate(d_embeddings):
            np.add.at(d_feature, word_ids.ravel(), d_inputs[:, feature].ravel())
    return d_network, d_embeddings


def _blocks(word_ids: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, start + _WINDOW_BATCH_SIZE)
        for start in range(0, word_ids.shape[1], _WINDOW_BATCH_SIZE)
    )


def _lookup_embeddings(embeddings: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return embeddings.take(word_ids, axis=0).transpose(0, 2, 1)


def _log_mean_exp_pool(
    logits: np.ndarray, window_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-mean-exp of each text's window logits, and each window's softmax weight."""
    starts = lengths_to_offsets(window_counts)[:-1]
    max_logits = np.maximum.reduceat(logits, starts).astype(np.float64)
    odds = np.exp(logits - np.repeat(max_logits, window_counts))
    totals = np.add.reduceat(odds, starts)
    return max_logits + np.log(totals / window_counts), odds / np.repeat(
        totals, window_counts
    )
