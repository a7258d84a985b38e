"""NumPy helpers for processing Arrow text batches in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2**21

# SplitMix64 generator constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

ArrayFunction = Callable[[pa.Array], pa.Array]


def chunked_udf(
    make_function: Callable[[], ArrayFunction],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Build a chunked Arrow UDF over strings or bytes. ``make_function`` runs once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make_function()
        for batch in batches:
            for chunk in chunk_slices(batch, chunk_bytes):
                yield function(batch[chunk])

    return F.arrow_udf(apply, return_type)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about ``chunk_bytes`` each, without splitting any text."""
    _, offsets = to_byte_buffer(texts)
    starts = run_starts(offsets[:-1] // chunk_bytes).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer or bytes(8), np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column changes value."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened item, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. All strings must be non-empty."""
    data, offsets = to_byte_buffer(words)
    lengths = np.diff(offsets)
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
    remaining = (np.repeat(lengths, block_counts) - block_offsets).astype(np.uint64)
    values = sliding_uint64(data)[
        np.repeat(offsets[:-1], block_counts) + block_offsets
    ] << 64 - 8 * np.minimum(remaining, 8)
    return np.add.reduceat(
        mix64(mix64(values) + remaining * GOLDEN_RATIO_64),
        lengths_to_offsets(block_counts)[:-1],
    )


class WordBatch(NamedTuple):
    """Flattened, dictionary-encoded words of a batch of texts. ``ids`` index into ``distinct``."""

    distinct: pa.Array
    ids: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_words(self.distinct)[self.ids]


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    word_counts = np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()])
    encoded = words.filter(is_word).dictionary_encode()
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def hash_ngrams(
    hashes: np.ndarray, item_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's n-grams and the n-gram count per text.

    A text with fewer than ``n`` items, even an empty one, yields one zero-padded n-gram.
    """
    padded_lengths = np.maximum(item_counts, n)
    starts = lengths_to_offsets(padded_lengths)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[concat_ranges(starts[:-1], item_counts)] = hashes
    combined = np.zeros(starts[-1], np.uint64)
    for shift in range(n):
        combined += padded[shift : shift + starts[-1]]
        combined *= GOLDEN_RATIO_64
    ngram_counts = padded_lengths - n + 1
    return mix64(combined[concat_ranges(starts[:-1], ngram_counts)]), ngram_counts
