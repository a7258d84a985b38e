"""In-memory suffix array construction by two-stage sorting, for a few megabytes per task.

See Itoh and Tanaka, "An efficient method for in memory construction of suffix arrays" (1999), and
Ko and Aluru (2003). Only S-type suffixes (those smaller than their successor) are sorted directly.
The order of L-type suffixes is induced from their successors, which the bucket scan visits first.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from kithbook.llm.batches import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

_SUFFIX_BATCH_SIZE = 4096


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first ``depth`` bytes."""
    if not len(data):
        return np.zeros(0, np.int32)
    starts = run_starts(data)
    lengths = np.diff(starts, append=len(data))
    is_s_run = np.append(data[starts[:-1]] < data[starts[1:]], False)
    is_s_type = np.repeat(is_s_run, lengths)
    s_suffixes = _sort_directly(data, np.flatnonzero(is_s_type).astype(np.int32), depth)
    l_run_lengths = np.zeros(len(data), np.int32)
    l_run_lengths[starts + lengths - 1] = lengths * ~is_s_run
    return _induced_sort(data, s_suffixes, l_run_lengths)


def adjacent_common_prefixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length (LCP) with the previous one, capped at ``depth``."""
    prefixes = _prefixes(data, depth + 1)
    lcp = np.zeros(len(suffixes), np.int32)
    for start in range(1, len(suffixes), _SUFFIX_BATCH_SIZE):
        batch = suffixes[start - 1 : start + _SUFFIX_BATCH_SIZE]
        prefix_bytes = prefixes[batch].view(np.uint8).reshape(len(batch), -1)
        mismatches = prefix_bytes[1:] != prefix_bytes[:-1]
        mismatches[:, depth] = True
        max_lcp = len(data) - np.maximum(batch[1:], batch[:-1])
        lcp[start : start + _SUFFIX_BATCH_SIZE] = np.minimum(
            mismatches.argmax(axis=1), max_lcp
        )
    return lcp


def _prefixes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a strided view of the ``width`` bytes at each position, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"S{width}", padded, strides=1)


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as an integer, then sort each block as strings."""
    sort_keys = sliding_uint64(data)[suffixes].byteswap()
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    suffixes = suffixes[order]
    block_starts = np.unique(
        np.searchsorted(sort_keys, sort_keys[::_SUFFIX_BATCH_SIZE])
    )
    prefixes = _prefixes(data, depth)
    for start, end in pairwise([*block_starts, len(suffixes)]):
        block = suffixes[start:end]
        block[:] = block[np.argsort(prefixes[block], kind="stable")]
    return suffixes


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, l_run_lengths: np.ndarray
) -> np.ndarray:
    """Induce the full suffix order by scanning the first-byte buckets in ascending order.

    Within a bucket, L-type suffixes precede S-type suffixes. ``l_run_lengths`` stores the length of
    each L-type run of identical bytes at the run's last position. Scanning a suffix enqueues the
    L-type run that ends immediately before it.
    """
    bucket_offsets = lengths_to_offsets(np.bincount(data[s_suffixes], minlength=256))
    queues = [[np.zeros(0, np.int32)] for _ in range(256)]
    queues[data[-1]].append(np.array([len(data) - 1], np.int32))
    buckets = []
    for byte in np.flatnonzero(np.bincount(data)):
        l_suffixes = _unroll_runs(np.concatenate(queues[byte]), l_run_lengths)
        buckets.append(
            np.concatenate(
                [
                    l_suffixes,
                    s_suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]],
                ]
            )
        )
        predecessors = buckets[-1] - 1
        predecessors = predecessors[
            (predecessors >= 0) & (l_run_lengths[predecessors] > 0)
        ]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        for start, end in pairwise(
            [*run_starts(data[predecessors]), len(predecessors)]
        ):
            queues[data[predecessors[start]]].append(predecessors[start:end])
    return np.concatenate(buckets)


def _unroll_runs(run_ends: np.ndarray, l_run_lengths: np.ndarray) -> np.ndarray:
    """Expand queued run ends to all positions in their runs, ordered by distance from the end."""
    long_run_ends = run_ends[l_run_lengths[run_ends] > 1]
    remaining = l_run_lengths[long_run_ends] - 1
    distances = concat_ranges(np.ones_like(remaining), remaining)
    inner_positions = (np.repeat(long_run_ends, remaining) - distances)[
        np.argsort(distances, kind="stable")
    ]
    return np.concatenate([run_ends, inner_positions], dtype=np.int32)
