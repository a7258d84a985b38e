"""Longest common subsequence (LCS) in linear space, using Hirschberg's algorithm (1975)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def longest_common_subsequence(
    source: Sequence[int], target: Sequence[int]
) -> list[int]:
    """Return the indices in ``source`` of a longest common subsequence with ``target``."""
    common_items = set(source).intersection(target)
    indices = [i for i, item in enumerate(source) if item in common_items]
    source, target = [source[i] for i in indices], [
        item for item in target if item in common_items
    ]
    if source == target or len(source) == 1:
        return indices
    middle = len(source) // 2
    prefix_lengths = _lcs_lengths(source[:middle], target)
    suffix_lengths = _lcs_lengths(source[middle:][::-1], target[::-1])[::-1]
    split_index = int(np.argmax(prefix_lengths + suffix_lengths))
    left = longest_common_subsequence(source[:middle], target[:split_index])
    right = longest_common_subsequence(source[middle:], target[split_index:])
    return [indices[i] for i in left] + [indices[middle + i] for i in right]


def _lcs_lengths(source: Sequence[int], target: Sequence[int]) -> np.ndarray:
    """Return the LCS length between ``source`` and each prefix of ``target``."""
    items = np.array(target)
    row = np.zeros(len(target) + 1, np.int32)
    for item in source:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (items == item)))
    return row
