"""Order MinHash fingerprints, whose likeness falls with the edit distance between two texts.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019). Plain MinHash sees only which k-mers occur. Here the repeats of a k-mer are numbered, so
their count matters, and each slot hashes several minimal k-mers in text order, so their order does.

Slot j ranks the k-mers by their hash turned j steps around the circle of hash values. All slots can
then be read from one sorted array, and each still picks every set of k-mers with equal chance.
Everything is a built-in expression over one row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kithbook.llm.corpus import empty_if_null
from kithbook.llm.expressions import (
    count_where,
    high_half,
    let,
    low_half,
    find_matches,
    pack_int_pair,
    partition_point,
)

# The symbols of a text: its words, and single characters of Thai, Lao, Chinese and Japanese.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
WORD_SYMBOL = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_SYMBOL = r"(?s)."


def order_min_hash(
    text: Column | str,
    k: int = 3,
    tuple_size: int = 2,
    slots: int = 64,
    symbol: str = WORD_SYMBOL,
) -> Column:
    """The fingerprint of a whole text: ``slots`` hexadecimal hashes, joined by hyphens.

    A k-mer is ``k`` matches of ``symbol`` in a row. A text with fewer has one k-mer of them all, so
    null, empty and blank texts share one fingerprint. Equal texts have equal fingerprints.
    """
    if min(k, tuple_size, slots) < 1:
        raise ValueError("k, tuple_size and slots must be positive")
    kmers = let(
        find_matches(empty_if_null(text), symbol),
        lambda symbols: _hash_kmers(symbols, k),
    )
    numbered = let(F.sort_array(kmers), _number_occurrences)
    return let(
        F.sort_array(numbered),
        lambda circle: _compute_signature(circle, tuple_size, slots),
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """The share of slots on which two fingerprints agree, from 0 to 1; null if either is null."""
    agreements = F.zip_with(
        F.split(first, "-"), F.split(second, "-"), lambda a, b: a == b
    )
    return let(
        agreements,
        lambda each: count_where(each, lambda same: same) / F.array_size(each),
    )


def _hash_kmers(symbols: Column, k: int) -> Column:
    """Each k-mer's hash paired with its position."""
    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(symbols) - k, F.lit(0))),
        lambda at: pack_int_pair(
            F.xxhash64(*(F.get(symbols, at + step) for step in range(k))), at
        ),
    )


def _number_occurrences(kmers: Column) -> Column:
    """Rehash each later occurrence of a k-mer with its number. ``kmers`` is sorted."""

    def numbered(kmer: Column, at: Column) -> Column:
        first = partition_point(kmers, lambda other: other < kmer - low_half(kmer))
        is_repeat = high_half(kmer) == high_half(F.get(kmers, at - 1))
        rehashed = pack_int_pair(
            F.xxhash64(high_half(kmer), at - first), low_half(kmer)
        )
        return F.when(is_repeat, rehashed).otherwise(kmer)

    return F.transform(kmers, numbered)


def _compute_signature(circle: Column, tuple_size: int, slots: int) -> Column:
    def first_from(slot: Column) -> Column:
        return let(
            F.shiftleft(slot.cast("bigint") * (2**32 // slots), 32),
            lambda origin: partition_point(circle, lambda kmer: kmer < origin),
        )

    def tuple_hash(first: Column) -> Column:
        minimal = [
            circle[(first + step) % F.size(circle)] for step in range(tuple_size)
        ]
        by_position = F.array(
            *(pack_int_pair(low_half(kmer), high_half(kmer)) for kmer in minimal)
        )
        in_text_order = F.transform(F.sort_array(by_position), low_half)
        return F.lpad(F.hex(low_half(F.xxhash64(in_text_order))), 8, "0")

    firsts = F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), first_from)
    return F.lower(F.concat_ws("-", F.transform(firsts, tuple_hash)))
