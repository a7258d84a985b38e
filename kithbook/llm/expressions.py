"""Helpers for operators implemented entirely as native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BINARY_SEARCH_STRIDES = (
    f"array({', '.join(str(2**bit) for bit in reversed(range(31)))})"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression at every reference in a lambda, for each element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, predicate))


def partition_point(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the items matching ``predicate`` by binary search. Matching items must come first."""
    steps = F.log2(F.greatest(F.size(items), F.lit(1)) + 0.5).cast("int") + 1
    return F.aggregate(
        F.slice(F.expr(_BINARY_SEARCH_STRIDES), -steps, steps),
        F.lit(0),
        lambda acc, stride: F.when(
            predicate(F.get(items, acc + stride - 1)), acc + stride
        ).otherwise(acc),
    )


def pack_int_pair(high: Column, low: Column) -> Column:
    """Pack two 32-bit values (``low`` unsigned) into a long. Longs sort far faster than structs."""
    return F.shiftleft(high, 32).bitwiseOR(low)


def high_half(paired: Column) -> Column:
    return F.shiftrightunsigned(paired, 32)


def low_half(paired: Column) -> Column:
    return paired.bitwiseAND(2**32 - 1)
