"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network with digit-wise addition, as in Bellare, Rogaway and Spies,
"The FFX mode of operation for format-preserving encryption" (2010), with keyed SHA-256 as the round
function. The two halves are the digits at even and odd indices.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from kithbook.llm.expressions import let

PASSES = 10


class FeistelCipher:
    """Format-preserving cipher keyed by ``secret``, with ``purpose`` for domain separation."""

    def __init__(self, secret: str, purpose: str):
        if not secret:
            raise ValueError("the secret must not be empty")
        digest = hashlib.sha256(f"{purpose}:{secret}".encode()).hexdigest()
        self._key = f"feistel-key-{digest}"

    def permute(self, digits: Column, radices: Column) -> Column:
        """Map a digit array bijectively to another, keeping each digit below its radix."""
        return let(
            radices,
            lambda bound_radices: F.aggregate(
                F.sequence(F.lit(1), F.lit(PASSES)),
                digits.cast("array<bigint>"),
                lambda state, round_number: self._change_one_half(
                    state, bound_radices, round_number
                ),
            ),
        ).cast("array<int>")

    def _change_one_half(
        self, digits: Column, radices: Column, round_number: Column
    ) -> Column:
        def is_fixed(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def encrypt_digit(seed: Column, digit: Column, index: Column) -> Column:
            offset_hex = F.substring(
                F.sha2(F.concat(seed, index.cast("string")), 256), 1, 15
            )
            return (digit + F.conv(offset_hex, 16, 10).cast("bigint")) % radices[index]

        round_inputs = (
            round_number,
            radices,
            F.filter(digits, lambda _, i: is_fixed(i)),
        )
        message = F.concat_ws(
            ":", F.lit(self._key), *(part.cast("string") for part in round_inputs)
        )
        return let(
            F.sha2(message, 256),
            lambda seed: F.transform(
                digits,
                lambda digit, i: F.when(is_fixed(i), digit).otherwise(
                    encrypt_digit(seed, digit, i)
                ),
            ),
        )
