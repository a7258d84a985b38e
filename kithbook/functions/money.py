"""Exact monetary arithmetic. Amounts stay decimal and are never converted to floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kithbook.schema import MONEY, MONEY_TOTAL

# Minimum customer lifetime values for the Gold and Silver tiers.
GOLD_THRESHOLD = Decimal(500)
SILVER_THRESHOLD = Decimal(200)

_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def exact_mean(amount: Column | str) -> Column:
    """Return the mean to 20 decimal places, or null if there are no rows.

    The built-in average keeps only six, which can throw off a comparison or rounding by a cent.
    """
    return F.try_divide(F.sum(amount).cast(MONEY_TOTAL), F.count(amount))


def round_to_cents(value: Column) -> Column:
    """Round to the nearest cent, with ties rounded away from zero."""
    return F.round(value, 2).cast(MONEY)


def zero_if_null(total: Column | str) -> Column:
    """Replace a null total with 0.00."""
    return F.coalesce(total, F.lit(0)).cast(MONEY_TOTAL)


def total_where(condition: Column) -> Column:
    """Sum ``amount`` over the rows matching the condition, or return null if none match."""
    return F.sum(F.when(condition, F.col("amount")))


def total_with_status(status: str) -> Column:
    return total_where(F.col("status") == status)


def tier(
    value: Column,
    gold_threshold: Decimal = GOLD_THRESHOLD,
    silver_threshold: Decimal = SILVER_THRESHOLD,
) -> Column:
    return (
        F.when(value >= gold_threshold, "Gold")
        .when(value >= silver_threshold, "Silver")
        .otherwise("Bronze")
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount to the nearest cent. Return null if it is not a plain number or overflows."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(MONEY))


def is_negative_amount(text: Column) -> Column:
    """Check whether an amount string is negative after rounding to cents, even if it overflows."""
    is_signed_number = text.rlike(_DECIMAL_PATTERN) & F.ltrim(text).startswith("-")
    return is_signed_number & ~text.try_cast(MONEY).eqNullSafe(0)


def amount_fault(text: Column) -> Column:
    """Return the validation error for an amount string, or null if the input is valid or null."""
    amount = text.try_cast(MONEY)
    return (
        F.when(~text.rlike(_DECIMAL_PATTERN), "not_a_number")
        .when(text.isNotNull() & amount.isNull(), "out_of_range")
        .when(amount < 0, "negative")
    )
