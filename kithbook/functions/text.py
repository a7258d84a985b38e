"""Text normalisation for building match keys from inconsistently formatted values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def folded(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.lower(trimmed))


def phone_key(phone: Column | str) -> Column:
    """Return the digits of a phone number, or null for placeholders (too short or all zeros)."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(
        (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits
    )


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase runs of letters, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)
