"""Replacing personal data in text by keyed pseudonyms of the same format.

A value is found by its pattern, validated, and permuted among the valid values of its format. So a
card number stays a card number with a right check digit, and a date stays a date. Under one secret,
equal values get equal pseudonyms in every document and different values get different ones, without
any table of values. Everything is a built-in expression over one row.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithbook.llm.expressions import let, find_matches
from kithbook.llm.feistel import FeistelCipher

# The 73,049 days of the years 1900 to 2099, as two digits with these radices.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
# A date is read in the first of these layouts that fits.
DATE_LAYOUTS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy")

_DIGITS = (string.digits,)
_HEXADECIMAL = (string.digits, "abcdef", "ABCDEF")
_ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
# The first and last code points of the accented Latin, the Greek and the Cyrillic letters.
_SCRIPTS = ((0x00C0, 0x017F), (0x0386, 0x03CE), (0x0400, 0x045F))
_NON_ASCII_ALPHABETS = tuple(
    "".join(filter(has_case, map(chr, range(first, last + 1))))
    for first, last in _SCRIPTS
    for has_case in (str.islower, str.isupper)
)
_SECRET_NAME = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:= ?["']?|: ?["'])"""
)


@dataclass(frozen=True)
class PiiFormat:
    """A kind of personal data. ``pseudonym`` is null for a match that is no valid value."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Put one replacement in the place of each match."""
    parts = F.zip_with(
        F.split(text, pattern), replacements, lambda gap, new: F.concat_ws("", gap, new)
    )
    return F.array_join(parts, "")


def _encrypt_characters(
    value: Column, cipher: FeistelCipher, alphabets: Sequence[str]
) -> Column:
    """Permute the characters of the alphabets together, each staying in its own. Others stay."""
    symbol = f"[{''.join(alphabets)}]"

    def alphabet_of(character: Column) -> Column:
        return F.filter(F.lit(list(alphabets)), lambda each: each.contains(character))[
            0
        ]

    def permuted(characters: Column, own: Column) -> Column:
        digits = F.zip_with(
            characters, own, lambda each, among: F.position(each, among) - 1
        )
        moved = cipher.permute(digits, F.transform(own, lambda among: F.length(among)))
        return F.zip_with(
            moved, own, lambda digit, among: F.substring(among, digit + 1, 1)
        )

    found = find_matches(value, symbol)
    others = let(F.transform(found, alphabet_of), lambda own: permuted(found, own))
    return _replace_matches(value, symbol, others)


def _encrypt_between(
    value: Column, head: str, tail: str, cipher: FeistelCipher, alphabets: Sequence[str]
) -> Column:
    """Scramble all but the start and the end, which match ``head`` and ``tail``."""
    parts = rf"(?s)^({head})(.*?)({tail})\z"
    start, middle, end = (
        F.regexp_extract(value, parts, number) for number in (1, 2, 3)
    )
    return F.concat(
        start,
        let(middle, lambda part: _encrypt_characters(part, cipher, alphabets)),
        end,
    )


def _extract_numbers(value: Column, pattern: str = r"\d+") -> Column:
    return find_matches(value, pattern).cast("array<int>")


def _luhn_sum(value: Column) -> Column:
    weighted = F.transform(
        F.reverse(_extract_numbers(value, r"\d")),
        lambda digit, at: F.when((at % 2 == 1) & (digit < 9), 2 * digit % 9).otherwise(
            digit
        ),
    )
    return F.aggregate(weighted, F.lit(0), lambda total, each: total + each)


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps the first digit, which names the network, and works out a new check digit."""

    def completed(body: Column) -> Column:
        return F.concat(
            body, F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), 10).cast("string")
        )

    body = _encrypt_between(F.regexp_replace(value, ".$", ""), ".", "", cipher, _DIGITS)
    return F.when(_luhn_sum(value) % 10 == 0, let(body, completed))


def _iban_check_digits(country: Column, account: Column) -> Column:
    characters = find_matches(F.concat(account, country, F.lit("00")), "[0-9A-Z]")
    remainder = F.aggregate(
        F.transform(characters, lambda each: F.conv(each, 36, 10).cast("int")),
        F.lit(0),
        lambda rest, number: (rest * F.when(number < 10, 10).otherwise(100) + number)
        % 97,
    )
    return F.format_string("%02d", 98 - remainder)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps the country, and works out new check digits."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))
    pseudonym = let(
        _encrypt_characters(account, cipher, _ALPHANUMERIC),
        lambda other: F.concat(country, _iban_check_digits(country, other), other),
    )
    return F.when(
        F.substring(value, 3, 2) == _iban_check_digits(country, account), pseudonym
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """No part is zero, and the area is below 900 and not 666."""
    area, group, serial = (_extract_numbers(value)[part] for part in range(3))

    def written(digits: Column) -> Column:
        new_area = digits[0] + F.when(digits[0] < 665, 1).otherwise(2)
        return F.format_string("%03d-%02d-%04d", new_area, digits[1] + 1, digits[2] + 1)

    digits = F.array(area - F.when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(cipher.permute(digits, F.lit([898, 99, 9999])), written)
    )


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Each part keeps its number of digits, and stays at most 255."""
    parts = _extract_numbers(value)

    def by_width(one: int, two: int, three: int) -> Column:
        return F.transform(
            parts, lambda n: F.when(n < 10, one).when(n < 100, two).otherwise(three)
        )

    lowest = by_width(0, 10, 100)
    moved = cipher.permute(
        F.zip_with(parts, lowest, lambda a, b: a - b), by_width(10, 90, 156)
    )
    numbers = F.zip_with(moved, lowest, lambda a, b: (a + b).cast("string"))
    return F.when(
        F.array_max(parts) <= 255, _replace_matches(value, r"[1-9]\d*|0(?!\d)", numbers)
    )


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """A real day of the years 1900 to 2099, which gets the same pseudonym in every layout."""
    blocks, block_days = DAY_RADICES

    def read(layout: Column) -> Column:
        return F.to_date(F.try_to_timestamp(value, layout))

    def moved(day: Column, layout: Column) -> Column:
        digits = F.array(F.floor(day / block_days), day % block_days)
        other = let(
            cipher.permute(digits, F.lit([blocks, block_days])),
            lambda new: F.date_add(F.lit(FIRST_DAY), new[0] * block_days + new[1]),
        )
        written = F.call_function("date_format", other, layout)
        return F.when(day.between(0, blocks * block_days - 1), written)

    fitting = F.filter(
        F.lit(list(DATE_LAYOUTS)), lambda layout: read(layout).isNotNull()
    )
    return let(
        F.get(fitting, 0),
        lambda layout: let(
            F.datediff(read(layout), F.lit(FIRST_DAY)), lambda d: moved(d, layout)
        ),
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps the North American country code, or the first two digits of another."""
    return _encrypt_between(value, r"\+1|\+\d ?\d|1[ .-]|", "", cipher, _DIGITS)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps the top-level domain, and letters that are neither ASCII nor in ``_SCRIPTS``."""
    return _encrypt_between(
        value, "", r"\.\p{L}+", cipher, _ALPHANUMERIC + _NON_ASCII_ALPHABETS
    )


def _pseudonymize_secret(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps the name or prefix that marks a secret. A hexadecimal one stays hexadecimal."""
    alphabets = (*_HEXADECIMAL, string.ascii_lowercase[6:], string.ascii_uppercase[6:])
    return _encrypt_between(
        value, f"A[KS]IA|gh[opsu]_|{_SECRET_NAME}", "", cipher, alphabets
    )


# Where two patterns match at one place, the earlier one counts.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\d_][\p{L}\d_.%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}+|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{0,2}\d)?",
        _pseudonymize_iban,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "ip_address",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "date", r"\d{4}[-/]\d\d[-/]\d\d|\d\d[./]\d\d[./]\d{4}", _pseudonymize_date
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:[ -]?\d){7,14}(?!\.\d)",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "secret",
        rf"""A[KS]IA[A-Z\d]{{16}}|gh[opsu]_[A-Za-z\d]{{36}}|{_SECRET_NAME}[^\s"']{{6,}}+""",
        _pseudonymize_secret,
    ),
)


def pseudonymize(
    text: Column | str, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """A struct of the whole ``text`` with pseudonyms, and the ``kinds`` replaced, in text order.

    The text keeps its length. Values that fail validation stay, and so does a null or empty text.
    """
    text = F.col(text) if isinstance(text, str) else text
    anything = "|".join(each.pattern for each in formats)
    pattern = rf"(?<![A-Za-z\d])(?:{anything})(?![A-Za-z\d])"

    def judged(value: Column) -> Column:
        verdicts = (
            F.when(
                value.rlike(f"^(?:{each.pattern})$"),
                F.struct(
                    F.lit(each.name).alias("kind"),
                    value.alias("old"),
                    each.pseudonym(value, FeistelCipher(secret, each.name)).alias(
                        "new"
                    ),
                ),
            )
            for each in formats
        )
        return F.coalesce(*verdicts)

    def rewritten(found: Column) -> Column:
        values = F.transform(found, lambda each: F.coalesce(each["new"], each["old"]))
        new_text = F.when(
            F.size(found) > 0, _replace_matches(text, pattern, values)
        ).otherwise(text)
        kinds = F.filter(found, lambda each: each["new"].isNotNull())["kind"]
        return F.struct(
            new_text.alias("text"), F.coalesce(kinds, F.array()).alias("kinds")
        )

    return let(F.transform(find_matches(text, pattern), judged), rewritten)


def pseudonymize_documents(
    documents: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Every row with pseudonyms in its ``text``. Other columns and repeated rows stay."""
    return documents.withColumn("text", pseudonymize("text", secret, formats)["text"])
