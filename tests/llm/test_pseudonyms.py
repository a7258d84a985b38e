import re
import unicodedata
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from kithbook.llm.corpus import read_documents
from kithbook.llm.feistel import FeistelCipher
from kithbook.llm.pseudonyms import pseudonymize, pseudonymize_documents
from kithbook.llm.queries import SECRET_CONFIG_KEY, pseudonymized_texts
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    add_clashing_columns,
    create_df,
    generate_text,
)
from tests.support import collect_row_counts, executed_plan, collect_rows, settings

# All numbers, addresses and credentials in this file are synthetic test data.
SECRET = "made up"
PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "ssn",
    "203.0.113.25": "ip_address",
    "010.000.113.025": "ip_address",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "+1 (212) 555-0142": "phone",
    "212.555.0142": "phone",
    "+44 20 7946 0958": "phone",
    "Jo.Doe42@mail.example.com": "email",
    "password=0123456789abcdef01": "secret",
    "passwd=made\x85up42": "secret",
    'token = "madeUpValue99"': "secret",
}
INVALID_PII_TEXT = "4111111111111112 GB83WEST12345698765432 666-45-6789 300.1.2.3 1.2.3.4.5 2023-02-29 1850-01-01"


def _pseudonymize(spark, texts, secret=SECRET):
    result_df = create_df(spark, enumerate(texts)).select(
        "text", pseudonymize("text", secret)
    )
    return dict(collect_rows(result_df))


def _format_mask(text):
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def _digits(text):
    return re.sub(r"\D", "", text)


def _passes_luhn(text):
    digits = [int(digit) for digit in reversed(_digits(text))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return _pseudonymize(
        spark,
        [
            *PII_TYPE_BY_VALUE,
            INVALID_PII_TEXT,
            f"Call {', or '.join(PII_TYPE_BY_VALUE)}.",
        ],
    )


@pytest.mark.parametrize("value", PII_TYPE_BY_VALUE)
def test_pseudonymize_changes_value_and_preserves_format(pseudonyms, value):
    assert pseudonyms[value]["kinds"] == [PII_TYPE_BY_VALUE[value]]
    assert pseudonyms[value]["text"] != value
    assert _format_mask(pseudonyms[value]["text"]) == _format_mask(value)


def test_pseudonyms_are_valid_values(spark, pseudonyms):
    pii_types = {
        pseudonyms[value]["text"]: pii_type
        for value, pii_type in PII_TYPE_BY_VALUE.items()
    }
    assert {
        text: result["kinds"][0]
        for text, result in _pseudonymize(spark, pii_types).items()
    } == pii_types
    assert all(
        _passes_luhn(text) for text, pii_type in pii_types.items() if pii_type == "card"
    )
    iban = pseudonyms["DE89370400440532013000"]["text"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_pseudonyms_are_consistent_across_documents_and_formats(pseudonyms):
    mapping = {value: result["text"] for value, result in pseudonyms.items()}
    assert (
        mapping[f"Call {', or '.join(PII_TYPE_BY_VALUE)}."]
        == f"Call {', or '.join(map(mapping.get, PII_TYPE_BY_VALUE))}."
    )
    assert _digits(mapping["4111 1111 1111 1111"]) == mapping["4111111111111111"]
    assert _digits(mapping["+1 (212) 555-0142"]) == "1" + _digits(
        mapping["212.555.0142"]
    )
    assert mapping["29.02.2024"].split(".")[::-1] == mapping["2024-02-29"].split("-")


def test_pseudonymizes_non_ascii_names_preserving_script_and_case(spark):
    def get_script_and_case(name):
        return [(unicodedata.name(char).split()[0], char.isupper()) for char in name]

    names = ["Иван.Петров", "Δημήτρης", "Żółć"]
    results = _pseudonymize(spark, [f"{name}@example.org" for name in names])
    for name in names:
        pseudonym = results[f"{name}@example.org"]["text"].partition("@")[0]
        assert sum(old == new for old, new in zip(name, pseudonym)) < len(name) / 2
        assert get_script_and_case(pseudonym) == get_script_and_case(name)


def test_invalid_values_are_unchanged(pseudonyms):
    assert pseudonyms[INVALID_PII_TEXT] == {"text": INVALID_PII_TEXT, "kinds": []}


def test_different_secret_produces_different_pseudonyms(spark, pseudonyms):
    assert all(
        result != pseudonyms[value]
        for value, result in _pseudonymize(spark, PII_TYPE_BY_VALUE, "other").items()
    )


def test_feistel_cipher_is_a_permutation(spark):
    digits = F.expr("array(id % 7, id div 7 % 10, id div 70)")
    permuted_df = spark.range(910).select(
        FeistelCipher(SECRET, "test").permute(digits, F.lit([7, 10, 13]))
    )
    numbers = [a + 7 * b + 70 * c for ((a, b, c),) in collect_rows(permuted_df)]
    assert sorted(numbers) == list(range(910))
    assert sum(number == index for index, number in enumerate(numbers)) < 10


def test_distinct_dates_map_to_distinct_valid_dates(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(days))
        for days in (*range(0, 73_049, 150), 73_048)
    ]
    mapped_dates = {
        date.fromisoformat(result["text"])
        for result in _pseudonymize(spark, dates).values()
    }
    assert len(mapped_dates) == len(dates)
    assert all(1900 <= day.year <= 2099 for day in mapped_dates)


def test_preserves_other_text_and_columns_and_scans_long_texts_fully(spark, pseudonyms):
    long_text = f"{generate_text(50_000, seed=1)} {'7' * 20_000} {'a.' * 20_000} "
    documents_df = add_clashing_columns(
        create_df(spark, [*EDGE_CASE_DOCUMENTS, (1, long_text + "123-45-6789")])
    )
    result_df = pseudonymize_documents(documents_df, SECRET)
    assert result_df.columns == documents_df.columns
    expected = [
        *EDGE_CASE_DOCUMENTS,
        (1, long_text + pseudonyms["123-45-6789"]["text"]),
    ]
    assert collect_row_counts(result_df, "doc_id", "text") == Counter(expected)
    assert not any(node in executed_plan(result_df) for node in ("Exchange", "Python"))
    assert not collect_rows(pseudonymize_documents(create_df(spark, []), SECRET))


def test_replaces_all_pii_in_sample(spark, sample):
    pii_pattern = re.compile(
        r"\S+@\S+|\d{16}|\+1 \S+ \S+|\d+\.\d+\.\d+\.\d+|AKIA\w+|[0-9a-f]{18,}"
    )
    with settings(spark, {SECRET_CONFIG_KEY: SECRET}):
        results = {
            row[0]: row[1:] for row in collect_rows(pseudonymized_texts(spark, sample))
        }
    for doc_id, text in collect_rows(read_documents(spark, sample), "doc_id", "text"):
        new_text, n_replaced, _ = results[doc_id]
        values = pii_pattern.findall(text)
        invalid_cards = [
            card for card in re.findall(r"\b\d{16}\b", text) if not _passes_luhn(card)
        ]
        assert [value for value in values if value in new_text] == invalid_cards
        assert n_replaced == len(values) - len(invalid_cards)
        assert pii_pattern.sub("", new_text) == pii_pattern.sub("", text)
