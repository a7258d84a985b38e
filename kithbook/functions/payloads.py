"""Strict parsing of JSON message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_fields(payload: Column) -> Column:
    """Parse top-level fields into a string map, or null unless the payload is one JSON object.

    A map, unlike a struct, distinguishes missing fields from null ones. Spark's parser ignores
    anything after the first value, so the payload is wrapped in an array and followed by a sentinel
    containing its hash. The parser reaches the sentinel only if there is no trailing content.
    """
    payload_hash = F.xxhash64(payload).cast("string")
    wrapped = F.concat(
        F.lit("["), payload, F.lit(',{"seal":"'), payload_hash, F.lit('"}]')
    )
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(values: Column) -> Column:
        return F.when(F.get(values, 1)["seal"] == payload_hash, F.get(values, 0))

    # Bind the parsed value to a lambda argument so it is evaluated once for both uses.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]
