"""Conversions between message bytes, text and JSON."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    from_json,
    make_valid_utf8,
    regexp_replace,
    struct,
    to_json,
    when,
)

# By default, Spark truncates timestamps to milliseconds and omits null fields.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Spark's parser accepts these literals, but the only non-finite ones the lake allows are NaN, Infinity and -Infinity.
NONSTANDARD_INFINITIES = ("+Infinity", "+INF", "-INF")


def utf8_text(column: str) -> Column:
    """Decode a binary column as UTF-8, replacing each invalid sequence with U+FFFD.

    A plain cast keeps the invalid bytes, so the string would not compare equal after a storage round trip.
    """
    return make_valid_utf8(col(column).cast("string"))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or contains only spaces, tabs and line breaks."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def json_object(columns: Sequence[str]) -> Column:
    """Serialize the given columns losslessly as a JSON object."""
    return to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)


def has_nonstandard_infinity(text: Column) -> Column:
    """Check whether JSON text contains any of ``NONSTANDARD_INFINITIES`` outside string literals."""
    without_strings = regexp_replace(text, JSON_STRING, "")
    is_candidate = text.contains("INF") | text.contains("+I")
    return when(
        is_candidate,
        without_strings.rlike("|".join(map(re.escape, NONSTANDARD_INFINITIES))),
    ).otherwise(False)


def array_elements(text: Column) -> Column:
    """Parse a JSON array as ``array<string>``, or return null for any other input. String elements are unquoted."""
    return from_json(
        when(~has_nonstandard_infinity(text), text),
        "array<string>",
        {"allowSingleQuotes": "false"},
    )
