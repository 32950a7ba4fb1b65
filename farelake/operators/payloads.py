"""Extract raw payloads from messages and decode them into typed records.

All transformations here are row-wise, so they work on both batch and streaming DataFrames.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from farelake.functions.clock import MICROS_PER_SECOND, utc_date_string
from farelake.functions.text import (
    NONSTANDARD_INFINITIES,
    JSON_STRING,
    has_nonstandard_infinity,
    is_blank,
    utf8_text,
)
from farelake.operators.frames import evaluate_once
from farelake.schemas import TRIP_SCHEMA, build_schema

STATUS_COLUMN = "decode_status"
REJECTION_COLUMN = "decode_rejection"
REJECT_REASONS = ("empty", "malformed", "mistyped", "all_null")

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "timeZone": "UTC"}

# The maximum epoch seconds that a timestamp can hold. Larger values silently overflow in Spark's parser.
_MAX_EPOCH_SECONDS = 2**63 // MICROS_PER_SECOND
_LONG_INTEGER_PATTERN = r":\s*+-?\d{13}"

# Matches Spark's formatting of a JSON number read into a string field, unless it is a plain integer.
_REFORMATTED_NUMBER_PATTERN = r'^(?:0|-?\d++\.[\dE-]++|"(?:NaN|-?Infinity)")$'

# Captures everything up to the next number outside a string, and then that number.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\dNI-]++|{JSON_STRING})*+)([\w.+-]++)'


def extract_payload_text(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select each message's value as UTF-8 text, followed by the ``keep`` columns."""
    return messages.select(utf8_text("value").alias("value"), *keep)


def with_arrival_date(df: DataFrame, clock: str | None = None) -> DataFrame:
    """Add ``date``, the UTC date of the ``clock`` timestamp column, or of the processing time by default."""
    return df.withColumn("date", utc_date_string(clock or current_timestamp()))


def with_run_date(df: DataFrame, run_date: str) -> DataFrame:
    """Set ``date`` to the run date on every row, overwriting any existing value."""
    return df.withColumn("date", lit(run_date))


def decode(payloads: DataFrame, schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Replace the JSON text in ``value`` with the schema's fields, followed by the other columns.

    No row is dropped. A missing or mistyped field becomes null, and anything other than a JSON
    object yields an all-null record.
    """
    return decode_with_status(payloads, schema).drop(STATUS_COLUMN)


def decode_with_status(
    payloads: DataFrame, schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Like ``decode``, but append ``STATUS_COLUMN``: ok, empty, malformed or mistyped."""
    passthrough_cols = [name for name in payloads.columns if name != "value"]
    text, parsed = col("value"), col("_parsed")
    misparsed_flags = [
        _is_misparsed(text, parsed[field.name], field) for field in schema
    ]
    values = (
        when(~is_misparsed, _field_value(text, parsed, field)).alias(field.name)
        for field, is_misparsed in zip(schema, misparsed_flags)
    )
    validated = payloads.withColumn("_parsed", _parse_json(text, schema)).select(
        *passthrough_cols,
        struct(*values).alias("_fields"),
        _decode_status(text, parsed, reduce(or_, misparsed_flags)).alias(STATUS_COLUMN),
    )

    # Spark can return the fields that it parsed before a syntax error; discard these partial results.
    outcome = struct(
        when(col(STATUS_COLUMN) != "malformed", col("_fields")).alias("fields"),
        STATUS_COLUMN,
    )
    decoded = validated.select(
        *passthrough_cols, evaluate_once(outcome).alias("_outcome")
    )
    return decoded.select(
        "_outcome.fields.*", *passthrough_cols, f"_outcome.{STATUS_COLUMN}"
    )


def decode_keeping_corrupt(
    payloads: DataFrame, schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Like ``decode``, but append ``corrupt_line``: the raw text if it is malformed or mistyped."""
    decoded = decode_with_status(
        payloads.withColumn("corrupt_line", col("value")), schema
    )
    is_corrupt = col(STATUS_COLUMN).isin("malformed", "mistyped")
    return decoded.withColumn(
        "corrupt_line", when(is_corrupt, col("corrupt_line"))
    ).drop(STATUS_COLUMN)


def decode_or_reject(
    payloads: DataFrame, schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Like ``decode``, but append ``REJECTION_COLUMN``: null, or a struct of the raw ``value`` and a ``reason``.

    A payload is rejected unless it decodes without errors and has at least one non-null field.
    """
    decoded = decode_with_status(
        payloads.withColumn(REJECTION_COLUMN, col("value")), schema
    )
    reason = when(col(STATUS_COLUMN) != "ok", col(STATUS_COLUMN)).when(
        all_null(schema), "all_null"
    )
    rejection = struct(col(REJECTION_COLUMN).alias("value"), reason.alias("reason"))
    return decoded.withColumn(
        REJECTION_COLUMN, when(reason.isNotNull(), rejection)
    ).drop(STATUS_COLUMN)


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message's value into trip fields, followed by the message's ``keep`` columns."""
    return decode(extract_payload_text(messages, keep))


def all_null(schema: StructType = TRIP_SCHEMA) -> Column:
    """Check whether every field of a decoded record is null."""
    return reduce(and_, (isnull(name) for name in schema.fieldNames()))


def _parse_json(text: Column, schema: StructType) -> Column:
    return from_json(text, build_schema(schema, _corrupt=StringType()), _JSON_OPTIONS)


def _parse_field(text: Column, name: str, data_type: LongType | StringType) -> Column:
    return _parse_json(text, build_schema(**{name: data_type}))[name]


def _decode_status(text: Column, parsed: Column, is_misparsed: Column) -> Column:
    """Classify a payload. Spark flags syntax and type errors alike, so flagged text is reparsed with an empty schema."""
    has_syntax_error = _parse_json(text, build_schema())["_corrupt"].isNotNull()
    error_status = (
        when(is_blank(text), "empty")
        .when(has_syntax_error, "malformed")
        .otherwise("mistyped")
    )
    is_flagged = parsed.isNull() | parsed["_corrupt"].isNotNull()
    status = when(has_nonstandard_infinity(text), "malformed").when(
        is_flagged, error_status
    )
    return status.when(is_misparsed, "mistyped").otherwise("ok")


def _is_misparsed(text: Column, value: Column, field: StructField) -> Column:
    """Check whether Spark accepted a value that is invalid for its field. Only possibly affected rows are reparsed."""
    if isinstance(field.dataType, TimestampType):
        needs_reparse = text.rlike(_LONG_INTEGER_PATTERN)
        is_invalid = ~_parse_field(text, field.name, LongType()).between(
            -_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS
        )
    elif isinstance(field.dataType, DoubleType | FloatType):
        needs_reparse = F.abs(value) == math.inf
        is_invalid = _parse_field(text, field.name, StringType()).isin(
            *NONSTANDARD_INFINITIES
        )
    else:
        return lit(False)
    return when(needs_reparse, is_invalid.eqNullSafe(True)).otherwise(False)


def _field_value(text: Column, parsed: Column, field: StructField) -> Column:
    """Return a field's value. String fields that may hold a reformatted number are reparsed with numbers quoted."""
    value = parsed[field.name]
    if not isinstance(field.dataType, StringType):
        return value
    original_literal = _parse_field(
        regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'), field.name, StringType()
    )
    return when(value.rlike(_REFORMATTED_NUMBER_PATTERN), original_literal).otherwise(
        value
    )
