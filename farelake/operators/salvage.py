"""Lenient parsing of payloads that strict decoding rejected.

Two producer errors can be fixed unambiguously: a wrapped record and an incorrectly formatted number.
A payload is salvaged only if every schema field it contains can be parsed.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    isnotnull,
    json_object_keys,
    lit,
    regexp_replace,
    regexp_substr,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from farelake.operators.frames import add_codegen_barrier, evaluate_once
from farelake.operators.payloads import (
    REJECTION_COLUMN,
    STATUS_COLUMN,
    all_null,
    decode_or_reject,
    decode_with_status,
)
from farelake.schemas import TRIP_SCHEMA, build_schema

# A comma before exactly three digits may be a thousands separator, so it is not treated as a decimal comma.
_DECIMAL_PATTERN = r"\A-?\d+(\.\d+|,(?!\d{3}\z)\d+)?\z"


def salvage(payloads: DataFrame, schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Return the records recoverable from the JSON in ``value``, followed by the other input columns."""
    return (
        _decode_leniently(payloads, schema).filter("_is_salvaged").drop("_is_salvaged")
    )


def decode_or_salvage(
    payloads: DataFrame, schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Decode like ``decode_with_status``, but salvage invalid payloads where possible and mark them ``ok``."""
    passthrough_cols = [name for name in payloads.columns if name != "value"]
    fields = schema.fieldNames()
    reason = col(f"{REJECTION_COLUMN}.reason")
    status = when(reason != "all_null", reason).otherwise("ok")
    strict_df = decode_or_reject(payloads, schema).select(
        f"{REJECTION_COLUMN}.value",
        *passthrough_cols,
        struct(*fields, status.alias(STATUS_COLUMN)).alias("_first"),
    )
    record = when(
        col("_is_salvaged"), struct(*fields, lit("ok").alias(STATUS_COLUMN))
    ).otherwise(col("_first"))
    decoded_df = _decode_leniently(strict_df, schema).select(
        *passthrough_cols, record.alias("_chosen")
    )
    return decoded_df.select(
        *(col("_chosen")[name].alias(name) for name in fields),
        *passthrough_cols,
        f"_chosen.{STATUS_COLUMN}",
    )


def _decode_leniently(payloads: DataFrame, schema: StructType) -> DataFrame:
    passthrough_cols = [name for name in payloads.columns if name != "value"]
    string_schema = build_schema(**dict.fromkeys(schema.fieldNames(), StringType()))
    unwrapped_df = payloads.select(
        *passthrough_cols, evaluate_once(_unwrap_payload(col("value"))).alias("value")
    )
    decoded_df = decode_with_status(
        unwrapped_df.withColumn("_texts", from_json("value", string_schema)), schema
    )

    raw_values = col("_texts")
    numeric_cols = {
        field.name: coalesce(
            field.name, _number(raw_values[field.name], field.dataType)
        )
        for field in schema
        if isinstance(field.dataType, NumericType)
    }
    is_fully_parsed = reduce(
        and_,
        (raw_values[name].isNull() | isnotnull(name) for name in schema.fieldNames()),
    )
    is_salvaged = (
        (col(STATUS_COLUMN) != "malformed") & is_fully_parsed & ~all_null(schema)
    )
    return add_codegen_barrier(decoded_df.withColumns(numeric_cols)).select(
        *schema.names, *passthrough_cols, is_salvaged.alias("_is_salvaged")
    )


def _unwrap_payload(payload: Column) -> Column:
    """Unwrap a JSON string, single-element array or ``value`` envelope. Return other payloads unchanged."""
    first_char = regexp_substr(payload, lit(r"\S"))
    array_json = when(first_char == "[", payload).when(
        first_char == '"', concat(lit("["), payload, lit("]"))
    )
    elements = from_json(array_json, "array<string>")
    return (
        when(
            json_object_keys(payload) == lit(["value"]),
            get_json_object(payload, "$.value"),
        )
        .when(array_size(elements) == 1, get(elements, 0))
        .otherwise(payload)
    )


def _number(text: Column, data_type: DataType) -> Column:
    """Parse a quoted number, a number with a decimal comma, or an integer written like 2.0; otherwise return null."""
    normalized = when(text.rlike(_DECIMAL_PATTERN), regexp_replace(text, ",", "."))
    if isinstance(data_type, IntegralType):
        normalized = regexp_replace(normalized, r"\.0+$", "")
    return normalized.try_cast(data_type)
