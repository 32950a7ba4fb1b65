"""Convert ingest requests into keyed messages.

A request's body should be a JSON array of objects that each have a ``key``. Each body is
processed within its own row using array functions, so nothing here shuffles, and streaming
DataFrames are supported too. Columns other than ``body`` are passed through.
"""

from collections.abc import Sequence
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    exists,
    from_json,
    isnull,
    json_object_keys,
    lit,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from farelake.functions.text import array_elements, json_object
from farelake.operators.frames import evaluate_once

# The kinds of element in a request body. A request is accepted up to its first invalid element.
KEYED = "keyed"
NULL_KEY = "null_key"
NO_KEY = "no_key"
NOT_AN_OBJECT = "not_an_object"
INVALID_KINDS = (NO_KEY, NOT_AN_OBJECT)

NOT_A_LIST = "not_a_list"
PUBLISHED = "published"

_BRACE_PREFIXED_STRING_PATTERN = r'"(\{|\\u007[bB])'


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``elements``: the ``text``, ``key`` and ``kind`` of each element, or null if the body is not an array.

    Spark strips the quotes from string elements, so a string containing a JSON object looks like
    a real object. The few bodies that might hold such a string are parsed a second time with
    its opening brace masked, only to determine which elements are real objects.
    """
    body = col("body")
    masked_elements = array_elements(
        regexp_replace(body, _BRACE_PREFIXED_STRING_PATTERN, '"_')
    )
    shapes = when(
        body.rlike(_BRACE_PREFIXED_STRING_PATTERN), masked_elements
    ).otherwise(col("_texts"))
    elements = transform(zip_with("_texts", shapes, _parse_element), _classify_element)
    split_df = requests.withColumn("_texts", array_elements(body))
    return split_df.select(*requests.columns, evaluate_once(elements).alias("elements"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``is_list``: whether the body is a JSON array, even an empty one."""
    return requests.withColumn("is_list", array_elements(col("body")).isNotNull())


def explode_requests(requests: DataFrame) -> DataFrame:
    """Explode each array body into one row per element, with a 0-based ``pos``, ``text``, ``key`` and ``kind``."""
    return _explode_elements(parse_requests(requests), col("elements"))


def extract_accepted_messages(requests: DataFrame) -> DataFrame:
    """Return the ``pos``, ``key`` and ``value`` of the elements before each request's first invalid element.

    Consumers of the topic expect null and boolean keys to be serialized as None, True and False.
    """
    accepted = _explode_elements(
        parse_requests(requests), F.slice("elements", 1, _accepted_count())
    )
    key = col("key")
    bool_key = when(key.isin("true", "false"), from_json("text", "key boolean")["key"])
    serialized_key = (
        when(key.isNull(), "None")
        .when(bool_key, "True")
        .when(~bool_key, "False")
        .otherwise(key)
    )
    return accepted.withColumns({"key": serialized_key, "value": col("text")}).drop(
        "text", "kind"
    )


def request_outcomes(requests: DataFrame) -> DataFrame:
    """Return each request's HTTP status and its total, invalid and accepted element counts."""
    invalid_count = array_size(F.filter("elements", _is_invalid))
    status = (
        when(isnull("elements"), HTTPStatus.BAD_REQUEST.value)
        .when(exists("elements", _is_invalid), HTTPStatus.INTERNAL_SERVER_ERROR.value)
        .otherwise(HTTPStatus.OK.value)
    )
    return parse_requests(requests).select(
        "batch_id",
        status.alias("status"),
        array_size("elements").cast("long").alias("records"),
        invalid_count.cast("long").alias("bad_records"),
        coalesce(_accepted_count(), lit(0)).cast("long").alias("published"),
    )


def element_outcomes(requests: DataFrame) -> DataFrame:
    """Validate each element independently, returning its ``pos``, ``text``, ``key`` and ``outcome``.

    The outcome is published, no_key (missing or null) or not_an_object. A body that is not an array
    yields one not_a_list row at position -1, with the whole body as its text.
    """
    fallback_element = struct(
        col("body").alias("text"),
        lit(None).cast("string").alias("key"),
        lit(NOT_A_LIST).alias("kind"),
    )
    elements = _explode_elements(
        parse_requests(requests), coalesce("elements", array(fallback_element))
    )
    kind = col("kind")
    return elements.withColumns(
        {
            "pos": when(kind == NOT_A_LIST, -1).otherwise(col("pos")),
            "outcome": when(kind == KEYED, PUBLISHED)
            .when(kind == NULL_KEY, NO_KEY)
            .otherwise(kind),
        }
    ).drop("kind")


def encode_records(
    records: DataFrame,
    fields: Sequence[str],
    key_field: str = "key",
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Serialize typed rows as messages: ``key_field`` as the string ``key``, and ``fields`` as the JSON ``value``."""
    key = col(key_field).cast("string")
    return records.select(key.alias("key"), json_object(fields).alias("value"), *keep)


def _parse_element(text: Column, shape: Column) -> Column:
    is_object = coalesce(shape.startswith("{"), lit(False))
    key = when(is_object, from_json(text, "key string")["key"])
    return struct(text.alias("text"), key.alias("key"), is_object.alias("is_object"))


def _classify_element(element: Column) -> Column:
    text, key = element["text"], element["key"]
    kind = (
        when(~element["is_object"], NOT_AN_OBJECT)
        .when(key.isNotNull(), KEYED)
        .when(array_contains(json_object_keys(text), "key"), NULL_KEY)
        .otherwise(NO_KEY)
    )
    return struct(text.alias("text"), key.alias("key"), kind.alias("kind"))


def _is_invalid(element: Column) -> Column:
    return element["kind"].isin(*INVALID_KINDS)


def _accepted_count() -> Column:
    first_invalid_pos = array_position(transform("elements", _is_invalid), True).cast(
        "int"
    )
    return when(first_invalid_pos > 0, first_invalid_pos - 1).otherwise(
        array_size("elements")
    )


def _explode_elements(parsed_requests: DataFrame, elements: Column) -> DataFrame:
    passthrough_cols = [
        name for name in parsed_requests.columns if name not in ("body", "elements")
    ]
    exploded = parsed_requests.select(
        *passthrough_cols, posexplode(elements).alias("pos", "_element")
    )
    return exploded.select(*passthrough_cols, "pos", "_element.*")
