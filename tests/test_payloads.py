"""Tests for payload decoding and encoding. Invalid payloads are synthetic."""

import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull, unix_seconds

from farelake.analytics.quality import schema_drift
from farelake.operators.distinct import deduplicate_per_day, record_digest
from farelake.operators.payloads import (
    STATUS_COLUMN,
    decode,
    decode_with_status,
    extract_payload_text,
    with_arrival_date,
)
from farelake.operators.requests import encode_records
from farelake.schemas import TRIP_SCHEMA, TRIP_FIELDS
from tests.builders import (
    make_timestamp,
    make_dataframe,
    message,
    messages,
    payloads,
    get_executed_plan,
    make_trip,
    trip_json,
    trips,
)
from tests.comparing import NAN, to_multiset, collect_normalized_rows

NOON = make_timestamp()

# Each case is (payload, expected status, expected non-null fields).
CASES = [
    (None, "empty", {}),
    ("", "empty", {}),
    (" \t\r\n", "empty", {}),
    (" ", "malformed", {}),
    ("null", "malformed", {}),
    ("12", "malformed", {}),
    ("a sentence", "malformed", {}),
    ("[]", "malformed", {}),
    ('[{"key": "a"}]', "malformed", {}),
    ('"{\\"key\\": 1}"', "malformed", {}),
    ('{"key": "a", "fare_amount": 1', "malformed", {}),
    ('{"passenger_count": 2, "key": "a\n}', "malformed", {}),
    ("{}", "ok", {}),
    ('{"KEY": "a", "_corrupt": "x", "nested": {"key": "b"}}', "ok", {}),
    ('{"value": "{\\"key\\": \\"a\\"}"}', "ok", {}),
    ('{"key": " a ", "fare_amount": null}', "ok", {"key": " a "}),
    ('{"key": 7}', "ok", {"key": "7"}),
    ('{"key": 1.10, "fare_amount": 1.10}', "ok", {"key": "1.10", "fare_amount": 1.1}),
    (
        '{"a": {"key": 2.50}, "b": "3\\" -4", "c": [true, null], "key": 1e2}',
        "ok",
        {"key": "1e2"},
    ),
    ('{"key": "1.10"}', "ok", {"key": "1.10"}),
    ('{"key": -0}', "ok", {"key": "-0"}),
    ('{"key": 1e999}', "ok", {"key": "1e999"}),
    ('{"key": -Infinity}', "ok", {"key": "-Infinity"}),
    ('{"key": true}', "ok", {"key": "true"}),
    ('{"key": [1, "b"]}', "ok", {"key": '[1,"b"]'}),
    ('{"key": NaN}', "ok", {"key": "NaN"}),
    ('{"key": "\\"NaN\\""}', "ok", {"key": '"NaN"'}),
    ('{"fare_amount": 4}', "ok", {"fare_amount": 4.0}),
    ('{"fare_amount": NaN}', "ok", {"fare_amount": NAN}),
    ('{"fare_amount": "-Infinity"}', "ok", {"fare_amount": -math.inf}),
    ('{"fare_amount": "+Infinity", "key": "+INF"}', "mistyped", {"key": "+INF"}),
    (
        '{"fare_amount": "+INF", "pickup_latitude": "Infinity"}',
        "mistyped",
        {"pickup_latitude": math.inf},
    ),
    ('{"fare_amount": "-INF"}', "mistyped", {}),
    ('{"fare_amount": +INF, "key": "a"}', "malformed", {}),
    ('{"fare_amount": "8.5"}', "mistyped", {}),
    ('{"fare_amount": {"key": "b"}, "key": "a"}', "mistyped", {"key": "a"}),
    ('{"passenger_count": 2.0, "key": "a"}', "mistyped", {"key": "a"}),
    ('{"passenger_count": "2"}', "mistyped", {}),
    ('{"passenger_count": 2147483648}', "mistyped", {}),
    ('{"passenger_count": -2147483648}', "ok", {"passenger_count": -(2**31)}),
    ('{"pickup_datetime": "2025-03-03 12:00:00 UTC"}', "ok", {"pickup_datetime": NOON}),
    ('{"pickup_datetime": "2025-03-03 12:00:00"}', "ok", {"pickup_datetime": NOON}),
    (
        '{"pickup_datetime": "2025-03-03T09:00:00-03:00"}',
        "ok",
        {"pickup_datetime": NOON},
    ),
    (
        '{"pickup_datetime": "2025-03-03T12:00:00.0000019Z"}',
        "ok",
        {"pickup_datetime": make_timestamp(microseconds=1)},
    ),
    ('{"pickup_datetime": 1741003200}', "ok", {"pickup_datetime": NOON}),
    ('{"pickup_datetime": 18448485076910, "key": "a"}', "mistyped", {"key": "a"}),
    ('{"pickup_datetime": -9223372036855}', "mistyped", {}),
    ('{"pickup_datetime": 288230377892714944}', "mistyped", {}),
    (
        '{"pickup_datetime": 1741003200, "id": 18448485076910}',
        "ok",
        {"pickup_datetime": NOON},
    ),
    ('{"pickup_datetime": "2025-02-30 12:00:00"}', "mistyped", {}),
    ('{"pickup_datetime": "yesterday"}', "mistyped", {}),
]


@pytest.fixture(scope="module")
def decoded_cases(spark):
    payloads_df = payloads(spark, *(text for text, _, _ in CASES)).select(
        "value", col("value").alias("text")
    )
    decoded_df = decode_with_status(payloads_df).select(
        "text", STATUS_COLUMN, *TRIP_FIELDS
    )
    return {
        text: (status, values)
        for text, status, *values in collect_normalized_rows(decoded_df)
    }


@pytest.mark.parametrize(("text", "status", "fields"), CASES)
def test_decoding(decoded_cases, text, status, fields):
    assert decoded_cases[text] == (status, [fields.get(name) for name in TRIP_FIELDS])


any_trip = st.fixed_dictionaries(
    {
        **{name: st.none() | st.floats() for name in TRIP_FIELDS},
        "key": st.none() | st.text(),
        "pickup_datetime": st.none()
        | st.datetimes(datetime(1, 1, 2), datetime(9999, 12, 30)),
        "passenger_count": st.none() | st.integers(-(2**31), 2**31 - 1),
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(any_trip, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, records):
    trips_df = make_dataframe(spark, records, TRIP_SCHEMA)
    assert to_multiset(
        decode(encode_records(trips_df, TRIP_FIELDS).select("value"))
    ) == to_multiset(trips_df)


def test_filter_on_decoded_fields_does_not_reparse_json(spark):
    decoded_df = decode(payloads(spark, trip_json()).repartition(1))
    filtered_df = decoded_df.filter(
        (col("fare_amount") > 0) & isnotnull("pickup_datetime")
    )
    filter_nodes = [
        line for line in get_executed_plan(filtered_df).splitlines() if "Filter" in line
    ]
    assert filter_nodes and not any("from_json" in line for line in filter_nodes)


def test_schema_drift_classifies_out_of_range_doubles_as_numbers(spark):
    drift_df = schema_drift(
        payloads(
            spark,
            '{"a": 1e999, "b": "Infinity"}',
            '{"a": -Infinity, "b": "NaN", "c": null}',
        )
    )
    expected = [("a", "number", 2), ("b", "string", 2), ("c", "null", 1)]
    assert to_multiset(
        drift_df.select("member", "json_type", "payloads")
    ) == to_multiset(expected)


def test_decodes_epoch_seconds_across_full_timestamp_range(spark):
    seconds = [1741003200000, 9223372036854, -9223372036854]
    decoded_df = decode_with_status(
        payloads(spark, *(f'{{"pickup_datetime": {second}}}' for second in seconds))
    )
    assert to_multiset(
        decoded_df.select(unix_seconds("pickup_datetime"), STATUS_COLUMN)
    ) == to_multiset((second, "ok") for second in seconds)


def test_schema_drift_includes_payloads_with_duplicate_json_keys_at_any_depth(spark):
    drift_df = schema_drift(
        payloads(
            spark,
            '{"key": "a", "meta": {"x": 1, "x": 2}}',
            '{"n": NaN, "n": 2, "key": "b"}',
        )
    )
    expected = [("key", "string", 2), ("meta", "object", 1), ("n", "number", 1)]
    assert to_multiset(
        drift_df.select("member", "json_type", "payloads")
    ) == to_multiset(expected)


def test_invalid_utf8_replacement_matches_python(spark):
    values = [
        b"caf\xe9",
        b"\xf0\x9f\x9a",
        b"\xed\xa0\x80",
        b"\xc0\xaf!",
        b"",
        "\U0001f695\n".encode(),
    ]
    text_df = extract_payload_text(
        messages(spark, message(0, None), *(message(1, value) for value in values))
    )
    assert to_multiset(text_df) == to_multiset(
        [(None,), *((value.decode(errors="replace"),) for value in values)]
    )


def test_arrival_date_rolls_over_at_midnight_utc(spark):
    timestamps = [
        make_timestamp(hours=12, microseconds=-1),
        make_timestamp(hours=12),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    result_df = with_arrival_date(
        messages(spark, *(message(0, "", time=timestamp) for timestamp in timestamps)),
        "msg_time",
    )
    assert [row.date for row in result_df.collect()] == [
        "2025-03-03",
        "2025-03-04",
        "1969-12-31",
    ]


def test_deduplication_and_digests_agree_on_trip_equality(spark):
    duplicate_trips = [
        make_trip(fare_amount=fare)
        for fare in (0.0, -0.0, math.nan, -math.nan, None, None)
    ]
    distinct_trips = [
        make_trip(key) for key in (None, "", "null", "a", "A", "a ", "é", "é")
    ]
    trips_df = trips(
        spark,
        *duplicate_trips,
        *distinct_trips,
        make_trip(pickup_datetime=make_timestamp(microseconds=1)),
    )
    assert (
        deduplicate_per_day(trips_df).count()
        == trips_df.select(record_digest()).distinct().count()
        == 12
    )
