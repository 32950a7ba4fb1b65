"""Tests for salvaging rejected payloads and correcting swapped coordinates. All invalid data is synthetic."""

import json

from pyspark.sql.functions import col

from farelake.analytics.swaps import unswap_points
from farelake.operators.salvage import salvage
from tests.builders import payloads, make_trip, trip_json, make_trip_row, trips
from tests.comparing import to_multiset

RECOVERABLE_PAYLOADS = [
    f" [{trip_json()}]",
    json.dumps(trip_json()),
    json.dumps({"value": trip_json()}),
    json.dumps({"value": trip_json(fare_amount="8.5")}),
    trip_json(fare_amount="8,50"),
    trip_json(passenger_count="1"),
    trip_json(passenger_count=1.0, pickup_latitude="50,0050"),
]
UNRECOVERABLE_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "[7]",
    '"prose"',
    trip_json()[:-1],
    f"[{trip_json()}, {trip_json()}]",
    trip_json(fare_amount="1,250"),
    trip_json(fare_amount="8.5 euros"),
    trip_json(fare_amount={"amount": 8.5}),
    trip_json(passenger_count=1.5),
    trip_json(passenger_count=2**31),
    trip_json(fare_amount="8.5", pickup_datetime="last night"),
]


def test_salvage_returns_only_fully_recoverable_payloads(spark):
    salvaged_df = salvage(
        payloads(spark, *RECOVERABLE_PAYLOADS, *UNRECOVERABLE_PAYLOADS).withColumn(
            "text", col("value")
        )
    )
    assert to_multiset(salvaged_df) == to_multiset(
        (*make_trip_row(), text) for text in RECOVERABLE_PAYLOADS
    )


def test_swapped_coordinates_are_corrected_even_within_valid_range(spark):
    swapped_trip = make_trip("swapped", pickup_longitude=50.005, pickup_latitude=10.005)
    other_trips = [
        make_trip("abroad", dropoff_longitude=-70.5),
        make_trip("no fix", pickup_longitude=None),
        *[make_trip()] * 10,
    ]

    corrected_df = unswap_points(trips(spark, swapped_trip, *other_trips))

    unchanged_rows = [(*row.values(), False, False) for row in other_trips]
    assert to_multiset(corrected_df) == to_multiset(
        [(*make_trip_row("swapped"), True, False), *unchanged_rows]
    )


def test_cities_with_mirrored_coordinates_are_unchanged(spark):
    rows = [make_trip(), make_trip(pickup_longitude=50.005, pickup_latitude=10.005)]
    assert to_multiset(unswap_points(trips(spark, *rows))) == to_multiset(
        (*row.values(), False, False) for row in rows
    )


def test_swapped_coordinates_are_detected_across_many_cities(spark):
    rows = []
    for x, y in ((lon + 0.5, lat + 0.5) for lon in range(12) for lat in range(40, 50)):
        valid_trip = make_trip(
            pickup_longitude=x,
            pickup_latitude=y,
            dropoff_longitude=x,
            dropoff_latitude=y,
        )
        rows += [
            *[valid_trip] * 5,
            {
                **valid_trip,
                "key": "swapped",
                "pickup_longitude": y,
                "pickup_latitude": x,
            },
        ]
    assert to_multiset(
        unswap_points(trips(spark, *rows)).filter("pickup_swapped").select("key")
    ) == {("swapped",): 120}
