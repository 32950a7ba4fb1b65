"""Test reports against hand-calculated results on small inputs that cover boundary conditions."""

import math
from datetime import date

import pytest

from farelake.analytics import operations, places, quality, revenue, tariffs
from farelake.operators import offsets
from farelake.plans.promote import CleanTrips
from farelake.schemas import SAVED_OFFSET_SCHEMA
from tests.builders import (
    MONDAY,
    TUESDAY,
    make_timestamp,
    make_dataframe,
    message,
    messages,
    requests,
    make_trip,
    trips,
)
from tests.comparing import to_multiset

HERE, THERE = (1000, 5000), (1002, 5002)
RETURN_TRIP_COORDINATES = {
    "pickup_longitude": 10.025,
    "pickup_latitude": 50.025,
    "dropoff_longitude": 10.005,
    "dropoff_latitude": 50.005,
}


def make_saved_offsets_df(spark, *rows):
    return make_dataframe(
        spark,
        [dict(zip(SAVED_OFFSET_SCHEMA.names, row, strict=True)) for row in rows],
        SAVED_OFFSET_SCHEMA,
    )


def test_lag_counts_message_at_committed_offset_as_pending(spark):
    records = [
        message(4, "done"),
        message(5, "é", time=make_timestamp(hours=1)),
        message(90, None),
        message(0, "x", partition=1),
    ]
    saved_offsets_df = make_saved_offsets_df(
        spark,
        (0, 0, 5, make_timestamp(), True),
        (1, 0, 91, make_timestamp(), False),
        (0, 2, 7, make_timestamp(), True),
    )
    expected = [
        (0, 5, 91, 2, 2, make_timestamp()),
        (1, None, 1, 1, 1, make_timestamp()),
        (2, 7, None, 0, 0, None),
    ]
    assert to_multiset(
        offsets.lag_per_partition(messages(spark, *records), saved_offsets_df)
    ) == to_multiset(expected)


def test_missing_offsets_finds_gaps_within_and_across_buckets_and_ignores_consecutive_offsets(
    spark,
):
    boundary = offsets.OFFSET_BUCKET_SIZE
    records = [
        message(offset, None, time=make_timestamp(seconds=i))
        for i, offset in enumerate((boundary - 3, boundary - 1, boundary, 3 * boundary))
    ]
    gaps_df = offsets.missing_offsets(
        messages(spark, *records, message(9, "", partition=1))
    )
    cross_bucket_gap = (
        0,
        boundary + 1,
        3 * boundary - 1,
        2 * boundary - 1,
        make_timestamp(seconds=2),
        make_timestamp(seconds=3),
    )
    assert to_multiset(gaps_df) == to_multiset(
        [
            (
                0,
                boundary - 2,
                boundary - 2,
                1,
                make_timestamp(),
                make_timestamp(seconds=1),
            ),
            cross_bucket_gap,
        ]
    )


def test_landing_delay_uses_first_commit_past_message_offset(spark):
    messages_df = messages(
        spark,
        *(
            message(offset, "", time=make_timestamp(seconds=-delay))
            for offset, delay in enumerate((30, 10, -5, 0, 0))
        ),
    )
    saved_offsets_df = make_saved_offsets_df(
        spark,
        (0, 0, 3, make_timestamp(), True),
        (1, 0, 3, make_timestamp(hours=1), True),
        (2, 0, 4, make_timestamp(days=1), True),
    )
    expected = [
        (MONDAY, 0, 3, 10, 10 + 0.9 * 20, 30),
        (TUESDAY, 0, 1, 86400, 86400, 86400),
    ]
    assert to_multiset(
        operations.landing_delays(messages_df, saved_offsets_df)
    ) == to_multiset(expected)


def test_retry_detection_requires_identical_body_with_records(spark):
    earlier_requests_df = requests(
        spark, "[1, 2]", "[1, 2]", "[1,2]", "[]", "[]", "{", "{", first_id=10
    )
    retries_df = operations.retries(
        earlier_requests_df.union(
            requests(spark, "[1, 2]", time=make_timestamp(hours=12))
        )
    )
    assert to_multiset(retries_df) == to_multiset(
        [(11, 10, 2, 0, False), (0, 10, 2, 43200, True)]
    )


def test_daily_volume_is_anomalous_only_beyond_factor_of_one_and_a_half(spark):
    row_counts = {1: 4, 2: 6, 4: 8, 5: 4, 6: 3}
    trips_df = trips(
        spark,
        *(
            make_trip(date=f"2025-03-0{day}")
            for day, count in row_counts.items()
            for _ in range(count)
        ),
    )
    volumes = sorted(operations.daily_volumes(trips_df).collect())
    assert [row.usual_rows for row in volumes] == [None, 4, 5, 5, 6, 5]
    assert [row.verdict for row in volumes] == [
        "normal",
        "normal",
        "missing",
        "surge",
        "normal",
        "slump",
    ]


def test_column_profile_distinguishes_null_from_nan_and_treats_signed_zeros_as_equal(
    spark,
):
    fares = [None, math.nan, math.nan, -math.inf, 0.0, -0.0, 3.5]
    trips_df = trips(
        spark,
        *(
            make_trip(
                "", fare_amount=fare, pickup_datetime=make_timestamp(microseconds=-1)
            )
            for fare in fares
        ),
    )
    profile = {row.field: row[2:] for row in quality.column_profile(trips_df).collect()}
    assert profile["fare_amount"] == (7, 1, 3, 4, 0.0, 3.5) and profile["key"] == (
        7,
        0,
        0,
        1,
        None,
        None,
    )
    assert profile["pickup_datetime"] == (7, 0, 0, 1, 1741003199, 1741003199)


def test_arrival_delays_count_calendar_days(spark):
    pickup_times = [
        make_timestamp(hours=-12),
        make_timestamp(hours=12, microseconds=-1),
        make_timestamp(hours=-12, microseconds=-1),
        make_timestamp(hours=12),
        None,
    ]
    delays_df = quality.arrival_delays(
        trips(spark, *(make_trip(pickup_datetime=time) for time in pickup_times))
    )
    assert to_multiset(delays_df.drop("date")) == to_multiset(
        [(-1, 1, 0.25, 0.25), (0, 2, 0.5, 0.75), (1, 1, 0.25, 1.0)]
    )


def test_rolling_revenue_window_spans_seven_calendar_days(spark):
    fares_by_day = {0: 2.0, 3: -1.0, 6: 4.0, 7: 8.0, 10: 16.0}
    trips_df = trips(
        spark,
        *(
            make_trip(pickup_datetime=make_timestamp(days=day), fare_amount=fare)
            for day, fare in fares_by_day.items()
        ),
    )
    expected = {
        3: (2, 2, 2, None),
        9: (4, 6, 6, None),
        10: (8, 12, 14, 4),
        13: (16, 28, 30, None),
    }
    assert to_multiset(revenue.daily_trend(trips_df)) == to_multiset(
        (date(2025, 3, day), *values) for day, values in expected.items()
    )


def test_null_passenger_count_is_not_treated_as_subtotal(spark):
    sunday_night = make_timestamp(hours=-12, microseconds=-1)
    trips_df = trips(
        spark,
        make_trip(passenger_count=None),
        make_trip(pickup_datetime=sunday_night, fare_amount=0.0),
    )
    cube_df = revenue.demand_subtotals(trips_df)
    expected = [
        (0, 1, 12, None, 1, 8.5, 8.5),
        (0, 7, 23, 1, 1, 0, None),
        (7, None, None, None, 2, 8.5, 8.5),
    ]
    assert (
        to_multiset(cube_df.filter("rolled_up IN (0, 7)")) == to_multiset(expected)
        and cube_df.count() == 15
    )


def test_fare_outliers_differ_from_lower_median_by_more_than_factor_of_four(spark):
    trips_df = trips(
        spark,
        *(
            make_trip(fare_amount=fare)
            for fare in (1.9, 2.0, 8.0, 9.0, 32.0, 32.1, 0.0)
        ),
    )
    outliers_df = tariffs.outlying_fares(trips_df).select(
        "fare_amount", "band_km", "usual_fare", "side"
    )
    assert to_multiset(outliers_df) == to_multiset(
        [(1.9, 2, 8.0, "low"), (32.1, 2, 8.0, "high")]
    )


def test_busiest_cells_breaks_ties_west_to_east_and_computes_shares_over_all_cells(
    spark,
):
    trips_df = trips(
        spark,
        *(make_trip(pickup_longitude=(x + 0.5) / 100) for x in (*range(-1, 10), 9)),
    )
    ranked_cells = places.busiest_cells(trips_df).orderBy("place").collect()
    assert [row.cell_x for row in ranked_cells] == [9, *range(-1, 8)]
    assert ranked_cells[0] == (12, 1, 9, 5000, 2, 2 / 12)


def test_same_cell_route_counts_as_its_own_reverse_route(spark):
    same_cell_trip = make_trip(
        dropoff_longitude=10.009, dropoff_latitude=50.001, fare_amount=None
    )
    trips_df = trips(
        spark,
        make_trip(),
        make_trip(),
        make_trip(fare_amount=-1.0),
        make_trip(**RETURN_TRIP_COORDINATES),
        same_cell_trip,
        make_trip(dropoff_latitude=90.1),
    )
    expected = [
        (*HERE, *THERE, 3, 8.5, 0.75, 1),
        (*THERE, *HERE, 1, 8.5, 1, 3),
        (*HERE, *HERE, 1, None, 0.25, 1),
    ]
    assert to_multiset(places.origin_destination(trips_df)) == to_multiset(expected)


def test_imbalance_accumulates_by_hour_of_day_regardless_of_date(spark):
    trips_df = trips(
        spark,
        make_trip(),
        make_trip(),
        make_trip(
            **RETURN_TRIP_COORDINATES, pickup_datetime=make_timestamp(days=-3, hours=2)
        ),
        make_trip(pickup_datetime=None),
    )
    expected_origin_rows = [(*HERE, 12, 2, 0, -2, -2), (*HERE, 14, 0, 1, 1, -1)]
    assert to_multiset(places.imbalance(trips_df)) == to_multiset(
        [*expected_origin_rows, (*THERE, 12, 0, 2, 2, 2), (*THERE, 14, 1, 0, -1, 1)]
    )


def test_trip_is_labeled_with_first_failed_validation_rule(spark, folder):
    pole_to_pole = {
        "pickup_longitude": 180.0,
        "pickup_latitude": 90.0,
        "dropoff_latitude": -90.0,
    }
    rows = [
        make_trip(None, **pole_to_pole),
        make_trip("no_time", pickup_datetime=None, fare_amount=0.0),
        make_trip("bad_fare", fare_amount=math.inf, pickup_latitude=None),
        make_trip(
            "bad_pickup",
            pickup_longitude=0.0,
            pickup_latitude=-0.0,
            dropoff_latitude=math.nan,
        ),
        make_trip("bad_dropoff", dropoff_longitude=180.1, passenger_count=0),
        make_trip("bad_passengers", passenger_count=0),
    ]
    table = CleanTrips(folder)
    table.merge(trips(spark, *rows))
    assert to_multiset(table.read().select("key", "fault")) == to_multiset(
        (row["key"], row["key"]) for row in rows
    )
    assert table.gold.read().first().distance_km == pytest.approx(math.pi * 6371)
