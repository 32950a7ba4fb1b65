"""Compare iterative reports with brute-force results and test edge cases in trip record linkage."""

from collections import Counter

from farelake.analytics import identity, places
from farelake.queries import reports
from tests import brute_force
from tests.builders import make_timestamp, make_trip, trips
from tests.comparing import assert_close_rows, to_multiset, collect_normalized_rows


def test_hotspots(spark, snapshot_dir):
    expected = brute_force.hotspots(
        brute_force.get_pickup_points(brute_force.silver_rows(snapshot_dir)), 20, 10
    )
    assert_close_rows(
        collect_normalized_rows(reports.pickup_hotspots(spark, snapshot_dir)), expected
    )


def test_busy_regions(spark, larger_sample_dir):
    expected = brute_force.busy_regions(
        brute_force.get_pickup_points(brute_force.silver_rows(larger_sample_dir))
    )
    assert to_multiset(reports.busy_regions(spark, larger_sample_dir)) == to_multiset(
        expected
    )


def test_regions_connect_diagonally_and_across_zero_but_not_across_antimeridian(spark):
    busy_blocks = [
        (-2, 1),
        (-1, 0),
        (0, -1),
        (1, -2),
        (3, -2),
        (-180_000, 5),
        (179_999, 5),
    ]
    blocks = [*busy_blocks, *busy_blocks, *busy_blocks, (2, -2), (50, 50)]
    rows = [
        make_trip(pickup_longitude=(x + 0.5) / 1000, pickup_latitude=(y + 0.5) / 1000)
        for x, y in blocks
    ]
    rows += [
        make_trip(pickup_longitude=0.0, pickup_latitude=0.0),
        make_trip(pickup_latitude=None),
    ] * 5

    regions = collect_normalized_rows(places.demand_regions(trips(spark, *rows)))

    assert to_multiset(regions) == to_multiset(
        brute_force.busy_regions(brute_force.get_pickup_points(rows))
    )
    assert sorted(row[5] for row in regions) == [1, 1, 1, 4, 4, 4, 4]


def test_flow_rank(spark, snapshot_dir):
    rows = brute_force.silver_rows(snapshot_dir)
    endpoints = [
        (
            brute_force.get_trip_point(row, "pickup"),
            brute_force.get_trip_point(row, "dropoff"),
        )
        for row in rows
    ]
    edges = [
        (brute_force.cell(start), brute_force.cell(end))
        for start, end in endpoints
        if start and end
    ]
    out_degree = Counter(start for start, _ in edges)
    in_degree = Counter(end for _, end in edges)
    scores = brute_force.page_rank(edges, 20)

    expected = [
        (*cell, score, in_degree[cell], out_degree[cell])
        for cell, score in scores.items()
    ]
    assert_close_rows(
        collect_normalized_rows(reports.cell_flow_rank(spark, snapshot_dir)), expected
    )


def test_same_ride_edge_count_is_linear_in_resends(spark):
    resent_trips = [
        make_trip(f"k{i:03}", pickup_datetime=make_timestamp(seconds=i / 4))
        for i in range(400)
    ]
    assert identity.same_ride_edges(trips(spark, *resent_trips)).count() <= 2 * len(
        resent_trips
    )


def test_keys_link_transitively_within_a_minute_but_not_through_placeholder(spark):
    pickup_seconds_by_key = {
        "b": 30,
        "a": 90,
        "c": 150,
        "apart": 210.000001,
        "beyond": 330,
    }
    rows = [
        make_trip(key, pickup_datetime=make_timestamp(seconds=seconds))
        for key, seconds in pickup_seconds_by_key.items()
    ]
    rows += [make_trip("placeholder", pickup_datetime=make_timestamp(seconds=270))] + [
        make_trip("placeholder", pickup_datetime=None)
    ] * 20
    rows += [make_trip("a", pickup_datetime=None)] * 19
    assert to_multiset(identity.key_groups(trips(spark, *rows))) == to_multiset(
        (key, "a", 3) for key in "abc"
    )
