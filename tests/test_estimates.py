"""Tests that compare sketches with exact results and evaluate models on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, desc, lit, when

from farelake.analytics import sketches
from farelake.analytics.anomalies import anomaly_scores
from farelake.analytics.forecast import forecast_week
from farelake.analytics.prediction import FareModel, select_model_trips
from farelake.analytics.tariffs import FareLine, hourly_tariffs
from farelake.queries import estimates
from farelake.queries.sql import load_sql
from tests import brute_force
from tests.builders import make_timestamp, message, messages, make_trip, trips
from tests.comparing import to_multiset, collect_normalized_rows, run_sql


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def snapshot_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_key_estimates_are_within_five_percent(spark, snapshot_dir):
    keys_by_day = defaultdict(list)
    for row in brute_force.silver_rows(snapshot_dir):
        keys_by_day[date.fromisoformat(row["date"])].append(row["key"])

    result = collect_normalized_rows(
        estimates.approx_distinct_keys(spark, snapshot_dir)
    )

    assert to_multiset(row[:2] for row in result) == to_multiset(
        (day.isoformat(), len(keys)) for day, keys in keys_by_day.items()
    )
    for day, _, *approx_counts in result:
        for estimate, window_days in zip(approx_counts, (1, 7, 9999), strict=True):
            days = [
                other_day
                for other_day in keys_by_day
                if 0 <= (date.fromisoformat(day) - other_day).days < window_days
            ]
            exact_count = len(
                {key for other_day in days for key in keys_by_day[other_day]} - {None}
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_distinct_count_includes_empty_key_and_excludes_null(spark, folder):
    table = sketches.DistinctKeySketches(folder)
    table.merge(
        trips(spark, make_trip(""), make_trip(None), make_trip(None, date="2025-03-10"))
    )
    assert to_multiset(table.read()) == to_multiset(
        [("2025-03-03", 2, 1, 1, 1), ("2025-03-10", 1, 0, 0, 1)]
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, snapshot_dir):
    fares_by_scope = defaultdict(list)
    for row in brute_force.silver_rows(snapshot_dir):
        if row["fare_amount"] is not None and math.isfinite(row["fare_amount"]):
            for scope in (row["date"], "all"):
                fares_by_scope[scope].append(row["fare_amount"])

    result = collect_normalized_rows(
        estimates.approx_fare_quantiles(spark, snapshot_dir)
    )

    assert to_multiset(row[:3] for row in result) == to_multiset(
        (s, p, len(fares_by_scope[s]))
        for s in fares_by_scope
        for p in (1, 25, 50, 75, 95, 99)
    )
    for scope, percentile, count, estimate in result:
        min_rank = max(1, math.floor((percentile / 100 - 0.005) * count))
        max_rank = math.ceil((percentile / 100 + 0.005) * count + 1)
        assert estimate in sorted(fares_by_scope[scope])[min_rank - 1 : max_rank]


def test_percentiles_stay_accurate_when_input_exceeds_sketch_size(spark):
    row_count = 600_000
    fare = (col("id") * 7919 % row_count).cast("double").alias("fare_amount")
    fares_df = spark.range(0, row_count, 1, 12).select(
        fare, concat(lit("2025-03-0"), col("id") % 2 + 1).alias("date")
    )

    result = collect_normalized_rows(sketches.fare_percentiles(fares_df))

    assert len(result) == 3 * 6
    for scope, percentile, fare_count, estimate in result:
        assert (
            fare_count == (row_count if scope == "all" else row_count // 2)
            and abs(estimate / row_count - percentile / 100) < 0.005
        )


def assert_hot_keys(reported_rows: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count >= 0.01 * total} <= {
        row[0] for row in reported_rows
    }
    for key, estimate, reported_total in reported_rows:
        assert (
            exact_counts[key] >= 0.005 * total
            and abs(estimate - exact_counts[key]) <= 0.005 * total
            and reported_total == total
        )


def test_snapshot_hot_keys_are_within_error_bounds(spark, snapshot_dir):
    keys = pq.read_table(f"{snapshot_dir}/topic_messages.parquet")["key"].to_pylist()
    exact_counts = Counter(key.decode() for key in keys if key is not None)
    assert_hot_keys(
        collect_normalized_rows(estimates.approx_hot_keys(spark, snapshot_dir)),
        exact_counts,
    )


def test_hot_keys_near_thresholds_with_high_cardinality(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 10, "")
        .when(bucket < 14, "lukewarm")
        .when(col("id") < 2100, "early burst")
    )
    keys_df = spark.range(0, 200_000, 1, 16).select(
        key.otherwise(col("id").cast("string")).alias("key")
    )
    reported_rows = collect_normalized_rows(
        sketches.hot_keys(keys_df.select(col("key").cast("binary")))
    )
    assert_hot_keys(
        reported_rows, Counter(key for (key,) in collect_normalized_rows(keys_df))
    )


@pytest.mark.parametrize("keys", [[], [None], ["a", None]])
def test_hot_keys_with_mostly_empty_partitions(spark, as_if_large, keys):
    messages_df = messages(spark, *(message(0, "", key) for key in keys))
    assert collect_normalized_rows(sketches.hot_keys(messages_df)) == [
        (key, 1, 1) for key in keys if key
    ]


def test_seen_before_has_no_false_negatives_and_few_false_positives(
    spark, snapshot_dir
):
    known_keys = {row["key"] for row in brute_force.silver_rows(snapshot_dir)}
    incoming_counts = Counter(
        run_sql(load_sql("decoded_payloads"), snapshot_dir)["key"]
        .drop_null()
        .to_pylist()
    )

    result = collect_normalized_rows(estimates.approx_seen_before(spark, snapshot_dir))

    assert to_multiset(row[:2] for row in result) == to_multiset(
        incoming_counts.items()
    )
    assert all(maybe_seen for key, _, maybe_seen in result if key in known_keys)
    new_key_flags = [
        maybe_seen for key, _, maybe_seen in result if key not in known_keys
    ]
    assert sum(new_key_flags) <= 0.02 * len(new_key_flags)


def test_fare_model_outperforms_linear_baseline_on_held_out_days(
    spark, larger_sample_dir
):
    where_clause = "WHERE paid <= 250 AND km <= 50 AND hour IS NOT NULL"
    trips_pdf = run_sql(
        f"FROM ({load_sql('shared/silver_located')}) {where_clause}", larger_sample_dir
    ).to_pandas()
    train_pdf = trips_pdf[trips_pdf.date < "2025-02-24"]
    test_pdf = trips_pdf[trips_pdf.date >= "2025-02-24"]
    baseline_mae = (
        (
            np.polyval(np.polyfit(train_pdf.km, train_pdf.paid, 1), test_pdf.km)
            - test_pdf.paid
        )
        .abs()
        .mean()
    )

    predictions = (
        estimates.fare_prediction(spark, larger_sample_dir)
        .select("fare_amount", "predicted_fare")
        .collect()
    )

    assert sorted(fare for fare, _ in predictions) == sorted(test_pdf.paid)
    assert (
        fmean(abs(fare - prediction) for fare, prediction in predictions)
        < 0.8 * baseline_mae
    )


def test_predictions_are_finite_and_independent_of_key_and_fare(spark, odd_dir):
    predictions_by_features = defaultdict(set)
    for _, _, *features, _, prediction in collect_normalized_rows(
        estimates.fare_prediction(spark, odd_dir)
    ):
        predictions_by_features[tuple(features)].add(prediction)
    assert predictions_by_features and all(
        len(values) == 1 and 0 <= min(values) < math.inf
        for values in predictions_by_features.values()
    )


@pytest.mark.parametrize(
    ("fares", "quote"), [([], None), ([-1.0], None), ([6.0, 10.0], 8.0)]
)
def test_fare_model_with_insufficient_training_data(spark, folder, fares, quote):
    FareModel.fit(trips(spark, *(make_trip(fare_amount=fare) for fare in fares))).save(
        folder
    )
    predictions_df = FareModel.load(folder).predict(
        select_model_trips(trips(spark, make_trip(passenger_count=None)))
    )
    assert predictions_df.first().predicted_fare == quote


def test_linear_fits_require_enough_distinct_distances(spark):
    short_trip = make_trip(fare_amount=5.0)
    long_trip = make_trip(fare_amount=9.0, dropoff_latitude=50.1)
    assert FareLine.fit(trips(spark, short_trip, short_trip)) == FareLine(None, None)
    assert FareLine.fit(trips(spark, short_trip, long_trip)).per_km > 0
    assert collect_normalized_rows(
        hourly_tariffs(trips(spark, short_trip, long_trip, short_trip, long_trip))
    ) == [(12, 4, None, None, None)]


def test_forecast_outperforms_seasonal_naive_baseline(spark, larger_sample_dir):
    start = datetime(2025, 2, 24)
    week = timedelta(weeks=1)
    hourly_counts = Counter()
    history_counts = Counter()
    for trip in brute_force.silver_rows(larger_sample_dir):
        if (pickup := brute_force.get_trip_point(trip, "pickup")) and trip[
            "pickup_datetime"
        ]:
            hour = trip["pickup_datetime"].replace(
                minute=0, second=0, microsecond=0, tzinfo=None
            )
            hourly_counts[brute_force.cell(pickup), hour] += 1
            history_counts[brute_force.cell(pickup)] += start - 5 * week <= hour < start
    cell_totals = {cell: total for cell, total in history_counts.items() if total >= 5}
    hours = [start + timedelta(hours=offset) for offset in range(168)]

    result = collect_normalized_rows(
        estimates.demand_forecast(spark, larger_sample_dir)
    )

    expected = (
        (*cell, hour, hourly_counts[cell, hour], hourly_counts[cell, hour - week])
        for cell in cell_totals
        for hour in hours
    )
    assert to_multiset(row[:5] for row in result) == to_multiset(expected)
    actual, last_week, forecast = np.array([row[3:] for row in result]).T
    assert ((forecast - actual) ** 2).mean() < 0.7 * ((last_week - actual) ** 2).mean()
    assert forecast.min() >= 0 and forecast.sum() == pytest.approx(
        sum(cell_totals.values()) / 5
    )


def test_forecast_has_no_data_leakage_from_target_week(spark):
    history = [
        make_trip(pickup_datetime=make_timestamp(weeks=-weeks)) for weeks in range(1, 7)
    ]
    history += [
        make_trip(pickup_datetime=None),
        make_trip(pickup_datetime=make_timestamp(weeks=-1), pickup_latitude=math.nan),
    ]
    spike_trips = [make_trip(pickup_datetime=make_timestamp(hours=5))] * 30

    baseline_df, with_spike_df = (
        forecast_week(trips(spark, *rows), "2025-03-03")
        for rows in (history, history + spike_trips)
    )

    assert to_multiset(baseline_df.drop("actual")) == to_multiset(
        with_spike_df.drop("actual")
    )
    assert (
        max(collect_normalized_rows(baseline_df), key=lambda row: row[-1])[2]
        == make_timestamp()
    )


def test_injected_anomalies_get_highest_scores(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(2000):
        latitude_delta = rng.uniform(0.01, 0.2)
        fare = 3 + 220 * latitude_delta * rng.uniform(0.95, 1.05)
        rows.append(
            make_trip(
                "usual",
                fare_amount=fare,
                dropoff_longitude=10.005,
                dropoff_latitude=50.005 + latitude_delta,
            )
        )
    short_trip = {
        "dropoff_longitude": 10.005,
        "dropoff_latitude": 50.025,
        "fare_amount": 7.4,
    }
    anomalies = {
        "fare": {"fare_amount": 40.0},
        "passengers": {"passenger_count": 200},
        "delay": {"pickup_datetime": make_timestamp(weeks=-50)},
        "pickup": {"pickup_longitude": None},
    }
    rows += [
        make_trip(reason, **{**short_trip, **overrides})
        for reason, overrides in anomalies.items()
    ]

    top_rows = (
        anomaly_scores(trips(spark, *rows))
        .orderBy(desc("anomaly_score"))
        .take(len(anomalies))
    )

    assert {row.key: row.main_reason for row in top_rows} == {
        reason: reason for reason in anomalies
    }


def test_every_trip_gets_a_finite_anomaly_score(spark, odd_dir):
    scored_rows = collect_normalized_rows(estimates.trip_anomaly_scores(spark, odd_dir))
    assert to_multiset(row[:9] for row in scored_rows) == to_multiset(
        collect_normalized_rows(run_sql(load_sql("silver_rows"), odd_dir))
    )
    assert all(math.isfinite(row[9]) for row in scored_rows)
