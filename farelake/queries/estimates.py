"""Sketch and model queries over a snapshot. Results are error-bounded estimates or predictions, not exact values."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.analytics import sketches
from farelake.analytics.anomalies import anomaly_scores
from farelake.analytics.forecast import forecast_week
from farelake.analytics.prediction import FareModel, select_model_trips
from farelake.operators.bloom import build_filter
from farelake.sources.snapshot import Snapshot
from farelake.workspace import materialize, create_workspace

log = logging.getLogger(__name__)


def approx_distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persist a key sketch per silver partition and estimate daily, weekly and cumulative distinct key counts."""
    table = sketches.DistinctKeySketches(create_workspace(spark))
    table.merge(Snapshot(spark, sf_dir).trips.read())
    return table.read()


def approx_fare_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate fare percentiles per arrival date and overall, for low-cost distribution monitoring."""
    return sketches.fare_percentiles(Snapshot(spark, sf_dir).trips.read())


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hot keys that cause partition skew in the topic."""
    return sketches.hot_keys(Snapshot(spark, sf_dir).messages.read())


def approx_seen_before(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persist a Bloom filter of silver keys and test raw keys against it, with no false negatives."""
    snapshot = Snapshot(spark, sf_dir)
    bloom_filter = materialize(build_filter(snapshot.trips.read(), "key"))
    return sketches.screen_keys(snapshot.payloads.read(), bloom_filter)


def fare_prediction(
    spark: SparkSession, sf_dir: str, first_test_day: str = "2025-02-24"
) -> DataFrame:
    """Train and save a fare model on trips before ``first_test_day``, then reload it and score the test set.

    The test set's mean absolute error is logged and saved with the model, along with that of a linear baseline.
    """
    trips = Snapshot(spark, sf_dir).trips.read()
    model_dir = create_workspace(spark) / "fare_model"
    FareModel.fit(trips.filter(col("date") < first_test_day)).save(model_dir)

    model = FareModel.load(model_dir)
    predictions = materialize(
        model.predict(select_model_trips(trips.filter(col("date") >= first_test_day)))
    )
    log.info(
        "mean absolute error from %s on: %s",
        first_test_day,
        model.record_errors(predictions, model_dir),
    )
    return predictions.drop("distance_km")


def demand_forecast(
    spark: SparkSession, sf_dir: str, first_day: str = "2025-02-24"
) -> DataFrame:
    """Forecast a week of pickups per cell and hour from the preceding five weeks."""
    return forecast_week(Snapshot(spark, sf_dir).trips.read(), first_day)


def trip_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each silver trip with its anomaly score and top contributing feature."""
    return anomaly_scores(Snapshot(spark, sf_dir).trips.read())
