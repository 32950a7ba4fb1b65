"""Data skew tests on synthetic trips where a third share one key and route, and no input is small enough to broadcast."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds, when

from farelake.analytics import anomalies
from farelake.analytics.tariffs import median_route_fares
from farelake.operators import joins
from farelake.operators.requests import encode_records
from farelake.plans.pickup_days import FareSummary
from farelake.plans.upkeep import purge_keys
from farelake.schemas import TRIP_FIELDS
from farelake.session import defaulting_to
from farelake.sources import withdrawals
from farelake.sources.layers import ParquetLayer
from farelake.sources.topics import FolderTopic
from farelake.streaming.running import AVAILABLE_NOW
from farelake.streaming.scoring import start_fare_alerts
from farelake.workspace import materialize
from tests.builders import MONDAY, make_timestamp, make_trip, trips
from tests.measuring import (
    run_in_job_group,
    get_max_task_shuffle_read_rows,
    count_rows_scanned,
)

ROW_COUNT = 30_000
HOT_KEY_ROW_COUNT = ROW_COUNT // 3


@pytest.fixture
def crowd(spark, as_if_large, monkeypatch) -> DataFrame:
    """Return skewed trips with one pickup every 20 seconds for the week starting Monday."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(withdrawals, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(anomalies, "COMMON_CASES", 200)
    row_id = col("id")
    is_hot_key = col("id") % 3 == 0
    longitude = when(is_hot_key, 10.005).otherwise(11.005 + row_id % 200 * 0.05)
    start_seconds = unix_seconds(lit(f"{MONDAY}T00:00:00Z").cast("timestamp"))
    columns = {
        "key": when(is_hot_key, "stuck").otherwise(row_id.cast("string")),
        "fare_amount": 5.0 + row_id % 7,
        "pickup_datetime": timestamp_seconds(start_seconds + row_id * 20),
        "pickup_longitude": longitude,
        "pickup_latitude": lit(50.005),
        "dropoff_longitude": longitude + 0.02,
        "dropoff_latitude": lit(50.025),
        "passenger_count": lit(1),
        "date": lit(MONDAY),
    }
    return spark.range(0, ROW_COUNT, 1, 8).withColumns(columns).drop("id")


def compute(df: DataFrame) -> None:
    df.write.format("noop").mode("overwrite").save()


def test_naive_join_shuffles_hot_key_to_one_task(spark, crowd):
    joined_df = crowd.join(crowd.select("key").distinct(), "key")
    assert (
        get_max_task_shuffle_read_rows(
            spark, run_in_job_group(spark, lambda: compute(joined_df))
        )
        >= HOT_KEY_ROW_COUNT
    )


def test_purge_avoids_skew_from_hot_key_and_single_date_partition(spark, folder, crowd):
    silver = ParquetLayer(folder)
    silver.append(crowd, gather=False)
    with defaulting_to(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        job_group = run_in_job_group(
            spark, lambda: purge_keys(silver, spark.range(300).toDF("key"))
        )
    assert (
        0 < get_max_task_shuffle_read_rows(spark, job_group) < HOT_KEY_ROW_COUNT * 0.7
        and silver.read().count() == ROW_COUNT - 200
    )


def test_anomaly_scores_avoid_skew_from_frequent_values(spark, crowd):
    job_group = run_in_job_group(
        spark, lambda: compute(anomalies.anomaly_scores(crowd))
    )
    assert (
        0 < get_max_task_shuffle_read_rows(spark, job_group) < HOT_KEY_ROW_COUNT * 0.7
    )


def test_fare_alerts_avoid_skew_from_busiest_route(spark, folder, crowd):
    topic = FolderTopic(folder / "topic")
    output = folder / "alerts"
    topic.publish(encode_records(crowd, TRIP_FIELDS))
    query = start_fare_alerts(
        topic.stream(), materialize(median_route_fares(crowd)), output, AVAILABLE_NOW
    )
    query.awaitTermination()
    assert (
        0 < get_max_task_shuffle_read_rows(spark, query.runId) < HOT_KEY_ROW_COUNT * 0.7
    )
    assert (
        spark.read.parquet(output.path).filter("usual_fare IS NOT NULL").count()
        == ROW_COUNT
    )


def test_fare_summary_merges_late_trip_without_scanning_whole_week(
    spark, folder, crowd
):
    summary = FareSummary(folder)
    summary.merge(crowd)
    job_group = run_in_job_group(
        spark,
        lambda: summary.merge(
            trips(spark, make_trip(pickup_datetime=make_timestamp(days=2)))
        ),
    )
    assert (
        count_rows_scanned(spark, job_group) < ROW_COUNT * 0.3
        and summary.read().agg(F.sum("trips")).first()[0] == ROW_COUNT + 1
    )
