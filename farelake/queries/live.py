"""Queries that run the streaming tables and monitors until a snapshot's topic is fully consumed."""

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics.tariffs import FareLine, median_route_fares
from farelake.sources.layers import ParquetLayer
from farelake.sources.snapshot import MESSAGES_PER_TRIGGER, Snapshot
from farelake.streaming.delivery import DeliveryCheck
from farelake.streaming.monitors import FeedHealth, ResendBursts
from farelake.streaming.refining import start_refining
from farelake.streaming.running import AVAILABLE_NOW
from farelake.streaming.scoring import (
    CHECKED_TRIP_SCHEMA,
    SCORED_TRIP_SCHEMA,
    start_fare_alerts,
    start_fare_scoring,
)
from farelake.streaming.tables import HourlyFares, LatestMessages
from farelake.workspace import materialize, create_workspace

# Minimum number of micro-batches in a replay, regardless of topic size.
NUM_MICRO_BATCHES = 3

# Snapshot files are not ordered by time, so each micro-batch spans weeks. Ledger partitions are sized accordingly.
REPLAY_FOLDER_HOURS = 7 * 24


def stream_refine(
    spark: SparkSession, sf_dir: str, restart_at: str = "2025-03-27"
) -> DataFrame:
    """Refine the topic directly into silver, restarting the stream partway through, and return silver."""
    snapshot = Snapshot(spark, sf_dir)
    silver = ParquetLayer(create_workspace(spark) / "silver")
    for topic in snapshot.topic_in_two_parts(
        restart_at, snapshot.limit_for(NUM_MICRO_BATCHES, MESSAGES_PER_TRIGGER)
    ):
        start_refining(topic.stream(), silver, AVAILABLE_NOW).awaitTermination()
    return silver.read()


def stream_latest_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest message for each key, excluding tombstoned keys."""
    latest_messages = LatestMessages(create_workspace(spark) / "latest_messages")
    latest_messages.start(
        _create_replay_stream(spark, sf_dir), AVAILABLE_NOW
    ).awaitTermination()
    return latest_messages.read()


def stream_hourly_fares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct trip count and revenue per pickup hour."""
    hourly_fares = HourlyFares(create_workspace(spark) / "hourly_fares")
    hourly_fares.start(
        _create_replay_stream(spark, sf_dir), AVAILABLE_NOW
    ).awaitTermination()
    return hourly_fares.read()


def stream_feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the topic's message volume and parse failure rate over sliding one-hour windows."""
    monitor = FeedHealth(create_workspace(spark) / "feed_health")
    monitor.start(
        Snapshot(spark, sf_dir).messages.stream(), AVAILABLE_NOW
    ).awaitTermination()
    return monitor.read()


def stream_resend_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect bursts of messages with the same key, which indicate retry storms or stuck meters."""
    monitor = ResendBursts(
        create_workspace(spark) / "resend_bursts", REPLAY_FOLDER_HOURS
    )
    monitor.start(
        _create_replay_stream(spark, sf_dir), AVAILABLE_NOW
    ).awaitTermination()
    return monitor.read()


def stream_delivery_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether and when each accepted record reached the topic, and save undelivered records for retry."""
    snapshot = Snapshot(spark, sf_dir)
    workspace = create_workspace(spark)
    check = DeliveryCheck(workspace / "delivery", REPLAY_FOLDER_HOURS)
    check.start(
        snapshot.requests.stream(), _create_replay_stream(spark, sf_dir), AVAILABLE_NOW
    ).awaitTermination()
    check.write_undelivered(workspace / "undelivered")
    return check.read()


def stream_route_fare_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each paid trip in the stream to its route's median fare in silver, flagging fares over twice that."""
    snapshot = Snapshot(spark, sf_dir)
    output_dir = create_workspace(spark) / "checked_trips"
    median_fares = materialize(median_route_fares(snapshot.trips.read()))
    start_fare_alerts(
        snapshot.messages.stream(), median_fares, output_dir, AVAILABLE_NOW
    ).awaitTermination()
    return spark.read.schema(CHECKED_TRIP_SCHEMA).parquet(output_dir.path)


def stream_fare_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear fare model on silver, save it, and predict the fare of each trip in the stream."""
    snapshot = Snapshot(spark, sf_dir)
    workspace = create_workspace(spark)
    model_dir = workspace / "model"
    output_dir = workspace / "scored_trips"
    FareLine.fit(snapshot.trips.read()).save(model_dir)
    start_fare_scoring(
        snapshot.messages.stream(), model_dir, output_dir, AVAILABLE_NOW
    ).awaitTermination()
    return spark.read.schema(SCORED_TRIP_SCHEMA).parquet(output_dir.path)


def _create_replay_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    snapshot = Snapshot(spark, sf_dir)
    return snapshot.topic(
        snapshot.limit_for(NUM_MICRO_BATCHES, MESSAGES_PER_TRIGGER)
    ).stream()
