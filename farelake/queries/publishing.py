"""Queries that publish a snapshot's requests and trips as messages, using a file-backed topic in place of a broker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake.functions.clock import day_start
from farelake.operators import requests
from farelake.operators.offsets import with_key_sequence
from farelake.operators.payloads import decode
from farelake.plans import publish
from farelake.schemas import TRIP_FIELDS
from farelake.sources.snapshot import Snapshot
from farelake.sources.topics import FolderTopic, open_topic
from farelake.streaming.publishing import start_publishing
from farelake.streaming.running import AVAILABLE_NOW
from farelake.workspace import create_workspace


def validate_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each request body is a JSON array."""
    return requests.validate_requests(_read_requests(spark, sf_dir)).select(
        "batch_id", "is_list"
    )


def explode_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode JSON array bodies into one row per element, with its position, kind and text."""
    return requests.explode_requests(_read_requests(spark, sf_dir)).select(
        "batch_id", "pos", "kind", "text"
    )


def require_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the elements that cannot be published because they are not JSON objects with a ``key`` field."""
    elements = requests.explode_requests(_read_requests(spark, sf_dir))
    return elements.filter(col("kind").isin(*requests.INVALID_KINDS)).select(
        "batch_id", "pos", "kind"
    )


def message_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the message key of each accepted record."""
    return requests.extract_accepted_messages(_read_requests(spark, sf_dir)).select(
        "batch_id", "pos", "key"
    )


def encode_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each silver trip as a keyed message with all its fields in one JSON object."""
    return requests.encode_records(
        Snapshot(spark, sf_dir).trips.read(), TRIP_FIELDS, keep=["date"]
    )


def ingest_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's status: 200, 400 if the body is not an array, or 500 if an element is invalid."""
    return requests.request_outcomes(_read_requests(spark, sf_dir))


def publish_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each request's records up to its first invalid element, and read the messages back."""
    topic = FolderTopic(create_workspace(spark) / "topic")
    publish.publish_requests(_read_requests(spark, sf_dir), topic)
    return topic.read().select("batch_id", "pos", "topic", "key", "value")


def publish_in_order(
    spark: SparkSession, sf_dir: str, second_run: str = "2025-03-27"
) -> DataFrame:
    """Publish the requests in arrival order across two runs. Return each message's partition and offset.

    ``key_seq`` numbers each key's messages in offset order, so the highest value is the trip's latest update.
    """
    topic = FolderTopic(create_workspace(spark) / "topic")
    is_first_run = col("received_at") < day_start(second_run)
    for run_filter in (is_first_run, ~is_first_run):
        publish.publish_requests(
            _read_requests(spark, sf_dir).filter(run_filter), topic, in_order=True
        )
    return with_key_sequence(
        topic.read().select(
            "batch_id", "pos", "key", "msg_time", "partition_id", "msg_offset"
        )
    )


def stream_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the requests as a stream, simulating a long-running endpoint, and return the message keys."""
    workspace = create_workspace(spark)
    request_stream = Snapshot(spark, sf_dir).requests.stream()
    topic = FolderTopic(workspace / "topic")
    start_publishing(
        request_stream, topic, workspace / "progress", AVAILABLE_NOW
    ).awaitTermination()
    return topic.read().select("batch_id", "pos", "key")


def kafka_sink(
    spark: SparkSession, sf_dir: str, broker: str | None = None
) -> DataFrame:
    """Publish the requests' records to ``broker`` (e.g. kafka://host:9092) and read the topic back.

    Without a broker, this is a dry run that writes to a new directory instead.
    """
    topic = open_topic(spark, broker or create_workspace(spark).path)
    publish.publish_requests(_read_requests(spark, sf_dir), topic)
    return topic.read().select("topic", "key", "value")


def publish_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish valid records and quarantine the rest. Return each record's outcome, read from both outputs."""
    workspace = create_workspace(spark)
    topic = FolderTopic(workspace / "topic")
    quarantine_dir = workspace / "quarantine"
    publish.publish_valid_records(_read_requests(spark, sf_dir), topic, quarantine_dir)

    published = topic.read().select(
        "batch_id", "pos", lit(requests.PUBLISHED).alias("outcome"), "key"
    )
    rejected = spark.read.parquet(quarantine_dir.path).select(
        "batch_id", "pos", col("reason").alias("outcome")
    )
    return published.unionByName(rejected, allowMissingColumns=True)


def publish_trip_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay silver trips that have a key to the topic, and return the decoded messages."""
    workspace = create_workspace(spark)
    topic = FolderTopic(workspace / "topic")
    publish.publish_table(
        Snapshot(spark, sf_dir).trips.read(), topic, workspace / "rejects"
    )

    messages = topic.read().select("topic", col("key").alias("message_key"), "value")
    return decode(messages).select("topic", "message_key", *TRIP_FIELDS)


def _read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Snapshot(spark, sf_dir).requests.read()
