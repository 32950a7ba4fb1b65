"""Queries that land a snapshot's topic in raw. Replays derive dates from ``msg_time`` to be deterministic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from farelake.operators import payloads
from farelake.sources.folders import get_checkpoint_folder
from farelake.sources.raw import RawLayer
from farelake.sources.snapshot import MESSAGES_PER_TRIGGER, Snapshot
from farelake.sources.topics import FolderTopic, open_topic
from farelake.streaming.landing import (
    read_traced,
    start_backlog_landing,
    start_landing,
    start_landing_from_offsets,
)
from farelake.streaming.running import (
    AVAILABLE_NOW,
    processing_time_trigger,
    start,
    stop_when_idle,
)
from farelake.workspace import materialize, create_workspace


def payload_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return only each message's value, decoded as text."""
    return payloads.extract_payload_text(Snapshot(spark, sf_dir).messages.read())


def stamp_arrival_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date partition assigned to each message."""
    dated_messages = payloads.with_arrival_date(
        Snapshot(spark, sf_dir).messages.read(), clock="msg_time"
    )
    return dated_messages.select("partition_id", "msg_offset", "date")


def json_stream_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the snapshot's raw rows to date-partitioned JSON Lines files and read them back."""
    raw = _create_empty_raw_layer(spark)
    payload_stream = Snapshot(spark, sf_dir).payloads.stream()
    start(
        raw.stream_writer(payload_stream),
        get_checkpoint_folder(raw.folder),
        AVAILABLE_NOW,
    ).awaitTermination()
    return raw.read()


def land_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the whole topic and return the raw layer, with one row per message."""
    raw = _create_empty_raw_layer(spark)
    _land_available_messages(Snapshot(spark, sf_dir).messages.stream(), raw)
    return raw.read()


def kafka_source(
    spark: SparkSession, sf_dir: str, broker: str | None = None
) -> DataFrame:
    """Land the topic from ``broker`` (e.g. kafka://host:9092) until the stream is idle. Return the raw layer.

    The stream starts at the earliest offset and derives dates from processing time. Without a
    broker, this is a dry run that reads the snapshot's messages instead.
    """
    messages = (
        open_topic(spark, broker).stream()
        if broker
        else Snapshot(spark, sf_dir).messages.stream()
    )
    raw = _create_empty_raw_layer(spark)
    stop_when_idle(
        start_landing(messages, raw, trigger=processing_time_trigger("0 seconds"))
    )
    return raw.read()


def micro_batch_trigger(
    spark: SparkSession, sf_dir: str, interval: str = "100 milliseconds"
) -> DataFrame:
    """Land the topic in rate-limited micro-batches on a processing-time trigger, stopping when idle."""
    snapshot = Snapshot(spark, sf_dir)
    raw = _create_empty_raw_layer(spark)
    messages = snapshot.topic(snapshot.limit_for(3, MESSAGES_PER_TRIGGER)).stream()
    stop_when_idle(
        start_landing(messages, raw, "msg_time", processing_time_trigger(interval))
    )
    return raw.read()


def checkpoint_resume(
    spark: SparkSession, sf_dir: str, cut: str = "2025-03-27"
) -> DataFrame:
    """Land the messages before ``cut``, then resume from the checkpoint for the rest. Return the raw layer."""
    raw = _create_empty_raw_layer(spark)
    for topic in Snapshot(spark, sf_dir).topic_in_two_parts(cut):
        _land_available_messages(topic.stream(), raw)
    return raw.read()


def land_raw_restart(
    spark: SparkSession, sf_dir: str, cut: str = "2025-03-27"
) -> DataFrame:
    """Return daily raw counts after each of three runs: messages before ``cut``, no new messages, and the rest."""
    raw = _create_empty_raw_layer(spark)

    def land_and_count(run_number: int, topic: FolderTopic) -> DataFrame:
        _land_available_messages(topic.stream(), raw)
        grouped_by_date = raw.read().groupBy(lit(run_number).alias("run_no"), "date")
        null_count = count_if(isnull("value"))
        return materialize(
            grouped_by_date.agg(
                count("*").alias("messages"), null_count.alias("null_values")
            )
        )

    topic_parts = Snapshot(spark, sf_dir).topic_in_two_parts(cut)
    first_part = next(topic_parts)
    return (
        land_and_count(1, first_part)
        .union(land_and_count(2, first_part))
        .union(land_and_count(3, next(topic_parts)))
    )


def land_raw_rate_limited(
    spark: SparkSession, sf_dir: str, limit: int = MESSAGES_PER_TRIGGER
) -> DataFrame:
    """Land the backlog in four or more micro-batches of at most ``limit`` messages. Return rows with lineage."""
    snapshot = Snapshot(spark, sf_dir)
    raw = _create_empty_raw_layer(spark)
    start_backlog_landing(
        snapshot.messages.read(), raw, snapshot.limit_for(4, limit)
    ).awaitTermination()
    return read_traced(raw)


def resume_from_saved_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume from the snapshot's saved consumer offsets, landing only uncommitted messages."""
    snapshot = Snapshot(spark, sf_dir)
    raw = _create_empty_raw_layer(spark)
    messages = snapshot.messages.stream()
    saved_offsets = snapshot.saved_offsets.read()
    start_landing_from_offsets(
        messages, saved_offsets, raw, "msg_time", AVAILABLE_NOW
    ).awaitTermination()
    return raw.read()


def _create_empty_raw_layer(spark: SparkSession) -> RawLayer:
    return RawLayer(create_workspace(spark) / "raw")


def _land_available_messages(messages: DataFrame, raw: RawLayer) -> None:
    start_landing(messages, raw, "msg_time", AVAILABLE_NOW).awaitTermination()
