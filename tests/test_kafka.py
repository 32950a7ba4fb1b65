"""Tests for the options and rows passed to Spark's Kafka connector and the conversion of its output. No broker is used."""

import json
from unittest.mock import MagicMock

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, unix_micros

from farelake.schemas import MESSAGE_SCHEMA
from farelake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_columns,
    open_topic,
)
from tests.builders import message, messages
from tests.comparing import to_multiset, collect_normalized_rows


def test_publish_sends_binary_keys_and_values_with_producer_options(spark, monkeypatch):
    calls = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "format",
        lambda writer, name: calls.update(format=name) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **options: calls.update(options=options) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: calls.update(rows=collect_normalized_rows(writer._df)),
    )

    messages_df = spark.sql(
        "SELECT 3 AS pos, 'k' AS key, '{}' AS value, timestamp_micros(15) AS msg_time"
    )
    KafkaTopic(spark, "broker:9092", batch_bytes=1000).publish(
        messages_df, order=["pos"]
    )

    assert calls == {
        "format": "kafka",
        "rows": [(b"k", b"{}", [{"key": "msg_time", "value": b"15"}])],
        "options": {
            "kafka.bootstrap.servers": "broker:9092",
            "topic": "taxi_fare_data",
            "kafka.compression.type": "gzip",
            "kafka.acks": "all",
            "kafka.linger.ms": "100",
            "kafka.batch.size": "1000",
        },
    }


def test_stream_starts_at_earliest_offset_and_returns_message_schema(spark):
    messages_df = messages(spark, message(2**33, "{}", partition=4))
    kafka_df = messages_df.toDF(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )
    kafka_df = kafka_df.withColumn(
        "headers", lit(None).cast("array<struct<key: string, value: binary>>")
    )
    mock_spark = MagicMock()
    reader = mock_spark.readStream.format.return_value
    reader.options.return_value.load.return_value = kafka_df

    result_df = KafkaTopic(mock_spark, "broker:9092", "fares", limit=500).stream()

    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "fares",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "500",
    }
    assert result_df.schema == MESSAGE_SCHEMA and to_multiset(result_df) == to_multiset(
        messages_df
    )


def test_msg_time_header_overrides_kafka_timestamp(spark):
    kafka_df = spark.sql(
        """SELECT 'k' AS key, '' AS value, 't' AS topic, 0 AS partition, 0 AS offset, now() AS timestamp,
        0 AS timestampType, array(struct('msg_time' AS key, binary('15') AS value)) AS headers"""
    )
    assert from_kafka_columns(kafka_df).select(unix_micros("msg_time")).first()[0] == 15


def test_partitions_without_starting_offset_default_to_earliest(spark):
    topic = KafkaTopic(spark, "broker:9092", "fares").starting_at({1: 70}, partitions=3)
    assert json.loads(topic.source_options()["startingOffsets"]) == {
        "fares": {"0": -2, "1": 70, "2": -2}
    }


def test_open_topic_selects_topic_type_from_address(spark, folder):
    assert open_topic(spark, "kafka://one:9092,two:9092", "fares") == KafkaTopic(
        spark, "one:9092,two:9092", "fares"
    )
    assert open_topic(spark, folder.path, "fares") == FolderTopic(
        folder / "fares", "fares"
    )
