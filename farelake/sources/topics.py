"""Topic implementations backed by Kafka or by a directory of message files.

Both accept ``key`` and ``value`` columns and stream rows in ``MESSAGE_SCHEMA``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from farelake.schemas import MESSAGE_SCHEMA
from farelake.sources.folders import Folder
from farelake.sources.parquet import parquet_writer

FARE_TOPIC = "taxi_fare_data"
KAFKA_SCHEME = "kafka://"

# Producer settings: gzip batches, wait for every in-sync replica, and linger 100 ms to fill a batch.
PRODUCER_OPTIONS = {
    "kafka.compression.type": "gzip",
    "kafka.acks": "all",
    "kafka.linger.ms": "100",
}

# Size of a producer batch, which is compressed and sent as a unit: about 100 trips.
BATCH_BYTES = 32 * 2**10

# Spark's Kafka sink cannot set the message timestamp, so it is sent in this header as epoch microseconds.
TIME_HEADER = "msg_time"

# A partition with more messages than this to read is split across multiple tasks.
MESSAGES_PER_TASK = 500_000

# Sentinel that Spark's Kafka source uses for a partition's earliest offset.
_EARLIEST_OFFSET = -2


class MessageSource(Protocol):
    def stream(self) -> DataFrame:
        """Stream the messages from the earliest offset, unless resuming from a checkpoint."""

    def read(self) -> DataFrame:
        """Read the currently available messages as a batch. Topics return ``key`` and ``value`` as strings."""


class Topic(MessageSource, Protocol):
    name: str

    def publish(self, messages: DataFrame, order: Sequence[str] = ()) -> None:
        """Write the messages, blocking until all are stored. Raises if a write fails.

        Each key maps to one partition, where messages follow those of earlier calls and adjacent rows (such as
        the records of one request) keep their order. If ``order`` is given, each key's messages are sorted by it.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. The session requires the ``spark-sql-kafka-0-10`` package.

    Publishing is at-least-once: a retried task resends its messages, and the refine step deduplicates them.
    ``limit`` caps the messages per micro-batch. ``options`` are passed to the connector, e.g. for TLS.
    """

    spark: SparkSession
    servers: str
    name: str = FARE_TOPIC
    limit: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    batch_bytes: int = BATCH_BYTES

    def publish(self, messages: DataFrame, order: Sequence[str] = ()) -> None:
        """Write the messages to Kafka. Each task flushes its producer before finishing and fails if any send failed.

        Kafka only guarantees ordering per producer, so if ``order`` is given, each key is sent by a single task.
        """
        if order:
            messages = messages.repartition("key").sortWithinPartitions(*order)
        headers = []
        if "msg_time" in messages.columns:
            micros = unix_micros("msg_time").cast("string").cast("binary")
            headers.append(
                array(
                    struct(lit(TIME_HEADER).alias("key"), micros.alias("value"))
                ).alias("headers")
            )
        records = _cast_key_and_value(
            messages.select("key", "value", *headers), "binary"
        )
        records.write.format("kafka").options(**self.sink_options()).save()

    def stream(self) -> DataFrame:
        return from_kafka_columns(
            self.spark.readStream.format("kafka")
            .options(**self.source_options())
            .load()
        )

    def read(self) -> DataFrame:
        records = (
            self.spark.read.format("kafka").options(**self.source_options()).load()
        )
        return _cast_key_and_value(from_kafka_columns(records), "string")

    def starting_at(
        self, start_offsets: Mapping[int, int], partitions: int
    ) -> KafkaTopic:
        """Return a copy of this topic that reads from ``start_offsets``, so the broker skips earlier messages.

        Kafka requires an offset for each of the ``partitions``; missing ones default to the earliest offset.
        """
        offsets = {
            str(partition): start_offsets.get(partition, _EARLIEST_OFFSET)
            for partition in range(partitions)
        }
        return replace(
            self,
            options={
                **self.options,
                "startingOffsets": json.dumps({self.name: offsets}),
            },
        )

    def sink_options(self) -> dict[str, str]:
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }
        return {
            **connection_options,
            **PRODUCER_OPTIONS,
            "kafka.batch.size": str(self.batch_bytes),
            **self.options,
        }

    def source_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
        }
        if self.limit:
            options["maxOffsetsPerTrigger"] = str(self.limit)
        return {**options, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for replays and for deployments without a broker.

    ``limit`` caps the files per micro-batch. Messages without their own offsets are hash-partitioned by key
    across ``partitions``. Generated offsets are increasing but not consecutive, so tasks can assign them in
    parallel. Concurrent publishers are not supported.
    """

    folder: Folder
    name: str = FARE_TOPIC
    limit: int | None = None
    batch_bytes: int = BATCH_BYTES
    partitions: int = 8

    def publish(self, messages: DataFrame, order: Sequence[str] = ()) -> None:
        """Append the messages, including any extra columns. ``msg_time`` defaults to the publish time."""
        if order:
            messages = messages.repartitionByRange(*order).sortWithinPartitions(*order)
        base_offset = self._next_offset()
        defaults = {
            "partition_id": pmod(
                xxhash64(col("key").cast("binary")), lit(self.partitions)
            ),
            "msg_offset": monotonically_increasing_id() + base_offset,
            "msg_time": current_timestamp(),
        }
        missing_columns = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        records = _cast_key_and_value(messages, "binary").withColumns(
            {**missing_columns, "topic": lit(self.name)}
        )

        observation = Observation()
        writer = parquet_writer(
            records.observe(observation, F.max("msg_offset").alias("last")),
            compression="gzip",
        )
        self._offset_note.write_lines([])
        writer.option("parquet.page.size", self.batch_bytes).save(
            self.folder.path, mode="append"
        )
        self._offset_note.write_lines(
            [str(max(base_offset, (observation.get["last"] or 0) + 1))]
        )

    def stream(self) -> DataFrame:
        options = {"maxFilesPerTrigger": self.limit} if self.limit else {}
        return (
            self.folder.spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**options)
            .parquet(self.folder.path)
        )

    def read(self) -> DataFrame:
        return _cast_key_and_value(
            self.folder.spark.read.parquet(self.folder.path), "string"
        )

    @property
    def _offset_note(self) -> Folder:
        return self.folder / "_next_offset"

    def _next_offset(self) -> int:
        """Return the next offset. The offset file is empty during a write, so scan the data after an interrupted one."""
        if offset_lines := self._offset_note.read_lines():
            return int(offset_lines[0])
        if not self.folder.visible_names():
            return 0
        messages = self.folder.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.folder.path
        )
        return (messages.agg(F.max("msg_offset")).first()[0] or 0) + 1


def open_topic(
    spark: SparkSession,
    broker: str,
    name: str = FARE_TOPIC,
    limit: int | None = None,
    batch_bytes: int = BATCH_BYTES,
    **kafka_options: str,
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]``, or a ``FolderTopic`` under any other path."""
    if broker.startswith(KAFKA_SCHEME):
        return KafkaTopic(
            spark,
            broker.removeprefix(KAFKA_SCHEME),
            name,
            limit,
            kafka_options,
            batch_bytes,
        )
    return FolderTopic(Folder(spark, broker) / name, name, limit, batch_bytes)


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to ``MESSAGE_SCHEMA``, preferring the header timestamp over the broker's."""
    header = get(F.filter("headers", lambda entry: entry["key"] == TIME_HEADER), 0)
    sent_at = timestamp_micros(header["value"].cast("string").try_cast("long"))
    return records.select(
        "key",
        "value",
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        coalesce(sent_at, "timestamp").alias("msg_time"),
        col("timestampType").alias("timestamp_type"),
    )


def _cast_key_and_value(messages: DataFrame, data_type: str) -> DataFrame:
    return messages.withColumns(
        {name: col(name).cast(data_type) for name in ("key", "value")}
    )
