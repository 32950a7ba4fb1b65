"""Data lake snapshot: a directory containing one Parquet table per pipeline stage.

Tables can be read in batch or replayed as streams. The snapshot itself is read-only.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType

from farelake.functions.clock import day_start
from farelake.schemas import (
    DATED_TRIP_SCHEMA,
    MESSAGE_SCHEMA,
    PAYLOAD_SCHEMA,
    REQUEST_SCHEMA,
    SAVED_OFFSET_SCHEMA,
    build_schema,
)
from farelake.sources.folders import Folder
from farelake.sources.parquet import parquet_writer
from farelake.sources.topics import MESSAGES_PER_TASK, FolderTopic
from farelake.workspace import create_workspace

# Roughly a few gigabytes per micro-batch.
MESSAGES_PER_TRIGGER = 10_000_000


class SnapshotTable:
    """A snapshot table, stored as a single Parquet file or a directory of Parquet files."""

    def __init__(self, snapshot: Folder, name: str, schema: StructType) -> None:
        self.spark = snapshot.spark
        self.stored = snapshot / f"{name}.parquet"
        self.schema = schema
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        self._pattern = snapshot / f"{{{name}.parquet}}"

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.stored.path)

    def stream(self) -> DataFrame:
        """Read the table as a stream without copying it."""
        return self.spark.readStream.schema(self.schema).parquet(self._pattern.path)


class Snapshot:
    """Provides access to a snapshot's tables and replays its messages as a topic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        self.requests = self.table("ingest_batches", REQUEST_SCHEMA)
        self.messages = self.table("topic_messages", MESSAGE_SCHEMA)
        self.saved_offsets = self.table("saved_offsets", SAVED_OFFSET_SCHEMA)
        self.payloads = self.table("raw_payloads", PAYLOAD_SCHEMA)
        self.flat_lines = self.table(
            "flat_lines", build_schema(json_line=StringType(), date=StringType())
        )
        self.trips = self.table("silver_trips", DATED_TRIP_SCHEMA)
        self.gold_trips = self.table("gold_trips", DATED_TRIP_SCHEMA)

    def table(self, name: str, schema: StructType) -> SnapshotTable:
        return SnapshotTable(self.folder, name, schema)

    def limit_for(self, num_batches: int, limit: int) -> int:
        """Return the per-trigger message limit, reduced if there are too few messages to fill ``num_batches``."""
        return max(1, min(limit, math.ceil(self.messages.read().count() / num_batches)))

    def topic(self, limit: int) -> FolderTopic:
        """Copy the messages to a topic that streams at most ``limit`` messages per micro-batch."""
        return _append_to_folder_topic(
            self.messages.read(), create_workspace(self.folder.spark) / "topic", limit
        )

    def topic_in_two_parts(
        self, cutoff_date: str, limit: int = MESSAGES_PER_TRIGGER
    ) -> Iterator[FolderTopic]:
        """Yield the same topic twice: first with the messages before ``cutoff_date`` (UTC), then with all messages."""
        folder = create_workspace(self.folder.spark) / "topic"
        is_before_cutoff = col("msg_time") < day_start(cutoff_date)
        for condition in (is_before_cutoff, ~is_before_cutoff):
            yield _append_to_folder_topic(
                self.messages.read().filter(condition), folder, limit
            )


def _append_to_folder_topic(
    messages: DataFrame, folder: Folder, limit: int
) -> FolderTopic:
    """Append messages in files capped at a fixed fraction of ``limit``, since file streams rate-limit by file count."""
    files_per_trigger = math.ceil(limit / MESSAGES_PER_TASK)
    parquet_writer(messages).option(
        "maxRecordsPerFile", limit // files_per_trigger
    ).save(folder.path, mode="append")
    return FolderTopic(folder, limit=files_per_trigger)
