"""Triggers and sink helpers for streaming queries."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelake.session import defaulting_to
from farelake.sources.folders import Folder, get_checkpoint_folder
from farelake.sources.keyed import KeyedTable

Trigger = Mapping[str, str | bool]

EVERY_TEN_SECONDS: Trigger = {"processingTime": "10 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Late records must not be dropped, so state is large. These settings keep it on executor disk instead of the
# heap, enable changelog checkpointing, and defer state eviction to the next micro-batch that has data.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def processing_time_trigger(interval: str) -> Trigger:
    return {"processingTime": interval}


def start(
    writer: DataStreamWriter, checkpoint: Folder, trigger: Trigger
) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint.path).trigger(**trigger).start()
    )


def stop_when_idle(query: StreamingQuery) -> None:
    """Wait for a long-running query to process all available data, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def start_appending(df: DataFrame, output: Folder, trigger: Trigger) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    return start(
        df.writeStream.format("parquet").option("path", output.path),
        get_checkpoint_folder(output),
        trigger,
    )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: Folder,
    trigger: Trigger,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, which must tolerate replayed batches."""
    with defaulting_to(df.sparkSession, _ROCKSDB_STATE_CONF):
        return start(
            df.writeStream.outputMode("update").foreachBatch(process_batch),
            get_checkpoint_folder(output),
            trigger,
        )


def start_upserting(
    df: DataFrame,
    table: KeyedTable,
    trigger: Trigger,
    reduce_batch: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert a stream into a table.

    A streaming aggregation emits one updated row per key. For any other stream, ``reduce_batch`` must
    produce one row per key from a micro-batch and its ID.
    """

    def upsert_batch(batch: DataFrame, micro_batch_id: int) -> None:
        table.put(reduce_batch(batch, micro_batch_id) if reduce_batch else batch)

    return start_foreach_batch(df, upsert_batch, table.folder, trigger)


def is_new_in_batch(processing_time_column: str) -> Column:
    """Return an aggregate expression that is true if all of a group's rows arrived in the current micro-batch.

    Processing time is constant within a micro-batch and unchanged on retry. Unlike streaming
    ``dropDuplicates``, an aggregation combines duplicates map-side, before the shuffle.
    """
    return F.min(processing_time_column) == F.max(processing_time_column)
