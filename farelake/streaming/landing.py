"""Ingest a topic into the raw layer exactly once, storing message values as text partitioned by arrival date.

Nothing is parsed, validated or deduplicated here, so the raw layer can always be reprocessed.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from farelake.errors import CheckpointMismatch
from farelake.operators.offsets import (
    plan_offset_ranges,
    filter_pending_messages,
    filter_by_offset_ranges,
)
from farelake.operators.payloads import extract_payload_text, with_arrival_date
from farelake.schemas import MESSAGE_SCHEMA, build_schema
from farelake.sources.folders import Folder, get_checkpoint_folder
from farelake.sources.parquet import parquet_writer
from farelake.sources.raw import RawLayer
from farelake.sources.topics import MESSAGES_PER_TASK
from farelake.streaming.running import (
    EVERY_TEN_SECONDS,
    AVAILABLE_NOW,
    Trigger,
    start,
    start_foreach_batch,
)
from farelake.workspace import materialize

_TRACED_PAYLOAD_SCHEMA = build_schema(
    partition_id=LongType(),
    msg_offset=LongType(),
    value=StringType(),
    micro_batch=LongType(),
)


def start_landing(
    messages: DataFrame,
    raw: RawLayer,
    clock: str | None = None,
    trigger: Trigger = EVERY_TEN_SECONDS,
    checkpoint: Folder | None = None,
) -> StreamingQuery:
    """Write a message stream to the raw layer, resuming from the layer's checkpoint.

    Arrival time is the processing time, unless ``clock`` names a timestamp column to use instead.
    """
    checkpoint = checkpoint or get_checkpoint_folder(raw.folder)
    _claim_checkpoint(raw, checkpoint, "plain")
    payloads = extract_payload_text(with_arrival_date(messages, clock), keep=["date"])
    return start(raw.stream_writer(payloads), checkpoint, trigger)


def start_landing_from_offsets(
    messages: DataFrame,
    saved_offsets: DataFrame,
    raw: RawLayer,
    clock: str | None = None,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Land only the messages that a previous, now stopped, consumer had not committed in ``saved_offsets``.

    Data already written by that consumer remains part of the layer.
    """
    raw.adopt()
    return start_landing(
        filter_pending_messages(messages, saved_offsets), raw, clock, trigger
    )


def start_traced_landing(
    messages: DataFrame,
    raw: RawLayer,
    clock: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    kind: str = "traced",
) -> StreamingQuery:
    """Like ``start_landing``, but also store each message's partition, offset and micro-batch ID.

    Only a landing job of the same ``kind`` can resume from the checkpoint.
    """
    _claim_checkpoint(raw, get_checkpoint_folder(raw.folder), kind)
    dated_messages = with_arrival_date(messages, clock)
    return start_foreach_batch(
        dated_messages,
        lambda batch, micro_batch_id: _land_traced(batch, micro_batch_id, raw),
        raw.folder,
        trigger,
    )


def start_backlog_landing(
    messages: DataFrame, raw: RawLayer, limit: int
) -> StreamingQuery:
    """Backfill stored messages by ``msg_time`` with tracing, at most ``limit`` per micro-batch, then stop.

    A file stream reads whole files, oldest first, so the messages are copied to the layer's ``_backlog`` in
    offset order, in slices of one trigger's worth of files. The copy is retained: a later run first drains
    what is left of it, using the limit it was written with, and then continues with newer messages.
    """
    backlog_dir = raw.folder / "_backlog"
    kind = "replayed"
    slice_size_file = backlog_dir / "_files_per_slice"
    _claim_checkpoint(raw, get_checkpoint_folder(raw.folder), kind)

    def start_query(files_per_slice: int) -> StreamingQuery:
        # A cached file listing could end mid-slice, shifting all later micro-batch boundaries.
        reader = raw.spark.readStream.schema(MESSAGE_SCHEMA).options(
            maxFilesPerTrigger=files_per_slice, maxCachedFiles=0
        )
        return start_traced_landing(
            reader.parquet(backlog_dir.path, recursiveFileLookup=True),
            raw,
            "msg_time",
            kind=kind,
        )

    if slice_size_lines := slice_size_file.read_lines():
        start_query(int(slice_size_lines[0])).awaitTermination()
    files_per_slice = math.ceil(limit / MESSAGES_PER_TASK)
    slice_size_file.write_lines([str(files_per_slice)])
    _append_slices(messages, backlog_dir, limit, files_per_slice)
    return start_query(files_per_slice)


def read_traced(raw: RawLayer) -> DataFrame:
    """Read the rows written by a traced landing job."""
    rows = RawLayer(raw.folder, _TRACED_PAYLOAD_SCHEMA).read()
    return rows.select("partition_id", "msg_offset", "value", "date", "micro_batch")


def _append_slices(
    messages: DataFrame, backlog_dir: Folder, limit: int, files_per_slice: int
) -> None:
    """Append the messages past the backlog's latest offsets, committing each slice atomically and in order."""
    existing_messages = backlog_dir.spark.read.schema(MESSAGE_SCHEMA).parquet(
        backlog_dir.path, recursiveFileLookup=True
    )
    next_offsets = existing_messages.selectExpr(
        "partition_id", "msg_offset + 1 AS next_offset", "true AS is_committed"
    )
    offset_ranges = materialize(
        plan_offset_ranges(filter_pending_messages(messages, next_offsets), limit)
    )
    for slice_id in range(offset_ranges.select("micro_batch").distinct().count()):
        rows = filter_by_offset_ranges(
            messages, offset_ranges.filter(col("micro_batch") == slice_id)
        ).repartition(files_per_slice)
        staging_dir = (backlog_dir / "_staging").new_scratch()
        parquet_writer(rows).option("maxRecordsPerFile", 0).save(
            staging_dir.path, mode="append"
        )
        staging_dir.move_to(backlog_dir / staging_dir.name)


def _land_traced(messages: DataFrame, micro_batch_id: int, raw: RawLayer) -> None:
    payloads = extract_payload_text(
        messages, ["partition_id", "msg_offset", "date"]
    ).withColumn("micro_batch", lit(micro_batch_id))
    RawLayer(raw.folder, _TRACED_PAYLOAD_SCHEMA).append_micro_batch(
        payloads, micro_batch_id
    )


def _claim_checkpoint(raw: RawLayer, checkpoint: Folder, kind: str) -> None:
    """Validate that the checkpoint matches the layer's data and the landing ``kind``, then tag it with that kind.

    On a mismatch, the layer would treat any micro-batch whose ID it already has as a retry and skip it.
    """
    if other_kinds := set((checkpoint / "kind").visible_names()) - {kind}:
        raise CheckpointMismatch(
            f"{checkpoint.path} belongs to a {other_kinds.pop()} landing, not a {kind} one"
        )
    started_batch_ids = [
        int(name) for name in (checkpoint / "offsets").names() if name.isdigit()
    ]
    if raw.last_micro_batch() > max(started_batch_ids, default=-1):
        raise CheckpointMismatch(
            f"{raw.folder.path} has committed data that {checkpoint.path} does not know of"
        )
    if not raw.takes_streams():
        raise CheckpointMismatch(
            f"{raw.folder.path} holds data that a new stream's log would hide from readers"
        )
    (checkpoint / "kind" / kind).touch()
