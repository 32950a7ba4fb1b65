"""Incrementally update the silver layer directly from the topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, current_timestamp, unix_millis, window
from pyspark.sql.streaming import StreamingQuery

from farelake.operators.distinct import exclude_existing
from farelake.operators.frames import cached
from farelake.operators.payloads import decode, extract_payload_text, with_arrival_date
from farelake.sources.folders import Folder, get_checkpoint_folder
from farelake.sources.layers import ParquetLayer
from farelake.streaming.running import (
    EVERY_TEN_SECONDS,
    Trigger,
    is_new_in_batch,
    start_foreach_batch,
)


def start_refining(
    messages: DataFrame,
    silver: ParquetLayer,
    trigger: Trigger = EVERY_TEN_SECONDS,
    memory: str = "7 days",
) -> StreamingQuery:
    """Append each message's record to the silver partition for its ``msg_time`` date, deduplicating per date.

    The state store holds the records seen in the current processing-time window, whose duration is
    ``memory``, so a micro-batch can skip the files that the stream wrote during this window. It reads only
    the remaining files in the affected partitions: those from a batch job, an earlier window or a previous
    attempt at the same micro-batch. Late messages are never dropped, and the state stays bounded.
    """
    columns = silver.dated_schema.names
    records = decode(
        extract_payload_text(with_arrival_date(messages, "msg_time"), keep=["date"]),
        silver.schema,
    )
    watermarked = records.withColumn("_now", current_timestamp()).withWatermark(
        "_now", "1 hour"
    )
    by_record = watermarked.groupBy(*columns, window("_now", memory).alias("_period"))
    flagged_records = by_record.agg(is_new_in_batch("_now").alias("_new"))

    def append_batch(batch: DataFrame, micro_batch_id: int) -> None:
        with cached(
            batch.filter("_new").select(
                *columns, unix_millis("_period.start").alias("_period")
            )
        ) as new_records:
            for window_start, dates in (
                new_records.groupBy("_period").agg(collect_set("date")).collect()
            ):  # At most one window.
                manifest_dir = (
                    get_checkpoint_folder(silver.folder) / "written" / str(window_start)
                )
                _append_new_records(
                    new_records.drop("_period"),
                    dates,
                    silver,
                    manifest_dir,
                    micro_batch_id,
                )

    return start_foreach_batch(flagged_records, append_batch, silver.folder, trigger)


def _append_new_records(
    records: DataFrame,
    dates: Sequence[str],
    silver: ParquetLayer,
    manifest_dir: Folder,
    micro_batch_id: int,
) -> None:
    """Append records not yet in silver. Per-date manifests list each file written in this window and its micro-batch."""
    silver.recover()
    manifests = {date: (manifest_dir / date).read_lines() for date in dates}
    manifest_entries = (
        (date, *line.split()) for date in dates for line in manifests[date]
    )
    files_in_state = {
        (date, name)
        for date, name, file_batch_id in manifest_entries
        if int(file_batch_id) < micro_batch_id
    }
    existing_files = silver.entries(dates)
    files_to_scan = {
        date: [name for name in names if (date, name) not in files_in_state]
        for date, names in existing_files.items()
    }
    if any(files_to_scan.values()):
        records = exclude_existing(
            records, silver.read_entries(files_to_scan), records.columns
        )
    for date, names in silver.insert(records, dates).items():
        (manifest_dir / date).write_lines(
            [*manifests[date], *(f"{name} {micro_batch_id}" for name in names)]
        )
