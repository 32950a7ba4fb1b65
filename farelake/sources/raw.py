"""Raw layers: unparsed payloads partitioned by arrival date.

Both layouts and the archive expose ``value`` and ``date``, so downstream jobs can use them interchangeably.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructType

from farelake.errors import IncompleteDay
from farelake.functions.text import is_blank
from farelake.operators.frames import create_local_dataframe
from farelake.schemas import build_schema
from farelake.sources.folders import Folder
from farelake.sources.layers import Layer, ParquetLayer, load_paths

# The folder where Spark's built-in file sink logs its committed files.
SINK_LOG = "_spark_metadata"

_TEXT_SCHEMA = build_schema(value=StringType())

# A batch folder's name encodes the write ID, the file count and a unique attempt suffix.
_BATCH_FOLDER_PATTERN = re.compile(r"parcel-(\w+)-(\d+)-\w+")

# Commit log entry that marks the files directly under a partition folder as committed.
_LOOSE_FILES = "loose-files"

# Compressed text files are not splittable, so limit each to a few tens of megabytes of text.
_COMPRESSED_WRITE_OPTIONS = {"compression": "snappy", "maxRecordsPerFile": "100000"}


class RawLayer(Layer):
    """A raw layer in the envelope layout: every line is ``{"value": "<message text>"}``.

    Each micro-batch adds one batch folder to every partition it has rows for, then records it in that
    partition's commit log. Only committed batches are read, which hides partial output from interrupted
    writes, and a missing committed file is an error. Logs are per partition, so the cost of reading a day
    does not grow with the layer's history. The logs contain no paths, so a layer can be moved.

    If no stream has written to the layer, all files are treated as committed. For output from Spark's
    file sink, the sink's metadata log determines which files are committed.

    ``compressed`` enables compression for new files. Reads support both kinds, even within one partition.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType = _TEXT_SCHEMA,
        compressed: bool = False,
    ) -> None:
        super().__init__(folder, schema)
        self._write_options = _COMPRESSED_WRITE_OPTIONS if compressed else {}
        self._logs = folder / "_committed"
        self._streamed = folder / "_STREAMED"
        self._archived = folder / "_archived"

    def read(
        self, days: Sequence[str] | None = None, committed_only: bool = True
    ) -> DataFrame:
        """Read the given days. With ``committed_only=False``, read every file in their partition folders."""
        return self.read_with_file_names(days, committed_only).drop("file")

    def read_with_file_names(
        self,
        days: Sequence[str] | None = None,
        committed_only: bool = True,
        **options: str,
    ) -> DataFrame:
        """Read the layer's fields, ``date`` and a ``file`` column with each row's source file name."""
        columns = [*self.dated_schema.names, col("_metadata.file_name").alias("file")]

        def load(paths: list[str]) -> DataFrame:
            return load_paths(
                self._reader("json").options(**options), self.folder, paths
            ).select(*columns)

        if not committed_only:
            return load(
                [self.day_folder(day).path for day in self._days_in(self.folder, days)]
            )
        if not self._is_logged():
            return load(self._paths(days))

        entries = [
            (day, name) for day, names in self.entries(days).items() for name in names
        ]
        sink_entries = (
            [
                entry
                for entry in entries
                if not _BATCH_FOLDER_PATTERN.fullmatch(entry[1])
            ]
            if self._has_sink_log()
            else []
        )
        layer_entries = sorted(set(entries).difference(sink_entries))
        df = load([(self.day_folder(day) / name).path for day, name in layer_entries])
        expected_file_count = sum(
            int(match[2]) if (match := _BATCH_FOLDER_PATTERN.fullmatch(name)) else 1
            for _, name in layer_entries
        )
        if len(df._jdf.inputFiles()) < expected_file_count:
            raise IncompleteDay(
                f"{self.folder.path} has lost committed files between {layer_entries[0][0]} and {layer_entries[-1][0]}"
            )
        if not sink_entries:
            return df
        sink_days = sorted({day for day, _ in sink_entries})
        dropped = [name for day in sink_days for name in self._dropped_entries(day)]
        return df.union(
            load([self.folder.path]).filter(
                col("date").isin(sink_days) & ~col("file").isin(dropped)
            )
        )

    def count_strays(self) -> DataFrame:
        """Count ``committed_rows``, ``all_rows`` across all files, and their difference ``stray_rows`` per day."""
        totals_df = (
            self.read(committed_only=False)
            .groupBy("date")
            .agg(F.count("*").alias("all_rows"))
        )
        uncommitted_count = col("all_rows") - col("committed_rows")
        counts_df = self.with_row_counts(totals_df, "committed_rows")
        return counts_df.select(
            "date", "committed_rows", "all_rows", uncommitted_count.alias("stray_rows")
        )

    def append(self, payloads: DataFrame, gather: bool = True) -> None:
        """Add rows from a batch job, which may run beside a stream."""
        if self._is_logged():
            self._add_parcels(
                self._arranged(payloads, gather), f"job{uuid.uuid4().hex}"
            )
        else:
            _write_lines(
                self._arranged(payloads, gather), self.folder, self._write_options
            )

    def stream_writer(self, payloads: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends rows with exactly-once semantics."""
        return payloads.writeStream.foreachBatch(self.append_micro_batch)

    def append_micro_batch(self, payloads: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping partitions that have already committed it."""
        self.adopt()
        self._add_parcels(self._arranged(payloads, gather=False), str(batch_id))

    def last_micro_batch(self) -> int:
        """Return the highest micro-batch ID committed to any partition, or -1 if there is none."""
        matches = (
            _BATCH_FOLDER_PATTERN.fullmatch(name)
            for day in self._days_in(self._logs)
            for name in self._log_of(day).names()
        )
        return max(
            (int(match[1]) for match in matches if match and match[1].isdigit()),
            default=-1,
        )

    def takes_streams(self) -> bool:
        """Return whether a stream can write to this layer without hiding currently visible rows."""
        return self._streamed.exists() or not self.days()

    def adopt(self) -> None:
        """Mark existing files as committed so they stay visible once a stream writes to the layer."""
        if not self._streamed.exists():
            for day in self.days():
                (self._log_of(day) / _LOOSE_FILES).touch()
            self._streamed.touch()

    def note_archived(self, row_counts: Mapping[str, int]) -> None:
        """Record the archived row count per day to prevent rebuilds from incomplete data."""
        for day, count in row_counts.items():
            (self._archived / self._folder_name(day) / str(count)).touch()

    def archived_rows(self, days: Sequence[str] | None = None) -> dict[str, int]:
        marker_folders = {
            day: self._archived / self._folder_name(day)
            for day in self._days_in(self._archived, days)
        }
        return {
            day: max(map(int, folder.names()), default=0)
            for day, folder in marker_folders.items()
        }

    def _add_parcels(self, df: DataFrame, write_id: str) -> None:
        staged = (self.folder / "_staging").new_scratch()
        _write_lines(df, staged, self._write_options)
        for day in self._days_in(staged):
            if not any(
                name.startswith(f"parcel-{write_id}-")
                for name in self._log_of(day).names()
            ):
                staged_partition = staged / self._folder_name(day)
                batch_name = f"parcel-{write_id}-{len(staged_partition.visible_names())}-{uuid.uuid4().hex[:8]}"
                staged_partition.move_to(self.day_folder(day) / batch_name)
                (self._log_of(day) / batch_name).touch()
        staged.remove([staged])

    def _log_of(self, day: str) -> Folder:
        return self._logs / self._folder_name(day)

    def _has_sink_log(self) -> bool:
        return (self.folder / SINK_LOG).exists()

    def _is_logged(self) -> bool:
        return self._streamed.exists() or self._has_sink_log()

    def _stored_days(self, days: Sequence[str] | None) -> list[str]:
        return sorted(
            {*self._days_in(self.folder, days), *self._days_in(self._logs, days)}
        )

    def _stored_entries(self, day: str) -> list[str]:
        log_entries = self._log_of(day).names()
        top_level_names = (
            super()._stored_entries(day)
            if _LOOSE_FILES in log_entries or not self._streamed.exists()
            else []
        )
        return [
            *filter(_BATCH_FOLDER_PATTERN.fullmatch, log_entries),
            *(
                name
                for name in top_level_names
                if not _BATCH_FOLDER_PATTERN.fullmatch(name)
            ),
        ]


class FlatRawLayer(Layer):
    """A raw layer in the flat layout: one JSON record per line, with no envelope. Blank lines are skipped."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder, _TEXT_SCHEMA)

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        paths = self._paths(days)
        if (
            not paths
        ):  # Without a partition folder to supply the date column, the text reader rejects the schema.
            return create_local_dataframe(self.spark, [], self.dated_schema.toDDL())
        return load_paths(self._reader("text"), self.folder, paths).filter(
            ~is_blank(col("value"))
        )

    def append(self, lines: DataFrame, gather: bool = True) -> None:
        """Append ``(value, date)`` rows, writing each value unchanged as one line."""
        self._arranged(lines, gather).write.partitionBy("date").mode("append").text(
            self.folder.path
        )


class _ArchiveLayer(ParquetLayer):
    def replace(
        self, rows: DataFrame, days: Sequence[str] = (), gather: bool = False
    ) -> None:
        """Replace partitions without rebalancing by default, as ``read_packed`` has already coalesced the input."""
        super().replace(rows, days, gather)


def open_raw_archive(folder: Folder) -> ParquetLayer:
    """Open the archive layer, which stores each payload with the name of its raw source ``file``."""
    return _ArchiveLayer(
        folder, build_schema(_TEXT_SCHEMA, file=StringType()), compression="zstd"
    )


def read_payloads(
    layers: Sequence[Layer], days: Sequence[str] | None = None
) -> DataFrame:
    """Union the ``value`` and ``date`` columns of several raw layers for the given days.

    Raises ``IncompleteDay`` if a day was archived and its archive is incomplete or missing from ``layers``.
    """
    archived_counts = [
        layer.archived_rows(days) for layer in layers if isinstance(layer, RawLayer)
    ]
    missing = sum(map(Counter, archived_counts), Counter())
    for archive in (
        layer for layer in layers if missing and isinstance(layer, ParquetLayer)
    ):
        missing -= Counter(
            dict(archive.rows_per_day("rows", list(missing)).collect())
        )  # One row per day.
    if missing:
        raise IncompleteDay(
            f"the archived payloads of {', '.join(sorted(missing))} are not all at hand"
        )
    return reduce(
        DataFrame.union, (layer.read(days).select("value", "date") for layer in layers)
    )


def _write_lines(df: DataFrame, root: Folder, options: Mapping[str, str]) -> None:
    df.write.options(**options).partitionBy("date").json(
        root.path, "append", ignoreNullFields=False
    )
