"""Lake layers: tables partitioned by day. Data is read, validated and replaced per partition.

A layer supports one writer at a time. Replacing a partition is not atomic for concurrent readers.
"""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType, StructType

from farelake.errors import LakeError, MissingDay
from farelake.schemas import TRIP_SCHEMA, build_schema
from farelake.session import defaulting_to
from farelake.sources.folders import Folder
from farelake.sources.parquet import parquet_writer
from farelake.sources.staging import (
    recover_pending_rewrites,
    rewrite_via_staging,
    find_pending_rewrite,
)
from farelake.sources.withdrawals import WithdrawnKeyStore

log = logging.getLogger(__name__)

# Maps each day to file or folder names within its partition.
PartitionEntries = Mapping[str, Sequence[str]]

# Target input bytes per task, and so per output file, when coalescing a day's data.
PACKED_BYTES = 64 * 2**20


def collect_distinct_days(rows: DataFrame, column: str = "date") -> list[str]:
    """Collect a column's distinct days as sorted strings. The result is bounded by date range, not row count."""
    return sorted(
        day
        for (day,) in rows.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    )


def load_paths(reader: DataFrameReader, root: Folder, paths: list[str]) -> DataFrame:
    """Load ``paths`` with partition discovery relative to ``root``. An empty list gives an empty DataFrame."""
    # By default, Spark launches one listing task per path, which costs far more than the listing itself.
    parallelism = str(root.spark.sparkContext.defaultParallelism)
    with defaulting_to(
        root.spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
    ):
        return (reader.option("basePath", root.path) if paths else reader).load(paths)


class Layer(ABC):
    """Base class for raw and Parquet layers, stored as ``<partition>=yyyy-MM-dd`` folders under one root."""

    def __init__(
        self, folder: Folder, schema: StructType, partition: str = "date"
    ) -> None:
        self.folder = folder
        self.spark = folder.spark
        self.schema = schema
        self.partition = partition
        self.dated_schema = build_schema(schema, **{partition: StringType()})
        self._dropped = folder / "_dropped"

    @abstractmethod
    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the given days, or all days by default. Missing partitions are ignored."""

    def read_packed(
        self,
        days: Sequence[str],
        read: Callable[[Sequence[str]], DataFrame] | None = None,
    ) -> DataFrame:
        """Like ``read``, but coalesce each day separately into as few Spark partitions as its size requires.

        Writing the result produces one file for a small day and several for a large one, without a shuffle.
        """
        read = read or self.read
        day_dfs = (
            read([day]).coalesce(self.day_folder(day).size() // PACKED_BYTES + 1)
            for day in sorted(set(days))
        )
        # Without the empty scan, Spark would run a union of only single-partition inputs as one task.
        return reduce(DataFrame.union, day_dfs, read([]))

    def days(self, first: str | None = None, last: str | None = None) -> list[str]:
        """List the layer's days in order, optionally limited to ``first`` through ``last`` inclusive."""
        days = [
            day
            for day in self._stored_days(None)
            if (first or day) <= day <= (last or day)
        ]
        days_with_tombstones = self.dropped_days(days)
        return sorted(
            set(days)
            .difference(days_with_tombstones)
            .union(self.entries(days_with_tombstones))
        )

    def entries(self, days: Sequence[str] | None = None) -> dict[str, list[str]]:
        """Return the live entry names per day. Names are unique per write, so they change whenever the data does."""
        live = {
            day: set(self._stored_entries(day)) - self._dropped_entries(day)
            for day in self._stored_days(days)
        }
        return {day: sorted(names) for day, names in live.items() if names}

    def require(self, day: str) -> None:
        """Raise ``MissingDay`` unless the day has rows."""
        if self.read([day]).isEmpty():
            raise MissingDay(f"{self.folder.path} has no rows for {day}")

    def require_range(
        self, first: str | None = None, last: str | None = None
    ) -> list[str]:
        """Like ``days``, but raise ``MissingDay`` if none are found, e.g. because the path is misspelled."""
        if days := self.days(first, last):
            return days
        raise MissingDay(
            f"{self.folder.path} has no days from {first or 'the start'} to {last or 'the end'}"
        )

    def day_folder(self, day: str) -> Folder:
        return self.folder / self._folder_name(day)

    def drop(self, entries: PartitionEntries) -> None:
        """Drop ``entries`` from the layer, along with any day left without live entries.

        The entries are listed in a tombstone file that all reads respect, so rows added later stay visible.
        Files are physically deleted only if the folder has a ``remover``; see ``leftovers``.
        """
        for day, names in entries.items():
            (self._dropped / self._folder_name(day) / uuid.uuid4().hex).write_lines(
                names
            )
        tombstoned = self.leftovers(list(entries))
        if self.folder.remover:
            self.folder.remove(tombstoned)
        elif tombstoned:
            log.warning(
                "no longer part of the layer, and safe to remove: %s",
                " ".join(f.path for f in tombstoned),
            )

    def dropped_days(self, days: Sequence[str] | None = None) -> list[str]:
        """List the days from which any entry has ever been dropped."""
        return self._days_in(self._dropped, days)

    def leftovers(self, days: Sequence[str] | None = None) -> list[Folder]:
        """List dropped entries still in storage. Partition folders are excluded, as they may receive new rows."""
        stored = {
            day: set(self.day_folder(day).visible_names())
            for day in self.dropped_days(days)
        }
        dropped = {
            day: sorted(names & self._dropped_entries(day))
            for day, names in stored.items()
        }
        return [
            self.day_folder(day) / name
            for day, names in dropped.items()
            for name in names
        ]

    def rows_per_day(
        self, count_column: str, days: Sequence[str] | None = None
    ) -> DataFrame:
        """Return each day with its row count in ``count_column``."""
        return (
            self.read(days).groupBy(self.partition).agg(count("*").alias(count_column))
        )

    def with_row_counts(self, report_df: DataFrame, count_column: str) -> DataFrame:
        """Join the layer's current row counts onto a daily report, using 0 for days without rows."""
        return report_df.join(
            self.rows_per_day(count_column), self.partition, "left"
        ).fillna(0, count_column)

    def _folder_name(self, day: str) -> str:
        return f"{self.partition}={day}"

    def _days_in(
        self, root: Folder, requested_days: Sequence[str] | None = None
    ) -> list[str]:
        if requested_days is not None and not requested_days:
            return []
        prefix = self._folder_name("")
        days = {
            name.removeprefix(prefix)
            for name in root.names()
            if name.startswith(prefix)
        }
        return sorted(
            days if requested_days is None else days.intersection(requested_days)
        )

    def _stored_days(self, days: Sequence[str] | None) -> list[str]:
        return self._days_in(self.folder, days)

    def _stored_entries(self, day: str) -> list[str]:
        return self.day_folder(day).visible_names()

    def _dropped_entries(self, day: str) -> set[str]:
        tombstones = self._dropped / self._folder_name(day)
        return {
            name
            for tombstone in tombstones.visible_names()
            for name in (tombstones / tombstone).read_lines()
        }

    def _paths(self, days: Sequence[str] | None) -> list[str]:
        """Return the paths to read for the given days. Explicit paths keep Spark from listing other partitions."""
        days_with_tombstones = self.dropped_days(days)
        paths = [
            self.day_folder(d).path
            for d in self._days_in(self.folder, days)
            if d not in days_with_tombstones
        ]
        return paths + self._entry_paths(self.entries(days_with_tombstones))

    def _entry_paths(self, entries: PartitionEntries) -> list[str]:
        return [
            (self.day_folder(day) / name).path
            for day, names in entries.items()
            for name in names
        ]

    def _reader(self, file_format: str) -> DataFrameReader:
        return self.spark.read.format(file_format).schema(self.dated_schema)

    def _arranged(self, rows: DataFrame, gather: bool) -> DataFrame:
        """Select the layer's columns in preparation for a partitioned write.

        ``gather`` rebalances by day, so a small partition is written as one file. Adaptive query execution
        splits a large one across tasks according to its size. The partition column is cast to a date,
        which gives the same folder name as the string and is cheaper to shuffle and sort.
        """
        rows = rows.select(*self.schema.fieldNames(), col(self.partition).cast("date"))
        return rows.hint("rebalance", self.partition) if gather else rows


class ParquetLayer(Layer):
    """A layer of typed records stored as Parquet, used for silver, gold, quarantines and archives.

    Partitions written with a narrower schema are read with nulls in the newer fields. Rows whose
    key is in the layer's ``withdrawals`` are excluded from every write, so no job can reintroduce them.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType = TRIP_SCHEMA,
        partition: str = "date",
        compression: str = "snappy",
    ) -> None:
        super().__init__(folder, schema, partition)
        self.compression = compression
        self.withdrawals = WithdrawnKeyStore(folder / "_withdrawn" / "keys")

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the given days, using the complete staged copy for any affected by an interrupted ``rewrite``."""
        staged = find_pending_rewrite(self.folder)
        if staged is None:
            return load_paths(self._reader("parquet"), self.folder, self._paths(days))
        intact_paths = self._paths(
            sorted(
                set(self._days_in(self.folder, days)).difference(self._days_in(staged))
            )
        )
        return load_paths(self._reader("parquet"), self.folder, intact_paths).union(
            self._read_copy(staged, days)
        )

    def read_entries(self, entries: PartitionEntries) -> DataFrame:
        return load_paths(
            self._reader("parquet"), self.folder, self._entry_paths(entries)
        )

    def append(self, rows: DataFrame, gather: bool = True) -> None:
        """Append rows to their partitions as new files."""
        self.recover()
        self._save(self.withdrawals.exclude(rows), self.folder, "append", gather)

    def insert(self, rows: DataFrame, days: Sequence[str]) -> dict[str, list[str]]:
        """Append ``rows``, which must fall within ``days``, and return the new file names per day."""
        self.recover()
        old_entries = self.entries(days)
        self.append(rows)
        return {
            day: sorted(set(names).difference(old_entries.get(day, ())))
            for day, names in self.entries(days).items()
        }

    def replace(
        self, rows: DataFrame, days: Sequence[str] = (), gather: bool = True
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any other partitions listed in ``days``."""
        self.drop(self.overwrite(rows, days, gather))

    def overwrite(
        self, rows: DataFrame, days: Sequence[str], gather: bool = True
    ) -> dict[str, list[str]]:
        """Overwrite the partitions present in ``rows`` and return the entries of any ``days`` left unchanged."""
        self.recover()
        old_entries = self.entries(days)
        self._save(self.withdrawals.exclude(rows), self.folder, "overwrite", gather)
        return {
            day: names
            for day, names in self.entries(list(old_entries)).items()
            if names == old_entries[day]
        }

    def rewrite(self, rows: DataFrame, gather: bool = True) -> None:
        """Overwrite partitions with rows read from this same layer. Call ``recover`` before reading them."""
        rewrite_via_staging(
            self.folder,
            lambda staged: self._save(rows, staged, "errorifexists", gather),
            self._copy_from,
        )

    def require_known_fields(self, days: Sequence[str]) -> None:
        """Raise if the days' files contain fields outside the schema, which a copy or overwrite would lose."""
        if paths := self._paths(days):
            stored_df = load_paths(
                self.spark.read.format("parquet").option("mergeSchema", True),
                self.folder,
                paths,
            )
            if unknown_fields := sorted(
                set(stored_df.columns).difference(self.dated_schema.names)
            ):
                raise LakeError(
                    f"{self.folder.path} has fields that its schema lacks: {', '.join(unknown_fields)}"
                )

    def recover(self) -> None:
        """Complete any ``rewrite`` that was interrupted in an earlier run."""
        recover_pending_rewrites(self.folder, self._copy_from)

    def _stored_days(self, days: Sequence[str] | None) -> list[str]:
        roots = filter(None, (self.folder, find_pending_rewrite(self.folder)))
        return sorted({day for root in roots for day in self._days_in(root, days)})

    def _save(
        self, rows: DataFrame, target: Folder, mode: str, gather: bool = True
    ) -> None:
        """Write rows partitioned by day. Partition overwrites are always dynamic, regardless of session config."""
        writer = parquet_writer(self._arranged(rows, gather), self.compression)
        writer.option("partitionOverwriteMode", "dynamic").save(
            target.path, mode=mode, partitionBy=self.partition
        )

    def _read_copy(
        self, staged: Folder, days: Sequence[str] | None = None
    ) -> DataFrame:
        paths = [
            (staged / self._folder_name(day)).path
            for day in self._days_in(staged, days)
        ]
        return load_paths(self._reader("parquet"), staged, paths)

    def _copy_from(self, staged: Folder) -> None:
        self._save(self._read_copy(staged), self.folder, "overwrite", gather=False)
