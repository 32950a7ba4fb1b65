"""A table with one current row per key, for upserts on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from farelake.sources.folders import Folder
from farelake.sources.parquet import parquet_writer
from farelake.sources.staging import (
    recover_pending_rewrites,
    rewrite_via_staging,
    find_pending_rewrite,
)


@dataclass(frozen=True)
class CompactionPolicy:
    """Compaction thresholds: at least ``files`` files and ``growth`` times the last compacted size.

    Until both are met, superseded and withdrawn values remain in storage, though ``read`` never returns them.
    """

    files: int = 100
    growth: float = 2


class KeyedTable:
    """A merge-on-read table in which the highest-ranked row per key is the current one.

    Rows are ranked by their non-key fields in schema order, with null lowest and NaN highest.
    Writes are therefore order-independent and idempotent.

    Upserts append, so their cost scales with the input rather than the table, and ``read`` deduplicates
    by key. Superseded rows are removed according to the ``compaction`` policy. By default, compaction
    waits until the table has doubled in size, which keeps its amortized cost proportional to the upserts.
    """

    compaction = CompactionPolicy()

    def __init__(self, folder: Folder, schema: StructType, key: Sequence[str]) -> None:
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.ranking = [name for name in schema.fieldNames() if name not in key]
        self._versions = folder / "versions"
        self._compact_size = self._versions / "_compact_size"

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.winners(self.versions())

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions."""
        return self._load(find_pending_rewrite(self.folder) or self._versions)

    def winners(self, df: DataFrame) -> DataFrame:
        """Keep the highest-ranked row per key. Each task shuffles only one row per key, regardless of skew."""
        max_per_key_df = df.groupBy(*self.key).agg(
            F.max(struct(*self.ranking)).alias("_best")
        )
        return max_per_key_df.select(*self.key, "_best.*").select(
            *self.schema.fieldNames()
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows. The input may contain duplicate keys."""
        self.put(self.winners(df))

    def put(self, deduplicated_df: DataFrame) -> None:
        """Upsert rows that are already unique by key, avoiding the shuffle in ``upsert``."""
        self.recover()
        parquet_writer(deduplicated_df.select(*self.schema.fieldNames())).save(
            self._versions.path, mode="append"
        )
        if not self._compact_size.names():
            self._note_compact_size()
        elif self._is_bloated():
            self.compact()

    def compact(self) -> None:
        """Rewrite the table's files, keeping only the current rows."""
        self.recover()
        rewrite_via_staging(
            self.folder,
            lambda staged: parquet_writer(self.read()).save(staged.path),
            self._copy_from,
        )

    def recover(self) -> None:
        """Complete any interrupted compaction. Call this before a read-modify-write."""
        recover_pending_rewrites(self.folder, self._copy_from)

    def _load(self, folder: Folder) -> DataFrame:
        paths = [folder.path] if folder.exists() else []
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _copy_from(self, staged: Folder) -> None:
        parquet_writer(self._load(staged)).save(self._versions.path, mode="overwrite")
        self._note_compact_size()

    def _note_compact_size(self) -> None:
        """Record the table size as the name of an empty marker file, stored and removed with the data files."""
        (self._compact_size / str(self._versions.size())).touch()

    def _is_bloated(self) -> bool:
        size_threshold = self.compaction.growth * max(
            map(int, self._compact_size.names())
        )
        return (
            self._versions.file_count() >= self.compaction.files
            and self._versions.size() >= size_threshold
        )
