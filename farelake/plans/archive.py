"""Move raw partitions that are past their retention period into a compressed archive."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every

from farelake.errors import ArchiveMismatch
from farelake.operators.distinct import checksum
from farelake.sources.layers import ParquetLayer, collect_distinct_days
from farelake.sources.raw import RawLayer
from farelake.workspace import materialize

RETENTION_DAYS = 7


def find_expired_days(raw: RawLayer, retention_days: int = RETENTION_DAYS) -> list[str]:
    """Return the days before the retention window: ``retention_days`` calendar days ending on the latest raw day."""
    days = raw.days()
    if not days:
        return []
    last_expired = date.fromisoformat(days[-1]) - timedelta(days=retention_days)
    return [day for day in days if day <= last_expired.isoformat()]


def archive_days(raw: RawLayer, archive: ParquetLayer, days: Sequence[str]) -> None:
    """Copy days to the archive (see ``open_raw_archive``), verify the copies, and delete the verified raw files.

    The archive tracks its source files, so an interrupted run can be retried safely, and payloads that
    arrive after their day was archived are merged into the existing partition.
    """
    # Only the files listed now are guaranteed to be copied. Files that land during the run stay in raw.
    entries = raw.entries(days)
    days = list(entries)
    if not days:
        return
    archive.recover()
    archived_days = sorted(set(days).intersection(archive.days()))
    archive.replace(
        raw.read_packed(
            sorted(set(days).difference(archived_days)), partial(_read_strictly, raw)
        )
    )
    if archived_days:
        _rearchive_days(
            raw,
            archive,
            sorted(
                set(archived_days).difference(
                    _find_verified_days(raw, archive, archived_days)
                )
            ),
        )

    verified_days = _find_verified_days(raw, archive, days)
    raw.note_archived(
        dict(archive.rows_per_day("rows", verified_days).collect())
    )  # One row per day.
    raw.drop({day: names for day, names in entries.items() if day in verified_days})
    mismatched_days = collect_distinct_days(
        _read_strictly(raw, sorted(set(days).difference(verified_days)))
    )
    if mismatched_days:
        raise ArchiveMismatch(
            f"the archive differs from raw on {', '.join(mismatched_days)}"
        )


def _read_strictly(raw: RawLayer, days: Sequence[str]) -> DataFrame:
    """Read in FAILFAST mode so that a corrupt line fails the job instead of being archived as null."""
    return raw.read_with_file_names(days, mode="FAILFAST")


def _rearchive_days(raw: RawLayer, archive: ParquetLayer, days: Sequence[str]) -> None:
    if days:
        raw_df = _read_strictly(raw, days)
        files_df = materialize(raw_df.select("date", "file").distinct())
        archive.rewrite(
            archive.read(days)
            .join(files_df, ["date", "file"], "left_anti")
            .unionByName(raw_df)
        )


def _find_verified_days(
    raw: RawLayer, archive: ParquetLayer, days: Sequence[str]
) -> list[str]:
    """Return the non-empty raw days for which every file's checksum matches its archived copy."""
    raw_checksums = _compute_file_checksums(_read_strictly(raw, days), "original")
    archive_checksums = _compute_file_checksums(archive.read(days), "copy")
    all_match = every(col("original").eqNullSafe(col("copy"))).alias("intact")
    return collect_distinct_days(
        raw_checksums.join(archive_checksums, ["date", "file"], "left")
        .groupBy("date")
        .agg(all_match)
        .filter("intact")
    )


def _compute_file_checksums(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy("date", "file").agg(checksum(["value"]).alias(output_col))
