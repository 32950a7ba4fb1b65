"""Parquet layer maintenance: small-file compaction and deletion of tombstoned trips."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    isnotnull,
    isnull,
    pmod,
    xxhash64,
)

from farelake.functions.text import utf8_text
from farelake.operators.frames import create_local_dataframe
from farelake.operators.joins import prefilter_by_keys
from farelake.sources.layers import ParquetLayer
from farelake.workspace import materialize

# About 100 MB of trips.
ROWS_PER_FILE = 3_000_000


def count_files_per_day(
    layer: ParquetLayer, days: Sequence[str] | None = None
) -> DataFrame:
    """Return each date partition's ``row_count`` and the number of ``files`` containing those rows."""
    rows_by_file = (
        layer.read(days).groupBy(layer.partition, col("_metadata.file_name")).count()
    )
    return rows_by_file.groupBy(layer.partition).agg(
        F.sum("count").alias("row_count"), count("*").alias("files")
    )


def compact(
    layer: ParquetLayer,
    first: str | None = None,
    last: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact partitions that have more files than needed. Return the pre-compaction ``count_files_per_day``.

    Rows of a large partition are assigned to output files by a hash of their source file name and row index.
    This avoids skew regardless of the data, and is deterministic across task retries.
    """
    layer.recover()
    stats_before = materialize(count_files_per_day(layer, layer.days(first, last)))
    target_file_count = ceil(col("row_count") / rows_per_file)
    files_per_day = dict(
        stats_before.filter(col("files") > target_file_count)
        .select(layer.partition, target_file_count)
        .collect()
    )  # One row per day.
    if files_per_day:
        layer.require_known_fields(list(files_per_day))
        partition_offsets = list(accumulate(files_per_day.values(), initial=0))
        schema = f"{layer.partition} string, _first long, _files long"
        partition_ranges = create_local_dataframe(
            layer.spark,
            list(zip(files_per_day, partition_offsets, files_per_day.values())),
            schema,
        )
        df = layer.read(list(files_per_day)).withColumn(
            "_place", xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        partition_id = (col("_first") + pmod("_place", "_files")).cast("int")
        layer.rewrite(
            df.join(broadcast(partition_ranges), layer.partition).repartitionById(
                partition_offsets[-1], partition_id
            ),
            gather=False,
        )
    return stats_before


def get_tombstone_keys(messages: DataFrame) -> DataFrame:
    """Return the keys of tombstones (messages with a key and a null value)."""
    tombstones = messages.filter(isnotnull("key") & isnull("value"))
    return tombstones.select(utf8_text("key").alias("key"))


def purge_keys(layer: ParquetLayer, keys: DataFrame) -> DataFrame:
    """Delete every row whose ``key`` is in ``keys``, rewriting only the affected partitions.

    The keys are recorded in the layer's ``withdrawals``, so later jobs cannot reinsert their rows. The lookup
    scans only the key column and pre-aggregates row counts per candidate key before the join. The remaining
    rows are shuffled only if the key set is too large to broadcast. Returns the ``rows_before`` and
    ``removed`` counts per day.
    """
    layer.recover()
    layer.withdrawals.add(keys)
    existing_keys = layer.read().select(layer.partition, col("key").cast("string"))
    tombstone_keys = layer.withdrawals.read()
    key_counts = (
        prefilter_by_keys(existing_keys, tombstone_keys, ["key"])
        .groupBy(layer.partition, "key")
        .count()
    )
    removed_counts = (
        key_counts.join(tombstone_keys, "key", "left_semi")
        .groupBy(layer.partition)
        .agg(F.sum("count").alias("removed"))
    )
    report = materialize(
        layer.rows_per_day("rows_before")
        .join(removed_counts, layer.partition, "left")
        .fillna(0, "removed")
    )

    affected_days = report.filter(col("removed") > 0).collect()  # One row per day.
    if days_to_rewrite := [
        day
        for day, rows_before, rows_removed in affected_days
        if rows_removed < rows_before
    ]:
        layer.require_known_fields(days_to_rewrite)
        needs_shuffle = layer.withdrawals.need_shuffle()
        df = (
            layer.read(days_to_rewrite)
            if needs_shuffle
            else layer.read_packed(days_to_rewrite)
        )
        layer.rewrite(layer.withdrawals.exclude(df), needs_shuffle)
    layer.drop(
        layer.entries(
            [
                day
                for day, rows_before, rows_removed in affected_days
                if rows_removed == rows_before
            ]
        )
    )
    return report
