"""DataFrame helpers shared by the corpus operators."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

import farelake
from farelake.workspace import ScratchSpace

WORD = r"[^\x20\x09-\x0D]+"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package location to the workers' ``PYTHONPATH``, which is needed when running from a source checkout."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(farelake.__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def wrap_rows(docs: DataFrame, **keys: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside ``keys``, so the caller's column names cannot collide in a join."""
    return docs.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )


def unwrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Undo ``wrap_rows``. Each given column replaces the column of the same name, or is appended."""
    names = rows.schema["row"].dataType.names
    original_columns = {
        name.lower() if name.lower() in columns else name: col("row").getField(name)
        for name in names
    }
    return rows.select(
        *(column.alias(name) for name, column in (original_columns | columns).items())
    )


def with_global_position(
    rows: DataFrame, order_by: Sequence[Column | str], scratch: ScratchSpace
) -> DataFrame:
    """Add a zero-based global row number, ``position``, without moving all rows to a single partition.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of earlier partitions.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        "_range": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    numbered = scratch.store(partitioned.withColumns(position_columns))
    partition_stats = numbered.groupBy("_range").agg(
        F.min("position").alias("_first"), count("*").alias("_size")
    )
    preceding_count = F.sum("_size").over(Window.orderBy("_range")) - col("_size")
    offsets = broadcast(
        partition_stats.select(
            "_range", (preceding_count - col("_first")).alias("_shift")
        )
    )  # One row per partition.
    return numbered.join(offsets, "_range").select(
        *rows.columns, (col("position") + col("_shift")).alias("position")
    )


def shard_count(spark: SparkSession, total_size: int | None, shard_size: int) -> int:
    """Return a shard count that keeps each shard within about ``shard_size``, with at least one shard per core."""
    return max(
        spark.sparkContext.defaultParallelism, -(-(total_size or 0) // shard_size)
    )
