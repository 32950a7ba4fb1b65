"""Scratch space on the cluster's shared storage, for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from farelake.errors import LakeError
from farelake.session import defaulting_to
from farelake.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Small row groups and early size checks keep reader memory low even when individual rows are large.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "4",
}

# Shuffle files are not needed once a job's result is written, but Spark would keep them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class ScratchSpace:
    """A directory of intermediate tables."""

    folder: Folder

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame by writing it out and reading it back.

        This truncates its lineage in a way that survives executor loss. It also gives the planner accurate
        size statistics: a later join broadcasts it only if it is under the session's threshold,
        and otherwise uses a plain shuffle join, whose skewed partitions AQE can split.
        """
        return write_table(df, self.folder / uuid.uuid4().hex)

    def store_and_count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``store``, but also return the row count, observed during the write to avoid a second job."""
        observation = Observation()
        return (
            self.store(df.observe(observation, count("*").alias("rows"))),
            observation.get["rows"],
        )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space that is deleted when the block exits. Use ``materialize`` for results needed later."""
    folder = create_workspace(spark)
    try:
        yield ScratchSpace(folder)
    finally:
        folder.remove([folder])


def create_workspace(spark: SparkSession) -> Folder:
    """Create an empty scratch directory accessible to all executors. It is deleted when the application exits."""
    return Folder(spark, get_shared_path(spark)).new_scratch(remove_on_exit=True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with ``ScratchSpace.store`` for the lifetime of the application."""
    return ScratchSpace(create_workspace(df.sparkSession)).store(df)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    return ScratchSpace(create_workspace(df.sparkSession)).store_and_count(df)


def write_table(df: DataFrame, table_dir: Folder) -> DataFrame:
    """Write a DataFrame to a new directory, clean up its shuffle files, and read it back."""
    with defaulting_to(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_TABLE_OPTIONS).parquet(table_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(table_dir.path)


def get_shared_path(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode can fall back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise LakeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
