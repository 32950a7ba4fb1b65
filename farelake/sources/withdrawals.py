"""Tombstones for keys that were permanently deleted from a layer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct

from farelake.operators.joins import salted_join
from farelake.sources.folders import Folder
from farelake.sources.parquet import parquet_writer

# Key sets up to this size are broadcast to avoid shuffling the rows being filtered.
MAX_BROADCAST_BYTES = 256 * 2**20
_KEY_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class WithdrawnKeyStore:
    """Append-only set of deleted keys, as strings. Their trips remain in raw, so every rebuild must exclude them."""

    folder: Folder

    def read(self) -> DataFrame:
        paths = [self.folder.path] if self.folder.exists() else []
        return self.folder.spark.read.schema("key string").parquet(*paths)

    def add(self, keys: DataFrame) -> None:
        new_keys = (
            keys.select(col("key").cast("string"))
            .dropna()
            .distinct()
            .join(self.read(), "key", "left_anti")
        )
        parquet_writer(new_keys).save(self.folder.path, mode="append")

    def need_shuffle(self) -> bool:
        """Return whether the key set is too large to broadcast, in which case ``exclude`` shuffles each day's rows."""
        if not self.folder.exists():
            return False
        estimated_bytes = (
            self.read().agg(F.sum(octet_length("key") + _KEY_OVERHEAD_BYTES)).first()[0]
            or 0
        )
        return estimated_bytes > MAX_BROADCAST_BYTES

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return rows whose ``key`` is null or not withdrawn. Uses a salted join if the keys cannot be broadcast."""
        if not self.folder.exists():
            return rows
        withdrawn_keys = self.read().toDF("_key")
        keyed_rows = rows.withColumn("_key", col("key").cast("string"))
        if not self.need_shuffle():
            return keyed_rows.join(broadcast(withdrawn_keys), "_key", "left_anti").drop(
                "_key"
            )
        return salted_join(
            keyed_rows, withdrawn_keys, ["_key"], struct(*rows.columns), "left_anti"
        ).drop("_key")
