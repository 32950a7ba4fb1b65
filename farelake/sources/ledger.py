"""Streaming state partitioned by time, so that a micro-batch reads only the hours it needs."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import LongType, StructType

from farelake.functions.clock import HOUR
from farelake.operators.frames import isin_integers
from farelake.schemas import build_schema
from farelake.sources.folders import Folder
from farelake.sources.layers import load_paths
from farelake.sources.parquet import parquet_writer


def collect_distinct_slots(df: DataFrame) -> set[int]:
    """Collect the distinct non-null slots. The result is bounded by time range, not row count."""
    return {slot for (slot,) in df.select("slot").dropna().distinct().collect()}


class TimeSlotTable:
    """A table whose rows each belong to a ``slot`` of ``slot_seconds``, with one partition per ``folder_hours``.

    Set ``folder_hours`` close to the time span of a micro-batch, and never change it for an existing table.
    The table is append-only and tags rows with their ``micro_batch``. A replayed micro-batch writes duplicates,
    so readers must deduplicate.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        slot_seconds: int,
        folder_hours: int = 1,
    ) -> None:
        self.folder = folder
        self.schema = build_schema(
            schema, slot=LongType(), micro_batch=LongType(), period=LongType()
        )
        self.slots_per_period = folder_hours * HOUR // slot_seconds

    def append(self, df: DataFrame, batch_id: int, gather: bool = True) -> None:
        """Append a micro-batch. ``gather`` rebalances by period; otherwise each task writes a file per period."""
        columns = {
            "micro_batch": lit(batch_id).cast("long"),
            "period": floor(col("slot") / self.slots_per_period),
        }
        output_df = df.withColumns(columns).select(*self.schema.names)
        if gather:
            output_df = output_df.hint("rebalance", "period")
        writer = parquet_writer(output_df.sortWithinPartitions("period", "slot"))
        writer.save(self.folder.path, mode="append", partitionBy="period")

    def read(self, slots: Collection[int] | None = None) -> DataFrame:
        """Read the given slots, or all slots by default."""
        if slots is None:
            return self._load([self.folder])
        return self.read_periods(slots).filter(isin_integers("slot", slots))

    def read_periods(self, slots: Collection[int]) -> DataFrame:
        """Read all rows from the partitions that contain the given slots."""
        periods = {slot // self.slots_per_period for slot in slots}
        return self._load(
            self.folder / f"period={period}" for period in sorted(periods)
        )

    def _load(self, folders: Iterable[Folder]) -> DataFrame:
        reader = self.folder.spark.read.format("parquet").schema(self.schema)
        return load_paths(
            reader, self.folder, [folder.path for folder in folders if folder.exists()]
        )
