"""Idempotent merges of incoming trips into existing tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import LongType, StringType, StructType

from farelake.operators.distinct import first_arrivals, exclude_existing
from farelake.schemas import DATED_TRIP_SCHEMA, TRIP_SCHEMA, TRIP_FIELDS, build_schema
from farelake.sources.folders import Folder
from farelake.sources.keyed import KeyedTable
from farelake.sources.layers import ParquetLayer, collect_distinct_days
from farelake.workspace import scratch_space

FIRST_ARRIVAL_SCHEMA = build_schema(
    TRIP_SCHEMA, last_date=StringType(), arrivals=LongType()
)

# The latest arrival is the current version of a key. Ties are broken by the trip fields, in order.
_VERSION_ORDER = ["date", *TRIP_FIELDS[1:]]
_CURRENT_TRIP_SCHEMA = build_schema(
    StructType([DATED_TRIP_SCHEMA[name] for name in ("key", *_VERSION_ORDER)]),
    change=StringType(),
)


def write_first_arrivals(trips: DataFrame, folder: Folder) -> ParquetLayer:
    """Deduplicate trips and write each to the partition of its earliest arrival date."""
    layer = ParquetLayer(folder, FIRST_ARRIVAL_SCHEMA)
    layer.replace(first_arrivals(trips))
    return layer


def append_new_records(incoming_df: DataFrame, silver: ParquetLayer) -> DataFrame:
    """Insert the distinct records not found in any silver partition, each under its earliest ``date``.

    Returns the inserted rows, read back from the newly written files.
    """
    silver.recover()
    fields = silver.schema.fieldNames()
    with scratch_space(silver.spark) as scratch:
        candidates = scratch.store(
            first_arrivals(incoming_df, fields).select(*fields, "date")
        )
        return silver.read_entries(
            silver.insert(
                exclude_existing(candidates, silver.read(), fields),
                collect_distinct_days(candidates),
            )
        )


class CurrentTrips:
    """The current version of each trip key. The ``change`` column records how that version was written."""

    def __init__(self, folder: Folder) -> None:
        self.table = KeyedTable(folder, _CURRENT_TRIP_SCHEMA, ["key"])

    def load(self, trips: DataFrame) -> None:
        """Run the initial load. Rows are marked ``kept`` until a merge supersedes them."""
        self.table.upsert(_tag_keyed_trips(trips, change="kept"))

    def merge(self, trips: DataFrame) -> None:
        """Upsert only new keys and newer versions, marked ``inserted`` or ``updated``.

        Stored versions are ranked only for the incoming keys, so a small load needs only a small shuffle.
        """
        self.table.recover()
        with scratch_space(trips.sparkSession) as scratch:
            incoming_df = scratch.store(
                self.table.winners(_tag_keyed_trips(trips, change="inserted"))
            )
            existing_df = self.table.winners(
                self.table.versions().join(incoming_df, "key", "left_semi")
            )
            version = struct(*_VERSION_ORDER)
            joined_df = incoming_df.join(
                existing_df.select("key", version.alias("stored")), "key", "left"
            )
            change = when(isnull("stored"), col("change")).when(
                version > col("stored"), "updated"
            )
            self.table.put(
                joined_df.withColumn("change", change).filter(isnotnull("change"))
            )

    def read(self) -> DataFrame:
        return self.table.read().select(*TRIP_FIELDS, "date", "change")


def _tag_keyed_trips(trips: DataFrame, change: str) -> DataFrame:
    return trips.filter(isnotnull("key")).withColumn("change", lit(change))
