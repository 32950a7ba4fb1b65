"""Gold tables by pickup date instead of arrival date, updated incrementally as late and resent trips arrive.

Duplicate trips share a pickup time, so files are range-partitioned on it and a load checks for existing trips
only in the hours it touches. New trips are appended without rewriting any existing file.
Every load is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, trunc, try_divide, xxhash64
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from farelake.functions.clock import HOUR, time_slot, utc_date
from farelake.functions.fares import has_pickup_time, paid_fare, revenue
from farelake.operators.distinct import exclude_existing
from farelake.operators.frames import isin_integers, run_concurrently
from farelake.schemas import TRIP_SCHEMA, TRIP_FIELDS, build_schema
from farelake.sources.folders import Folder
from farelake.sources.keyed import KeyedTable
from farelake.sources.layers import ParquetLayer
from farelake.workspace import scratch_space

# pickup_hour is in hours since the epoch. Filtering on it lets a scan skip the row groups of other hours.
_TRIP_WITH_HOUR_SCHEMA = build_schema(TRIP_SCHEMA, pickup_hour=LongType())

# Partial aggregates per pickup day and data file.
_FILE_TOTALS_SCHEMA = build_schema(
    pickup_day=DateType(),
    file=StringType(),
    trips=LongType(),
    paid_trips=LongType(),
    revenue=DoubleType(),
    passengers=LongType(),
)


class TripsByPickupDay:
    """Deduplicated ``trips`` partitioned by ``pickup_day``, and ``undated`` trips partitioned by arrival date."""

    def __init__(self, folder: Folder) -> None:
        self.trips = ParquetLayer(
            folder / "trips", _TRIP_WITH_HOUR_SCHEMA, partition="pickup_day"
        )
        self.undated = ParquetLayer(folder / "undated")

    def merge(self, incoming_df: DataFrame) -> None:
        """Merge complete silver partitions. The input is read more than once, so it should be materialized."""
        run_concurrently(
            incoming_df.sparkSession,
            lambda: _append_new_trips(
                incoming_df, self.trips, utc_date("pickup_datetime")
            ),
            lambda: self.undated.replace(incoming_df.filter(~has_pickup_time())),
        )

    def read(self) -> DataFrame:
        return self.trips.read().select(*TRIP_FIELDS, col("pickup_day").cast("date"))


class FareSummary:
    """Distinct trips, revenue and passengers per pickup day.

    Processed trips are stored in ``counted``, partitioned by pickup week. Every load includes late arrivals
    for hundreds of past days, so daily partitions would produce many small files.
    """

    def __init__(self, folder: Folder) -> None:
        self.counted = ParquetLayer(
            folder / "counted", _TRIP_WITH_HOUR_SCHEMA, partition="pickup_week"
        )
        self.table = KeyedTable(
            folder / "summary", _FILE_TOTALS_SCHEMA, ["pickup_day", "file"]
        )

    def merge(self, incoming_df: DataFrame) -> None:
        """Add previously unseen trips to the daily totals.

        Only files without totals are aggregated: those written by this load, and any left by a run
        that was interrupted between its two writes.
        """
        weeks = _append_new_trips(
            incoming_df, self.counted, trunc(utc_date("pickup_datetime"), "week")
        )
        self.table.recover()
        files_df = self.table.versions().select(
            trunc("pickup_day", "week").cast("string").alias("week"), "file"
        )
        aggregated_files = set(
            files_df.filter(col("week").isin(weeks)).distinct().collect()
        )  # No larger than a file listing.
        week_entries = self.counted.entries(weeks).items()
        pending_files = {
            week: [name for name in names if (week, name) not in aggregated_files]
            for week, names in week_entries
        }
        if any(pending_files.values()):
            self.table.put(_aggregate_by_file(self.counted.read_entries(pending_files)))

    def read(self) -> DataFrame:
        trips, paid_trips, total_revenue, passengers = (
            F.sum(name).alias(name) for name in _FILE_TOTALS_SCHEMA.names[2:]
        )
        avg_fare = try_divide(F.sum("revenue"), F.sum("paid_trips")).alias("avg_fare")
        return (
            self.table.read()
            .groupBy("pickup_day")
            .agg(trips, paid_trips, total_revenue, avg_fare, passengers)
        )


def _append_new_trips(
    incoming_df: DataFrame, layer: ParquetLayer, partition_expr: Column
) -> list[str]:
    """Append new trips, partitioned by ``partition_expr``. Return the partition values of all dated input trips."""
    layer.recover()
    layout_cols = {
        "pickup_hour": time_slot("pickup_datetime", HOUR),
        layer.partition: partition_expr,
    }
    with scratch_space(layer.spark) as scratch:
        trips = scratch.store(
            incoming_df.filter(has_pickup_time())
            .select(*TRIP_FIELDS)
            .distinct()
            .withColumns(layout_cols)
        )
        partition_by_hour = dict(
            trips.select("pickup_hour", col(layer.partition).cast("string"))
            .distinct()
            .collect()
        )
        if existing_partitions := sorted(
            set(partition_by_hour.values()).intersection(layer.days())
        ):
            trips = scratch.store(
                exclude_existing(
                    trips,
                    layer.read(existing_partitions).filter(
                        isin_integers("pickup_hour", partition_by_hour)
                    ),
                    TRIP_FIELDS,
                )
            )
        repartitioned_df = trips.repartitionByRange(
            "pickup_hour", xxhash64(*TRIP_FIELDS)
        )
        layer.append(
            repartitioned_df.sortWithinPartitions(layer.partition, "pickup_hour"),
            gather=False,
        )
    return sorted(set(partition_by_hour.values()))


def _aggregate_by_file(trips: DataFrame) -> DataFrame:
    file_name = col("_metadata.file_name").alias("file")
    return trips.groupBy(
        utc_date("pickup_datetime").alias("pickup_day"), file_name
    ).agg(
        count("*").alias("trips"),
        count(paid_fare()).alias("paid_trips"),
        revenue().alias("revenue"),
        F.sum(greatest("passenger_count", lit(0))).alias("passengers"),
    )
