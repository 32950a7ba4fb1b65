"""Silver to gold: promote daily partitions unchanged, after a data quality check, or cleaned for business use."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.types import DoubleType, StringType

from farelake.functions.fares import trip_rejection_reason
from farelake.functions.geo import has_usable_endpoints, distance_km
from farelake.operators.frames import run_concurrently
from farelake.schemas import TRIP_SCHEMA, TRIP_FIELDS, build_schema
from farelake.sources.folders import Folder
from farelake.sources.layers import ParquetLayer, collect_distinct_days
from farelake.workspace import materialize

log = logging.getLogger(__name__)

_CLEAN_TRIP_SCHEMA = build_schema(TRIP_SCHEMA, distance_km=DoubleType())

# A day is promoted if at most one in this many of its trips is incomplete.
TRIPS_PER_INCOMPLETE = 10


def promote_day(
    silver: ParquetLayer, gold: ParquetLayer, run_date: str, gather: bool = True
) -> None:
    """Overwrite the gold partition for ``run_date``. If it is missing from silver, raise and leave gold unchanged."""
    silver.require(run_date)
    promote_days(silver, gold, [run_date], gather)


def promote_days(
    silver: ParquetLayer,
    gold: ParquetLayer,
    days: Sequence[str],
    gather: bool = True,
    pack: bool = False,
) -> None:
    """Copy daily partitions to gold unchanged. Partitions dropped from silver are also dropped from gold.

    ``gather`` compacts small files at the cost of a shuffle; disable it if the files are already well sized.
    ``pack`` compacts them on read, at the cost of planning a scan for each day.
    Raises without modifying gold if either layer has fields on those days that are not in its schema.
    """
    if days:
        run_concurrently(
            gold.spark,
            *(partial(layer.require_known_fields, days) for layer in (silver, gold))
        )
        silver_df = silver.read_packed(days) if pack else silver.read(days)
        gold.replace(
            silver_df,
            sorted({*silver.entries(days), *silver.dropped_days(days)}),
            gather,
        )
    log.info("promoted %d day(s) into %s", len(days), gold.folder.path)


def check_daily_completeness(trips: DataFrame) -> DataFrame:
    """Return daily counts of ``trips`` and ``incomplete`` trips (null fare or pickup time), and a ``promoted`` flag."""
    is_incomplete = isnull("fare_amount") | isnull("pickup_datetime")
    counts_df = trips.groupBy("date").agg(
        count("*").alias("trips"), count_if(is_incomplete).alias("incomplete")
    )
    return counts_df.withColumn(
        "promoted", col("incomplete") * TRIPS_PER_INCOMPLETE <= col("trips")
    )


def promote_checked(
    silver: ParquetLayer, gold: ParquetLayer, held: Folder, days: Sequence[str]
) -> DataFrame:
    """Promote the days that pass ``check_daily_completeness`` and append the failures to the ``held`` log.

    Returns the check results, which are materialized before any row is written to gold.
    """
    checks_df = materialize(check_daily_completeness(silver.read(days)))
    failed_df = checks_df.filter(~col("promoted")).drop("promoted")
    failed_df.withColumn("checked_at", current_timestamp()).write.parquet(
        held.path, mode="append"
    )
    promote_days(silver, gold, collect_distinct_days(checks_df.filter("promoted")))
    return checks_df


class CleanTrips:
    """A business-ready ``gold`` layer of valid trips with their distances, and a ``quarantine`` for invalid trips."""

    def __init__(self, folder: Folder) -> None:
        self.gold = ParquetLayer(folder / "gold", _CLEAN_TRIP_SCHEMA)
        self.quarantine = ParquetLayer(
            folder / "quarantine", build_schema(_CLEAN_TRIP_SCHEMA, fault=StringType())
        )

    def merge(self, trips: DataFrame) -> None:
        """Validate complete silver partitions and overwrite those days in both layers.

        The input is read twice because reapplying the rules is cheaper than caching the rows.
        Gold keeps the input's file layout; only the few invalid trips are shuffled into fewer files.
        """
        days = collect_distinct_days(trips)
        validated_df = trips.withColumns(
            {
                "distance_km": when(has_usable_endpoints(), distance_km()),
                "fault": trip_rejection_reason(),
            }
        )
        run_concurrently(
            trips.sparkSession,
            lambda: self.gold.replace(
                validated_df.filter(isnull("fault")), days, gather=False
            ),
            lambda: self.quarantine.replace(
                validated_df.filter(isnotnull("fault")), days
            ),
        )

    def read(self) -> DataFrame:
        """Return the trips from both layers. ``fault`` is null for trips in gold."""
        combined_df = self.gold.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return combined_df.select(*TRIP_FIELDS, "date", "distance_km", "fault")
