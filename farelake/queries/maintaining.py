"""Queries that run merge, delete, archive and repair jobs on a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
)

from farelake.operators.payloads import decode
from farelake.plans import archive, merge, repair, upkeep
from farelake.plans.maintain import run_maintenance
from farelake.plans.pickup_days import FareSummary, TripsByPickupDay
from farelake.queries.restore import restore_lake
from farelake.schemas import TRIP_FIELDS
from farelake.sources.snapshot import Snapshot
from farelake.workspace import create_workspace


def dedup_across_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate silver trips across days, keeping the first arrival with its last date and arrival count."""
    layer = merge.write_first_arrivals(
        Snapshot(spark, sf_dir).trips.read(), create_workspace(spark) / "first_arrivals"
    )
    return layer.read().select(*TRIP_FIELDS, "date", "last_date", "arrivals")


def append_new_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append raw trips not already in silver, and return the inserted rows from the new files."""
    silver = restore_lake(spark, sf_dir, "silver").silver
    return merge.append_new_records(
        decode(Snapshot(spark, sf_dir).payloads.read()), silver
    )


def upsert_trips_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the current trip per key from silver, upsert the raw trips, and return the resulting table."""
    snapshot = Snapshot(spark, sf_dir)
    table = merge.CurrentTrips(create_workspace(spark))
    table.load(snapshot.trips.read())
    table.merge(decode(snapshot.payloads.read()))
    return table.read()


def regroup_by_pickup_day(
    spark: SparkSession, sf_dir: str, second_load: str = "2025-02-24"
) -> DataFrame:
    """Partition distinct silver trips by pickup date in two incremental loads, and return the table."""
    table = TripsByPickupDay(create_workspace(spark))
    for batch in _split_into_two_loads(spark, sf_dir, second_load):
        table.merge(batch)
    return table.read()


def daily_fare_summary(
    spark: SparkSession, sf_dir: str, second_load: str = "2025-02-24"
) -> DataFrame:
    """Aggregate trip counts and revenue per pickup date in two incremental loads, and return the summary."""
    summary = FareSummary(create_workspace(spark))
    for batch in _split_into_two_loads(spark, sf_dir, second_load):
        summary.merge(batch)
    return summary.read()


def purge_withdrawn_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete silver trips that have a tombstone in the topic. Return daily row counts before and after."""
    silver = restore_lake(spark, sf_dir, "silver").silver
    report = upkeep.purge_keys(
        silver, upkeep.get_tombstone_keys(Snapshot(spark, sf_dir).messages.read())
    )
    return silver.with_row_counts(report, "rows_after").withColumn(
        "rewritten", col("removed") > 0
    )


def archive_old_raw_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive raw partitions past retention. Return row, null and byte counts per date and storage tier."""
    lake = restore_lake(spark, sf_dir, "raw")
    archive.archive_days(lake.raw, lake.archive, archive.find_expired_days(lake.raw))

    payloads_with_tier = (
        lake.raw.read()
        .select("date", lit("raw").alias("tier"), "value")
        .union(lake.archive.read().select("date", lit("archive"), "value"))
    )
    return payloads_with_tier.groupBy("date", "tier").agg(
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("null_values"),
        coalesce(F.sum(octet_length("value")), lit(0)).alias("value_bytes"),
    )


def repair_lost_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the committed messages that are missing from raw, and return them."""
    snapshot = Snapshot(spark, sf_dir)
    raw = restore_lake(spark, sf_dir, "raw").raw
    return repair.repair_raw(
        snapshot.messages.read(), snapshot.saved_offsets.read(), raw
    )


def maintain_lake(
    spark: SparkSession, sf_dir: str, archive_before: str = "2025-03-22"
) -> DataFrame:
    """Purge, archive, repair, land, refine and promote in a lake whose layers are all stale, and return gold."""
    snapshot = Snapshot(spark, sf_dir)
    lake = restore_lake(spark, sf_dir, "raw", "silver")
    lake.gold.append(snapshot.gold_trips.read(), gather=False)
    run_maintenance(
        lake, snapshot.messages, snapshot.saved_offsets.read(), archive_before
    )
    return lake.gold.read()


def _split_into_two_loads(
    spark: SparkSession, sf_dir: str, second_load: str
) -> tuple[DataFrame, DataFrame]:
    trips = Snapshot(spark, sf_dir).trips.read()
    return trips.filter(col("date") < second_load), trips.filter(
        col("date") >= second_load
    )
