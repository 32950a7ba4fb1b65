"""Queries that promote a snapshot's silver table to gold."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import payloads
from farelake.plans import promote
from farelake.plans.catch_up import catch_up_gold
from farelake.plans.changes import write_change_feed
from farelake.plans.refine import refine_days
from farelake.queries.restore import restore_lake
from farelake.schemas import DATED_TRIP_SCHEMA
from farelake.sources.snapshot import Snapshot
from farelake.workspace import create_workspace


def parquet_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the silver table with the trip schema."""
    return Snapshot(spark, sf_dir).trips.read()


def parquet_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the silver table as a date-partitioned layer and read it back."""
    return restore_lake(spark, sf_dir, "silver").silver.read()


def select_day(
    spark: SparkSession, sf_dir: str, run_date: str = "2025-02-11"
) -> DataFrame:
    """Read one silver date partition without listing or opening files in other partitions."""
    return restore_lake(spark, sf_dir, "silver").silver.read([run_date])


def stamp_run_date(
    spark: SparkSession, sf_dir: str, run_date: str = "2025-03-07"
) -> DataFrame:
    """Assign the same run date to all silver trips, as in a one-off load."""
    return payloads.with_run_date(Snapshot(spark, sf_dir).trips.read(), run_date)


def promote_day(
    spark: SparkSession,
    sf_dir: str,
    run_dates: tuple[str, ...] = ("2025-02-11", "2025-02-12", "2025-02-11"),
) -> DataFrame:
    """Promote each run date in order into an empty gold layer and return it. By default, one date runs twice."""
    lake = restore_lake(spark, sf_dir, "silver")
    for run_date in run_dates:
        promote.promote_day(lake.silver, lake.gold, run_date)
    return lake.gold.read()


def promote_checked_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promote days that pass the trip completeness check. Return each day's check result and gold row count."""
    lake = restore_lake(spark, sf_dir, "silver")
    check_results = promote.promote_checked(
        lake.silver, lake.gold, lake.root / "held_days", lake.silver.days()
    )
    return lake.gold.with_row_counts(check_results, "gold_rows")


def catch_up_gold_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine all of raw into silver, then promote only the days that differ in gold. Return each day's status."""
    lake = restore_lake(spark, sf_dir, "raw", "silver", "gold")
    refine_days([lake.raw], lake.silver, lake.raw.days())
    return lake.gold.with_row_counts(
        catch_up_gold(lake.silver, lake.gold), "rows_after"
    )


def gold_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the inserts, deletes and updates that sync the snapshot's stale gold table with silver."""
    snapshot = Snapshot(spark, sf_dir)
    feed = write_change_feed(
        snapshot.gold_trips.read(),
        snapshot.trips.read(),
        create_workspace(spark) / "changes",
    )
    return feed.read().select(*DATED_TRIP_SCHEMA.names, "change", "changed_fields")


def clean_gold_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split silver into valid and quarantined trips. Return both, with distances and validation failures."""
    table = promote.CleanTrips(create_workspace(spark))
    table.merge(Snapshot(spark, sf_dir).trips.read())
    return table.read()
