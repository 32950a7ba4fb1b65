"""Queries that refine a snapshot's raw tables into silver."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import payloads
from farelake.operators.distinct import deduplicate_per_day
from farelake.plans import refine
from farelake.plans.catch_up import catch_up_silver
from farelake.queries.restore import restore_lake
from farelake.schemas import TRIP_WITH_PAYMENT_SCHEMA
from farelake.sources.layers import ParquetLayer
from farelake.sources.snapshot import Snapshot


def decode_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each raw row into a typed trip with a status: ok, empty, malformed or mistyped."""
    decoded = payloads.decode_with_status(Snapshot(spark, sf_dir).payloads.read())
    return decoded.withColumnRenamed(payloads.STATUS_COLUMN, "status")


def dedup_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate trips within each raw date partition."""
    return deduplicate_per_day(payloads.decode(Snapshot(spark, sf_dir).payloads.read()))


def json_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each line of the flat files into a typed trip, keeping the original text of corrupt records."""
    return payloads.decode_keeping_corrupt(
        restore_lake(spark, sf_dir, "flat").flat.read()
    )


def refine_day(
    spark: SparkSession, sf_dir: str, run_date: str = "2025-03-05"
) -> DataFrame:
    """Refine one day of the envelope layout into an empty silver layer, and return that layer."""
    lake = restore_lake(spark, sf_dir, "raw")
    refine.refine_day(lake.raw, lake.silver, run_date)
    return lake.silver.read()


def refine_day_flat(
    spark: SparkSession, sf_dir: str, run_date: str = "2025-03-05"
) -> DataFrame:
    """Refine one day of the flat layout into an empty silver layer, and return that layer."""
    lake = restore_lake(spark, sf_dir, "flat")
    refine.refine_day(lake.flat, lake.silver, run_date)
    return lake.silver.read()


def overwrite_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine all raw days into the existing silver layer, overwriting only the matching partitions."""
    lake = restore_lake(spark, sf_dir, "raw", "silver")
    refine.refine_days([lake.raw], lake.silver, lake.raw.days())
    return lake.silver.read()


def refine_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine all days with strict validation, and reconcile raw rows as rejected, duplicate or written to silver."""
    lake = restore_lake(spark, sf_dir, "raw")
    quarantine = refine.open_quarantine(lake.root / "quarantine")
    return refine.refine_strictly(lake.raw, lake.silver, quarantine, lake.raw.days())


def salvage_rejected_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine with strict validation, then reprocess the quarantine into silver. Return the recovered trips."""
    lake = restore_lake(spark, sf_dir, "raw")
    quarantine = refine.open_quarantine(lake.root / "quarantine")
    refine.refine_strictly(lake.raw, lake.silver, quarantine, lake.raw.days())
    return refine.reprocess_quarantine(quarantine, lake.silver, quarantine.days())


def refine_evolved_schema(
    spark: SparkSession, sf_dir: str, widened_on: str = "2025-03-17"
) -> DataFrame:
    """Refine with the payment fields from ``widened_on`` onward, and read all days with the evolved schema."""
    lake = restore_lake(spark, sf_dir, "raw")
    evolved_silver = ParquetLayer(lake.silver.folder, TRIP_WITH_PAYMENT_SCHEMA)
    refine.refine_days(
        [lake.raw], lake.silver, [day for day in lake.raw.days() if day < widened_on]
    )
    refine.refine_days([lake.raw], evolved_silver, lake.raw.days(first=widened_on))
    return evolved_silver.read()


def catch_up_stale_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver partitions that are out of sync with raw. Return each day's differences and final row count."""
    lake = restore_lake(spark, sf_dir, "raw", "silver")
    return lake.silver.with_row_counts(
        catch_up_silver([lake.raw], lake.silver), "rows_after"
    )
