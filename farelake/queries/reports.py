"""Reports over a snapshot's topic, raw and silver tables."""

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import (
    identity,
    operations,
    places,
    quality,
    revenue,
    swaps,
    tariffs,
)
from farelake.operators import offsets
from farelake.sources.snapshot import Snapshot


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report consumer lag per partition: pending messages, pending bytes and the oldest pending message."""
    snapshot = Snapshot(spark, sf_dir)
    return offsets.lag_per_partition(
        snapshot.messages.read(), snapshot.saved_offsets.read()
    )


def offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find offset ranges missing from the topic to detect data loss."""
    return offsets.missing_offsets(Snapshot(spark, sf_dir).messages.read())


def landing_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the latency between publishing and ingesting messages, per day and partition."""
    snapshot = Snapshot(spark, sf_dir)
    return operations.landing_delays(
        snapshot.messages.read(), snapshot.saved_offsets.read()
    )


def retried_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find requests that resent an earlier body and therefore published duplicate trips."""
    return operations.retries(Snapshot(spark, sf_dir).requests.read())


def daily_volume_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each calendar day's silver row count with its baseline to detect outages and duplicate loads."""
    return operations.daily_volumes(Snapshot(spark, sf_dir).trips.read())


def fix_swapped_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all silver trips, correcting longitude and latitude where a meter swapped them."""
    return swaps.unswap_points(Snapshot(spark, sf_dir).trips.read())


def key_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the version history of each trip key on the topic, with a validity interval per version."""
    return identity.version_history(Snapshot(spark, sf_dir).messages.read())


def payload_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in payloads, including those the schema drops."""
    return quality.schema_drift(Snapshot(spark, sf_dir).payloads.read())


def silver_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls, distinct values and ranges per column and day to detect bad loads."""
    return quality.column_profile(Snapshot(spark, sf_dir).trips.read())


def arrival_delay_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the delay in days from pickup to ingestion, showing how long a day's data stays incomplete."""
    return quality.arrival_delays(Snapshot(spark, sf_dir).trips.read())


def trip_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the keys under which the same trip was sent multiple times."""
    return identity.key_groups(Snapshot(spark, sf_dir).trips.read())


def revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily revenue with its rolling seven-day total, running total and week-over-week ratio."""
    return revenue.daily_trend(Snapshot(spark, sf_dir).trips.read())


def demand_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trips and revenue by weekday, hour and passenger count, with all subtotals."""
    return revenue.demand_subtotals(Snapshot(spark, sf_dir).trips.read())


def fare_by_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean, exact median and upper-end fares per one-kilometre distance bucket."""
    return tariffs.fares_by_band(Snapshot(spark, sf_dir).trips.read())


def fare_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their distance, for review by the billing team."""
    return tariffs.outlying_fares(Snapshot(spark, sf_dir).trips.read())


def fare_tariff_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the effective base fare and price per kilometre for each hour of the day."""
    return tariffs.hourly_tariffs(Snapshot(spark, sf_dir).trips.read())


def top_pickup_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten busiest pickup cells for each hour of the day."""
    return places.busiest_cells(Snapshot(spark, sf_dir).trips.read())


def route_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the origin-destination matrix between cells, with mean fares and return traffic."""
    return places.origin_destination(Snapshot(spark, sf_dir).trips.read())


def cell_imbalance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the surplus or shortage of taxis by cell and hour."""
    return places.imbalance(Snapshot(spark, sf_dir).trips.read())


def pickup_hotspots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find twenty centres of pickup demand, e.g. as candidate locations for taxi stands."""
    return places.hotspots(Snapshot(spark, sf_dir).trips.read())


def busy_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge high-demand street blocks into contiguous regions of arbitrary shape."""
    return places.demand_regions(Snapshot(spark, sf_dir).trips.read())


def cell_flow_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank cells by how likely a taxi is to end up there when following trip flows."""
    return places.flow_rank(Snapshot(spark, sf_dir).trips.read())
