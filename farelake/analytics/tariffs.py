"""Fare analytics: statistics by distance band and route, and linear regression of fare on distance."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count,
    first,
    isnotnull,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from farelake.functions.clock import utc_hour
from farelake.functions.fares import distance_band, has_pickup_time, is_paid
from farelake.functions.geo import (
    ROUTE_COLUMNS,
    has_usable_endpoints,
    distance_km,
    route_cells,
)
from farelake.operators.frames import create_local_dataframe
from farelake.operators.ordered import compute_lower_medians, compute_quantiles
from farelake.sources.folders import Folder

# Trips above these thresholds are treated as metering errors and excluded from tariff estimates.
MAX_CITY_KM = 50
MAX_PLAUSIBLE_FARE = 250

OUTLIER_FACTOR = 4
MIN_ROUTE_TRIPS = 5

_LINE_SCHEMA = "base_fare double, per_km double"


def with_distance(trips: DataFrame) -> DataFrame:
    """Filter to trips with valid pickup and dropoff coordinates and add ``distance_km``."""
    return trips.filter(has_usable_endpoints()).withColumn("distance_km", distance_km())


def city_trips(trips: DataFrame) -> DataFrame:
    return with_distance(trips).filter(col("distance_km") <= MAX_CITY_KM)


def plausible_trips(trips: DataFrame) -> DataFrame:
    """Return city trips with a plausible fare, suitable for model training."""
    return city_trips(
        trips.filter(is_paid() & (col("fare_amount") <= MAX_PLAUSIBLE_FARE))
    )


def fares_by_band(trips: DataFrame) -> DataFrame:
    """Aggregate paid trips by 1 km distance band: count, mean distance and fare, and exact median and p90 fares."""
    banded_trips = _paid_trips_with_distance_band(trips)
    band_stats = banded_trips.groupBy("band_km").agg(
        count("*").alias("trips"),
        avg("distance_km").alias("avg_km"),
        avg("fare_amount").alias("avg_fare"),
    )
    quantiles = compute_quantiles(
        banded_trips, ["band_km"], "fare_amount", median_fare=0.5, p90_fare=0.9
    )
    return band_stats.join(quantiles.drop("size"), "band_km")


def outlying_fares(trips: DataFrame) -> DataFrame:
    """Return trips whose fare differs from their band's median by more than a factor of ``OUTLIER_FACTOR``."""
    banded_trips = _paid_trips_with_distance_band(trips)
    medians = compute_lower_medians(banded_trips, ["band_km"], "fare_amount").select(
        "band_km", col("median").alias("usual_fare")
    )
    fare = col("fare_amount")
    median_fare = col("usual_fare")
    direction = when(fare > median_fare * OUTLIER_FACTOR, "high").when(
        fare < median_fare / OUTLIER_FACTOR, "low"
    )
    return (
        banded_trips.join(
            broadcast(medians), "band_km"
        )  # Safe to broadcast: at most 31 bands.
        .select(
            "key",
            "pickup_datetime",
            "date",
            "fare_amount",
            "band_km",
            "usual_fare",
            direction.alias("side"),
        )
        .filter(isnotnull("side"))
    )


def median_route_fares(trips: DataFrame) -> DataFrame:
    """Return the exact lower median fare as ``usual_fare`` for routes with at least ``MIN_ROUTE_TRIPS`` paid trips."""
    route_fares = trips.filter(is_paid() & has_usable_endpoints()).select(
        *route_cells(), "fare_amount"
    )
    medians = compute_lower_medians(route_fares, ROUTE_COLUMNS, "fare_amount").filter(
        col("size") >= MIN_ROUTE_TRIPS
    )
    return medians.select(*ROUTE_COLUMNS, col("median").alias("usual_fare"))


def hourly_tariffs(trips: DataFrame) -> DataFrame:
    """Fit a least-squares regression of fare on distance for each UTC hour of the day, and compute its RMSE.

    A second pass computes the residuals and checks for a distance strictly between the minimum and
    maximum. Hours with fewer than three distinct distances get nulls, since the fit is not meaningful.
    """
    km = col("distance_km")
    training_trips = plausible_trips(trips.filter(has_pickup_time())).withColumn(
        "hour", utc_hour("pickup_datetime")
    )
    models = training_trips.groupBy("hour").agg(
        *_regression_coefficients(),
        F.min(km).alias("shortest"),
        F.max(km).alias("longest"),
    )

    residual = col("fare_amount") - col("base_fare") - col("per_km") * km
    aggs = {
        "base_fare": first("base_fare"),
        "per_km": first("per_km"),
        "rmse": sqrt(avg(residual**2)),
    }
    has_third_distance = bool_or((km > col("shortest")) & (km < col("longest")))
    return (
        training_trips.join(
            broadcast(models), "hour"
        )  # Safe to broadcast: at most 24 rows.
        .groupBy("hour")
        .agg(
            count("*").alias("trips"),
            *(when(has_third_distance, aggs[name]).alias(name) for name in aggs),
        )
    )


@dataclass(frozen=True)
class FareLine:
    """Linear model with a base fare and a per-kilometre rate. Both are None if there was too little data to fit."""

    base_fare: float | None
    per_km: float | None

    @classmethod
    def fit(cls, trips: DataFrame) -> FareLine:
        """Fit the model to ``plausible_trips`` using ordinary least squares."""
        return cls(*plausible_trips(trips).agg(*_regression_coefficients()).first())

    @classmethod
    def load(cls, folder: Folder) -> FareLine:
        return cls(*folder.spark.read.schema(_LINE_SCHEMA).parquet(folder.path).first())

    def save(self, folder: Folder) -> None:
        create_local_dataframe(
            folder.spark, [astuple(self)], _LINE_SCHEMA
        ).write.parquet(folder.path)

    def fare(self, km: Column) -> Column:
        return lit(self.base_fare).cast("double") + lit(self.per_km).cast("double") * km


def _paid_trips_with_distance_band(trips: DataFrame) -> DataFrame:
    return with_distance(trips.filter(is_paid())).withColumn(
        "band_km", distance_band(col("distance_km"))
    )


def _regression_coefficients() -> list[Column]:
    can_fit = F.min("distance_km") < F.max("distance_km")
    return [
        when(can_fit, regr_intercept("fare_amount", "distance_km")).alias("base_fare"),
        when(can_fit, regr_slope("fare_amount", "distance_km")).alias("per_km"),
    ]
