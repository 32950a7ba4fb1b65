"""Row-level business rules for trips, shared by the gold tables, reports and models."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, least, lit, when

from farelake.functions.geo import DROPOFF, PICKUP

LAST_BAND_KM = 30


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so the upper bound excludes both."""
    return (value > -math.inf) & (value < math.inf)


def has_pickup_time() -> Column:
    return col("pickup_datetime").isNotNull()


def is_paid() -> Column:
    """Check whether the fare is finite and positive. The result is null for a null fare."""
    fare = col("fare_amount")
    return (fare > 0.0) & (fare < math.inf)


def paid_fare() -> Column:
    """Return the fare if it is finite and positive, otherwise null so that aggregations ignore it."""
    return when(is_paid(), col("fare_amount"))


def revenue() -> Column:
    """Return an aggregate expression that sums paid fares, defaulting to 0 if there are none."""
    return coalesce(F.sum(paid_fare()), lit(0.0))


def distance_band(km: Column) -> Column:
    """Bucket distances into 1 km bands, capped at ``LAST_BAND_KM``."""
    return least(floor(km), lit(LAST_BAND_KM)).cast("int")


def trip_rejection_reason() -> Column:
    """Return the reason code of the first validation rule a trip fails, or null if it is valid."""
    return (
        when(~has_pickup_time(), "no_time")
        .when(paid_fare().isNull(), "bad_fare")
        .when(~PICKUP.usable(), "bad_pickup")
        .when(~DROPOFF.usable(), "bad_dropoff")
        .when(coalesce("passenger_count", lit(0)) < 1, "bad_passengers")
    )
