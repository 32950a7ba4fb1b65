"""Week-ahead pickup forecasts per grid cell and hour."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
)

from farelake.functions.clock import HOUR, time_slot
from farelake.functions.geo import PICKUP
from farelake.workspace import materialize

WEEK_HOURS = 7 * 24
MIN_HISTORY_PICKUPS = 5

# Prior strength: the pickup count at which a cell's history and the citywide prior have equal weight.
PRIOR_PICKUPS = 200

_CELL_COLUMNS = ["cell_x", "cell_y"]


def forecast_week(
    trips: DataFrame, first_day: str, history_weeks: int = 5
) -> DataFrame:
    """Return hourly ``forecast``, ``last_week`` and ``actual`` pickups per cell for the week from ``first_day``.

    The forecast uses only the weeks before ``first_day``. Each cell's mean weekly pickups are distributed
    by hour of day, then by day of week within each hour. Most cells are too sparse to show a pattern,
    so both distributions are smoothed towards the citywide ones, more strongly for lower counts.
    """
    first_hour = (date.fromisoformat(first_day) - date(1970, 1, 1)).days * 24
    counts = materialize(_hour_of_week_counts(trips, first_hour, history_weeks))
    cell_totals = (
        counts.groupBy(*_CELL_COLUMNS)
        .agg(F.sum("history").alias("total"))
        .filter(col("total") >= MIN_HISTORY_PICKUPS)
    )
    city_totals = counts.groupBy("hour").agg(F.sum("history").alias("city"))
    grid = (
        cell_totals.withColumn("hour", explode(sequence(lit(0), lit(WEEK_HOURS - 1))))
        .join(counts, [*_CELL_COLUMNS, "hour"], "left")
        .join(
            broadcast(city_totals), "hour", "left"
        )  # Safe to broadcast: at most 168 rows.
        .fillna(0)
        .withColumn(
            "city", col("city") + 1
        )  # Add-one smoothing avoids zero probabilities.
    )

    cell_window = Window.partitionBy(*_CELL_COLUMNS)
    hour_window = Window.partitionBy(*_CELL_COLUMNS, col("hour") % 24)
    cell_hour_total = F.sum("history").over(hour_window)
    city_hour_total = F.sum("city").over(hour_window)
    hour_share = _smoothed_share(
        cell_hour_total, col("total"), city_hour_total / F.sum("city").over(cell_window)
    )
    day_share = _smoothed_share(
        col("history"), cell_hour_total, col("city") / city_hour_total
    )
    return grid.repartition(*_CELL_COLUMNS).select(
        *_CELL_COLUMNS,
        timestamp_seconds((col("hour").cast("long") + first_hour) * HOUR).alias(
            "hour_start"
        ),
        "actual",
        "last_week",
        (col("total") / history_weeks * hour_share * day_share).alias("forecast"),
    )


def _hour_of_week_counts(
    trips: DataFrame, first_hour: int, history_weeks: int
) -> DataFrame:
    start_time = timestamp_seconds(
        lit((first_hour - history_weeks * WEEK_HOURS) * HOUR)
    )
    end_time = timestamp_seconds(lit((first_hour + WEEK_HOURS) * HOUR))
    pickup_time = col("pickup_datetime")
    hours_ahead = time_slot(pickup_time, HOUR) - first_hour
    return (
        trips.filter(
            (pickup_time >= start_time) & (pickup_time < end_time) & PICKUP.usable()
        )
        .groupBy(
            *PICKUP.cell("cell"),
            pmod(hours_ahead, WEEK_HOURS).cast("int").alias("hour"),
        )
        .agg(
            count_if(hours_ahead < 0).alias("history"),
            count_if(hours_ahead.between(-WEEK_HOURS, -1)).alias("last_week"),
            count_if(hours_ahead >= 0).alias("actual"),
        )
    )


def _smoothed_share(count: Column, total: Column, prior_share: Column) -> Column:
    """Return ``count / total`` smoothed towards ``prior_share`` (the Dirichlet posterior mean)."""
    return (count + prior_share * PRIOR_PICKUPS) / (total + PRIOR_PICKUPS)
