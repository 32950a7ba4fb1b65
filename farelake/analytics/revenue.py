"""Trip and revenue reports over time. Only paid fares (finite and positive) count as revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, try_divide, unix_date

from farelake.functions.clock import utc_date, utc_hour, utc_weekday
from farelake.functions.fares import has_pickup_time, is_paid, paid_fare, revenue


def daily_trend(trips: DataFrame) -> DataFrame:
    """Return revenue per pickup day, with its rolling 7-day sum, running total and week-over-week ratio."""
    daily_revenue = (
        trips.filter(has_pickup_time() & is_paid())
        .groupBy(utc_date("pickup_datetime").alias("pickup_day"))
        .agg(revenue().alias("revenue"))
    )
    date_window = Window.orderBy(
        unix_date("pickup_day")
    )  # An unpartitioned window is safe: one row per day.
    return daily_revenue.select(
        "pickup_day",
        "revenue",
        F.sum("revenue").over(date_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue").over(date_window).alias("running_revenue"),
        (
            col("revenue") / F.sum("revenue").over(date_window.rangeBetween(-7, -7))
        ).alias("week_ratio"),
    )


def demand_subtotals(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by weekday, hour and passenger count, and by every subset of the three.

    ``rolled_up`` is a bitmask of the omitted dimensions (4, 2 and 1 respectively). The cube expands its
    input eightfold, so it runs on pre-aggregated totals rather than individual trips.
    """
    base_totals = (
        trips.filter(has_pickup_time())
        .groupBy(
            utc_weekday("pickup_datetime").alias("weekday"),
            utc_hour("pickup_datetime").alias("hour"),
            "passenger_count",
        )
        .agg(
            count("*").alias("trips"),
            count(paid_fare()).alias("paid"),
            revenue().alias("revenue"),
        )
    )
    return (
        base_totals.cube("weekday", "hour", "passenger_count")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            try_divide(F.sum("revenue"), F.sum("paid")).alias("avg_fare"),
        )
        .select(
            "rolled_up",
            "weekday",
            "hour",
            "passenger_count",
            "trips",
            "revenue",
            "avg_fare",
        )
    )
