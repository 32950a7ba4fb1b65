"""Detection and correction of points with swapped longitude and latitude.

No map is needed: a point is flagged if swapping its coordinates puts it in a much denser one-degree grid
square (its mirror square). Each square is compared only with its mirror, so this works for any number of cities.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from farelake.functions.geo import DROPOFF, PICKUP, Point, pack_cell
from farelake.workspace import materialize

# Squares with fewer usable points than this are treated as noise and are never a correction target.
MIN_SQUARE_POINTS = 10

# Minimum ratio of the mirror square's point count to that of the point's own square.
MIRROR_FACTOR = 10

_ENDPOINTS = {"pickup": PICKUP, "dropoff": DROPOFF}


def unswap_points(trips: DataFrame) -> DataFrame:
    """Correct swapped coordinates and add the ``pickup_swapped`` and ``dropoff_swapped`` flags to every trip."""
    dominant_squares = broadcast(materialize(_find_dominant_squares(trips)))
    for name, point in _ENDPOINTS.items():
        flag_column = f"{name}_swapped"
        joined = trips.withColumn("_square", _square_id(_swap_coordinates(point))).join(
            dominant_squares, "_square", "left"
        )
        trips = joined.withColumn(flag_column, isnotnull("_points")).drop(
            "_square", "_points"
        )
        longitude = col(point.longitude)
        latitude = col(point.latitude)
        trips = trips.withColumns(
            {
                point.longitude: when(col(flag_column), latitude).otherwise(longitude),
                point.latitude: when(col(flag_column), longitude).otherwise(latitude),
            }
        )
    return trips


def _find_dominant_squares(trips: DataFrame) -> DataFrame:
    """Return squares much denser than their mirror. The result is bounded by the globe's roughly 65,000 squares."""
    endpoints = array(
        *(
            when(point.usable(), struct(*point.cell("square", 1)))
            for point in _ENDPOINTS.values()
        )
    )
    x = col("square_x")
    y = col("square_y")
    point_count = col("count")
    counts = materialize(
        trips.select(inline(endpoints)).filter(x.isNotNull()).groupBy(x, y).count()
    )
    with_mirror_counts = counts.join(
        counts.toDF("square_y", "square_x", "mirror_points"),
        ["square_x", "square_y"],
        "left",
    )
    is_dominant = point_count >= greatest(
        col("mirror_points") * MIRROR_FACTOR, lit(MIN_SQUARE_POINTS)
    )
    return with_mirror_counts.filter(is_dominant).select(
        pack_cell(x, y).alias("_square"), point_count.alias("_points")
    )


def _swap_coordinates(point: Point) -> Point:
    return Point(longitude=point.latitude, latitude=point.longitude)


def _square_id(point: Point) -> Column:
    return when(point.usable(), pack_cell(*point.cell("square", 1)))
