"""Geospatial expressions for pickups and dropoffs: coordinate validation, grid cells and distance."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    shiftleft,
    shiftright,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0
CELLS_PER_DEGREE = 100
BLOCKS_PER_DEGREE = 1000


@dataclass(frozen=True)
class Point:
    """Names of the columns that hold a point's longitude and latitude in degrees."""

    longitude: str
    latitude: str

    def usable(self) -> Column:
        """Check that coordinates are in range and not (0, 0), which meters send without a GPS fix. Never null."""
        longitude = col(self.longitude)
        latitude = col(self.latitude)
        return (
            longitude.isNotNull()
            & latitude.isNotNull()
            & longitude.between(-180.0, 180.0)
            & latitude.between(-90.0, 90.0)
            & ((longitude != 0.0) | (latitude != 0.0))
        )

    def cell(
        self, prefix: str, cells_per_degree: int = CELLS_PER_DEGREE
    ) -> tuple[Column, Column]:
        """Return the grid cell of a valid point as the columns ``<prefix>_x`` and ``<prefix>_y``."""
        return (
            floor(col(self.longitude) * cells_per_degree)
            .cast("int")
            .alias(f"{prefix}_x"),
            floor(col(self.latitude) * cells_per_degree)
            .cast("int")
            .alias(f"{prefix}_y"),
        )


PICKUP = Point("pickup_longitude", "pickup_latitude")
DROPOFF = Point("dropoff_longitude", "dropoff_latitude")
COORDINATES = [PICKUP.longitude, PICKUP.latitude, DROPOFF.longitude, DROPOFF.latitude]
ROUTE_COLUMNS = ["from_x", "from_y", "to_x", "to_y"]


def has_usable_endpoints() -> Column:
    return PICKUP.usable() & DROPOFF.usable()


def route_cells() -> list[Column]:
    """Return the pickup and dropoff grid cells, aliased to the names in ``ROUTE_COLUMNS``."""
    return [*PICKUP.cell("from"), *DROPOFF.cell("to")]


def distance_km() -> Column:
    """Return the haversine distance from pickup to dropoff. Only meaningful if both points are valid."""
    from_longitude, from_latitude, to_longitude, to_latitude = (
        radians(name) for name in COORDINATES
    )
    latitude_term = sin((to_latitude - from_latitude) / 2) ** 2
    longitude_term = sin((to_longitude - from_longitude) / 2) ** 2
    haversine = latitude_term + cos(from_latitude) * cos(to_latitude) * longitude_term
    return asin(least(sqrt(haversine), lit(1.0))) * (2 * EARTH_RADIUS_KM)


def pack_cell(x: Column, y: Column) -> Column:
    """Pack a grid cell into a 64-bit ID that sorts by x, then by y."""
    return shiftleft(x.cast("long"), 32) + y + 2**31


def unpack_cell(cell_id: Column, prefix: str) -> tuple[Column, Column]:
    """Unpack an ID from ``pack_cell`` into the columns ``<prefix>_x`` and ``<prefix>_y``."""
    return (
        shiftright(cell_id, 32).cast("int").alias(f"{prefix}_x"),
        (cell_id.bitwiseAND(2**32 - 1) - 2**31).cast("int").alias(f"{prefix}_y"),
    )
