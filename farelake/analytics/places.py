"""Spatial analysis of pickups and dropoffs on a grid of cells (0.01 degrees) or street blocks (0.001 degrees).

Trips are pre-aggregated by cell or route, so a busy station is a single row in later steps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from farelake.functions.clock import utc_hour
from farelake.functions.fares import has_pickup_time, paid_fare
from farelake.functions.geo import (
    BLOCKS_PER_DEGREE,
    DROPOFF,
    PICKUP,
    has_usable_endpoints,
    pack_cell,
    route_cells,
    unpack_cell,
)
from farelake.operators.graphs import connected_components, page_rank
from farelake.operators.kmeans import k_means
from farelake.workspace import materialize

# Adjacency is symmetric, so only four of a block's eight neighbours need checking.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def busiest_cells(trips: DataFrame, places: int = 10) -> DataFrame:
    """Return the top cells by pickup count for each hour of the day, with their share of that hour's pickups."""
    counts = (
        trips.filter(has_pickup_time() & PICKUP.usable())
        .groupBy(utc_hour("pickup_datetime").alias("hour"), *PICKUP.cell("cell"))
        .agg(F.count("*").alias("pickups"))
    )
    # Computing totals outside the window lets Spark apply the top-N limit per task before the shuffle.
    totals = counts.groupBy("hour").agg(F.sum("pickups").alias("total"))
    rank_window = Window.partitionBy("hour").orderBy(
        desc("pickups"), "cell_x", "cell_y"
    )
    return (
        counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(broadcast(totals), "hour")  # Safe to broadcast: at most 24 rows.
        .select(
            "hour",
            "place",
            "cell_x",
            "cell_y",
            "pickups",
            (col("pickups") / col("total")).alias("share"),
        )
    )


def origin_destination(trips: DataFrame) -> DataFrame:
    """Return each route's trip count, mean paid fare, share of its origin's trips, and reverse trip count."""
    routes = materialize(
        trips.filter(has_usable_endpoints())
        .groupBy(*route_cells())
        .agg(F.count("*").alias("trips"), avg(paid_fare()).alias("avg_fare"))
    )
    # A window by origin would be skewed, as a station has routes to almost every cell. A cell pair has at most two.
    origin_totals = materialize(
        routes.groupBy("from_x", "from_y").agg(F.sum("trips").alias("departures"))
    )
    origin = pack_cell(col("from_x"), col("from_y"))
    destination = pack_cell(col("to_x"), col("to_y"))
    pair_total = F.sum("trips").over(
        Window.partitionBy(least(origin, destination), greatest(origin, destination))
    )
    return routes.join(origin_totals, ["from_x", "from_y"]).select(
        *routes.columns,
        (col("trips") / col("departures")).alias("origin_share"),
        when(origin == destination, col("trips"))
        .otherwise(pair_total - col("trips"))
        .alias("return_trips"),
    )


def imbalance(trips: DataFrame) -> DataFrame:
    """Return pickups, dropoffs, net inflow and its running total since midnight, per cell and pickup hour."""
    endpoints = array(
        struct(*PICKUP.cell("cell"), lit(True).alias("is_pickup")),
        struct(*DROPOFF.cell("cell"), lit(False).alias("is_pickup")),
    )
    return (
        trips.filter(has_pickup_time() & has_usable_endpoints())
        .select(utc_hour("pickup_datetime").alias("hour"), inline(endpoints))
        .groupBy("cell_x", "cell_y", "hour")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net", col("dropoffs") - col("pickups"))
        .withColumn(
            "running_net",
            F.sum("net").over(Window.partitionBy("cell_x", "cell_y").orderBy("hour")),
        )
    )


def hotspots(trips: DataFrame, count: int = 20, iterations: int = 10) -> DataFrame:
    """Cluster pickup locations with k-means, initialized from the centroids of the busiest cells."""
    points = trips.filter(PICKUP.usable()).select(
        col(PICKUP.longitude).alias("x"),
        col(PICKUP.latitude).alias("y"),
        *PICKUP.cell("cell"),
    )
    cells = points.groupBy("cell_x", "cell_y").agg(
        F.count("*").alias("pickups"), avg("x").alias("x"), avg("y").alias("y")
    )
    initial_centroids = [
        (cell.x, cell.y)
        for cell in cells.orderBy(desc("pickups"), "cell_x", "cell_y").take(count)
    ]
    return k_means(points, initial_centroids, iterations).toDF(
        "hotspot", "longitude", "latitude", "pickups"
    )


def demand_regions(trips: DataFrame) -> DataFrame:
    """Return each block with above-average pickups, labelled with its connected region of adjacent busy blocks."""
    by_block = trips.filter(PICKUP.usable()).groupBy(
        *PICKUP.cell("block", BLOCKS_PER_DEGREE)
    )
    blocks = materialize(by_block.agg(F.count("*").alias("pickups")))
    mean_pickups = blocks.agg(avg("pickups")).first()[0]
    busy_blocks = blocks.filter(col("pickups") > lit(mean_pickups))

    x, y = col("block_x"), col("block_y")
    neighbours = array(
        *(
            struct((x + dx).alias("block_x"), (y + dy).alias("block_y"))
            for dx, dy in _NEIGHBOUR_OFFSETS
        )
    )
    adjacent = busy_blocks.select(_tile_id().alias("a"), inline(neighbours)).join(
        busy_blocks, ["block_x", "block_y"], "left_semi"
    )
    components = connected_components(adjacent.select("a", _tile_id().alias("b")))

    with_components = busy_blocks.withColumn("node", _tile_id()).join(
        components, "node", "left"
    )
    labelled = materialize(
        with_components.select(
            *busy_blocks.columns, coalesce("component", "node").alias("region")
        )
    )
    regions = labelled.groupBy("region").agg(
        *unpack_cell(F.min(pack_cell(x, y)), "region"),
        F.count("*").alias("region_blocks"),
        F.sum("pickups").alias("region_pickups"),
    )
    return labelled.join(materialize(regions), "region").drop("region")


def flow_rank(trips: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each cell's PageRank, treating every trip as an edge from pickup to dropoff."""
    edges = (
        trips.filter(has_usable_endpoints())
        .groupBy(
            pack_cell(*PICKUP.cell("from")).alias("source"),
            pack_cell(*DROPOFF.cell("to")).alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations).select(
        *unpack_cell(col("node"), "cell"),
        "score",
        col("weight_in").alias("trips_in"),
        col("weight_out").alias("trips_out"),
    )


def _tile_id() -> Column:
    """Return the ID of a block's 2x2 tile. All blocks in a tile are adjacent, so they can share a graph node."""
    return pack_cell(shiftright("block_x", 1), shiftright("block_y", 1))
