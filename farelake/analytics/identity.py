"""Ride entity resolution: track corrections under one key and link duplicates resent under different keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from farelake.functions.clock import MINUTE, time_slot, within_seconds
from farelake.functions.fares import has_pickup_time
from farelake.functions.geo import COORDINATES, has_usable_endpoints
from farelake.operators.frames import run_concurrently
from farelake.operators.graphs import connected_components
from farelake.operators.ordered import collapse_runs
from farelake.operators.payloads import decode_messages
from farelake.schemas import TRIP_FIELDS
from farelake.workspace import materialize

# Keys with more rows than this are treated as placeholders shared by many meters.
MAX_ROWS_PER_KEY = 20
SAME_RIDE_SECONDS = MINUTE

_LOG_ORDER = ["msg_time", "partition_id", "msg_offset"]


def version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per key: one version and validity interval per run of identical trips."""
    keyed_trips = decode_messages(messages, _LOG_ORDER).filter(isnotnull("key"))
    return collapse_runs(
        keyed_trips, "key", _LOG_ORDER, TRIP_FIELDS[1:]
    ).withColumnsRenamed(
        {
            "run": "version",
            "length": "messages",
            "starts": "valid_from",
            "ends": "valid_to",
        }
    )


def key_groups(trips: DataFrame) -> DataFrame:
    """Return each key linked to another by ``same_ride_edges``, with its component's minimum key and size."""
    components = materialize(connected_components(same_ride_edges(trips)))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_key"), count("*").alias("group_size")
    )
    return components.join(materialize(groups), "component").select(
        col("node").alias("key"), "group_key", "group_size"
    )


def same_ride_edges(trips: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` linking the keys of trips with identical endpoints at most a minute apart.

    Enumerating all pairs would be quadratic, and only connectivity matters. Instead, the earliest
    trip per route and one-minute slot is the anchor. Each trip links to its own slot's anchor,
    and to the next slot's if it is within a minute, giving at most two edges per trip.
    """
    pickup_slot = time_slot("pickup_datetime", SAME_RIDE_SECONDS)
    slots = explode(array(pickup_slot, pickup_slot + 1))
    candidates = _candidate_rides(trips).withColumn("slot", slots)
    anchors = materialize(
        candidates.groupBy(*COORDINATES, "slot")
        .agg(
            F.min(
                when(col("slot") == pickup_slot, struct("pickup_datetime", "key"))
            ).alias("anchor"),
            (F.min("key") != F.max("key")).alias("has_several_keys"),
        )
        .filter(col("has_several_keys") & isnotnull("anchor"))
    )
    return (
        candidates.join(anchors, [*COORDINATES, "slot"])
        .filter(
            within_seconds(
                "pickup_datetime", "anchor.pickup_datetime", SAME_RIDE_SECONDS
            )
        )
        .select(col("key").alias("a"), col("anchor.key").alias("b"))
    )


def _candidate_rides(trips: DataFrame) -> DataFrame:
    """Return trips with a pickup time, a non-placeholder key and an exactly repeated route. Few routes repeat."""
    keyed_trips = trips.filter(isnotnull("key"))
    rides = keyed_trips.filter(has_pickup_time() & has_usable_endpoints()).withColumn(
        "route", xxhash64(*COORDINATES)
    )
    placeholder_keys, repeated_routes = run_concurrently(
        trips.sparkSession,
        lambda: materialize(
            keyed_trips.groupBy("key").count().filter(col("count") > MAX_ROWS_PER_KEY)
        ),
        lambda: materialize(rides.groupBy("route").count().filter(col("count") > 1)),
    )
    candidates = rides.join(repeated_routes, "route", "left_semi").join(
        placeholder_keys, "key", "left_anti"
    )
    return materialize(candidates.select("key", "pickup_datetime", *COORDINATES))
