"""Score live trips against baselines derived from silver. Both jobs are stateless and append exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, LongType

from farelake.analytics.tariffs import FareLine, city_trips
from farelake.functions.fares import is_paid
from farelake.functions.geo import ROUTE_COLUMNS, has_usable_endpoints, route_cells
from farelake.operators.joins import lookup_join
from farelake.operators.payloads import decode_messages
from farelake.schemas import build_schema
from farelake.sources.folders import Folder
from farelake.streaming.running import EVERY_TEN_SECONDS, Trigger, start_appending

ALERT_FACTOR = 2

_POSITION_SCHEMA = build_schema(partition_id=LongType(), msg_offset=LongType())
CHECKED_TRIP_SCHEMA = build_schema(
    _POSITION_SCHEMA,
    fare_amount=DoubleType(),
    usual_fare=DoubleType(),
    is_alert=BooleanType(),
)
SCORED_TRIP_SCHEMA = build_schema(
    _POSITION_SCHEMA,
    distance_km=DoubleType(),
    fare_amount=DoubleType(),
    expected_fare=DoubleType(),
)


def start_fare_alerts(
    messages: DataFrame,
    median_fares: DataFrame,
    output: Folder,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Flag paid trips whose fare exceeds ``ALERT_FACTOR`` times their route's median fare.

    ``median_fares`` is re-evaluated for every micro-batch, so pass a materialized copy of ``median_route_fares``.
    """
    trips = decode_messages(messages, _POSITION_SCHEMA.names).filter(
        is_paid() & has_usable_endpoints()
    )
    enriched_trips = lookup_join(
        trips.select("*", *route_cells()),
        median_fares,
        ROUTE_COLUMNS,
        "msg_offset",
        "left",
    )
    is_alert = coalesce(
        col("fare_amount") > col("usual_fare") * ALERT_FACTOR, lit(False)
    )
    return start_appending(
        enriched_trips.withColumn("is_alert", is_alert).select(
            *CHECKED_TRIP_SCHEMA.names
        ),
        output,
        trigger,
    )


def start_fare_scoring(
    messages: DataFrame,
    model_dir: Folder,
    output: Folder,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Predict the fare of every trip within the city using a saved ``FareLine``, regardless of actual fare."""
    expected_fare = FareLine.load(model_dir).fare(col("distance_km"))
    scored_trips = city_trips(
        decode_messages(messages, _POSITION_SCHEMA.names)
    ).withColumn("expected_fare", expected_fare)
    return start_appending(
        scored_trips.select(*SCORED_TRIP_SCHEMA.names), output, trigger
    )
