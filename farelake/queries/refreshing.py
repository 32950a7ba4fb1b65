"""Queries that run multi-stage lake pipelines on a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from farelake.operators.frames import create_local_dataframe
from farelake.plans import refresh
from farelake.queries.restore import restore_lake
from farelake.schemas import build_schema
from farelake.sources.lake import Lake
from farelake.sources.snapshot import Snapshot
from farelake.sources.topics import FolderTopic
from farelake.streaming.landing import start_landing
from farelake.streaming.running import AVAILABLE_NOW
from farelake.workspace import create_workspace

# ts is stored without a time zone. Reading it as TimestampType treats it as UTC in any session time zone.
EVENT_SCHEMA = build_schema(
    event_id=LongType(),
    ts=TimestampType(),
    user_id=LongType(),
    event_type=StringType(),
    value=DoubleType(),
    props=StringType(),
)

# One entry per attempt: the run date, and whether to request a stop between the silver and gold steps.
RECOVERY_SCENARIO = (
    ("2025-03-03", False),
    ("2025-03-04", False),
    ("2025-03-05", True),
    ("2025-03-05", False),
    ("2025-03-06", False),
)


def daily_refresh(
    spark: SparkSession, sf_dir: str, run_date: str = "2025-03-05"
) -> DataFrame:
    """Refresh one day in a lake with all three layers already populated, and return the full gold layer."""
    lake = restore_lake(spark, sf_dir, "raw", "silver", "gold")
    refresh.refresh_day(lake, run_date)
    return lake.gold.read()


def refresh_landed_day(
    spark: SparkSession, sf_dir: str, run_date: str = "2025-03-27"
) -> DataFrame:
    """Stream the topic into raw and refresh one day, as in production. Return gold."""
    lake = Lake(create_workspace(spark))
    start_landing(
        Snapshot(spark, sf_dir).messages.stream(), lake.raw, "msg_time", AVAILABLE_NOW
    ).awaitTermination()
    refresh.refresh_day(lake, run_date)
    return lake.gold.read()


def daily_refresh_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``RECOVERY_SCENARIO``. Return the status and the silver and gold row counts after each attempt."""
    lake = restore_lake(spark, sf_dir, "raw")
    attempts = []
    for attempt, (run_date, stop_requested) in enumerate(RECOVERY_SCENARIO, 1):
        status = refresh.try_refresh_day(
            lake,
            run_date,
            should_stop=lambda stop_requested=stop_requested: stop_requested,
        )
        attempts.append(
            (
                attempt,
                run_date,
                status,
                lake.silver.read().count(),
                lake.gold.read().count(),
            )
        )
    return create_local_dataframe(
        spark,
        attempts,
        "attempt int, run_date string, status string, silver_rows long, gold_rows long",
    )


def backfill_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill silver and gold for all days from both raw layouts in one run, and return gold."""
    lake = restore_lake(spark, sf_dir, "raw", "flat")
    refresh.backfill(lake)
    return lake.gold.read()


def ingest_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the requests into an empty lake through the topic, raw and silver stages, and return gold."""
    lake = Lake(create_workspace(spark))
    refresh.ingest_requests(
        Snapshot(spark, sf_dir).requests.read(), FolderTopic(lake.root / "topic"), lake
    )
    return lake.gold.read()


def events_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the events table, which has a different schema, through the same pipeline, and return gold."""
    lake = Lake(create_workspace(spark), EVENT_SCHEMA)
    events = Snapshot(spark, sf_dir).table("events", EVENT_SCHEMA).read()
    refresh.ingest_table(
        events,
        FolderTopic(lake.root / "topic", "events"),
        lake,
        key_field="event_id",
        clock="ts",
    )
    return lake.gold.read()
