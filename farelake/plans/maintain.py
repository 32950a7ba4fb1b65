"""Run all lake maintenance tasks in a single job."""

from pyspark.sql import DataFrame

from farelake.plans.archive import archive_days
from farelake.plans.catch_up import catch_up_gold
from farelake.plans.refresh import refresh_changed_days
from farelake.plans.repair import repair_raw
from farelake.plans.upkeep import purge_keys, get_tombstone_keys
from farelake.sources.lake import Lake
from farelake.sources.topics import MessageSource
from farelake.streaming.landing import start_landing_from_offsets
from farelake.streaming.running import AVAILABLE_NOW


def run_maintenance(
    lake: Lake, topic: MessageSource, saved_offsets: DataFrame, archive_before: str
) -> None:
    """Bring a lake up to date after its consumer has stopped at ``saved_offsets``.

    Purges withdrawn trips, archives old raw partitions, and ingests both lost and unconsumed messages.
    Then rebuilds the silver partitions whose payloads changed and syncs gold with silver. Every step is
    idempotent, so the job can be rerun after any failure.
    """
    purge_keys(lake.silver, get_tombstone_keys(topic.read()))
    archive_days(
        lake.raw, lake.archive, [day for day in lake.raw.days() if day < archive_before]
    )
    repair_raw(topic.read(), saved_offsets, lake.raw, lake.archive)
    start_landing_from_offsets(
        topic.stream(), saved_offsets, lake.raw, "msg_time", AVAILABLE_NOW
    ).awaitTermination()
    refresh_changed_days(lake)
    catch_up_gold(lake.silver, lake.gold)
    lake.gold.drop(
        lake.gold.entries(sorted(set(lake.gold.days()).difference(lake.silver.days())))
    )
