"""Jobs that run several lake stages in sequence. Each stage reads the previous stage's persisted output."""

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from farelake.errors import MissingDay, RefreshStopped
from farelake.plans.promote import promote_days
from farelake.plans.publish import publish_requests, publish_table
from farelake.plans.refine import refine_day, refine_days
from farelake.sources.folders import Folder
from farelake.sources.lake import Lake
from farelake.sources.topics import Topic
from farelake.streaming.landing import start_landing
from farelake.streaming.running import AVAILABLE_NOW

log = logging.getLogger(__name__)


def refresh_day(
    lake: Lake, run_date: str, should_stop: Callable[[], bool] = lambda: False
) -> None:
    """Run the daily refresh: rebuild one date partition of silver from raw, then of gold from silver.

    ``should_stop`` is checked between the two steps, where it is safe to shut down. Both steps
    overwrite their partition, so the run is idempotent and can be retried after any failure or stop.
    """
    versions = _compute_raw_versions(lake, [run_date])
    refine_day(lake.raw_layers(), lake.silver, run_date)
    if should_stop():
        raise RefreshStopped(f"stopped before promoting {run_date}")
    _promote_and_record_versions(lake, versions)


def try_refresh_day(
    lake: Lake, run_date: str, should_stop: Callable[[], bool] = lambda: False
) -> str:
    """Run ``refresh_day`` in a multi-day job. Return ok, stopped, or failed if the raw partition is missing."""
    try:
        refresh_day(lake, run_date, should_stop)
    except (MissingDay, RefreshStopped) as error:
        log.warning("%s", error)
        return "failed" if isinstance(error, MissingDay) else "stopped"
    return "ok"


def backfill(
    lake: Lake, first: str | None = None, last: str | None = None
) -> list[str]:
    """Rebuild silver and gold from all raw layers for a date range (all dates by default).

    Runs one job per layer for the whole range and skips days missing from raw. Returns the rebuilt days.
    """
    days = sorted({day for raw in lake.raw_layers() for day in raw.days(first, last)})
    return _rebuild_days(lake, _compute_raw_versions(lake, days))


def refresh_changed_days(lake: Lake) -> list[str]:
    """Like ``backfill``, but only for days whose raw files have changed since their last refresh."""
    versions = _compute_raw_versions(lake, None).items()
    return _rebuild_days(
        lake,
        {
            day: version
            for day, version in versions
            if _version_marker(lake, day).read_lines() != [version]
        },
    )


def ingest_requests(requests: DataFrame, topic: Topic, lake: Lake) -> None:
    """Run the pipeline end to end: publish the requests, land the topic, then call ``refresh_changed_days``.

    Any other pending data in the topic or in raw also reaches gold, without reprocessing
    the lake's full history.
    """
    publish_requests(requests, topic)
    _ingest_topic(topic, lake)


def ingest_table(
    records: DataFrame,
    topic: Topic,
    lake: Lake,
    key_field: str,
    clock: str | None = None,
) -> None:
    """Like ``ingest_requests``, but for typed rows in the lake's schema. Unpublishable rows go to ``rejects``."""
    publish_table(
        records, topic, lake.root / "rejects", lake.silver.schema, key_field, clock
    )
    _ingest_topic(topic, lake)


def _ingest_topic(topic: Topic, lake: Lake) -> None:
    start_landing(
        topic.stream(), lake.raw, clock="msg_time", trigger=AVAILABLE_NOW
    ).awaitTermination()
    refresh_changed_days(lake)


def _rebuild_days(lake: Lake, versions: Mapping[str, str]) -> list[str]:
    if versions:
        refine_days(lake.raw_layers(), lake.silver, list(versions))
        _promote_and_record_versions(lake, versions)
    return list(versions)


def _promote_and_record_versions(lake: Lake, versions: Mapping[str, str]) -> None:
    """Promote newly refined days, whose files are already well sized, and record their raw versions."""
    promote_days(lake.silver, lake.gold, list(versions), gather=False)
    for day, version in versions.items():
        _version_marker(lake, day).write_lines([version])


def _compute_raw_versions(lake: Lake, days: Sequence[str] | None) -> dict[str, str]:
    """Hash each day's raw file names. Call before reading the files, so any that land mid-run count as a change."""
    listings = [raw.entries(days) for raw in lake.raw_layers()]
    names_by_day = {
        day: [name for entries in listings for name in entries.get(day, ())]
        for day in sorted(set().union(*listings))
    }
    return {
        day: hashlib.sha256("/".join(names).encode()).hexdigest()
        for day, names in names_by_day.items()
    }


def _version_marker(lake: Lake, day: str) -> Folder:
    return lake.gold.folder / "_refreshed_from" / day
