"""Maintenance commands for repairing, reconciling, compacting and archiving layers."""

import logging
from argparse import Namespace

from pyspark.sql import SparkSession

from farelake.cli import options
from farelake.cli.options import command, option, path
from farelake.operators.payloads import decode
from farelake.plans import archive, merge, refine, repair, upkeep
from farelake.plans.catch_up import catch_up_gold, catch_up_silver
from farelake.plans.changes import write_change_feed
from farelake.plans.maintain import run_maintenance
from farelake.sources.folders import Folder
from farelake.sources.raw import RawLayer

log = logging.getLogger(__name__)

_LAYER = path("--layer", "a silver or gold layer")


@command(
    "maintain",
    options.LAKE,
    options.TOPIC,
    options.SAVED_OFFSETS,
    option(
        "--archive-before",
        "the first day that stays in raw",
        type=options.day,
        required=True,
        metavar="DAY",
    ),
    options.SCHEMA,
)
def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Bring a lake up to date after its consumer has stopped: purge, archive, repair, land, refine and promote."""
    topic = options.get_topic(spark, args)
    saved_offsets = options.saved_offsets_of(spark, args)
    run_maintenance(
        options.get_lake(spark, args), topic, saved_offsets, args.archive_before
    )


@command(
    "changes",
    options.LAKE,
    path("--feed", "the table to write"),
    options.DAY_RANGE,
    options.SCHEMA,
)
def _changes(spark: SparkSession, args: Namespace) -> None:
    """Write a change feed of the inserts, deletes and updates needed to make gold match silver."""
    lake = options.get_lake(spark, args)
    gold_df, silver_df = (
        layer.read(layer.days(args.first, args.last))
        for layer in (lake.gold, lake.silver)
    )
    write_change_feed(gold_df, silver_df, Folder(spark, args.feed), lake.silver.schema)


@command("leftovers", options.LAKE)
def _leftovers(spark: SparkSession, args: Namespace) -> None:
    """Print obsolete paths that are no longer part of any layer and are safe to delete."""
    lake = options.get_lake(spark, args)
    for layer in (*lake.raw_layers(), lake.silver, lake.gold):
        for obsolete_folder in layer.leftovers():
            print(obsolete_folder.path)


@command("catch-up", options.LAKE, options.DAY_RANGE, options.SCHEMA)
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver partitions that are out of sync with raw, then gold partitions that differ from silver."""
    lake = options.get_lake(spark, args)
    catch_up_silver(lake.raw_layers(), lake.silver, args.first, args.last).groupBy(
        "action"
    ).count().show()
    catch_up_gold(lake.silver, lake.gold, args.first, args.last).groupBy(
        "action"
    ).count().show()


@command(
    "append-new",
    options.RAW,
    options.SILVER,
    options.DAY_RANGE,
    options.LAYOUT,
    options.SCHEMA,
)
def _append_new(spark: SparkSession, args: Namespace) -> None:
    """Append new raw records to silver, deduplicating against all of its partitions."""
    silver = options.get_layer(spark, args, "silver")
    inserted_df = merge.append_new_records(
        decode(options.payloads_of(spark, args), silver.schema), silver
    )
    log.info("inserted %d record(s)", inserted_df.count())


@command(
    "salvage",
    path("--quarantine", "the quarantine of refine"),
    options.SILVER,
    options.DAY_RANGE,
    options.SCHEMA,
)
def _salvage(spark: SparkSession, args: Namespace) -> None:
    """Reprocess quarantined payloads into silver if they only need unwrapping or have malformed numbers."""
    quarantine = refine.open_quarantine(Folder(spark, args.quarantine))
    silver = options.get_layer(spark, args, "silver")
    recovered_df = refine.reprocess_quarantine(
        quarantine, silver, quarantine.days(args.first, args.last)
    )
    log.info("readmitted %d record(s)", recovered_df.count())


@command(
    "compact",
    _LAYER,
    options.DAY_RANGE,
    options.SCHEMA,
    option(
        "--rows-per-file",
        "the size to aim for (default: %(default)s)",
        type=int,
        default=upkeep.ROWS_PER_FILE,
    ),
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in each date partition of a Parquet layer."""
    upkeep.compact(
        options.get_layer(spark, args, "layer"),
        args.first,
        args.last,
        args.rows_per_file,
    )


@command("purge", _LAYER, options.MESSAGES, options.SCHEMA)
def _purge(spark: SparkSession, args: Namespace) -> None:
    """Permanently delete a layer's records whose keys are tombstoned in the topic."""
    tombstone_keys = upkeep.get_tombstone_keys(options.messages_of(spark, args))
    upkeep.purge_keys(
        options.get_layer(spark, args, "layer"), tombstone_keys
    ).groupBy().sum("removed").show()


@command(
    "repair", options.RAW, options.ARCHIVE, options.MESSAGES, options.SAVED_OFFSETS
)
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Append committed messages that are missing from the raw layer."""
    messages = options.messages_of(spark, args)
    saved_offsets = options.saved_offsets_of(spark, args)
    raw = RawLayer(Folder(spark, args.raw))
    recovered_df = repair.repair_raw(
        messages, saved_offsets, raw, options.get_archive(spark, args)
    )
    log.info("landed %d lost message(s)", recovered_df.count())


@command(
    "archive",
    options.LAKE,
    option(
        "--retention-days",
        "the days that stay (default: %(default)s)",
        type=int,
        default=archive.RETENTION_DAYS,
    ),
)
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Copy expired raw partitions to the archive, verify the copies, and drop the originals."""
    lake = options.get_lake(spark, args)
    archive.archive_days(
        lake.raw, lake.archive, archive.find_expired_days(lake.raw, args.retention_days)
    )
