"""Commands for maintaining and reading tables derived from silver or directly from the topic."""

from argparse import Namespace

from pyspark.sql import SparkSession

from farelake.analytics import sketches
from farelake.cli import options
from farelake.cli.options import command, option, optional, path
from farelake.plans import merge, promote
from farelake.plans.pickup_days import FareSummary, TripsByPickupDay
from farelake.sources.folders import Folder
from farelake.sources.keyed import CompactionPolicy
from farelake.streaming.delivery import DeliveryCheck
from farelake.streaming.monitors import FeedHealth, ResendBursts
from farelake.streaming.refining import start_refining
from farelake.streaming.tables import HourlyFares, LatestMessages

_SILVER_DERIVED_TABLES = {
    "clean-trips": promote.CleanTrips,
    "current-trips": merge.CurrentTrips,
    "trips-by-pickup-day": TripsByPickupDay,
    "fare-summary": FareSummary,
    "distinct-keys": sketches.DistinctKeySketches,
}
_TOPIC_DERIVED_TABLES = {
    "latest-messages": LatestMessages,
    "hourly-fares": HourlyFares,
    "feed-health": FeedHealth,
    "resend-bursts": ResendBursts,
}
_READABLE_TABLES = {
    **_SILVER_DERIVED_TABLES,
    **_TOPIC_DERIVED_TABLES,
    "deliveries": DeliveryCheck,
}
_UPSERT_TABLES = ["current-trips", "fare-summary", *_TOPIC_DERIVED_TABLES, "deliveries"]

_FOLDER = path("--folder", "the table's own folder")
_COMPACTION = {
    **option(
        "--compact-at-files",
        "compact from this many files on",
        type=int,
        default=CompactionPolicy.files,
    ),
    **option(
        "--compact-at-growth",
        "and once grown by this factor",
        type=float,
        default=CompactionPolicy.growth,
    ),
}


def _table(table_names: list[str]) -> options.Options:
    return option("table", "one of: %(choices)s", choices=table_names, metavar="TABLE")


@command(
    "merge",
    _table(list(_SILVER_DERIVED_TABLES)),
    _FOLDER,
    options.SILVER,
    options.DAY_RANGE,
)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge silver records in a date range into a derived table."""
    _SILVER_DERIVED_TABLES[args.table](Folder(spark, args.folder)).merge(
        options.trips_of(spark, args)
    )


@command(
    "follow",
    _table(["silver", *_TOPIC_DERIVED_TABLES]),
    _FOLDER,
    options.STREAM,
    options.SCHEMA,
    _COMPACTION,
)
def _follow(spark: SparkSession, args: Namespace) -> None:
    """Stream updates from a topic directly into silver or a derived table."""
    messages = options.get_topic(spark, args).stream()
    trigger = options.get_trigger(args)
    if args.table == "silver":
        query = start_refining(
            messages, options.get_layer(spark, args, "folder"), trigger
        )
    else:
        streaming_table = _TOPIC_DERIVED_TABLES[args.table](Folder(spark, args.folder))
        streaming_table.table.compaction = CompactionPolicy(
            args.compact_at_files, args.compact_at_growth
        )
        query = streaming_table.start(messages, trigger)
    query.awaitTermination()


@command(
    "check-delivery",
    _FOLDER,
    options.REQUESTS,
    options.STREAM,
    optional(
        path(
            "--undelivered",
            "once drained, write the records to send again to this new folder",
        )
    ),
)
def _check_delivery(spark: SparkSession, args: Namespace) -> None:
    """Update the deliveries table, which tracks whether each accepted record reached the topic on time."""
    delivery_check = DeliveryCheck(Folder(spark, args.folder))
    requests = options.read_request_stream(spark, args)
    delivery_check.start(
        requests, options.get_topic(spark, args).stream(), options.get_trigger(args)
    ).awaitTermination()
    if args.undelivered:
        delivery_check.write_undelivered(Folder(spark, args.undelivered))


@command("compact-table", _table(_UPSERT_TABLES), _FOLDER)
def _compact_table(spark: SparkSession, args: Namespace) -> None:
    """Compact an upsert table, removing superseded and deleted values from its files. Stop its writer first."""
    _READABLE_TABLES[args.table](Folder(spark, args.folder)).table.compact()


@command("read", _table(list(_READABLE_TABLES)), _FOLDER, options.RESULT)
def _read(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current rows of a derived table."""
    options.write_or_show(
        _READABLE_TABLES[args.table](Folder(spark, args.folder)).read(), args
    )
