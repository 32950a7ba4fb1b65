"""Commands for the pipeline stages, from ingest requests to the gold layer."""

import signal
import threading
from argparse import Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farelake.cli import options
from farelake.cli.options import command, option, optional, path
from farelake.errors import LakeError, MissingDay
from farelake.operators.offsets import get_committed_offsets, filter_pending_messages
from farelake.plans import promote, publish, refine, refresh
from farelake.plans.outbox import FAILED, Outbox
from farelake.schemas import MESSAGE_SCHEMA
from farelake.sources.folders import Folder
from farelake.sources.raw import RawLayer, read_payloads
from farelake.sources.snapshot import MESSAGES_PER_TRIGGER
from farelake.sources.topics import KafkaTopic
from farelake.streaming.landing import (
    start_backlog_landing,
    start_landing,
    start_traced_landing,
)
from farelake.streaming.publishing import start_publishing

_QUARANTINE = optional(
    path("--quarantine", "set bad elements aside here and publish all others")
)


@command(
    "publish",
    options.REQUESTS,
    options.TOPIC,
    options.BATCH_SIZE,
    _QUARANTINE,
    option(
        "--in-order",
        "send the requests in the order of their receipt, which costs a shuffle",
        action="store_true",
    ),
    optional(
        path(
            "--outbox",
            "store each request's outcome here, and skip those that were delivered before",
        )
    ),
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the records in a table of ingest requests as keyed messages."""
    if sum(map(bool, (args.quarantine, args.in_order, args.outbox))) > 1:
        raise LakeError("choose just one of --quarantine, --in-order and --outbox")
    requests = options.requests_of(spark, args)
    topic = options.get_topic(spark, args)
    if args.quarantine:
        publish.publish_valid_records(requests, topic, Folder(spark, args.quarantine))
    elif args.outbox:
        outcomes = Outbox(Folder(spark, args.outbox)).send(requests, topic)
        if failed_count := outcomes.filter(outcomes["outcome"] == FAILED).count():
            raise LakeError(
                f"{failed_count} request(s) were not delivered; run again to send only those"
            )
    else:
        publish.publish_requests(requests, topic, args.in_order)


@command(
    "forward",
    options.REQUESTS,
    path("--progress", "where the stream keeps its checkpoint"),
    options.STREAM,
    options.BATCH_SIZE,
    _QUARANTINE,
)
def _forward(spark: SparkSession, args: Namespace) -> None:
    """Stream ingest requests from a folder to a topic, processing each new file once."""
    requests = options.read_request_stream(spark, args)
    topic = options.get_topic(spark, args)
    checkpoint = Folder(spark, args.progress)
    quarantine = Folder(spark, args.quarantine) if args.quarantine else None
    start_publishing(
        requests, topic, checkpoint, options.get_trigger(args), quarantine
    ).awaitTermination()


@command(
    "replay",
    path("--table", "a Parquet table of records"),
    path("--rejects", "where rows without a key go"),
    option(
        "--key-field",
        "the field that keys the messages (default: %(default)s)",
        default="key",
    ),
    options.TOPIC,
    options.BATCH_SIZE,
    options.SCHEMA,
)
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Publish a typed table as keyed JSON messages."""
    schema = options.get_schema(args)
    topic = options.get_topic(spark, args)
    records = spark.read.schema(schema).parquet(args.table)
    publish.publish_table(
        records, topic, Folder(spark, args.rejects), schema, args.key_field
    )


@command(
    "land",
    options.RAW,
    options.STREAM,
    option(
        "--clock",
        "date rows by this column, not by the processing time",
        choices=["msg_time"],
    ),
    option(
        "--traced",
        "also store partitions, offsets and micro-batches",
        action="store_true",
    ),
    optional(
        path(
            "--saved-offsets",
            "skip what a stopped consumer has committed in this table",
        )
    ),
    option(
        "--partitions",
        "the topic's number of partitions; lets a broker do that skipping",
        type=int,
    ),
)
def _land(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into a raw layer."""
    start_query = start_traced_landing if args.traced else start_landing
    raw = RawLayer(Folder(spark, args.raw))
    start_query(
        _unlanded_messages(spark, args), raw, args.clock, options.get_trigger(args)
    ).awaitTermination()


@command(
    "land-backlog",
    options.RAW,
    path("--messages", "a Parquet copy of the topic"),
    option(
        "--limit",
        "the messages per micro-batch (default: %(default)s)",
        type=int,
        default=MESSAGES_PER_TRIGGER,
    ),
)
def _land_backlog(spark: SparkSession, args: Namespace) -> None:
    """Ingest stored messages into a raw layer in offset order, using size-limited micro-batches."""
    raw = RawLayer(Folder(spark, args.raw))
    start_backlog_landing(
        spark.read.schema(MESSAGE_SCHEMA).parquet(args.messages), raw, args.limit
    ).awaitTermination()


@command(
    "refine",
    options.RAW,
    options.ARCHIVE,
    options.SILVER,
    options.RUN_DATE,
    options.LAYOUT,
    options.SCHEMA,
    optional(path("--quarantine", "keep flawed payloads here instead of in silver")),
)
def _refine(spark: SparkSession, args: Namespace) -> None:
    """Parse and deduplicate one day of raw records and overwrite the matching silver partition."""
    raw_layers = list(
        filter(
            None, (options.get_raw_layer(spark, args), options.get_archive(spark, args))
        )
    )
    silver = options.get_layer(spark, args, "silver")
    if args.quarantine:
        if read_payloads(raw_layers, [args.date]).isEmpty():
            raise MissingDay(f"{args.raw} has no rows for {args.date}")
        quarantine = refine.open_quarantine(Folder(spark, args.quarantine))
        refine.refine_strictly(raw_layers, silver, quarantine, [args.date]).show()
    else:
        refine.refine_day(raw_layers, silver, args.date)


@command(
    "promote",
    options.SILVER,
    options.GOLD,
    options.RUN_DATE,
    options.SCHEMA,
    optional(path("--held", "check the day first, and log it here if it is held back")),
    option(
        "--keep-files",
        "copy file by file instead of merging small ones, without a shuffle",
        action="store_true",
    ),
)
def _promote(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one gold date partition with the matching silver partition."""
    silver = options.get_layer(spark, args, "silver")
    gold = options.get_layer(spark, args, "gold")
    if args.held:
        silver.require(args.date)
        result = promote.promote_checked(
            silver, gold, Folder(spark, args.held), [args.date]
        ).first()
        if not result.promoted:
            raise LakeError(
                f"{args.date} is held back: {result.incomplete} of {result.trips} trips are incomplete"
            )
    else:
        promote.promote_day(silver, gold, args.date, gather=not args.keep_files)


@command(
    "refresh",
    options.LAKE,
    option(
        "--date",
        "one or more days, today or yesterday (default: today)",
        type=options.day,
        nargs="+",
    ),
    options.SCHEMA,
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job: refine and then promote each date. SIGTERM stops it after the current step."""
    lake = options.get_lake(spark, args)
    unfinished_dates = []
    with _defer_sigterm() as should_stop:
        for run_date in args.date or [options.day("today")]:
            if (
                should_stop()
                or refresh.try_refresh_day(lake, run_date, should_stop) != "ok"
            ):
                unfinished_dates.append(run_date)
    if unfinished_dates:
        raise LakeError(f"not refreshed: {', '.join(unfinished_dates)}")


@command("backfill", options.LAKE, options.DAY_RANGE, options.SCHEMA)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver and gold for a date range (default: all dates in raw)."""
    refresh.backfill(options.get_lake(spark, args), args.first, args.last)


@command("ingest", options.REQUESTS, options.LAKE, options.TOPIC, options.SCHEMA)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Run every stage: publish requests, land them, refine and promote."""
    requests = options.requests_of(spark, args)
    topic = options.get_topic(spark, args)
    refresh.ingest_requests(requests, topic, options.get_lake(spark, args))


def _unlanded_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    topic = options.get_topic(spark, args)
    if not args.saved_offsets:
        return topic.stream()
    saved_offsets = options.saved_offsets_of(spark, args)
    if isinstance(topic, KafkaTopic) and args.partitions:
        committed_offsets = dict(
            get_committed_offsets(saved_offsets).dropna().collect()
        )  # One row per partition.
        topic = topic.starting_at(committed_offsets, args.partitions)
    return filter_pending_messages(topic.stream(), saved_offsets)


@contextmanager
def _defer_sigterm() -> Iterator[Callable[[], bool]]:
    """Trap SIGTERM for a graceful shutdown, yielding a callable that returns whether the signal was received."""
    sigterm_received = threading.Event()
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: sigterm_received.set())
    try:
        yield sigterm_received.is_set
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
