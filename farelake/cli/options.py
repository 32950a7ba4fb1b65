"""Helpers for declaring CLI commands and shared options, and for building objects from parsed arguments."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.schemas import (
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    SAVED_OFFSET_SCHEMA,
    TRIP_SCHEMA,
)
from farelake.sources.folders import Folder
from farelake.sources.lake import Lake
from farelake.sources.layers import Layer, ParquetLayer
from farelake.sources.raw import FlatRawLayer, RawLayer, open_raw_archive
from farelake.sources.topics import (
    BATCH_BYTES,
    FARE_TOPIC,
    KAFKA_SCHEME,
    Topic,
    open_topic,
)
from farelake.streaming.running import AVAILABLE_NOW, Trigger, processing_time_trigger

Run = Callable[[SparkSession, Namespace], None]

# Maps each option name to its keyword arguments for ``ArgumentParser.add_argument``.
Options = dict[str, dict[str, Any]]

_LAYOUTS = {"envelope": RawLayer, "flat": FlatRawLayer}
_DAYS_AGO = {"today": 0, "yesterday": 1}


@dataclass(frozen=True)
class Command:
    name: str
    run: Run
    options: Options

    def configure(self, parser: ArgumentParser) -> None:
        parser.set_defaults(
            run=self.run,
            schema=None,
            layout="envelope",
            limit=None,
            batch_bytes=BATCH_BYTES,
        )
        for name, kwargs in self.options.items():
            parser.add_argument(name, **kwargs)


def command(name: str, *options: Options) -> Callable[[Run], Command]:
    """Return a decorator that wraps a function in a ``Command``. The function's docstring is used as help text."""
    return lambda func: Command(
        name, func, dict(chain.from_iterable(group.items() for group in options))
    )


def option(name: str, help: str, **kwargs: Any) -> Options:
    return {name: {"help": help, **kwargs}}


def path(name: str, help: str) -> Options:
    return option(name, help, required=True, metavar="PATH")


def optional(options: Options) -> Options:
    return {name: {**kwargs, "required": False} for name, kwargs in options.items()}


def day(text: str) -> str:
    """Normalize a date argument to yyyy-MM-dd, resolving "today" and "yesterday" in UTC."""
    if text in _DAYS_AGO:
        return (datetime.now(UTC).date() - timedelta(days=_DAYS_AGO[text])).isoformat()
    return date.fromisoformat(text).isoformat()


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


LAKE = path("--lake", "the folder that holds raw, raw_flat, archive, silver and gold")
RAW = path("--raw", "a raw layer")
ARCHIVE = optional(
    path(
        "--archive", "the archive of that raw layer; needed for days that were archived"
    )
)
SILVER = path("--silver", "a silver layer")
GOLD = path("--gold", "a gold layer")
REQUESTS = path("--requests", "Parquet rows of batch_id, body and received_at")
SAVED_OFFSETS = path("--saved-offsets", "Parquet rows of a consumer's progress")
RESULT = optional(
    path(
        "--output",
        "write the result to this new folder as Parquet instead of showing its start",
    )
)
SCHEMA = option(
    "--schema",
    "the record, such as 'id long, at timestamp' (default: a trip)",
    metavar="DDL",
)
LAYOUT = option(
    "--layout", "how raw holds its records (default: %(default)s)", choices=_LAYOUTS
)
RUN_DATE = option(
    "--date",
    "yyyy-MM-dd, today or yesterday (default: today)",
    type=day,
    default="today",
)
DAY_RANGE = {
    **option(
        "--first",
        "the first arrival day (default: the earliest)",
        type=day,
        metavar="DAY",
    ),
    **option(
        "--last", "the last arrival day (default: the latest)", type=day, metavar="DAY"
    ),
}
_TOPIC_SETTINGS = {
    **option("--topic", "the topic's name (default: %(default)s)", default=FARE_TOPIC),
    **option(
        "--kafka",
        "options for the Kafka connector",
        type=setting,
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
    ),
}
TOPIC = {
    **path("--broker", "kafka://HOST:PORT, or a folder that stands in for a broker"),
    **_TOPIC_SETTINGS,
}
BATCH_SIZE = option(
    "--batch-bytes",
    "the messages to compress and send together (default: %(default)s)",
    type=int,
)
MESSAGES = {
    **path("--messages", "kafka://HOST:PORT, or a Parquet copy of the topic"),
    **_TOPIC_SETTINGS,
}
STREAM = {
    **TOPIC,
    **option(
        "--interval",
        "the time between micro-batches (default: %(default)s)",
        default="10 seconds",
    ),
    **option("--drain", "process what is waiting, then stop", action="store_true"),
    **option(
        "--limit",
        "per micro-batch: messages from a broker, files from a folder",
        type=int,
    ),
}


def get_schema(args: Namespace) -> StructType:
    return StructType.fromDDL(args.schema) if args.schema else TRIP_SCHEMA


def get_trigger(args: Namespace) -> Trigger:
    return AVAILABLE_NOW if args.drain else processing_time_trigger(args.interval)


def get_topic(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(
        spark, args.broker, args.topic, args.limit, args.batch_bytes, **dict(args.kafka)
    )


def get_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(Folder(spark, args.lake), get_schema(args))


def get_raw_layer(spark: SparkSession, args: Namespace) -> Layer:
    return _LAYOUTS[args.layout](Folder(spark, args.raw))


def get_archive(spark: SparkSession, args: Namespace) -> ParquetLayer | None:
    return open_raw_archive(Folder(spark, args.archive)) if args.archive else None


def get_layer(spark: SparkSession, args: Namespace, option_name: str) -> ParquetLayer:
    """Return the Parquet layer at the path given by the ``option_name`` option."""
    return ParquetLayer(Folder(spark, getattr(args, option_name)), get_schema(args))


def trips_of(spark: SparkSession, args: Namespace) -> DataFrame:
    silver = get_layer(spark, args, "silver")
    return silver.read(silver.require_range(args.first, args.last))


def payloads_of(spark: SparkSession, args: Namespace) -> DataFrame:
    raw = get_raw_layer(spark, args)
    return raw.read(raw.require_range(args.first, args.last))


def requests_of(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(args.requests)


def read_request_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.readStream.schema(REQUEST_SCHEMA).parquet(args.requests)


def messages_of(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.messages.startswith(KAFKA_SCHEME):
        return open_topic(spark, args.messages, args.topic, **dict(args.kafka)).read()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(args.messages)


def saved_offsets_of(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(SAVED_OFFSET_SCHEMA).parquet(args.saved_offsets)


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write the DataFrame as Parquet if ``--output`` is set; otherwise show its first rows."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)
