"""Commands for running reports and for training and applying fare models."""

import inspect
import logging
from argparse import Namespace

from pyspark.sql import SparkSession

from farelake.analytics import (
    identity,
    operations,
    places,
    quality,
    revenue,
    sketches,
    tariffs,
)
from farelake.analytics.anomalies import anomaly_scores
from farelake.analytics.forecast import forecast_week
from farelake.analytics.prediction import FareModel, select_model_trips
from farelake.analytics.swaps import unswap_points
from farelake.cli import options
from farelake.cli.options import command, option, optional, path
from farelake.errors import LakeError
from farelake.operators import offsets
from farelake.operators.distinct import first_arrivals
from farelake.operators.requests import request_outcomes
from farelake.queries import (
    estimates,
    landing,
    live,
    maintaining,
    promoting,
    publishing,
    refining,
    refreshing,
    reports,
)
from farelake.sources.folders import Folder
from farelake.streaming.scoring import start_fare_alerts, start_fare_scoring
from farelake.workspace import materialize

log = logging.getLogger(__name__)

# Readers for report inputs, keyed by CLI option name.
_INPUTS = {
    "requests": options.requests_of,
    "messages": options.messages_of,
    "saved_offsets": options.saved_offsets_of,
    "raw": options.payloads_of,
    "silver": options.trips_of,
}

# Maps each report name to (report function, *input names).
REPORTS = {
    "request-outcomes": (request_outcomes, "requests"),
    "retries": (operations.retries, "requests"),
    "consumer-lag": (offsets.lag_per_partition, "messages", "saved_offsets"),
    "landing-delays": (operations.landing_delays, "messages", "saved_offsets"),
    "offset-gaps": (offsets.missing_offsets, "messages"),
    "hot-keys": (sketches.hot_keys, "messages"),
    "key-versions": (identity.version_history, "messages"),
    "schema-drift": (quality.schema_drift, "raw"),
    "daily-volumes": (operations.daily_volumes, "silver"),
    "column-profile": (quality.column_profile, "silver"),
    "arrival-delays": (quality.arrival_delays, "silver"),
    "first-arrivals": (first_arrivals, "silver"),
    "key-groups": (identity.key_groups, "silver"),
    "unswapped-trips": (unswap_points, "silver"),
    "anomalies": (anomaly_scores, "silver"),
    "revenue-trend": (revenue.daily_trend, "silver"),
    "demand-cube": (revenue.demand_subtotals, "silver"),
    "fare-percentiles": (sketches.fare_percentiles, "silver"),
    "fares-by-distance": (tariffs.fares_by_band, "silver"),
    "fare-outliers": (tariffs.outlying_fares, "silver"),
    "tariffs": (tariffs.hourly_tariffs, "silver"),
    "busiest-cells": (places.busiest_cells, "silver"),
    "routes": (places.origin_destination, "silver"),
    "imbalance": (places.imbalance, "silver"),
    "hotspots": (places.hotspots, "silver"),
    "regions": (places.demand_regions, "silver"),
    "flow-rank": (places.flow_rank, "silver"),
}

QUERIES = {
    name: function
    for module in (
        publishing,
        landing,
        refining,
        promoting,
        refreshing,
        maintaining,
        live,
        reports,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_MODEL = path("--model", "the folder of a fare model")
_LINE = path("--line", "the folder of a line of fare on distance")
_OUTPUT = path("--output", "the Parquet table to append to")


@command(
    "report",
    option("name", "one of: %(choices)s", choices=REPORTS, metavar="NAME"),
    *map(
        optional,
        (
            options.SILVER,
            options.RAW,
            options.REQUESTS,
            options.MESSAGES,
            options.SAVED_OFFSETS,
        ),
    ),
    options.DAY_RANGE,
    options.RESULT,
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on the layers or the topic of a live lake."""
    report_fn, *input_names = REPORTS[args.name]
    if missing_options := [
        f"--{name.replace('_', '-')}" for name in input_names if not getattr(args, name)
    ]:
        raise LakeError(f"{args.name} needs {' and '.join(missing_options)}")
    options.write_or_show(
        report_fn(*(_INPUTS[name](spark, args) for name in input_names)), args
    )


@command(
    "forecast",
    options.SILVER,
    option(
        "--week",
        "the first day to forecast (default: today)",
        type=options.day,
        default="today",
        metavar="DAY",
    ),
    options.DAY_RANGE,
    options.RESULT,
)
def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast a week of hourly pickups per grid cell from the previous five weeks."""
    options.write_or_show(forecast_week(options.trips_of(spark, args), args.week), args)


@command("train", _MODEL, options.SILVER, options.DAY_RANGE)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a fare model on silver trips in a date range and save it to a new folder."""
    FareModel.fit(options.trips_of(spark, args)).save(Folder(spark, args.model))


@command("evaluate", _MODEL, options.SILVER, options.DAY_RANGE, options.RESULT)
def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a saved model and a linear baseline on silver trips, and store their error metrics with the model."""
    model = FareModel.load(Folder(spark, args.model))
    predictions = materialize(
        model.predict(select_model_trips(options.trips_of(spark, args)))
    )
    log.info(
        "mean absolute error: %s",
        model.record_errors(predictions, Folder(spark, args.model)),
    )
    options.write_or_show(predictions, args)


@command("fit-line", _LINE, options.SILVER, options.DAY_RANGE)
def _fit_line(spark: SparkSession, args: Namespace) -> None:
    """Fit a linear model (base fare and per-km rate) on silver trips in a date range and save it to a new folder."""
    tariffs.FareLine.fit(options.trips_of(spark, args)).save(Folder(spark, args.line))


@command("score", _LINE, _OUTPUT, options.STREAM)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Predict each streaming trip's fare from its distance using a saved linear model."""
    messages = options.get_topic(spark, args).stream()
    output = Folder(spark, args.output)
    start_fare_scoring(
        messages, Folder(spark, args.line), output, options.get_trigger(args)
    ).awaitTermination()


@command("alert", options.SILVER, options.DAY_RANGE, _OUTPUT, options.STREAM)
def _alert(spark: SparkSession, args: Namespace) -> None:
    """Flag streaming trips that cost more than twice their route's median fare in silver."""
    median_fares = materialize(
        tariffs.median_route_fares(options.trips_of(spark, args))
    )
    messages = options.get_topic(spark, args).stream()
    output = Folder(spark, args.output)
    start_fare_alerts(
        messages, median_fares, output, options.get_trigger(args)
    ).awaitTermination()


@command(
    "query",
    option("name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="NAME"),
    path("--snapshot", "a folder with one Parquet table per stage"),
    options.RESULT,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Dry-run a job or run a report against a lake snapshot."""
    options.write_or_show(QUERIES[args.name](spark, args.snapshot), args)
