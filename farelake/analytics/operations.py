"""Operational reports: endpoint retries, ingestion latency and outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    date_sub,
    lead,
    lit,
    percentile,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    unix_date,
    unix_seconds,
    when,
)

from farelake.functions.clock import utc_date, utc_date_string
from farelake.functions.text import array_elements
from farelake.operators.joins import salted_join
from farelake.operators.offsets import filter_consumed_messages, with_consuming_batch
from farelake.operators.ordered import compute_quantiles
from farelake.workspace import materialize

# Lookback in calendar days for the baseline, which is the median row count of the non-empty days.
BASELINE_DAYS = 14

# A day is flagged as a surge or slump if it differs from the baseline by more than this factor.
VOLUME_FACTOR = 1.5


def retries(requests: DataFrame) -> DataFrame:
    """Find requests that duplicate an earlier request's exact body and therefore republish its records.

    Returns each ``batch_id`` with its ``first_batch_id``, number of ``records``, ``delay_seconds`` since the
    first request, and an ``on_later_day`` flag for duplicates that daily deduplication cannot remove.
    Only bodies that are non-empty arrays are considered.
    """
    hashed_requests = materialize(
        requests.select(
            unhex(sha2("body", 256)).alias("digest"),
            array_size(array_elements(col("body"))).cast("long").alias("records"),
            "batch_id",
            "received_at",
        )
    ).filter(col("records") > 0)
    digest_stats = hashed_requests.groupBy("digest").agg(
        F.min(struct("received_at", "batch_id")).alias("first"),
        count("*").alias("requests"),
    )
    return (
        salted_join(
            hashed_requests,
            digest_stats.filter(col("requests") > 1),
            ["digest"],
            "batch_id",
        )
        .filter(col("batch_id") != col("first.batch_id"))
        .select(
            "batch_id",
            col("first.batch_id").alias("first_batch_id"),
            "records",
            (unix_seconds("received_at") - unix_seconds("first.received_at")).alias(
                "delay_seconds"
            ),
            (utc_date("received_at") > utc_date("first.received_at")).alias(
                "on_later_day"
            ),
        )
    )


def landing_delays(messages: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Return the number of ``messages`` and exact latency quantiles in seconds per ingestion date and partition.

    Latency runs from message creation to the start of the micro-batch that committed it. It can be
    negative if the producer's clock is ahead. Pending messages are excluded.
    """
    consumed = filter_consumed_messages(
        messages.select("partition_id", "msg_offset", "msg_time"), saved_offsets
    )
    latencies = with_consuming_batch(consumed, saved_offsets).select(
        utc_date_string("batch_time").alias("date"),
        "partition_id",
        (unix_seconds("batch_time") - unix_seconds("msg_time")).alias("seconds"),
    )
    quantiles = {"median_seconds": 0.5, "p95_seconds": 0.95, "max_seconds": 1.0}
    return compute_quantiles(
        latencies, ["date", "partition_id"], "seconds", **quantiles
    ).withColumnRenamed("size", "messages")


def daily_volumes(rows: DataFrame) -> DataFrame:
    """Return ``row_count``, ``usual_rows`` and ``verdict`` for every day from the first ``date`` to the last.

    The verdict is missing, surge, slump or normal. An outage appears as missing days followed by a surge.
    """
    counts = (
        rows.groupBy("date")
        .count()
        .select(col("date").cast("date").alias("day"), "count")
    )
    date_window = Window.orderBy(
        unix_date("day")
    )  # An unpartitioned window is safe: one row per day.
    date_range = sequence(
        "day", coalesce(date_sub(lead("day").over(date_window), 1), "day")
    )
    date_spine = counts.withColumn("days", date_range).select(
        posexplode("days").alias("offset", "day"), "count"
    )

    row_count = when(col("offset") == 0, col("count"))
    baseline = col("usual_rows")
    verdict = (
        when(row_count.isNull(), "missing")
        .when(row_count > baseline * VOLUME_FACTOR, "surge")
        .when(row_count * VOLUME_FACTOR < baseline, "slump")
        .otherwise("normal")
    )
    baseline_window = date_window.rangeBetween(-BASELINE_DAYS, -1)
    return date_spine.withColumn(
        "usual_rows", percentile(row_count, 0.5).over(baseline_window)
    ).select(
        col("day").cast("string").alias("date"),
        coalesce(row_count, lit(0)).alias("row_count"),
        baseline,
        verdict.alias("verdict"),
    )
