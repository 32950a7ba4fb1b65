"""Publish requests and typed tables to a topic. A failed write fails the job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from farelake.operators.frames import cached
from farelake.operators.requests import (
    PUBLISHED,
    extract_accepted_messages,
    element_outcomes,
    encode_records,
)
from farelake.schemas import TRIP_SCHEMA
from farelake.sources.folders import Folder
from farelake.sources.topics import Topic

SEND_ORDER = ("msg_time", "batch_id", "pos")


def build_request_messages(requests: DataFrame) -> DataFrame:
    """Build messages from each request's records up to its first invalid element, using the request's timestamp."""
    return extract_accepted_messages(requests).withColumnRenamed(
        "received_at", "msg_time"
    )


def publish_requests(requests: DataFrame, topic: Topic, in_order: bool = False) -> None:
    """Publish the output of ``build_request_messages``, following the ingest endpoint's contract.

    Record order within a request is always preserved. ``in_order`` also orders the requests
    by timestamp and then by ID, which requires a shuffle.
    """
    topic.publish(build_request_messages(requests), SEND_ORDER if in_order else ())


def publish_valid_records(
    requests: DataFrame,
    topic: Topic,
    quarantine: Folder,
    micro_batch_id: int | None = None,
) -> None:
    """Publish every record that has a key, and append the rest to the quarantine with a rejection reason.

    Streaming callers pass ``micro_batch_id`` so that each batch's rejects get a partition that a retry overwrites.
    """
    with cached(element_outcomes(requests)) as elements:
        is_valid = col("outcome") == PUBLISHED
        valid_df = elements.filter(is_valid).drop("outcome")
        topic.publish(
            valid_df.withColumnsRenamed({"text": "value", "received_at": "msg_time"})
        )
        rejected_df = (
            elements.filter(~is_valid)
            .drop("key")
            .withColumnRenamed("outcome", "reason")
        )
        if micro_batch_id is None:
            rejected_df.write.parquet(quarantine.path, mode="append")
        else:
            writer = rejected_df.withColumn(
                "micro_batch", lit(micro_batch_id)
            ).write.partitionBy("micro_batch")
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                quarantine.path, mode="overwrite"
            )


def publish_table(
    records: DataFrame,
    topic: Topic,
    quarantine: Folder,
    schema: StructType = TRIP_SCHEMA,
    key_field: str = "key",
    timestamp_col: str | None = None,
) -> None:
    """Publish each row's schema fields as JSON, keyed by ``key_field``.

    ``timestamp_col`` optionally names the column to use as the message timestamp. Rows with a null key,
    or a null in that column, are appended to ``quarantine`` unchanged.
    """
    is_valid = isnotnull(key_field)
    extra_cols = []
    if timestamp_col:
        is_valid &= isnotnull(timestamp_col)
        extra_cols.append(col(timestamp_col).alias("msg_time"))
    topic.publish(
        encode_records(
            records.filter(is_valid), schema.fieldNames(), key_field, keep=extra_cols
        )
    )
    records.filter(~is_valid).write.parquet(quarantine.path, mode="append")
