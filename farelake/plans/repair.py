"""Putting back into raw the messages that a consumer committed but never landed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, sha2, unhex

from farelake.operators.frames import evaluate_once
from farelake.operators.joins import prefilter_by_keys, salted_join
from farelake.operators.offsets import filter_consumed_messages, with_consuming_batch
from farelake.operators.payloads import extract_payload_text, with_arrival_date
from farelake.sources.layers import ParquetLayer
from farelake.sources.raw import RawLayer, read_payloads
from farelake.workspace import materialize, scratch_space


def lost_messages(
    messages: DataFrame, saved_offsets: DataFrame, payloads: DataFrame
) -> DataFrame:
    """The consumed messages whose text is in no payload, with the batch and day that consumed them.

    A message without a value cannot be told from any other such message, so it is never lost.
    """
    with_value = messages.filter(isnotnull("value"))
    consumed = extract_payload_text(
        filter_consumed_messages(with_value, saved_offsets),
        ["partition_id", "msg_offset"],
    )

    # Texts are compared by their digests. Raw is far larger than the topic, so it is first narrowed to the topic's.
    digest = evaluate_once(unhex(sha2("value", 256))).alias("digest")
    with scratch_space(messages.sparkSession) as scratch:
        expected = scratch.store(consumed.select(digest))
        landed = prefilter_by_keys(payloads.select(digest), expected, ["digest"])
        missing = scratch.store(
            expected.distinct().join(landed.distinct(), "digest", "left_anti")
        )
        suspects = prefilter_by_keys(consumed.select("*", digest), missing, ["digest"])
        lost = salted_join(
            scratch.store(suspects), missing, ["digest"], "msg_offset", "left_semi"
        )
        lost = materialize(lost.drop("digest"))

    dated = with_arrival_date(
        with_consuming_batch(lost, saved_offsets), clock="batch_time"
    )
    return dated.select("partition_id", "msg_offset", "micro_batch", "date", "value")


def repair_raw(
    messages: DataFrame,
    saved_offsets: DataFrame,
    raw: RawLayer,
    archive: ParquetLayer | None = None,
) -> DataFrame:
    """Append the ``lost_messages`` to raw under their original days, and return them.

    A message that is in the ``archive`` is not lost. If raw has archived days, leaving it out is an error.
    """
    lost = materialize(
        lost_messages(
            messages, saved_offsets, read_payloads([raw, archive] if archive else [raw])
        )
    )
    raw.append(lost)
    return lost
