"""Verify that every record accepted by the ingest endpoint reached the topic on time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from farelake.functions.clock import MICROS_PER_SECOND, MINUTE, time_slot
from farelake.operators.distinct import record_digest
from farelake.operators.joins import prefilter_by_keys, salted_join
from farelake.operators.payloads import decode, decode_messages
from farelake.operators.requests import extract_accepted_messages
from farelake.schemas import build_schema
from farelake.sources.folders import Folder
from farelake.sources.keyed import KeyedTable
from farelake.sources.ledger import TimeSlotTable, collect_distinct_slots
from farelake.streaming.running import EVERY_TEN_SECONDS, Trigger, start_foreach_batch
from farelake.workspace import ScratchSpace, scratch_space

DELIVERY_DEADLINE = 10 * MINUTE

_POSITION_SCHEMA = build_schema(batch_id=LongType(), pos=IntegerType())
_RECORD_SCHEMA = build_schema(_POSITION_SCHEMA, key=StringType(), value=StringType())

# An event is a trip digest and timestamp, representing either one request record or a count of messages.
_EVENT_SCHEMA = build_schema(
    _RECORD_SCHEMA, trip=BinaryType(), time=TimestampType(), messages=LongType()
)

# Events with the same key are evaluated as one row. A micro-batch writes a single message count per key.
_INSTANT_KEY_COLUMNS = ("trip", "time", "micro_batch")

# A record's match count never decreases, so the result with the highest count is the complete one.
_DELIVERY_RESULT_SCHEMA = build_schema(
    _POSITION_SCHEMA, matches=LongType(), delivered_at=TimestampType()
)


class DeliveryCheck:
    """Reconciles a request stream with a message stream, regardless of which one lags.

    A message matches a record if it has the same trip and was produced within ``DELIVERY_DEADLINE`` after
    the request was received. A stream-stream outer join would drop late rows and pair up all duplicates of
    a trip. Instead, both streams are written to a ``TimeSlotTable`` with one partition per ``folder_hours``,
    and each micro-batch evaluates its trips against their stored events within one deadline interval.
    """

    def __init__(self, folder: Folder, folder_hours: int = 1) -> None:
        self.ledger = TimeSlotTable(
            folder / "ledger", _EVENT_SCHEMA, DELIVERY_DEADLINE, folder_hours
        )
        self.table = KeyedTable(folder, _DELIVERY_RESULT_SCHEMA, _POSITION_SCHEMA.names)

    def start(
        self,
        requests: DataFrame,
        messages: DataFrame,
        trigger: Trigger = EVERY_TEN_SECONDS,
    ) -> StreamingQuery:
        return start_foreach_batch(
            build_delivery_events(requests, messages),
            self._record_and_judge,
            self.table.folder,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return each record's match count (``matches``) and earliest match time (``delivered_at``)."""
        return self.table.read()

    def write_undelivered(self, output: Folder) -> None:
        """Write the unmatched records to a new directory, with the ``key`` and ``value`` needed to republish them.

        Call this once the stream has caught up with the topic; until then, a match may still arrive.
        """
        with scratch_space(self.table.folder.spark) as scratch:
            unmatched = scratch.store(
                self.read().filter(col("matches") == 0).select(*_POSITION_SCHEMA.names)
            )
            records = (
                self.ledger.read()
                .filter(isnotnull("batch_id"))
                .select(*_RECORD_SCHEMA.names)
            )
            candidates = prefilter_by_keys(records, unmatched, _POSITION_SCHEMA.names)
            candidates.join(
                unmatched, _POSITION_SCHEMA.names, "left_semi"
            ).distinct().write.parquet(output.path)

    def _record_and_judge(self, batch: DataFrame, micro_batch_id: int) -> None:
        """Store the batch's events and evaluate each affected record against its trip's events in nearby slots.

        The event table is filtered to the batch's trips during the scan, so shuffle size scales with the batch
        rather than the history. Some unrelated records are also evaluated and may be missing matches. Their
        previous result then has the higher count and remains current.
        """
        with scratch_space(self.table.folder.spark) as scratch:
            new_events = scratch.store(batch).withColumn(
                "slot", time_slot("time", DELIVERY_DEADLINE)
            )
            self.ledger.append(
                _aggregate_message_counts(new_events), micro_batch_id, gather=False
            )
            nearby_events = self.ledger.read(
                {
                    slot + delta
                    for slot in collect_distinct_slots(new_events)
                    for delta in (-1, 0, 1)
                }
            )
            self.table.put(evaluate_deliveries(nearby_events, new_events, scratch))


def build_delivery_events(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Union accepted records and published messages into events, identifying each trip by its digest."""
    records = extract_accepted_messages(requests).select(
        "value", struct(*_RECORD_SCHEMA.names).alias("sent"), "received_at"
    )
    accepted = decode(records).select(
        "sent.*", record_digest().alias("trip"), col("received_at").alias("time")
    )
    published = decode_messages(messages, keep=["msg_time"]).select(
        record_digest().alias("trip"), col("msg_time").alias("time")
    )
    events = accepted.unionByName(published, allowMissingColumns=True)
    return events.withColumn("messages", isnull("batch_id").cast("long"))


def evaluate_deliveries(
    events: DataFrame, trips: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return delivery results for at least the records in ``events`` whose trip is in the materialized ``trips``.

    Duplicates with the same timestamp are evaluated once, as a group. A single-record group retains that
    record's position, so only records in multi-record groups need a join to look up their result.
    """
    has_multiple_records = (F.min("batch_id") < F.max("batch_id")) | (
        F.min("pos") < F.max("pos")
    )
    agg_exprs = (
        F.max(name).alias(name) for name in ("messages", *_POSITION_SCHEMA.names)
    )
    event_groups = (
        prefilter_by_keys(events, trips, ["trip"])
        .groupBy(*_INSTANT_KEY_COLUMNS)
        .agg(*agg_exprs, has_multiple_records.alias("is_shared"))
    )
    shared_key = when(col("is_shared"), struct(*_INSTANT_KEY_COLUMNS)).alias("shared")
    results = scratch.store(
        _count_matches_within_deadline(event_groups).select(
            *_DELIVERY_RESULT_SCHEMA.names, shared_key
        )
    )

    shared_results = results.filter(isnotnull("shared")).select(
        "shared.*", "matches", "delivered_at"
    )
    records = prefilter_by_keys(
        events.filter(isnotnull("batch_id")).select(
            *_POSITION_SCHEMA.names, *_INSTANT_KEY_COLUMNS
        ),
        shared_results,
        _INSTANT_KEY_COLUMNS,
    )
    joined = salted_join(
        scratch.store(records),
        shared_results,
        _INSTANT_KEY_COLUMNS,
        struct(*_POSITION_SCHEMA.names),
    )
    return (
        results.filter(isnull("shared"))
        .select(*_DELIVERY_RESULT_SCHEMA.names)
        .union(joined.select(*_DELIVERY_RESULT_SCHEMA.names))
    )


def _aggregate_message_counts(events: DataFrame) -> DataFrame:
    """Sum message counts by trip and timestamp. Request records pass through to avoid shuffling their large payloads."""
    is_record = isnotnull("batch_id")
    message_counts = (
        events.filter(~is_record)
        .groupBy("trip", "time", "slot")
        .agg(F.sum("messages").alias("messages"))
    )
    return events.filter(is_record).unionByName(
        message_counts, allowMissingColumns=True
    )


def _count_matches_within_deadline(event_groups: DataFrame) -> DataFrame:
    """Count the messages within the deadline of each event group that has records, without a range join.

    Time is bucketed into slots as long as the deadline. Matches are the messages from the group's timestamp to
    the end of its slot, plus those up to the same offset in the next slot. Both are running totals,
    and each window partition holds one trip's event groups from at most two slots.
    """
    bucketed = event_groups.select(
        "*",
        explode(when(col("messages") > 0, lit([0, 1])).otherwise(lit([0]))).alias(
            "slots_back"
        ),
        pmod(unix_micros("time"), DELIVERY_DEADLINE * MICROS_PER_SECOND).alias(
            "moment"
        ),
    ).withColumn("slot", time_slot("time", DELIVERY_DEADLINE) - col("slots_back"))

    slot_window = Window.partitionBy("trip", "slot")
    desc_window = slot_window.orderBy(desc("moment"))
    asc_window = slot_window.orderBy("moment")
    is_same_slot = col("slots_back") == 0
    message_count = col("messages")
    sent_at = when(message_count > 0, col("time"))
    match_count = F.sum(when(is_same_slot, message_count)).over(desc_window) + F.sum(
        message_count * col("slots_back")
    ).over(asc_window)
    delivered_at = coalesce(
        F.min(when(is_same_slot, sent_at)).over(desc_window),
        F.min(when(~is_same_slot, sent_at)).over(asc_window),
    )
    results = bucketed.withColumns(
        {"matches": match_count, "delivered_at": delivered_at}
    )
    return results.filter(is_same_slot & isnotnull("batch_id"))
