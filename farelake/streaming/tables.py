"""Tables that are updated incrementally from the topic.

Late messages are never dropped, and the results do not depend on delivery order or on
micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, current_timestamp, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from farelake.functions.clock import hour_start
from farelake.functions.fares import has_pickup_time, paid_fare, revenue
from farelake.functions.text import utf8_text
from farelake.operators.distinct import record_digest
from farelake.operators.payloads import decode_messages
from farelake.schemas import build_schema
from farelake.sources.folders import Folder
from farelake.sources.keyed import KeyedTable
from farelake.streaming.running import (
    EVERY_TEN_SECONDS,
    Trigger,
    is_new_in_batch,
    start_upserting,
)

_LATEST_MESSAGE_SCHEMA = build_schema(
    key=StringType(),
    msg_time=TimestampType(),
    partition_id=LongType(),
    msg_offset=LongType(),
    value=StringType(),
)

# Hourly totals, versioned by micro-batch ID. The row with the highest ID is current.
_HOURLY_TOTALS_SCHEMA = build_schema(
    hour_start=TimestampType(),
    micro_batch=LongType(),
    trips=LongType(),
    paid_trips=LongType(),
    revenue=DoubleType(),
)


class LatestMessages:
    """The latest message for each key, ordered by timestamp, then partition, then offset.

    A message with a null value deletes its key. It is stored as a tombstone so that an older,
    late-arriving message cannot restore the key.
    """

    def __init__(self, folder: Folder) -> None:
        self.table = KeyedTable(folder, _LATEST_MESSAGE_SCHEMA, ["key"])

    def start(
        self, messages_df: DataFrame, trigger: Trigger = EVERY_TEN_SECONDS
    ) -> StreamingQuery:
        keyed_df = messages_df.filter(isnotnull("key")).withColumns(
            {name: utf8_text(name) for name in ("key", "value")}
        )
        return start_upserting(
            keyed_df,
            self.table,
            trigger,
            lambda batch_df, _: self.table.winners(batch_df),
        )

    def read(self) -> DataFrame:
        active_df = self.table.read().filter(isnotnull("value"))
        return active_df.select(
            "key", "value", "msg_time", "partition_id", "msg_offset"
        )


class HourlyFares:
    """Trip counts and revenue per pickup hour. Each trip counts once, even if duplicated or late.

    The state store holds a digest of each distinct trip, distributed evenly across the executors' disks.
    Deduplication uses an aggregation because it combines duplicates before the shuffle, whereas streaming
    ``dropDuplicates`` would send every duplicate of a hot key (e.g. from a stuck meter) to the same task.
    """

    def __init__(self, folder: Folder) -> None:
        self.table = KeyedTable(folder, _HOURLY_TOTALS_SCHEMA, ["hour_start"])

    def start(
        self, messages_df: DataFrame, trigger: Trigger = EVERY_TEN_SECONDS
    ) -> StreamingQuery:
        trips_df = (
            decode_messages(messages_df)
            .filter(has_pickup_time())
            .withColumn("batch_time", current_timestamp())
            .groupBy(
                record_digest().alias("trip"),
                hour_start("pickup_datetime").alias("hour_start"),
            )
            .agg(
                F.max(paid_fare()).alias("fare_amount"),
                is_new_in_batch("batch_time").alias("is_new"),
            )
        )
        return start_upserting(trips_df, self.table, trigger, self._add_to_totals)

    def read(self) -> DataFrame:
        return self.table.read().drop("micro_batch")

    def _add_to_totals(self, trips_df: DataFrame, batch_id: int) -> DataFrame:
        """Return updated totals for hours with new trips, skipping any written by an earlier attempt of this batch."""
        self.table.recover()
        increments_df = (
            trips_df.filter("is_new")
            .groupBy("hour_start")
            .agg(
                count("*").alias("trips"),
                count(paid_fare()).alias("paid_trips"),
                revenue().alias("revenue"),
            )
        )
        stored_batch_id = col("micro_batch")
        needs_update = bool_or(stored_batch_id.isNull()) & ~F.max(
            stored_batch_id
        ).eqNullSafe(batch_id)
        return (
            increments_df.unionByName(self.table.read(), allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                needs_update.alias("is_due"),
                *(
                    F.sum(name).alias(name)
                    for name in ("trips", "paid_trips", "revenue")
                )
            )
            .filter("is_due")
            .withColumn("micro_batch", lit(batch_id).cast("long"))
        )
