"""Topic monitors for message volume, unparseable messages and bursts of resent messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, TimestampType

from farelake.functions.clock import MINUTE, time_slot, within_seconds
from farelake.functions.text import utf8_text
from farelake.operators.frames import cached
from farelake.operators.payloads import all_null, decode_messages
from farelake.schemas import build_schema
from farelake.sources.folders import Folder
from farelake.sources.keyed import KeyedTable
from farelake.sources.ledger import TimeSlotTable, collect_distinct_slots
from farelake.streaming.running import (
    EVERY_TEN_SECONDS,
    Trigger,
    start_foreach_batch,
    start_upserting,
)

BURST_GAP = 5 * MINUTE

# A window's message count never decreases, so the row with the highest count is the latest.
_WINDOW_COUNTS_SCHEMA = build_schema(
    window_start=TimestampType(),
    messages=LongType(),
    value_bytes=LongType(),
    keyless=LongType(),
    unreadable=LongType(),
)

_RUN_SCHEMA = build_schema(
    first_time=TimestampType(), last_time=TimestampType(), messages=LongType()
)

# The message count per key and period never decreases, so the row with the highest count has the latest runs.
_PERIOD_RUNS_SCHEMA = build_schema(
    key=StringType(),
    period=LongType(),
    messages=LongType(),
    runs=ArrayType(_RUN_SCHEMA),
)


class FeedHealth:
    """Counts messages, bytes, null keys and unparseable messages over 1-hour windows sliding every 15 minutes.

    The state is one row per window, so windows stay open for late messages at almost no cost.
    """

    def __init__(self, folder: Folder) -> None:
        self.table = KeyedTable(folder, _WINDOW_COUNTS_SCHEMA, ["window_start"])

    def start(
        self, messages: DataFrame, trigger: Trigger = EVERY_TEN_SECONDS
    ) -> StreamingQuery:
        with_metrics = messages.withColumns(
            {"bytes": octet_length("value"), "is_keyless": isnull("key")}
        )
        counts = (
            decode_messages(with_metrics, keep=["msg_time", "bytes", "is_keyless"])
            .select(
                "msg_time", "bytes", "is_keyless", all_null().alias("is_unreadable")
            )
            .groupBy(
                F.window("msg_time", "1 hour", "15 minutes")["start"].alias(
                    "window_start"
                )
            )
            .agg(
                count("*").alias("messages"),
                coalesce(F.sum("bytes"), lit(0)).alias("value_bytes"),
                count_if("is_keyless").alias("keyless"),
                count_if("is_unreadable").alias("unreadable"),
            )
        )
        return start_upserting(counts, self.table, trigger)

    def read(self) -> DataFrame:
        return self.table.read().withColumn(
            "unreadable_share", col("unreadable") / col("messages")
        )


class ResendBursts:
    """Detects runs of two or more messages with the same key, each at most ``BURST_GAP`` after the previous one.

    A session window would send every message for a hot key to one task and keep every session in state
    indefinitely. Instead, each micro-batch appends one time span per key and ``BURST_GAP``-long slot to a
    ``TimeSlotTable``; a key's messages in one slot always belong to one run. It then merges the spans of each
    affected key and ``folder_hours`` period, and upserts the bursts. Only runs near a period boundary can
    continue in another period, so ``read`` only has to merge those.
    """

    def __init__(self, folder: Folder, folder_hours: int = 1) -> None:
        self.ledger = TimeSlotTable(
            folder / "ledger",
            build_schema(_RUN_SCHEMA, key=StringType()),
            BURST_GAP,
            folder_hours,
        )
        self.table = KeyedTable(folder, _PERIOD_RUNS_SCHEMA, ["key", "period"])

    def start(
        self, messages: DataFrame, trigger: Trigger = EVERY_TEN_SECONDS
    ) -> StreamingQuery:
        keyed_messages = messages.filter(isnotnull("key")).select(
            utf8_text("key").alias("key"), "msg_time"
        )
        return start_foreach_batch(
            keyed_messages, self._record_and_chain, self.table.folder, trigger
        )

    def read(self) -> DataFrame:
        runs = self.table.read().select("key", inline("runs"))
        merged_runs = _merge_adjacent_runs(runs.filter(self._is_open()), ["key"])
        return (
            runs.filter(~self._is_open())
            .unionByName(merged_runs)
            .filter("messages > 1")
        )

    def _record_and_chain(self, batch: DataFrame, micro_batch_id: int) -> None:
        time_bounds = F.min("msg_time").alias("first_time"), F.max("msg_time").alias(
            "last_time"
        )
        by_slot = batch.groupBy("key", time_slot("msg_time", BURST_GAP).alias("slot"))
        with cached(by_slot.agg(*time_bounds, count("*").alias("messages"))) as spans:
            self.ledger.append(spans, micro_batch_id)
            stored_spans = self.ledger.read_periods(collect_distinct_slots(spans))

        key_columns = self.table.key
        affected_spans = stored_spans.join(
            stored_spans.filter(col("micro_batch") == micro_batch_id),
            key_columns,
            "left_semi",
        )
        candidate_runs = collect_list(
            when((col("messages") > 1) | self._is_open(), struct(*_RUN_SCHEMA.names))
        )
        by_period = _merge_adjacent_runs(
            affected_spans.repartition(*key_columns).distinct(), key_columns
        ).groupBy(*key_columns)
        period_runs = by_period.agg(
            F.sum("messages").alias("messages"),
            sort_array(candidate_runs).alias("runs"),
        )
        self.table.put(period_runs.filter(size("runs") > 0))

    def _is_open(self) -> Column:
        """Return whether a run starts in the first slot or ends in the last slot of its period."""
        num_slots = self.ledger.slots_per_period
        start_slot, end_slot = (
            pmod(time_slot(column, BURST_GAP), lit(num_slots))
            for column in ("first_time", "last_time")
        )
        return (start_slot == 0) | (end_slot == num_slots - 1)


def _merge_adjacent_runs(runs: DataFrame, key_columns: list[str]) -> DataFrame:
    """Merge the runs in each group that overlap or are at most ``BURST_GAP`` apart."""
    window = Window.partitionBy(*key_columns).orderBy("first_time")
    previous_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "opens",
            when(
                within_seconds(previous_max_end, "first_time", BURST_GAP), 0
            ).otherwise(1),
        )
        .withColumn("chain", F.sum("opens").over(window))
        .groupBy(*key_columns, "chain")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("messages").alias("messages"),
        )
        .drop("chain")
    )
