"""Publish requests and persist each outcome, so that a retry sends only undelivered requests."""

import logging
from collections import deque
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, getbit, lit, xxhash64
from pyspark.sql.types import IntegerType, LongType, StringType

from farelake.operators.payloads import with_arrival_date
from farelake.plans.publish import build_request_messages
from farelake.schemas import build_schema
from farelake.sources.folders import Folder
from farelake.sources.layers import collect_distinct_days
from farelake.sources.topics import Topic
from farelake.workspace import scratch_space

log = logging.getLogger(__name__)

NO_RECORDS = "no_records"
ALREADY_DELIVERED = "already_delivered"
FAILED = "failed"
DELIVERED = "delivered"

_OUTCOME_SCHEMA = build_schema(
    run_no=IntegerType(), batch_id=LongType(), outcome=StringType(), error=StringType()
)
_MAX_ERROR_LENGTH = 1000


class Outbox:
    """Tracks the outcome of every request in every run. Requests are identified by ``batch_id`` alone.

    Spark reports success only for a whole write, so a run first sends everything at once and bisects on
    failure: by arrival date, then within a day down to single requests. It marks the rest of a day as failed
    after ``max_consecutive_failures``, which indicates an outage rather than a few bad requests.

    Delivery is at least once. A broker may accept part of a failed write, and a run may stop between a write
    and recording its outcome. Those messages are resent, and the refine step deduplicates them.
    """

    def __init__(self, folder: Folder, max_consecutive_failures: int = 8) -> None:
        self.folder = folder
        self.patience = max_consecutive_failures

    def read(self) -> DataFrame:
        """Return the ``outcome`` and any send ``error`` per ``run_no`` (starting at 1) and ``batch_id``."""
        paths = [self.folder.path] if self.folder.visible_names() else []
        return (
            self.folder.spark.read.schema(_OUTCOME_SCHEMA)
            .parquet(*paths)
            .select(*_OUTCOME_SCHEMA.names)
        )

    def send(self, requests: DataFrame, topic: Topic) -> DataFrame:
        """Publish the requests that no earlier run has delivered, and return the outcomes of this run."""
        run_no = 1 + max(
            (int(name.partition("=")[2]) for name in self.folder.visible_names()),
            default=0,
        )
        delivered_df = (
            self.read().filter(col("outcome") == DELIVERED).select("batch_id")
        )
        with scratch_space(self.folder.spark) as scratch:
            pending_df = requests.join(delivered_df, "batch_id", "left_anti")
            messages = scratch.store(
                with_arrival_date(build_request_messages(pending_df), "msg_time")
            )
            run = _OutboxRun(self, run_no, messages, topic)
            run.note(
                requests.join(delivered_df, "batch_id", "left_semi"), ALREADY_DELIVERED
            )
            run.note(
                pending_df.join(messages.filter("pos = 0"), "batch_id", "left_anti"),
                NO_RECORDS,
            )
            run.send_days(collect_distinct_days(messages))
        return self.read().filter(col("run_no") == run_no)


class _OutboxRun:
    def __init__(
        self, outbox: Outbox, run_no: int, messages: DataFrame, topic: Topic
    ) -> None:
        self._outbox = outbox
        self._number = run_no
        self._messages = messages
        self._topic = topic

    def note(self, requests: DataFrame, outcome: str, error: str | None = None) -> None:
        outcomes_df = requests.select(
            lit(self._number), "batch_id", lit(outcome), lit(error).cast("string")
        )
        outcomes_df.toDF(*_OUTCOME_SCHEMA.names).write.parquet(
            self._outbox.folder.path, mode="append", partitionBy="run_no"
        )

    def send_days(self, days: Sequence[str]) -> None:
        if len(days) == 1:
            self._send_day(col("date") == days[0])
        elif days and self._failure_of(col("date").isin(days)):
            self.send_days(days[: len(days) // 2])
            self.send_days(days[len(days) // 2 :])

    def _send_day(self, day_predicate: Column) -> None:
        """Send one day's messages, bisecting failed sends on the next bit of a run-specific ``batch_id`` hash."""
        queue, consecutive_failures, error = deque([(day_predicate, 0)]), 0, None
        while queue and consecutive_failures < self._outbox.patience:
            predicate, bit_index = queue.popleft()
            request_count = self._requests_in(predicate).count()
            if request_count == 0:
                continue
            error = self._failure_of(predicate)
            consecutive_failures = consecutive_failures + 1 if error else 0
            if error and request_count == 1:
                self.note(self._requests_in(predicate), FAILED, error)
            elif error:
                hash_bit = getbit(
                    xxhash64("batch_id", lit(self._number)), lit(bit_index % 64)
                )
                queue += [
                    (predicate & (hash_bit == bit_value), bit_index + 1)
                    for bit_value in (0, 1)
                ]
        if queue:
            self.note(
                self._requests_in(
                    array_contains(array(*(predicate for predicate, _ in queue)), True)
                ),
                FAILED,
                error,
            )

    def _failure_of(self, predicate: Column) -> str | None:
        """Publish the matching messages. Return the error on failure, or record their requests as delivered."""
        try:
            self._topic.publish(self._messages.filter(predicate).drop("date"))
        except (Py4JJavaError, PySparkException, OSError) as error:
            error_message = f"{type(error).__name__}: {error}"[:_MAX_ERROR_LENGTH]
            log.info("a send failed: %s", error_message)
            return error_message
        self.note(self._requests_in(predicate), DELIVERED)
        return None

    def _requests_in(self, predicate: Column) -> DataFrame:
        return self._messages.filter(predicate & (col("pos") == 0))
