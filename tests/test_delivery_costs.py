"""Tests that the delivery check finds every match while shuffling little more than each micro-batch's digests."""

import random

import pytest
from pyspark.sql.functions import col, count, count_if

from farelake.operators import joins
from farelake.schemas import REQUEST_SCHEMA
from farelake.sources.topics import FolderTopic
from farelake.streaming.delivery import DeliveryCheck
from farelake.streaming.running import AVAILABLE_NOW
from tests.builders import (
    make_timestamp,
    delete_last_commit,
    message,
    messages,
    requests,
    trip_json,
)
from tests.comparing import to_multiset
from tests.measuring import count_bytes_shuffled, run_in_job_group, count_rows_shuffled


@pytest.fixture
def check(folder) -> DeliveryCheck:
    return DeliveryCheck(folder / "output")


@pytest.fixture
def deliver(spark, folder, check):
    """Provide a function that writes requests and messages, runs the check to completion and returns its job group."""
    topic = FolderTopic(folder / "topic")
    requests_folder = folder / "requests"

    def run_check(message_rows, bodies=()):
        requests(spark, *(f"[{', '.join(body)}]" for body in bodies)).write.parquet(
            requests_folder.path, mode="ignore"
        )
        if message_rows:
            topic.publish(messages(spark, *message_rows).coalesce(1))
        query = check.start(
            spark.readStream.schema(REQUEST_SCHEMA).parquet(requests_folder.path),
            topic.stream(),
            AVAILABLE_NOW,
        )
        query.awaitTermination()
        return query.runId

    return run_check


def test_micro_batch_does_not_shuffle_unrelated_trips_in_same_slots(
    spark, check, deliver, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    records = [trip_json(f"trip {i}") for i in range(2000)]
    deliver(list(map(message, range(20, 2000), records[20:])), [records])

    assert (
        count_rows_shuffled(spark, deliver(list(map(message, range(20), records))))
        < 500
    )
    assert to_multiset(check.read()) == to_multiset(
        (0, pos, 1, make_timestamp()) for pos in range(2000)
    )


def test_only_undelivered_payloads_are_shuffled(
    spark, folder, check, deliver, as_if_large
):
    records = [
        trip_json(f"trip {i}", note=random.Random(i).randbytes(5000).hex())
        for i in range(200)
    ]
    check_job_group = deliver(list(map(message, range(199), records)), [records])
    write_job_group = run_in_job_group(
        spark, lambda: check.write_undelivered(folder / "undelivered")
    )

    assert count_bytes_shuffled(spark, check_job_group) + count_bytes_shuffled(
        spark, write_job_group
    ) < 0.2 * sum(map(len, records))
    assert to_multiset(
        spark.read.parquet((folder / "undelivered").path).select("pos", "key")
    ) == to_multiset([(199, "trip 199")])


def test_replayed_micro_batch_is_counted_once_for_records_with_same_timestamp(
    check, deliver
):
    duplicated, unique, retried = map(trip_json, ("twice", "lone", "retried"))
    deliver(
        [message(0, duplicated), message(1, unique)],
        [[retried, duplicated, duplicated, unique], [retried]],
    )
    deliver(
        [
            message(2, duplicated),
            message(3, duplicated),
            message(4, unique),
            message(5, retried, time=make_timestamp(minutes=10)),
        ]
    )
    delete_last_commit(check.table.folder)
    deliver([])

    retried_rows = [(batch_id, 0, 1, make_timestamp(minutes=10)) for batch_id in (0, 1)]
    assert to_multiset(check.read()) == to_multiset(
        [
            *retried_rows,
            (0, 1, 3, make_timestamp()),
            (0, 2, 3, make_timestamp()),
            (0, 3, 2, make_timestamp()),
        ]
    )


@pytest.mark.parametrize(
    ("words", "most"), [(1000, 1300), (10, 20_000)], ids=["roomy", "overfull"]
)
def test_prefilter_keeps_every_matching_row_once(spark, monkeypatch, words, most):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    filtered_df = joins.prefilter_by_keys(
        spark.range(20_000), spark.range(0, 20_000, 20), ["id"]
    )
    match_count, row_count = filtered_df.agg(
        count_if(col("id") % 20 == 0), count("*")
    ).first()
    assert match_count == 1000 and row_count <= most
