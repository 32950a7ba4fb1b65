"""Tests for how streaming jobs handle restarts, replayed micro-batches and late messages."""

import pytest

from farelake.analytics.tariffs import FareLine, median_route_fares
from farelake.operators import joins
from farelake.plans.publish import publish_requests
from farelake.schemas import REQUEST_SCHEMA
from farelake.sources.keyed import CompactionPolicy, KeyedTable
from farelake.sources.layers import ParquetLayer
from farelake.sources.topics import FolderTopic
from farelake.streaming.delivery import DeliveryCheck
from farelake.streaming.monitors import FeedHealth, ResendBursts
from farelake.streaming.refining import start_refining
from farelake.streaming.running import AVAILABLE_NOW
from farelake.streaming.scoring import start_fare_alerts, start_fare_scoring
from farelake.streaming.tables import HourlyFares, LatestMessages
from farelake.workspace import materialize
from tests.builders import (
    TUESDAY,
    make_timestamp,
    delete_last_commit,
    message,
    messages,
    make_null_trip_row,
    requests,
    make_trip,
    trip_json,
    make_trip_row,
    trips,
)
from tests.comparing import to_multiset


@pytest.fixture
def output(folder):
    return folder / "output"


@pytest.fixture
def always_compact(monkeypatch):
    monkeypatch.setattr(KeyedTable, "compaction", CompactionPolicy(files=0, growth=0))


@pytest.fixture
def run(spark, folder, output):
    """Return a helper that runs a job once per batch of messages, then replays the last micro-batch."""
    topic = FolderTopic(folder / "topic")

    def run_with_replay(start_query, *batches):
        for batch in batches:
            topic.publish(messages(spark, *batch))
            start_query(topic.stream(), trigger=AVAILABLE_NOW).awaitTermination()
        delete_last_commit(output)
        replay_query = start_query(topic.stream(), trigger=AVAILABLE_NOW)
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0].batchId == len(batches) - 1

    return run_with_replay


def test_refining_deduplicates_per_day_across_runs(run, output):
    silver = ParquetLayer(output)
    run(
        lambda stream, trigger: start_refining(stream, silver, trigger),
        [
            message(0, trip_json(fare_amount=0.0)),
            message(1, None),
            message(2, trip_json("b"), time=make_timestamp(days=1)),
        ],
        [
            message(3, trip_json(fare_amount=-0.0)),
            message(4, "{}"),
            message(5, trip_json("b")),
        ],
    )
    expected = [
        make_trip_row(fare_amount=0.0),
        make_null_trip_row(),
        make_trip_row("b"),
        make_trip_row("b", date=TUESDAY),
    ]
    assert to_multiset(silver.read()) == to_multiset(expected)


def test_refining_deduplicates_after_state_expires(spark, run, output):
    silver = ParquetLayer(output)
    silver.append(trips(spark, make_trip("from a batch job")))
    batch = [message(0, trip_json()), message(1, trip_json("from a batch job"))]
    run(
        lambda stream, trigger: start_refining(
            stream, silver, trigger, memory="1 millisecond"
        ),
        batch,
        batch,
    )
    assert to_multiset(silver.read()) == to_multiset(
        [make_trip_row(), make_trip_row("from a batch job")]
    )


def test_latest_messages_keeps_last_update_within_request(spark, folder, output):
    topic = FolderTopic(folder / "topic")
    latest = LatestMessages(output)
    publish_requests(
        requests(spark, '[{"key":"a","fare_amount":9}, {"key":"a","fare_amount":10}]'),
        topic,
    )
    latest.start(topic.stream(), AVAILABLE_NOW).awaitTermination()
    assert latest.read().first().value == '{"key":"a","fare_amount":10}'


def test_only_newer_message_restores_tombstoned_key(run, output, always_compact):
    latest = LatestMessages(output)
    run(
        latest.start,
        [
            message(0, None, "gone"),
            message(1, None, "back"),
            message(2, "", "blank"),
            message(3, "x", None),
        ],
        [
            message(4, "older", "gone", make_timestamp(seconds=-1)),
            message(0, "newer", "back", partition=1),
        ],
    )
    assert to_multiset(latest.read().select("key", "value")) == to_multiset(
        [("back", "newer"), ("blank", "")]
    )
    assert latest.table.versions().count() == 3


def test_hourly_fares_deduplicate_resends_and_include_late_trips(spark, run, output):
    hourly_fares = HourlyFares(output)
    original_provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    run(
        hourly_fares.start,
        [
            message(0, trip_json()),
            message(
                1, trip_json("far ahead", pickup_datetime=make_timestamp(days=900))
            ),
        ],
        [
            message(2, trip_json(), time=make_timestamp(days=30)),
            message(3, trip_json("unpaid", fare_amount=-1)),
        ],
    )
    assert to_multiset(hourly_fares.read()) == to_multiset(
        [(make_timestamp(), 2, 1, 8.5), (make_timestamp(days=900), 1, 1, 8.5)]
    )
    assert (
        spark.conf.get("spark.sql.streaming.stateStore.providerClass")
        == original_provider
    )


def test_hourly_fares_are_not_double_counted_on_replay_after_compaction(
    run, output, always_compact
):
    hourly_fares = HourlyFares(output)
    run(
        hourly_fares.start,
        [message(0, trip_json())] * 30,
        [message(1, trip_json()), message(2, trip_json("b"))],
    )
    assert to_multiset(hourly_fares.read()) == to_multiset(
        [(make_timestamp(), 2, 2, 17.0)]
    )


def test_feed_health_counts_message_arriving_weeks_late(run, output):
    health = FeedHealth(output)
    run(
        health.start,
        [message(0, '{"key": 1}'), message(1, None, time=make_timestamp(days=30))],
        [message(2, "{}", None)],
    )
    windows_df = health.read().filter("messages = 2")
    assert to_multiset(windows_df) == to_multiset(
        (make_timestamp(minutes=-15 * i), 2, 12, 1, 1, 0.5) for i in range(4)
    )


def test_late_message_merges_two_bursts(run, output):
    bursts = ResendBursts(output)
    timestamps = [
        make_timestamp(),
        make_timestamp(),
        make_timestamp(minutes=10),
        make_timestamp(minutes=15, microseconds=1),
    ]
    run(
        bursts.start,
        [message(0, "", time=timestamp) for timestamp in timestamps],
        [message(1, None, time=make_timestamp(minutes=5))],
    )
    assert to_multiset(bursts.read()) == to_multiset(
        [("k", make_timestamp(), make_timestamp(minutes=10), 4)]
    )


def test_burst_spans_hour_boundary(run, output):
    bursts = ResendBursts(output)
    first_hour_batch, second_hour_batch = (
        [message(0, "", time=make_timestamp(minutes=m)) for m in minutes]
        for minutes in ((20, 21, 55), (60, 65, 119))
    )
    run(bursts.start, second_hour_batch, first_hour_batch)
    expected = [
        ("k", make_timestamp(minutes=20), make_timestamp(minutes=21), 2),
        ("k", make_timestamp(minutes=55), make_timestamp(minutes=65), 3),
    ]
    assert to_multiset(bursts.read()) == to_multiset(expected)


def test_delivery_check_matches_late_message_across_midnight(
    spark, run, folder, output
):
    delivery_check = DeliveryCheck(output)
    before_midnight = make_timestamp(hours=11, minutes=55)
    body = f"[{trip_json('delivered')}, {trip_json('too late')}]"
    requests(spark, body, time=before_midnight).write.parquet(
        (folder / "requests").path
    )
    request_stream = spark.readStream.schema(REQUEST_SCHEMA).parquet(
        (folder / "requests").path
    )
    run(
        lambda stream, trigger: delivery_check.start(request_stream, stream, trigger),
        [
            message(
                0,
                trip_json("delivered"),
                time=make_timestamp(hours=11, minutes=55, microseconds=-1),
            )
        ],
        [
            message(
                1, trip_json("delivered"), time=make_timestamp(hours=12, minutes=5)
            ),
            message(
                2,
                trip_json("too late"),
                time=make_timestamp(hours=12, minutes=5, microseconds=1),
            ),
        ],
    )
    assert to_multiset(delivery_check.read()) == to_multiset(
        [(0, 0, 1, make_timestamp(hours=12, minutes=5)), (0, 1, 0, None)]
    )

    delivery_check.write_undelivered(folder / "undelivered")
    retry_topic = FolderTopic(folder / "resent")
    retry_topic.publish(spark.read.parquet((folder / "undelivered").path))
    assert to_multiset(retry_topic.read().select("key")) == to_multiset([("too late",)])


def test_delivery_check_matches_request_read_after_its_messages(spark, folder, output):
    delivery_check = DeliveryCheck(output)
    topic = FolderTopic(folder / "topic")
    requests_dir = folder / "requests"
    duplicate_messages = [
        message(offset, trip_json(), time=make_timestamp(hours=12, minutes=offset % 2))
        for offset in range(50)
    ]
    topic.publish(messages(spark, *duplicate_messages))
    for batch_id, key in enumerate(["never sent", "a"]):
        body = f"[{trip_json(key)}, {trip_json(key)}]"
        request_df = requests(
            spark, body, time=make_timestamp(hours=11, minutes=59), first_id=batch_id
        )
        request_df.write.parquet(requests_dir.path, mode="append")
        request_stream = spark.readStream.schema(REQUEST_SCHEMA).parquet(
            requests_dir.path
        )
        delivery_check.start(
            request_stream, topic.stream(), AVAILABLE_NOW
        ).awaitTermination()

    delivered_rows = [(1, pos, 50, make_timestamp(hours=12)) for pos in (0, 1)]
    assert to_multiset(delivery_check.read()) == to_multiset(
        [(0, 0, 0, None), (0, 1, 0, None), *delivered_rows]
    )


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_ROWS, 0], ids=["broadcast", "salted"]
)
def test_alerts_are_raised_once(spark, run, output, monkeypatch, as_if_large, limit):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    history_df = trips(
        spark, *(make_trip(fare_amount=fare) for fare in (1.0, 2.0, 3.0, 4.0, 5.0, 6.0))
    )
    median_fares_df = materialize(median_route_fares(history_df))
    run(
        lambda stream, trigger: start_fare_alerts(
            stream, median_fares_df, output, trigger
        ),
        [
            message(0, trip_json(fare_amount=6.0)),
            message(1, trip_json(fare_amount=99, dropoff_latitude=51)),
        ],
        [message(2, trip_json(fare_amount=6.01))],
    )
    result_df = spark.read.parquet(output.path).select(
        "msg_offset", "usual_fare", "is_alert"
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 3.0, False), (1, None, False), (2, 3.0, True)]
    )


def test_trips_are_scored_once_by_the_saved_model(spark, run, folder, output):
    FareLine(3.0, 2.0).save(folder / "model")
    zero_distance_payload = trip_json(
        fare_amount=None, dropoff_longitude=10.005, dropoff_latitude=50.005
    )
    run(
        lambda stream, trigger: start_fare_scoring(
            stream, folder / "model", output, trigger
        ),
        [message(0, trip_json(dropoff_latitude=60))],
        [message(1, zero_distance_payload)],
    )
    assert to_multiset(spark.read.parquet(output.path)) == to_multiset(
        [(0, 1, 0.0, None, 3.0)]
    )
