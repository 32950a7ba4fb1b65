"""Run jobs in sequence on one lake directory and check that none undoes another. Invalid payloads are synthetic."""

from functools import partial

import pytest

from farelake.errors import IncompleteDay, LakeError
from farelake.plans import promote, refine, refresh
from farelake.plans.archive import archive_days
from farelake.plans.catch_up import catch_up_gold, catch_up_silver
from farelake.plans.changes import write_change_feed
from farelake.plans.maintain import run_maintenance
from farelake.plans.repair import repair_raw
from farelake.plans.upkeep import purge_keys, get_tombstone_keys
from farelake.schemas import SAVED_OFFSET_SCHEMA, TRIP_WITH_PAYMENT_SCHEMA
from farelake.sources.lake import Lake
from farelake.sources.topics import FolderTopic
from farelake.streaming.landing import start_landing
from farelake.streaming.running import AVAILABLE_NOW
from tests.builders import (
    MONDAY,
    TUESDAY,
    make_timestamp,
    list_data_files,
    make_dataframe,
    message,
    messages,
    payloads,
    make_trip,
    trip_json,
    trips,
)
from tests.comparing import to_multiset


def ingest_messages(spark, lake, *input_messages):
    topic = FolderTopic(lake.root / "topic")
    topic.publish(messages(spark, *input_messages))
    start_landing(
        topic.stream(), lake.raw, "msg_time", AVAILABLE_NOW
    ).awaitTermination()


def make_committed_offset_df(spark, offset):
    commit = {
        "micro_batch": 0,
        "partition_id": 0,
        "next_offset": offset,
        "batch_time": make_timestamp(),
        "is_committed": True,
    }
    return make_dataframe(spark, [commit], SAVED_OFFSET_SCHEMA)


def test_job_sequence_does_not_lose_duplicate_or_undelete_data(spark, folder):
    base_schema_lake = Lake(folder)
    lake = Lake(folder, TRIP_WITH_PAYMENT_SCHEMA)
    message_with_tip = message(0, trip_json("tipped", tip_amount=2))
    landed_messages = [
        message_with_tip,
        message(1, trip_json("gone")),
        message(2, trip_json("gone"), time=make_timestamp(days=1)),
    ]
    ingest_messages(spark, lake, *landed_messages)
    refresh.backfill(base_schema_lake)
    refresh.refresh_day(lake, MONDAY)

    for job in (
        partial(refresh.refresh_day, base_schema_lake, MONDAY),
        partial(
            promote.promote_checked,
            base_schema_lake.silver,
            base_schema_lake.gold,
            folder / "held",
            [MONDAY],
        ),
        partial(
            catch_up_silver, base_schema_lake.raw_layers(), base_schema_lake.silver
        ),
        partial(catch_up_gold, base_schema_lake.silver, base_schema_lake.gold),
    ):
        with pytest.raises(LakeError, match="tip_amount"):
            job()

    purge_keys(
        lake.silver, get_tombstone_keys(messages(spark, message(9, None, "gone")))
    )
    archive_days(lake.raw, lake.archive, [MONDAY])
    late_message = message(3, trip_json("late"))
    ingest_messages(spark, lake, late_message)
    topic_df = messages(
        spark, *landed_messages, late_message, message(4, trip_json("lost"))
    )
    with pytest.raises(IncompleteDay):
        repair_raw(topic_df, make_committed_offset_df(spark, 5), lake.raw)
    assert (
        repair_raw(
            topic_df, make_committed_offset_df(spark, 5), lake.raw, lake.archive
        ).count()
        == 1
    )

    catch_up_silver(lake.raw_layers(), lake.silver)
    catch_up_gold(lake.silver, lake.gold)
    for layer in (lake.silver, lake.gold):
        assert layer.days() == [MONDAY]
        assert to_multiset(layer.read().select("key", "tip_amount")) == to_multiset(
            [("tipped", 2.0), ("late", None), ("lost", None)]
        )
    assert catch_up_silver(lake.raw_layers(), lake.silver).first().action == "current"


def test_rebuilds_preserve_salvaged_trips(spark, folder):
    lake = Lake(folder)
    quarantine = refine.open_quarantine(folder / "quarantine")
    lake.raw.append(
        payloads(spark, trip_json("plain"), trip_json("mended", fare_amount="9,5"))
    )
    run_strict_refine = partial(
        refine.refine_strictly, lake.raw, lake.silver, quarantine, [MONDAY]
    )
    run_strict_refine()
    refine.reprocess_quarantine(quarantine, lake.silver, [MONDAY])

    assert catch_up_silver([lake.raw], lake.silver).first().action == "current"
    for rebuild in (partial(refresh.refresh_day, lake, MONDAY), run_strict_refine):
        rebuild()
        assert to_multiset(
            lake.silver.read().select("key", "fare_amount")
        ) == to_multiset([("plain", 8.5), ("mended", 9.5)])


@pytest.mark.parametrize("damaged", ["raw", "archive"])
def test_backfill_fails_on_missing_file_even_with_late_data_for_archived_day(
    spark, scratch, damaged
):
    lake = Lake(scratch)
    ingest_messages(
        spark,
        lake,
        message(0, trip_json("old")),
        message(1, trip_json("recent"), time=make_timestamp(days=1)),
    )
    refresh.backfill(lake)
    archive_days(lake.raw, lake.archive, [MONDAY])
    list_data_files(getattr(lake, damaged).folder).pop().unlink()
    ingest_messages(spark, lake, message(2, trip_json("late")))

    with pytest.raises(IncompleteDay):
        refresh.backfill(lake)
    assert to_multiset(lake.gold.read().select("key")) == to_multiset(
        [("old",), ("recent",)]
    )


def test_maintenance_is_idempotent(spark, folder):
    lake = Lake(folder)
    topic = FolderTopic(folder / "topic")
    trip_payloads = [trip_json(key) for key in ("landed", "lost", "pending", "gone")]
    topic.publish(
        messages(
            spark, *map(message, range(1, 5), trip_payloads), message(0, None, "gone")
        )
    )
    lake.raw.append(payloads(spark, trip_payloads[0]))
    lake.silver.append(
        trips(
            spark,
            make_trip("gone", date="2025-01-01"),
            make_trip("old", date="2025-01-02"),
        )
    )
    lake.gold.append(trips(spark, make_trip("stale", date=TUESDAY)))

    for _ in range(2):
        run_maintenance(
            lake, topic, make_committed_offset_df(spark, 3), archive_before=TUESDAY
        )
        assert sorted(row.key for row in lake.gold.read().collect()) == [
            "landed",
            "lost",
            "old",
            "pending",
        ]
        assert lake.raw.read().count() + lake.archive.read().count() == 4


def test_change_feed_emits_update_only_for_one_to_one_key_match(spark, folder):
    gold_rows = [
        make_trip("same", fare_amount=-0.0),
        make_trip("fixed"),
        make_trip(None),
        *[make_trip("copies")] * 3,
        *[make_trip("twice")] * 2,
    ]
    changed_rows = [
        make_trip(key, fare_amount=None, passenger_count=2)
        for key in ("fixed", None, "twice")
    ]
    silver_rows = [
        make_trip("same", fare_amount=0.0),
        make_trip("copies"),
        *changed_rows,
    ]

    feed = write_change_feed(
        trips(spark, *gold_rows), trips(spark, *silver_rows), folder
    )

    updates = [
        ("fixed", f"update_{suffix}", "fare_amount,passenger_count")
        for suffix in ("before", "after")
    ]
    deletes = [
        (key, "delete", None) for key in (None, "copies", "copies", "twice", "twice")
    ]
    inserts = [(key, "insert", None) for key in (None, "twice")]
    assert to_multiset(
        feed.read().select("key", "change", "changed_fields")
    ) == to_multiset(updates + deletes + inserts)
    assert (
        write_change_feed(
            trips(spark, *silver_rows), trips(spark, *silver_rows), folder
        )
        .read()
        .count()
        == 0
    )
