"""Test the write scope and idempotency of merges, compaction, purges, archiving and repairs."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import upper

from farelake.errors import ArchiveMismatch, IncompleteDay, LakeError
from farelake.plans import archive, merge, promote, refresh, repair, upkeep
from farelake.plans.pickup_days import FareSummary, TripsByPickupDay
from farelake.schemas import SAVED_OFFSET_SCHEMA, TRIP_WITH_PAYMENT_SCHEMA
from farelake.sources import withdrawals
from farelake.sources.lake import Lake
from farelake.sources.layers import ParquetLayer
from farelake.sources.raw import RawLayer, open_raw_archive
from farelake.sources.topics import FolderTopic
from farelake.streaming.landing import start_landing
from farelake.streaming.running import AVAILABLE_NOW
from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_timestamp,
    list_data_files,
    make_dataframe,
    message,
    messages,
    payloads,
    make_trip,
    trip_json,
    make_trip_row,
    trips,
)
from tests.comparing import to_multiset


@pytest.fixture
def silver(scratch):
    return ParquetLayer(scratch / "silver")


@pytest.fixture
def raw(scratch):
    return RawLayer(scratch / "raw")


@pytest.fixture
def archived(scratch):
    return open_raw_archive(scratch / "archive")


def get_changed_partitions(files_before: set[Path], files_after: set[Path]) -> set[str]:
    return {file.parent.name.split("=")[1] for file in files_before ^ files_after}


def ingest_messages(spark, scratch, raw, *records):
    topic = FolderTopic(scratch / "topic")
    topic.publish(messages(spark, *records))
    start_landing(topic.stream(), raw, "msg_time", AVAILABLE_NOW).awaitTermination()


def test_append_new_records_deduplicates_without_rewriting_files(spark, silver):
    silver.append(
        trips(spark, make_trip(None, fare_amount=0.0), make_trip("held", date=TUESDAY))
    )
    incoming_df = trips(
        spark,
        make_trip(None, fare_amount=-0.0),
        make_trip("new", date=WEDNESDAY),
        make_trip("new", date=TUESDAY),
    )
    files_before = list_data_files(silver.folder)

    assert to_multiset(merge.append_new_records(incoming_df, silver)) == to_multiset(
        [make_trip_row("new", date=TUESDAY)]
    )
    files_after = list_data_files(silver.folder)
    assert merge.append_new_records(incoming_df, silver).count() == 0
    assert files_before < files_after == list_data_files(silver.folder)


def test_repeated_merge_writes_no_new_versions(spark, scratch):
    table = merge.CurrentTrips(scratch / "current")
    table.load(
        trips(
            spark,
            make_trip("same"),
            make_trip("fixed"),
            make_trip("newer", date=WEDNESDAY),
        )
    )
    incoming_df = trips(
        spark,
        make_trip("same"),
        make_trip("fixed", fare_amount=9.0),
        make_trip("newer"),
        make_trip("first"),
        make_trip(None),
    )

    for _ in range(2):
        table.merge(incoming_df)
        changes = dict(table.read().select("key", "change").collect())
        assert changes == {
            "same": "kept",
            "fixed": "updated",
            "newer": "kept",
            "first": "inserted",
        }
        assert table.table.versions().count() == 5


def test_late_trips_modify_only_their_pickup_day_partitions(spark, scratch):
    trips_by_pickup_day = TripsByPickupDay(scratch)
    dated_table = trips_by_pickup_day.trips
    undated_table = trips_by_pickup_day.undated
    trips_by_pickup_day.merge(
        trips(
            spark,
            make_trip("a"),
            make_trip("b", pickup_datetime=make_timestamp(days=1)),
        )
    )
    files_before = list_data_files(dated_table.folder)

    late_trips = [
        make_trip("a", date=WEDNESDAY),
        make_trip("late", date=WEDNESDAY),
        make_trip(pickup_datetime=None, date=WEDNESDAY),
    ]
    for _ in range(2):
        trips_by_pickup_day.merge(trips(spark, *late_trips))

    assert to_multiset(dated_table.read().select("key", "pickup_day")) == to_multiset(
        [("a", MONDAY), ("late", MONDAY), ("b", TUESDAY)]
    )
    assert get_changed_partitions(
        files_before, list_data_files(dated_table.folder)
    ) == {MONDAY}
    assert to_multiset(undated_table.read()) == to_multiset(
        [make_trip_row(pickup_datetime=None, date=WEDNESDAY)]
    )


def test_fare_summary_upserts_only_changed_rows(spark, scratch, monkeypatch):
    summary = FareSummary(scratch)
    summary.merge(
        trips(
            spark,
            make_trip("a"),
            make_trip("b", pickup_datetime=make_timestamp(days=1)),
        )
    )

    late_trips_df = trips(
        spark,
        make_trip("a", date=WEDNESDAY),
        make_trip("free", fare_amount=0.0, passenger_count=-2, date=WEDNESDAY),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            summary.table,
            "put",
            Mock(side_effect=OSError("stopped between the two writes")),
        )
        summary.merge(late_trips_df)
    for _ in range(2):
        summary.merge(late_trips_df)

    assert to_multiset(summary.read().drop("pickup_day")) == to_multiset(
        [(2, 1, 8.5, 8.5, 1), (1, 1, 8.5, 8.5, 1)]
    )
    assert sorted(row.trips for row in summary.table.versions().collect()) == [1, 1, 1]


def write_fragmented_partitions(spark, layer):
    """Write six files of ten identical trips each for Monday, two small files for Tuesday and one for Wednesday."""
    for _ in range(6):
        layer.append(trips(spark, *[make_trip()] * 10))
    layer.append(trips(spark, make_trip("b", date=TUESDAY)))
    layer.append(trips(spark, make_trip(None, date=TUESDAY), make_trip(date=WEDNESDAY)))


def test_compaction_sizes_files_per_partition_and_skips_compact_partitions(
    spark, silver, as_if_large
):
    write_fragmented_partitions(spark, silver)
    expected = to_multiset(silver.read())
    files_before = list_data_files(silver.folder)

    upkeep.compact(silver, rows_per_file=20)

    file_counts = {
        day: count for day, _, count in upkeep.count_files_per_day(silver).collect()
    }
    assert (
        file_counts[MONDAY] in (2, 3)
        and file_counts[TUESDAY] == file_counts[WEDNESDAY] == 1
    )
    assert files_before & list_data_files(silver.folder) == list_data_files(
        silver.day_folder(WEDNESDAY)
    )
    assert (
        to_multiset(silver.read()) == expected
        and not (silver.folder / "_staging").names()
    )


def test_compaction_preserves_data_on_crash_after_deleting_old_files(
    spark, silver, monkeypatch
):
    write_fragmented_partitions(spark, silver)
    expected = to_multiset(silver.read())

    def delete_partition_and_fail(_):
        shutil.rmtree(silver.day_folder(MONDAY).path)
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(silver, "_copy_from", delete_partition_and_fail)
        upkeep.compact(silver)
    assert to_multiset(silver.read()) == expected and MONDAY in silver.days()

    upkeep.compact(silver)
    assert (
        to_multiset(silver.read()) == expected
        and len(list_data_files(silver.folder)) == 3
    )

    silver.replace(trips(spark, make_trip("newer")))
    silver.recover()
    assert to_multiset(silver.read([MONDAY])) == to_multiset([make_trip_row("newer")])


def test_compaction_and_promotion_reject_unknown_columns(spark, scratch, silver):
    trips_with_tip_df = make_dataframe(
        spark,
        [make_trip(tip_amount=1.0)],
        ParquetLayer(silver.folder, TRIP_WITH_PAYMENT_SCHEMA).dated_schema,
    )
    ParquetLayer(silver.folder, TRIP_WITH_PAYMENT_SCHEMA).append(trips_with_tip_df)
    silver.append(trips(spark, make_trip()))
    with pytest.raises(LakeError, match="tip_amount"):
        upkeep.compact(silver)
    with pytest.raises(LakeError, match="tip_amount"):
        promote.promote_day(silver, ParquetLayer(scratch / "gold"), MONDAY)


@pytest.mark.parametrize(
    "limit", [withdrawals.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_purge_rewrites_affected_partitions_and_drops_empty_ones(
    spark, silver, monkeypatch, as_if_large, limit
):
    monkeypatch.setattr(withdrawals, "MAX_BROADCAST_BYTES", limit)
    existing_trips = [
        make_trip("gone"),
        make_trip(None),
        make_trip("gone", date=TUESDAY),
        make_trip("Gone", date=WEDNESDAY),
        make_trip("blank"),
    ]
    silver.append(trips(spark, *existing_trips))
    messages_df = messages(
        spark, message(0, None, "gone"), message(1, "", "blank"), message(2, None, None)
    )
    files_before = list_data_files(silver.folder)

    first_report_df = upkeep.purge_keys(silver, upkeep.get_tombstone_keys(messages_df))
    files_after = list_data_files(silver.folder)
    second_report_df = upkeep.purge_keys(silver, upkeep.get_tombstone_keys(messages_df))

    assert to_multiset(first_report_df) == to_multiset(
        [(MONDAY, 3, 1), (TUESDAY, 1, 1), (WEDNESDAY, 1, 0)]
    )
    assert silver.days() == [MONDAY, WEDNESDAY] and get_changed_partitions(
        files_before, files_after
    ) == {MONDAY, TUESDAY}
    assert (
        to_multiset(second_report_df)
        == to_multiset([(MONDAY, 2, 0), (WEDNESDAY, 1, 0)])
        and list_data_files(silver.folder) == files_after
    )


def test_retention_counts_calendar_days(spark, raw):
    assert archive.find_expired_days(raw) == []
    for date in (MONDAY, TUESDAY, "2025-03-10"):
        raw.append(payloads(spark, "x", date=date))
    assert archive.find_expired_days(raw) == [MONDAY]


def test_archiving_keeps_streamed_layer_readable_and_adds_late_payloads(
    spark, scratch, raw, archived
):
    recent_message = message(3, "recent", time=make_timestamp(days=9))
    ingest_messages(
        spark,
        scratch,
        raw,
        message(0, " a\n"),
        message(1, " a\n"),
        message(2, None),
        recent_message,
    )

    archive.archive_days(raw, archived, archive.find_expired_days(raw))
    assert (
        to_multiset(raw.read().select("value")) == to_multiset([("recent",)])
        and archive.find_expired_days(raw) == []
    )

    ingest_messages(spark, scratch, raw, message(4, "late"))
    raw.append(payloads(spark, "repaired"))
    archive.archive_days(raw, archived, archive.find_expired_days(raw))

    assert to_multiset(archived.read().select("value")) == to_multiset(
        [(" a\n",), (" a\n",), (None,), ("late",), ("repaired",)]
    )
    assert to_multiset(raw.read().select("value")) == to_multiset([("recent",)])


def test_refresh_day_includes_archived_and_late_messages(spark, scratch):
    lake = Lake(scratch)
    ingest_messages(spark, scratch, lake.raw, message(0, trip_json("archived")))
    archive.archive_days(lake.raw, lake.archive, [MONDAY])
    ingest_messages(spark, scratch, lake.raw, message(1, trip_json("late")))

    refresh.refresh_day(lake, MONDAY)

    assert to_multiset(lake.gold.read()) == to_multiset(
        [make_trip_row("archived"), make_trip_row("late")]
    )


def test_archiving_raises_on_missing_committed_file(spark, scratch, raw, archived):
    ingest_messages(spark, scratch, raw, message(0, "x"))
    list_data_files(raw.folder).pop().unlink()
    with pytest.raises(IncompleteDay):
        archive.archive_days(raw, archived, [MONDAY])


def test_archiving_soft_deletes_raw_partition_when_file_deletion_is_not_allowed(
    spark, folder, archived
):
    raw = RawLayer(folder / "raw")
    raw.append(payloads(spark, "x"))
    files_per_run = []
    for _ in range(2):
        archive.archive_days(raw, archived, [MONDAY])
        files_per_run.append(list_data_files(archived.folder))

    assert (raw.read().count(), archived.read().count()) == (0, 1) and files_per_run[
        0
    ] == files_per_run[1]
    assert raw.days() == [] and {
        Path(file.path) for file in raw.leftovers()
    } == list_data_files(raw.folder)


def test_partition_stays_in_raw_on_archive_mismatch(spark, raw, archived, monkeypatch):
    raw.append(payloads(spark, "abc").union(payloads(spark, "ABC", date=TUESDAY)))
    original_replace = archived.replace

    with monkeypatch.context() as patch, pytest.raises(ArchiveMismatch, match=MONDAY):
        patch.setattr(
            archived,
            "replace",
            lambda df: original_replace(df.withColumn("value", upper("value"))),
        )
        archive.archive_days(raw, archived, [MONDAY, TUESDAY])
    assert raw.days() == [MONDAY]

    archive.archive_days(raw, archived, [MONDAY])
    assert raw.days() == [] and to_multiset(
        archived.read().select("value")
    ) == to_multiset([("abc",), ("ABC",)])


def test_corrupt_raw_file_is_not_archived(spark, raw, archived):
    raw.append(payloads(spark, "x"))
    Path(raw.day_folder(MONDAY).path, "part-cut.json").write_text(
        '{"value": "made up and cut o'
    )
    with pytest.raises(Py4JJavaError):
        archive.archive_days(raw, archived, [MONDAY])
    assert raw.days() == [MONDAY]


def test_repair_of_streamed_layer_is_idempotent(spark, scratch, raw):
    ingest_messages(spark, scratch, raw, message(0, "landed"))
    messages_df = messages(
        spark,
        message(0, "landed"),
        message(1, b"lost \xff"),
        message(2, None),
        message(3, "pending"),
    )
    commit = {
        "micro_batch": 7,
        "partition_id": 0,
        "next_offset": 3,
        "batch_time": make_timestamp(days=1),
        "is_committed": True,
    }
    saved_offsets_df = make_dataframe(spark, [commit], SAVED_OFFSET_SCHEMA)

    assert to_multiset(
        repair.repair_raw(messages_df, saved_offsets_df, raw)
    ) == to_multiset([(0, 1, 7, TUESDAY, "lost �")])
    assert repair.repair_raw(messages_df, saved_offsets_df, raw).count() == 0
    assert to_multiset(raw.read()) == to_multiset(
        [("landed", MONDAY), ("lost �", TUESDAY)]
    )
