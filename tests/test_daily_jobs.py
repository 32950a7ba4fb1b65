"""Tests for the refine, promote and refresh jobs. The malformed payloads are synthetic."""

import pyarrow.parquet as pq
import pytest

from farelake.errors import MissingDay, RefreshStopped
from farelake.plans import promote, publish, refine, refresh
from farelake.plans.catch_up import catch_up_gold, catch_up_silver
from farelake.schemas import TRIP_FIELDS, TRIP_WITH_PAYMENT_SCHEMA
from farelake.session import defaulting_to
from farelake.sources.lake import Lake
from farelake.sources.layers import ParquetLayer
from farelake.sources.topics import FolderTopic
from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_timestamp,
    list_data_files,
    make_null_trip_row,
    payloads,
    requests,
    make_trip,
    trip_json,
    make_trip_row,
    trips,
)
from tests.comparing import to_multiset


@pytest.fixture
def lake(scratch):
    return Lake(scratch)


def test_deduplicates_within_a_day_but_not_across_days(spark, lake):
    keys_by_date = {
        "2024-08-21": [*range(20), 16],
        "2024-08-22": [19, 20, 21, 21],
        "2024-08-23": [21],
        "2024-08-24": [22],
    }
    for date, keys in keys_by_date.items():
        lake.raw.append(
            payloads(spark, *(trip_json(f"cab-{key}") for key in keys), date=date)
        )

    refresh.backfill(lake)

    assert lake.raw.read().count() == 27
    assert [count for _, count in sorted(lake.gold.rows_per_day("rows").collect())] == [
        20,
        3,
        1,
        1,
    ]


def test_refine_deduplicates_parsed_values_and_reports_invalid_payloads(spark, lake):
    equivalent_payload = trip_json(
        pickup_datetime="2025-03-03T09:00:00-03:00", note="sent again"
    )
    lake.raw.append(
        payloads(
            spark,
            trip_json(),
            equivalent_payload,
            trip_json(fare_amount=9),
            None,
            "{}",
            '{"key": "cu',
        )
    )

    metrics = refine.refine_day(lake.raw, lake.silver, MONDAY)

    assert lake.silver.read().columns == [*TRIP_FIELDS, "date"]
    assert to_multiset(lake.silver.read()) == to_multiset(
        [make_trip_row(), make_trip_row(fare_amount=9.0), make_null_trip_row()]
    )
    assert metrics == {"payloads": 6, "flawed": 2, "all_null": 3}


def test_refresh_overwrites_one_partition_and_is_idempotent(spark, lake):
    lake.raw.append(
        payloads(spark, trip_json("new")).union(
            payloads(spark, trip_json("waiting"), date=TUESDAY)
        )
    )
    for layer in (lake.silver, lake.gold):
        layer.append(trips(spark, make_trip("stale"), make_trip("kept", date=TUESDAY)))
    tuesday_files = list_data_files(lake.silver.day_folder(TUESDAY)) | list_data_files(
        lake.gold.day_folder(TUESDAY)
    )

    for _ in range(2):
        refresh.refresh_day(lake, MONDAY)
        for layer in (lake.silver, lake.gold):
            assert to_multiset(layer.read()) == to_multiset(
                [make_trip_row("new"), make_trip_row("kept", date=TUESDAY)]
            )
            assert len(list_data_files(layer.day_folder(MONDAY))) == 1
    assert tuesday_files < list_data_files(lake.root)


def test_only_large_partitions_are_written_by_multiple_tasks(spark, lake, as_if_large):
    sizes = {MONDAY: 4000, TUESDAY: 5}
    for date, size in sizes.items():
        lake.raw.append(
            payloads(spark, None, *(trip_json(f"k{i}") for i in range(size)), date=date)
        )

    with defaulting_to(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    ):
        metrics = refine.refine_days([lake.raw], lake.silver, list(sizes))

    assert metrics == {"payloads": 4007, "flawed": 2, "all_null": 2}
    assert to_multiset(lake.silver.rows_per_day("rows")) == to_multiset(
        (date, size + 1) for date, size in sizes.items()
    )
    assert [
        len(list_data_files(lake.silver.day_folder(date))) > 1 for date in sizes
    ] == [True, False]


def test_missing_day_raises_without_modifying_files(spark, lake):
    lake.raw.append(payloads(spark, trip_json(), date=TUESDAY))
    lake.flat.append(payloads(spark, "", "  "))
    lake.silver.append(trips(spark, make_trip()))
    lake.gold.append(trips(spark, make_trip(), make_trip(date=WEDNESDAY)))
    files_before = list_data_files(lake.root)

    with pytest.raises(MissingDay):
        refresh.refresh_day(lake, MONDAY)
    with pytest.raises(MissingDay):
        refine.refine_day(lake.flat, lake.silver, MONDAY)
    with pytest.raises(MissingDay):
        promote.promote_day(lake.silver, lake.gold, WEDNESDAY)
    assert list_data_files(lake.root) == files_before


def test_multi_day_jobs_tolerate_empty_partitions(spark, lake):
    lake.flat.append(payloads(spark, "", "  ", date=TUESDAY))
    assert refine.refine_days(lake.raw_layers(), lake.silver, [])["payloads"] == 0
    refresh.backfill(lake)
    assert lake.silver.days() == lake.gold.days() == []

    lake.raw.append(payloads(spark, trip_json()))
    refresh.refresh_day(lake, MONDAY)
    assert to_multiset(catch_up_silver(lake.raw_layers(), lake.silver)) == to_multiset(
        [(MONDAY, 1, 0, 0, "current")]
    )


def test_stopped_refresh_defers_gold_until_retry(spark, lake):
    lake.raw.append(payloads(spark, trip_json()))
    with pytest.raises(RefreshStopped):
        refresh.refresh_day(lake, MONDAY, should_stop=lambda: True)
    assert (lake.silver.days(), lake.gold.days()) == ([MONDAY], [])

    assert refresh.try_refresh_day(lake, MONDAY) == "ok"
    assert (
        to_multiset(lake.silver.read())
        == to_multiset(lake.gold.read())
        == to_multiset([make_trip_row()])
    )


def test_backfill_respects_date_range_and_merges_raw_layouts(spark, lake):
    for date in (MONDAY, WEDNESDAY, "2025-03-09"):
        lake.raw.append(payloads(spark, trip_json(), date=date))
    lake.flat.append(payloads(spark, trip_json(), trip_json("flat"), date=WEDNESDAY))
    lake.gold.append(trips(spark, make_trip("kept")))

    assert refresh.backfill(lake, TUESDAY, "2025-03-08") == [WEDNESDAY]
    assert refresh.backfill(lake, "2026-01-01") == []
    assert to_multiset(lake.gold.read()) == to_multiset(
        [
            make_trip_row("kept"),
            make_trip_row(date=WEDNESDAY),
            make_trip_row("flat", date=WEDNESDAY),
        ]
    )


def test_subsequent_ingestion_appends_to_lake(spark, lake):
    topic = FolderTopic(lake.root / "topic")
    refresh.ingest_requests(requests(spark, f"[{trip_json('a')}]"), topic, lake)
    monday_files = list_data_files(lake.gold.folder)
    refresh.ingest_requests(
        requests(spark, f"[{trip_json('a')}]", time=make_timestamp(days=1)), topic, lake
    )

    assert to_multiset(lake.gold.read()) == to_multiset(
        [make_trip_row("a"), make_trip_row("a", date=TUESDAY)]
    )
    assert monday_files < list_data_files(lake.gold.folder)


def test_pending_messages_reach_gold_with_or_without_new_requests(spark, lake):
    topic = FolderTopic(lake.root / "topic")
    expected = [make_trip_row("new", date=TUESDAY)]
    for pending_key, bodies in (("first", [f"[{trip_json('new')}]"]), ("second", [])):
        publish.publish_requests(requests(spark, f"[{trip_json(pending_key)}]"), topic)
        refresh.ingest_requests(
            requests(spark, *bodies, time=make_timestamp(days=1)), topic, lake
        )
        expected.append(make_trip_row(pending_key))
        assert to_multiset(lake.gold.read()) == to_multiset(expected)
    assert refresh.refresh_changed_days(lake) == []


def test_refresh_includes_trips_from_both_raw_layouts(spark, lake):
    lake.raw.append(payloads(spark, trip_json("enveloped")))
    lake.flat.append(payloads(spark, trip_json("flat")))

    refresh.refresh_day(lake, MONDAY)

    assert to_multiset(lake.gold.read()) == to_multiset(
        [make_trip_row("enveloped"), make_trip_row("flat")]
    )
    assert catch_up_silver(lake.raw_layers(), lake.silver).first().action == "current"


def test_strict_refine_rerun_overwrites_silver_and_quarantine_partitions(spark, lake):
    quarantine = refine.open_quarantine(lake.root / "quarantine")
    reason_by_payload = {
        None: "empty",
        " {": "malformed",
        '{"fare_amount": "x"}': "mistyped",
        "{}": "all_null",
    }
    lake.raw.append(payloads(spark, *reason_by_payload))
    lake.flat.append(payloads(spark, trip_json(), trip_json()))

    report_df = refine.refine_strictly(lake.raw, lake.silver, quarantine, [MONDAY])
    assert to_multiset(report_df) == to_multiset([(MONDAY, 4, 1, 1, 1, 1, 0, 0)])
    assert to_multiset(quarantine.read().drop("date")) == to_multiset(
        reason_by_payload.items()
    )

    report_df = refine.refine_strictly(lake.flat, lake.silver, quarantine, [MONDAY])
    assert to_multiset(report_df) == to_multiset([(MONDAY, 2, 0, 0, 0, 0, 1, 1)])
    assert quarantine.days() == []


def test_schema_evolution_does_not_rewrite_earlier_partitions(spark, lake):
    evolved_silver = ParquetLayer(lake.silver.folder, TRIP_WITH_PAYMENT_SCHEMA)
    for date in (MONDAY, TUESDAY):
        lake.raw.append(
            payloads(spark, trip_json(tip_amount=2, payment_type="cash"), date=date)
        )

    refine.refine_day(lake.raw, lake.silver, MONDAY)
    (old_schema_file,) = list_data_files(lake.silver.folder)
    refine.refine_day(lake.raw, evolved_silver, TUESDAY)

    assert pq.read_schema(old_schema_file).names == TRIP_FIELDS
    payments_df = evolved_silver.read().select("tip_amount", "payment_type", "date")
    assert to_multiset(payments_df) == to_multiset(
        [(None, None, MONDAY), (2.0, "cash", TUESDAY)]
    )


def test_catch_up_silver_rewrites_only_stale_partitions_and_is_idempotent(spark, lake):
    lake.raw.append(
        payloads(spark, trip_json()).union(
            payloads(spark, trip_json("late"), date=TUESDAY)
        )
    )
    lake.silver.append(
        trips(
            spark,
            make_trip(),
            make_trip("gone", date=TUESDAY),
            make_trip(date=WEDNESDAY),
        )
    )
    files_before = list_data_files(lake.silver.folder)

    first_report_df = catch_up_silver([lake.raw], lake.silver)
    files_after = list_data_files(lake.silver.folder)
    second_report_df = catch_up_silver([lake.raw], lake.silver)

    assert [row.action for row in first_report_df.orderBy("date").collect()] == [
        "current",
        "rebuilt",
        "no_raw",
    ]
    assert {file.parent.name for file in files_before ^ files_after} == {
        f"date={TUESDAY}"
    }
    assert {row.action for row in second_report_df.collect()} == {"current", "no_raw"}
    assert list_data_files(lake.silver.folder) == files_after


def test_catch_up_gold_writes_only_partitions_that_differ(spark, lake):
    swapped_null_trip = make_trip(
        date=TUESDAY, pickup_longitude=None, pickup_latitude=1.0
    )
    lake.silver.append(
        trips(
            spark,
            make_trip(fare_amount=0.0),
            swapped_null_trip,
            make_trip(date=WEDNESDAY),
        )
    )
    stale_trip = make_trip(date=TUESDAY, pickup_longitude=1.0, pickup_latitude=None)
    lake.gold.append(
        trips(
            spark, make_trip(fare_amount=-0.0), stale_trip, make_trip(date="2025-03-09")
        )
    )
    files_before = list_data_files(lake.gold.folder)

    first_report_df = catch_up_gold(lake.silver, lake.gold)
    files_after = list_data_files(lake.gold.folder)
    second_report_df = catch_up_gold(lake.silver, lake.gold, last=WEDNESDAY)

    assert [row.action for row in first_report_df.orderBy("date").collect()] == [
        "current",
        "rebuilt",
        "added",
        "no_silver",
    ]
    assert {file.parent.name for file in files_before ^ files_after} == {
        f"date={TUESDAY}",
        f"date={WEDNESDAY}",
    }
    assert to_multiset(lake.gold.read(lake.silver.days())) == to_multiset(
        lake.silver.read()
    )
    assert {row.action for row in second_report_df.collect()} == {
        "current"
    } and list_data_files(lake.gold.folder) == files_after


def test_reprocess_quarantine_recovers_each_trip_once(spark, lake):
    quarantine = refine.open_quarantine(lake.root / "quarantine")
    raw_payloads = [
        trip_json("held"),
        f"[{trip_json('held')}]",
        *[trip_json("new", fare_amount="8,5")] * 2,
        "prose",
    ]
    lake.raw.append(payloads(spark, *raw_payloads))
    refine.refine_strictly(lake.raw, lake.silver, quarantine, [MONDAY])

    assert to_multiset(
        refine.reprocess_quarantine(quarantine, lake.silver, [MONDAY])
    ) == to_multiset([make_trip_row("new")])
    assert refine.reprocess_quarantine(quarantine, lake.silver, [MONDAY]).count() == 0
    assert (
        to_multiset(lake.silver.read())
        == to_multiset([make_trip_row("held"), make_trip_row("new")])
        and quarantine.read().count() == 4
    )


def test_promotion_skips_and_logs_days_over_ten_percent_incomplete(spark, lake):
    for date, complete_count in ((MONDAY, 9), (TUESDAY, 8)):
        complete_trips = (
            make_trip(f"k{i}", date=date, fare_amount=float("nan"))
            for i in range(complete_count)
        )
        lake.silver.append(
            trips(spark, make_trip(fare_amount=None, date=date), *complete_trips)
        )

    promote.promote_checked(
        lake.silver, lake.gold, lake.root / "held", lake.silver.days()
    )

    assert to_multiset(lake.gold.read()) == to_multiset(lake.silver.read([MONDAY]))
    assert to_multiset(
        spark.read.parquet((lake.root / "held").path).drop("checked_at")
    ) == to_multiset([(TUESDAY, 9, 1)])
