"""Test that maintenance jobs coalesce the files of copied partitions without shuffling rows. The long keys are synthetic."""

import random

import pytest

from farelake.plans.archive import archive_days
from farelake.plans.catch_up import catch_up_gold
from farelake.plans.repair import repair_raw
from farelake.plans.upkeep import purge_keys
from farelake.queries.restore import restore_lake
from farelake.schemas import SAVED_OFFSET_SCHEMA
from farelake.sources import layers
from farelake.sources.lake import Lake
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
from tests.measuring import count_bytes_shuffled, run_in_job_group

KEYS = [random.Random(seed).randbytes(2000).hex() for seed in range(200)]
NEGLIGIBLE_BYTES = sum(map(len, KEYS)) // 10


@pytest.fixture
def lake(spark, folder) -> Lake:
    """Return a lake whose silver and raw layers have two date partitions of several files each."""
    lake = Lake(folder)
    for day, keys in ((MONDAY, KEYS[:150]), (TUESDAY, KEYS[150:])):
        lake.silver.append(
            trips(spark, *(make_trip(key, date=day) for key in keys)).repartition(4),
            gather=False,
        )
        lake.raw.append(
            payloads(spark, *map(trip_json, keys), date=day).repartition(4),
            gather=False,
        )
    return lake


def test_purge_does_not_shuffle_retained_rows(spark, lake):
    trips_to_purge_df = trips(spark, make_trip(KEYS[0]), make_trip(KEYS[-1]))
    assert (
        count_bytes_shuffled(
            spark,
            run_in_job_group(spark, lambda: purge_keys(lake.silver, trips_to_purge_df)),
        )
        < NEGLIGIBLE_BYTES
    )
    assert (
        to_multiset(lake.silver.read().select("key")) == to_multiset(zip(KEYS[1:-1]))
        and len(list_data_files(lake.silver.folder)) == 2
    )


def test_archiving_does_not_shuffle_payloads(spark, lake):
    expected = to_multiset(lake.raw.read())
    job_group = run_in_job_group(
        spark, lambda: archive_days(lake.raw, lake.archive, [MONDAY, TUESDAY])
    )
    assert count_bytes_shuffled(spark, job_group) < NEGLIGIBLE_BYTES
    assert (
        to_multiset(lake.archive.read().drop("file")) == expected
        and len(list_data_files(lake.archive.folder)) == 2
    )


def test_catch_up_gold_does_not_shuffle_trips(spark, lake):
    assert (
        count_bytes_shuffled(
            spark,
            run_in_job_group(spark, lambda: catch_up_gold(lake.silver, lake.gold)),
        )
        < NEGLIGIBLE_BYTES
    )
    assert (
        to_multiset(lake.gold.read()) == to_multiset(lake.silver.read())
        and len(list_data_files(lake.gold.folder)) == 2
    )


def test_repair_shuffles_only_missing_payloads(spark, lake, as_if_large):
    messages_df = messages(
        spark,
        *(
            message(offset, trip_json(key))
            for offset, key in enumerate([*KEYS, "lost", "lost"])
        ),
    )
    commit = {
        "micro_batch": 0,
        "partition_id": 0,
        "next_offset": 500,
        "batch_time": make_timestamp(),
        "is_committed": True,
    }
    job_group = run_in_job_group(
        spark,
        lambda: repair_raw(
            messages_df, make_dataframe(spark, [commit], SAVED_OFFSET_SCHEMA), lake.raw
        ),
    )
    assert count_bytes_shuffled(spark, job_group) < NEGLIGIBLE_BYTES
    assert to_multiset(lake.raw.read().select("value")) == to_multiset(
        zip(map(trip_json, [*KEYS, "lost", "lost"]))
    )


def test_read_packed_allocates_tasks_per_day_by_size(lake, monkeypatch):
    assert lake.silver.read_packed([MONDAY, TUESDAY]).rdd.getNumPartitions() == 2
    monkeypatch.setattr(
        layers, "PACKED_BYTES", lake.silver.day_folder(MONDAY).size() * 2 // 5
    )
    assert lake.silver.read_packed([MONDAY, TUESDAY]).rdd.getNumPartitions() == 3 + 1


def test_restored_raw_layer_is_compressed_and_accepts_uncompressed_appends(
    spark, folder
):
    values = [
        None,
        "two\nlines",
        *(trip_json(f"trip {number}") for number in range(2000)),
    ]
    payloads(spark, *values).write.parquet((folder / "raw_payloads.parquet").path)
    raw = restore_lake(spark, folder.path, "raw").raw
    assert raw.folder.size() < sum(map(len, values[1:])) / 2

    raw.append(payloads(spark, "late"))
    assert to_multiset(raw.read().select("value")) == to_multiset(
        zip([*values, "late"])
    )
