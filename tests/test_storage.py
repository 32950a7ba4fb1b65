"""Tests for folders, Parquet layers and keyed tables."""

import math
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import DoubleType, LongType, StringType

from farelake.errors import LakeError, RemovalNeeded
from farelake.operators.frames import create_local_dataframe
from farelake.schemas import build_schema
from farelake.session import defaulting_to
from farelake.sources.keyed import CompactionPolicy, KeyedTable
from farelake.sources.layers import ParquetLayer
from farelake.workspace import scratch_space, get_shared_path
from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    list_data_files,
    make_trip,
    make_trip_row,
    trips,
)
from tests.comparing import to_multiset


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_path_uses_configured_checkpoint_dir_on_cluster():
    assert (
        get_shared_path(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_shared_path_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        get_shared_path(make_fake_cluster_session({}))


def test_scratch_folder_rejects_deletes_outside_its_path(folder, scratch):
    for path in (folder.path, f"{scratch.path}-sibling", f"{scratch.path}/../other"):
        with pytest.raises(RemovalNeeded):
            scratch.remover(path)
    assert folder.exists() and scratch.exists()


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_folder_rejects_invalid_child_names(folder, name):
    with pytest.raises(ValueError):
        folder / name


def test_partition_overwrite_leaves_other_partitions_untouched(spark, folder):
    layer = ParquetLayer(folder)
    layer.append(trips(spark, make_trip("old"), make_trip("kept", date=TUESDAY)))
    tuesday_files = list_data_files(layer.day_folder(TUESDAY))

    with defaulting_to(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
        layer.replace(trips(spark, make_trip("new")))

    assert to_multiset(layer.read()) == to_multiset(
        [make_trip_row("new"), make_trip_row("kept", date=TUESDAY)]
    )
    assert list_data_files(layer.day_folder(TUESDAY)) == tuesday_files


def test_read_lists_only_requested_partitions(spark, folder):
    layer = ParquetLayer(folder)
    assert layer.read().count() == 0
    layer.append(trips(spark, make_trip(), make_trip(date=TUESDAY)))

    assert [
        Path(file).parent.name for file in layer.read([TUESDAY, WEDNESDAY]).inputFiles()
    ] == [f"date={TUESDAY}"]


def test_writes_one_snappy_file_for_small_partition_and_splits_large_partition(
    spark, folder
):
    df = spark.range(0, 40_000, 1, 8).select(
        xxhash64("id").alias("id"), lit(MONDAY).alias("date")
    )
    layer = ParquetLayer(folder, build_schema(id=LongType()))

    layer.replace(df)
    (file,) = list_data_files(folder)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"

    with defaulting_to(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        layer.replace(df)
    assert len(list_data_files(folder)) > 2 and layer.read().count() == 40_000


def test_dropped_partition_is_always_hidden_but_deleted_only_from_managed_folder(
    spark, folder, scratch
):
    external_layer = ParquetLayer(folder / "layer")
    managed_layer = ParquetLayer(scratch / "layer")
    for layer in (external_layer, managed_layer):
        layer.append(trips(spark, make_trip(), make_trip(date=TUESDAY)))
        layer.replace(trips(spark, make_trip()), [MONDAY, TUESDAY, WEDNESDAY])
        assert layer.days() == [MONDAY] and to_multiset(layer.read()) == to_multiset(
            [make_trip_row()]
        )

    (dropped_file,) = list_data_files(external_layer.day_folder(TUESDAY))
    assert managed_layer.leftovers() == [] and not list_data_files(
        managed_layer.day_folder(TUESDAY)
    )

    external_layer.append(trips(spark, make_trip("later", date=TUESDAY)))
    assert to_multiset(external_layer.read([TUESDAY])) == to_multiset(
        [make_trip_row("later", date=TUESDAY)]
    )
    assert [leftover.path for leftover in external_layer.leftovers()] == [
        str(dropped_file)
    ]


def test_scratch_space_cleans_up_on_exit_and_leaves_session_unchanged(spark):
    state_before = spark.sparkContext.getCheckpointDir(), spark.conf.getAll
    with scratch_space(spark) as temp_tables:
        assert (
            temp_tables.store_and_count(spark.range(3))[1] == 3
            and temp_tables.folder.names()
        )
    assert (
        not temp_tables.folder.exists()
        and (spark.sparkContext.getCheckpointDir(), spark.conf.getAll) == state_before
    )


@pytest.fixture
def prices(folder):
    return KeyedTable(
        folder / "prices",
        build_schema(key=StringType(), version=LongType(), price=DoubleType()),
        ["key"],
    )


def upsert_rows(table: KeyedTable, *rows: tuple) -> None:
    table.upsert(
        create_local_dataframe(
            table.folder.spark, rows, "key string, version long, price double"
        )
    )


def test_keyed_table_returns_max_row_per_key_regardless_of_upsert_order(prices):
    assert prices.read().count() == 0
    upsert_rows(prices, ("a", 2, None), ("a", 1, 9.0), ("b", 1, math.nan))
    upsert_rows(prices, ("a", 2, -1.0), ("b", 1, math.inf), ("b", None, 5.0))
    expected = to_multiset([("a", 2, -1.0), ("b", 1, math.nan)])
    assert to_multiset(prices.read()) == expected

    prices.compact()
    assert to_multiset(prices.versions()) == expected


def test_keyed_table_auto_compacts_when_size_doubles(prices):
    prices.compaction = CompactionPolicy(files=2)
    rows = [(f"key {number}", 1, number / 7) for number in range(2000)]
    for _ in range(2):
        upsert_rows(prices, *rows)
        assert prices.versions().count() == 2000

        upsert_rows(prices, ("key 0", 2, 1.0))
        assert prices.versions().count() == 2001


def test_keyed_table_recovers_from_crash_during_compaction(prices, monkeypatch):
    upsert_rows(prices, ("a", 1, 1.0))

    def delete_versions_and_fail(_):
        shutil.rmtree(f"{prices.folder.path}/versions")
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(prices, "_copy_from", delete_versions_and_fail)
        prices.compact()
    assert to_multiset(prices.read()) == to_multiset([("a", 1, 1.0)])

    upsert_rows(prices, ("b", 1, 2.0))
    assert to_multiset(prices.read()) == to_multiset([("a", 1, 1.0), ("b", 1, 2.0)])
