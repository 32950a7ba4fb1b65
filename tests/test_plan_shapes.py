"""Tests for Spark physical plans: column pruning, predicate pushdown and shuffle counts."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from farelake.analytics import anomalies
from farelake.operators.joins import salted_join
from farelake.operators.offsets import filter_pending_messages
from farelake.plans import promote, publish
from farelake.queries import estimates, publishing, refining, reports
from farelake.sources.lake import Lake
from farelake.sources.snapshot import Snapshot
from farelake.sources.topics import FolderTopic
from tests.builders import (
    MONDAY,
    TUESDAY,
    list_data_files,
    get_executed_plan,
    requests,
    make_trip,
    trips,
)
from tests.comparing import assert_close_rows, to_multiset, collect_normalized_rows
from tests.measuring import triggers_shuffle

COORDINATE_COLUMNS = {
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
}


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.revenue_trend, {"fare_amount", "pickup_datetime"}),
        (reports.arrival_delay_profile, {"pickup_datetime", "date"}),
        (reports.daily_volume_check, {"date"}),
        (reports.cell_imbalance, {"pickup_datetime", *COORDINATE_COLUMNS}),
        (reports.offset_gaps, {"partition_id", "msg_offset", "msg_time"}),
        (estimates.approx_hot_keys, {"key"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_report_prunes_unused_columns(spark, odd_dir, query, columns):
    schemas = re.findall(r"ReadSchema: (.*)", get_executed_plan(query(spark, odd_dir)))
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == columns


def test_fare_and_coordinate_filters_are_pushed_down(spark, odd_dir):
    assert "GreaterThan(fare_amount,0.0)" in get_executed_plan(
        reports.revenue_trend(spark, odd_dir)
    )
    assert "LessThanOrEqual(pickup_latitude,90.0)" in get_executed_plan(
        reports.top_pickup_cells(spark, odd_dir)
    )


def test_deduplication_uses_partial_aggregation_and_single_shuffle(spark, odd_dir):
    plan_nodes = re.findall(
        r"HashAggregate|SortAggregate|Exchange",
        get_executed_plan(refining.dedup_rows(spark, odd_dir)),
    )
    assert plan_nodes == ["HashAggregate", "Exchange", "HashAggregate"]


def test_top_pickup_cells_uses_partial_window_group_limit(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(reports.top_pickup_cells(spark, odd_dir)),
    )


def test_publishing_with_a_quarantine_does_not_shuffle(spark, folder):
    requests_df = requests(spark, '[{"key": 1}, 2]')
    topic = FolderTopic(folder / "topic")
    assert not triggers_shuffle(
        spark,
        lambda: publish.publish_valid_records(
            requests_df, topic, folder / "quarantine"
        ),
    )


def test_promotion_shuffles_only_when_compacting_small_files(spark, folder):
    lake = Lake(folder)
    lake.silver.append(trips(spark, make_trip(), make_trip(date=TUESDAY)))
    lake.silver.append(trips(spark, make_trip("second file", date=TUESDAY)))

    assert not triggers_shuffle(
        spark, lambda: promote.promote_day(lake.silver, lake.gold, MONDAY, gather=False)
    )
    assert triggers_shuffle(
        spark, lambda: promote.promote_day(lake.silver, lake.gold, TUESDAY)
    )
    assert len(list_data_files(lake.gold.folder)) == 2 and to_multiset(
        lake.gold.read()
    ) == to_multiset(lake.silver.read())


@pytest.mark.parametrize(
    "query", [refining.decode_payload, refining.dedup_rows, publishing.ingest_report]
)
def test_plan_exchanges_are_independent_of_input_size(spark, odd_dir, query):
    largest_sample_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    small_input_exchanges, large_input_exchanges = (
        re.findall(r"Exchange \w+", get_executed_plan(query(spark, data_dir)))
        for data_dir in (odd_dir, largest_sample_dir)
    )
    assert small_input_exchanges == large_input_exchanges


def test_salted_join_distributes_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    joined_df = salted_join(skewed_df, spark.range(30_000).toDF("key"), ["key"], "id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 5


def test_saved_offsets_join_does_not_shuffle_topic(spark, odd_dir, as_if_large):
    snapshot = Snapshot(spark, odd_dir)
    pending_df = filter_pending_messages(
        snapshot.messages.read(), snapshot.saved_offsets.read()
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(pending_df)


def test_rare_case_anomaly_scores_match_between_shuffle_and_broadcast(
    spark, odd_dir, monkeypatch
):
    broadcast_scores = collect_normalized_rows(
        estimates.trip_anomaly_scores(spark, odd_dir)
    )
    monkeypatch.setattr(anomalies, "COMMON_CASES", 40)
    assert_close_rows(
        collect_normalized_rows(estimates.trip_anomaly_scores(spark, odd_dir)),
        broadcast_scores,
    )
