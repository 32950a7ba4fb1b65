"""Tests for landing topic messages in the raw layer."""

import json
import re
import shutil
from collections import Counter
from datetime import UTC, datetime
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from farelake.errors import CheckpointMismatch
from farelake.operators.frames import create_local_dataframe
from farelake.operators.payloads import extract_payload_text, with_arrival_date
from farelake.plans.refine import refine_day
from farelake.queries import landing
from farelake.queries.sql import load_sql
from farelake.sources.folders import Folder
from farelake.sources.layers import ParquetLayer
from farelake.sources.raw import RawLayer
from farelake.sources.topics import FolderTopic
from farelake.streaming.landing import (
    read_traced,
    start_backlog_landing,
    start_landing,
    start_landing_from_offsets,
    start_traced_landing,
)
from farelake.streaming.running import AVAILABLE_NOW, start
from tests.builders import (
    MONDAY,
    TUESDAY,
    make_timestamp,
    list_data_files,
    delete_last_commit,
    message,
    messages,
    payloads,
)
from tests.comparing import to_multiset, collect_normalized_rows, run_sql


@pytest.fixture
def topic(spark, folder):
    topic = FolderTopic(folder / "topic")
    topic.publish(
        messages(
            spark,
            message(0, "one\nline"),
            message(1, None),
            message(2, "", time=make_timestamp(days=1)),
        )
    )
    return topic


@pytest.fixture
def raw(folder):
    return RawLayer(folder / "raw")


LANDED_ROWS = [("one\nline", MONDAY), (None, MONDAY), ("", TUESDAY)]


def drain(topic, raw, **options):
    start_landing(
        topic.stream(), raw, "msg_time", AVAILABLE_NOW, **options
    ).awaitTermination()


def test_json_lines_contain_only_value_field(topic, raw):
    drain(topic, raw)
    lines = [
        line
        for file in list_data_files(raw.day_folder(MONDAY))
        for line in file.read_text().splitlines()
    ]
    assert sorted(map(json.loads, lines), key=str) == [
        {"value": "one\nline"},
        {"value": None},
    ]


def test_default_trigger_interval_is_ten_seconds(topic, raw):
    query = start_landing(topic.stream(), raw)
    try:
        assert (
            query.isActive
            and query._jsq.streamingQuery().trigger().intervalMs() == 10_000
        )
    finally:
        query.stop()


def test_landing_rejects_batch_dataframe(topic, raw):
    with pytest.raises(AnalysisException):
        start_landing(topic.read(), raw)


def test_landing_is_exactly_once_across_restarts_and_replays(spark, topic, raw):
    drain(topic, raw)
    delete_last_commit(raw.folder)
    drain(topic, raw)
    assert to_multiset(raw.read()) == to_multiset(LANDED_ROWS)

    topic.publish(messages(spark, message(3, "one\nline")))
    drain(topic, raw)
    assert to_multiset(raw.read()) == to_multiset([*LANDED_ROWS, LANDED_ROWS[0]])


def test_landing_rejects_new_checkpoint_over_committed_data(topic, raw, folder):
    drain(topic, raw)
    with pytest.raises(CheckpointMismatch):
        drain(topic, raw, checkpoint=folder / "another_checkpoint")
    with pytest.raises(CheckpointMismatch):
        start_traced_landing(topic.stream(), raw)


def test_landing_rejects_new_stream_over_existing_batch_data(spark, topic, raw):
    raw.append(payloads(spark, "restored"))
    with pytest.raises(CheckpointMismatch):
        drain(topic, raw)


def test_batch_rows_are_visible_after_streaming_write(spark, topic, raw):
    drain(topic, raw)
    raw.append(payloads(spark, "repaired", date="2025-03-01"))
    assert raw.days() == ["2025-03-01", MONDAY, TUESDAY]
    assert to_multiset(raw.read()) == to_multiset(
        [*LANDED_ROWS, ("repaired", "2025-03-01")]
    )
    assert to_multiset(raw.read([TUESDAY])) == to_multiset(LANDED_ROWS[2:])


def test_batch_rows_written_before_first_micro_batch_stay_visible(spark, raw):
    raw.append(payloads(spark, "repaired"))
    raw.append_micro_batch(payloads(spark, "landed"), 0)
    assert to_multiset(raw.read()) == to_multiset(
        [("repaired", MONDAY), ("landed", MONDAY)]
    )


def test_uncommitted_files_are_read_only_when_requested(topic, raw):
    drain(topic, raw)
    Path(raw.day_folder(MONDAY).path, "part-stray.json").write_text(
        '{"value": "stray"}\n'
    )

    assert to_multiset(raw.read()) == to_multiset(LANDED_ROWS)
    assert to_multiset(raw.read(committed_only=False)) == to_multiset(
        [*LANDED_ROWS, ("stray", MONDAY)]
    )
    assert to_multiset(raw.count_strays()) == to_multiset(
        [(MONDAY, 2, 3, 1), (TUESDAY, 1, 1, 0)]
    )
    assert all(f"date={MONDAY}" in file for file in raw.read([MONDAY]).inputFiles())


def test_copied_layer_is_readable(topic, raw, folder):
    drain(topic, raw)
    raw_copy = RawLayer(folder / "copy")
    shutil.copytree(raw.folder.path, raw_copy.folder.path)
    for df in (raw_copy.read(), raw_copy.read(committed_only=False)):
        assert to_multiset(df) == to_multiset(LANDED_ROWS) and all(
            "/copy/" in file for file in df.inputFiles()
        )


def test_refine_day_skips_other_partitions_and_their_commit_logs(
    spark, raw, folder, monkeypatch
):
    topic = FolderTopic(folder / "many days")
    listed_paths = []
    original_names = Folder.names
    topic.publish(
        messages(
            spark,
            *(message(day, "{}", time=make_timestamp(days=day)) for day in range(30)),
        )
    )
    drain(topic, raw)

    monkeypatch.setattr(
        Folder,
        "names",
        lambda self: listed_paths.append(self.path) or original_names(self),
    )
    assert refine_day(raw, ParquetLayer(folder / "silver"), TUESDAY)["payloads"] == 1
    assert set(
        re.findall(
            r"date=([\d-]+)", " ".join(listed_paths + raw.read([TUESDAY]).inputFiles())
        )
    ) == {TUESDAY}


def test_retry_completes_micro_batch_that_failed_between_partitions(
    spark, raw, monkeypatch
):
    batch_df = payloads(spark, "a").union(payloads(spark, "b", date=TUESDAY))
    original_move_to = Folder.move_to

    def fail_after_tuesday_move(self, target):
        original_move_to(self, target)
        if TUESDAY in target.path:
            raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail_after_tuesday_move)
        raw.append_micro_batch(batch_df, 0)
    assert to_multiset(raw.read()) == to_multiset([("a", MONDAY)])

    raw.append_micro_batch(batch_df, 0)
    assert to_multiset(raw.read()) == to_multiset(batch_df)


def test_file_sink_output_is_read_via_metadata_log_and_can_be_resumed(
    spark, topic, raw, folder
):
    writer = extract_payload_text(
        with_arrival_date(topic.stream(), "msg_time"), ["date"]
    ).writeStream.partitionBy("date")
    start(
        writer.format("json").option("path", raw.folder.path),
        folder / "old",
        AVAILABLE_NOW,
    ).awaitTermination()
    Path(raw.day_folder(MONDAY).path, "part-stray.json").write_text(
        '{"value": "stray"}\n'
    )
    assert to_multiset(raw.read()) == to_multiset(LANDED_ROWS)

    topic.publish(messages(spark, message(3, "pending")))
    offsets_df = create_local_dataframe(
        spark,
        [(0, 3, True)],
        "partition_id long, next_offset long, is_committed boolean",
    )
    start_landing_from_offsets(
        topic.stream(), offsets_df, raw, "msg_time", AVAILABLE_NOW
    ).awaitTermination()
    assert to_multiset(raw.read()) == to_multiset([*LANDED_ROWS, ("pending", MONDAY)])


def test_landing_from_offsets_is_idempotent(spark, topic, raw):
    offset_rows = [(0, 1, True), (0, 3, False)]
    offsets_df = create_local_dataframe(
        spark, offset_rows, "partition_id long, next_offset long, is_committed boolean"
    )
    for _ in range(2):
        start_landing_from_offsets(
            topic.stream(), offsets_df, raw, "msg_time", AVAILABLE_NOW
        ).awaitTermination()
        assert to_multiset(raw.read()) == to_multiset(LANDED_ROWS[1:])


def test_replayed_traced_micro_batch_writes_no_duplicates(topic, raw):
    start_traced_landing(topic.stream(), raw, "msg_time").awaitTermination()
    delete_last_commit(raw.folder)
    start_traced_landing(topic.stream(), raw, "msg_time").awaitTermination()

    assert to_multiset(read_traced(raw)) == to_multiset(
        (0, offset, *row, 0) for offset, row in enumerate(LANDED_ROWS)
    )
    assert to_multiset(raw.read()) == to_multiset(LANDED_ROWS)


def test_batch_rows_are_visible_after_traced_landing(spark, topic, raw):
    start_traced_landing(topic.stream(), raw, "msg_time").awaitTermination()
    raw.append(payloads(spark, "repaired"))
    assert to_multiset(raw.read()) == to_multiset([*LANDED_ROWS, ("repaired", MONDAY)])


def test_backlog_lands_in_offset_order_with_rate_limited_batches(spark, snapshot_dir):
    landed_rows = sorted(
        collect_normalized_rows(landing.land_raw_rate_limited(spark, snapshot_dir)),
        key=lambda row: row[:2],
    )
    expected = run_sql(load_sql("shared/messages"), snapshot_dir).select(
        ["partition_id", "msg_offset", "value", "date"]
    )
    assert to_multiset(row[:4] for row in landed_rows) == to_multiset(
        collect_normalized_rows(expected)
    )

    batch_sizes = Counter(row[4] for row in landed_rows)
    assert (
        sorted(batch_sizes) == list(range(len(batch_sizes)))
        and len(batch_sizes) >= 4
        and 2 * max(batch_sizes.values()) <= len(landed_rows)
    )
    assert all(
        previous[4] <= current[4]
        for previous, current in pairwise(landed_rows)
        if previous[0] == current[0]
    )


def test_larger_backlog_increases_batch_count_within_size_limit(spark, raw):
    backlog_df = messages(
        spark, *(message(3 * i, "x", partition=i % 2) for i in range(200))
    )
    for message_count, expected_batch_count in ((20, 1), (200, 6), (200, 6)):
        start_backlog_landing(
            backlog_df.filter(f"msg_offset < {3 * message_count}"), raw, limit=40
        ).awaitTermination()
        batch_sizes = Counter(row.micro_batch for row in read_traced(raw).collect())
        assert (batch_sizes.total(), len(batch_sizes)) == (
            message_count,
            expected_batch_count,
        ) and max(batch_sizes.values()) <= 40


def test_backlog_stream_reports_messages_as_input_rows(spark, raw):
    backlog_df = messages(spark, *(message(offset, "x") for offset in range(25)))
    for pending_df, expected_sizes in (
        (backlog_df.limit(0), []),
        (backlog_df, [10, 10, 5]),
    ):
        query = start_backlog_landing(pending_df, raw, limit=10)
        query.awaitTermination()
        assert [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ] == expected_sizes


def test_failed_backlog_landing_resumes_in_order_with_new_limit(
    spark, raw, monkeypatch
):
    backlog_df = messages(spark, *(message(offset, "x") for offset in range(95)))
    original_append = RawLayer.append_micro_batch
    monkeypatch.setattr("farelake.streaming.landing.MESSAGES_PER_TASK", 10)

    def fail_on_second_batch(self, batch_df, batch_id):
        if batch_id == 1:
            raise OSError("the machine is gone")
        original_append(self, batch_df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RawLayer, "append_micro_batch", fail_on_second_batch)
        start_backlog_landing(
            backlog_df.filter("msg_offset < 61"), raw, limit=30
        ).awaitTermination()
    start_backlog_landing(backlog_df, raw, limit=20).awaitTermination()

    expected_batch_ids = [
        batch_id
        for batch_id, size in enumerate([30, 30, 1, 20, 14])
        for _ in range(size)
    ]
    assert to_multiset(
        read_traced(raw).select("msg_offset", "micro_batch")
    ) == to_multiset(enumerate(expected_batch_ids))


def test_partition_date_defaults_to_processing_time(spark, odd_dir):
    start_date = datetime.now(UTC).date().isoformat()
    landed_rows = collect_normalized_rows(landing.kafka_source(spark, odd_dir))
    end_date = datetime.now(UTC).date().isoformat()

    assert to_multiset(row[:1] for row in landed_rows) == to_multiset(
        collect_normalized_rows(run_sql(load_sql("message_texts"), odd_dir))
    )
    assert all(start_date <= date <= end_date for _, date in landed_rows)
