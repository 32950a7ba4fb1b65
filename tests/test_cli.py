"""CLI tests covering the pipeline from request ingestion to gold, and the maintenance jobs."""

from datetime import UTC, date, datetime

import pytest

from farelake import cli
from farelake.queries.sql import load_sql
from farelake.sources.lake import Lake
from farelake.sources.snapshot import Snapshot
from farelake.sources.topics import open_topic
from farelake.streaming.tables import LatestMessages
from tests.builders import (
    MONDAY,
    TUESDAY,
    list_data_files,
    payloads,
    requests,
    trip_json,
)
from tests.comparing import assert_same_rows, to_multiset, run_sql


@pytest.fixture
def farelake(spark, monkeypatch, folder, odd_dir):
    """Return a CLI runner that uses the test Spark session and expands ``{lake}`` and ``{snapshot}`` to paths."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda command: cli.main(
        [arg.format(lake=folder.path, snapshot=odd_dir) for arg in command.split(" ")]
    )


@pytest.fixture
def live_lake(spark, folder, odd_dir):
    """Populate ``{lake}`` with the snapshot's silver layer, requests and topic messages (split into three files)."""
    snapshot = Snapshot(spark, odd_dir)
    Lake(folder).silver.append(snapshot.trips.read())
    snapshot.requests.read().write.parquet((folder / "requests").path)
    open_topic(spark, (folder / "broker").path).publish(
        snapshot.messages.read().repartition(3)
    )


@pytest.fixture
def check_output(spark, farelake, folder, odd_dir):
    """Return a helper that runs a command with ``--output`` and checks the result against a reference SQL query."""

    def assert_output_matches(command, query_name):
        assert farelake(f"{command} --output {{lake}}/{query_name}") == 0
        output_df = spark.read.parquet((folder / query_name).path)
        assert_same_rows(output_df.toArrow(), run_sql(load_sql(query_name), odd_dir))

    return assert_output_matches


def test_pipeline_commands_process_requests_to_gold(farelake, folder, odd_dir):
    assert (
        farelake(
            "publish --requests {snapshot}/ingest_batches.parquet --broker {lake}/broker"
        )
        == 0
    )
    assert (
        farelake(
            "land --broker {lake}/broker --raw {lake}/raw --clock msg_time --drain"
        )
        == 0
    )
    assert (
        farelake("refine --raw {lake}/raw --silver {lake}/silver --date 2025-03-26")
        == 0
    )
    assert (
        farelake("promote --silver {lake}/silver --gold {lake}/gold --date 2025-03-26")
        == 0
    )
    assert (
        farelake("refresh --lake {lake} --date 2025-01-01 2025-03-27")
        == cli.EXIT_FAILED
    )
    assert farelake("backfill --lake {lake} --first 2025-03-28") == 0

    assert_same_rows(
        Lake(folder).gold.read().toArrow(), run_sql(load_sql("ingested_trips"), odd_dir)
    )


def test_forward_publishes_only_new_requests(spark, farelake, folder):
    forward_command = "forward --requests {lake}/requests --broker {lake}/broker --progress {lake}/progress --drain"
    for body in ('[{"key": "first"}]', '[7, {"key": "second"}]'):
        requests(spark, body).write.parquet((folder / "requests").path, mode="append")
        assert farelake(f"{forward_command} --quarantine {{lake}}/quarantine") == 0

    assert to_multiset(
        open_topic(spark, (folder / "broker").path).read().select("key")
    ) == to_multiset([("first",), ("second",)])
    assert spark.read.parquet((folder / "quarantine").path).count() == 1


def test_replay_and_follow_support_custom_schema(spark, farelake, folder):
    spark.sql("SELECT 7L AS id, 'seven' AS name").write.parquet((folder / "table").path)
    replay_command = "replay --table {lake}/table --rejects {lake}/rejects --broker {lake}/broker --key-field id"
    assert farelake(f"{replay_command} --schema struct<id:long,name:string>") == 0
    assert (
        farelake(
            "follow latest-messages --broker {lake}/broker --folder {lake}/latest --drain"
        )
        == 0
    )
    assert farelake("compact-table latest-messages --folder {lake}/latest") == 0

    latest_df = LatestMessages(folder / "latest").read()
    assert to_multiset(latest_df.select("key", "value")) == to_multiset(
        [("7", '{"id":7,"name":"seven"}')]
    )


def test_maintenance_commands(spark, farelake, folder, capsys):
    lake = Lake(folder)
    lake.raw.append(
        payloads(spark, trip_json()).union(payloads(spark, trip_json(), date=TUESDAY))
    )

    assert farelake("catch-up --lake {lake}") == 0
    assert farelake("append-new --raw {lake}/raw --silver {lake}/silver") == 0
    assert farelake("compact --layer {lake}/silver") == 0
    assert (
        farelake(
            "purge --layer {lake}/silver --messages {snapshot}/topic_messages.parquet"
        )
        == 0
    )
    assert farelake("archive --lake {lake} --retention-days 1") == 0
    assert farelake("leftovers --lake {lake}") == 0

    assert (
        str(list_data_files(lake.raw.day_folder(MONDAY)).pop())
        in capsys.readouterr().out.splitlines()
    )
    assert lake.raw.days() == [TUESDAY] and lake.silver.days() == lake.gold.days() == [
        MONDAY,
        TUESDAY,
    ]

    lake.raw.append(payloads(spark, trip_json("late")))
    refine_command = (
        f"refine --raw {{lake}}/raw --silver {{lake}}/silver --date {MONDAY}"
    )
    assert (
        farelake(refine_command) == cli.EXIT_FAILED
        and farelake(f"{refine_command} --archive {{lake}}/archive") == 0
    )
    assert farelake("changes --lake {lake} --feed {lake}/feed") == 0
    assert to_multiset(
        spark.read.parquet((folder / "feed").path).select("key", "change")
    ) == to_multiset([("late", "insert")])


def test_quarantine_salvage_and_blocked_promotion(spark, farelake, folder):
    lake = Lake(folder)
    lake.raw.append(
        payloads(spark, trip_json(fare_amount=None), trip_json(fare_amount="8.5"))
    )
    quarantine_args = "--silver {lake}/silver --quarantine {lake}/quarantine"

    assert farelake(f"refine --raw {{lake}}/raw --date {MONDAY} {quarantine_args}") == 0
    assert lake.silver.read().count() == 1
    assert farelake(f"salvage {quarantine_args}") == 0
    assert lake.silver.read().count() == 2

    promote_command = (
        "promote --silver {lake}/silver --gold {lake}/gold --held {lake}/held"
    )
    assert (
        farelake(f"{promote_command} --date {MONDAY}") == cli.EXIT_FAILED
        and lake.gold.days() == []
    )


@pytest.mark.parametrize(
    ("table", "statement"),
    [
        ("fare-summary", "fare_summary"),
        ("trips-by-pickup-day", "trips_by_pickup_day"),
        ("clean-trips", "trip_faults"),
    ],
)
def test_incrementally_merged_table_matches_reference_sql(
    farelake, live_lake, check_output, table, statement
):
    for date_args in ("--last 2025-02-12", "--first 2025-02-12"):
        assert (
            farelake(
                f"merge {table} --folder {{lake}}/table --silver {{lake}}/silver {date_args}"
            )
            == 0
        )
    check_output(f"read {table} --folder {{lake}}/table", statement)


def test_reports_run_on_live_lake(farelake, live_lake, check_output, caplog):
    check_output("report revenue-trend --silver {lake}/silver", "revenue_trend")
    topic_args = "--messages {snapshot}/topic_messages.parquet"
    check_output(
        f"report consumer-lag {topic_args} --saved-offsets {{snapshot}}/saved_offsets.parquet",
        "partition_lag",
    )

    assert (
        farelake(f"report consumer-lag {topic_args}") == cli.EXIT_FAILED
        and "needs --saved-offsets" in caplog.text
    )
    assert farelake("report routes --silver {lake}/misspelled") == cli.EXIT_FAILED
    assert farelake("forecast --silver {lake}/silver --week 2025-02-24") == 0


def test_trains_on_silver_and_scores_streaming_trips(
    spark, folder, farelake, live_lake, check_output
):
    assert farelake("train --model {lake}/model --silver {lake}/silver") == 0
    assert (
        farelake(
            "evaluate --model {lake}/model --silver {lake}/silver --first 2025-02-24"
        )
        == 0
    )
    assert spark.read.parquet((folder / "model" / "test_errors").path).first().model > 0
    assert farelake("fit-line --line {lake}/line --silver {lake}/silver") == 0
    check_output(
        "score --line {lake}/line --broker {lake}/broker --drain", "expected_fares"
    )
    check_output(
        "alert --silver {lake}/silver --broker {lake}/broker --drain",
        "route_fare_alerts",
    )


def test_checks_deliveries_across_multiple_micro_batches(
    farelake, live_lake, check_output
):
    check_command = "check-delivery --folder {lake}/table --requests {lake}/requests --broker {lake}/broker"
    assert (
        farelake(
            f"{check_command} --drain --limit 1 --undelivered {{lake}}/undelivered"
        )
        == 0
    )
    check_output("read deliveries --folder {lake}/table", "deliveries")


def test_runs_query_by_name(check_output):
    check_output("query consumer_lag --snapshot {snapshot}", "partition_lag")


def test_run_dates_use_utc():
    start_date = datetime.now(UTC).date()
    promote_args = ["promote", "--silver", "s", "--gold", "g"]
    today, yesterday = (
        cli.build_parser().parse_args(promote_args + date_args).date
        for date_args in ([], ["--date", "yesterday"])
    )
    assert start_date <= date.fromisoformat(today) <= datetime.now(UTC).date()
    assert (
        0 <= (start_date - date.fromisoformat(yesterday)).days <= 1
        and yesterday < datetime.now(UTC).date().isoformat()
    )


def test_rejects_invalid_run_date(farelake):
    with pytest.raises(SystemExit):
        farelake("refresh --lake {lake} --date 2025-02-30")
