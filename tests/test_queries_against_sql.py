"""Check that every exact (non-approximate) query returns the same rows as its reference SQL statement."""

import pytest

from farelake.queries import (
    landing,
    live,
    maintaining,
    promoting,
    publishing,
    refining,
    refreshing,
    reports,
)
from farelake.queries.sql import load_sql
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = {
    publishing.validate_batches: "list_bodies",
    publishing.require_key: "bad_elements",
    publishing.message_key: "message_keys",
    publishing.ingest_report: "request_outcomes",
    publishing.stream_publish: "message_keys",
    publishing.publish_with_quarantine: "element_outcomes",
    publishing.publish_trip_table: "replayed_trips",
    landing.payload_text: "message_texts",
    landing.stamp_arrival_date: "arrival_dates",
    landing.json_stream_sink: "raw_rows",
    landing.land_raw: "landed_messages",
    landing.micro_batch_trigger: "landed_messages",
    landing.checkpoint_resume: "landed_messages",
    landing.land_raw_restart: "counts_after_restarts",
    landing.resume_from_saved_offsets: "uncommitted_messages",
    refining.decode_payload: "decoded_payloads",
    refining.dedup_rows: "distinct_raw_trips",
    refining.json_scan: "decoded_lines",
    refining.refine_day: "refined_day",
    refining.refine_day_flat: "refined_flat_day",
    refining.overwrite_partitions: "silver_with_raw_days_replaced",
    refining.refine_with_quarantine: "strict_refining_account",
    refining.salvage_rejected_payloads: "salvaged_trips",
    refining.refine_evolved_schema: "trips_with_payment",
    refining.catch_up_stale_days: "stale_days",
    promoting.parquet_scan: "silver_rows",
    promoting.parquet_sink: "silver_rows",
    promoting.select_day: "silver_day",
    promoting.stamp_run_date: "restamped_silver",
    promoting.promote_day: "promoted_days",
    promoting.promote_checked_days: "day_checks",
    promoting.catch_up_gold_days: "stale_gold_days",
    promoting.gold_change_feed: "gold_changes",
    promoting.clean_gold_trips: "trip_faults",
    refreshing.daily_refresh: "refreshed_gold",
    refreshing.daily_refresh_recovery: "recovery_attempts",
    refreshing.refresh_landed_day: "landed_day_trips",
    refreshing.backfill_lake: "backfilled_gold",
    refreshing.ingest_to_gold: "ingested_trips",
    refreshing.events_to_gold: "distinct_events",
    maintaining.dedup_across_days: "first_arrivals",
    maintaining.append_new_trips: "new_trips",
    maintaining.upsert_trips_by_key: "current_trips",
    maintaining.regroup_by_pickup_day: "trips_by_pickup_day",
    maintaining.daily_fare_summary: "fare_summary",
    maintaining.purge_withdrawn_trips: "purged_days",
    maintaining.archive_old_raw_days: "raw_tiers",
    maintaining.repair_lost_messages: "lost_messages",
    maintaining.maintain_lake: "maintained_gold",
    live.stream_refine: "distinct_topic_trips",
    live.stream_latest_by_key: "latest_messages",
    live.stream_hourly_fares: "hourly_fares",
    live.stream_feed_health: "feed_health",
    live.stream_resend_bursts: "resend_bursts",
    live.stream_delivery_check: "deliveries",
    live.stream_route_fare_alerts: "route_fare_alerts",
    live.stream_fare_scoring: "expected_fares",
    reports.consumer_lag: "partition_lag",
    reports.offset_gaps: "missing_offsets",
    reports.landing_latency: "landing_delays",
    reports.retried_requests: "repeated_bodies",
    reports.daily_volume_check: "daily_volumes",
    reports.fix_swapped_points: "unswapped_trips",
    reports.key_version_history: "key_versions",
    reports.payload_schema_drift: "payload_members",
    reports.silver_column_profile: "column_profile",
    reports.arrival_delay_profile: "arrival_delays",
    reports.trip_identity_groups: "key_groups",
    reports.revenue_trend: "revenue_trend",
    reports.demand_cube: "demand_subtotals",
    reports.fare_by_distance: "fares_by_band",
    reports.fare_outliers: "outlying_fares",
    reports.fare_tariff_fit: "hourly_tariffs",
    reports.top_pickup_cells: "busiest_cells",
    reports.route_flows: "origin_destination",
    reports.cell_imbalance: "cell_imbalance",
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, snapshot_dir, query):
    assert_same_rows(
        query(spark, snapshot_dir).toArrow(),
        run_sql(load_sql(STATEMENTS[query]), snapshot_dir),
    )
