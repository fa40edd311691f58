"""Jobs agree with independent DuckDB statements of their results."""

import pytest

from clickcredit.plans import dimensions, events, monitoring, reports, sessions, wire
from tests.oracle import assert_same, duck

CASES = [
    (events.dedup_clicks, events.DEDUP_CLICKS_SQL),
    (events.dedup_checkouts, events.DEDUP_CHECKOUTS_SQL),
    (events.clicks_sink_backfill, events.CLICKS_SINK_BACKFILL_SQL),
    (events.checkouts_sink_backfill, events.CHECKOUTS_SINK_BACKFILL_SQL),
    (events.conform_checkouts_to_archive, events.CONFORM_CHECKOUTS_TO_ARCHIVE_SQL),
    (events.archive_checkouts, events.ARCHIVE_CHECKOUTS_SQL),
    (events.archive_events, events.ARCHIVE_EVENTS_SQL),
    (events.check_sink_constraints, events.CHECK_SINK_CONSTRAINTS_SQL),
    (events.check_checkout_constraints, events.CHECK_CHECKOUT_CONSTRAINTS_SQL),
    (dimensions.users_scan, dimensions.USERS_SCAN_SQL),
    (dimensions.products_scan, dimensions.PRODUCTS_SCAN_SQL),
    (dimensions.enrich_checkouts_with_users, dimensions.ENRICH_CHECKOUTS_WITH_USERS_SQL),
    (dimensions.unknown_user_checkouts, dimensions.UNKNOWN_USER_CHECKOUTS_SQL),
    (dimensions.load_products_dimension, dimensions.LOAD_PRODUCTS_DIMENSION_SQL),
    (dimensions.load_users_dimension, dimensions.LOAD_USERS_DIMENSION_SQL),
    (dimensions.erase_deleted_accounts, dimensions.ERASE_DELETED_ACCOUNTS_SQL),
    (monitoring.counter_rate, monitoring.COUNTER_RATE_SQL),
    (monitoring.counter_resets, monitoring.COUNTER_RESETS_SQL),
    (monitoring.gauge_summary, monitoring.GAUGE_SUMMARY_SQL),
    (monitoring.gauge_hourly_rollup, monitoring.GAUGE_HOURLY_ROLLUP_SQL),
    (monitoring.job_health, monitoring.JOB_HEALTH_SQL),
    (monitoring.instance_lifetimes, monitoring.INSTANCE_LIFETIMES_SQL),
    (monitoring.scrape_gaps, monitoring.SCRAPE_GAPS_SQL),
    (monitoring.event_time_lag, monitoring.EVENT_TIME_LAG_SQL),
    (monitoring.late_events, monitoring.LATE_EVENTS_SQL),
    (monitoring.late_event_counts, monitoring.LATE_EVENT_COUNTS_SQL),
    (monitoring.watermark_progress, monitoring.WATERMARK_PROGRESS_SQL),
    (monitoring.watermark_delay_sweep, monitoring.WATERMARK_DELAY_SWEEP_SQL),
    (reports.top_click_users, reports.TOP_CLICK_USERS_SQL),
    (reports.product_funnel, reports.PRODUCT_FUNNEL_SQL),
    (reports.click_catalog_mismatch, reports.CLICK_CATALOG_MISMATCH_SQL),
    (reports.reused_id_conflicts, reports.REUSED_ID_CONFLICTS_SQL),
    (reports.duplicate_summary, reports.DUPLICATE_SUMMARY_SQL),
    (reports.top_clicked_products_approx, reports.TOP_CLICKED_PRODUCTS_APPROX_SQL),
    (reports.clicked_never_bought, reports.CLICKED_NEVER_BOUGHT_SQL),
    (sessions.session_click_paths, sessions.SESSION_CLICK_PATHS_SQL),
    (sessions.products_clicked_together, sessions.PRODUCTS_CLICKED_TOGETHER_SQL),
    (wire.read_topics_from_earliest, wire.READ_TOPICS_FROM_EARLIEST_SQL),
    (wire.bytes_consumed, wire.BYTES_CONSUMED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), duck(mid_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_on_odd_rows(spark, odd_dir, job, sql):
    """The odd tables hold NULLs, repeated rows and repeated keys."""
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
