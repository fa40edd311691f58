"""Physical plans: pruning, pushdown and join strategies."""

import pytest

from clickcredit.operators import attribution as A
from clickcredit.plans import attribution, dimensions, events, monitoring, reports
from clickcredit.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_users_scan_never_reads_the_password(spark, small_dir):
    for df in (tables.users_scan(spark, small_dir),
               dimensions.enrich_checkouts_with_users(spark, small_dir),
               A.attribute_checkouts(tables.checkout_log(spark, small_dir),
                                     tables.click_log(spark, small_dir),
                                     tables.users_scan(spark, small_dir))):
        assert "password" not in plan_of(df)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(reports.top_click_users(spark, small_dir))
    scan = [line for line in plan.split("\n") if "click_log" in line and "FileScan" in line][0]
    assert "url" not in scan and "user_agent" not in scan


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(tables.click_log(spark, small_dir).where("product_id = 7").select("click_id"))
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id,7)]" in plan


@pytest.mark.parametrize("job", [
    attribution.attribute_checkouts_per_checkout, attribution.join_checkouts_to_clicks,
    attribution.attribution_daily_summary, attribution.unattributed_checkouts,
    events.dedup_clicks, events.check_sink_constraints, monitoring.late_events,
    dimensions.enrich_checkouts_as_of, reports.product_funnel,
])
def test_no_cartesian_or_nested_loop_joins(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_pair_join_splits_the_checkouts_of_a_hot_key(spark):
    """Made-up checkouts that all belong to one user, product and half hour."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        both = ["if(id < 0, 2L, 1L) AS user_id", "if(id < 0, 2L, 1L) AS product_id", "0 AS topic_partition", "id AS topic_offset"]
        checkouts = spark.range(20_000).selectExpr(
            *both, "timestamp_seconds(1709547000 + if(id < 0, 1, 0)) AS datetime_occured", "sha2(string(id), 256) AS checkout_id")
        clicks = spark.range(3).selectExpr(
            *both, "timestamp_seconds(1709546700 + if(id < 0, 1, 0)) AS datetime_occured", "string(id) AS click_id",
            "TIMESTAMP '2024-03-04 10:05:01' AS arrival_time")
        pairs = A.candidate_pairs(checkouts, clicks).pairs
        assert len(pairs.collect()) == 60_000
        assert "skew=true" in plan_of(pairs)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
