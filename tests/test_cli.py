"""The command line runs a named job and writes its result."""

import tempfile

from clickcredit.__main__ import jobs, main


def test_catalogue_lists_the_jobs():
    names = jobs()
    assert {"attribute_checkouts_backfill", "late_events", "counter_rate", "users_scan"} <= set(names)


def test_runs_a_job_to_parquet(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/top_users"
    assert main(["top_click_users", small_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["rank", "user_id", "clicks", "share", "username"]
    assert written.count() == 20
