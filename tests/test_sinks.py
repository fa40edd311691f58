"""Keyed tables: atomic merges, deletes, replays; incremental dedup upserts."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from clickcredit.plans.events import upsert_in_batches
from clickcredit.sinks.keyed import KeyedTable
from clickcredit.sources import tables


def test_batches_replace_delete_and_run_again(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    t, rows = KeyedTable(spark, path, ["k"]), lambda *r: spark.createDataFrame(r, "k int, v string")
    t.upsert(rows((1, "a"), (2, "b"), (None, "x")), 0)
    for last in ("C", "c"):  # a batch that runs again replaces what it wrote before
        t.upsert(rows((2, "B"), (3, last)), 1, deletes=rows((1, None), (2, None), (None, None)))
    assert sorted(map(tuple, t.read().collect())) == [(2, "B"), (3, "c")]
    assert sorted(map(tuple, t.read(before=1).collect()), key=str) == [(1, "a"), (2, "b"), (None, "x")]
    assert spark.read.parquet(f"{path}/batch=1").count() == 4


def test_two_batches_then_replay_is_stable(spark, mid_dir):
    log = tables.click_log(spark, mid_dir)
    cut = dt.datetime(2024, 3, 7)
    out, again = (upsert_in_batches(spark, log, "clicks", [cut], tempfile.mkdtemp(prefix="run-", dir="/tmp"), replay)
                  for replay in (False, True))
    cols = [c for c in out.columns if c != "processing_time"]
    assert out.select(cols).exceptAll(again.select(cols)).count() == 0
    assert out.where(F.col("click_id").isNull()).count() == 0
    assert out.count() == log.where(F.col("click_id").isNotNull()).select("click_id").distinct().count()


def test_becoming_a_result_writes_changes_and_deletes_gone_keys(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    t, rows = KeyedTable(spark, path, ["k"]), lambda *r: spark.createDataFrame(r, "k int, v string")
    t.become(rows((1, "a"), (2, "b"), (3, "c")), 0)
    t.become(rows((1, "a"), (2, "B")), 1)
    assert sorted(map(tuple, t.read().collect())) == [(1, "a"), (2, "B")]
    assert spark.read.parquet(f"{path}/batch=1").count() == 2
