"""Plans that keep the work and memory of large inputs in bounds."""

import datetime as dt

import pyarrow.parquet as pq

from clickcredit.operators import attribution, quality
from clickcredit.sinks.upsert import event_tables, merge_event_batch

NOON = dt.datetime(2024, 3, 1, 12)
LOG = ("click_id string, user_id long, product_id long, product string, price double, url string, user_agent string, "
       "ip_address string, datetime_occured timestamp, thread_id long, topic_partition int, topic_offset long, "
       "arrival_time timestamp")


def _clicks(spark, *rows):
    """Made-up clicks from (click id, user, price, minute, offset)."""
    return spark.createDataFrame([(i, user, 1, "Lamp", price, "u", "a", "ip", NOON + dt.timedelta(minutes=m), 1, 0, offset,
                                   NOON + dt.timedelta(minutes=offset)) for i, user, price, m, offset in rows], LOG)


def test_survivors_keep_only_what_decides(spark, tmp_path):
    sink, survivors = event_tables(spark, str(tmp_path), "clicks")
    batches = [_clicks(spark, ("a", 1, 1.0, 5, 0), ("b", 1, 1.0, 5, 1)),
               _clicks(spark, ("a", 1, 2.0, 3, 2), ("b", 1, 2.0, 7, 3), ("c", 1, 3.0, 1, 4))]
    for number, batch in enumerate([*batches, batches[1]]):
        merge_event_batch(batch, "clicks", sink, survivors, min(number, 1), NOON, "event_time")
    assert "user_agent" not in survivors.written().columns
    assert {(r.click_id, float(r.price)) for r in sink.read().collect()} == {("a", 2.0), ("b", 1.0), ("c", 3.0)}


def test_payloads_are_compared_by_digest(spark):
    log = _clicks(spark, ("a", 1, 0.0, 1, 0), ("a", 1, -0.0, 1, 1), ("a", 1, None, 1, 2), (None, 1, None, 1, 3))
    counts = quality.duplicate_counts(log, "click_id", "clicks")
    row = counts.first()
    assert (row["rows"], row.distinct_rows, row.distinct_payloads, row.distinct_ids) == (4, 4, 3, 1)
    assert "sha2(" in counts._jdf.queryExecution().optimizedPlan().toString()


def test_only_clicks_on_bought_products_are_ordered(spark):
    clicks = _clicks(spark, ("a", 1, 1.0, 1, 0), ("b", 2, 1.0, 1, 1), ("c", None, 1.0, 1, 2))
    bought = _clicks(spark, ("x", 1, 1.0, 9, 5), ("y", None, 1.0, 9, 6))
    assert [r.click_id for r in attribution._clicks_in_question(clicks, bought).collect()] == ["a"]
