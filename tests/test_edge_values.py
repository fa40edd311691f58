"""Values that are valid for their types but far from the usual ones (made up for these tests)."""

import datetime as dt
import json
import tempfile

import pytest
from clickcredit.operators.asof import next_at_or_after
from clickcredit.operators.lateness import with_watermark
from clickcredit.sources import wire


@pytest.mark.parametrize("text,good", [
    ("{}", True), ("{}\n", True), (' {"click_id": "x"} ', True), ('{}{"x":1}', False), ("{} junk }", False),
    ("{},{}", False), ('{},"y":1', False), ("{}], [{}", False), ("[]", False), ("1", False), ("", False), ("{", False)])
def test_a_message_is_exactly_one_object(spark, text, good):
    df = spark.createDataFrame([(bytearray(text.encode()),)], "message_value binary")
    reason = wire.with_validation(df, wire.FIELDS_BY_TOPIC["clicks"]).first()["reject_reason"]
    assert (reason is None) == good


def events(spark, n=400):
    base = dt.datetime(2024, 1, 1)
    rows = [("clicks", i % 4, i, base + dt.timedelta(seconds=i), base + dt.timedelta(seconds=i)) for i in range(n)]
    rows.append(("clicks", 0, n, dt.datetime(2999, 1, 1), base + dt.timedelta(seconds=n)))
    return spark.createDataFrame(rows, "stream string, topic_partition int, topic_offset long, datetime_occured timestamp, arrival_time timestamp")


def test_watermark_keeps_all_rows_whatever_follows(spark):
    marked = with_watermark(events(spark), partitions=16)
    assert marked.count() == marked.coalesce(1).count() == 401
    assert marked.union(marked).count() == 802
    assert marked.coalesce(1).where("late").count() == 0


def test_lookup_passes_values_through_unchanged(spark):
    far = dt.datetime(2999, 1, 1)
    probes = spark.createDataFrame([(1, 5, far, float("nan"))], "k long, _t long, at timestamp, amount double")
    targets = spark.createDataFrame([(1, 7, far)], "k long, _t long, seen timestamp")
    row = next_at_or_after(probes, targets, ["k"], []).first()
    assert (row["at"], row["seen"], row["_target_t"]) == (far, far, 7) and row["amount"] != row["amount"]
