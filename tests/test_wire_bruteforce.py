"""Wire jobs against a plain-Python strict decoder of the same messages."""

import datetime as dt
import json
import re

import pytest

from clickcredit.plans import wire as W
from clickcredit.schemas import CHECKOUT_FIELDS, CLICK_FIELDS
from clickcredit.sources import tables
from pyspark.sql import types as T

LAYOUT = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$")
SCHEMAS = {"clicks": CLICK_FIELDS, "checkouts": CHECKOUT_FIELDS}


def reject_reason(value: bytes, fields):
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    for name, dtype in fields:
        v = obj.get(name)
        if v is None:
            continue
        if isinstance(dtype, (T.StringType, T.TimestampType)):
            ok = isinstance(v, str)
        elif isinstance(dtype, T.LongType):
            ok = isinstance(v, int) and not isinstance(v, bool)
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        if not ok:
            return "bad_type", None
    for name, dtype in fields:
        v = obj.get(name)
        if isinstance(dtype, T.TimestampType) and isinstance(v, str) and not LAYOUT.match(v):
            return "bad_time", None
    return None, obj


@pytest.fixture(scope="module")
def messages(spark, mid_dir):
    rows = tables.wire_messages(spark, mid_dir).collect()
    out = {}
    for r in rows:
        reason, obj = reject_reason(bytes(r["message_value"]), SCHEMAS[r["topic"]])
        key = None if r["message_key"] is None else bytes(r["message_key"]).decode("utf-8")
        out[(r["topic"], r["topic_partition"], r["topic_offset"])] = (reason, obj, key)
    return out


def test_rejects_match(spark, mid_dir, messages):
    got = {(r["topic"], r["topic_partition"], r["topic_offset"]): r["reason"]
           for r in W.wire_message_rejects(spark, mid_dir).collect()}
    want = {k: v[0] for k, v in messages.items() if v[0] is not None}
    assert got == want


@pytest.mark.parametrize("topic", ["clicks", "checkouts"])
def test_decoded_values_match(spark, mid_dir, messages, topic):
    job = W.decode_click_messages if topic == "clicks" else W.decode_checkout_messages
    rows = job(spark, mid_dir).collect()
    assert len(rows) == sum(1 for k in messages if k[0] == topic)
    for r in rows:
        reason, obj, key = messages[(topic, r["topic_partition"], r["topic_offset"])]
        assert r["malformed"] == (reason is not None)
        assert r["message_key"] == key
        for name, dtype in SCHEMAS[topic]:
            if reason is not None:
                assert r[name] is None
                continue
            v = obj.get(name)
            if isinstance(dtype, T.TimestampType) and v is not None:
                v = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S.%f")
            if isinstance(dtype, T.FloatType) and v is not None:
                assert r[name] == pytest.approx(v, rel=1e-6)
            elif isinstance(dtype, T.DoubleType) and v is not None:
                assert r[name] == float(v)
            else:
                assert r[name] == v, (name, r[name], v)


def test_key_mismatches_match(spark, mid_dir, messages):
    got = {(r["topic"], r["topic_partition"], r["topic_offset"])
           for r in W.message_key_mismatch(spark, mid_dir).collect()}
    want = set()
    for k, (reason, obj, key) in messages.items():
        if reason is not None:
            continue
        user = obj.get("user_id")
        text = None if user is None else str(user)
        if key != text:
            want.add(k)
    assert got == want


def _floor(ts, seconds):
    epoch = dt.datetime(1970, 1, 1)
    return epoch + dt.timedelta(seconds=int((ts - epoch).total_seconds() // seconds * seconds))


def test_byte_throughput_matches(spark, mid_dir, messages):
    env = tables.wire_messages(spark, mid_dir).collect()
    want = {}
    for r in env:
        k = (r["topic"], _floor(r["arrival_time"], 10))
        reason = messages[(r["topic"], r["topic_partition"], r["topic_offset"])][0]
        n, inb, outb = want.get(k, (0, 0, 0))
        key_len = 0 if r["message_key"] is None else len(r["message_key"])
        value_len = len(r["message_value"])
        want[k] = (n + 1, inb + key_len + value_len, outb + (value_len if reason is None else 0))
    got = {(r["topic"], r["bucket"]): (r["messages"], r["in_bytes_per_second"], r["out_bytes_per_second"])
           for r in W.byte_throughput(spark, mid_dir).collect()}
    assert got == {k: (n, i / 10, o / 10) for k, (n, i, o) in want.items()}


def test_wire_record_throughput_matches(spark, mid_dir, messages):
    env = tables.wire_messages(spark, mid_dir).collect()
    want = {}
    for r in env:
        reason, obj, _ = messages[(r["topic"], r["topic_partition"], r["topic_offset"])]
        k = (f"wire_messages:{r['topic']}", _floor(r["arrival_time"], 60))
        n, ids = want.get(k, (0, set()))
        event_id = None if reason else obj.get("click_id" if r["topic"] == "clicks" else "checkout_id")
        if event_id is not None:
            ids.add(event_id)
        want[k] = (n + 1, ids)
    got = {(r["source"], r["minute"]): (r["records"], r["records_per_second"], r["distinct_ids"])
           for r in W.record_throughput(spark, mid_dir).collect() if r["source"].startswith("wire")}
    assert got == {k: (n, n / 60, len(ids)) for k, (n, ids) in want.items()}
