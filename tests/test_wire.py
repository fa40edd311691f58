"""Decoding wire messages: types, malformed input, and the encode/decode round trip."""

import datetime as dt

from pyspark.sql import functions as F

from clickcredit.schemas import CLICK_COLUMNS, CLICK_LOG_SCHEMA, ENVELOPE_SCHEMA
from clickcredit.sources import tables, wire

GOOD = ('{"click_id": "a", "user_id": 7, "product_id": 3, "product": "Lamp", "price": 12, '
        '"url": "u", "user_agent": "ua", "ip_address": "1.2.3.4", '
        '"datetime_occured": "2024-03-10 00:05:21.407", "thread_id": 99, "extra": 1}')


def envelopes(spark, values):
    rows = [("clicks", b"7", v if isinstance(v, bytes) else v.encode(), 0, i,
             dt.datetime(2024, 3, 10)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_decode_types_and_rejects(spark):
    values = [
        GOOD,
        '{"click_id": "b", "user_id": 7}',                                   # absent fields: NULL
        '{"click_id": "c", "user_id": "7"}',                                 # quoted integer
        '{"click_id": "d", "datetime_occured": "2024-03-10T00:05:21.407Z"}',  # ISO time
        '{"click_id": "e", "user_id": 7',                                    # cut off
        'not json',
        b'{"click_id": "\xff"}',                                              # not UTF-8
        '[1, 2]',
    ]
    env = envelopes(spark, values)
    got = {r["topic_offset"]: r for r in wire.decode_clicks(env).collect()}
    assert got[0]["malformed"] is False and got[0]["price"] == 12.0 and got[0]["user_id"] == 7
    assert got[0]["datetime_occured"] == dt.datetime(2024, 3, 10, 0, 5, 21, 407000)
    assert got[1]["malformed"] is False and got[1]["product_id"] is None
    assert [got[i]["malformed"] for i in range(2, 8)] == [True] * 6
    assert got[2]["click_id"] is None
    reasons = {r["topic_offset"]: r["reason"] for r in wire.rejects(env).collect()}
    assert reasons == {2: "bad_type", 3: "bad_time", 4: "not_json", 5: "not_json", 6: "not_json",
                       7: "not_json"}


def test_publish_then_decode_is_identity(spark, small_dir):
    clicks = tables.click_log(spark, small_dir)
    encoded = wire.encode_events(clicks, "clicks")
    env = encoded.select("topic", "message_key", "message_value", "topic_partition", "topic_offset",
                         F.lit(None).cast("timestamp").alias("arrival_time"))
    decoded = wire.decode_clicks(env)
    assert decoded.where("malformed").count() == 0
    # Event times travel with milliseconds; the landed times are whole milliseconds.
    left = clicks.select(*CLICK_COLUMNS, "topic_partition", "topic_offset")
    right = decoded.select(*CLICK_COLUMNS, "topic_partition", "topic_offset")
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
    keys = encoded.select(F.col("message_key").cast("string").alias("k"), "topic_offset")
    assert keys.where(F.col("k").isNull()).count() == clicks.where(F.col("user_id").isNull()).count()


def test_landed_schema_matches_declared(spark, small_dir):
    clicks = tables.click_log(spark, small_dir)
    declared = {f.name: f.dataType for f in CLICK_LOG_SCHEMA.fields}
    for f in clicks.schema.fields:
        assert declared[f.name] == f.dataType


def test_failfast_mode_stops_at_a_malformed_message(spark):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    good = envelopes(spark, [GOOD])
    assert wire.clicks_source(good, "FAILFAST").count() == 1
    bad = envelopes(spark, [GOOD, '{"click_id": "x", "user_id": "7"}'])  # quoted integer
    assert wire.clicks_source(bad, "PERMISSIVE").where("malformed").count() == 1
    with pytest.raises((PySparkException, Py4JJavaError)):
        wire.clicks_source(bad, "FAILFAST").collect()


def test_times_outside_the_layout_and_repeated_fields(spark):
    """Made-up messages: text that looks like a time but is none is malformed; of a repeated field the last value counts."""
    times = ["2024-03-10 10:00:00.000\\n", "2024-02-30 10:00:00.000", "2024-03-10 25:61:00.000", "2024-03-10 10:00:00.000"]
    values = [f'{{"click_id":"a","datetime_occured":"{t}"}}' for t in times] + ['{"click_id":"e","price":1,"price":2}']
    rows = [("clicks", None, v.encode(), 0, i, None) for i, v in enumerate(values)]
    env = spark.createDataFrame(rows, "topic string, message_key binary, message_value binary, topic_partition int, topic_offset long, arrival_time timestamp")
    found = {r["topic_offset"]: r for r in wire.decode_clicks(env).collect()}
    assert [found[i]["malformed"] for i in range(5)] == [True, True, True, False, False]
    assert found[4]["price"] == 2.0


def test_only_unclear_messages_are_parsed_for_their_types(spark):
    """Made-up messages: the plain ones settle without a variant, the odd ones get the reason of a strict decoder."""
    time = '"datetime_occured": "2024-03-10 00:00:15.608"'
    plain = ['{"click_id": "a", "user_id": 1, "price": 2.5, %s}' % time, '{"click_id":"a","product":null}', '{}',
             r'{"click_id": "a", "product": "xé \"y\" [z]", "price": 3}']
    odd = {'{"click_id": 5}': "bad_type", '{"click_id": "5", "click_id": 5}': "bad_type", r'{"click_id": "5", "click\u005fid": 5}': "bad_type",
           r'{"click_id": 5, "a\"click_id": "x"}': "bad_type", '{"click_id": "a", "click_id" : 5}': "bad_type",
           '{"url": "click_id", "click_id": true}': "bad_type", '{"user_id": "1"}': "bad_type", '{"user_id": 1.0}': "bad_type",
           '{"price": "NaN"}': "bad_type", '{"price": NaN}': "not_json", "{'click_id': 'a'}": "not_json",
           '{"click_id": "a"} x}': "not_json", '[{"click_id": "a"}': "not_json", '{"click_id": "a"': "not_json",
           '{"datetime_occured": "2024-03-10"}': "bad_time", '{"click_id": "a", "x": {"click_id": 5}}': None,
           '{"click_id": 5, "click_id": "a"}': None, ' {"click_id": "a", "price": -0.0}': None}
    rows = spark.createDataFrame([(m,) for m in [*plain, *odd]], "message_value string")
    checked = wire.with_validation(rows, wire.CLICK_FIELDS).select("message_value", "reject_reason", F.col("_v").isNull()).collect()
    found = {message: (reason, settled) for message, reason, settled in checked}
    assert {m: found[m] for m in plain} == {m: (None, True) for m in plain}
    assert {m: found[m][0] for m in odd} == odd
