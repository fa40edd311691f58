"""Declared schemas of the shop's events, dimensions and result tables.

Schemas are fixed and declared, never inferred.  The event-time column keeps
the shop's spelling ``datetime_occured``: it is part of the wire format.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Payload fields of a click message, in wire order, with their Spark types.
CLICK_FIELDS: list[tuple[str, T.DataType]] = [
    ("click_id", T.StringType()),
    ("user_id", T.LongType()),
    ("product_id", T.LongType()),
    ("product", T.StringType()),
    ("price", T.DoubleType()),
    ("url", T.StringType()),
    ("user_agent", T.StringType()),
    ("ip_address", T.StringType()),
    ("datetime_occured", T.TimestampType()),
    ("thread_id", T.LongType()),
]

# Payload fields of a checkout message, in wire order, with their Spark types.
CHECKOUT_FIELDS: list[tuple[str, T.DataType]] = [
    ("checkout_id", T.StringType()),
    ("user_id", T.LongType()),
    ("product_id", T.LongType()),
    ("payment_method", T.StringType()),
    ("total_amount", T.FloatType()),
    ("shipping_address", T.StringType()),
    ("billing_address", T.StringType()),
    ("user_agent", T.StringType()),
    ("ip_address", T.StringType()),
    ("datetime_occured", T.TimestampType()),
    ("thread_id", T.LongType()),
]

CLICK_COLUMNS = [name for name, _ in CLICK_FIELDS]
CHECKOUT_COLUMNS = [name for name, _ in CHECKOUT_FIELDS]

# Columns a landed log adds to the payload: where and when the broker took it.
LANDING_COLUMNS = ["topic_partition", "topic_offset", "arrival_time"]

# Wire layout of the event time: UTC, no zone, milliseconds.
EVENT_TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss.SSS"
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"

TOPIC_CLICKS = "clicks"
TOPIC_CHECKOUTS = "checkouts"

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("message_key", T.BinaryType()),
    T.StructField("message_value", T.BinaryType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
])


def struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def landed_schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """Schema of a landed log: the payload plus partition, offset and arrival."""
    return T.StructType(struct_of(fields).fields + [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
    ])


CLICK_LOG_SCHEMA = landed_schema(CLICK_FIELDS)
CHECKOUT_LOG_SCHEMA = landed_schema(CHECKOUT_FIELDS)

# Sink and archive limits of the stored tables (characters, Unicode code points).
MAX_TEXT = 255
MAX_IP = 45
# Stored money type of the archives.
MONEY_PRECISION, MONEY_SCALE = 10, 2

# Sink table column lists, in stored order.
ATTRIBUTED_COLUMNS = [
    "checkout_id", "user_id", "user_name", "click_id", "product_id",
    "payment_method", "total_amount", "shipping_address", "billing_address",
    "user_agent", "ip_address", "checkout_time", "click_time",
    "click_time_source", "checkout_time_source", "processing_time",
]
CLICKS_SINK_COLUMNS = [
    "click_id", "user_id", "product_id", "product", "price", "url",
    "user_agent", "ip_address", "datetime_occured", "processing_time",
]
CHECKOUTS_SINK_COLUMNS = [
    "checkout_id", "user_id", "product_id", "payment_method", "total_amount",
    "shipping_address", "billing_address", "user_agent", "ip_address",
    "datetime_occured", "processing_time",
]

# Monitoring metric families.
COUNTER_METRICS = ["gc_time_ms_total", "source_bytes_consumed_total"]
GAUGE_METRICS = [
    "heap_used_bytes", "emit_event_time_lag_ms", "bytes_in_per_second",
    "bytes_out_per_second", "job_uptime_ms", "job_restarts",
]
