"""Jobs over the raw wire envelopes of both topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcredit.operators import attribution as A
from clickcredit.operators import quality, throughput
from clickcredit.session import run_dir
from clickcredit.sinks.keyed import stored
from clickcredit.sources import tables, wire
from clickcredit.schemas import CHECKOUT_COLUMNS, CLICK_COLUMNS


def _decoded_view(decoded: DataFrame, columns: list[str]) -> DataFrame:
    return decoded.select(*columns, "message_key", "topic_partition", "topic_offset",
                          "arrival_time", "malformed")


def decode_click_messages(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed click rows from the clicks topic, malformed messages flagged.

    Malformed messages are also written, with their raw bytes, to
    ``quarantine`` (by default a fresh folder below the shared folder).
    """
    decoded = wire.decode_clicks(tables.wire_messages(spark, root))
    _quarantine(decoded, quarantine or run_dir(spark, "quarantine_clicks"))
    return _decoded_view(decoded, CLICK_COLUMNS)


def _quarantine(decoded: DataFrame, path: str) -> None:
    (decoded.where(F.col("malformed"))
     .select("topic_partition", "topic_offset", "arrival_time", "message_key", "message_value")
     .write.mode("append").parquet(path))


def decode_checkout_messages(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed checkout rows from the checkouts topic, malformed messages flagged."""
    decoded = wire.decode_checkouts(tables.wire_messages(spark, root))
    _quarantine(decoded, quarantine or run_dir(spark, "quarantine_checkouts"))
    return _decoded_view(decoded, CHECKOUT_COLUMNS)


def wire_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every message a fail-fast decode would stop at, with the first failing reason."""
    return wire.rejects(tables.wire_messages(spark, root))


def message_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed messages not keyed by their user id."""
    env = tables.wire_messages(spark, root)
    return quality.key_mismatches(wire.decode_clicks(env), "clicks").unionByName(
        quality.key_mismatches(wire.decode_checkouts(env), "checkouts"))


def attribute_wire_messages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The flagship over raw envelopes: decode both topics, then attribute as the app's SQL does.

    Malformed messages go to a quarantine folder next to the result table.
    """
    env = tables.wire_messages(spark, root)
    base = target or run_dir(spark, "attribute_wire_messages")
    # Decode each message once into a written table; the quarantine and the
    # attribution both read it, and a lost executor recomputes from it.
    decoded = wire.decode_clicks(env).withColumn("topic", F.lit("clicks")).unionByName(
        wire.decode_checkouts(env).withColumn("topic", F.lit("checkouts")), allowMissingColumns=True)
    decoded.write.mode("overwrite").partitionBy("topic").parquet(f"{base}/decoded")
    messages = spark.read.parquet(f"{base}/decoded")
    messages.where(F.col("malformed")).select(
        "topic", "topic_partition", "topic_offset", "arrival_time", "message_key", "message_value"
    ).write.mode("append").parquet(f"{base}/quarantine")
    ok = messages.where(~F.col("malformed"))
    clicks = ok.where(F.col("topic") == "clicks").select(*CLICK_COLUMNS, "topic_partition",
                                                         "topic_offset", "arrival_time")
    checkouts = ok.where(F.col("topic") == "checkouts").select(*CHECKOUT_COLUMNS, "topic_partition",
                                                               "topic_offset", "arrival_time")
    result = A.attribute_checkouts(checkouts, clicks, tables.users_scan(spark, root), 30, "user_product")
    return stored(result, f"{base}/attributed_checkouts")


def read_topics_from_earliest(spark: SparkSession, root: str, servers: str | None = None,
                              group: str = "clickcredit") -> DataFrame:
    """Read both topics from their earliest offsets and account per topic partition.

    With broker ``servers`` the topics are read from Kafka in one batch from the
    earliest offsets under the caller's consumer group prefix; otherwise the
    landed envelopes below ``root`` are read.
    """
    if servers:
        raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", "clicks,checkouts").option("startingOffsets", "earliest")
               .option("groupIdPrefix", group).load())
        envelope = raw.select("topic", F.col("key").alias("message_key"),
                              F.col("value").alias("message_value"),
                              F.col("partition").alias("topic_partition"),
                              F.col("offset").alias("topic_offset"),
                              F.col("timestamp").alias("arrival_time"))
    else:
        envelope = tables.wire_messages(spark, root)
    return throughput.partition_accounting(envelope)


def bytes_consumed(spark: SparkSession, root: str) -> DataFrame:
    """Running total of value bytes read per topic, per arrival minute."""
    return throughput.bytes_consumed(tables.wire_messages(spark, root))


def byte_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per second into decoding and out of it, per topic in 10-second buckets."""
    return throughput.byte_throughput(wire.validated(tables.wire_messages(spark, root)))


def record_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Events per second arriving on each stream, per minute, with distinct ids."""
    clicks = tables.click_log(spark, root).select(
        F.lit("click_log").alias("source"), "arrival_time", F.col("click_id").alias("event_id"))
    checkouts = tables.checkout_log(spark, root).select(
        F.lit("checkout_log").alias("source"), "arrival_time", F.col("checkout_id").alias("event_id"))
    env = tables.wire_messages(spark, root)
    wc = wire.decode_clicks(env).select(
        F.lit("wire_messages:clicks").alias("source"), "arrival_time",
        F.col("click_id").alias("event_id"))
    wk = wire.decode_checkouts(env).select(
        F.lit("wire_messages:checkouts").alias("source"), "arrival_time",
        F.col("checkout_id").alias("event_id"))
    events = clicks.unionByName(checkouts).unionByName(wc).unionByName(wk)
    return throughput.records_per_minute(events)


# DuckDB statements of what the envelope accounting jobs return.

READ_TOPICS_FROM_EARLIEST_SQL = """
SELECT topic, topic_partition, count(*) AS messages, min(topic_offset) AS min_offset,
       max(topic_offset) AS max_offset, min(arrival_time) AS first_arrival,
       max(arrival_time) AS last_arrival, CAST(sum(coalesce(octet_length(message_key), 0)) AS BIGINT) AS key_bytes,
       CAST(sum(octet_length(message_value)) AS BIGINT) AS value_bytes
FROM wire_messages GROUP BY topic, topic_partition
"""

BYTES_CONSUMED_SQL = """
WITH m AS (SELECT topic, date_trunc('minute', arrival_time) AS minute,
                  CAST(sum(octet_length(message_value)) AS BIGINT) AS bytes
           FROM wire_messages GROUP BY ALL)
SELECT topic, minute, bytes,
       CAST(sum(bytes) OVER (PARTITION BY topic ORDER BY minute) AS BIGINT) AS total_bytes
FROM m
"""
