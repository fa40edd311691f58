"""Lag and throughput of the streams, computed from the events themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clickcredit.functions.time import floor_time, millis_between, utc_day


def event_time_lag(events: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Arrival minus event time (ms) per stream and arrival bucket: count, min, mean, max."""
    ev = events.where(F.col("datetime_occured").isNotNull()).withColumn(
        "_lag", millis_between("arrival_time", "datetime_occured"))
    return ev.groupBy("stream", floor_time("arrival_time", bucket_seconds).alias("minute")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("_lag").alias("min_lag_ms"),
        F.avg("_lag").alias("avg_lag_ms"),
        F.max("_lag").alias("max_lag_ms"))


def lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival lag per stream and hour."""
    ev = events.where(F.col("datetime_occured").isNotNull())
    lag = millis_between("arrival_time", "datetime_occured")
    return (ev.groupBy("stream", floor_time("arrival_time", 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy).alias("_q"))
            .select("stream", "hour", "events", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms")))


def lag_summaries(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Arrival lag per stream and minute as a count and a sketch that can be merged.

    A sketch of ``accuracy`` 2000 places a quantile within about 0.2% of the rows,
    however many sketches are merged, and keeps short minutes exact.
    """
    lag = millis_between("arrival_time", "datetime_occured")
    return events.where(F.col("datetime_occured").isNotNull()).groupBy(
        "stream", floor_time("arrival_time", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("events"), F.kll_sketch_agg_double(lag, F.lit(accuracy)).alias("lags"))


def lag_rollup(summaries: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Median, 95th and 99th percentile of lag per hour, day and week, from :func:`lag_summaries` alone."""
    day = floor_time("minute", 86_400)
    starts = {"hour": floor_time("minute", 3600), "day": day,
              "week": F.timestamp_micros(F.unix_micros(day) - F.weekday(utc_day("minute")).cast("long") * 86_400_000_000)}
    periods = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start"))
                                  for name, start in starts.items()]))
    merged = summaries.select("stream", periods.alias("p"), "events", "lags").groupBy(
        "stream", "p.period", "p.period_start").agg(
        F.sum("events").alias("events"), F.kll_merge_agg_double("lags", F.lit(accuracy)).alias("lags"))
    return merged.select("stream", "period", "period_start", "events", *[
        F.kll_sketch_get_quantile_double("lags", F.lit(q)).alias(name)
        for name, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99))])


def key_bytes(col: str = "message_key"):
    return F.coalesce(F.octet_length(col), F.lit(0))


def bytes_consumed(envelope: DataFrame) -> DataFrame:
    """Bytes of message values per topic and arrival minute, with the running total."""
    per_minute = envelope.groupBy("topic", floor_time("arrival_time", 60).alias("minute")).agg(
        F.sum(F.octet_length("message_value")).cast("long").alias("bytes"))
    upto = Window.partitionBy("topic").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return per_minute.withColumn("total_bytes", F.sum("bytes").over(upto).cast("long"))


def byte_throughput(validated: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Bytes per second into decoding (key + value) and out of it (decodable values).

    ``validated`` is the envelope with ``reject_reason`` (see ``sources.wire``).
    """
    value = F.octet_length("message_value")
    ok = F.col("reject_reason").isNull()
    return validated.groupBy("topic", floor_time("arrival_time", bucket_seconds).alias("bucket")).agg(
        F.count(F.lit(1)).alias("messages"),
        (F.sum(key_bytes() + value) / bucket_seconds).alias("in_bytes_per_second"),
        (F.coalesce(F.sum(F.when(ok, value)), F.lit(0)) / bucket_seconds).alias("out_bytes_per_second"))


def records_per_minute(events: DataFrame, id_col: str = "event_id") -> DataFrame:
    """Records, records per second and distinct ids per ``source`` and arrival minute."""
    return events.groupBy("source", floor_time("arrival_time", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        (F.count(F.lit(1)) / 60.0).alias("records_per_second"),
        F.count_distinct(id_col).alias("distinct_ids"))


def partition_accounting(envelope: DataFrame) -> DataFrame:
    """What was read per topic partition: messages, offsets, arrivals and bytes."""
    return envelope.groupBy("topic", "topic_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("topic_offset").alias("min_offset"),
        F.max("topic_offset").alias("max_offset"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
        F.sum(key_bytes()).cast("long").alias("key_bytes"),
        F.sum(F.octet_length("message_value")).cast("long").alias("value_bytes"))
