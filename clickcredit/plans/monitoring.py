"""Monitoring jobs: metric samples and the lag and lateness of the event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.operators import delays, lateness, monitoring, throughput
from clickcredit.session import run_dir
from clickcredit.sources import tables


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    """Trailing five-minute per-second rate of each counter, resets handled, scaled by 0.001."""
    return monitoring.counter_rate(tables.metric_samples(spark, root))


def counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Every point where a monitoring counter falls."""
    return monitoring.counter_resets(tables.metric_samples(spark, root))


def gauge_summary(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean and current value of every gauge series."""
    return monitoring.gauge_summary(tables.metric_samples(spark, root))


def gauge_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly min, max and mean of each gauge series."""
    return monitoring.gauge_hourly_rollup(tables.metric_samples(spark, root))


def job_health(spark: SparkSession, root: str) -> DataFrame:
    """Per job process and hour, the last uptime and restart count."""
    return monitoring.job_health(tables.metric_samples(spark, root))


def instance_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """When each process was seen and how much of what it reported was empty."""
    return monitoring.instance_lifetimes(tables.metric_samples(spark, root))


def scrape_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in monitoring series where 5-second scrapes went missing."""
    return monitoring.scrape_gaps(tables.metric_samples(spark, root))


def _events(spark: SparkSession, root: str) -> DataFrame:
    return lateness.stream_events(tables.click_log(spark, root), tables.checkout_log(spark, root))


def event_time_lag(spark: SparkSession, root: str) -> DataFrame:
    """Arrival lag per stream and minute: count, min, mean and max in milliseconds."""
    return throughput.event_time_lag(_events(spark, root))


def lag_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival lag per stream and hour."""
    return throughput.lag_quantiles(_events(spark, root))


def lag_quantiles_rollup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep a lag summary per minute and answer quantiles for hours, days and weeks from these."""
    path = target or run_dir(spark, "lag_summaries")
    throughput.lag_summaries(_events(spark, root)).write.mode("overwrite").parquet(path)
    return throughput.lag_rollup(spark.read.parquet(path))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Events at or behind the 10-second watermark set by earlier arrivals."""
    return lateness.late_events(_events(spark, root), 10)


def late_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stream and hour: arrivals and late arrivals behind the 10-second watermark."""
    return lateness.late_event_counts(_events(spark, root), 10)


def watermark_progress(spark: SparkSession, root: str) -> DataFrame:
    """How each stream's watermark advances per minute of arrival."""
    return lateness.watermark_progress(_events(spark, root), 10)


def watermark_delay_sweep(spark: SparkSession, root: str) -> DataFrame:
    """What watermark delays from 10 seconds to 4 hours drop, and the attributions this loses or changes."""
    return delays.delay_sweep(tables.click_log(spark, root), tables.checkout_log(spark, root), tables.users_scan(spark, root))


# DuckDB statements of what the monitoring jobs return.

_COUNTERS = "('gc_time_ms_total', 'source_bytes_consumed_total')"
_GAUGES = ("('heap_used_bytes', 'emit_event_time_lag_ms', 'bytes_in_per_second', "
           "'bytes_out_per_second', 'job_uptime_ms', 'job_restarts')")


def _samples(metrics: str) -> str:
    return (f"SELECT DISTINCT * FROM metric_samples WHERE metric IN {metrics} "
            "AND value IS NOT NULL AND NOT isnan(value)")


COUNTER_RATE_SQL = f"""
WITH s AS ({_samples(_COUNTERS)}),
d AS (SELECT *, lag(ts) OVER w AS pts, lag(value) OVER w AS pv FROM s
      WINDOW w AS (PARTITION BY metric, job, instance ORDER BY ts)),
steps AS (SELECT *, CASE WHEN value >= pv THEN value - pv ELSE value END AS delta FROM d
          WHERE pv IS NOT NULL)
SELECT s.metric, s.job, s.instance, s.ts,
       coalesce((SELECT sum(delta) FROM steps p WHERE p.metric = s.metric AND p.job = s.job
                   AND p.instance = s.instance AND p.pts >= s.ts - INTERVAL 5 MINUTE
                   AND p.ts <= s.ts), 0) / 300 * 0.001 AS rate
FROM s
"""

COUNTER_RESETS_SQL = f"""
WITH s AS ({_samples(_COUNTERS)}),
d AS (SELECT *, lag(ts) OVER w AS previous_ts, lag(value) OVER w AS previous_value FROM s
      WINDOW w AS (PARTITION BY metric, job, instance ORDER BY ts))
SELECT metric, job, instance, ts, previous_ts, previous_value, value FROM d
WHERE value < previous_value
"""

GAUGE_SUMMARY_SQL = f"""
SELECT metric, job, instance, count(*) AS samples, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, arg_max(value, ts) AS current_value, max(ts) AS last_ts
FROM ({_samples(_GAUGES)}) GROUP BY metric, job, instance
"""

GAUGE_HOURLY_ROLLUP_SQL = f"""
SELECT metric, job, instance, date_trunc('hour', ts) AS hour, count(*) AS samples,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM ({_samples(_GAUGES)}) GROUP BY ALL
"""

JOB_HEALTH_SQL = f"""
SELECT job, instance, date_trunc('hour', ts) AS hour,
       arg_max(value, ts) FILTER (WHERE metric = 'job_uptime_ms') AS uptime_ms,
       arg_max(value, ts) FILTER (WHERE metric = 'job_restarts') AS restarts,
       max(ts) AS last_ts
FROM ({_samples("('job_uptime_ms', 'job_restarts')")}) GROUP BY ALL
"""

INSTANCE_LIFETIMES_SQL = """
SELECT instance, any_value(job) AS job, min(ts) AS first_seen, max(ts) AS last_seen,
       count(*) AS rows, count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS null_values,
       count(DISTINCT metric) AS metrics
FROM (SELECT DISTINCT * FROM metric_samples) GROUP BY instance
"""

SCRAPE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT metric, job, instance, ts FROM metric_samples),
g AS (SELECT *, lead(ts) OVER (PARTITION BY metric, job, instance ORDER BY ts) AS gap_end FROM t)
SELECT metric, job, instance, ts AS gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(ts)) / 5000000.0 + 0.5) AS BIGINT) - 1 AS missing
FROM g WHERE epoch_us(gap_end) - epoch_us(ts) > 7500000
"""

_EVENTS = """
SELECT 'clicks' AS stream, topic_partition, topic_offset, datetime_occured, arrival_time FROM click_log
UNION ALL
SELECT 'checkouts', topic_partition, topic_offset, datetime_occured, arrival_time FROM checkout_log
"""

EVENT_TIME_LAG_SQL = f"""
WITH e AS ({_EVENTS})
SELECT stream, date_trunc('minute', arrival_time) AS minute, count(*) AS events,
       min((epoch_us(arrival_time) - epoch_us(datetime_occured)) / 1000.0) AS min_lag_ms,
       avg((epoch_us(arrival_time) - epoch_us(datetime_occured)) / 1000.0) AS avg_lag_ms,
       max((epoch_us(arrival_time) - epoch_us(datetime_occured)) / 1000.0) AS max_lag_ms
FROM e WHERE datetime_occured IS NOT NULL GROUP BY ALL
"""

_MARKED = f"""
WITH e AS ({_EVENTS}),
w AS (SELECT *, max(datetime_occured) OVER (PARTITION BY stream
        ORDER BY arrival_time, topic_partition, topic_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
      FROM e WHERE datetime_occured IS NOT NULL),
m AS (SELECT *, coalesce(datetime_occured <= watermark, false) AS late,
        CAST((epoch_us(watermark) - epoch_us(datetime_occured)) // 1000 AS BIGINT) AS behind_ms
      FROM w)
"""

LATE_EVENTS_SQL = _MARKED + """
SELECT stream, topic_partition, topic_offset, datetime_occured, arrival_time, watermark, behind_ms
FROM m WHERE late
"""

LATE_EVENT_COUNTS_SQL = _MARKED + """
SELECT stream, date_trunc('hour', arrival_time) AS hour, count(*) AS arrivals,
       count(*) FILTER (WHERE late) AS late, max(behind_ms) FILTER (WHERE late) AS max_behind_ms
FROM m GROUP BY ALL
"""

WATERMARK_PROGRESS_SQL = _MARKED + """,
a AS (SELECT stream, date_trunc('minute', arrival_time) AS minute, count(*) AS arrivals,
             max(datetime_occured) AS mx FROM e GROUP BY ALL),
l AS (SELECT stream, date_trunc('minute', arrival_time) AS minute, count(*) AS late
      FROM m WHERE late GROUP BY ALL)
SELECT a.stream, a.minute, a.arrivals,
       max(a.mx) OVER (PARTITION BY a.stream ORDER BY a.minute
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - INTERVAL 10 SECOND AS watermark,
       coalesce(l.late, 0) AS late
FROM a LEFT JOIN l USING (stream, minute)
"""

_SEEN = """SELECT *, row_number() OVER () AS row, epoch_us(max(datetime_occured) OVER (
    ORDER BY arrival_time, topic_partition, topic_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  ) - epoch_us(datetime_occured) AS behind FROM {log} WHERE datetime_occured IS NOT NULL"""

WATERMARK_DELAY_SWEEP_SQL = f"""
WITH d AS (SELECT CAST(unnest([10, 60, 600, 14400]) AS INTEGER) AS delay_seconds),
k AS ({_SEEN.format(log="click_log")}),
o AS ({_SEEN.format(log="checkout_log")}),
pairs AS (
  SELECT o.row, o.behind AS own, k.behind, k.click_id, k.datetime_occured AS click_time, k.arrival_time
  FROM o JOIN k ON o.user_id = k.user_id AND o.product_id = k.product_id
   AND o.datetime_occured BETWEEN k.datetime_occured AND k.datetime_occured + INTERVAL 60 MINUTE
  WHERE o.user_id IN (SELECT id FROM shop_users)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row ORDER BY click_time, click_id NULLS LAST, arrival_time) AS place FROM pairs),
left_over AS (
  SELECT *, row_number() OVER (PARTITION BY delay_seconds, row ORDER BY place) AS rn
  FROM ranked, d WHERE coalesce(greatest(own, behind), -1) < delay_seconds * CAST(1000000 AS BIGINT)),
fate AS (
  SELECT d.delay_seconds, l.row IS NULL AS lost,
         l.row IS NOT NULL AND (l.click_id IS DISTINCT FROM r.click_id OR l.click_time <> r.click_time) AS changed
  FROM ranked r CROSS JOIN d LEFT JOIN left_over l ON l.row = r.row AND l.delay_seconds = d.delay_seconds AND l.rn = 1
  WHERE r.place = 1)
SELECT delay_seconds,
       (SELECT count(*) FROM k WHERE behind >= delay_seconds * CAST(1000000 AS BIGINT)) AS dropped_clicks,
       (SELECT count(*) FROM o WHERE behind >= delay_seconds * CAST(1000000 AS BIGINT)) AS dropped_checkouts,
       (SELECT count(*) FROM ranked WHERE place = 1) AS attributed,
       (SELECT count(*) FROM fate f WHERE f.delay_seconds = d.delay_seconds AND lost) AS lost,
       (SELECT count(*) FROM fate f WHERE f.delay_seconds = d.delay_seconds AND changed) AS changed
FROM d
"""
