"""Monitoring reports over scraped metric samples.

Samples are ``(metric, job, instance, ts, value)`` rows scraped every 5
seconds.  A series is one (metric, job, instance); its samples are few per
hour and its lifetime is bounded, so windows partitioned by series stay small.
Unless noted, NULL and NaN values are not samples, and rows stored twice count
once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from clickcredit.functions.time import floor_time
from clickcredit.schemas import COUNTER_METRICS, GAUGE_METRICS

SERIES = ["metric", "job", "instance"]


def clean_samples(samples: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Samples with a real value, each stored row once."""
    df = samples
    if metrics is not None:
        df = df.where(F.col("metric").isin(list(metrics)))
    df = df.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return df.dropDuplicates(["metric", "instance", "ts"])


def counter_rate(samples: DataFrame, metrics: Sequence[str] = tuple(COUNTER_METRICS),
                 span_seconds: int = 300, scale: float = 0.001) -> DataFrame:
    """Trailing per-second rate of counters, a drop counting as a reset.

    For consecutive samples a, b the increase is ``b - a``, or ``b`` when the
    counter fell.  A sample's increase sums the steps whose both ends lie in
    ``[ts - span, ts]``: the range-window sum of steps ending in that span,
    less the first step when it began before the span.  No extrapolation to the
    window edges.
    """
    s = clean_samples(samples, metrics)
    order = Window.partitionBy(*SERIES).orderBy("ts")
    s = (s.withColumn("_prev_ts", F.lag("ts").over(order))
         .withColumn("_prev", F.lag("value").over(order)))
    step = F.when(F.col("_prev").isNull(), F.lit(0.0)).when(
        F.col("value") >= F.col("_prev"), F.col("value") - F.col("_prev")).otherwise(F.col("value"))
    s = s.withColumn("_step", step).withColumn("_t", F.unix_micros("ts"))
    span = (Window.partitionBy(*SERIES).orderBy("_t")
            .rangeBetween(-span_seconds * 1_000_000, 0))
    s = s.withColumn("_sum", F.sum("_step").over(span)).withColumn(
        "_first", F.first(F.struct("_prev_ts", "_step")).over(span))
    start = F.col("ts") - F.make_dt_interval(secs=F.lit(span_seconds))
    outside = F.col("_first._prev_ts").isNull() | (F.col("_first._prev_ts") < start)
    increase = F.col("_sum") - F.when(outside, F.col("_first._step")).otherwise(0.0)
    return s.select(*SERIES, "ts", (increase / span_seconds * scale).alias("rate"))


def counter_resets(samples: DataFrame, metrics: Sequence[str] = tuple(COUNTER_METRICS)) -> DataFrame:
    """Every sample where a counter fell below its previous sample."""
    s = clean_samples(samples, metrics)
    order = Window.partitionBy(*SERIES).orderBy("ts")
    s = (s.withColumn("previous_ts", F.lag("ts").over(order))
         .withColumn("previous_value", F.lag("value").over(order)))
    return s.where(F.col("value") < F.col("previous_value")).select(
        *SERIES, "ts", "previous_ts", "previous_value", "value")


def gauge_summary(samples: DataFrame, metrics: Sequence[str] = tuple(GAUGE_METRICS),
                  end=None, span_minutes: int | None = None) -> DataFrame:
    """Min, max, mean and latest value of each gauge series.

    With ``end`` (and optionally ``span_minutes``) only samples in
    ``(end - span, end]`` count, as a dashboard's time range does.
    """
    s = clean_samples(samples, metrics)
    if end is not None:
        s = s.where(F.col("ts") <= F.lit(end).cast("timestamp"))
        if span_minutes is not None:
            s = s.where(F.col("ts") > F.lit(end).cast("timestamp")
                        - F.make_dt_interval(mins=F.lit(span_minutes)))
    return s.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.max_by("value", "ts").alias("current_value"),
        F.max("ts").alias("last_ts"))


def gauge_hourly_rollup(samples: DataFrame, metrics: Sequence[str] = tuple(GAUGE_METRICS)) -> DataFrame:
    """Hourly count, min, max and mean per gauge series."""
    s = clean_samples(samples, metrics)
    return s.groupBy(*SERIES, floor_time("ts", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))


def job_health(samples: DataFrame, uptime: str = "job_uptime_ms",
               restarts: str = "job_restarts") -> DataFrame:
    """Per job, instance and hour: latest uptime and restart count reported."""
    s = clean_samples(samples, [uptime, restarts])
    is_up, is_re = F.col("metric") == uptime, F.col("metric") == restarts
    return s.groupBy("job", "instance", floor_time("ts", 3600).alias("hour")).agg(
        F.max_by(F.when(is_up, F.col("value")), F.when(is_up, F.col("ts"))).alias("uptime_ms"),
        F.max_by(F.when(is_re, F.col("value")), F.when(is_re, F.col("ts"))).alias("restarts"),
        F.max("ts").alias("last_ts"))


def instance_lifetimes(samples: DataFrame) -> DataFrame:
    """When each process was seen, how many rows it reported, how many were empty."""
    s = samples.dropDuplicates(["metric", "instance", "ts"])
    empty = F.col("value").isNull() | F.isnan("value")
    return s.groupBy("instance").agg(
        F.any_value("job").alias("job"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(empty, 1)).alias("null_values"),
        F.count_distinct("metric").alias("metrics"))


def scrape_gaps(samples: DataFrame, interval_seconds: int = 5) -> DataFrame:
    """Holes in each series where scrapes went missing.

    Consecutive distinct scrape times more than 1.5 intervals apart form a gap;
    ``missing`` is the gap in intervals, rounded half up, minus one.
    """
    ts = samples.select(*SERIES, "ts").distinct()
    order = Window.partitionBy(*SERIES).orderBy("ts")
    ts = ts.withColumn("gap_end", F.lead("ts").over(order))
    us = F.unix_micros("gap_end") - F.unix_micros("ts")
    step = interval_seconds * 1_000_000
    return ts.where(us * 2 > 3 * step).select(
        *SERIES, F.col("ts").alias("gap_start"), "gap_end",
        (F.floor((us + step // 2) / step) - 1).cast("long").alias("missing"))
