"""Approximate reports stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from clickcredit.functions.time import floor_time
from clickcredit.plans import attribution, monitoring, reports
from clickcredit.sources import tables


def test_distinct_clickers_within_five_percent(spark, mid_dir):
    clicks = tables.click_log(spark, mid_dir).where("user_id is not null and datetime_occured is not null")
    exact = {r[0]: r[1] for r in clicks.groupBy(floor_time("datetime_occured", 3600))
             .agg(F.count_distinct("user_id")).collect()}
    got = reports.distinct_clickers_per_hour_approx(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r["users"] - exact[r["hour"]]) <= 0.05 * exact[r["hour"]]


def _check_ranks(values, reported, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    slack = max(1, n / 100)
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - reported) < 1e-6]
    assert any(abs(r - target) <= slack for r in ranks), (p, reported, target)


def test_lag_quantiles_within_rank_error(spark, small_dir):
    ev = monitoring._events(spark, small_dir).where("datetime_occured is not null")
    lag = (F.unix_micros("arrival_time") - F.unix_micros("datetime_occured")) / 1000.0
    rows = ev.select("stream", floor_time("arrival_time", 3600).alias("hour"), lag.alias("lag")).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["stream"], r["hour"]), []).append(r["lag"])
    for r in monitoring.lag_quantiles_approx(spark, small_dir).collect():
        vals = groups[(r["stream"], r["hour"])]
        assert r["events"] == len(vals)
        for p, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            _check_ranks(vals, r[col], p)


def test_delay_quantiles_within_rank_error(spark, mid_dir):
    per = attribution.attribute_checkouts_per_checkout(spark, mid_dir).where("click_time is not null")
    delay = (F.unix_micros("checkout_time") - F.unix_micros("click_time")) / 1e6
    groups = {}
    for r in per.select(F.to_date("checkout_time").alias("d"), delay.alias("x")).collect():
        groups.setdefault(r["d"], []).append(r["x"])
    for r in attribution.click_to_checkout_delay_approx(spark, mid_dir).collect():
        vals = groups[r["day"]]
        assert r["pairs"] == len(vals)
        for p, col in ((0.25, "p25_s"), (0.5, "p50_s"), (0.75, "p75_s"), (0.9, "p90_s")):
            _check_ranks(vals, r[col], p)


def test_lag_rollup_within_rank_error_and_adds_up(spark, mid_dir):
    ev = monitoring._events(spark, mid_dir).where("datetime_occured is not null")
    lag = (F.unix_micros("arrival_time") - F.unix_micros("datetime_occured")) / 1000.0
    starts = F.array(*[F.struct(F.lit(p).alias("p"), F.date_trunc(p, "arrival_time").alias("s")) for p in ("hour", "day", "week")])
    groups = {}
    for r in ev.select("stream", F.explode(starts).alias("x"), lag.alias("lag")).select("stream", "x.*", "lag").collect():
        groups.setdefault((r["stream"], r["p"], r["s"]), []).append(r["lag"])
    found = monitoring.lag_quantiles_rollup(spark, mid_dir).collect()
    assert {(r["stream"], r["period"], r["period_start"]) for r in found} == set(groups)
    for r in found:
        vals = groups[r["stream"], r["period"], r["period_start"]]
        assert r["events"] == len(vals)
        for p, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            _check_ranks(vals, r[col], p)
