"""Time arithmetic on event and arrival timestamps.

Buckets are computed from epoch microseconds, so they are UTC buckets whatever
the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from clickcredit.schemas import EVENT_TIME_LAYOUT, EVENT_TIME_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts: Column | str, seconds: int) -> Column:
    """``ts`` floored to a multiple of ``seconds`` since the epoch (UTC)."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / width) * width)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in milliseconds, fractional (DOUBLE)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1000.0


def whole_millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds (BIGINT, truncated)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.when(diff >= 0, F.floor(diff / 1000)).otherwise(-F.floor(-diff / 1000)).cast("long")


def shift_minutes(ts: Column | str, minutes: int) -> Column:
    """Timestamp plus (or minus, when negative) a number of minutes."""
    return _col(ts) + F.make_dt_interval(mins=F.lit(minutes))


def shift_seconds(ts: Column | str, seconds: int) -> Column:
    return _col(ts) + F.make_dt_interval(secs=F.lit(seconds))


def within_lookback(checkout_ts: Column | str, click_ts: Column | str,
                    lookback_minutes: int) -> Column:
    """True when ``click <= checkout <= click + lookback``, both ends inclusive.

    NULL times never qualify (the comparison is NULL, which filters out).
    """
    click, checkout = _col(click_ts), _col(checkout_ts)
    return (click <= checkout) & (checkout <= shift_minutes(click, lookback_minutes))


def format_event_time(ts: Column | str) -> Column:
    """Wire text of an event time: UTC, milliseconds cut rather than rounded."""
    micros = F.unix_micros(_col(ts))
    millis = F.floor(micros / 1000)
    return F.date_format(F.timestamp_millis(millis), EVENT_TIME_LAYOUT)


def parse_event_time(text: Column | str) -> Column:
    """Parse wire text in the exact event-time layout as UTC; NULL otherwise."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")),
                                F.lit(EVENT_TIME_LAYOUT + "X"))
    return F.when(t.rlike(EVENT_TIME_PATTERN), parsed)


def stamp_processing_time(df, column: str = "processing_time", clock=None):
    """Add the run's wall clock (one value per query or micro-batch).

    ``clock`` may be a fixed timestamp literal, which makes outputs repeatable
    in tests and idempotent when a micro-batch is replayed.
    """
    value = F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")
    return df.withColumn(column, value)
