"""Marked places in texts: arrays of (kind, start, end, base), in code points with an exclusive end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"


def listed(spans: Column) -> Column:
    """`kind:start:end` of all spans, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def base_only(spans: Column, kind: str | None = None) -> Column:
    """Spans found by the fixed rules, of one kind or all."""
    return F.filter(spans, lambda s: s["base"] if kind is None else s["base"] & (s["kind"] == kind))
