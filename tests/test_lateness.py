"""The partitioned watermark replay equals a row-by-row replay in arrival order."""

import datetime as dt

from hypothesis import given, settings, HealthCheck, strategies as st

from clickcredit.operators.lateness import with_watermark

T0 = dt.datetime(2024, 3, 4)


def brute_force(rows, delay):
    """rows: (partition, offset, event, arrival) -> {(partition, offset): (watermark, late)}"""
    order = sorted(rows, key=lambda r: (r[3], r[0], r[1]))
    seen, out = None, {}
    for p, o, e, a in order:
        if e is None:
            continue
        wm = None if seen is None else seen - dt.timedelta(seconds=delay)
        out[(p, o)] = (wm, wm is not None and e <= wm)
        seen = e if seen is None else max(seen, e)
    return out


row = st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 120_000)), st.integers(0, 120_000))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_partitioned_watermark_matches_replay(spark, items):
    rows = []
    for i, (p, ev, ar) in enumerate(items):
        event = None if ev is None else T0 + dt.timedelta(milliseconds=ev)
        rows.append((p, i, event, T0 + dt.timedelta(milliseconds=ar)))
    df = spark.createDataFrame(
        [("clicks", p, o, e, a) for p, o, e, a in rows],
        "stream string, topic_partition int, topic_offset long, datetime_occured timestamp, "
        "arrival_time timestamp")
    # Many small range partitions put rows next to partition edges.
    got = {(r["topic_partition"], r["topic_offset"]): (r["watermark"], r["late"])
           for r in with_watermark(df, 10, partitions=7).collect()}
    assert got == brute_force(rows, 10)
