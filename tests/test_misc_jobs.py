"""Jobs checked against replays and the same SQL run by DuckDB."""

import pandas as pd

from clickcredit.plans import dimensions, sql
from clickcredit.sources import tables
from tests.oracle import assert_same, duck
from tests.test_dimensions import replay


def test_sql_over_tables_matches_duckdb(spark, mid_dir):
    got = sql.sql_over_tables(spark, mid_dir, args={"min_user": 2})
    assert_same(got, duck(mid_dir), sql.CLICKS_AND_CHECKOUTS_PER_PRODUCT.replace(":min_user", "2"))


def test_name_drift_matches_replay(spark, mid_dir):
    users = tables.users_scan(spark, mid_dir).toPandas()
    changes = tables.user_changes(spark, mid_dir).toPandas()
    now = replay(users, changes)
    times = sorted(set(changes.changed_at))
    checkouts = tables.checkout_log(spark, mid_dir).select("checkout_id", "user_id", "arrival_time").toPandas()
    want = []
    for r in checkouts.itertuples():
        if pd.isna(r.user_id):
            continue
        applied = [t for t in times if t <= r.arrival_time]
        then = replay(users, changes, applied[-1] if applied else pd.Timestamp.min)
        uid = int(r.user_id)
        if uid not in then:
            continue
        name_then = then[uid]["username"]
        name_now = now[uid]["username"] if uid in now else None
        if name_now is None or name_then != name_now:
            want.append((r.checkout_id, uid, name_then, name_now))
    got = [(r["checkout_id"], r["user_id"], r["name_then"], r["name_now"])
           for r in dimensions.attribution_name_drift(spark, mid_dir).collect()]
    key = lambda x: tuple((v is None, str(v)) for v in x)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_gauge_summary_over_a_time_range(spark, mid_dir):
    import datetime as dt

    from clickcredit.operators import monitoring
    from clickcredit.plans.monitoring import GAUGE_SUMMARY_SQL

    end = dt.datetime(2024, 3, 6, 12)
    got = monitoring.gauge_summary(tables.metric_samples(spark, mid_dir), end=end, span_minutes=15)
    sql = GAUGE_SUMMARY_SQL.replace(
        "AND value IS NOT NULL",
        "AND ts <= TIMESTAMPTZ '2024-03-06 12:00:00+00' "
        "AND ts > TIMESTAMPTZ '2024-03-06 11:45:00+00' AND value IS NOT NULL")
    assert_same(got, duck(mid_dir), sql)
