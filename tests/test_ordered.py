"""Running values and sessions over one key that holds most rows, against plain loops."""

import datetime as dt
import random

from pyspark.sql import functions as F

from clickcredit.operators import dimensions, ordered, sessions

START = dt.datetime(2024, 3, 4)


def test_running_values_cross_partitions(spark):
    draw = random.Random(1)
    rows = [(1 if draw.random() < 0.8 else draw.randint(2, 9), i, draw.choice([None, draw.randint(-5, 5)])) for i in range(3000)]
    table = spark.createDataFrame(rows, "k int, t int, v int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = ordered.in_order(table, ["k"], ["t"])
        assert placed.where("k = 1").select("_part").distinct().count() > 2
        found = ordered.with_earlier(ordered.with_earlier(placed, ["k"], "max", top=F.col("v")), ["k"], "sum", total=F.col("v"))
        got = {(r["k"], r["t"]): (r["top"], r["total"]) for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    seen: dict[int, list[int]] = {}
    for k, t, v in rows:
        before = seen.setdefault(k, [])
        assert got[k, t] == (max(before, default=None), sum(before))
        before += [] if v is None else [v]


def test_paths_of_a_user_with_most_clicks(spark):
    draw = random.Random(2)
    at = lambda: START + dt.timedelta(minutes=draw.randint(0, 6000))
    clicks = [(1 if draw.random() < 0.8 else draw.randint(2, 5), draw.choice([None, *range(12)]), at()) for _ in range(1500)]
    bought = [(draw.randint(1, 6), draw.choice([None, *range(12)]), at()) for _ in range(150)]
    schema = "user_id long, product_id long, datetime_occured timestamp"
    found = sessions.click_paths(spark.createDataFrame(clicks + clicks[:50] + [(None, 1, START), (1, 1, None)], schema),
                                 spark.createDataFrame(bought, schema)).collect()
    wanted = set()
    for user in {u for u, *_ in clicks}:
        own, start, starts = sorted({t for u, _, t in clicks if u == user}), None, {}
        for before, t in zip([None, *own], own):
            start = t if before is None or t - before > dt.timedelta(minutes=30) else start
            starts[t] = start
        session = lambda t: starts[max(x for x in own if x <= t)] if t >= own[0] else None
        for first in set(starts.values()):
            checkouts = [(p, t) for u, p, t in bought if u == user and session(t) == first]
            seen: dict[int, dt.datetime] = {}
            for u, p, t in clicks:
                if u == user and p is not None and starts[t] == first:
                    seen[p] = min(seen.get(p, t), t)
            order = sorted((t, p) for p, t in seen.items() if checkouts and t <= max(t for _, t in checkouts))
            for place, (t, p) in enumerate(order, 1):
                wanted.add((user, first, place, p, t, min((c for q, c in checkouts if q == p and c >= t), default=None)))
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_name_history_equals_a_replay(spark):
    """Random feeds, some committed out of order or at one moment, some delivered twice."""
    draw = random.Random(3)
    users = [(i, draw.choice("ab")) for i in range(0, 20, 2)]
    changes = []
    for seq in range(300):
        op = draw.choice("ccuuud")
        changes.append((seq, draw.randint(0, 24), op, None if op == "d" else draw.choice(["a", "b", None]), START + dt.timedelta(hours=draw.randint(0, 12))))
    feed = spark.createDataFrame(changes + changes[:40], "change_seq long, id long, op string, username string, changed_at timestamp")
    found = dimensions.name_history(spark.createDataFrame(users, "id long, username string"), feed).collect()

    def state(user: int, t: dt.datetime | None) -> list:
        now = [name for i, name in users if i == user]
        for _, i, op, name, at in changes:
            if i == user and t is not None and at <= t:
                if op == "c" or op == "u" and now and name is not None:
                    now = [name]
                elif op == "d":
                    now = []
        return now

    wanted = []
    for user in range(25):
        span = None
        for t in [None, *(START + dt.timedelta(hours=h) for h in range(13))]:
            now = state(user, t)
            if span and [span[1]] != now:
                wanted.append((*span, t))
                span = None
            if now and not span:
                span = (user, now[0], t)
        if span:
            wanted.append((*span, None))
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    current = dimensions.current_users(spark.createDataFrame(users, "id long, username string"), feed)
    assert {(r["id"], r["username"]) for r in current.collect()} == {(i, n) for i, n, _, end in wanted if end is None}
