"""The user dimension against a brute-force replay of the change feed."""

import pandas as pd
from pyspark.sql import functions as F

from clickcredit.operators.dimensions import deleted_accounts, erase_accounts
from clickcredit.plans import dimensions
from clickcredit.sources import tables


def replay(users: pd.DataFrame, changes: pd.DataFrame, until=None) -> dict:
    """Apply the feed row by row, as a single-threaded reader would."""
    state = {int(r.id): {"username": r.username, "at": None} for r in users.itertuples()}
    feed = changes.drop_duplicates("change_seq").sort_values("change_seq")
    if until is not None:
        feed = feed[feed.changed_at <= until]
    for r in feed.itertuples():
        uid = int(r.id)
        if r.op == "c":
            state[uid] = {"username": r.username, "at": r.changed_at}
        elif r.op == "u" and uid in state:
            if r.username is not None and not pd.isna(r.username):
                state[uid]["username"] = r.username
            state[uid]["at"] = r.changed_at
        elif r.op == "d":
            state.pop(uid, None)
    return state


def test_current_users_match_replay(spark, mid_dir):
    users = tables.users_scan(spark, mid_dir).toPandas()
    changes = tables.user_changes(spark, mid_dir).toPandas()
    want = replay(users, changes)
    got = {r["id"]: r for r in dimensions.apply_user_changes(spark, mid_dir).collect()}
    assert set(got) == set(want)
    for uid, w in want.items():
        assert got[uid]["username"] == w["username"]
        at = got[uid]["last_change_at"]
        assert (at is None and w["at"] is None) or pd.Timestamp(at) == pd.Timestamp(w["at"]).tz_localize(None)


def test_names_as_of_arrival_match_replay(spark, mid_dir):
    users = tables.users_scan(spark, mid_dir).toPandas()
    changes = tables.user_changes(spark, mid_dir).toPandas()
    checkouts = tables.checkout_log(spark, mid_dir).select(
        "checkout_id", "user_id", "arrival_time", "topic_offset", "topic_partition").toPandas()
    got = dimensions.enrich_checkouts_as_of(spark, mid_dir).toPandas()
    want = []
    times = sorted(set(changes.changed_at))
    for r in checkouts.itertuples():
        if pd.isna(r.user_id):
            continue
        applied = [t for t in times if t <= r.arrival_time]
        state = replay(users, changes, applied[-1] if applied else pd.Timestamp.min)
        if int(r.user_id) in state:
            want.append((r.checkout_id, int(r.user_id), state[int(r.user_id)]["username"]))
    have = sorted((r.checkout_id, int(r.user_id), r.user_name) for r in got.itertuples())
    assert have == sorted(want)


def test_erasing_twice_changes_nothing(spark):
    """Made-up accounts: 1 is deleted, 2 deleted and created again, 3 only clicked, 4 is unknown."""
    users = spark.createDataFrame([(1, "ann"), (2, "bob"), (3, "cy")], "id long, username string")
    feed = [(1, 1, "d", None), (2, 2, "d", None), (3, 2, "c", "bob"), (3, 2, "c", "bob")]
    changes = spark.createDataFrame(feed, "change_seq long, id long, op string, username string").withColumn("changed_at", F.current_timestamp())
    clicks = spark.createDataFrame([(u, "agent", "ip", "kept") for u in (1, 2, 3, 4, None, 1)], "user_id long, user_agent string, ip_address string, url string")
    once = erase_accounts(clicks, deleted_accounts(users, changes))
    gone, stay = (None, None, None, "kept", True), [(u, "agent", "ip", "kept", False) for u in (2, 3, 4, None)]
    assert sorted(map(tuple, once.collect()), key=str) == sorted([gone, gone, *stay], key=str)
    twice = erase_accounts(once, deleted_accounts(users, changes))
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
