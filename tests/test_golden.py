"""Hand-checked cases for attribution bounds, ties, dedup and money casts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from clickcredit.operators import attribution as A
from clickcredit.schemas import CHECKOUT_LOG_SCHEMA, CLICK_LOG_SCHEMA

DAY = dt.datetime(2024, 1, 1)


def at(h, m, s=0, ms=0):
    return DAY.replace(hour=h, minute=m, second=s, microsecond=ms * 1000)


def click(spark_rows):
    rows = []
    for i, (cid, user, product, t) in enumerate(spark_rows):
        rows.append((cid, user, product, "p", 1.0, "u", "a", "ip", t, 1, 0, i, t))
    return rows


def checkout(rows_in):
    rows = []
    for i, (oid, user, product, t) in enumerate(rows_in):
        rows.append((oid, user, product, "card", 10.0, "s", "b", "a", "ip", t, 1, 0, i, t))
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    clicks = spark.createDataFrame(click([
        ("c1", 1, 10, at(10, 0)), ("c2", 1, 10, at(10, 10)), ("c3", 2, 10, at(10, 0)),
        ("c4", 3, 20, at(10, 6)), ("c5", 9, 10, at(10, 0)), ("c6", 2, 30, at(9, 15)),
    ]), CLICK_LOG_SCHEMA)
    checkouts = spark.createDataFrame(checkout([
        ("o1", 1, 10, at(10, 30)), ("o2", 1, 10, at(10, 30, 0, 1)), ("o3", 3, 20, at(10, 5)),
        ("o4", 2, 10, at(10, 0)), ("o5", 9, 10, at(10, 1)), ("o6", 2, 30, at(10, 0)),
    ]), CHECKOUT_LOG_SCHEMA)
    users = spark.createDataFrame([(1, "ann"), (2, "bob"), (3, "cy")], "id long, username string")
    return checkouts, clicks, users


def pairs_of(df):
    return sorted((r["checkout_id"], r["click_id"]) for r in df.collect())


def test_as_written_ranks_per_clicked_user_and_product(golden):
    checkouts, clicks, users = golden
    out = A.attribute_checkouts(checkouts, clicks, users, 30, "user_product")
    # o2 loses to o1 in group (1, 10); o3 and o6 share the click-less group.
    assert pairs_of(out) == [("o1", "c1"), ("o4", "c3"), ("o6", None)]


def test_as_documented_keeps_every_checkout(golden):
    checkouts, clicks, users = golden
    out30 = A.attribute_checkouts(checkouts, clicks, users, 30, "checkout")
    assert pairs_of(out30) == [("o1", "c1"), ("o2", "c2"), ("o3", None), ("o4", "c3"), ("o6", None)]
    out60 = A.attribute_checkouts(checkouts, clicks, users, 60, "checkout")
    assert pairs_of(out60) == [("o1", "c1"), ("o2", "c1"), ("o3", None), ("o4", "c3"), ("o6", "c6")]


def test_copies_of_a_checkout_repeat_in_per_checkout_output(spark, golden):
    checkouts, clicks, users = golden
    doubled = checkouts.unionByName(checkouts.where(F.col("checkout_id") == "o1"))
    out = A.attribute_checkouts(doubled, clicks, users, 30, "checkout")
    assert [p for p in pairs_of(out) if p[0] == "o1"] == [("o1", "c1"), ("o1", "c1")]


def test_interval_join_has_no_cartesian_or_python(golden):
    checkouts, clicks, users = golden
    plan = A.attribute_checkouts(checkouts, clicks, users, 30)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
