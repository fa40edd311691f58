"""Credit checkouts to the clicks that led to them.

A click *qualifies* for a checkout when both carry the same user and product
and ``click_time <= checkout_time <= click_time + lookback`` (both ends
inclusive; NULLs never match).  Two rankings of the qualifying clicks exist:

* **per clicked user and product** (the app's SQL): all (checkout, click)
  candidates are grouped by the click's user and product -- every click-less
  checkout falls into one shared group -- and only the earliest candidate of a
  group survives, so repeat purchases of a product lose their row;
* **per checkout** (the app's documentation): every checkout keeps its earliest
  qualifying click, or NULL click columns when none qualifies.

Plan shape.  The rankings never materialise (checkout, click) pairs: each
is answered with as-of lookups (``operators.asof``) over one range-partitioned
order of clicks and checkouts, so a user who clicks one product thousands of
times within the lookback costs no more than those clicks, and a hot key is
split across tasks by the sampled range bounds.

Listing the candidate pairs themselves (``candidate_pairs``: every click that
could have led to a checkout) is an equi-join on ``(user_id, product_id, time
bucket)`` with the range as a residual filter.  Buckets are ``lookback``
wide; each click is listed under its own bucket and the next one, each
checkout under its own, so every qualifying pair meets in exactly one bucket
and only rows at most two lookbacks apart are compared.  Checkouts that can
never match (NULL user, product or time) bypass the join instead of hashing
into one hot NULL partition.  Exact copies of a checkout (same partition and
offset) are folded into one row with a ``copies`` count before the join and
expanded again where the output counts copies; the fold and the join share
one hash partitioning, so the checkout side is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from clickcredit.operators.asof import next_at_or_after
from clickcredit.functions.rows import first_row, last_row, nulls_last
from clickcredit.functions.time import within_lookback

JOIN_KEYS = ["user_id", "product_id", "_bucket"]
CHECKOUT_IDENTITY = ["topic_partition", "topic_offset"]
GROUP_KEYS = JOIN_KEYS + CHECKOUT_IDENTITY

# Click columns carried through the join, under their candidate names.
CLICK_SIDE = {
    "click_id": "click_id",
    "user_id": "click_user_id",
    "product_id": "click_product_id",
    "datetime_occured": "click_time",
    "arrival_time": "click_arrival",
    "topic_partition": "click_partition",
    "topic_offset": "click_offset",
}
CLICK_CANDIDATE_COLUMNS = list(CLICK_SIDE.values())


def enrich_with_users(checkouts: DataFrame, users: DataFrame) -> DataFrame:
    """Inner lookup of each checkout's user; adds ``user_name``.

    Checkouts by a NULL or unknown user are dropped.  ``users`` needs only
    ``id`` and ``username``.
    """
    names = users.select(F.col("id").alias("user_id"), F.col("username").alias("user_name"))
    return checkouts.join(names, "user_id", "inner")


def known_user_checkouts(checkouts: DataFrame, users: DataFrame) -> DataFrame:
    """Checkouts whose user is in ``users`` (a semi-join; no columns added)."""
    ids = users.select(F.col("id").alias("user_id"))
    return checkouts.join(ids, "user_id", "left_semi")


def _bucket(ts: Column, minutes: int) -> Column:
    return F.floor(F.unix_micros(ts) / (minutes * 60_000_000))


@dataclass
class Candidates:
    """Result of the left interval join of checkouts to clicks.

    ``pairs`` holds one row per (checkout, qualifying click row), or one row
    with NULL click columns, for every checkout that could match; ``unmatched``
    holds the checkouts that cannot match at all, already with NULL click
    columns.  Each checkout appears folded with its ``copies`` count.
    """
    pairs: DataFrame
    unmatched: DataFrame
    checkout_columns: list[str]
    lookback_minutes: int

    def all_pairs(self) -> DataFrame:
        return self.pairs.unionByName(self.unmatched)


def candidate_pairs(checkouts: DataFrame, clicks: DataFrame,
                    lookback_minutes: int = 30) -> Candidates:
    """Left interval join of checkouts to the clicks that could have led to them.

    ``checkouts`` must have ``user_id``, ``product_id``, ``datetime_occured``,
    ``topic_partition`` and ``topic_offset``; every other column is carried.
    ``clicks`` is a landed click log (only the columns in ``CLICK_SIDE`` are read).
    """
    minutes = lookback_minutes
    checkout_columns = [c for c in checkouts.columns if c not in GROUP_KEYS]
    co = checkouts.withColumn("_bucket", _bucket(F.col("datetime_occured"), minutes))
    can_match = (F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                 & F.col("_bucket").isNotNull())

    def fold(df: DataFrame) -> DataFrame:
        return df.groupBy(*GROUP_KEYS).agg(
            *[F.any_value(c).alias(c) for c in checkout_columns],
            F.count(F.lit(1)).alias("copies"))

    # Dealt out evenly, so that the join shuffles both sides itself: only then can
    # Spark split the checkouts of a hot key.
    matchable = fold(co.where(can_match)).hint("rebalance")
    no_click = [F.lit(None).cast(clicks.schema[src].dataType).alias(dst)
                for src, dst in CLICK_SIDE.items()]
    unmatched = fold(co.where(~can_match)).select("*", *no_click)

    cl = clicks.select(*[F.col(src).alias(dst) for src, dst in CLICK_SIDE.items()])
    cl = (cl.where(F.col("click_user_id").isNotNull() & F.col("click_product_id").isNotNull()
                   & F.col("click_time").isNotNull())
          .withColumn("_click_bucket", _bucket(F.col("click_time"), minutes))
          .withColumn("_click_bucket", F.explode(F.array(F.col("_click_bucket"),
                                                         F.col("_click_bucket") + 1))))
    cond = ((matchable["user_id"] == cl["click_user_id"])
            & (matchable["product_id"] == cl["click_product_id"])
            & (matchable["_bucket"] == cl["_click_bucket"])
            & within_lookback(matchable["datetime_occured"], cl["click_time"], minutes))
    pairs = matchable.join(cl, cond, "left").drop("_click_bucket")
    return Candidates(pairs, unmatched.select(*pairs.columns), checkout_columns, minutes)


def expand_copies(df: DataFrame, column: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times (exact copies count in the output)."""
    return (df.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col(column).cast("int"))))
            .drop("_copy", column))


def attributed_columns(df: DataFrame, clock=None, keep: Sequence[str] = ()) -> DataFrame:
    """Project candidates to the ``attributed_checkouts`` table layout, after the columns in ``keep``."""
    processing = F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")
    return df.select(
        *keep, "checkout_id", "user_id", "user_name", "click_id", "product_id",
        "payment_method", F.col("total_amount").cast("double").alias("total_amount"),
        "shipping_address", "billing_address", "user_agent", "ip_address",
        F.col("datetime_occured").alias("checkout_time"),
        "click_time",
        F.col("click_arrival").alias("click_time_source"),
        F.col("arrival_time").alias("checkout_time_source"),
        processing.alias("processing_time"),
    )


CHECKOUT_PAYLOAD = ["checkout_id", "user_id", "product_id", "payment_method",
                    "total_amount", "shipping_address", "billing_address",
                    "user_agent", "ip_address", "datetime_occured", "arrival_time",
                    "topic_partition", "topic_offset"]


def attribute_checkouts(checkouts: DataFrame, clicks: DataFrame, users: DataFrame,
                        lookback_minutes: int = 30, scope: str = "user_product",
                        clock=None) -> DataFrame:
    """The flagship: enrich checkouts with users, credit each to its earliest click.

    ``scope="user_product"`` ranks as the app's SQL does (one survivor per
    clicked user and product, one row per checkout id); ``scope="checkout"``
    keeps every checkout row with its earliest click, as documented.  The
    result has the ``attributed_checkouts`` layout.
    """
    known = enrich_with_users(checkouts.select(*CHECKOUT_PAYLOAD), users)
    if scope == "user_product":
        ranked = first_click_per_user_product_asof(known, clicks, lookback_minutes)
    elif scope == "checkout":
        ranked = first_click_per_checkout_asof(known, clicks, lookback_minutes)
    else:
        raise ValueError(f"unknown attribution scope {scope!r}")
    return attributed_columns(ranked, clock)


def latest_attributions(attributed: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest attributed checkouts: both ids, both times, the user name.

    Planned as a single ``TakeOrderedAndProject``: each task keeps its own top
    ``n`` and only those reach the final merge.
    """
    return (attributed.where(F.col("checkout_time").isNotNull())
            .orderBy(F.col("checkout_time").desc(), F.col("checkout_id").desc())
            .limit(n)
            .select("checkout_id", "click_id", "checkout_time", "click_time", "user_name"))


# -- rankings by as-of lookup ------------------------------------------------
#
# The per-checkout ranking needs only the first qualifying click, and the
# lookback reports only the latest click at or before each checkout: both are
# as-of lookups, answered without materialising any (checkout, click) pairs,
# so a user who clicks one product thousands of times costs no more than the
# clicks themselves.

def _matchable(checkouts: DataFrame) -> Column:
    return (F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
            & F.col("datetime_occured").isNotNull())


def _clicks_in_question(clicks: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Clicks of a user on a product that this user checked out at some time.

    No other click can lead to a checkout, so only these are put in order.
    """
    bought = checkouts.where(_matchable(checkouts)).select("user_id", "product_id")
    return clicks.join(bought, ["user_id", "product_id"], "left_semi")


def _click_targets(clicks: DataFrame, sign: int) -> DataFrame:
    usable = clicks.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                          & F.col("datetime_occured").isNotNull())
    return usable.select(
        "user_id", "product_id", (F.unix_micros("datetime_occured") * sign).alias("_t"),
        "click_id", F.unix_micros("arrival_time").alias("_click_arrival_us"),
        F.col("topic_partition").alias("click_partition"),
        F.col("topic_offset").alias("click_offset"))


def first_click_per_checkout_asof(checkouts: DataFrame, clicks: DataFrame,
                                  lookback_minutes: int) -> DataFrame:
    """Every checkout row with its earliest qualifying click (NULL when none).

    The earliest click with ``click_time >= checkout_time - lookback`` (ties by
    click id, NULL last, then arrival) is found by :func:`asof.next_at_or_after`;
    it qualifies when it is not later than the checkout.  Rows that cannot
    match (NULL user, product or time) skip the lookup.
    """
    window_us = lookback_minutes * 60_000_000
    probes = checkouts.where(_matchable(checkouts)).withColumn(
        "_t", F.unix_micros("datetime_occured") - window_us)
    targets = _clicks_in_question(_click_targets(clicks, 1), checkouts)
    found = next_at_or_after(probes, targets, ["user_id", "product_id"],
                             ["click_id", "_click_arrival_us"])
    hit = F.col("_target_t") <= F.unix_micros("datetime_occured")
    matched = found.select(
        *checkouts.columns,
        F.when(hit, F.col("click_id")).alias("click_id"),
        F.when(hit, F.timestamp_micros("_target_t")).alias("click_time"),
        F.when(hit, F.timestamp_micros("_click_arrival_us")).alias("click_arrival"),
        F.when(hit, F.col("click_partition")).alias("click_partition"),
        F.when(hit, F.col("click_offset")).alias("click_offset"))
    unmatched = checkouts.where(~F.coalesce(_matchable(checkouts), F.lit(False))).select(
        *checkouts.columns, F.lit(None).cast("string").alias("click_id"),
        F.lit(None).cast("timestamp").alias("click_time"),
        F.lit(None).cast("timestamp").alias("click_arrival"),
        F.lit(None).cast("int").alias("click_partition"),
        F.lit(None).cast("long").alias("click_offset"))
    return matched.unionByName(unmatched)


def shortest_delay(checkouts: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each checkout row with ``delay_us``: checkout time minus the latest click
    of the same user and product at or before it (NULL when there is none).

    A checkout has a click within lookback L exactly when ``delay_us <= L``, so
    any number of lookbacks is answered from one lookup (a backward as-of,
    run as a forward one on negated times).
    """
    probes = checkouts.where(_matchable(checkouts)).withColumn(
        "_t", -F.unix_micros("datetime_occured"))
    targets = _click_targets(clicks, -1).select("user_id", "product_id", "_t")
    found = next_at_or_after(probes, targets, ["user_id", "product_id"], [])
    matched = found.select(*checkouts.columns,
                           (F.unix_micros("datetime_occured") + F.col("_target_t")).alias("delay_us"))
    unmatched = checkouts.where(~F.coalesce(_matchable(checkouts), F.lit(False))).select(
        *checkouts.columns, F.lit(None).cast("long").alias("delay_us"))
    return matched.unionByName(unmatched)


_CHECKOUT_TARGET = ["checkout_id", "user_name", "payment_method", "total_amount",
                    "shipping_address", "billing_address", "user_agent", "ip_address"]


def first_click_per_user_product_asof(checkouts: DataFrame, clicks: DataFrame,
                                      lookback_minutes: int) -> DataFrame:
    """The app's SQL ranking, one surviving checkout per clicked user and product,
    computed from two as-of lookups instead of candidate pairs.

    For a fixed click, its best candidate is the first checkout at or after it
    (by time, id, arrival), valid when within the lookback; a group's winner is
    then the smallest (click time, click id, checkout time, checkout id,
    checkout arrival, click arrival) over its clicks.  Checkouts without any
    qualifying click form the shared click-less group, whose winner is the
    earliest of them.  ``checkouts`` are known users' checkouts with
    ``user_name``.
    """
    window_us = lookback_minutes * 60_000_000
    usable = clicks.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                          & F.col("datetime_occured").isNotNull())
    click_probes = usable.select(
        "user_id", "product_id", F.unix_micros("datetime_occured").alias("_t"),
        "click_id", F.unix_micros("arrival_time").alias("_click_arrival_us"))
    click_probes = _clicks_in_question(click_probes, checkouts)
    targets = checkouts.where(_matchable(checkouts)).select(
        "user_id", "product_id", F.unix_micros("datetime_occured").alias("_t"),
        *_CHECKOUT_TARGET, F.unix_micros("arrival_time").alias("_checkout_arrival_us"))
    found = next_at_or_after(click_probes, targets, ["user_id", "product_id"],
                             ["checkout_id", "_checkout_arrival_us"])
    pairs = found.where(F.col("_target_t") <= F.col("_t") + window_us).select(
        "user_id", "product_id", *_CHECKOUT_TARGET, "click_id",
        F.timestamp_micros("_target_t").alias("datetime_occured"),
        F.timestamp_micros("_checkout_arrival_us").alias("arrival_time"),
        F.timestamp_micros("_t").alias("click_time"),
        F.timestamp_micros("_click_arrival_us").alias("click_arrival"))
    order = [*nulls_last("click_time"), *nulls_last("click_id"),
             *nulls_last("datetime_occured"), *nulls_last("checkout_id"),
             *nulls_last("arrival_time"), *nulls_last("click_arrival")]
    winners = first_row(pairs, ["user_id", "product_id"], order,
                        [c for c in pairs.columns if c not in ("user_id", "product_id")])

    clickless = (first_click_per_checkout_asof(checkouts, clicks, lookback_minutes)
                 .where(F.col("click_time").isNull()))
    lone = clickless.select(F.lit(1).alias("_group"), *[F.col(c) for c in winners.columns])
    lone = first_row(lone, ["_group"], [*nulls_last("datetime_occured"), *nulls_last("checkout_id"),
                                        *nulls_last("arrival_time")]).drop("_group")
    survivors = winners.unionByName(lone.select(*winners.columns)).where(F.col("checkout_id").isNotNull())
    return last_row(survivors, ["checkout_id"], ["datetime_occured", "arrival_time"])
