"""Reports over attribution candidates: sweeps, daily summaries, skew, misses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from clickcredit.functions.time import floor_time, utc_day
from clickcredit.operators import attribution as A
from clickcredit.operators.dimensions import created_after
from clickcredit.operators.ordered import in_order, with_earlier

MICROS_PER_MINUTE = 60_000_000


def lookback_sweep(delays: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Checkouts and how many have a click within each lookback.

    ``delays`` is :func:`attribution.shortest_delay` over known users'
    checkout rows: a checkout is attributed under lookback L when its
    shortest delay is at most L.
    """
    aggs = [F.count(F.lit(1)).alias("checkouts")]
    for minutes in lookbacks:
        hit = F.col("delay_us") <= minutes * MICROS_PER_MINUTE
        aggs.append(F.count(F.when(hit, 1)).alias(f"a{minutes}"))
    totals = delays.agg(*aggs)
    stack = ", ".join(f"{m}, a{m}" for m in lookbacks)
    rows = totals.selectExpr(
        "checkouts", f"stack({len(lookbacks)}, {stack}) as (lookback_minutes, attributed)")
    return rows.select(
        F.col("lookback_minutes").cast("int"),
        F.coalesce(F.col("checkouts"), F.lit(0)).cast("long").alias("checkouts"),
        F.coalesce(F.col("attributed"), F.lit(0)).cast("long").alias("attributed"),
        F.when(F.col("checkouts") > 0, F.col("attributed") / F.col("checkouts")).alias("share"))


def daily_attribution_summary(checkouts: DataFrame, clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Per UTC day: checkouts, known-user checkouts, 30/60-minute attributions, amount."""
    timed = checkouts.where(F.col("datetime_occured").isNotNull()).select(
        "user_id", "product_id", "datetime_occured", "total_amount",
        "topic_partition", "topic_offset")
    ids = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    flagged = timed.join(ids, "user_id", "left")
    totals = flagged.groupBy(utc_day("datetime_occured").alias("day")).agg(
        F.count(F.lit(1)).alias("checkouts"),
        F.count("_known").alias("known_user"))
    known = flagged.where(F.col("_known")).drop("_known")
    delays = A.shortest_delay(known, clicks)
    in30 = F.col("delay_us") <= 30 * MICROS_PER_MINUTE
    in60 = F.col("delay_us") <= 60 * MICROS_PER_MINUTE
    attributed = delays.groupBy(utc_day("datetime_occured").alias("day")).agg(
        F.count(F.when(in30, 1)).alias("attributed_30"),
        F.count(F.when(in60, 1)).alias("attributed_60"),
        F.sum(F.when(in60, F.col("total_amount").cast("double"))).alias("amount_60"))
    return (totals.join(attributed, "day", "left")
            .select("day", "checkouts", "known_user",
                    F.coalesce("attributed_30", F.lit(0)).cast("long").alias("attributed_30"),
                    F.coalesce("attributed_60", F.lit(0)).cast("long").alias("attributed_60"),
                    "amount_60"))


def delay_quantiles(per_checkout: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate delay quartiles and 90th percentile per day of checkout.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    ``pairs / accuracy``), so a busy day never gathers its delays in one task.
    """
    matched = per_checkout.where(F.col("click_time").isNotNull())
    delay_s = (F.unix_micros("checkout_time") - F.unix_micros("click_time")) / 1e6
    q = F.percentile_approx(delay_s, [0.25, 0.5, 0.75, 0.9], accuracy)
    return (matched.groupBy(utc_day("checkout_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
            .select("day", "pairs",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25_s", "p50_s", "p75_s", "p90_s"])]))


def candidate_fanout(checkouts: DataFrame, clicks: DataFrame, lookback_minutes: int, top: int = 20) -> DataFrame:
    """The (user, product) pairs that produce the most candidate pairs.

    No pair is built: a checkout has as many candidates as there are clicks up to
    its time, less those before its lookback, and both are running counts over
    one order of clicks and checkouts.  ``checkouts`` are known users' rows; their
    copies count as pairs, and once as checkouts.
    """
    key, row = ["user_id", "product_id"], ["topic_partition", "topic_offset"]
    usable = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("datetime_occured").isNotNull()
    time, before, click, after = F.unix_micros("datetime_occured"), 0, 1, 2
    clicked = clicks.where(usable).select(*key, time.alias("t"), F.lit(click).alias("kind"), *[F.lit(None).alias(c) for c in row])
    asked = checkouts.where(usable)
    marks = [asked.select(*key, at.alias("t"), F.lit(kind).alias("kind"), *row)
             for at, kind in ((time, after), (time - lookback_minutes * MICROS_PER_MINUTE, before))]
    events = in_order(clicked.unionByName(marks[0]).unionByName(marks[1]), key, ["t", "kind"])
    counted = with_earlier(events, key, "sum", clicks=F.when(F.col("kind") == click, 1)).where(F.col("kind") != click)
    signed = F.when(F.col("kind") == after, F.col("clicks")).otherwise(-F.col("clicks"))
    per = counted.groupBy(*key, *row).agg(F.sum(signed).alias("pairs")).where("pairs > 0")
    grouped = per.groupBy(*key).agg(F.sum("pairs").alias("pairs"), F.count(F.lit(1)).alias("checkouts"))
    leaders = grouped.orderBy(F.col("pairs").desc(), *key).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("pairs").desc(), *key))
    return leaders.select(rank.cast("int").alias("rank"), *key, F.col("pairs").cast("long"), F.col("checkouts").cast("long"))


def attributed_by_payment_method(checkouts: DataFrame, clicks: DataFrame, lookback_minutes: int = 60) -> DataFrame:
    """Known users' checkouts with a click within the lookback, and their amount, per payment method and day.

    Methods are compared in lower case with single blanks; NULL and empty ones
    are groups of their own.  Copies count each time.
    """
    found = A.shortest_delay(checkouts, clicks).where(F.col("delay_us") <= lookback_minutes * MICROS_PER_MINUTE)
    method = F.trim(F.regexp_replace(F.lower("payment_method"), "[ \\t\\n\\r]+", " "))
    return found.groupBy(method.alias("payment_method"), utc_day("datetime_occured").alias("day")).agg(
        F.count(F.lit(1)).alias("attributed"), F.sum(F.col("total_amount").cast("double")).alias("amount"))


def clicked_never_bought(clicks: DataFrame, checkouts: DataFrame, users: DataFrame) -> DataFrame:
    """Products that known users clicked but never checked out, with how often and when."""
    pair = ["user_id", "product_id"]
    seen = clicks.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).groupBy(*pair).agg(
        F.count_distinct("click_id").alias("clicks"),
        F.min("datetime_occured").alias("first_click"), F.max("datetime_occured").alias("last_click"))
    open_pairs = seen.join(checkouts.select(*pair).distinct(), pair, "left_anti")
    names = users.select(F.col("id").alias("user_id"), F.col("username").alias("user_name"))
    return open_pairs.join(names, "user_id").select("user_id", "user_name", "product_id", "clicks", "first_click", "last_click")


def unattributed(checkouts: DataFrame, clicks: DataFrame, users: DataFrame,
                 lookback_minutes: int = 30) -> DataFrame:
    """Known users' checkouts without a qualifying click, and why.

    ``click_too_old`` when the user clicked the product more than the lookback
    before, else ``click_after_checkout`` when only later clicks exist, else
    ``no_click``.  The reasons need only each (user, product)'s first and last
    click time, an aggregate with map-side combining.
    """
    known = A.known_user_checkouts(
        checkouts.select("checkout_id", "user_id", "product_id", "datetime_occured",
                         "topic_offset"), users)
    delays = A.shortest_delay(known, clicks)
    missed = delays.where(F.coalesce(F.col("delay_us") > lookback_minutes * MICROS_PER_MINUTE,
                                     F.col("delay_us").isNull())).drop("delay_us")
    span = (clicks.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                         & F.col("datetime_occured").isNotNull())
            .groupBy("user_id", "product_id")
            .agg(F.min("datetime_occured").alias("_first"), F.max("datetime_occured").alias("_last")))
    # Rows without a user or product cannot meet a click; keeping them out of
    # the join keeps their NULL keys from hashing into a single task.
    keyed = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    joined = missed.where(keyed).join(span, ["user_id", "product_id"], "left").unionByName(
        missed.where(~keyed).select("*", F.lit(None).cast("timestamp").alias("_first"),
                                    F.lit(None).cast("timestamp").alias("_last")))
    t = F.col("datetime_occured")
    reason = (F.when(F.col("_first") < t - F.make_dt_interval(mins=F.lit(lookback_minutes)),
                     F.lit("click_too_old"))
              .when(F.col("_last") > t, F.lit("click_after_checkout"))
              .otherwise(F.lit("no_click")))
    return joined.select("checkout_id", "topic_offset", "user_id", "product_id",
                         t.alias("checkout_time"), reason.alias("reason"))


def product_funnel(products: DataFrame, clicks: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Per catalogue product: clicks, clicking users, checkouts, buyers and the ratio.

    Counts are distinct non-NULL ids; products without events get zeros.
    """
    c = clicks.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_distinct("click_id").alias("clicks"), F.count_distinct("user_id").alias("clickers"))
    o = checkouts.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_distinct("checkout_id").alias("checkouts"), F.count_distinct("user_id").alias("buyers"))
    cat = products.select(F.col("id").alias("product_id"), "name")
    out = cat.join(c, "product_id", "left").join(o, "product_id", "left")
    zero = F.lit(0).cast("long")
    clicks_n = F.coalesce("clicks", zero)
    return out.select(
        "product_id", "name", clicks_n.alias("clicks"),
        F.coalesce("clickers", zero).alias("clickers"),
        F.coalesce("checkouts", zero).alias("checkouts"),
        F.coalesce("buyers", zero).alias("buyers"),
        F.when(clicks_n > 0, F.coalesce("checkouts", zero) / clicks_n).alias("ratio"))


def top_click_users(clicks: DataFrame, users: DataFrame, top: int = 20) -> DataFrame:
    """The users with the most clicks, their share of all clicks, and their name.

    The per-user count is a partial aggregation (a hot test account is summed
    map-side); the total is a scalar subquery; only the ``top`` rows are joined
    to the user names.
    """
    with_user = clicks.where(F.col("user_id").isNotNull())
    counts = with_user.groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks"))
    total = with_user.select(F.count(F.lit(1))).scalar()
    leaders = counts.orderBy(F.col("clicks").desc(), "user_id").limit(top)
    names = users.select(F.col("id").alias("user_id"), "username")
    rank = F.row_number().over(Window.orderBy(F.col("clicks").desc(), "user_id"))
    return (leaders.join(names, "user_id", "left")
            .select(rank.cast("int").alias("rank"), "user_id", "clicks",
                    (F.col("clicks") / total).alias("share"), "username"))


def heavy_hitters(clicks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of all clicks, with their click counts.

    Counting per product is a map-side-combined aggregate whose output has one
    row per product, so exact counts cost no more than a sketch here; the
    threshold is a scalar subquery over the same scan.
    """
    with_product = clicks.where(F.col("product_id").isNotNull())
    total = with_product.select(F.count(F.lit(1))).scalar()
    counts = with_product.groupBy("product_id").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.where(F.col("clicks") >= total * min_share)


def distinct_clickers_per_hour(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Clicks and approximate distinct clicking users per hour (HyperLogLog++)."""
    rows = clicks.where(F.col("user_id").isNotNull() & F.col("datetime_occured").isNotNull())
    return rows.groupBy(floor_time("datetime_occured", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.approx_count_distinct("user_id", rsd).alias("users"))


def unknown_user_checkouts(checkouts: DataFrame, users: DataFrame, changes: DataFrame) -> DataFrame:
    """Checkouts the user lookup drops, and whether the account is created later."""
    ids = users.select(F.col("id").alias("user_id"))
    cols = ["checkout_id", "user_id", "topic_partition", "topic_offset", "arrival_time"]
    null_user = checkouts.where(F.col("user_id").isNull()).select(
        *cols, F.lit("null_user").alias("reason"), F.lit(False).alias("created_later"))
    unknown = (checkouts.where(F.col("user_id").isNotNull()).select(*cols)
               .join(ids, "user_id", "left_anti"))
    unknown = unknown.join(created_after(changes), "user_id", "left").select(
        *cols, F.lit("unknown_user").alias("reason"),
        F.coalesce(F.col("_created_at") > F.col("arrival_time"), F.lit(False)).alias("created_later"))
    return null_user.unionByName(unknown)
