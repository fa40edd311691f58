"""Sessions: clicks of one user with no more than half an hour between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clickcredit.operators.ordered import in_order, with_earlier

GAP_MINUTES = 30
CLICK, CHECKOUT = 0, 1


def _events(rows: DataFrame, kind: int) -> DataFrame:
    usable = rows.where(F.col("user_id").isNotNull() & F.col("datetime_occured").isNotNull())
    return usable.select("user_id", F.unix_micros("datetime_occured").alias("t"), F.lit(kind).alias("kind"), "product_id").distinct()


def in_sessions(clicks: DataFrame, checkouts: DataFrame | None = None, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Events (``user_id``, ``t``, ``kind``, ``product_id``) with the start of their session.

    Times are epoch microseconds.  Only clicks open and extend sessions; a
    checkout belongs to the session of its user's latest click at or before it,
    and has a NULL ``start`` without one.  Repeated events count once.  A user
    with most of the clicks is spread over tasks.
    """
    events = _events(clicks, CLICK)
    if checkouts is not None:
        events = events.unionByName(_events(checkouts, CHECKOUT))
    events = in_order(events, ["user_id"], ["t", "kind"])
    is_click = F.col("kind") == CLICK
    events = with_earlier(events, ["user_id"], "max", last_click=F.when(is_click, F.col("t")))
    pause = F.col("t") - F.col("last_click")
    opens = is_click & F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True))
    events = events.withColumn("opened", F.when(opens, F.col("t")))
    events = with_earlier(events, ["user_id"], "max", open_since=F.col("opened"))
    return events.select("user_id", "t", "kind", "product_id", F.greatest("opened", "open_since").alias("start"))


def click_paths(clicks: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Products clicked in each session up to its last checkout, in the order of their first clicks."""
    session, product = ["user_id", "start"], ["user_id", "start", "product_id"]
    events = in_sessions(clicks, checkouts).where("start is not null")
    bought = events.where(F.col("kind") == CHECKOUT)
    last = bought.groupBy(*session).agg(F.max("t").alias("last_checkout"))
    seen = events.where((F.col("kind") == CLICK) & F.col("product_id").isNotNull()).groupBy(*product).agg(F.min("t").alias("first_click"))
    seen = seen.join(last, session).where("first_click <= last_checkout")
    own = bought.select(*product, F.col("t").alias("checkout"))
    paths = seen.join(own, product, "left").groupBy(*product, "first_click").agg(
        F.min(F.when(F.col("checkout") >= F.col("first_click"), F.col("checkout"))).alias("checkout"))
    # One row per product here, so a session is no larger than the catalogue.
    position = F.row_number().over(Window.partitionBy(*session).orderBy("first_click", "product_id"))
    return paths.select(
        "user_id", F.timestamp_micros("start").alias("session_start"), position.cast("long").alias("position"), "product_id",
        F.timestamp_micros("first_click").alias("first_click"), F.timestamp_micros("checkout").alias("checkout_time"))


def clicked_together(clicks: DataFrame, most: int = 10) -> DataFrame:
    """For each product, the others clicked in the most sessions with it.

    Sessions are reduced to their distinct products first, so the pairs of one
    session are bounded by the catalogue, however long it is.
    """
    session = ["user_id", "start"]
    products = in_sessions(clicks).where("product_id is not null").select(*session, "product_id").distinct()
    other = products.select(*session, F.col("product_id").alias("related_product_id"))
    pairs = products.join(other, session).where("product_id < related_product_id")
    counts = pairs.groupBy("product_id", "related_product_id").agg(F.count("*").alias("sessions"))
    both = counts.unionByName(counts.select(
        F.col("related_product_id").alias("product_id"), F.col("product_id").alias("related_product_id"), "sessions"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("sessions"), "related_product_id"))
    ranked = both.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.select("product_id", "rank", "related_product_id", "sessions")
