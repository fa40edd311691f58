"""What a watermark delay costs: the events that a stream would drop, and the attributions this changes.

One replay of both logs says how far each event lies behind the watermark, which
answers every delay at once.  Only checkouts whose first click would be dropped
need another lookup, among the clicks that stay; all others keep their click.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from clickcredit.operators.asof import next_at_or_after
from clickcredit.operators.attribution import known_user_checkouts
from clickcredit.operators.lateness import with_watermark

PAIR = ["user_id", "product_id"]


def _replayed(clicks: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Events of both logs with ``behind_us``: how far they lie behind the latest event that arrived before."""
    columns = [*PAIR, "topic_partition", "topic_offset", "datetime_occured", "arrival_time"]
    both = clicks.select(F.lit("clicks").alias("stream"), "click_id", *columns).unionByName(
        checkouts.select(F.lit("checkouts").alias("stream"), *columns), allowMissingColumns=True)
    time = F.unix_micros("datetime_occured")
    return with_watermark(both, 0).select(
        "stream", *PAIR, "click_id", time.alias("_t"), F.unix_micros("arrival_time").alias("arrived_us"),
        F.coalesce(F.unix_micros("watermark") - time, F.lit(-1)).alias("behind_us")).checkpoint()


def delay_sweep(clicks: DataFrame, checkouts: DataFrame, users: DataFrame,
                delays: Sequence[int] = (10, 60, 600, 14400), lookback_minutes: int = 60) -> DataFrame:
    """Per watermark delay in seconds: dropped clicks and checkouts, and what becomes of the attributions.

    ``attributed`` counts the known users' checkouts that have a click within the
    lookback when nothing is dropped.  Of these, ``lost`` are dropped or have no
    click left, and ``changed`` get another click.  Copies of an event count each
    time; events without an event time are never dropped and never attributed.
    """
    seconds = F.array(*[F.lit(d).cast("int") for d in delays])

    def each(keep) -> Column:
        return F.explode(F.filter(seconds, keep)).alias("delay_seconds")

    def drops(behind: str):
        return lambda delay: F.col(behind) >= delay.cast("long") * 1_000_000

    events = _replayed(clicks, checkouts)
    dropped = events.select("stream", each(drops("behind_us"))).groupBy("delay_seconds").agg(
        F.count_if(F.col("stream") == "clicks").alias("dropped_clicks"),
        F.count_if(F.col("stream") == "checkouts").alias("dropped_checkouts"))

    matchable = events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    targets = matchable.where(F.col("stream") == "clicks").select(
        *PAIR, "_t", "click_id", "arrived_us", F.col("behind_us").alias("click_behind_us"))
    probes = known_user_checkouts(matchable.where(F.col("stream") == "checkouts"), users).select(
        *PAIR, (F.col("_t") - lookback_minutes * 60_000_000).alias("_t"), F.col("_t").alias("checkout_us"), "behind_us")
    order, in_time = ["click_id", "arrived_us"], F.col("_target_t") <= F.col("checkout_us")
    first = next_at_or_after(probes, targets, PAIR, order).where(in_time).select(
        *PAIR, "_t", "checkout_us", "behind_us", F.col("_target_t").alias("old_t"), F.col("click_id").alias("old_id"),
        "click_behind_us").checkpoint()

    gone = first.select(each(drops("behind_us")), F.lit(1).alias("lost"), F.lit(0).alias("changed"))
    astray = first.select("*", each(lambda d: drops("click_behind_us")(d) & ~drops("behind_us")(d))).drop("click_behind_us")
    staying = targets.join(astray.select(*PAIR).distinct(), PAIR, "left_semi").select(
        "*", each(lambda d: ~drops("click_behind_us")(d))).drop("click_behind_us")
    again = next_at_or_after(astray, staying, ["delay_seconds", *PAIR], order)
    has_click = F.coalesce(in_time, F.lit(False))
    same = (F.col("_target_t") == F.col("old_t")) & F.col("click_id").eqNullSafe(F.col("old_id"))
    moved = again.select("delay_seconds", (~has_click).cast("int").alias("lost"), (has_click & ~same).cast("int").alias("changed"))
    effects = gone.unionByName(moved).groupBy("delay_seconds").agg(F.sum("lost").alias("lost"), F.sum("changed").alias("changed"))

    every = clicks.sparkSession.range(1).select(F.explode(seconds).alias("delay_seconds"))
    found = every.join(dropped, "delay_seconds", "left").join(effects, "delay_seconds", "left")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return found.select("delay_seconds", number("dropped_clicks"), number("dropped_checkouts"),
                        first.select(F.count(F.lit(1))).scalar().alias("attributed"), number("lost"), number("changed"))
