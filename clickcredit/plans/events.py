"""Jobs over the landed click and checkout logs: dedup, sinks, archives, checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcredit.functions.money import double_to_money, float_to_money, float_money_overflows
from clickcredit.functions.time import utc_day
from clickcredit.operators import dedup, quality
from clickcredit.session import run_dir
from clickcredit.sinks.archive import append_partitioned, split_quarantine
from clickcredit.sinks.keyed import stored
from clickcredit.sinks.upsert import event_tables, merge_event_batch
from clickcredit.sources import tables
from clickcredit.sinks.topics import publish_events as publish


def dedup_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Earliest click per click id, product and user."""
    return dedup.dedup_events(tables.click_log(spark, root), "clicks")


def dedup_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Earliest checkout per checkout id, product and user."""
    return dedup.dedup_events(tables.checkout_log(spark, root), "checkouts")


def _rebuild(spark: SparkSession, log: DataFrame, kind: str, name: str, target: str | None) -> DataFrame:
    id_col = "click_id" if kind == "clicks" else "checkout_id"
    return stored(dedup.rebuild_sink(log, kind).where(F.col(id_col).isNotNull()), target or run_dir(spark, name))


def clicks_sink_backfill(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild ``clicks_sink`` from the landed clicks: what the streaming job would leave."""
    return _rebuild(spark, tables.click_log(spark, root), "clicks", "clicks_sink", target)


def checkouts_sink_backfill(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild ``checkouts_sink`` from the landed checkouts."""
    return _rebuild(spark, tables.checkout_log(spark, root), "checkouts", "checkouts_sink", target)


def upsert_in_batches(spark: SparkSession, log: DataFrame, kind: str, cuts: list[dt.datetime],
                      path: str, replay_last: bool = True) -> DataFrame:
    """Feed ``log`` to the keyed sink in arrival slices split at ``cuts``.

    Within a slice, a click id whose several groups changed keeps the survivor
    with the later event time.  With ``replay_last`` the final slice is applied
    a second time, which must change nothing.
    """
    sink, survivors = event_tables(spark, path, kind)
    bounds = [None, *cuts, None]
    batches = []
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("arrival_time") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("arrival_time") < F.lit(hi))
        batches.append(log.where(cond))
    clock = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for batch_id, batch in enumerate(batches):
        merge_event_batch(batch, kind, sink, survivors, batch_id, clock, per_id_order="event_time")
    if replay_last:
        merge_event_batch(batches[-1], kind, sink, survivors, len(batches) - 1, clock,
                          per_id_order="event_time")
    return sink.read()


def archive_events(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append landed clicks to the raw click archive, partitioned by event date."""
    clicks = tables.click_log(spark, root)
    base = target or run_dir(spark, "click_archive")
    rows = clicks.select(
        "click_id", "user_id", "product_id", "product", double_to_money(F.col("price")).alias("price"),
        "url", "user_agent", "ip_address", "datetime_occured", "thread_id",
        utc_day("datetime_occured").alias("event_date"))
    good, bad = split_quarantine(rows, F.col("datetime_occured").isNotNull())
    append_partitioned(good, f"{base}/archive")
    bad.write.mode("append").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/archive")


def archive_checkouts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append landed checkouts to the raw checkout archive; overflowing amounts are quarantined."""
    checkouts = tables.checkout_log(spark, root)
    base = target or run_dir(spark, "checkout_archive")
    amount = F.col("total_amount")
    rows = checkouts.select(
        "checkout_id", "user_id", "product_id", "payment_method",
        float_to_money(amount).alias("total_amount"), "shipping_address", "billing_address",
        "user_agent", "ip_address", "datetime_occured", "thread_id",
        utc_day("datetime_occured").alias("event_date"),
        float_money_overflows(amount).alias("_overflow"),
        amount.alias("_raw_amount"))
    ok = F.col("datetime_occured").isNotNull() & ~F.col("_overflow")
    good, bad = split_quarantine(rows, ok)
    append_partitioned(good.drop("_overflow", "_raw_amount"), f"{base}/archive")
    bad.write.mode("append").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/archive")


def conform_checkouts_to_archive(spark: SparkSession, root: str) -> DataFrame:
    """Landed checkouts cast to the archive's stored types, flagging amounts that do not fit."""
    return quality.conform_checkouts(tables.checkout_log(spark, root))


def check_sink_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every landed click row the click archive would reject, with each broken rule."""
    return quality.click_violations(tables.click_log(spark, root))


def check_checkout_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every landed checkout row the checkout archive would reject, with each broken rule."""
    return quality.checkout_violations(tables.checkout_log(spark, root))


def publish_events(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish landed clicks as keyed JSON messages on the ``clicks`` topic.

    Without a broker connector the topic is a folder of envelope files, the
    layout the topic reader consumes.
    """
    clicks = tables.click_log(spark, root)
    path = target or run_dir(spark, "topic_clicks")
    publish(clicks, "clicks", folder=path)
    return spark.read.parquet(path).select(
        "topic", "message_key", "message_value",
        F.col("topic_partition").alias("source_partition"),
        F.col("topic_offset").alias("source_offset"))


# DuckDB statements of what the event jobs return (processing_time aside),
# over the landed tables registered as views under their own names.

def _first_per_group(table: str, id_col: str) -> str:
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY {id_col}, product_id, user_id
    ORDER BY datetime_occured NULLS LAST, arrival_time, topic_offset) AS rn
  FROM {table}) WHERE rn = 1"""


DEDUP_CLICKS_SQL = ("SELECT click_id, user_id, product_id, product, price, url, user_agent, ip_address, "
                    "datetime_occured FROM (" + _first_per_group("click_log", "click_id") + ")")

DEDUP_CHECKOUTS_SQL = ("SELECT checkout_id, user_id, product_id, payment_method, total_amount, "
                       "shipping_address, billing_address, user_agent, ip_address, datetime_occured FROM ("
                       + _first_per_group("checkout_log", "checkout_id") + ")")


def _sink_rebuild(table: str, id_col: str, columns: str) -> str:
    return f"""
WITH s AS ({_first_per_group(f"(SELECT * FROM {table} WHERE {id_col} IS NOT NULL)", id_col)}),
t AS (SELECT *, row_number() OVER (PARTITION BY {id_col} ORDER BY arrival_time DESC, topic_offset DESC) AS rn2
      FROM s)
SELECT {columns} FROM t WHERE rn2 = 1"""


CLICKS_SINK_BACKFILL_SQL = _sink_rebuild(
    "click_log", "click_id",
    "click_id, user_id, product_id, product, CAST(price AS DECIMAL(10,2)) AS price, url, user_agent, "
    "ip_address, datetime_occured")

CHECKOUTS_SINK_BACKFILL_SQL = _sink_rebuild(
    "checkout_log", "checkout_id",
    "checkout_id, user_id, product_id, payment_method, CAST(total_amount AS DOUBLE) AS total_amount, "
    "shipping_address, billing_address, user_agent, ip_address, datetime_occured")

_CENTS = "round(CAST(total_amount AS DOUBLE) * 100)"
_MONEY = f"CASE WHEN abs({_CENTS}) <= 9999999999 THEN CAST({_CENTS} AS DECIMAL(18,0)) / 100 END"
_OVERFLOW = f"coalesce(abs({_CENTS}) > 9999999999, false)"

CONFORM_CHECKOUTS_TO_ARCHIVE_SQL = f"""
SELECT checkout_id, user_id, product_id, payment_method, {_MONEY} AS total_amount,
       CAST(total_amount AS DOUBLE) AS amount_double, shipping_address, billing_address,
       user_agent, ip_address, datetime_occured, thread_id, {_OVERFLOW} AS overflow
FROM checkout_log
"""

ARCHIVE_CHECKOUTS_SQL = f"""
SELECT checkout_id, user_id, product_id, payment_method, {_MONEY} AS total_amount,
       shipping_address, billing_address, user_agent, ip_address, datetime_occured, thread_id,
       CAST(datetime_occured AS DATE) AS event_date
FROM checkout_log WHERE datetime_occured IS NOT NULL AND NOT {_OVERFLOW}
"""

ARCHIVE_EVENTS_SQL = """
SELECT click_id, user_id, product_id, product, CAST(price AS DECIMAL(10,2)) AS price, url,
       user_agent, ip_address, datetime_occured, thread_id, CAST(datetime_occured AS DATE) AS event_date
FROM click_log WHERE datetime_occured IS NOT NULL
"""


def _violations(table: str, id_col: str, rules: list[tuple[str, str]]) -> str:
    parts = [f"SELECT topic_partition, topic_offset, {id_col}, '{name}' AS rule FROM c WHERE {cond}"
             for name, cond in [("null_key", f"{id_col} IS NULL"),
                                ("repeated_key", f"{id_col} IS NOT NULL AND n > 1")] + rules]
    return (f"WITH c AS (SELECT *, count(*) OVER (PARTITION BY {id_col}) AS n FROM {table})\n"
            + "\nUNION ALL\n".join(parts))


CHECK_SINK_CONSTRAINTS_SQL = _violations("click_log", "click_id", [
    ("null_time", "datetime_occured IS NULL"),
    ("long_product", "length(product) > 255"),
    ("long_user_agent", "length(user_agent) > 255"),
    ("long_ip", "length(ip_address) > 45"),
    ("price_overflow", "abs(round(price * 100)) > 9999999999"),
])

CHECK_CHECKOUT_CONSTRAINTS_SQL = _violations("checkout_log", "checkout_id", [
    ("null_time", "datetime_occured IS NULL"),
    ("long_payment_method", "length(payment_method) > 255"),
    ("long_user_agent", "length(user_agent) > 255"),
    ("long_ip", "length(ip_address) > 45"),
    ("amount_overflow", f"abs({_CENTS}) > 9999999999"),
])
