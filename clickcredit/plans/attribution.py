"""Attribution jobs over the landed click and checkout logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcredit.operators import attribution as A
from clickcredit.operators import reports
from clickcredit.sinks.keyed import KeyedTable, stored
from clickcredit.session import run_dir
from clickcredit.sources import tables


def _inputs(spark: SparkSession, root: str):
    return (tables.checkout_log(spark, root), tables.click_log(spark, root),
            tables.users_scan(spark, root))


def attribute_checkouts_backfill(spark: SparkSession, root: str, target: str | None = None,
                                 lookback_minutes: int = 30) -> DataFrame:
    """Batch attribution as the app's SQL states it, written to ``attributed_checkouts``.

    One surviving checkout per clicked user and product, earliest click within
    the lookback; the table is keyed on ``checkout_id``.
    """
    checkouts, clicks, users = _inputs(spark, root)
    result = A.attribute_checkouts(checkouts, clicks, users, lookback_minutes, "user_product")
    return stored(result, target or run_dir(spark, "attributed_checkouts"))


def attribute_checkouts_per_checkout(spark: SparkSession, root: str,
                                     lookback_minutes: int = 60) -> DataFrame:
    """Every known user's checkout row with its earliest click in the preceding hour."""
    checkouts, clicks, users = _inputs(spark, root)
    known = A.enrich_with_users(checkouts.select(*A.CHECKOUT_PAYLOAD), users)
    ranked = A.first_click_per_checkout_asof(known, clicks, lookback_minutes)
    return per_checkout_columns(ranked)


def per_checkout_columns(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "checkout_id", "user_id", "user_name", "click_id", "product_id",
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("datetime_occured").alias("checkout_time"), "click_time",
        F.col("arrival_time").alias("checkout_arrival"), "click_arrival")


def latest_attributions(spark: SparkSession, root: str) -> DataFrame:
    """The five most recent attributed checkouts, the documented check on results."""
    checkouts, clicks, users = _inputs(spark, root)
    attributed = A.attribute_checkouts(checkouts, clicks, users, 30, "user_product")
    return A.latest_attributions(attributed, 5)


def join_checkouts_to_clicks(spark: SparkSession, root: str, lookback_minutes: int = 30) -> DataFrame:
    """Every click that could have led to each known user's checkout."""
    checkouts, clicks, users = _inputs(spark, root)
    known = A.known_user_checkouts(
        checkouts.select("checkout_id", "user_id", "product_id", "datetime_occured",
                         "topic_partition", "topic_offset"), users)
    cands = A.candidate_pairs(known, clicks, lookback_minutes)
    return A.expand_copies(cands.all_pairs()).select(
        "checkout_id", F.col("topic_offset").alias("checkout_offset"),
        "click_id", "click_offset", "user_id", "product_id",
        F.col("datetime_occured").alias("checkout_time"), "click_time")


def attributed_revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Attributed checkouts and amount per product under the one-hour rule."""
    # A matched click always has an event time, so a non-NULL click time marks a match.
    per = attribute_checkouts_per_checkout(spark, root, 60).where(F.col("click_time").isNotNull())
    by_product = per.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("attributed"),
        F.sum("total_amount").alias("amount"),
        F.count_distinct("user_id").alias("distinct_users"))
    names = tables.products_scan(spark, root).select(F.col("id").alias("product_id"), "name")
    return (by_product.join(names, "product_id", "left")
            .select("product_id", "name", "attributed", "amount", "distinct_users"))


def attribution_lookback_sweep(spark: SparkSession, root: str,
                               lookbacks=(15, 30, 60, 120)) -> DataFrame:
    """Checkouts attributed under several lookbacks, answered from one as-of lookup."""
    checkouts, clicks, users = _inputs(spark, root)
    known = A.known_user_checkouts(
        checkouts.select("user_id", "product_id", "datetime_occured"), users)
    return reports.lookback_sweep(A.shortest_delay(known, clicks), lookbacks)


def attribution_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily checkouts, known-user checkouts, 30/60-minute attributions and amount."""
    checkouts, clicks, users = _inputs(spark, root)
    return reports.daily_attribution_summary(checkouts, clicks, users)


def click_to_checkout_delay_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay quartiles and 90th percentile from attributed click to checkout, per day."""
    per = attribute_checkouts_per_checkout(spark, root, 60)
    return reports.delay_quantiles(per)


def attribution_candidate_fanout(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The user and product pairs producing the most candidate pairs in the 30-minute join."""
    checkouts, clicks, users = _inputs(spark, root)
    known = A.known_user_checkouts(
        checkouts.select("user_id", "product_id", "datetime_occured",
                         "topic_partition", "topic_offset"), users)
    return reports.candidate_fanout(known, clicks, 30, top)


def attribution_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts with a click in the hour before, and their amount, per payment method and day."""
    checkouts, clicks, users = _inputs(spark, root)
    known = A.known_user_checkouts(
        checkouts.select("user_id", "product_id", "datetime_occured", "payment_method", "total_amount"), users)
    return reports.attributed_by_payment_method(known, clicks)


def unattributed_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Known users' checkouts no click within 30 minutes explains, with the reason."""
    checkouts, clicks, users = _inputs(spark, root)
    return reports.unattributed(checkouts, clicks, users, 30)


def attribute_checkouts_incremental(spark: SparkSession, checkouts: DataFrame, clicks: DataFrame,
                                    users: DataFrame, table: KeyedTable, batch_id: int,
                                    lookback_minutes: int = 30) -> None:
    """Recompute attribution over everything arrived so far and merge it into ``table``.

    New and changed rows are written and checkouts that lost their rank are
    deleted, by one batch; a repeated batch overwrites its own rows.  The left-anti comparison against the stored rows (with NULL-safe column
    matching) keeps unchanged rows, and their processing time, as they were.
    """
    result = A.attribute_checkouts(checkouts, clicks, users, lookback_minutes, "user_product")
    table.become(result, batch_id)


# DuckDB statements of what the attribution jobs return, over the landed
# tables registered as views under their own names.  Used by the tests.

KNOWN_PAIRS_SQL = """
WITH co AS (
  SELECT c.*, u.username AS user_name FROM checkout_log c JOIN shop_users u ON c.user_id = u.id),
pairs AS (
  SELECT co.*, cl.click_id, cl.user_id AS click_user_id, cl.product_id AS click_product_id,
         cl.datetime_occured AS click_time, cl.arrival_time AS click_arrival,
         cl.topic_offset AS click_offset
  FROM co LEFT JOIN click_log cl
    ON co.user_id = cl.user_id AND co.product_id = cl.product_id
   AND cl.datetime_occured <= co.datetime_occured
   AND co.datetime_occured <= cl.datetime_occured + INTERVAL {minutes} MINUTE)
"""

ATTRIBUTE_CHECKOUTS_BACKFILL_SQL = KNOWN_PAIRS_SQL.format(minutes=30) + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY click_user_id, click_product_id
    ORDER BY click_time NULLS LAST, click_id NULLS LAST, datetime_occured NULLS LAST,
             checkout_id NULLS LAST, arrival_time NULLS LAST, click_arrival NULLS LAST) AS rn
  FROM pairs),
survivors AS (
  SELECT *, row_number() OVER (PARTITION BY checkout_id
    ORDER BY datetime_occured DESC NULLS LAST, arrival_time DESC NULLS LAST) AS rn2
  FROM ranked WHERE rn = 1 AND checkout_id IS NOT NULL)
SELECT checkout_id, user_id, user_name, click_id, product_id, payment_method,
       CAST(total_amount AS DOUBLE) AS total_amount, shipping_address, billing_address,
       user_agent, ip_address, datetime_occured AS checkout_time, click_time,
       click_arrival AS click_time_source, arrival_time AS checkout_time_source
FROM survivors WHERE rn2 = 1
"""

PER_CHECKOUT_SQL = """
WITH co AS (
  SELECT c.*, u.username AS user_name,
         row_number() OVER () AS _row
  FROM checkout_log c JOIN shop_users u ON c.user_id = u.id),
pairs AS (
  SELECT co.*, cl.click_id, cl.datetime_occured AS click_time, cl.arrival_time AS click_arrival
  FROM co LEFT JOIN click_log cl
    ON co.user_id = cl.user_id AND co.product_id = cl.product_id
   AND cl.datetime_occured <= co.datetime_occured
   AND co.datetime_occured <= cl.datetime_occured + INTERVAL 60 MINUTE),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY _row
    ORDER BY click_time NULLS LAST, click_id NULLS LAST, click_arrival NULLS LAST) AS rn
  FROM pairs)
"""

ATTRIBUTE_CHECKOUTS_PER_CHECKOUT_SQL = PER_CHECKOUT_SQL + """
SELECT checkout_id, user_id, user_name, click_id, product_id,
       CAST(total_amount AS DOUBLE) AS total_amount, datetime_occured AS checkout_time,
       click_time, arrival_time AS checkout_arrival, click_arrival
FROM ranked WHERE rn = 1
"""

ATTRIBUTED_REVENUE_BY_PRODUCT_SQL = PER_CHECKOUT_SQL + """
SELECT r.product_id, p.name, count(*) AS attributed,
       sum(CAST(r.total_amount AS DOUBLE)) AS amount, count(DISTINCT r.user_id) AS distinct_users
FROM ranked r LEFT JOIN catalog_products p ON p.id = r.product_id
WHERE r.rn = 1 AND r.click_time IS NOT NULL
GROUP BY r.product_id, p.name
"""

LATEST_ATTRIBUTIONS_SQL = ATTRIBUTE_CHECKOUTS_BACKFILL_SQL.replace(
    "SELECT checkout_id, user_id, user_name, click_id, product_id, payment_method,",
    "SELECT * FROM (SELECT checkout_id, user_id, user_name, click_id, product_id, payment_method,"
) + """) WHERE checkout_time IS NOT NULL
ORDER BY checkout_time DESC, checkout_id DESC LIMIT 5
"""
LATEST_ATTRIBUTIONS_SQL = ("SELECT checkout_id, click_id, checkout_time, click_time, user_name FROM ("
                           + LATEST_ATTRIBUTIONS_SQL + ")")

JOIN_CHECKOUTS_TO_CLICKS_SQL = KNOWN_PAIRS_SQL.format(minutes=30) + """
SELECT checkout_id, topic_offset AS checkout_offset, click_id, click_offset, user_id, product_id,
       datetime_occured AS checkout_time, click_time
FROM pairs
"""

ATTRIBUTION_LOOKBACK_SWEEP_SQL = """
WITH co AS (SELECT c.* FROM checkout_log c WHERE c.user_id IN (SELECT id FROM shop_users)),
l AS (SELECT unnest([15, 30, 60, 120]) AS lookback_minutes),
hits AS (
  SELECT l.lookback_minutes,
         (SELECT count(*) FROM co) AS checkouts,
         (SELECT count(*) FROM co WHERE EXISTS (
            SELECT 1 FROM click_log cl WHERE cl.user_id = co.user_id AND cl.product_id = co.product_id
              AND cl.datetime_occured <= co.datetime_occured
              AND co.datetime_occured <= cl.datetime_occured + to_minutes(l.lookback_minutes))) AS attributed
  FROM l)
SELECT CAST(lookback_minutes AS INTEGER) AS lookback_minutes, checkouts, attributed,
       CASE WHEN checkouts > 0 THEN attributed / checkouts END AS share
FROM hits
"""

ATTRIBUTION_DAILY_SUMMARY_SQL = """
WITH co AS (
  SELECT c.*, c.user_id IN (SELECT id FROM shop_users) AS known,
         EXISTS (SELECT 1 FROM click_log cl WHERE cl.user_id = c.user_id AND cl.product_id = c.product_id
                 AND cl.datetime_occured <= c.datetime_occured
                 AND c.datetime_occured <= cl.datetime_occured + INTERVAL 30 MINUTE) AS in30,
         EXISTS (SELECT 1 FROM click_log cl WHERE cl.user_id = c.user_id AND cl.product_id = c.product_id
                 AND cl.datetime_occured <= c.datetime_occured
                 AND c.datetime_occured <= cl.datetime_occured + INTERVAL 60 MINUTE) AS in60
  FROM checkout_log c WHERE c.datetime_occured IS NOT NULL)
SELECT CAST(datetime_occured AS DATE) AS day, count(*) AS checkouts,
       count(*) FILTER (WHERE known) AS known_user,
       count(*) FILTER (WHERE known AND in30) AS attributed_30,
       count(*) FILTER (WHERE known AND in60) AS attributed_60,
       sum(CAST(total_amount AS DOUBLE)) FILTER (WHERE known AND in60) AS amount_60
FROM co GROUP BY 1
"""

UNATTRIBUTED_CHECKOUTS_SQL = """
WITH co AS (SELECT c.* FROM checkout_log c WHERE c.user_id IN (SELECT id FROM shop_users)),
miss AS (
  SELECT * FROM co WHERE NOT EXISTS (
    SELECT 1 FROM click_log cl WHERE cl.user_id = co.user_id AND cl.product_id = co.product_id
      AND cl.datetime_occured <= co.datetime_occured
      AND co.datetime_occured <= cl.datetime_occured + INTERVAL 30 MINUTE))
SELECT checkout_id, topic_offset, user_id, product_id, datetime_occured AS checkout_time,
  CASE WHEN EXISTS (SELECT 1 FROM click_log cl WHERE cl.user_id = miss.user_id
                      AND cl.product_id = miss.product_id
                      AND cl.datetime_occured < miss.datetime_occured - INTERVAL 30 MINUTE)
         THEN 'click_too_old'
       WHEN EXISTS (SELECT 1 FROM click_log cl WHERE cl.user_id = miss.user_id
                      AND cl.product_id = miss.product_id
                      AND cl.datetime_occured > miss.datetime_occured)
         THEN 'click_after_checkout'
       ELSE 'no_click' END AS reason
FROM miss
"""

ATTRIBUTION_CANDIDATE_FANOUT_SQL = KNOWN_PAIRS_SQL.format(minutes=30) + """,
g AS (
  SELECT user_id, product_id, count(*) AS pairs,
         count(DISTINCT (topic_partition, topic_offset)) AS checkouts
  FROM pairs WHERE click_time IS NOT NULL GROUP BY user_id, product_id)
SELECT CAST(row_number() OVER (ORDER BY pairs DESC, user_id, product_id) AS INTEGER) AS rank,
       user_id, product_id, pairs, checkouts
FROM g ORDER BY pairs DESC, user_id, product_id LIMIT 20
"""

ATTRIBUTION_BY_PAYMENT_METHOD_SQL = r"""
SELECT trim(regexp_replace(lower(payment_method), '[ \t\n\r]+', ' ', 'g')) AS payment_method,
       CAST(datetime_occured AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS attributed,
       sum(CAST(total_amount AS DOUBLE)) AS amount
FROM checkout_log c
WHERE user_id IN (SELECT id FROM shop_users) AND EXISTS (
  SELECT 1 FROM click_log k WHERE k.user_id = c.user_id AND k.product_id = c.product_id
    AND c.datetime_occured BETWEEN k.datetime_occured AND k.datetime_occured + INTERVAL 60 MINUTE)
GROUP BY 1, 2
"""
