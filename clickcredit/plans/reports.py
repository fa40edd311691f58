"""Reports over the landed events and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.operators import quality, reports
from clickcredit.sources import tables


def top_click_users(spark: SparkSession, root: str) -> DataFrame:
    """The twenty users with the most clicks, exposing hot keys."""
    return reports.top_click_users(tables.click_log(spark, root), tables.users_scan(spark, root), 20)


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue product: clicks, clickers, checkouts, buyers and the ratio."""
    return reports.product_funnel(tables.products_scan(spark, root), tables.click_log(spark, root),
                                  tables.checkout_log(spark, root))


def click_catalog_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Clicks whose product name or price disagrees with the catalogue."""
    return quality.catalog_mismatches(tables.click_log(spark, root), tables.products_scan(spark, root))


def reused_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Event ids used for more than one user and product."""
    return quality.reused_ids(tables.click_log(spark, root), "click_id", "clicks").unionByName(
        quality.reused_ids(tables.checkout_log(spark, root), "checkout_id", "checkouts"))


def duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of copies, repeated payloads and repeated ids per stream."""
    return quality.duplicate_counts(tables.click_log(spark, root), "click_id", "clicks").unionByName(
        quality.duplicate_counts(tables.checkout_log(spark, root), "checkout_id", "checkouts"))


def distinct_clickers_per_hour_approx(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and approximate distinct clicking users per hour."""
    return reports.distinct_clickers_per_hour(tables.click_log(spark, root))


def top_clicked_products_approx(spark: SparkSession, root: str) -> DataFrame:
    """Products receiving at least one percent of all clicks."""
    return reports.heavy_hitters(tables.click_log(spark, root), 0.01)


def clicked_never_bought(spark: SparkSession, root: str) -> DataFrame:
    """Products that known users clicked but never checked out."""
    return reports.clicked_never_bought(tables.click_log(spark, root), tables.checkout_log(spark, root),
                                        tables.users_scan(spark, root))


# DuckDB statements of what the report jobs return.

TOP_CLICK_USERS_SQL = """
WITH c AS (SELECT user_id, count(*) AS clicks FROM click_log WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT * FROM c ORDER BY clicks DESC, user_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, user_id) AS INTEGER) AS rank, t.user_id, t.clicks,
       t.clicks / (SELECT count(*) FROM click_log WHERE user_id IS NOT NULL) AS share, u.username
FROM t LEFT JOIN shop_users u ON u.id = t.user_id
"""

PRODUCT_FUNNEL_SQL = """
SELECT product_id, name, clicks, clickers, checkouts, buyers,
       CASE WHEN clicks > 0 THEN checkouts / clicks END AS ratio
FROM (
SELECT p.id AS product_id, p.name,
  (SELECT count(DISTINCT click_id) FROM click_log c WHERE c.product_id = p.id) AS clicks,
  (SELECT count(DISTINCT user_id) FROM click_log c WHERE c.product_id = p.id) AS clickers,
  (SELECT count(DISTINCT checkout_id) FROM checkout_log o WHERE o.product_id = p.id) AS checkouts,
  (SELECT count(DISTINCT user_id) FROM checkout_log o WHERE o.product_id = p.id) AS buyers
FROM catalog_products p)
"""

CLICK_CATALOG_MISMATCH_SQL = """
SELECT * FROM (
  SELECT c.topic_partition, c.topic_offset, c.click_id, c.product_id,
    CASE WHEN p.id IS NULL THEN 'unknown_product'
         WHEN c.product IS NOT NULL AND c.product <> p.name THEN 'name'
         WHEN c.price IS NOT NULL AND c.price <> CAST(p.price AS DOUBLE) THEN 'price' END AS issue,
    c.price AS click_price, CAST(p.price AS DOUBLE) AS catalogue_price
  FROM click_log c LEFT JOIN catalog_products p ON p.id = c.product_id
  WHERE c.product_id IS NOT NULL) WHERE issue IS NOT NULL
"""

REUSED_ID_CONFLICTS_SQL = """
SELECT 'clicks' AS stream, click_id AS event_id, count(DISTINCT (product_id, user_id)) AS pairs,
       count(*) AS rows, min(datetime_occured) AS first_time, max(datetime_occured) AS last_time
FROM click_log WHERE click_id IS NOT NULL GROUP BY click_id HAVING count(DISTINCT (product_id, user_id)) > 1
UNION ALL
SELECT 'checkouts', checkout_id, count(DISTINCT (product_id, user_id)), count(*),
       min(datetime_occured), max(datetime_occured)
FROM checkout_log WHERE checkout_id IS NOT NULL GROUP BY checkout_id
HAVING count(DISTINCT (product_id, user_id)) > 1
"""

DUPLICATE_SUMMARY_SQL = """
SELECT 'clicks' AS stream, CAST(arrival_time AS DATE) AS day, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM click_log x
     WHERE CAST(x.arrival_time AS DATE) = CAST(c.arrival_time AS DATE))) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT click_id, user_id, product_id, product, price, url, user_agent,
       ip_address, datetime_occured, thread_id FROM click_log x
     WHERE CAST(x.arrival_time AS DATE) = CAST(c.arrival_time AS DATE))) AS distinct_payloads,
  count(DISTINCT click_id) AS distinct_ids
FROM click_log c GROUP BY ALL
UNION ALL
SELECT 'checkouts', CAST(arrival_time AS DATE), count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM checkout_log x
     WHERE CAST(x.arrival_time AS DATE) = CAST(c.arrival_time AS DATE))),
  (SELECT count(*) FROM (SELECT DISTINCT checkout_id, user_id, product_id, payment_method, total_amount,
       shipping_address, billing_address, user_agent, ip_address, datetime_occured, thread_id
     FROM checkout_log x WHERE CAST(x.arrival_time AS DATE) = CAST(c.arrival_time AS DATE))),
  count(DISTINCT checkout_id)
FROM checkout_log c GROUP BY ALL
"""

TOP_CLICKED_PRODUCTS_APPROX_SQL = """
SELECT product_id, count(*) AS clicks FROM click_log WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM click_log WHERE product_id IS NOT NULL)
"""

CLICKED_NEVER_BOUGHT_SQL = """
SELECT k.user_id, u.username AS user_name, k.product_id, count(DISTINCT k.click_id) AS clicks,
       min(k.datetime_occured) AS first_click, max(k.datetime_occured) AS last_click
FROM click_log k JOIN shop_users u ON u.id = k.user_id
WHERE k.product_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM checkout_log c WHERE c.user_id = k.user_id AND c.product_id = k.product_id)
GROUP BY 1, 2, 3
"""
