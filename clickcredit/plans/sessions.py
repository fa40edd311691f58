"""Jobs over clicks grouped into sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.operators import sessions
from clickcredit.sources import tables


def session_click_paths(spark: SparkSession, root: str) -> DataFrame:
    """The products clicked before a checkout, in order, whatever time lies between."""
    return sessions.click_paths(tables.click_log(spark, root), tables.checkout_log(spark, root))


def products_clicked_together(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the ten products most often clicked in the same session."""
    return sessions.clicked_together(tables.click_log(spark, root))


# DuckDB statements of what the session jobs return.

_SESSIONS = """
clicks AS (SELECT DISTINCT user_id, datetime_occured AS t, product_id FROM click_log
           WHERE user_id IS NOT NULL AND datetime_occured IS NOT NULL),
times AS (SELECT DISTINCT user_id, t FROM clicks),
gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS gap FROM times),
starts AS (SELECT user_id, t AS start, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS next_start
           FROM gaps WHERE gap IS NULL OR gap > INTERVAL 30 MINUTE),
seen AS (SELECT c.*, s.start FROM clicks c ASOF JOIN starts s ON c.user_id = s.user_id AND c.t >= s.start)
"""

SESSION_CLICK_PATHS_SQL = f"""
WITH {_SESSIONS},
bought AS (SELECT c.user_id, c.datetime_occured AS t, c.product_id, s.start
           FROM checkout_log c ASOF JOIN starts s ON c.user_id = s.user_id AND c.datetime_occured >= s.start),
firsts AS (SELECT user_id, start, product_id, min(t) AS first_click FROM seen
           WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT f.user_id, f.start AS session_start,
       row_number() OVER (PARTITION BY f.user_id, f.start ORDER BY f.first_click, f.product_id) AS position,
       f.product_id, f.first_click,
       (SELECT min(b.t) FROM bought b WHERE b.user_id = f.user_id AND b.start = f.start
          AND b.product_id = f.product_id AND b.t >= f.first_click) AS checkout_time
FROM firsts f
WHERE f.first_click <= (SELECT max(b.t) FROM bought b WHERE b.user_id = f.user_id AND b.start = f.start)
"""

PRODUCTS_CLICKED_TOGETHER_SQL = f"""
WITH {_SESSIONS},
kept AS (SELECT DISTINCT user_id, start, product_id FROM seen WHERE product_id IS NOT NULL),
pairs AS (SELECT a.product_id, b.product_id AS related_product_id, count(*) AS sessions
          FROM kept a JOIN kept b USING (user_id, start) WHERE a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, rank::INT AS rank, related_product_id, sessions FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, related_product_id) AS rank FROM pairs)
WHERE rank <= 10
"""
