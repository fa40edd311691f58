"""Declare the landed tables by name and run parameterised SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.sources import tables

# A default statement: clicks and checkouts per product, limited to users at or
# above a minimum id (the parameter shows how callers bind values).
CLICKS_AND_CHECKOUTS_PER_PRODUCT = """
WITH c AS (SELECT product_id, count(*) AS clicks FROM click_log
           WHERE user_id >= :min_user GROUP BY product_id),
     o AS (SELECT product_id, count(*) AS checkouts FROM checkout_log
           WHERE user_id >= :min_user GROUP BY product_id)
SELECT p.id AS product_id, p.name,
       coalesce(c.clicks, 0) AS clicks, coalesce(o.checkouts, 0) AS checkouts
FROM catalog_products p
LEFT JOIN c ON c.product_id = p.id
LEFT JOIN o ON o.product_id = p.id
"""


def sql_over_tables(spark: SparkSession, root: str, text: str = CLICKS_AND_CHECKOUTS_PER_PRODUCT,
                    args: dict | None = None, names=tables.ALL_TABLES) -> DataFrame:
    """Register each landed table as a view under its name and run ``text`` with ``args``."""
    tables.register_views(spark, root, names)
    return spark.sql(text, args=args if args is not None else {"min_user": 0})
