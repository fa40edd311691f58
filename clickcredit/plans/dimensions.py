"""Jobs over the user and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcredit.operators import attribution as A
from clickcredit.operators import dimensions as D
from clickcredit.operators import reports
from clickcredit.schemas import MAX_TEXT
from clickcredit.session import run_dir
from clickcredit.sinks.keyed import stored
from clickcredit.sources import tables


def users_scan(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension for lookups: id and username, never the password."""
    return tables.users_scan(spark, root)


def products_scan(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue's id, name and price."""
    return tables.products_scan(spark, root)


def apply_user_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the user change feed into the snapshot: the current users table."""
    current = D.current_users(tables.users_scan(spark, root), tables.user_changes(spark, root))
    return stored(current, target or run_dir(spark, "users_current"))


def user_name_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the versioned users table: each name with the time it was valid."""
    history = D.name_history(tables.users_scan(spark, root), tables.user_changes(spark, root))
    return stored(history, target or run_dir(spark, "user_name_history"))


def enrich_checkouts_with_users(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts with the user name; checkouts by unknown users are dropped."""
    checkouts = tables.checkout_log(spark, root)
    enriched = A.enrich_with_users(checkouts, tables.users_scan(spark, root))
    return enriched.select(
        "checkout_id", "user_id", "user_name", "product_id", "payment_method", "total_amount",
        "shipping_address", "billing_address", "user_agent", "ip_address", "datetime_occured",
        "arrival_time")


def _as_of(spark: SparkSession, root: str) -> DataFrame:
    checkouts = tables.checkout_log(spark, root).select(
        "checkout_id", "user_id", "product_id", "datetime_occured", "arrival_time")
    return D.names_at(checkouts, tables.users_scan(spark, root), tables.user_changes(spark, root))


def enrich_checkouts_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each checkout with the user name valid when it arrived."""
    return _as_of(spark, root).select(
        "checkout_id", "user_id", "product_id", "datetime_occured", "arrival_time", "user_name")


def attribution_name_drift(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts whose user name at arrival differs from the current name."""
    then = _as_of(spark, root)
    now = D.current_users(tables.users_scan(spark, root), tables.user_changes(spark, root)).select(
        F.col("id").alias("user_id"), F.col("username").alias("name_now"))
    joined = then.join(now, "user_id", "left")
    return joined.where(~F.col("user_name").eqNullSafe(F.col("name_now"))).select(
        "checkout_id", "user_id", "arrival_time", F.col("user_name").alias("name_then"), "name_now")


def unknown_user_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts the user lookup drops, and whether the account appears later."""
    return reports.unknown_user_checkouts(tables.checkout_log(spark, root),
                                          tables.users_scan(spark, root),
                                          tables.user_changes(spark, root))


def load_users_dimension(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bulk-load accounts into the keyed users table; rejects keep their reasons."""
    users = tables.shop_users_with_secrets(spark, root)
    checked = D.load_checked(users, "id", ["username", "password"],
                             {"username": MAX_TEXT, "password": MAX_TEXT})
    base = target or run_dir(spark, "users_table")
    good = checked.where(F.size("reasons") == 0).drop("reasons")
    # Rejected accounts are kept with their reasons, but without the secret.
    checked.where(F.size("reasons") > 0).drop("password").write.mode("append").parquet(f"{base}/rejects")
    return stored(good, f"{base}/users").select("id", "username")


def load_products_dimension(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bulk-load the catalogue into the keyed products table; rejects keep their reasons."""
    products = tables.catalog_products(spark, root)
    checked = D.load_checked(products, "id", ["name", "price"], {"name": MAX_TEXT})
    base = target or run_dir(spark, "products_table")
    good = checked.where(F.size("reasons") == 0).drop("reasons")
    checked.where(F.size("reasons") > 0).write.mode("append").parquet(f"{base}/rejects")
    return stored(good, f"{base}/products").select("id", "name", "description", "price")


def erase_deleted_accounts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write both logs again without the personal data of deleted accounts, and list what became of each row."""
    deleted = D.deleted_accounts(tables.users_scan(spark, root), tables.user_changes(spark, root))
    base, cleaned = target or run_dir(spark, "cleaned_logs"), []
    for stream, log in (("clicks", tables.click_log(spark, root)), ("checkouts", tables.checkout_log(spark, root))):
        name = tables.CLICK_LOG if stream == "clicks" else tables.CHECKOUT_LOG
        rows = stored(D.erase_accounts(log, deleted), f"{base}/{name}.parquet")
        cleaned.append(rows.withColumn("stream", F.lit(stream)))
    return cleaned[0].unionByName(cleaned[1], allowMissingColumns=True).select(
        "stream", "topic_partition", "topic_offset", "user_id", *D.PERSONAL_COLUMNS, "erased")


# DuckDB statements of what the dimension jobs return.

ERASE_DELETED_ACCOUNTS_SQL = """
WITH feed AS (SELECT DISTINCT id, change_seq, op FROM user_changes),
deleted AS (SELECT id FROM feed WHERE op IN ('c', 'd') GROUP BY id HAVING arg_max(op, change_seq) = 'd'),
events AS (
  SELECT 'clicks' AS stream, topic_partition, topic_offset, user_id, user_agent, ip_address,
         NULL AS shipping_address, NULL AS billing_address FROM click_log
  UNION ALL
  SELECT 'checkouts', topic_partition, topic_offset, user_id, user_agent, ip_address,
         shipping_address, billing_address FROM checkout_log)
SELECT stream, topic_partition, topic_offset,
       CASE WHEN d.id IS NULL THEN user_id END AS user_id,
       CASE WHEN d.id IS NULL THEN user_agent END AS user_agent,
       CASE WHEN d.id IS NULL THEN ip_address END AS ip_address,
       CASE WHEN d.id IS NULL THEN shipping_address END AS shipping_address,
       CASE WHEN d.id IS NULL THEN billing_address END AS billing_address,
       d.id IS NOT NULL AS erased
FROM events e LEFT JOIN deleted d ON e.user_id = d.id
"""

USERS_SCAN_SQL = "SELECT id, username FROM shop_users"

PRODUCTS_SCAN_SQL = "SELECT id, name, price FROM catalog_products"

ENRICH_CHECKOUTS_WITH_USERS_SQL = """
SELECT c.checkout_id, c.user_id, u.username AS user_name, c.product_id, c.payment_method,
       c.total_amount, c.shipping_address, c.billing_address, c.user_agent, c.ip_address,
       c.datetime_occured, c.arrival_time
FROM checkout_log c JOIN shop_users u ON c.user_id = u.id
"""

UNKNOWN_USER_CHECKOUTS_SQL = """
SELECT checkout_id, user_id, topic_partition, topic_offset, arrival_time,
       CASE WHEN user_id IS NULL THEN 'null_user' ELSE 'unknown_user' END AS reason,
       coalesce(user_id IS NOT NULL AND EXISTS (
         SELECT 1 FROM user_changes ch WHERE ch.id = c.user_id AND ch.op = 'c'
           AND ch.changed_at > c.arrival_time), false) AS created_later
FROM checkout_log c
WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM shop_users)
"""

LOAD_PRODUCTS_DIMENSION_SQL = """
SELECT id, name, description, price FROM catalog_products p
WHERE name IS NOT NULL AND price IS NOT NULL AND length(name) <= 255
  AND (SELECT count(*) FROM catalog_products q WHERE q.id = p.id) = 1
"""

LOAD_USERS_DIMENSION_SQL = """
SELECT id, username FROM shop_users s
WHERE username IS NOT NULL AND password IS NOT NULL
  AND length(username) <= 255 AND length(password) <= 255
  AND (SELECT count(*) FROM shop_users t WHERE t.id = s.id) = 1
"""
