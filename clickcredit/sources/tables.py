"""Read the shop's landed tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<name>.parquet`` below ``root``.
Readers return the full table; callers select what they need and Catalyst
prunes columns and pushes filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcredit.session import pin_utc

CLICK_LOG = "click_log"
CHECKOUT_LOG = "checkout_log"
SHOP_USERS = "shop_users"
USER_CHANGES = "user_changes"
CATALOG_PRODUCTS = "catalog_products"
WIRE_MESSAGES = "wire_messages"
METRIC_SAMPLES = "metric_samples"

ALL_TABLES = [CLICK_LOG, CHECKOUT_LOG, SHOP_USERS, USER_CHANGES,
              CATALOG_PRODUCTS, WIRE_MESSAGES, METRIC_SAMPLES]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    pin_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def click_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CLICK_LOG)


def checkout_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHECKOUT_LOG)


def user_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, USER_CHANGES)


def wire_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WIRE_MESSAGES)


def metric_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, METRIC_SAMPLES)


def users_scan(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension keyed by ``id``: id and username, never the password.

    Only the two columns are selected, so the password column is not even read
    from storage (the scan's ReadSchema lists ``id`` and ``username``).
    """
    return read_table(spark, root, SHOP_USERS).select("id", "username")


def products_scan(spark: SparkSession, root: str) -> DataFrame:
    """The product catalogue's id, name and price, as producers and reports use them."""
    return read_table(spark, root, CATALOG_PRODUCTS).select("id", "name", "price")


def catalog_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATALOG_PRODUCTS)


def shop_users_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The full account table, password included: only for loading the keyed users table."""
    return read_table(spark, root, SHOP_USERS)


def register_views(spark: SparkSession, root: str, names=ALL_TABLES) -> None:
    """Declare each landed table as a temporary view under its own name."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def user_ids(users: DataFrame) -> DataFrame:
    """Distinct known user ids, for membership tests."""
    return users.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()


def jdbc_dimension(spark: SparkSession, url: str, table: str, columns: list[str],
                   properties: dict[str, str], partition_column: str | None = None,
                   bounds: tuple[int, int] | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a dimension table over JDBC, selecting only ``columns``.

    Credentials come from the caller's ``properties``.  With a numeric
    ``partition_column`` and its ``bounds`` the read is split into
    ``num_partitions`` range queries so a large table is not read by one task.
    The selected columns are pushed into the generated SQL, so unlisted
    columns (such as a password) never leave the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                  .option("numPartitions", str(num_partitions)))
    return reader.load().select(*columns)
