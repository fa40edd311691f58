"""Data quality checks before loading, and reports on suspicious events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from clickcredit.functions.money import double_money_overflows, float_money_overflows, float_to_money
from clickcredit.functions.time import utc_day
from clickcredit.schemas import MAX_IP, MAX_TEXT


def _too_long(c: str, limit: int) -> Column:
    return F.coalesce(F.char_length(c) > limit, F.lit(False))


def constraint_violations(log: DataFrame, id_col: str, rules: dict[str, Column]) -> DataFrame:
    """One row per (row, broken rule): topic_partition, topic_offset, id, rule.

    ``repeated_key`` (the id occurs in more than one row) comes from a count
    per id joined back.  The count is combined map-side, and the join lets
    adaptive execution split an id repeated across a large share of the rows,
    which a window partitioned by id could not.  Rows with a NULL id skip the
    join so they do not all hash into one task.
    """
    keyed = log.where(F.col(id_col).isNotNull())
    counts = keyed.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    with_n = keyed.join(counts, id_col, "inner").unionByName(
        log.where(F.col(id_col).isNull()).withColumn("_n", F.lit(None).cast("long")))
    checks = {"null_key": F.col(id_col).isNull(),
              "repeated_key": F.coalesce(F.col("_n") > 1, F.lit(False)),
              **rules}
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
                      lambda r: r.isNotNull())
    return (with_n.select("topic_partition", "topic_offset", id_col, F.explode(broken).alias("rule")))


def click_violations(clicks: DataFrame) -> DataFrame:
    """Click rows the click archive's constraints would reject, one row per rule."""
    return constraint_violations(clicks, "click_id", {
        "null_time": F.col("datetime_occured").isNull(),
        "long_product": _too_long("product", MAX_TEXT),
        "long_user_agent": _too_long("user_agent", MAX_TEXT),
        "long_ip": _too_long("ip_address", MAX_IP),
        "price_overflow": double_money_overflows(F.col("price")),
    })


def checkout_violations(checkouts: DataFrame) -> DataFrame:
    """Checkout rows the checkout archive's constraints would reject, one row per rule."""
    return constraint_violations(checkouts, "checkout_id", {
        "null_time": F.col("datetime_occured").isNull(),
        "long_payment_method": _too_long("payment_method", MAX_TEXT),
        "long_user_agent": _too_long("user_agent", MAX_TEXT),
        "long_ip": _too_long("ip_address", MAX_IP),
        "amount_overflow": float_money_overflows(F.col("total_amount")),
    })


def conform_checkouts(checkouts: DataFrame) -> DataFrame:
    """Checkouts in the archive's stored types, with an overflow flag.

    ``total_amount`` becomes DECIMAL(10,2) of the FLOAT's exact value rounded
    half up (NULL when it does not fit); ``amount_double`` is the exact DOUBLE.
    """
    amount = F.col("total_amount")
    return checkouts.select(
        "checkout_id", "user_id", "product_id", "payment_method",
        float_to_money(amount).alias("total_amount"),
        amount.cast("double").alias("amount_double"),
        "shipping_address", "billing_address", "user_agent", "ip_address",
        "datetime_occured", "thread_id",
        float_money_overflows(amount).alias("overflow"))


def catalog_mismatches(clicks: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks whose product is unknown, or whose name or price differ from the catalogue."""
    cat = products.select(F.col("id").alias("product_id"), F.col("name").alias("_name"),
                          F.col("price").cast("double").alias("catalogue_price"),
                          F.lit(True).alias("_known"))
    joined = clicks.where(F.col("product_id").isNotNull()).join(cat, "product_id", "left")
    issue = (F.when(F.col("_known").isNull(), F.lit("unknown_product"))
             .when(F.col("product").isNotNull() & (F.col("product") != F.col("_name")), F.lit("name"))
             .when(F.col("price").isNotNull() & (F.col("price") != F.col("catalogue_price")), F.lit("price")))
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "topic_partition", "topic_offset", "click_id", "product_id", "issue",
        F.col("price").alias("click_price"), "catalogue_price")


def key_mismatches(decoded: DataFrame, topic: str) -> DataFrame:
    """Well-formed messages whose key is not their user id as decimal text."""
    ok = decoded.where(~F.col("malformed"))
    differs = ~F.col("message_key").eqNullSafe(F.col("user_id").cast("string"))
    return ok.where(differs).select(F.lit(topic).alias("topic"), "topic_partition", "topic_offset",
                                    "message_key", "user_id")


def reused_ids(log: DataFrame, id_col: str, stream: str) -> DataFrame:
    """Ids used for more than one (product, user) pair, NULL counted as a value."""
    return (log.where(F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("event_id"))
            .agg(F.count_distinct(F.struct("product_id", "user_id")).alias("pairs"),
                 F.count(F.lit(1)).alias("rows"),
                 F.min("datetime_occured").alias("first_time"),
                 F.max("datetime_occured").alias("last_time"))
            .where(F.col("pairs") > 1)
            .select(F.lit(stream).alias("stream"), "event_id", "pairs", "rows", "first_time", "last_time"))


def _digest(rows: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of the values in ``columns``: equal for rows that a grouping finds equal, NULL included."""
    def text(name: str) -> Column:
        value, kind = F.col(name), rows.schema[name].dataType
        if isinstance(kind, (T.FloatType, T.DoubleType)):
            value = value + F.lit(0).cast(kind)  # turns -0.0 into 0.0
        elif isinstance(kind, T.TimestampType):
            value = F.unix_micros(value)
        value = value.cast("string")
        sized = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        return F.coalesce(sized, F.lit("-")).cast("binary")

    return F.unhex(F.sha2(F.concat(*[text(c) for c in columns]), 256))


def duplicate_counts(log: DataFrame, id_col: str, stream: str) -> DataFrame:
    """Per arrival day: rows, distinct rows, distinct payloads, distinct ids.

    Distinct rows are distinct (partition, offset) pairs: rows equal in both
    are exact copies.  Payloads compare every column but the landing ones, by
    their SHA-256, so that tasks hold 32 bytes of each.
    """
    payload = [c for c in log.columns if c not in ("topic_partition", "topic_offset", "arrival_time")]
    return log.groupBy(utc_day("arrival_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("topic_partition", "topic_offset", "arrival_time")).alias("distinct_rows"),
        F.count_distinct(_digest(log, payload)).alias("distinct_payloads"),
        F.count_distinct(id_col).alias("distinct_ids"),
    ).select(F.lit(stream).alias("stream"), "day", "rows", "distinct_rows", "distinct_payloads",
             "distinct_ids")
