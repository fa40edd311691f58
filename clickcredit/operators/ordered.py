"""Running totals and maxima over long keys, without a task per key.

A window function puts all rows of a key into one task.  Here the rows of all
keys are put in one order and range-partitioned on it, so the sampled bounds
split a busy key.  Each partition works out its own running values, and what
its predecessors hold of the same key, one row per partition and key, is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickcredit.session import ensure_checkpointing

_COMBINE = {
    "max": (F.max, lambda own, carried: F.greatest(own, carried)),
    "sum": (F.sum, lambda own, carried: F.coalesce(own, F.lit(0)) + F.coalesce(carried, F.lit(0))),
}


def in_order(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` sorted by ``keys`` and ``order`` over all partitions, for :func:`with_earlier`.

    Adds ``_part`` and ``_at``, the place of each row.  They are stored once in the
    session's checkpoint folder, so every later step sees the same partitions.
    """
    ensure_checkpointing(rows.sparkSession)
    placed = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    placed = placed.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    return placed.withColumn("_part", F.shiftright("_at", 33))


def with_earlier(ordered: DataFrame, keys: Sequence[str], how: str, **values: Column) -> DataFrame:
    """Add the ``max`` or ``sum`` of each value over all earlier rows of the same key.

    ``ordered`` comes from :func:`in_order`.  NULL values are skipped; without an
    earlier value the maximum is NULL and the sum 0.  Key columns are not NULL.
    """
    total, combine = _COMBINE[how]
    place = ["_part", *keys]
    own = Window.partitionBy(*place).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(*place).agg(*[total(v).alias(f"_of_{n}") for n, v in values.items()])
    parts = parts.select(*place, *[total(f"_of_{n}").over(before).alias(f"_before_{n}") for n in values])
    found = ordered.select("*", *[total(v).over(own).alias(f"_own_{n}") for n, v in values.items()]).join(parts, place)
    return found.select(*ordered.columns, *[combine(F.col(f"_own_{n}"), F.col(f"_before_{n}")).alias(n) for n in values])
