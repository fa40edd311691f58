"""Pick one row per group without a window: ``min``/``max`` over a struct.

``groupBy(keys).agg(min(struct(order..., row)))`` is planned as a hash
aggregate with a map-side partial step, so a hot group (a test account, or all
rows with NULL keys) is shrunk to one row per task before the shuffle.  A
``row_number`` window would instead move every row of the hot group into one
task.  Struct comparison puts NULL fields first, so a NULLS LAST key is led by
its ``isNull`` flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def nulls_last(c: Column | str) -> list[Column]:
    """Ascending sort key with NULLs after every value."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col]


def _order_struct(order: Sequence[Column | str], payload: Sequence[str]) -> Column:
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [k.alias(f"_k{i}") for i, k in enumerate(keys)]
    return F.struct(*fields, F.struct(*[F.col(c) for c in payload]).alias("_row"))


def first_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` (ascending, as given).

    Returns ``keys`` followed by ``payload`` columns (default: all other
    columns).  Ties beyond ``order`` fall to the payload values themselves, so
    the result is deterministic.
    """
    payload = [c for c in (payload or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(F.min(_order_struct(order, payload)).alias("_m"))
    return picked.select(*keys, *[F.col(f"_m._row.{c}").alias(c) for c in payload])


def last_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the largest by ``order`` (NULLs count as smallest)."""
    payload = [c for c in (payload or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(F.max(_order_struct(order, payload)).alias("_m"))
    return picked.select(*keys, *[F.col(f"_m._row.{c}").alias(c) for c in payload])
