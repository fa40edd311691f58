"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_evenly(rows: DataFrame, by: str, key: str, each: int) -> DataFrame:
    """About `each` rows for every value of the column `by`, or all if there are fewer.

    A hash of `key` decides, so the choice does not depend on how the rows are
    laid out.  Rows without a value are left out.  `by` has few distinct values.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(by).isNotNull()).groupBy(by).count().collect()}
    chosen = F.lit(False)
    for value, n in sorted(counts.items(), key=str):
        chosen = F.when(F.col(by) == F.lit(value), F.pmod(F.xxhash64(F.lit(1), key), F.lit(1 << 30)) < int(min(1, each / n) * (1 << 30))).otherwise(chosen)
    return rows.where(chosen)
