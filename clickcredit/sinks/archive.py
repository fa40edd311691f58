"""Append-only archives partitioned by event date, with a quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def append_partitioned(df: DataFrame, path: str, partition_by: str = "event_date") -> None:
    """Append ``df`` below ``path``, one folder per ``partition_by`` value.

    Appending never rewrites existing partitions; the same input appended
    twice is stored twice, as an archive should be.
    """
    (df.write.mode("append").partitionBy(partition_by).parquet(path))


def split_quarantine(df: DataFrame, ok: Column) -> tuple[DataFrame, DataFrame]:
    """Rows that satisfy ``ok`` and the rest, which go to a quarantine.

    A NULL outcome counts as a failure.
    """
    flag = F.coalesce(ok, F.lit(False))
    return df.where(flag), df.where(~flag)
