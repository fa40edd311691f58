"""Result tables that receive upserts batch by batch, as plain Parquet folders.

Each batch writes its rows to ``<path>/batch=<n>``, and a batch that runs again
overwrites its own folder, so a repeated delivery changes nothing.  Readers take
the latest row of each key.  Nothing else is kept: a batch costs what its rows
cost, and any reader of Parquet can open the folder.

A table belongs to one sequence of batches.  A streaming query that starts from
a new checkpoint counts from 0 again and needs a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one batch, in place of what an earlier run of it has left."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write a whole table and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _same(left: Sequence[Column], right: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, [x.eqNullSafe(y) for x, y in zip(left, right)])


class KeyedTable:
    """A table keyed on ``keys`` at ``path``; NULL is a key value like any other."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)

    def upsert(self, rows: DataFrame, batch_id: int, deletes: DataFrame | None = None) -> None:
        """Write one batch: ``rows`` (one per key), and the keys in ``deletes`` that ``rows`` lacks as deleted."""
        changes = rows.withColumn("_deleted", F.lit(False))
        if deletes is not None:
            kept = rows.select(*[F.col(k).alias(f"_k_{k}") for k in self.keys])
            gone = deletes.select(*self.keys).distinct()
            gone = gone.join(kept, _same([F.col(k) for k in self.keys], [F.col(f"_k_{k}") for k in self.keys]), "left_anti")
            changes = changes.unionByName(gone.withColumn("_deleted", F.lit(True)), allowMissingColumns=True)
        write_batch(changes, self.path, batch_id)

    def written(self, before: int | None = None) -> DataFrame:
        """The rows of all batches, or of those before a given one: one for each time that a key was written."""
        rows = self.spark.read.parquet(self.path)
        return rows if before is None else rows.where(F.col("batch") < before)

    def read(self, before: int | None = None) -> DataFrame:
        """The latest row of each key, or that of the batches before a given one."""
        rows = self.written(before)
        columns = [c for c in rows.columns if c not in ("batch", "_deleted")]
        rest = [c for c in columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct("_deleted", *rest), "batch").alias("_row"))
        return latest.select(*self.keys, "_row.*").where(~F.col("_deleted")).select(*columns)

    def become(self, result: DataFrame, batch_id: int, ignore: Sequence[str] = ("processing_time",)) -> None:
        """Write as one batch what makes the table equal ``result``: new and changed rows, and keys that are gone.

        Rows that differ in ``ignore`` alone stay as they were.  ``result`` is worked
        out once and kept while it is compared.
        """
        if batch_id == 0:
            return self.upsert(result, batch_id)
        result = result.persist()
        try:
            self._write_difference(result, batch_id, ignore)
        finally:
            result.unpersist()

    def _write_difference(self, result: DataFrame, batch_id: int, ignore: Sequence[str]) -> None:
        old = self.read(before=batch_id)
        compared = [c for c in result.columns if c not in ignore]
        known = old.select(*[F.col(c).alias(f"_o_{c}") for c in compared])
        changed = result.join(known, _same([result[c] for c in compared], [known[f"_o_{c}"] for c in compared]), "left_anti")
        present = result.select(*[F.col(k).alias(f"_k_{k}") for k in self.keys])
        gone = old.join(present, _same([old[k] for k in self.keys], [present[f"_k_{k}"] for k in self.keys]), "left_anti")
        self.upsert(changed, batch_id, deletes=gone)
