"""How the operators hand intermediate tables from one step to the next."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.session import ensure_checkpointing

Batch = TypeVar("Batch")

#: Most ids that are sent to every task; a longer list is joined by a shuffle.
MAX_SENT_IDS = 1_000_000


def saved(frame: DataFrame) -> DataFrame:
    """Compute once and cut the lineage, in the checkpoint folder that all executors share."""
    ensure_checkpointing(frame.sparkSession)
    return frame.checkpoint()


def splittable(totals: DataFrame) -> DataFrame:
    """Totals per key, dealt out evenly before they are joined to the rows they were made from.

    Otherwise the join would take over the partitioning of the aggregation, and
    Spark splits a hot key only where it shuffles both sides for the join.
    """
    return totals.hint("rebalance")


def sent_if_few(ids: DataFrame) -> DataFrame:
    """A saved table of ids to filter large rows by: sent to every task if it is short enough."""
    return F.broadcast(ids) if ids.count() <= MAX_SENT_IDS else ids


def small_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand texts to Python a few megabytes at a time, whatever their length.

    By default a batch ends after thousands of rows, which Spark and the Python
    workers each hold several times over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def freeing(batches: Iterator[Batch]) -> Iterator[Batch]:
    """The batches of a task; after the last one, memory that its Python worker has freed goes back to the system.

    Workers live on from stage to stage, and the C library otherwise keeps for
    each what its largest task so far has needed.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)
