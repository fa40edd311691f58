"""Incremental, idempotent upserts of event batches into the keyed sinks.

Each batch (one slice of a backfill or of an incremental load) is merged
against the group survivors kept so far in a survivors table:

1. the survivors of the batch's (id, product, user) groups are compared with
   the survivors stored before this batch; a group *changes* when a batch row
   beats its stored survivor (earlier event time, NULL last, then earlier
   arrival) or when the group is new;
2. the changed survivors are merged into the survivors table;
3. per id, one changed survivor is written to the sink (keyed on the id): by
   default the one that changed last in arrival order, or the one with the
   later event time.

A batch always compares against the survivors as they stood *before* it and
overwrites what an earlier run of it wrote, so replaying a batch after a failure
reproduces the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickcredit.functions.rows import first_row, last_row
from clickcredit.operators import dedup
from clickcredit.sinks.keyed import KeyedTable


def event_tables(spark, path: str, kind: str) -> tuple[KeyedTable, KeyedTable]:
    """The (sink, survivors) tables of one event kind below ``path``; the latter holds keys and moments only."""
    id_col, _ = dedup.event_spec(kind)
    sink = KeyedTable(spark, f"{path}/sink", [id_col])
    survivors = KeyedTable(spark, f"{path}/survivors", [id_col, "product_id", "user_id"])
    return sink, survivors


def merge_event_batch(batch: DataFrame, kind: str, sink: KeyedTable, survivors: KeyedTable,
                      batch_id: int, clock, per_id_order: str = "arrival") -> None:
    """Apply one batch of landed event rows; batch ids start at 0."""
    id_col, cols = dedup.event_spec(kind)
    keys, moments = [id_col, "product_id", "user_id"], ["datetime_occured", "arrival_time", "topic_offset"]
    candidates = batch.where(F.col(id_col).isNotNull()).select(*cols, "arrival_time", "topic_offset", F.lit(True).alias("_fresh"))
    if batch_id > 0:
        # Of a stored survivor, its moments decide whether a new row beats it.  One
        # that was replaced is later than its successor, so it never wins.
        stored = survivors.written(before=batch_id).select(*keys, *moments, F.lit(False).alias("_fresh"))
        candidates = candidates.unionByName(stored, allowMissingColumns=True)
    # A stored survivor wins ties, so re-delivered rows never count as changes.
    # Dealt out by id, the rows move once for both picks, per group and per id.
    winners = first_row(candidates.repartition(id_col), keys, [*dedup.survivor_order(), "_fresh"])
    changed = winners.where(F.col("_fresh")).drop("_fresh").cache()
    try:
        if per_id_order == "arrival":
            per_id = last_row(changed, [id_col], ["arrival_time", "topic_offset"])
        else:
            per_id = last_row(changed, [id_col], ["datetime_occured", "arrival_time"])
        rows = dedup.sink_columns(per_id, kind, clock)
        survivors.upsert(changed.select(*keys, *moments), batch_id)
        sink.upsert(rows, batch_id)
    finally:
        changed.unpersist()
