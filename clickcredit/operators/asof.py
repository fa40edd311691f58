"""Forward as-of lookup: for each probe, the first target at or after its time.

Spark has no as-of join.  The usual substitutes either pair every probe with
every target of its key (quadratic when one key is hot) or run a window per
key (one task per key).  Here probes and targets of all keys are put in one
order -- key, time, probes before targets at equal times (so the bound is
inclusive), then the targets' tie-breakers -- and range-partitioned on it.
The sampled range bounds split a hot key across tasks.  Each partition is
scanned once, from late to early and batch by batch (``mapInArrow``): a
probe's answer is the target of its key seen last.  Where a key continues from
one partition into the next, the scan starts with the nearest target on the
other side, computed beforehand from one summary row per (partition, key) and
attached to each partition through a broadcast join that keeps the partitioning.

The range-partitioned rows are checkpointed once, so the summary and the
scan see identical partitions; this needs the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from clickcredit.session import ensure_checkpointing


def next_at_or_after(probes: DataFrame, targets: DataFrame, keys: Sequence[str],
                     order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Attach to each probe the first target of its key with ``_t >= probe._t``.

    ``probes`` and ``targets`` both carry ``keys`` (non-NULL) and ``_t`` (BIGINT,
    e.g. epoch microseconds).  Targets are ordered by ``_t`` then ``order``
    (ascending, NULLs last).  Every other probe column is kept; every other
    target column is added under its own name (NULL when no target follows).
    Names of probe and target payload columns must differ.
    """
    keys, order = list(keys), list(order)
    spark = probes.sparkSession
    ensure_checkpointing(spark)
    probe_cols = [c for c in probes.columns if c not in keys and c != "_t"]
    target_cols = [c for c in targets.columns if c not in keys and c != "_t"]
    p_types = {f.name: f.dataType for f in probes.schema.fields}
    t_types = {f.name: f.dataType for f in targets.schema.fields}

    def typed_null(name, types):
        return F.lit(None).cast(types[name]).alias(name)

    side_p = probes.select(*keys, "_t", F.lit(0).alias("_kind"),
                           *[F.col(c) for c in probe_cols],
                           *[typed_null(c, t_types) for c in target_cols])
    side_t = targets.select(*keys, "_t", F.lit(1).alias("_kind"),
                            *[typed_null(c, p_types) for c in probe_cols],
                            *[F.col(c) for c in target_cols])
    sort = ([F.col(k).desc() for k in keys] + [F.col("_t").desc(), F.col("_kind").desc()]
            + [F.col(c).desc_nulls_first() for c in order])
    both = side_p.unionByName(side_t)
    # Without an explicit count, adaptive execution may coalesce the range
    # partitions; it merges neighbours only, so the key order is kept.
    ranged = both.repartitionByRange(partitions, *sort) if partitions else both.repartitionByRange(*sort)
    rows = (ranged.sortWithinPartitions(*sort)
            .checkpoint(eager=True)
            .withColumn("_pid", F.spark_partition_id()))

    # First target of each key in each partition, and the first key of each partition.
    nulls_last = [F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(f"_o{i}")
                  for i, c in enumerate(order)]
    first = F.min(F.struct(F.col("_t"), *nulls_last, F.struct(*target_cols).alias("_row")))
    summary = rows.where(F.col("_kind") == 1).groupBy("_pid", *keys).agg(first.alias("_first"))
    last_key = rows.groupBy("_pid").agg(F.max(F.struct(*keys)).alias("_last"))
    later = summary.select(F.col("_pid").alias("_later_pid"), F.struct(*keys).alias("_k"), "_first")
    carry = (last_key.join(later, (last_key["_last"] == later["_k"])
                           & (later["_later_pid"] < last_key["_pid"]), "inner")
             .groupBy("_pid", "_last").agg(F.min("_first").alias("_carry")))
    carry = carry.select(
        "_pid", *[F.col(f"_last.{k}").alias(f"_carry_key_{k}") for k in keys],
        F.col("_carry._t").alias("_carry_t"),
        *[F.col(f"_carry._row.{c}").alias(f"_carry_{c}") for c in target_cols])
    # ``carry`` has at most one row per partition (bounded by the partition count); a
    # broadcast join streams the partitions as they are, keeping partitioning
    # and order.
    rows = rows.join(F.broadcast(carry), "_pid", "left")

    # Every column may hold NULL here: the other side's columns are empty in each row.
    fields = [(k, p_types[k]) for k in keys] + [("_t", T.LongType())] + [(c, p_types[c]) for c in probe_cols]
    fields += [("_target_t", T.LongType())] + [(c, t_types[c]) for c in target_cols]
    schema = T.StructType([T.StructField(name, kind) for name, kind in fields])

    def scan(batches):
        """One partition from its last row to its first: the target last seen is a
        probe's answer if it has the probe's key.  Only that target is kept
        from batch to batch, and no value leaves Arrow but positions."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        columns, held = keys + ["_kind", "_t"] + target_cols, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            known = rows.select(columns)
            if held is None:
                # A target of the partition's first key that lies in another partition.
                first = rows.slice(0, 1)
                held = pa.table([*(first.column(f"_carry_key_{k}") for k in keys), pa.array([1], pa.int32()),
                                 first.column("_carry_t"), *(first.column(f"_carry_{c}") for c in target_cols)],
                                schema=known.schema)
            known = pa.concat_tables([held, known])
            is_target = known.column("_kind").to_numpy() == 1
            latest = np.maximum.accumulate(np.where(is_target, np.arange(len(is_target)), 0))
            probes = np.flatnonzero(~is_target)
            answers = latest[probes]
            same = np.ones(len(probes), dtype=bool)
            for k in keys:
                equal = pc.equal(known.column(k).take(pa.array(probes)), known.column(k).take(pa.array(answers)))
                same &= pc.fill_null(equal, False).to_numpy()
            found = known.select(["_t"] + target_cols).take(pa.array(answers, mask=~same))
            asked = rows.select(keys + ["_t"] + probe_cols).take(pa.array(probes - 1))
            held = known.slice(int(latest[-1]), 1)
            out = [*(asked.column(c) for c in keys + ["_t"] + probe_cols),
                   *(found.column(c) for c in ["_t"] + target_cols)]
            names = keys + ["_t"] + probe_cols + ["_target_t"] + target_cols
            yield from pa.table(out, names=names).to_batches()

    return rows.mapInArrow(scan, schema)
