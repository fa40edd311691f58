"""Event-time watermarks replayed over landed logs.

A streaming job that tolerates ``delay`` of disorder keeps a watermark equal to
the largest event time seen so far minus ``delay``; a row whose event time is
at or behind the watermark set by earlier arrivals is dropped by a streaming
join.  Replaying that here needs, per row, the maximum event time over all
rows that arrived strictly before it: a running maximum over the whole stream
in arrival order.

A window over the whole stream would run in one task, and a window per
arrival minute would put a burst minute in one task.  Instead the rows are
range-partitioned on the arrival order itself (the partitioner samples the
keys, so a burst is split across partitions by partition and offset), each
partition computes its running maximum with a vectorised ``cummax``
(``mapInArrow``), and the maximum of all earlier partitions comes from a
prefix maximum over one row per partition.  The range-partitioned rows are
checkpointed once so that both passes see the same partitions; this needs
the session's checkpoint folder (``spark.checkpoint.dir``).  The row's watermark is the
larger of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql import types as T

from clickcredit.functions.time import floor_time, shift_seconds, whole_millis_between
from clickcredit.session import ensure_checkpointing

ARRIVAL_ORDER = ["arrival_time", "topic_partition", "topic_offset"]


def stream_events(clicks: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Both landed logs as one table tagged with ``stream``."""
    cols = ["topic_partition", "topic_offset", "datetime_occured", "arrival_time"]
    return (clicks.select(F.lit("clicks").alias("stream"), *cols)
            .unionByName(checkouts.select(F.lit("checkouts").alias("stream"), *cols)))


def with_watermark(events: DataFrame, delay_seconds: int = 10, partitions: int | None = None) -> DataFrame:
    """Add ``watermark`` (from strictly earlier arrivals) and ``late`` to each row.

    Rows with NULL event time are skipped.  ``events`` needs ``stream`` and the
    arrival-order columns.  ``partitions`` defaults to the session's shuffle
    partition count, which adaptive execution may coalesce.
    """
    def running_max_before(batches):
        """Per partition (rows sorted by stream, then arrival order): the largest
        event time (epoch microseconds) of the strictly earlier rows of the same
        stream in the partition, NULL when there is none.  Only the stream and the
        number leave Arrow, so any timestamp passes through unchanged.
        """
        import numpy as np
        import pandas as pd
        import pyarrow as pa

        none = np.iinfo(np.int64).min
        carry: dict = {}
        for batch in batches:
            stream = batch.column("stream").to_pandas()
            event = pd.Series(batch.column("_event_us").to_numpy())
            upto = event.groupby(stream, sort=False).cummax()
            before = upto.groupby(stream, sort=False).shift(1, fill_value=none).to_numpy()
            before = np.maximum(before, stream.map(lambda k: carry.get(k, none)).to_numpy(dtype=np.int64))
            for key, last in upto.groupby(stream, sort=False).last().items():
                carry[key] = max(carry.get(key, none), last)
            yield batch.append_column("_inside_us", pa.array(before, mask=before == none))

    spark = events.sparkSession
    ensure_checkpointing(spark)
    keys = ["stream", *ARRIVAL_ORDER]
    ev = (events.where(F.col("datetime_occured").isNotNull())
          .withColumn("_event_us", F.unix_micros("datetime_occured")))
    # A reliable checkpoint (in the session's checkpoint folder) fixes the
    # range partitions once: the Python pass and the per-partition maxima below
    # then read the very same partitions, and the lineage is cut.
    spread_rows = ev.repartitionByRange(partitions, *keys) if partitions else ev.repartitionByRange(*keys)
    ranged = spread_rows.sortWithinPartitions(*keys).checkpoint(eager=True)
    # The number of the stored partition; it stays with the rows if a caller
    # coalesces or unions the result.
    ranged = ranged.withColumn("_pid", F.spark_partition_id())
    schema = T.StructType(ranged.schema.fields + [T.StructField("_inside_us", T.LongType())])
    scanned = (ranged.mapInArrow(running_max_before, schema)
               .withColumn("_inside", F.timestamp_micros("_inside_us"))
               .drop("_event_us", "_inside_us"))
    per_part = (ranged.groupBy("stream", "_pid").agg(F.max("datetime_occured").alias("_pmax")))
    before = Window.partitionBy("stream").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_part.select("stream", "_pid", F.max("_pmax").over(before).alias("_before"))
    # One row per stream and partition.
    joined = scanned.join(F.broadcast(prefix), ["stream", "_pid"], "inner")
    seen = F.greatest(F.col("_before"), F.col("_inside"))
    marked = joined.withColumn("watermark", shift_seconds(seen, -delay_seconds))
    late = F.coalesce(F.col("datetime_occured") <= F.col("watermark"), F.lit(False))
    return marked.withColumn("late", late).drop("_pid", "_before", "_inside")


def late_events(events: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """Rows at or behind the watermark, with how far behind (whole milliseconds)."""
    marked = with_watermark(events, delay_seconds).where(F.col("late"))
    return marked.select(
        "stream", "topic_partition", "topic_offset", "datetime_occured", "arrival_time",
        "watermark", whole_millis_between("watermark", "datetime_occured").alias("behind_ms"))


def late_event_counts(events: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """Per stream and hour of arrival: arrivals, late rows, largest lag behind."""
    marked = with_watermark(events, delay_seconds)
    behind = F.when(F.col("late"), whole_millis_between("watermark", "datetime_occured"))
    return (marked.groupBy("stream", floor_time("arrival_time", 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("arrivals"),
                 F.count(F.when(F.col("late"), 1)).alias("late"),
                 F.max(behind).alias("max_behind_ms")))


def watermark_progress(events: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """Per stream and minute of arrival: arrivals, the watermark at the minute's
    end, and the late rows of the minute."""
    minute = floor_time("arrival_time", 60)
    per_minute = events.groupBy("stream", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.max("datetime_occured").alias("_mmax"))
    upto = Window.partitionBy("stream").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    per_minute = per_minute.withColumn(
        "watermark", shift_seconds(F.max("_mmax").over(upto), -delay_seconds))
    late = (with_watermark(events, delay_seconds).where(F.col("late"))
            .groupBy("stream", floor_time("arrival_time", 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("late")))
    return (per_minute.join(late, ["stream", "minute"], "left")
            .select("stream", "minute", "arrivals", "watermark",
                    F.coalesce("late", F.lit(0)).cast("long").alias("late")))
