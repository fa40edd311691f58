"""Lands topics: every well-formed message is appended once to the log that the batch jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from clickcredit.sinks.keyed import write_batch
from clickcredit.sources import wire
from clickcredit.streaming.jobs import start

PLACE = ["topic_partition", "topic_offset"]


def land_topics_query(envelopes: DataFrame, logs: dict[str, str], quarantine: str, checkpoint: str,
                      trigger: dict | None = None, name: str = "land_topics") -> StreamingQuery:
    """Append each message that is not landed yet to its topic's log.

    ``logs`` names the folder of each topic's log; a log is a table partitioned by
    ``batch``, where what was landed by other means has a negative number.
    Malformed messages go to ``quarantine`` with their raw bytes.  A micro-batch
    that runs again overwrites its own files, and a message that is read again, in
    whatever micro-batch, is known by its partition and offset.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        # Kept for the micro-batch: its first offset, the log and the quarantine all read the decoded messages.
        messages = {topic: wire.decode_messages(batch, topic).dropDuplicates(PLACE).persist() for topic in logs}
        try:
            for topic, log in logs.items():
                landed = _landed_before(messages[topic], log, batch_id)
                events = wire.landed(messages[topic])
                write_batch(events.join(landed, PLACE, "left_anti").select(*events.columns), log, batch_id)
            rejected = [decoded.where("malformed").select(
                F.lit(topic).alias("topic"), *PLACE, "arrival_time", "message_key", "message_value")
                for topic, decoded in messages.items()]
            write_batch(reduce(DataFrame.unionByName, rejected), quarantine, batch_id)
        finally:
            for decoded in messages.values():
                decoded.unpersist()

    return start(envelopes.writeStream.foreachBatch(land), name, checkpoint, trigger)


def _landed_before(decoded: DataFrame, log: str, batch_id: int) -> DataFrame:
    """Places in the log that this micro-batch may hold too.

    Offsets only grow, so the statistics of the log's files rule out all that lie
    before the micro-batch's first offset.
    """
    first = decoded.agg(F.min("topic_offset")).first()[0]
    rows = decoded.sparkSession.read.parquet(log).where(F.col("batch") < batch_id)
    return rows.where(F.col("topic_offset") >= F.lit(first)).select(*PLACE)
