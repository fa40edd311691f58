"""Publish events as keyed wire messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickcredit.sources.wire import encode_events


def publish_events(df: DataFrame, topic: str, servers: str | None = None,
                   folder: str | None = None) -> DataFrame:
    """Write each row as a UTF-8 JSON message keyed by its user id.

    With broker ``servers`` the messages go to the Kafka topic; otherwise they
    are appended as envelope files to ``folder``, the layout
    ``streaming.sources.topic_source`` replays.  Returns the messages written.
    """
    messages = encode_events(df, topic)
    if servers:
        (messages.select(F.col("message_key").alias("key"), F.col("message_value").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    elif folder:
        messages.write.mode("append").parquet(folder)
    else:
        raise ValueError("either servers or folder is required")
    return messages
