"""Topic logs: read from the earliest offset and append records, on Kafka or on files.

With ``bootstrap_servers`` these use Spark's Kafka source and sink (the connector jar must be
on the classpath). Without, a topic is a folder of parquet files holding the same message
columns (key, value, partition, offset), so the same jobs run on landed logs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "key BINARY, value BINARY, partition INT, offset BIGINT"


def read_topic(spark: SparkSession, topic: str, bootstrap_servers: str | None = None,
               root: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream of (key, value, partition, offset), from the earliest offset."""
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic).option("startingOffsets", "earliest"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load().select("key", "value", "partition", "offset")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(os.path.join(root, topic))


def as_messages(df: DataFrame, value: Column, key: Column | None = None,
                offset: Column | None = None) -> DataFrame:
    """Message rows of a table: key (UTF-8 text of the key column, or null), value bytes, and
    the given offset column (partition 0)."""
    return df.select(
        (F.encode(key.cast("string"), "UTF-8") if key is not None else F.lit(None).cast("binary"))
        .alias("key"),
        value.alias("value"), F.lit(0).alias("partition"),
        (offset if offset is not None else F.lit(None)).cast("bigint").alias("offset"))


def write_topic(messages: DataFrame, topic: str, checkpoint: str,
                bootstrap_servers: str | None = None, root: str | None = None,
                available_now: bool = False):
    """Append a stream of messages to a topic; returns the started streaming query.

    On files the exactly-once parquet sink is used; on Kafka, key and value are sent as is.
    ``available_now`` processes what is there and stops.
    """
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if bootstrap_servers:
        return (writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).start())
    return writer.format("parquet").start(os.path.join(root, topic))


def write_batch(messages: DataFrame, topic: str, root: str, batch_id: int) -> None:
    """Append one micro-batch of messages to a file topic. Written again, the batch takes its own place,
    so a stream that stops between two topics leaves no message twice."""
    messages.write.mode("overwrite").parquet(os.path.join(root, topic, f"batch={batch_id:010d}"))
