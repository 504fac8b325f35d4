"""Broker transport: the same feed envelope over Spark's Kafka source and sink.

Kafka records arrive as ``(key binary, value binary, topic, partition,
offset, timestamp, ...)``; ``kafka_envelope`` maps them to the envelope every
operator reads. Resuming a consumer group becomes a ``startingOffsets``
document built from the group's latest commits. The Kafka connector package
must be on the classpath to read or write; the mapping itself is plain Spark.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators.audit import resume_offsets


def kafka_envelope(records: DataFrame) -> DataFrame:
    """Kafka source rows as feed envelope rows (UTF-8 key and value text)."""
    return records.select("topic", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"), "partition", "offset",
                          F.col("timestamp").alias("ts"))


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topics`` (comma-separated) as a stream of envelope rows."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return kafka_envelope(reader.load())


def starting_offsets(group_offsets: DataFrame, group: str, topic: str,
                     partitions: list[int] | None = None) -> str:
    """``startingOffsets`` JSON resuming ``group`` on ``topic`` from its latest commits.

    One row per committed partition is collected (bounded by the topic's
    partition count). Every partition in ``partitions`` that the group never
    committed starts at the earliest offset (``-2``), since Spark needs an
    offset for each partition once any is given.
    """
    rows = resume_offsets(group_offsets, group, topic).collect()
    offsets = {str(p): -2 for p in (partitions or [])}
    offsets.update({str(r["partition"]): int(r["resume_offset"]) for r in rows})
    return json.dumps({topic: offsets})


def write_kafka(records: DataFrame, bootstrap_servers: str, checkpoint: str | None = None):
    """Append records with ``topic``, ``key`` and ``value`` columns to their topics.

    A batch DataFrame is written once; a streaming one starts a query with the
    given checkpoint and returns it.
    """
    out = records.select("topic", F.col("key").cast("string"), F.col("value").cast("string"))
    if out.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    return None
