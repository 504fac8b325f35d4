"""A final report for each run of a producer, once it has fallen silent.

A run is a stretch of messages without a gap longer than a limit. Each
micro-batch adds its messages to the runs known so far, whatever their order, so
a late message can lengthen a run or join two. What is kept is one row for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roastery.functions.timecols import epoch_ms

SILENCE_MS = 30_000
RUNS = "producer string, first_ms bigint, last_ms bigint, messages bigint, bytes bigint"


def joined_runs(parts: DataFrame, silence_ms: int) -> DataFrame:
    """Parts of runs (rows of ``RUNS``) with those of a producer joined that are at most ``silence_ms`` apart.

    Parts sum up ``silence_ms`` of time or more, so a producer has few of them.
    """
    before = Window.partitionBy("producer").orderBy("first_ms", "last_ms")
    reached = F.max("last_ms").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("first_ms") - reached > silence_ms), F.col("first_ms"))
    marked = parts.withColumn("begins", begins).withColumn("run", F.max("begins").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("producer", "run").agg(F.max("last_ms").alias("last_ms"), F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes")) \
        .withColumnRenamed("run", "first_ms")


def producer_runs_query(stream: DataFrame, checkpoint: str, path: str, silence_ms: int = SILENCE_MS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the runs of all producers of a feed under ``path``; read them with ``run_reports``.

    With a ``trigger`` the query keeps running, and a clock wakes it every second, so a run is reported
    as soon as its producer has been silent long enough, also when no message comes from anyone.
    """
    spark = stream.sparkSession
    messages = stream.select("producer", "ts", F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("size"), F.lit(True).alias("sent"))
    if trigger:
        ticks = spark.readStream.format("rate").load()
        messages = messages.unionByName(ticks.select(F.lit(None).cast("string").alias("producer"), F.col("timestamp").alias("ts"),
                                                     F.lit(0).cast("bigint").alias("size"), F.lit(False).alias("sent")))

    def advance(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = (session.read.schema(RUNS).parquet(f"{path}/batch_id={batch_id - 1}") if batch_id else session.createDataFrame([], RUNS))
        parts = batch.where("sent").groupBy("producer", F.floor(epoch_ms("ts") / silence_ms)).agg(
            F.min(epoch_ms("ts")).alias("first_ms"), F.max(epoch_ms("ts")).alias("last_ms"), F.count("*").alias("messages"), F.sum("size").alias("bytes"))
        runs = joined_runs(known.unionByName(parts.select(*known.columns)), silence_ms)
        runs.withColumn("ended", F.col("last_ms") + silence_ms < epoch_ms(F.current_timestamp())).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(advance)
                    .trigger(**(trigger or {"availableNow": True})).start())


def run_reports(spark: SparkSession, path: str) -> DataFrame:
    """One row for each run that has ended: its bounds, messages, value bytes and rate (null if it took no time)."""
    stored = spark.read.schema(f"{RUNS}, ended boolean, batch_id bigint").parquet(path)
    newest = stored.agg(F.max("batch_id")).first()[0]
    seconds = (F.col("last_ms") - F.col("first_ms")) / 1000
    return stored.where((F.col("batch_id") == newest) & F.col("ended")).select(
        "producer", F.timestamp_millis("first_ms").alias("run_start"), F.timestamp_millis("last_ms").alias("run_end"),
        F.col("messages").alias("total_messages"), F.col("bytes").alias("total_bytes"),
        F.when(seconds > 0, F.col("messages") / seconds).alias("messages_per_second"))
