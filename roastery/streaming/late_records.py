"""Late records sent to a feed of their own while the drink feed streams in.

A record is judged by its own feed partition: its stream time is the largest time
among records at smaller offsets, wherever micro-batches were cut. Between
micro-batches one row per partition is kept, its largest time so far. What isn't
late is added to the windows in the same pass; each micro-batch writes its share of
every window, and readers add the shares up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roastery.functions.timecols import epoch_ms, floor_to
from roastery.operators.decoding import decode_drinks
from roastery.operators.lateness import HOPPING_GRACE_MS, grace_windows, with_stream_time
from roastery.operators.windows import HOP_ADVANCE_MS, HOP_SIZE_MS, TUMBLE_MS, round_half_up_2

LATE = "partition int, offset bigint, ts timestamp, key string, value string, stream_time timestamp, missed_tumbling int, missed_hopping int"
_CLOCKS = "partition int, latest bigint"
_SHARES = "kind string, window_start bigint, total_calories double, message_count bigint"


def judged_records(rows: DataFrame, clocks: DataFrame) -> DataFrame:
    """``rows`` (partition, offset, ts, ...) with ``ms``, ``stream_ms`` and how many windows of each kind they miss.

    ``clocks`` has the largest time of each partition before these rows.
    """
    # One row per partition: sent to all tasks, so that records with their payload are not shuffled a second time.
    timed = with_stream_time(rows).join(F.broadcast(clocks), "partition", "left").withColumn("stream_ms", F.greatest("stream_ms", "latest")).drop("latest")
    missed = lambda end, grace: F.coalesce((end <= F.col("stream_ms") - grace).cast("int"), F.lit(0))
    pane = floor_to(F.col("ms"), HOP_ADVANCE_MS)
    hops = [missed(pane - back + HOP_SIZE_MS, HOPPING_GRACE_MS) for back in range(0, HOP_SIZE_MS, HOP_ADVANCE_MS)]
    return timed.withColumns({"missed_tumbling": missed(floor_to(F.col("ms"), TUMBLE_MS) + TUMBLE_MS, 0), "missed_hopping": sum(hops[1:], hops[0])})


def late_records_query(stream: DataFrame, checkpoint: str, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Write late records of a drink feed under ``path``/late and the windows without them under ``path``/windows.

    Records of a partition must arrive in offset order, as a broker delivers them. A repeated micro-batch
    starts from the same clocks and replaces what it wrote.
    """
    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clocks = (spark.read.schema(_CLOCKS).parquet(f"{path}/clocks/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], _CLOCKS))
        rows = judged_records(decode_drinks(batch, ["partition", "offset", "ts", "key", "value"]), clocks).persist()
        write = lambda df, name: df.write.mode("overwrite").parquet(f"{path}/{name}/batch_id={batch_id}")
        write(rows.where("missed_tumbling + missed_hopping > 0").withColumn("stream_time", F.timestamp_millis("stream_ms"))
              .select(*[c.split()[0] for c in LATE.split(", ")]), "late")
        tumbling = rows.where("missed_tumbling = 0").groupBy(floor_to(F.col("ms"), TUMBLE_MS).alias("window_start")).agg(F.count("*").alias("message_count"))
        hopping = grace_windows(rows.where("calories IS NOT NULL"))
        write(tumbling.select(F.lit("tumbling").alias("kind"), "window_start", F.lit(None).cast("double").alias("total_calories"), "message_count")
              .unionByName(hopping.withColumn("kind", F.lit("hopping"))), "windows")
        now = batch.groupBy("partition").agg(F.max(epoch_ms("ts")).alias("latest"))
        write(clocks.unionByName(now).groupBy("partition").agg(F.max("latest").alias("latest")), "clocks")
        rows.unpersist()

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(judge)
                  .trigger(**(trigger or {"availableNow": True})).start())


def _windows(spark: SparkSession, path: str, kind: str, size_ms: int) -> DataFrame:
    shares = spark.read.schema(_SHARES).parquet(f"{path}/windows").where(F.col("kind") == kind)
    return shares.groupBy("window_start", (F.col("window_start") + size_ms).alias("window_end")).agg(
        F.sum("total_calories").alias("total_calories"), F.sum("message_count").alias("message_count"))


def tumbling_windows(spark: SparkSession, path: str) -> DataFrame:
    """Messages per tumbling window that were in time."""
    return _windows(spark, path, "tumbling", TUMBLE_MS).drop("total_calories")


def hopping_windows(spark: SparkSession, path: str) -> DataFrame:
    """Calorie sum, count and average per hopping window of the records that were in time for it."""
    return _windows(spark, path, "hopping", HOP_SIZE_MS).withColumns({
        "message_count": F.col("message_count").cast("int"),
        "avg_calories_per_drink": round_half_up_2(F.col("total_calories") / F.col("message_count"))})
