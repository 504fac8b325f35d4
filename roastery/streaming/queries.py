"""Streaming queries over a drink or nutrition feed stream.

Each function takes a streaming DataFrame and output locations, starts one
query with its own checkpoint and returns the ``StreamingQuery``. Sinks are
exactly-once: file sinks commit through their metadata log, and update-mode
aggregates go through ``foreachBatch`` writes keyed by batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roastery.functions.timecols import epoch_ms, floor_to
from roastery.operators.decoding import decode_drinks
from roastery.operators.producer import COUNTERS, producer_counters, progress_since
from roastery.operators.results import results_console_report
from roastery.operators.routing import HIGH_CALORIE_DRINK, NO_MILK_CODE, high_calorie_routing, milk_type
from roastery.operators.routing import nutrition_split
from roastery.operators.windows import round_half_up_2
from roastery.sources.feed_log import append_batch
from roastery.sources.sinks import idempotent_batch_writer

MERGE_SESSIONS_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"

# Turns window rows into the records to write, for queries that publish to a feed.
Encode = Callable[[DataFrame], DataFrame] | None


def _start(df: DataFrame, checkpoint: str, path: str, mode: str = "append", fmt: str = "parquet",
           trigger: dict | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    w = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start(path)


def _start_batches(df: DataFrame, checkpoint: str, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Update-mode output written per micro-batch, replay-safe."""
    return (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(idempotent_batch_writer(path))
              .trigger(**(trigger or {"availableNow": True})).start())


def publish_query(records: DataFrame, checkpoint: str, path: str, mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Add streamed records (topic, partition, key, value, ts, ``place`` to order them by) to the feed log at ``path``."""
    def add(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        append_batch(kept, path, batch_id, "place")
        kept.unpersist()

    return (records.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(add)
                   .trigger(**(trigger or {"availableNow": True})).start())


def _as_records(totals: DataFrame) -> DataFrame:
    """Running totals as records of one partition, sent now."""
    return totals.select("topic", F.lit(0).alias("partition"), "key", "value", F.current_timestamp().alias("ts"), F.lit(0).alias("place"))


def publish_routed(stream: DataFrame, checkpoint: str, path: str, trigger: dict | None = None) -> StreamingQuery:
    """High-calorie records on the three milk feeds, in the partition and order they came in."""
    routed = high_calorie_routing(stream).withColumnsRenamed({"source_partition": "partition", "source_offset": "place"})
    return publish_query(routed, checkpoint, path, trigger=trigger)


def publish_high_calorie_count(stream: DataFrame, checkpoint: str, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Each update of the high-calorie count on its feed."""
    return publish_query(_as_records(high_calorie_counts(stream)), checkpoint, path, "update", trigger)


def publish_no_milk_sum(stream: DataFrame, checkpoint: str, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Each update of the no-milk calorie sum on its feed."""
    return publish_query(_as_records(no_milk_sums(stream)), checkpoint, path, "update", trigger)


REPORT_LINES = "topic string, partition int, offset bigint, line string"


def results_report_query(results: DataFrame, checkpoint: str, out: str, trigger: dict | None = None) -> StreamingQuery:
    """A report line for each followed record of a stream of result feeds, under ``out`` as text and as a table.

    Read progress is kept in the checkpoint, so each record is reported once, also after a restart.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch that is repeated after a failure replaces its own files.
        batch.write.mode("overwrite").parquet(f"{out}/lines/batch_id={batch_id}")
        batch.select("line").write.mode("overwrite").text(f"{out}/report/batch_id={batch_id}")

    return (results_console_report(results).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def high_calorie_counts(stream: DataFrame, threshold: int = HIGH_CALORIE_DRINK) -> DataFrame:
    """Running count of records above ``threshold`` as text for high_calorie_count."""
    d = decode_drinks(stream, []).where(F.col("calories") > threshold)
    agg = d.groupBy(F.lit("total").alias("key")).agg(F.count(F.lit(1)).alias("count"))
    return agg.select(F.lit("high_calorie_count").alias("topic"), "key", "count", F.col("count").cast("string").alias("value"))


def high_calorie_count_query(stream: DataFrame, checkpoint: str, path: str,
                             threshold: int = HIGH_CALORIE_DRINK, trigger: dict | None = None) -> StreamingQuery:
    """Running count of records above ``threshold``; each update emitted as text on high_calorie_count."""
    return _start_batches(high_calorie_counts(stream, threshold), checkpoint, path, trigger)


def no_milk_sums(stream: DataFrame) -> DataFrame:
    """Running 64-bit calorie sum of no-milk records as text for no_milk_calories_sum."""
    d = decode_drinks(stream, []).where((F.col("milk") == NO_MILK_CODE) & F.col("calories").isNotNull())
    agg = d.groupBy(F.lit("total").alias("key")).agg(F.sum(F.col("calories").cast("bigint")).alias("total_calories"))
    return agg.select(F.lit("no_milk_calories_sum").alias("topic"), "key", "total_calories", F.col("total_calories").cast("string").alias("value"))


def no_milk_sum_query(stream: DataFrame, checkpoint: str, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Running 64-bit calorie sum of no-milk records; updates emitted as text on no_milk_calories_sum."""
    return _start_batches(no_milk_sums(stream), checkpoint, path, trigger)


def milk_routing_query(stream: DataFrame, checkpoint: str, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Append high-calorie records to the three milk feeds (no watermark: nothing is dropped as late)."""
    return _start(high_calorie_routing(stream), checkpoint, path, partition_by=["topic"], trigger=trigger)


def tumbling_count_query(stream: DataFrame, checkpoint: str, path: str, size: str = "30 seconds",
                         delay: str = "0 seconds", trigger: dict | None = None, encode: Encode = None) -> StreamingQuery:
    """Messages per tumbling window with zero grace; each closed window emitted once."""
    agg = (stream.withWatermark("ts", delay).groupBy(F.window("ts", size).alias("w"))
                 .agg(F.count(F.lit(1)).alias("message_count")))
    out = agg.select(epoch_ms(F.col("w.start")).alias("window_start"), epoch_ms(F.col("w.end")).alias("window_end"),
                     "message_count")
    return _start(encode(out) if encode else out, checkpoint, path, trigger=trigger)


def hopping_avg_query(stream: DataFrame, checkpoint: str, path: str, size: str = "30 seconds",
                      advance: str = "10 seconds", grace: str = "5 seconds",
                      trigger: dict | None = None, encode: Encode = None) -> StreamingQuery:
    """Hopping calorie sum, count and average with a grace period; closed windows emitted once."""
    # Every record advances the watermark, also one that doesn't decode.
    d = decode_drinks(stream.withWatermark("ts", grace), ["ts"]).where(F.col("calories").isNotNull())
    agg = (d.groupBy(F.window("ts", size, advance).alias("w"))
            .agg(F.sum(F.col("calories").cast("double")).alias("total_calories"),
                 F.count(F.lit(1)).cast("int").alias("message_count")))
    out = agg.select(epoch_ms(F.col("w.start")).alias("window_start"), epoch_ms(F.col("w.end")).alias("window_end"),
                     "total_calories", "message_count",
                     round_half_up_2(F.col("total_calories") / F.col("message_count")).alias("avg_calories_per_drink"))
    return _start(encode(out) if encode else out, checkpoint, path, trigger=trigger)


def session_stats_query(stream: DataFrame, checkpoint: str, path: str, gap: str = "5 seconds",
                        delay: str = "0 seconds", trigger: dict | None = None, encode: Encode = None) -> StreamingQuery:
    """Per milk type sessions; late records may bridge and merge open sessions,
    records behind the watermark are dropped, and closed sessions are emitted once."""
    d = decode_drinks(stream.withWatermark("ts", delay), ["ts"]).where(F.col("milk").isNotNull() & F.col("calories").isNotNull())
    d = d.select(milk_type(F.col("milk")).alias("milk_type"), "ts", "calories")
    agg = (d.groupBy("milk_type", F.session_window("ts", gap).alias("s"))
            .agg(F.count(F.lit(1)).cast("int").alias("message_count"), F.min("calories").alias("min_calories"),
                 F.max("calories").alias("max_calories"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    out = agg.select("milk_type", epoch_ms(F.col("first_ts")).alias("session_start"),
                     epoch_ms(F.col("last_ts")).alias("session_end"),
                     (epoch_ms(F.col("last_ts")) - epoch_ms(F.col("first_ts"))).alias("session_duration_ms"),
                     "message_count", "min_calories", "max_calories")
    # Sessions are merged before the shuffle, so no task gets all records of a milk type. A query keeps the
    # settings it was started with, so the session's own is put back.
    conf = stream.sparkSession.conf
    before = conf.get(MERGE_SESSIONS_EARLY)
    conf.set(MERGE_SESSIONS_EARLY, "true")
    try:
        return _start(encode(out) if encode else out, checkpoint, path, trigger=trigger)
    finally:
        conf.set(MERGE_SESSIONS_EARLY, before)


def nutrition_join_query(high_stream: DataFrame, low_stream: DataFrame, checkpoint: str, path: str,
                         interval_ms: int = 300_000, grace: str = "1430 minutes",
                         trigger: dict | None = None) -> StreamingQuery:
    """Stream-stream interval join of high and low readings of one product.

    Both sides are watermarked with ``grace``, which bounds the join state:
    partners later than that behind the largest time seen are no longer matched.
    As in the batch join, a time bucket is part of the key, so a hot product's
    readings are spread over tasks; a high reading stands in three buckets.
    """
    h = nutrition_split(high_stream).where("high AND key IS NOT NULL").select(
        F.col("partition").alias("high_partition"), F.col("offset").alias("high_offset"),
        F.col("key").alias("h_key"), F.col("ts").alias("h_ts"), F.col("calories").alias("high_calorie_value"),
        F.col("product_name").alias("high_calorie_product")).withWatermark("h_ts", grace)
    lo = nutrition_split(low_stream).where("NOT high AND key IS NOT NULL").select(
        F.col("partition").alias("low_partition"), F.col("offset").alias("low_offset"),
        F.col("key").alias("l_key"), F.col("ts").alias("l_ts"), F.col("calories").alias("low_calorie_value"),
        F.col("product_name").alias("low_calorie_product")).withWatermark("l_ts", grace)
    cond = F.expr(f"h_key = l_key AND l_ts >= h_ts - INTERVAL {interval_ms} MILLISECONDS "
                  f"AND l_ts <= h_ts + INTERVAL {interval_ms} MILLISECONDS")
    bucket = F.floor(epoch_ms("h_ts") / interval_ms)
    h = h.withColumn("h_bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1)))
    lo = lo.withColumn("l_bucket", F.floor(epoch_ms("l_ts") / interval_ms))
    j = h.join(lo, cond & (F.col("h_bucket") == F.col("l_bucket")), "inner")
    value = F.when(F.col("high_calorie_product").isNotNull() & F.col("low_calorie_product").isNotNull(),
                   F.to_json(F.struct("high_calorie_product", "high_calorie_value", "low_calorie_product",
                                      "low_calorie_value"), {"ignoreNullFields": "false"}))
    out = j.select("high_partition", "high_offset", "low_partition", "low_offset",
                   F.lit("joined-nutrition-info").alias("topic"), F.col("h_key").alias("key"),
                   F.greatest("h_ts", "l_ts").alias("ts"), "high_calorie_value", "low_calorie_value",
                   value.alias("value"))
    return _start(out, checkpoint, path, trigger=trigger)


def decoded_stage_query(stream: DataFrame, checkpoint: str, path: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Every feed row with its decoded drink columns, into a Parquet folder
    (exactly-once file sink). Queries reading that folder as a stream skip
    JSON parsing, so an application running several queries parses once."""
    return _start(decode_drinks(stream), checkpoint, path, trigger=trigger)


def staging_query(stream: DataFrame, checkpoint: str, table_path: str, quarantine_path: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Decoded rows into a table partitioned by event hour; rows whose value is
    not a JSON object into a quarantine table.

    Each micro-batch is decoded once for both tables and has its own folder in
    each, so a repeated one replaces what it wrote before."""
    def store(batch: DataFrame, batch_id: int) -> None:
        d = decode_drinks(batch, ["partition", "offset", "ts", "key", "producer", "value"]).persist()
        good = d.where("is_object").select(
            F.timestamp_millis(floor_to(epoch_ms("ts"), 3_600_000)).alias("hour"), "partition", "offset", "ts", "key", "producer",
            "product_name", "size", "milk", "whip", "serv_size_m_l", "calories")
        good.write.mode("overwrite").partitionBy("hour").parquet(f"{table_path}/batch_id={batch_id}")
        bad = d.where("NOT is_object").select("partition", "offset", "ts", "key", "producer", "value")
        idempotent_batch_writer(quarantine_path)(bad, batch_id)
        d.unpersist()

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
                  .trigger(**(trigger or {"availableNow": True})).start())


def producer_progress_query(stream: DataFrame, checkpoint: str, path: str, counters_path: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Producer progress reports as the feed streams in. (A final report needs the
    end of input, which an unbounded stream does not have; the batch job provides it.)

    What is kept between micro-batches is one row of counters per producer, in
    a folder for each micro-batch; the next one reads it, and a repeated one
    starts from the same counters. A producer's messages are numbered in
    blocks of time, so no task has to hold all of them."""
    def advance(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = (spark.read.schema(COUNTERS).parquet(f"{counters_path}/batch_id={batch_id - 1}") if batch_id
                  else spark.createDataFrame([], COUNTERS))
        idempotent_batch_writer(path)(progress_since(batch, before), batch_id)
        idempotent_batch_writer(counters_path)(producer_counters(batch, before), batch_id)

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(advance)
                  .trigger(**(trigger or {"availableNow": True})).start())
