"""Streaming applications over the feed tables.

Each function streams a feed table (existing files first, new files as they
land) with a checkpoint under the session's checkpoint root, runs until the
available input is processed, and returns what its sinks hold, read back as a
batch DataFrame.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roastery.operators import producer
from roastery.operators.decoding import decode_drinks
from roastery.operators.results import REPLACING_TOPICS, result_totals
from roastery.plans import jobs
from roastery.session import job_dir
from roastery.sources import feed_log, feeds, sinks
from roastery.streaming import queries as Q
from roastery.streaming.keyed_table import current_records, keyed_table_query
from roastery.streaming.late_records import LATE, late_records_query
from roastery.streaming.live_windows import current_results, live_windows_query
from roastery.streaming.producer_runs import producer_runs_query, run_reports

DEFAULT_PRODUCER_ID = "drink-producer"
# Files of a feed that one micro-batch takes in, where the order of records doesn't matter.
BATCH_BYTES = 16 << 30


def _drink_stream(spark: SparkSession, folder: str, batch_bytes: int | None = None) -> DataFrame:
    return feeds.read_table_stream(spark, folder, feeds.DRINK_FEED, feeds.DRINK_FEED_SCHEMA, batch_bytes)


def _growing_drink_feed(spark: SparkSession, folder: str, out: str, slices: int,
                        columns: tuple[str, ...] = tuple(feeds.DRINK_FEED_SCHEMA.names)) -> Iterator[DataFrame]:
    """The drink feed as a stream that is longer by one of ``slices`` offset ranges each time.

    A query that runs on each in turn reads the feed in offset order, a range as a micro-batch, whatever
    files it comes in. Ranges that an earlier run with the same ``out`` has landed stay as they are.
    One range is the feed itself, with any files that arrive later. Ranges hold only ``columns``.
    """
    if slices == 1:
        yield _drink_stream(spark, folder).select(*columns)
        return
    sliced = feeds.cut_slices(feeds.read_drink_feed(spark, folder), slices)
    for i in range(slices):
        landed = f"{out}/landed/range={i}"
        if not feed_log.is_written(spark, landed):
            sliced.where(F.col("_slice") == i).select(*columns).write.mode("overwrite").parquet(landed)
        yield feeds.read_feed_stream(spark, f"{out}/landed", feeds.DRINK_FEED_SCHEMA).select(*columns)


def _nutrition_stream(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_table_stream(spark, folder, feeds.NUTRITION_FEED, feeds.NUTRITION_FEED_SCHEMA)


def _run(*qs) -> None:
    for q in qs:
        q.awaitTermination()


def drink_feed_stage(spark: SparkSession, folder: str, out_dir: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stage the drink feed into a decoded table partitioned by event hour,
    quarantining records whose value is not a JSON object."""
    out = out_dir or job_dir(spark, "drink-stage")
    _run(Q.staging_query(_drink_stream(spark, folder, batch_bytes), f"{out}/checkpoint", f"{out}/staged", f"{out}/quarantine"))
    return _read_or_empty(spark, f"{out}/staged/batch_id=*",
                          "hour timestamp, partition int, offset bigint, ts timestamp, key string, producer string, "
                          "product_name string, size string, milk int, whip int, serv_size_m_l int, calories int")


def high_calorie_count_stream(spark: SparkSession, folder: str, out_dir: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The high-calorie count kept up to date over the streamed feed; the final value."""
    out = out_dir or job_dir(spark, "high-calorie-count")
    _run(Q.high_calorie_count_query(_drink_stream(spark, folder, batch_bytes), f"{out}/checkpoint", f"{out}/updates"))
    return _final(spark, f"{out}/updates", "key, count bigint")


def no_milk_sum_stream(spark: SparkSession, folder: str, out_dir: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The no-milk calorie sum kept up to date over the streamed feed; the final value."""
    out = out_dir or job_dir(spark, "no-milk-sum")
    _run(Q.no_milk_sum_query(_drink_stream(spark, folder, batch_bytes), f"{out}/checkpoint", f"{out}/updates"))
    return _final(spark, f"{out}/updates", "key, total_calories bigint")


def _final(spark: SparkSession, path: str, cols: str) -> DataFrame:
    names = [c.split()[0] for c in cols.split(", ")]
    try:
        latest = sinks.latest_per_key(spark, path, ["key"])
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], cols.replace("key,", "key string,"))
        raise
    return latest.select(*names)


def milk_routing_stream(spark: SparkSession, folder: str, out_dir: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """High-calorie records appended to the three milk feeds as the feed streams in."""
    out = out_dir or job_dir(spark, "milk-routing-stream")
    _run(Q.milk_routing_query(_drink_stream(spark, folder, batch_bytes), f"{out}/checkpoint", f"{out}/feeds"))
    return _read_or_empty(spark, f"{out}/feeds", "topic string, key string, value string, source_partition int, "
                          "source_offset bigint, ts timestamp")


def running_totals_restart(spark: SparkSession, folder: str, out_dir: str | None = None,
                           slices: int = 4, stop_after: int = 2) -> DataFrame:
    """Both running totals, stopped part-way and restarted on the same checkpoint.

    The first ``stop_after`` of ``slices`` offset ranges land, the two queries
    run and stop; the rest land and the queries restart on the same checkpoints. Each micro-batch is written to
    its own folder, so a replayed batch overwrites rather than double counts.
    """
    out = out_dir or job_dir(spark, "totals-restart")
    feed = feeds.read_drink_feed(spark, folder)
    source = f"{out}/source"
    for landing in (F.col("_slice") < stop_after, F.col("_slice") >= stop_after):
        feeds.cut_slices(feed, slices).where(landing).drop("_slice").write.mode("append").parquet(source)
        stream = feeds.read_feed_stream(spark, source, feeds.DRINK_FEED_SCHEMA)
        _run(Q.high_calorie_count_query(stream, f"{out}/checkpoint/count", f"{out}/count"),
             Q.no_milk_sum_query(stream, f"{out}/checkpoint/sum", f"{out}/sum"))
    count = _final(spark, f"{out}/count", "key, count bigint").select(
        F.lit("high_calorie_count").alias("topic"), F.col("count").alias("value"))
    total = _final(spark, f"{out}/sum", "key, total_calories bigint").select(
        F.lit("no_milk_calories_sum").alias("topic"), F.col("total_calories").alias("value"))
    return count.unionByName(total)


def nutrition_join_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The five-minute high/low join over the streamed nutrition feed, with
    join state held for late partners and kept in the checkpoint."""
    out = out_dir or job_dir(spark, "nutrition-join-stream")
    _run(Q.nutrition_join_query(_nutrition_stream(spark, folder), _nutrition_stream(spark, folder),
                                f"{out}/checkpoint", f"{out}/joined"))
    return _read_or_empty(spark, f"{out}/joined", "high_partition int, high_offset bigint, low_partition int, low_offset bigint, "
                          "key string, ts timestamp, high_calorie_value int, low_calorie_value int")


def tumbling_count_stream(spark: SparkSession, folder: str, out_dir: str | None = None, slices: int = 1) -> DataFrame:
    """30-second message counts over the streamed feed, zero grace; closed windows.

    The feed is read in ``slices`` offset ranges, each a micro-batch; records behind the time of earlier ones are late."""
    out = out_dir or job_dir(spark, "tumbling-stream")
    for stream in _growing_drink_feed(spark, folder, out, slices):
        _run(Q.tumbling_count_query(stream, f"{out}/checkpoint", f"{out}/windows"))
    return _read_or_empty(spark, f"{out}/windows", "window_start bigint, window_end bigint, message_count bigint")


def hopping_avg_stream(spark: SparkSession, folder: str, out_dir: str | None = None, slices: int = 1) -> DataFrame:
    """Hopping calorie averages over the feed, streamed in ``slices`` offset ranges, with a 5-second grace; closed windows."""
    out = out_dir or job_dir(spark, "hopping-stream")
    for stream in _growing_drink_feed(spark, folder, out, slices):
        _run(Q.hopping_avg_query(stream, f"{out}/checkpoint", f"{out}/windows"))
    return _read_or_empty(spark, f"{out}/windows",
                          "window_start bigint, window_end bigint, total_calories double, message_count int, "
                          "avg_calories_per_drink double")


_SESSION_COLS = ("milk_type string, session_start bigint, session_end bigint, session_duration_ms bigint, "
                 "message_count int, min_calories int, max_calories int")


def session_stats_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per milk type sessions over the streamed feed; each closed session emitted once."""
    out = out_dir or job_dir(spark, "session-stream")
    _run(Q.session_stats_query(_drink_stream(spark, folder), f"{out}/checkpoint", f"{out}/sessions"))
    return _read_or_empty(spark, f"{out}/sessions", _SESSION_COLS)


def session_merge_late(spark: SparkSession, folder: str, out_dir: str | None = None, slices: int = 4) -> DataFrame:
    """Sessions per milk type when the feed arrives in several micro-batches:
    late records bridge and merge open sessions, and records behind the
    watermark (the closing time) are dropped.

    The feed lands one offset range at a time, and each landing is one
    micro-batch, whatever the number of files it comes in."""
    out = out_dir or job_dir(spark, "session-merge-late")
    for stream in _growing_drink_feed(spark, folder, out, slices):
        _run(Q.session_stats_query(stream, f"{out}/checkpoint", f"{out}/sessions"))
    return _read_or_empty(spark, f"{out}/sessions", _SESSION_COLS)


def live_window_feeds(spark: SparkSession, folder: str, out_dir: str | None = None, slices: int = 4,
                      producer_id: str = DEFAULT_PRODUCER_ID) -> DataFrame:
    """Window results published while their windows grow; the last record of each key that was not withdrawn.

    The feed lands one offset range at a time. The query stops after each and
    starts again on its checkpoint, as an application does that is restarted."""
    out = out_dir or job_dir(spark, "live-windows")
    for stream in _growing_drink_feed(spark, folder, out, slices, ("ts", "value")):
        _run(live_windows_query(stream, f"{out}/checkpoint", f"{out}/feeds", f"{out}/windows", producer_id))
    feed_log.ensure_log(spark, f"{out}/feeds")
    return current_results(feed_log.read_log(spark, f"{out}/feeds"))


def late_record_feed(spark: SparkSession, folder: str, out_dir: str | None = None, slices: int = 4) -> DataFrame:
    """Records that come too late for any of their windows, on a feed of their own.

    The feed is read in offset order, one range after the other, each as a
    micro-batch of its own; the result doesn't depend on the ranges."""
    out = out_dir or job_dir(spark, "late-records")
    for stream in _growing_drink_feed(spark, folder, out, slices):
        _run(late_records_query(stream, f"{out}/checkpoint", out))
    return _read_or_empty(spark, f"{out}/late/batch_id=*", LATE)


# Stores of the running totals, by the feed that publishes them.
TOTAL_STORES = {"high_calorie_count": "high-calorie-count-store", "no_milk_calories_sum": "no-milk-calories-sum-store"}


def running_totals_lookup(spark: SparkSession, folder: str, out_dir: str | None = None, slices: int = 2) -> DataFrame:
    """Both running totals as the stopped application keeps them in its state, beside the values it published last.

    The queries stop and restart between the ``slices`` of the feed. Each has its
    state in a folder named after its store; looking it up changes nothing there."""
    out = out_dir or job_dir(spark, "totals-lookup")
    publishers = {"high_calorie_count": Q.publish_high_calorie_count, "no_milk_calories_sum": Q.publish_no_milk_sum}
    for stream in _growing_drink_feed(spark, folder, out, slices):
        _run(*[publish(stream, f"{out}/{TOTAL_STORES[topic]}", f"{out}/feeds/{topic}") for topic, publish in publishers.items()])
    return reduce(DataFrame.unionByName, [stored_total(spark, f"{out}/{store}", store, f"{out}/feeds/{topic}") for topic, store in TOTAL_STORES.items()])


def stored_total(spark: SparkSession, checkpoint: str, store: str, log: str) -> DataFrame:
    """(store, key, state_value, published_value) from a running total's checkpoint and feed log; no row without a total."""
    feed_log.ensure_log(spark, log)
    published = feed_log.read_log(spark, log).groupBy("key").agg(F.max_by("value", "offset").cast("bigint").alias("published_value"))
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except Exception as e:
        # A query that never got a record has no state.
        if "STDS_" not in str(e):
            raise
        state = spark.createDataFrame([], "value struct<total: bigint>")
    # The one group of a running total is kept under a constant, its total in the only field of the value.
    total = F.col("value")[state.schema["value"].dataType.names[0]]
    kept = state.select(F.lit(store).alias("store"), F.lit("total").alias("key"), total.cast("bigint").alias("state_value"))
    return kept.where("state_value IS NOT NULL").join(published, "key", "left").select("store", "key", "state_value", "published_value")


def producer_run_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """A final report for each run of a producer: messages, bytes and rate until it fell silent."""
    out = out_dir or job_dir(spark, "producer-runs")
    feed_log.ensure_folder(spark, f"{out}/runs")
    _run(producer_runs_query(_drink_stream(spark, folder), f"{out}/checkpoint", f"{out}/runs"))
    return run_reports(spark, f"{out}/runs")


def producer_progress_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Producer progress reported at every tenth message while the feed streams in."""
    out = out_dir or job_dir(spark, "progress-stream")
    _run(Q.producer_progress_query(_drink_stream(spark, folder), f"{out}/checkpoint", f"{out}/reports", f"{out}/counters"))
    return _read_or_empty(spark, f"{out}/reports/batch_id=*",
                          "producer string, total_messages bigint, is_final boolean, total_bytes bigint, "
                          "report_ts timestamp, messages_per_second double")


def result_feed_current(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The current totals and window results: a table to which the updates and
    deletions of the result feeds are applied as they stream in."""
    out = out_dir or job_dir(spark, "current-results")
    src = feeds.read_table_stream(spark, folder, feeds.RESULT_FEED, feeds.RESULT_FEED_SCHEMA, BATCH_BYTES)
    _run(keyed_table_query(src.where(F.col("topic").isin(REPLACING_TOPICS)), f"{out}/checkpoint", f"{out}/table"))
    return current_records(spark, f"{out}/table")


# Feed logs of the main application, by the query that fills them.
APPLICATION_LOGS = ("milk", "high_calorie_count", "no_milk_calories_sum", "windows")


def start_drink_analytics(spark: SparkSession, drinks: DataFrame, out: str, trigger: dict | None = None,
                          producer_id: str = DEFAULT_PRODUCER_ID) -> list[StreamingQuery]:
    """Start the main streaming application over a stream of drink records:
    high-calorie routing, both running totals and the three window feeds, whose
    windows are published while they grow.

    With a ``trigger`` such as ``{"processingTime": "30 seconds"}`` it keeps
    running and takes in records that arrive later; without one, the queries
    end once they have read what is there. Started again with the same
    ``out``, it goes on from its checkpoints and repeats no record.

    A first query decodes the feed into an exactly-once file sink; the others
    stream that folder, so JSON is parsed once however many queries run.
    """
    for name in APPLICATION_LOGS:
        feed_log.ensure_log(spark, f"{out}/feeds/{name}")
    stage = Q.decoded_stage_query(drinks, f"{out}/checkpoint/stage", f"{out}/decoded", trigger)
    # The others need the folder to be there.
    if trigger:
        stage.processAllAvailable()
    else:
        stage.awaitTermination()
    s = feeds.read_feed_stream(spark, f"{out}/decoded", decode_drinks(drinks).schema)
    place = lambda name: (f"{out}/checkpoint/{name}", f"{out}/feeds/{name}")
    return [stage,
            Q.publish_routed(s, *place("milk"), trigger),
            Q.publish_high_calorie_count(s, *place("high_calorie_count"), trigger),
            Q.publish_no_milk_sum(s, *place("no_milk_calories_sum"), trigger),
            live_windows_query(s, *place("windows"), f"{out}/windows", producer_id, trigger)]


def published_analytics(spark: SparkSession, out: str, logs: tuple[str, ...] = APPLICATION_LOGS) -> DataFrame:
    """All records that the application of ``start_drink_analytics`` has written to its eight feeds so far."""
    return reduce(DataFrame.unionByName, [feed_log.read_log(spark, f"{out}/feeds/{name}") for name in logs])


def drink_stream_analytics(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The main streaming application, run over the present feed; every record it published."""
    out = out_dir or job_dir(spark, "drink-analytics")
    _run(*start_drink_analytics(spark, _drink_stream(spark, folder), out))
    return published_analytics(spark, out).select("topic", "key", "value")


MENU_PARTITIONS = 8


def menu_to_results(spark: SparkSession, folder: str, out_dir: str | None = None, producer_id: str = DEFAULT_PRODUCER_ID) -> DataFrame:
    """The whole system on a menu export: (topic, total) for each result feed.

    The export is loaded into the product table, invalid lines into
    quarantine. The products are published as a drink feed, with the
    publisher's progress; the streaming application reads that feed, and the results
    viewer follows what both have published. Totals are records of
    the milk feeds, the last running totals, messages of the last progress
    report, and messages in all windows of each kind.
    """
    out = out_dir or job_dir(spark, "menu-to-results")
    products = jobs.menu_csv_load(spark, folder, out_dir=f"{out}/load")
    started_ms = time.time_ns() // 1_000_000
    sent = jobs.publish_products(products, f"{out}/{feeds.DRINK_FEED}", list(range(MENU_PARTITIONS)), producer_id)
    progress = producer.producer_metrics_records(producer.producer_progress(sent, grain_ms=1, started_ms=started_ms))
    feed_log.append_batch(progress.select("topic", "key", "value", F.lit(0).alias("partition"), F.current_timestamp().alias("ts"), "total_messages"),
                          f"{out}/feeds/producer_metrics", 0, "total_messages")
    _run(*start_drink_analytics(spark, feed_log.stream_log(spark, f"{out}/{feeds.DRINK_FEED}", feeds.DRINK_FEED_SCHEMA), out, producer_id=producer_id))
    logs = (*APPLICATION_LOGS, "producer_metrics")
    followed = reduce(DataFrame.unionByName, [feed_log.stream_log(spark, f"{out}/feeds/{name}") for name in logs])
    _run(Q.results_report_query(followed, f"{out}/checkpoint/report", f"{out}/report"))
    return result_totals(published_analytics(spark, out, logs))


def _read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a file-sink folder; an empty sink (nothing committed yet) gives no rows."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], ddl)
        raise
