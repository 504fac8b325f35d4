"""Producer progress: cumulative messages and bytes per producer, reported at
every tenth message and once at the end, with lifetime throughput."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions.timecols import epoch_ms, floor_to, iso_utc_millis
from roastery.operators.scan import running
from roastery.operators.totals import TIME_GRAIN_MS, TIME_SCAN_LEVELS

REPORT_EVERY = 10
METRICS_TOPIC = "producer_metrics"


def _value_bytes() -> Column:
    return F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")


def _numbered(feed: DataFrame, grain_ms: int) -> DataFrame:
    """Messages with their producer's running totals in the order (ts, partition, offset).

    ``sender`` holds the producer in a struct, where a null equals a null in joins.
    """
    d = feed.select(F.struct("producer").alias("sender"), "partition", "offset", "ts", _value_bytes().alias("bytes"),
                    epoch_ms("ts").alias("ms"))
    return running(d, ["sender"], F.floor(F.col("ms") / grain_ms),
                   [F.col("ts"), F.col("partition"), F.col("offset")],
                   {"total_messages": ("sum", F.lit(1).cast("bigint")), "total_bytes": ("sum", F.col("bytes"))},
                   levels=TIME_SCAN_LEVELS)


def _rate(since_ms: Column) -> Column:
    elapsed_s = (F.col("ms") - since_ms) / 1000.0
    return F.when(elapsed_s > 0, F.col("total_messages") / elapsed_s).alias("messages_per_second")


def producer_progress(feed: DataFrame, every: int = REPORT_EVERY, grain_ms: int = TIME_GRAIN_MS,
                      started_ms: int | None = None) -> DataFrame:
    """Report rows per producer, ordered by (ts, partition, offset).

    ``total_messages`` and ``total_bytes`` (UTF-8 length of value, null as 0)
    are running totals from a per-producer block scan over one-second
    blocks of event time (``grain_ms``); a row is reported when
    the count is a multiple of ``every`` and once more, flagged final, after
    the producer's last message. Throughput is messages over seconds since the
    producer's first message, or since ``started_ms`` (epoch milliseconds) if
    given; null when no time has elapsed.
    """
    totals = producer_counters(feed).select(F.struct("producer").alias("sender"), "messages", "first_ms")
    s = _numbered(feed, grain_ms).join(totals, "sender")
    last = F.col("total_messages") == F.col("messages")
    reports = s.where((F.col("total_messages") % every == 0) | last)
    flags = F.filter(F.array(F.when(F.col("total_messages") % every == 0, F.lit(False)), F.when(last, F.lit(True))),
                     lambda x: x.isNotNull())
    return reports.select(
        "sender.producer", "total_messages", F.explode(flags).alias("is_final"), "total_bytes",
        F.col("ts").alias("report_ts"), "ms", "first_ms").select(
        "producer", "total_messages", "is_final", "total_bytes", "report_ts",
        _rate(F.col("first_ms") if started_ms is None else F.lit(started_ms)))


COUNTERS = "producer string, messages bigint, bytes bigint, first_ms bigint"


def producer_counters(feed: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Messages, value bytes and first send time per producer, added to the counters ``before``."""
    own = feed.groupBy("producer").agg(F.count(F.lit(1)).alias("messages"), F.sum(_value_bytes()).alias("bytes"),
                                       F.min(epoch_ms("ts")).alias("first_ms"))
    if before is None:
        return own
    return before.unionByName(own).groupBy("producer").agg(
        F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"), F.min("first_ms").alias("first_ms"))


def progress_since(feed: DataFrame, before: DataFrame, every: int = REPORT_EVERY, grain_ms: int = TIME_GRAIN_MS) -> DataFrame:
    """Reports at every ``every``-th message for a next part of a feed, whose earlier parts the counters ``before`` sum up.

    Columns as in ``producer_progress``; no report is final, as more may follow.
    """
    after = producer_counters(feed, before).select(F.struct("producer").alias("sender"), "first_ms")
    start = before.select(F.struct("producer").alias("sender"), "messages", F.col("bytes").alias("bytes_before"))
    s = (_numbered(feed, grain_ms).join(start, "sender", "left").join(after, "sender")
         .withColumn("total_messages", F.col("total_messages") + F.coalesce("messages", F.lit(0)))
         .withColumn("total_bytes", F.col("total_bytes") + F.coalesce("bytes_before", F.lit(0))))
    return s.where(F.col("total_messages") % every == 0).select(
        "sender.producer", "total_messages", F.lit(False).alias("is_final"), "total_bytes", F.col("ts").alias("report_ts"),
        _rate(F.col("first_ms")))


def producer_metrics_records(progress: DataFrame) -> DataFrame:
    """One producer_metrics feed record per progress report."""
    value = F.to_json(F.struct(iso_utc_millis(F.col("report_ts")).alias("timestamp"),
                               "total_messages", "total_bytes", "messages_per_second"),
                      {"ignoreNullFields": "false"})
    return progress.select("producer", "total_messages", "is_final",
                           F.lit(METRICS_TOPIC).alias("topic"), F.lit(METRICS_TOPIC).alias("key"),
                           value.alias("value"))


def producer_rate_by_window(feed: DataFrame, size_ms: int = 30_000) -> DataFrame:
    """Per producer and tumbling window of send time: messages, value bytes
    (UTF-8, null as 0) and both as rates per second of the window.

    The lifetime average of the progress reports hides stalls and bursts;
    per-window rates show them. A plain aggregate on (producer, window) with
    map-side combining, so a producer sending a third of the feed costs one
    partial row per task and window.
    """
    agg = feed.groupBy("producer", floor_to(epoch_ms("ts"), size_ms).alias("window_start")).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("total_bytes"))
    seconds = size_ms / 1000.0
    return agg.select("producer", "window_start", (F.col("window_start") + size_ms).alias("window_end"),
                      "message_count", "total_bytes",
                      (F.col("message_count") / seconds).alias("messages_per_second"),
                      (F.col("total_bytes") / seconds).alias("bytes_per_second"))
