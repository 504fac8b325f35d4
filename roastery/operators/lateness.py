"""Late data judged by stream time, replayed exactly in batch.

The stream time of a record is the largest event time among records of the
same feed partition at smaller offsets: what a per-partition consumer has
seen when the record arrives. It is an exclusive running max in offset order,
computed with the block scan so a hot partition never lands in one task.
Repeated deliveries of one offset share its stream time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.timecols import epoch_ms
from roastery.operators.decoding import decode_drinks
from roastery.operators.scan import running
from roastery.session import materialize
from roastery.operators.windows import HOP_ADVANCE_MS, HOP_SIZE_MS, TUMBLE_MS, round_half_up_2, tumbling_start

OFFSET_BLOCK = 1 << 20
HOPPING_GRACE_MS = 5_000


def with_stream_time(feed: DataFrame, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``ms`` (event time) and ``stream_ms`` (null for a partition's first offset)."""
    d = feed.withColumn("ms", epoch_ms("ts"))
    return running(d, ["partition"], F.floor(F.col("offset") / offset_block), [F.col("offset")],
                   {"stream_ms": ("max", F.col("ms"))}, inclusive=False, range_order="offset")


def _tumbling_flags(feed: DataFrame, size_ms: int) -> DataFrame:
    d = with_stream_time(feed.select("partition", "offset", "ts"))
    start = tumbling_start(F.col("ms"), size_ms)
    return d.select(start.alias("window_start"),
                    F.coalesce(start + size_ms <= F.col("stream_ms"), F.lit(False)).alias("late"))


def tumbling_drop_late(feed: DataFrame, size_ms: int = TUMBLE_MS) -> DataFrame:
    """Messages per tumbling window with zero grace: a record is dropped when
    its window had already ended at its stream time."""
    f = _tumbling_flags(feed, size_ms).where(~F.col("late"))
    return (f.groupBy("window_start").agg(F.count(F.lit(1)).alias("message_count"))
             .select("window_start", (F.col("window_start") + size_ms).alias("window_end"), "message_count"))


def late_drop_report(feed: DataFrame, size_ms: int = TUMBLE_MS) -> DataFrame:
    """Per tumbling window: arrived, dropped-as-late and kept message counts."""
    f = _tumbling_flags(feed, size_ms)
    agg = f.groupBy("window_start").agg(F.count(F.lit(1)).alias("message_count"),
                                        F.count(F.when(F.col("late"), 1)).alias("dropped_count"))
    return agg.select("window_start", (F.col("window_start") + size_ms).alias("window_end"),
                      "message_count", "dropped_count",
                      (F.col("message_count") - F.col("dropped_count")).alias("kept_count"))


def hopping_grace(feed: DataFrame, size_ms: int = HOP_SIZE_MS, advance_ms: int = HOP_ADVANCE_MS,
                  grace_ms: int = HOPPING_GRACE_MS) -> DataFrame:
    """Hopping calorie windows with a grace judged per window: a (record,
    window) pair is dropped when the window ended ``grace_ms`` or more before
    the record's stream time. Every record advances stream time, decodable or not.

    Each record gets a mask of which of its windows keep it; records are
    aggregated per (pane, mask), and pane summaries are added into the kept
    windows, so records are not repeated per window.
    """
    # Decoded once into narrow rows and written: the stream-time scan reads
    # them twice and shuffles no payload. Undecodable records stay, since
    # they advance stream time too.
    decoded = materialize(decode_drinks(feed, ["partition", "offset", "ts"])
                          .select("partition", "offset", "ts", "calories"))
    agg = grace_windows(with_stream_time(decoded).where(F.col("calories").isNotNull()), size_ms, advance_ms, grace_ms)
    return agg.select("window_start", (F.col("window_start") + size_ms).alias("window_end"),
                      "total_calories", "message_count",
                      round_half_up_2(F.col("total_calories") / F.col("message_count"))
                      .alias("avg_calories_per_drink"))


def grace_windows(rows: DataFrame, size_ms: int = HOP_SIZE_MS, advance_ms: int = HOP_ADVANCE_MS,
                  grace_ms: int = HOPPING_GRACE_MS) -> DataFrame:
    """Calorie sum and count of each hopping window over ``rows`` (ms, stream_ms, calories) that were in time for it."""
    if size_ms % advance_ms:
        raise ValueError("pane aggregation needs the window size to be a multiple of the advance")
    n = size_ms // advance_ms
    pane = F.col("ms") - F.pmod(F.col("ms"), F.lit(advance_ms))
    kept = [F.col("stream_ms").isNull() | (pane - k * advance_ms + size_ms > F.col("stream_ms") - grace_ms)
            for k in range(n)]
    mask = sum(F.when(c, F.lit(1 << k)).otherwise(F.lit(0)) for k, c in enumerate(kept))
    panes = rows.groupBy(pane.alias("pane"), mask.alias("mask")).agg(
        F.sum(F.col("calories").cast("double")).alias("total_calories"),
        F.count(F.lit(1)).alias("message_count"))
    windows = panes.select(F.inline(F.filter(F.array(*[
        F.struct((F.col("pane") - k * advance_ms).alias("window_start"),
                 ((F.col("mask").bitwiseAND(1 << k)) != 0).alias("keep")) for k in range(n)]),
        lambda w: w["keep"])), "total_calories", "message_count")
    return windows.groupBy("window_start").agg(F.sum("total_calories").alias("total_calories"),
                                               F.sum("message_count").cast("int").alias("message_count"))


def lateness_profile(feed: DataFrame, threshold_ms: int = 5_000) -> DataFrame:
    """Per partition: distinct records, late records, worst lateness, and those
    later than ``threshold_ms``."""
    recs = feed.select("partition", "offset", "ts").dropDuplicates(["partition", "offset"])
    d = with_stream_time(recs)
    lateness = F.when(F.col("ms") < F.col("stream_ms"), F.col("stream_ms") - F.col("ms"))
    d = d.select("partition", lateness.alias("lateness"))
    return d.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("lateness").alias("late_records"),
        F.max("lateness").alias("max_lateness_ms"),
        F.count(F.when(F.col("lateness") > threshold_ms, 1)).alias("late_over_5s"))


def late_records_by_producer(feed: DataFrame, size_ms: int = TUMBLE_MS) -> DataFrame:
    """Per producer and tumbling window of event time: records, records behind
    their partition's stream time, and the worst lateness in ms."""
    d = with_stream_time(feed.select("producer", "partition", "offset", "ts"))
    lateness = F.when(F.col("ms") < F.col("stream_ms"), F.col("stream_ms") - F.col("ms"))
    agg = d.groupBy("producer", tumbling_start(F.col("ms"), size_ms).alias("window_start")).agg(
        F.count(F.lit(1)).alias("message_count"), F.count(lateness).alias("late_count"),
        F.max(lateness).alias("max_lateness_ms"))
    return agg.select("producer", "window_start", (F.col("window_start") + size_ms).alias("window_end"),
                      "message_count", "late_count", "max_lateness_ms")
