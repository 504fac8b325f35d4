"""Time-window aggregates over the drink feed.

Windows are epoch-aligned and half-open, ``[start, start + size)``, in epoch
milliseconds. Window starts are computed with integer arithmetic, so the
aggregation is a plain hash aggregate on a bigint key with map-side partial
aggregation; hot windows or hot keys never concentrate raw rows in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions.timecols import epoch_ms, floor_to
from roastery.operators.decoding import decode_drinks
from roastery.operators.routing import milk_type
from roastery.operators.scan import running
from roastery.session import materialize

TUMBLE_MS = 30_000
HOP_SIZE_MS = 30_000
HOP_ADVANCE_MS = 10_000
SESSION_GAP_MS = 5_000
KEYED_TUMBLE_MS = 300_000
KEYED_HOP_SIZE_MS = 300_000
KEYED_HOP_ADVANCE_MS = 60_000


def tumbling_start(ms: Column, size_ms: int) -> Column:
    return floor_to(ms, size_ms)


def round_half_up_2(x: Column) -> Column:
    """Two-decimal rounding as floor(x * 100 + 0.5) / 100 on the binary double."""
    return F.floor(x * 100 + 0.5) / 100


def tumbling_count(feed: DataFrame, size_ms: int = TUMBLE_MS) -> DataFrame:
    """Messages per tumbling window; every row counts, whatever its payload."""
    start = tumbling_start(epoch_ms("ts"), size_ms)
    return (feed.groupBy(start.alias("window_start"))
                .agg(F.count(F.lit(1)).alias("message_count"))
                .select("window_start", (F.col("window_start") + size_ms).alias("window_end"),
                        "message_count"))


def hopping_avg_calories(feed: DataFrame, size_ms: int = HOP_SIZE_MS,
                         advance_ms: int = HOP_ADVANCE_MS) -> DataFrame:
    """Sum, count and average of decoded calories per hopping window.

    Rows are aggregated once per pane (one advance wide); each window is then
    the sum of the panes it covers. Sums and counts combine exactly, and only
    pane summaries, not rows, are repeated into the overlapping windows.
    """
    d = decode_drinks(feed, ["ts"]).where(F.col("calories").isNotNull())
    panes = d.groupBy(floor_to(epoch_ms("ts"), advance_ms).alias("pane")).agg(
        F.sum(F.col("calories").cast("double")).alias("total_calories"),
        F.count(F.lit(1)).alias("message_count"))
    windows = panes.select(F.explode(pane_windows(F.col("pane"), size_ms, advance_ms)).alias("window_start"),
                           "total_calories", "message_count")
    agg = windows.groupBy("window_start").agg(F.sum("total_calories").alias("total_calories"),
                                              F.sum("message_count").cast("int").alias("message_count"))
    return agg.select("window_start", (F.col("window_start") + size_ms).alias("window_end"),
                      "total_calories", "message_count",
                      round_half_up_2(F.col("total_calories") / F.col("message_count"))
                      .alias("avg_calories_per_drink"))


def pane_windows(pane: Column, size_ms: int, advance_ms: int) -> Column:
    """Starts of the hopping windows covering a pane (size a multiple of advance)."""
    if size_ms % advance_ms:
        raise ValueError("pane aggregation needs the window size to be a multiple of the advance")
    return F.array(*[pane - F.lit(k * advance_ms) for k in range(size_ms // advance_ms)])


def sessionize(rows: DataFrame, key_col: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per key over rows ``(key, ms, calories)``.

    A session ends where the next row is more than ``gap_ms`` later. Rows are
    first folded into buckets of width ``gap_ms``: two rows of one bucket are
    less than ``gap_ms`` apart, so a bucket never splits, and a row within
    ``gap_ms`` before a bucket's first row can only sit in the bucket just
    before it. So a bucket starts a session exactly when the previous bucket
    is empty or ends more than ``gap_ms`` before it: an equi-join on
    ``bucket - 1``, no ordering needed. Each bucket's session is then the
    latest start at or before it, one block scan over bucket summaries
    (bounded by time span / gap per key, not by row count); a hot key costs
    one map-side combine, not one task holding its rows.
    """
    # Bucket summaries are read three times below (the join with the bucket
    # before, block totals, in-block values); they are written once, so the
    # rows are decoded once. Their size is bounded by time span / gap per key.
    b = materialize(rows.groupBy(key_col, F.floor(F.col("ms") / gap_ms).alias("bucket"))
                    .agg(F.min("ms").alias("b_first"), F.max("ms").alias("b_last"),
                         F.count(F.lit(1)).alias("b_count"),
                         F.min("calories").alias("b_min"), F.max("calories").alias("b_max")))
    before = b.select(F.col(key_col).alias("_pk"), (F.col("bucket") + 1).alias("_pb"),
                      F.col("b_last").alias("_prev_last"))
    flagged = b.join(before, (F.col(key_col) == F.col("_pk")) & (F.col("bucket") == F.col("_pb")), "left") \
        .select(*b.columns, F.when(F.col("_prev_last").isNull()
                                   | (F.col("b_first") - F.col("_prev_last") > gap_ms), F.col("b_first"))
                .alias("_start"))
    sess = running(flagged, [key_col], F.floor(F.col("bucket") / 4096), [F.col("bucket")],
                   {"session_start": ("max", F.col("_start"))}, inclusive=True)
    return sess.groupBy(key_col, "session_start").agg(
        F.max("b_last").alias("session_end"),
        F.sum("b_count").alias("message_count"),
        F.min("b_min").alias("min_calories"), F.max("b_max").alias("max_calories"))


def session_calorie_stats(feed: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per milk type, sessions split by more than ``gap_ms`` of inactivity."""
    d = decode_drinks(feed, ["ts"]).where(F.col("milk").isNotNull() & F.col("calories").isNotNull())
    rows = d.select(milk_type(F.col("milk")).alias("milk_type"), epoch_ms("ts").alias("ms"), "calories")
    s = sessionize(rows, "milk_type", gap_ms)
    return s.select("milk_type", "session_start", "session_end",
                    (F.col("session_end") - F.col("session_start")).alias("session_duration_ms"),
                    F.col("message_count").cast("int").alias("message_count"),
                    "min_calories", "max_calories")


def windowed_calories(feed: DataFrame, size_ms: int = KEYED_TUMBLE_MS) -> DataFrame:
    """Total calories per key per tumbling window, with the ``key@start`` result key."""
    d = decode_drinks(feed, ["key", "ts"]).where(F.col("key").isNotNull() & F.col("calories").isNotNull())
    agg = d.groupBy("key", tumbling_start(epoch_ms("ts"), size_ms).alias("window_start")) \
        .agg(F.sum(F.col("calories").cast("bigint")).alias("total_calories"))
    return agg.select("key", "window_start", (F.col("window_start") + size_ms).alias("window_end"),
                      "total_calories", F.concat_ws("@", "key", F.col("window_start").cast("string"))
                      .alias("result_key"))


def windowed_count(feed: DataFrame, size_ms: int = KEYED_HOP_SIZE_MS,
                   advance_ms: int = KEYED_HOP_ADVANCE_MS) -> DataFrame:
    """Records per key per hopping window; every non-null-key row counts.

    Counted once per (key, pane); pane counts are then added into the windows
    covering them, so rows are never repeated five times.
    """
    panes = feed.where(F.col("key").isNotNull()).groupBy(
        "key", floor_to(epoch_ms("ts"), advance_ms).alias("pane")).agg(F.count(F.lit(1)).alias("n"))
    windows = panes.select("key", F.explode(pane_windows(F.col("pane"), size_ms, advance_ms)).alias("window_start"),
                           "n")
    agg = windows.groupBy("key", "window_start").agg(F.sum("n").alias("message_count"))
    return agg.select("key", "window_start", (F.col("window_start") + size_ms).alias("window_end"),
                      "message_count", F.concat_ws("@", "key", F.col("window_start").cast("string"))
                      .alias("result_key"))


def high_calorie_share_by_window(feed: DataFrame, size_ms: int = TUMBLE_MS, threshold: int = 200) -> DataFrame:
    """Per tumbling window, the share of decodable records above ``threshold`` calories."""
    d = decode_drinks(feed, ["ts"]).where(F.col("calories").isNotNull())
    agg = d.groupBy(tumbling_start(epoch_ms("ts"), size_ms).alias("window_start")).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.count(F.when(F.col("calories") > threshold, 1)).alias("high_count"))
    return agg.select("window_start", (F.col("window_start") + size_ms).alias("window_end"),
                      "message_count", "high_count",
                      (F.col("high_count") / F.col("message_count")).alias("high_share"))


def milk_type_window_counts(feed: DataFrame, size_ms: int = TUMBLE_MS, threshold: int = 200) -> DataFrame:
    """Per tumbling window and milk type: records, calorie total, high-calorie records."""
    d = decode_drinks(feed, ["ts"]).where(F.col("milk").isNotNull())
    agg = d.groupBy(tumbling_start(epoch_ms("ts"), size_ms).alias("window_start"),
                    milk_type(F.col("milk")).alias("milk_type")).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.sum(F.col("calories").cast("bigint")).alias("total_calories"),
        F.count(F.when(F.col("calories") > threshold, 1)).alias("high_count"))
    return agg.select("window_start", "milk_type", (F.col("window_start") + size_ms).alias("window_end"),
                      "message_count", "total_calories", "high_count")


def product_calorie_summary(feed: DataFrame, threshold: int = 200) -> DataFrame:
    """Per key, calorie statistics over the whole feed (partial aggregation absorbs hot keys)."""
    d = decode_drinks(feed, ["key"]).where(F.col("key").isNotNull() & F.col("calories").isNotNull())
    return d.groupBy("key").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min("calories").alias("min_calories"), F.max("calories").alias("max_calories"),
        F.avg(F.col("calories").cast("double")).alias("avg_calories"),
        F.count(F.when(F.col("calories") > threshold, 1)).alias("high_count"))


def session_gap_profile(feed: DataFrame, gap_ms: int = SESSION_GAP_MS, grain_ms: int = 1_000,
                        accuracy: int = 10_000) -> DataFrame:
    """Per milk type, the gaps between consecutive records in event-time order:
    how many, how many exceed the session gap (session breaks), the largest,
    and approximate median and 90th percentile. Helps choose the inactivity gap.

    The previous record's time is an exclusive running max over one-second
    blocks, whose totals are scanned in two more levels, so a milk type
    holding most records is still scanned in parallel blocks.
    """
    d = decode_drinks(feed, ["ts"]).where(F.col("milk").isNotNull() & F.col("calories").isNotNull())
    # Decoded once: the block totals and the in-block values both read these rows.
    rows = materialize(d.select(milk_type(F.col("milk")).alias("milk_type"), epoch_ms("ts").alias("ms")))
    prev = running(rows, ["milk_type"], F.floor(F.col("ms") / grain_ms), [F.col("ms")],
                   {"prev_ms": ("max", F.col("ms"))}, inclusive=False, levels=2)
    gaps = prev.where(F.col("prev_ms").isNotNull()).select("milk_type", (F.col("ms") - F.col("prev_ms")).alias("gap"))
    return gaps.groupBy("milk_type").agg(
        F.count(F.lit(1)).alias("gap_count"),
        F.count(F.when(F.col("gap") > gap_ms, 1)).alias("session_breaks"),
        F.max("gap").alias("max_gap_ms"),
        F.percentile_approx("gap", 0.5, accuracy).alias("median_gap_ms"),
        F.percentile_approx("gap", 0.9, accuracy).alias("p90_gap_ms"))
