"""Approximate window statistics and hot-key detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.timecols import epoch_ms
from roastery.operators.decoding import decode_drinks
from roastery.functions.timecols import floor_to
from roastery.operators.windows import pane_windows, tumbling_start


def approx_distinct_products_per_window(feed: DataFrame, size_ms: int = 300_000) -> DataFrame:
    """Distinct keys per tumbling window, within any error bound because they are counted exactly.

    Records are first counted by window and key, which leaves one row for each
    pair before anything is shuffled by window. A sketch would save little here
    and can be far off for windows with few keys.
    """
    pairs = feed.where(F.col("key").isNotNull()) \
        .groupBy(tumbling_start(epoch_ms("ts"), size_ms).alias("window_start"), "key").agg(F.count(F.lit(1)).alias("n"))
    agg = pairs.groupBy("window_start").agg(F.count(F.lit(1)).cast("double").alias("distinct_keys_estimate"),
                                            F.sum("n").alias("message_count"))
    return agg.select("window_start", (F.col("window_start") + size_ms).alias("window_end"),
                      "distinct_keys_estimate", "message_count")


def approx_calorie_median_by_window(feed: DataFrame, size_ms: int = 30_000, advance_ms: int = 10_000,
                                    k: int = 2_000) -> DataFrame:
    """Median and 90th percentile of calories per hopping window.

    Each pane (one advance wide) gets a KLL quantile sketch of its rows;
    a window merges the sketches of the panes it covers, so rows are sketched
    once rather than repeated into every window holding them, and only pane
    sketches are shuffled. KLL sketches merge without losing their error
    bound: with ``k`` = 2,000 the rank error is about 0.1% of the window's
    rows, and a window of at most ``k`` rows is exact. The quantiles are
    values taken by the window's rows.
    """
    d = decode_drinks(feed, ["ts"]).where(F.col("calories").isNotNull())
    panes = d.groupBy(floor_to(epoch_ms("ts"), advance_ms).alias("pane")).agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_bigint(F.col("calories").cast("bigint"), k).alias("sketch"))
    windows = panes.select(F.explode(pane_windows(F.col("pane"), size_ms, advance_ms)).alias("window_start"),
                           "n", "sketch")
    agg = windows.groupBy("window_start").agg(F.sum("n").alias("message_count"),
                                              F.kll_merge_agg_bigint("sketch", k).alias("sketch"))
    q = F.kll_sketch_get_quantile_bigint(F.col("sketch"), F.array(F.lit(0.5), F.lit(0.9)))
    return agg.select("window_start", (F.col("window_start") + size_ms).alias("window_end"),
                      "message_count", q[0].cast("int").alias("median_calories"),
                      q[1].cast("int").alias("p90_calories"))


def approx_top_products(feed: DataFrame, k: int = 20, min_share: float = 0.01) -> DataFrame:
    """The ``k`` keys carrying the most records, keeping only keys with at least
    ``min_share`` of all non-null-key records.

    Counts are exact: a distributed aggregate with map-side combining, so a
    hot key costs one partial row per task. Top-k is a per-task take-ordered
    merged on the driver (k rows), never a global sort; the total is a
    scalar subquery.
    """
    d = feed.where(F.col("key").isNotNull())
    counts = d.groupBy("key").agg(F.count(F.lit(1)).alias("estimated_count"))
    total = d.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("estimated_count").desc(), F.col("key")).limit(k) \
        .where(F.col("estimated_count") >= total * min_share)
    w = Window.orderBy(F.col("estimated_count").desc(), F.col("key"))
    return top.select("key", "estimated_count", F.row_number().over(w).cast("int").alias("rank"))


def hot_key_window_share(feed: DataFrame, size_ms: int = 30_000) -> DataFrame:
    """Per tumbling window, the busiest product key and its share of the
    window's non-null-key records, to watch skew over time.

    Exact: counts per (window, key) are a distributed aggregate with map-side
    combining; the busiest key per window is a max over (count, key) structs,
    ties going to the larger key text.
    """
    d = feed.where(F.col("key").isNotNull()).select(
        tumbling_start(epoch_ms("ts"), size_ms).alias("window_start"), "key")
    per_key = d.groupBy("window_start", "key").agg(F.count(F.lit(1)).alias("n"))
    agg = per_key.groupBy("window_start").agg(F.sum("n").alias("message_count"),
                                              F.max(F.struct("n", "key")).alias("_top"))
    return agg.select("window_start", (F.col("window_start") + size_ms).alias("window_end"), "message_count",
                      F.col("_top.key").alias("top_key"), F.col("_top.n").alias("top_count"),
                      (F.col("_top.n") / F.col("message_count")).alias("top_share"))
