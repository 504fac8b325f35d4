"""Running totals over the drink feed: the high-calorie count, the no-milk
calorie sum, and their record-by-record changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.timecols import epoch_ms, floor_to
from roastery.operators.decoding import decode_drinks
from roastery.operators.routing import HIGH_CALORIE_DRINK, NO_MILK_CODE
from roastery.operators.scan import running
from roastery.session import materialize

TOTAL_KEY = "total"


def high_calorie_count(feed: DataFrame, threshold: int = HIGH_CALORIE_DRINK) -> DataFrame:
    """One row (key ``total``) counting records above ``threshold``; none if no record qualifies.

    The single key is not a hot spot: the count is combined map-side and only
    one partial row per task reaches the shuffle.
    """
    d = decode_drinks(feed, []).where(F.col("calories") > threshold)
    return d.groupBy(F.lit(TOTAL_KEY).alias("key")).agg(F.count(F.lit(1)).alias("count"))


def no_milk_calories_sum(feed: DataFrame) -> DataFrame:
    """One row (key ``total``) with the 64-bit calorie sum of all no-milk records."""
    d = decode_drinks(feed, []).where((F.col("milk") == NO_MILK_CODE) & F.col("calories").isNotNull())
    return d.groupBy(F.lit(TOTAL_KEY).alias("key")).agg(
        F.sum(F.col("calories").cast("bigint")).alias("total_calories"))


# Ordered scans in event-time order use blocks of one second: a block holds
# what the feed carries in one second (bounded by its peak rate, not by its
# size), and the per-second totals are scanned once more in groups of 4,096.
TIME_GRAIN_MS = 1_000
TIME_SCAN_LEVELS = 1


def running_totals_changelog(feed: DataFrame, threshold: int = HIGH_CALORIE_DRINK,
                             grain_ms: int = TIME_GRAIN_MS) -> DataFrame:
    """Each successive value of both totals, in (ts, partition, offset) order.

    Every qualifying record emits the total up to and including itself: a
    high-calorie record on ``high_calorie_count``, a no-milk record on
    ``no_milk_calories_sum``; a record can emit both.
    """
    d = decode_drinks(feed, ["partition", "offset", "ts"])
    is_high = F.coalesce(F.col("calories") > threshold, F.lit(False))
    is_nm = F.coalesce((F.col("milk") == NO_MILK_CODE) & F.col("calories").isNotNull(), F.lit(False))
    # Decoded once: the block totals and the in-block values both read these rows.
    d = materialize(d.where(is_high | is_nm).select("partition", "offset", "ts",
                                                    is_high.alias("_hi"), is_nm.alias("_nm"), "calories"))
    scanned = running(
        d, [], F.floor(epoch_ms("ts") / grain_ms), [F.col("ts"), F.col("partition"), F.col("offset")],
        {"_hi_run": ("sum", F.col("_hi").cast("bigint")),
         "_nm_run": ("sum", F.when(F.col("_nm"), F.col("calories").cast("bigint")).otherwise(F.lit(0).cast("bigint")))},
        levels=TIME_SCAN_LEVELS)
    events = F.filter(F.array(
        F.struct(F.lit("high_calorie_count").alias("topic"), F.col("_hi").alias("emit"),
                 F.col("_hi_run").alias("value")),
        F.struct(F.lit("no_milk_calories_sum").alias("topic"), F.col("_nm").alias("emit"),
                 F.col("_nm_run").alias("value"))), lambda s: s["emit"])
    return (scanned.select("partition", "offset", "ts", F.inline(events))
                   .select("topic", "partition", "offset", "ts", "value"))


COMMIT_INTERVAL_MS = 30_000


def running_totals_per_commit(feed: DataFrame, threshold: int = HIGH_CALORIE_DRINK,
                              interval_ms: int = COMMIT_INTERVAL_MS) -> DataFrame:
    """The two running totals as a reader sees them when updates are coalesced
    between commits: per commit interval of event time in which a total
    changed, its value at the end of the interval and how many records
    updated it there.

    Records are first summed per interval (map-side combined, so the constant
    key is no hot spot); the cumulative values are a block scan over the
    interval rows, whose number grows with the time span, not the feed.
    """
    d = decode_drinks(feed, ["ts"])
    is_high = F.coalesce(F.col("calories") > threshold, F.lit(False))
    is_nm = F.coalesce((F.col("milk") == NO_MILK_CODE) & F.col("calories").isNotNull(), F.lit(False))
    per = d.groupBy(floor_to(epoch_ms("ts"), interval_ms).alias("commit_start")).agg(
        F.count(F.when(is_high, 1)).alias("_hi_n"),
        F.count(F.when(is_nm, 1)).alias("_nm_n"),
        F.sum(F.when(is_nm, F.col("calories").cast("bigint")).otherwise(F.lit(0).cast("bigint"))).alias("_nm_sum"))
    scanned = running(per, [], F.floor(F.col("commit_start") / (interval_ms * 4096)), [F.col("commit_start")],
                      {"_hi_total": ("sum", F.col("_hi_n")), "_nm_total": ("sum", F.col("_nm_sum"))},
                      levels=1)
    rows = F.filter(F.array(
        F.struct(F.lit("high_calorie_count").alias("topic"), F.col("_hi_total").alias("value"),
                 F.col("_hi_n").alias("updates")),
        F.struct(F.lit("no_milk_calories_sum").alias("topic"), F.col("_nm_total").alias("value"),
                 F.col("_nm_n").alias("updates"))), lambda r: r["updates"] > 0)
    return scanned.select("commit_start", (F.col("commit_start") + interval_ms).alias("commit_end"),
                          F.inline(rows)).select("topic", "commit_start", "commit_end", "value", "updates")
