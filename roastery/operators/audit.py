"""Feed audits: repeated deliveries, producer resends, partition summaries,
consumer offsets and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.operators.scan import running
from roastery.session import materialize

DRINK_TOPIC = "coffee_products"
NUTRITION_TOPIC = "nutrition-info"
OFFSET_BLOCK = 1 << 20


def drink_feed_dedup(feed: DataFrame) -> DataFrame:
    """One row per (partition, offset): repeated deliveries are identical copies,
    so all columns are compared, which needs no sort."""
    return feed.distinct()


def duplicate_delivery_audit(feed: DataFrame, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Redeliveries (one offset delivered several times) and resends (a record
    equal to the one at the previous offset in key, value, ts and producer).

    Each row is hashed where it is read (copies of one offset are identical
    rows, so any copy's hash stands for the record), and only narrow rows of
    (partition, offset, copies, hash) are shuffled and written once. Records
    whose 64-bit hash equals their predecessor's are candidates; for those
    alone both records are fetched in one join and compared byte for byte,
    so the result stays exact.
    """
    fields = ("key", "value", "ts", "producer")
    counted = materialize(feed.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.xxhash64(*fields)).alias("h")))
    redelivery = counted.where(F.col("copies") > 1).select(
        F.lit("redelivery").alias("kind"), "partition", "offset", "copies")

    prev_h = counted.select("partition", (F.col("offset") + 1).alias("offset"), F.col("h").alias("p_h"))
    candidates = counted.join(prev_h, ["partition", "offset"]).where(F.col("h") == F.col("p_h")) \
        .select("partition", F.col("offset").alias("c_offset"))
    # Each candidate needs its own record and its predecessor's.
    wanted = candidates.select("partition", "c_offset",
                               F.explode(F.array(F.col("c_offset"), F.col("c_offset") - 1)).alias("offset"))
    recs = feed.select("partition", "offset", *fields).join(wanted, ["partition", "offset"])
    own = F.col("offset") == F.col("c_offset")
    pairs = recs.groupBy("partition", "c_offset").agg(
        F.first(F.when(own, F.struct(*fields)), ignorenulls=True).alias("cur"),
        F.first(F.when(~own, F.struct(*fields)), ignorenulls=True).alias("prev"))
    same = None
    for c in fields:
        e = F.col(f"cur.{c}").eqNullSafe(F.col(f"prev.{c}"))
        same = e if same is None else same & e
    # Written once: the run scan below reads the resends several times.
    resent = materialize(pairs.where(same).select("partition", F.col("c_offset").alias("offset")))

    # Runs: resends at consecutive offsets continue one run, which began at
    # the record just before the first of them. Only resends are scanned.
    after_resend = resent.select("partition", (F.col("offset") + 1).alias("offset"),
                                 F.lit(True).alias("_continues"))
    islands = resent.join(after_resend, ["partition", "offset"], "left")
    runs = running(islands, ["partition"], F.floor(F.col("offset") / offset_block), [F.col("offset")],
                   {"_island": ("max", F.when(F.col("_continues").isNull(), F.col("offset")))}, inclusive=True)
    resend = runs.select(F.lit("resend").alias("kind"), "partition", "offset",
                         (F.col("offset") - F.col("_island") + 2).alias("copies"))
    return redelivery.unionByName(resend)


def feed_partition_summary(*feeds: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct and missing offsets, time range, null keys and values."""
    out = None
    for f in feeds:
        s = f.groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("offset").alias("distinct_offsets"),
            F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
            F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
            F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))
        out = s if out is None else out.unionByName(s)
    return out.select("topic", "partition", "rows", "distinct_offsets", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets"))
                      .alias("missing_offsets"),
                      "min_ts", "max_ts", "null_keys", "null_values")


def missing_offset_ranges(*feeds: DataFrame, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Per (topic, partition): each run of offsets missing between the lowest
    and highest offset present, as first and last missing offset and count.

    Summed per partition, the counts equal the summary's missing offsets.
    Each present offset (repeated deliveries once) finds the previous present
    offset as an exclusive running max over offset blocks, so a partition of
    any size is scanned in bounded pieces.
    """
    out = None
    for f in feeds:
        present = f.select("topic", "partition", "offset").dropDuplicates(["topic", "partition", "offset"])
        prev = running(present, ["topic", "partition"], F.floor(F.col("offset") / offset_block),
                       [F.col("offset")], {"_prev": ("max", F.col("offset"))}, inclusive=False,
                       range_order="offset")
        gaps = prev.where(F.col("offset") - F.col("_prev") > 1).select(
            "topic", "partition", (F.col("_prev") + 1).alias("first_missing"),
            (F.col("offset") - 1).alias("last_missing"),
            (F.col("offset") - F.col("_prev") - 1).alias("missing_count"))
        out = gaps if out is None else out.unionByName(gaps)
    return out


def latest_commits(group_offsets: DataFrame) -> DataFrame:
    """Latest commit per (group, topic, partition): by commit time, ties to the larger offset."""
    latest = F.max(F.struct("commit_ts", "committed_offset"))
    return group_offsets.groupBy("group_id", "topic", "partition").agg(latest.alias("_l")) \
        .select("group_id", "topic", "partition", F.col("_l.committed_offset").alias("committed_offset"))


def end_offsets(feed: DataFrame, topic: str) -> DataFrame:
    """One past the largest offset per partition of a feed."""
    return feed.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset")) \
        .select(F.lit(topic).alias("topic"), "partition", "end_offset")


def consumer_group_lag(drink_feed: DataFrame, nutrition_feed: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Per (group, topic, partition): latest commit, end of the feed and the lag."""
    ends = end_offsets(drink_feed, DRINK_TOPIC).unionByName(end_offsets(nutrition_feed, NUTRITION_TOPIC))
    c = latest_commits(group_offsets).join(ends, ["topic", "partition"], "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0).cast("bigint"))
    return c.select("group_id", "topic", "partition", "committed_offset", end.alias("end_offset"),
                    (end - F.col("committed_offset")).alias("lag"))


def resume_offsets(group_offsets: DataFrame, group: str, topic: str = DRINK_TOPIC) -> DataFrame:
    """Resume offset per partition for one group: its latest commit on ``topic``."""
    g = group_offsets.where((F.col("group_id") == group) & (F.col("topic") == topic))
    return latest_commits(g).select("partition", F.col("committed_offset").alias("resume_offset"))


def resume_from_offsets(feed: DataFrame, group_offsets: DataFrame, group: str = "drink-analytics",
                        topic: str = DRINK_TOPIC) -> DataFrame:
    """Feed rows at or after the group's resume offset; partitions never committed start at 0."""
    r = resume_offsets(group_offsets, group, topic)
    j = feed.join(r, "partition", "left")
    return j.where(F.col("offset") >= F.coalesce(F.col("resume_offset"), F.lit(0))) \
        .select(*feed.columns)


def commit_regressions(group_offsets: DataFrame, block_ms: int = 3_600_000) -> DataFrame:
    """Commits that move a group's position backwards (a rebalance or reset),
    with the previous position and how many records will be read again.

    Commits are ordered by (commit_ts, committed_offset) per group, topic and
    partition. The previous commit is the running max of that ordering key
    over earlier commits, computed with the block scan, so a long commit log
    is not ordered in one task.
    """
    g = group_offsets.select("group_id", "topic", "partition", "commit_ts", "committed_offset")
    order = F.struct("commit_ts", "committed_offset")
    prev = running(g, ["group_id", "topic", "partition"], F.floor(F.unix_millis("commit_ts") / block_ms),
                   [F.col("commit_ts"), F.col("committed_offset")], {"_prev": ("max", order)}, inclusive=False)
    back = prev.where(F.col("committed_offset") < F.col("_prev.committed_offset"))
    return back.select("group_id", "topic", "partition", "commit_ts", "committed_offset",
                       F.col("_prev.committed_offset").alias("previous_offset"),
                       (F.col("_prev.committed_offset") - F.col("committed_offset")).alias("reread_records"))
