"""Window results published while their windows still grow.

Each micro-batch folds its records into the windows that are still open and
writes these, with what they hold so far, to a folder of its own; the next one
goes on from there. Windows that changed are published again under the same key. A
session's key holds its bounds, so when a session grows or merges with another, a
record with a null value withdraws the old key.

A record is late for a window that had ended at the largest time of earlier
micro-batches (for hopping windows, a grace before it), and such windows leave the
stored ones. So their number is bounded by time, not by records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roastery.functions import payloads
from roastery.functions.timecols import epoch_ms, floor_to
from roastery.operators.decoding import decode_drinks
from roastery.operators.lateness import HOPPING_GRACE_MS
from roastery.operators.routing import milk_type
from roastery.operators.windows import HOP_ADVANCE_MS, HOP_SIZE_MS, SESSION_GAP_MS, TUMBLE_MS, pane_windows, round_half_up_2
from roastery.sources.feed_log import append_batch

TUMBLING, HOPPING, SESSION, CLOCK = "tumbling", "hopping", "session", "clock"
WINDOWS = ("kind string, milk_type string, window_start bigint, window_end bigint, message_count bigint, "
           "total_calories double, min_calories int, max_calories int, changed boolean")
_NAMES = [c.split()[0] for c in WINDOWS.split(", ")]


def _rows(df: DataFrame, kind: Column, **columns: Column) -> DataFrame:
    """``df`` in the columns of ``WINDOWS``; those not given are null."""
    types = {c.split()[0]: c.split()[1] for c in WINDOWS.split(", ")}
    given = {"kind": kind, "changed": F.lit(True), **columns}
    return df.select(*[given.get(c, F.lit(None)).cast(types[c]).alias(c) for c in _NAMES])


def merge_sessions(parts: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Join parts of sessions (rows of ``WINDOWS``) of a milk type that are at most ``gap_ms`` apart.

    Parts are summaries of at least ``gap_ms`` of time each or open sessions, so a task gets few of them.
    """
    before = Window.partitionBy("milk_type").orderBy("window_start", "window_end")
    reached = F.max("window_end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("window_start") - reached > gap_ms), F.col("window_start"))
    marked = parts.withColumn("_begins", begins).withColumn("_session", F.max("_begins").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return _rows(marked.groupBy("milk_type", "_session").agg(
        F.max("window_end").alias("until"), F.sum("message_count").alias("n"), F.min("min_calories").alias("low"),
        F.max("max_calories").alias("high"), F.max("changed").alias("new")), F.lit(SESSION),
        milk_type=F.col("milk_type"), window_start=F.col("_session"), window_end=F.col("until"), message_count=F.col("n"),
        min_calories=F.col("low"), max_calories=F.col("high"), changed=F.col("new"))


def open_windows(stored: DataFrame, latest: int | None) -> DataFrame:
    """Those of the ``stored`` windows that further records can still change, once ``latest`` is the largest time seen."""
    if latest is None:
        return stored.limit(0)
    end = F.col("window_end") + F.when(F.col("kind") == HOPPING, HOPPING_GRACE_MS).when(F.col("kind") == SESSION, SESSION_GAP_MS).otherwise(0)
    return stored.where((F.col("kind") != CLOCK) & (end > latest)).withColumn("changed", F.lit(False))


def grown_windows(feed: DataFrame, kept: DataFrame, latest: int | None) -> DataFrame:
    """The windows ``kept`` and those that records of ``feed`` (ms, milk_type, calories) open or add to.

    ``changed`` marks windows that got records. A row of kind ``clock`` has the largest time seen.
    """
    in_time = lambda end: F.lit(True) if latest is None else end > latest
    start = floor_to(F.col("ms"), TUMBLE_MS)
    tumbling = _rows(feed.where(in_time(start + TUMBLE_MS)).groupBy(start.alias("start")).count(), F.lit(TUMBLING),
                     window_start=F.col("start"), window_end=F.col("start") + TUMBLE_MS, message_count=F.col("count"))
    panes = feed.where("calories IS NOT NULL").groupBy(floor_to(F.col("ms"), HOP_ADVANCE_MS).alias("pane")).agg(
        F.sum(F.col("calories").cast("double")).alias("total"), F.count("*").alias("n"))
    hops = panes.select(F.explode(pane_windows(F.col("pane"), HOP_SIZE_MS, HOP_ADVANCE_MS)).alias("start"), "total", "n")
    hopping = _rows(hops.where(in_time(F.col("start") + HOP_SIZE_MS + HOPPING_GRACE_MS)), F.lit(HOPPING), window_start=F.col("start"),
                    window_end=F.col("start") + HOP_SIZE_MS, message_count=F.col("n"), total_calories=F.col("total"))
    fixed = kept.where(F.col("kind") != SESSION).unionByName(tumbling).unionByName(hopping)
    fixed = fixed.groupBy("kind", "window_start", "window_end").agg(
        F.sum("message_count").alias("n"), F.sum("total_calories").alias("total"), F.max("changed").alias("new"))
    fixed = _rows(fixed, F.col("kind"), window_start=F.col("window_start"), window_end=F.col("window_end"),
                  message_count=F.col("n"), total_calories=F.col("total"), changed=F.col("new"))
    buckets = feed.where(F.col("milk_type").isNotNull() & F.col("calories").isNotNull() & in_time(F.col("ms") + SESSION_GAP_MS)) \
        .groupBy("milk_type", F.floor(F.col("ms") / SESSION_GAP_MS)).agg(
            F.min("ms").alias("first"), F.max("ms").alias("last"), F.count("*").alias("n"), F.min("calories").alias("low"), F.max("calories").alias("high"))
    sessions = merge_sessions(kept.where(F.col("kind") == SESSION).unionByName(_rows(
        buckets, F.lit(SESSION), milk_type=F.col("milk_type"), window_start=F.col("first"), window_end=F.col("last"),
        message_count=F.col("n"), min_calories=F.col("low"), max_calories=F.col("high"))))
    clock = _rows(feed.agg(F.greatest(F.max("ms"), F.lit(latest)).alias("ms")), F.lit(CLOCK), window_end=F.col("ms"))
    return fixed.unionByName(sessions).unionByName(clock)


def window_records(windows: DataFrame, producer_id: str) -> DataFrame:
    """(topic, key, value) for rows of ``WINDOWS``, on the feed of their kind."""
    n = F.col("message_count").cast("int").alias("message_count")
    tumbling = windows.where(F.col("kind") == TUMBLING).select("window_start", "window_end", "message_count")
    hopping = windows.where(F.col("kind") == HOPPING).select(
        "window_start", "window_end", "total_calories", n, round_half_up_2(F.col("total_calories") / F.col("message_count")).alias("avg_calories_per_drink"))
    session = windows.where(F.col("kind") == SESSION).select(
        "milk_type", F.col("window_start").alias("session_start"), F.col("window_end").alias("session_end"),
        (F.col("window_end") - F.col("window_start")).alias("session_duration_ms"), n, "min_calories", "max_calories")
    return payloads.tumbling_records(tumbling, producer_id).unionByName(payloads.hopping_records(hopping, producer_id)) \
        .unionByName(payloads.session_records(session, producer_id))


def live_windows_query(stream: DataFrame, checkpoint: str, path: str, state_path: str, producer_id: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Publish tumbling, hopping and session results of a drink feed to the feed log at ``path`` as they change.

    A micro-batch that is repeated after a failure starts from the same stored windows and adds no record twice.
    """
    def advance(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = (spark.read.schema(WINDOWS).parquet(f"{state_path}/batch_id={batch_id - 1}") if batch_id
                  else spark.createDataFrame([], WINDOWS))
        clock = stored.where(F.col("kind") == CLOCK).first()
        latest = clock["window_end"] if clock else None
        kept = open_windows(stored, latest)
        rows = decode_drinks(batch, ["ts"]).select(epoch_ms("ts").alias("ms"), milk_type(F.col("milk")).alias("milk_type"), "calories").persist()
        grown_windows(rows, kept, latest).write.mode("overwrite").parquet(f"{state_path}/batch_id={batch_id}")
        rows.unpersist()
        grown = spark.read.schema(WINDOWS).parquet(f"{state_path}/batch_id={batch_id}")
        gone = kept.where(F.col("kind") == SESSION).join(grown.where(F.col("kind") == SESSION), ["milk_type", "window_start", "window_end"], "left_anti")
        withdrawn = window_records(gone.select(*_NAMES), producer_id).withColumn("value", F.lit(None).cast("string"))
        records = window_records(grown.where("changed"), producer_id).unionByName(withdrawn)
        append_batch(records.withColumn("partition", F.lit(0)).withColumn("ts", F.current_timestamp()).withColumn("place", F.lit(0)), path, batch_id, "place")

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(advance)
                  .trigger(**(trigger or {"availableNow": True})).start())


def current_results(records: DataFrame) -> DataFrame:
    """The last record of each topic and key in a feed; withdrawn keys are left out."""
    last = records.groupBy("topic", "key").agg(F.max_by("value", F.struct("partition", "offset")).alias("value"))
    return last.where("value IS NOT NULL")
