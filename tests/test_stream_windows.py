"""Streamed windows equal the batch windows.

All input lands in one micro-batch, so no record is behind the watermark yet;
one extra record a day later moves the watermark past every real window, so
each real window and session is closed and emitted. The streamed results must
then equal the batch operators' results, out-of-order records included.
"""

import datetime as dt

from pyspark.sql import functions as F

from roastery.operators import windows
from roastery.plans import stream_jobs
from roastery.sources import feeds


def _with_closing_record(spark, data_dir, scratch):
    feed = feeds.read_drink_feed(spark, f"{data_dir}/odd")
    last = feed.agg(F.max("ts")).first()[0]
    # A made-up record one day after the last one; it only closes windows.
    closing = spark.createDataFrame(
        [("coffee_products", "closer", '{"milk": 0, "calories": 1}', 0, 10**9, last + dt.timedelta(days=1), "p")],
        feed.schema)
    feed.unionByName(closing).write.parquet(f"{scratch}/drink_feed.parquet")
    return last


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_windows_equal_batch(spark, data_dir, scratch):
    last = _with_closing_record(spark, data_dir, scratch)
    last_ms = int(last.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    feed = feeds.read_drink_feed(spark, scratch)

    cols = ["window_start", "window_end", "message_count"]
    real = F.col("window_start") <= last_ms
    got = stream_jobs.tumbling_count_stream(spark, scratch, f"{scratch}/t").where(real)
    assert _rows(got, cols) == _rows(windows.tumbling_count(feed).where(real), cols)

    cols = ["window_start", "window_end", "total_calories", "message_count", "avg_calories_per_drink"]
    got = stream_jobs.hopping_avg_stream(spark, scratch, f"{scratch}/h").where(real)
    assert _rows(got, cols) == _rows(windows.hopping_avg_calories(feed).where(real), cols)

    cols = ["milk_type", "session_start", "session_end", "session_duration_ms", "message_count",
            "min_calories", "max_calories"]
    real = F.col("session_start") <= last_ms
    got = stream_jobs.session_stats_stream(spark, scratch, f"{scratch}/s").where(real)
    want = windows.session_calorie_stats(feed).where(real)
    assert got.count() > 0
    assert _rows(got, cols) == _rows(want, cols)
