"""Windows that are published while they grow, against plain Python over the same slices."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roastery.functions.timecols import epoch_ms
from roastery.operators.decoding import decode_drinks
from roastery.operators.routing import milk_type
from roastery.plans import jobs, stream_jobs
from roastery.sources import feed_log, feeds


def plain(slices):
    """Message counts by key after all slices, where a window that has ended takes no more records."""
    counts, sessions, latest = defaultdict(int), defaultdict(list), None
    for rows in slices:
        for ms, _, calories in rows:
            start = ms // 30_000 * 30_000
            if latest is None or start + 30_000 > latest:
                counts[f"tumbling_{start}_{start + 30_000}"] += 1
            for k in range(3):
                start = ms // 10_000 * 10_000 - k * 10_000
                if calories is not None and (latest is None or start + 30_000 > latest - 5_000):
                    counts[f"hopping_{start}_{start + 30_000}"] += 1
        for ms, milk, calories in sorted(r for r in rows if r[1] is not None and r[2] is not None):
            if latest is not None and ms + 5_000 <= latest:
                continue
            touching = [s for s in sessions[milk] if s[0] - 5_000 <= ms <= s[1] + 5_000 and (s[3] or latest is None or s[1] + 5_000 > latest)]
            merged = [min([ms, *(s[0] for s in touching)]), max([ms, *(s[1] for s in touching)]), 1 + sum(s[2] for s in touching), True]
            sessions[milk] = [s for s in sessions[milk] if s not in touching] + [merged]
        for own in sessions.values():
            for s in own:
                s[3] = False
        latest = max([r[0] for r in rows] + ([latest] if latest is not None else []))
    return dict(counts) | {f"session_{milk}_{a}_{b}": n for milk, own in sessions.items() for a, b, n, _ in own}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_plain_version(spark, data_dir, scratch, tables):
    folder = f"{data_dir}/{tables}"
    got = stream_jobs.live_window_feeds(spark, folder, out_dir=scratch).collect()
    rows = decode_drinks(feeds.cut_slices(feeds.read_drink_feed(spark, folder), 4), ["ts", "_slice"]) \
        .select("_slice", epoch_ms("ts").alias("ms"), milk_type(F.col("milk")).alias("milk"), "calories").collect()
    want = plain([[tuple(r)[1:] for r in rows if r["_slice"] == i] for i in range(4)])
    assert {r["key"]: json.loads(r["value"])["message_count"] for r in got} == want
    # Only what windows are made of is written again.
    assert set(spark.read.parquet(f"{scratch}/landed").columns) == {"ts", "value", "range"}
    published = feed_log.read_log(spark, f"{scratch}/feeds")
    # Windows appear while they grow, and offsets have no gaps.
    assert published.count() > len(got)
    for r in published.groupBy("topic", "partition").agg(F.count("*").alias("n"), F.countDistinct("offset").alias("d"), F.max("offset").alias("top")).collect():
        assert r["n"] == r["d"] == r["top"] + 1


def test_growing_session_withdraws_its_old_key(spark, scratch):
    # Offsets 0 to 5, two seconds apart; the last record is 20 seconds behind.
    rows = [("coffee_products", "k", '{"milk":0,"calories":%d}' % (300 + i), 0, i, 1_000 + 2 * i if i < 5 else 989, "p") for i in range(6)]
    spark.createDataFrame(rows, "topic string, key string, value string, partition int, offset long, s long, producer string") \
        .withColumn("ts", F.timestamp_seconds("s")).drop("s").write.parquet(f"{scratch}/drink_feed.parquet")
    got = stream_jobs.live_window_feeds(spark, scratch, out_dir=f"{scratch}/out", slices=3).where("topic LIKE '%session'").collect()
    assert [r["key"] for r in got] == ["session_no_milk_1000000_1008000"]
    gone = feed_log.read_log(spark, f"{scratch}/out/feeds").where("value IS NULL").collect()
    assert [r["key"] for r in gone] == ["session_no_milk_1000000_1002000", "session_no_milk_1000000_1006000"]


def test_one_slice_gives_the_batch_results(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    got = stream_jobs.live_window_feeds(spark, folder, out_dir=scratch, slices=1)
    want = jobs.window_feed_payloads(spark, folder)
    assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()
