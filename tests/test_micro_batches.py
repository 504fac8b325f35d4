"""Feeds read in many bounded micro-batches give the results of one."""

import os

from pyspark.sql import functions as F

from roastery.operators import windows
from roastery.plans import batch, stream_jobs
from roastery.sources import feeds
from roastery.streaming.queries import MERGE_SESSIONS_EARLY, session_stats_query


def batches(out):
    return len([f for f in os.listdir(f"{out}/checkpoint/commits") if f.isdigit()])


def test_a_feed_of_many_files_is_read_in_many_batches(spark, data_dir, scratch):
    feed = feeds.read_drink_feed(spark, f"{data_dir}/sf0.01")
    feed.repartition(12).write.parquet(f"{scratch}/drink_feed.parquet")
    got = stream_jobs.high_calorie_count_stream(spark, scratch, f"{scratch}/count", batch_bytes=1).collect()
    assert got == batch.high_calorie_count(spark, scratch).collect()
    assert batches(f"{scratch}/count") >= 12
    routed = stream_jobs.milk_routing_stream(spark, scratch, f"{scratch}/milk", batch_bytes=1)
    want = batch.high_calorie_routing(spark, scratch).select(*routed.columns)
    assert sorted(map(repr, routed.collect())) == sorted(map(repr, want.collect()))


def test_windows_over_offset_ranges(spark, data_dir, scratch):
    """Without late records, closed windows are the same however the feed is cut."""
    feed = feeds.read_drink_feed(spark, f"{data_dir}/sf0.01").where("partition = 0")
    in_order = feed.withColumn("ts", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("offset")))
    in_order.write.parquet(f"{scratch}/drink_feed.parquet")
    want = {tuple(r) for r in windows.tumbling_count(in_order).collect()}
    for slices in (1, 5):
        got = [tuple(r) for r in stream_jobs.tumbling_count_stream(spark, scratch, f"{scratch}/{slices}", slices).collect()]
        # The last window stays open.
        assert len(got) == len(set(got)) == len(want) - 1 and set(got) < want
    assert batches(f"{scratch}/5") >= 5
    again = stream_jobs.tumbling_count_stream(spark, scratch, f"{scratch}/5", 5).collect()
    assert sorted(map(tuple, again)) == sorted(got)


def test_a_session_query_leaves_the_settings_alone(spark, data_dir, scratch):
    before = spark.conf.get(MERGE_SESSIONS_EARLY)
    spark.conf.set(MERGE_SESSIONS_EARLY, "false")
    try:
        stream = feeds.read_table_stream(spark, f"{data_dir}/sf0.001", feeds.DRINK_FEED, feeds.DRINK_FEED_SCHEMA)
        query = session_stats_query(stream, f"{scratch}/checkpoint", f"{scratch}/sessions")
        assert spark.conf.get(MERGE_SESSIONS_EARLY) == "false"
        query.awaitTermination()
        plan = query._jsq.explainInternal(False)
        # One merge before the shuffle, one after it.
        assert plan.count("MergingSessions") == 2, plan
    finally:
        spark.conf.set(MERGE_SESSIONS_EARLY, before)


def test_cutting_a_large_feed_shuffles_no_records(spark, data_dir):
    """Without automatic broadcasts, as with a feed too large for them."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = feeds.cut_slices(feeds.read_drink_feed(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan
