"""Streaming forms agree with the batch operators, and survive a restart."""

from pyspark.sql import functions as F

from roastery.operators import joins, routing, totals
from roastery.plans import stream_jobs
from roastery.sources import feeds


def test_running_totals_stream_equals_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    d = feeds.read_drink_feed(spark, folder)
    count = stream_jobs.high_calorie_count_stream(spark, folder, f"{scratch}/c").collect()
    total = stream_jobs.no_milk_sum_stream(spark, folder, f"{scratch}/s").collect()
    assert [tuple(r) for r in count] == [tuple(r) for r in totals.high_calorie_count(d).collect()]
    assert [tuple(r) for r in total] == [tuple(r) for r in totals.no_milk_calories_sum(d).collect()]


def test_restart_neither_loses_nor_double_counts(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    d = feeds.read_drink_feed(spark, folder)
    got = {r["topic"]: r["value"] for r in stream_jobs.running_totals_restart(spark, folder, scratch).collect()}
    assert got["high_calorie_count"] == totals.high_calorie_count(d).first()["count"]
    assert got["no_milk_calories_sum"] == totals.no_milk_calories_sum(d).first()["total_calories"]


def test_routing_stream_equals_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    s = stream_jobs.milk_routing_stream(spark, folder, scratch)
    b = routing.high_calorie_routing(feeds.read_drink_feed(spark, folder))
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


def test_join_stream_equals_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    cols = ["high_partition", "high_offset", "low_partition", "low_offset"]
    s = stream_jobs.nutrition_join_stream(spark, folder, scratch).select(*cols)
    b = joins.calorie_pairs(feeds.read_nutrition_feed(spark, folder)).select(*cols)
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


def test_staging_partitions_by_hour(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    staged = stream_jobs.drink_feed_stage(spark, folder, scratch)
    assert staged.where(F.unix_millis("hour") != F.unix_millis("ts") - F.unix_millis("ts") % 3600000).count() == 0
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    assert staged.count() + quarantined == feeds.read_drink_feed(spark, folder).count()


def test_stream_application_matches_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    d = feeds.read_drink_feed(spark, folder)
    out = stream_jobs.drink_stream_analytics(spark, folder, scratch)
    routed = out.where(F.col("topic").endswith("_drinks")).select("topic", "key", "value")
    want = routing.high_calorie_routing(d).select("topic", "key", "value")
    assert routed.exceptAll(want).count() == 0 and want.exceptAll(routed).count() == 0
    counts = [int(r["value"]) for r in out.where("topic = 'high_calorie_count'").collect()]
    assert max(counts) == totals.high_calorie_count(d).first()["count"]
    sums = [int(r["value"]) for r in out.where("topic = 'no_milk_calories_sum'").collect()]
    assert max(sums) == totals.no_milk_calories_sum(d).first()["total_calories"]


def test_staging_resumes_without_loss_or_duplicates(spark, data_dir, scratch):
    from roastery.operators.decoding import drink_decode
    from roastery.streaming import queries as Q
    folder = f"{data_dir}/sf0.001"
    feed = feeds.read_drink_feed(spark, folder)
    slices = feeds.land_feed(feed, f"{scratch}/landed", 4)
    source = f"{scratch}/source"
    for phase in ([0, 1], [2, 3]):
        for i in phase:
            spark.read.parquet(slices[i]).write.mode("append").parquet(source)
        stream = feeds.read_feed_stream(spark, source, feeds.DRINK_FEED_SCHEMA, max_files_per_trigger=2)
        Q.staging_query(stream, f"{scratch}/checkpoint", f"{scratch}/staged", f"{scratch}/quarantine").awaitTermination()
    staged = spark.read.parquet(f"{scratch}/staged").drop("hour")
    want = drink_decode(feed)
    assert staged.count() == want.count()
    assert staged.select(*want.columns).exceptAll(want).count() == 0


def test_progress_stream_goes_on_from_its_counters(spark, data_dir, scratch):
    from roastery.operators.producer import producer_progress
    from roastery.streaming import queries as Q
    # One producer's name is removed for the test.
    feed = feeds.read_drink_feed(spark, f"{data_dir}/sf0.001")
    first = feed.agg(F.min("producer")).first()[0]
    feed = feed.withColumn("producer", F.when(F.col("producer") != first, F.col("producer")))
    cuts = feed.select(F.expr("percentile_approx(ts, array(0.3, 0.6))")).first()[0]
    parts = [F.col("ts") < cuts[0], (F.col("ts") >= cuts[0]) & (F.col("ts") < cuts[1]), F.col("ts") >= cuts[1]]
    for part in parts:
        feed.where(part).write.mode("append").parquet(f"{scratch}/landed")
        stream = feeds.read_feed_stream(spark, f"{scratch}/landed", feeds.DRINK_FEED_SCHEMA)
        Q.producer_progress_query(stream, f"{scratch}/checkpoint", f"{scratch}/reports", f"{scratch}/counters").awaitTermination()
    got = spark.read.parquet(f"{scratch}/reports").drop("batch_id")
    want = producer_progress(feed).where("NOT is_final")
    assert got.where("producer IS NULL").count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
