"""Jobs that go on where they stopped, and the publisher's report of its rate."""

import json

from pyspark.sql import functions as F

from roastery.operators import audit, routing, totals
from roastery.plans import jobs, stream_jobs
from roastery.sources import feeds, menu_csv
from roastery.streaming.live_windows import current_results

FEEDS = {"no_milk_drinks", "coconut_milk_drinks", "other_milk_drinks", "high_calorie_count", "no_milk_calories_sum",
         "producer_metrics_tumbling", "producer_metrics_hopping", "producer_metrics_session"}


def test_application_takes_in_later_records_and_restarts(spark, data_dir, scratch):
    feed = feeds.read_drink_feed(spark, f"{data_dir}/sf0.001")
    sliced = feeds.cut_slices(feed, 3)

    def land(i):
        sliced.where(F.col("_slice") == i).drop("_slice").write.mode("append").parquet(f"{scratch}/drink_feed.parquet")

    def settle(queries):
        for q in queries:
            q.processAllAvailable()

    land(0)
    seen = []
    for later in (1, 2):
        running = stream_jobs.start_drink_analytics(spark, feeds.read_table_stream(spark, scratch, feeds.DRINK_FEED, feeds.DRINK_FEED_SCHEMA), f"{scratch}/out", {"processingTime": "0 seconds"})
        settle(running)
        land(later)
        settle(running)
        for q in running:
            q.stop()
        seen.append(stream_jobs.published_analytics(spark, f"{scratch}/out").groupBy("topic").count().collect())
    first, last = (dict(map(tuple, s)) for s in seen)
    assert set(last) == FEEDS and all(last[t] > first.get(t, 0) for t in FEEDS)
    got = stream_jobs.published_analytics(spark, f"{scratch}/out")
    routed, want = got.where("topic LIKE '%_drinks'"), routing.high_calorie_routing(feed).select("topic", "key", "value")
    routed = routed.select("topic", "key", "value")
    assert routed.exceptAll(want).count() == 0 and want.exceptAll(routed).count() == 0
    count = got.where("topic = 'high_calorie_count'").agg(F.max(F.col("value").cast("bigint"))).first()[0]
    assert count == totals.high_calorie_count(feed).first()["count"]
    windows = current_results(got.where("topic LIKE 'producer_metrics%'"))
    want = stream_jobs.live_window_feeds(spark, f"{data_dir}/sf0.001", out_dir=f"{scratch}/alone", slices=3)
    assert windows.exceptAll(want).count() == 0 and want.exceptAll(windows).count() == 0


def test_group_goes_on_from_its_own_commits(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    feed, commits = feeds.read_drink_feed(spark, folder), feeds.read_table(spark, folder, feeds.GROUP_OFFSETS)
    commits.write.parquet(f"{scratch}/group_offsets.parquet")
    sliced = feeds.cut_slices(feed, 2)
    for i in range(2):
        part = sliced.where(F.col("_slice") == i).drop("_slice")
        # The second landing delivers the first one's records again.
        (part if i == 0 else feed).write.mode("append").parquet(f"{scratch}/drink_feed.parquet")
        got = jobs.resume_from_offsets(spark, scratch, out_dir=f"{scratch}/out")
    want = audit.resume_from_offsets(feed, commits)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_publisher_reports_its_rate(spark, data_dir, scratch):
    sent = jobs.menu_table_publish(spark, f"{data_dir}/sf0.001", out_dir=scratch).count()
    reports = [json.loads(r["value"]) for r in spark.read.parquet(f"{scratch}/feeds/topic=producer_metrics").collect()]
    assert max(r["total_messages"] for r in reports) == sent
    assert all(r["messages_per_second"] > 0 for r in reports)


def test_whole_system_on_a_menu_export(spark, data_dir, scratch):
    for tables in ("sf0.001", "odd"):
        out = f"{scratch}/{tables}"
        got = {r["topic"]: r["total"] for r in stream_jobs.menu_to_results(spark, f"{data_dir}/{tables}", out_dir=out).collect()}
        rows = menu_csv.parse_menu_lines(feeds.read_table(spark, f"{data_dir}/{tables}", feeds.MENU_CSV)).where("reason IS NULL").collect()
        n, high = len(rows), [r["milk"] for r in rows if r["calories"] > 200]
        assert got == {
            "no_milk_drinks": high.count(0), "coconut_milk_drinks": high.count(5), "other_milk_drinks": len(high) - high.count(0) - high.count(5),
            "high_calorie_count": len(high), "no_milk_calories_sum": sum(r["calories"] for r in rows if r["milk"] == 0), "producer_metrics": n,
            "producer_metrics_tumbling": n, "producer_metrics_hopping": 3 * n, "producer_metrics_session": n}
        # The viewer reports each followed record once.
        lines = spark.read.parquet(f"{out}/report/lines")
        reports = n // 10 + 1
        assert lines.count() == lines.select("topic", "partition", "offset").distinct().count() == len(high) + 2 + reports


def test_whole_system_without_a_menu(spark, scratch):
    spark.createDataFrame([], "file_name string, line_no long, line string").write.parquet(f"{scratch}/menu_csv.parquet")
    got = stream_jobs.menu_to_results(spark, scratch, out_dir=f"{scratch}/out").collect()
    assert len(got) == 9 and {r["total"] for r in got} == {0}
