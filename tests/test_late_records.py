"""Late records by partition, and totals looked up in kept state."""

import pytest
from pyspark.sql import functions as F

from roastery.operators import lateness, totals
from roastery.plans import stream_jobs
from roastery.sources import feeds
from roastery.streaming.late_records import hopping_windows, judged_records, tumbling_windows


def same(a, b):
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


@pytest.mark.parametrize(("tables", "slices"), [("sf0.001", 4), ("odd", 3)])
def test_late_feed_and_windows(spark, data_dir, scratch, tables, slices):
    feed = feeds.read_drink_feed(spark, f"{data_dir}/{tables}")
    got = stream_jobs.late_record_feed(spark, f"{data_dir}/{tables}", out_dir=scratch, slices=slices)
    want, latest = [], {}
    rows = feed.select("partition", "offset", F.unix_millis("ts").alias("ms")).orderBy("partition", "offset").collect()
    for p in {r["partition"] for r in rows}:
        top, offset, seen = None, None, None
        for r in (r for r in rows if r["partition"] == p):
            if r["offset"] != offset:
                top, offset = seen, r["offset"]
            ms = r["ms"]
            if top is not None:
                tumbling = int(ms // 30_000 * 30_000 + 30_000 <= top)
                hopping = sum(ms // 10_000 * 10_000 - k + 30_000 <= top - 5_000 for k in (0, 10_000, 20_000))
                if tumbling or hopping:
                    want.append((p, r["offset"], top, tumbling, hopping))
            seen = max(ms, seen or ms)
    found = got.select("partition", "offset", F.unix_millis("stream_time"), "missed_tumbling", "missed_hopping").collect()
    assert sorted(map(tuple, found)) == sorted(want) and want
    assert same(tumbling_windows(spark, scratch), lateness.tumbling_drop_late(feed))
    assert same(hopping_windows(spark, scratch).select("window_start", "window_end", "total_calories", "message_count", "avg_calories_per_drink"), lateness.hopping_grace(feed))


def test_payloads_are_shuffled_once(spark, data_dir):
    """Without automatic broadcasts, as where the size of the kept times isn't known."""
    feed = feeds.read_drink_feed(spark, f"{data_dir}/sf0.001")
    clocks = feed.groupBy("partition").agg(F.max(F.unix_millis("ts")).alias("latest"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = judged_records(feed, clocks)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The records meet their blocks' totals where they are, and the kept times come to them.
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 1, plan


def test_totals_are_looked_up_in_state(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    feed = feeds.read_drink_feed(spark, folder)
    count, total = totals.high_calorie_count(feed).first()["count"], totals.no_milk_calories_sum(feed).first()["total_calories"]
    got = {tuple(r) for r in stream_jobs.running_totals_lookup(spark, folder, out_dir=f"{scratch}/a").collect()}
    assert got == {("high-calorie-count-store", "total", count, count), ("no-milk-calories-sum-store", "total", total, total)}
    # No record has calories above 200, and then there is none at all.
    low = feed.where("value LIKE '%\"calories\":1%' AND value LIKE '%\"milk\":0%'").where(F.length(F.regexp_extract("value", '"calories":([0-9]+)}', 1)) < 3).limit(3)
    for name, rows, stores in (("b", low, ["no-milk-calories-sum-store"]), ("c", low.limit(0), [])):
        rows.write.parquet(f"{scratch}/{name}/drink_feed.parquet")
        assert [r["store"] for r in stream_jobs.running_totals_lookup(spark, f"{scratch}/{name}", out_dir=f"{scratch}/{name}/out").collect()] == stores
