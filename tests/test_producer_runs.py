"""Reports of producers that have fallen silent."""

import time

import pytest
from pyspark.sql import functions as F

from roastery.plans import stream_jobs
from roastery.sources import feeds
from roastery.streaming.producer_runs import producer_runs_query, run_reports


def plain(rows, silence):
    runs = {}
    for producer, ms, size in sorted(rows):
        own = runs.setdefault(producer, [])
        if own and ms - own[-1][1] <= silence:
            own[-1][1:] = [ms, own[-1][2] + 1, own[-1][3] + size]
        else:
            own.append([ms, ms, 1, size])
    return sorted((p, *r) for p, own in runs.items() for r in own)


def found(reports):
    return sorted(map(tuple, reports.select("producer", F.unix_millis("run_start"), F.unix_millis("run_end"), "total_messages", "total_bytes").collect()))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_runs_in_any_order(spark, data_dir, scratch, tables):
    feed = feeds.read_drink_feed(spark, f"{data_dir}/{tables}")
    want = plain([tuple(r) for r in feed.select("producer", F.unix_millis("ts"), F.coalesce(F.octet_length("value"), F.lit(0))).collect()], 30_000)
    assert found(stream_jobs.producer_run_reports(spark, f"{data_dir}/{tables}", out_dir=f"{scratch}/whole")) == want
    # Late parts join runs that were reported before.
    for i in range(3):
        feed.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(3)) == i).write.mode("append").parquet(f"{scratch}/landed")
        stream = feeds.read_feed_stream(spark, f"{scratch}/landed", feeds.DRINK_FEED_SCHEMA)
        producer_runs_query(stream, f"{scratch}/checkpoint", f"{scratch}/runs").awaitTermination()
    assert found(run_reports(spark, f"{scratch}/runs")) == want


def test_silence_is_noticed_without_a_message(spark, scratch):
    spark.range(3).select(F.lit("p").alias("producer"), F.lit("ab").alias("value"), F.current_timestamp().alias("ts")).write.parquet(f"{scratch}/landed")
    stream = spark.readStream.schema("producer string, value string, ts timestamp").parquet(f"{scratch}/landed")
    query = producer_runs_query(stream, f"{scratch}/checkpoint", f"{scratch}/runs", 20_000, {"processingTime": "1 second"})
    reports, until = [], time.time() + 120
    while not reports and time.time() < until:
        time.sleep(3)
        if query.lastProgress:
            reports = run_reports(spark, f"{scratch}/runs").collect()
    query.stop()
    assert [(r["producer"], r["total_messages"], r["total_bytes"]) for r in reports] == [("p", 3, 6)]
