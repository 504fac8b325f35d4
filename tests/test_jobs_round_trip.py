"""Applications that write feeds, checked by reading their records back:
JSON payloads parse to the rows they were built from, streamed reports equal
the batch ones, and every followed record gets one report line."""

import datetime as dt
import json

from pyspark.sql import functions as F

from roastery.operators import joins, producer, results, routing, windows
from roastery.plans import jobs, stream_jobs
from roastery.sources import feeds, menu_csv


def _ms(t):
    return round(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_window_feed_payloads_round_trip(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    d = feeds.read_drink_feed(spark, folder)
    got = {}
    for r in jobs.window_feed_payloads(spark, folder, out_dir=scratch).collect():
        got.setdefault(r["topic"], set()).add((r["key"], json.dumps(json.loads(r["value"]), sort_keys=True)))

    def want(rows, topic, key, fields, extra):
        out = set()
        for w in rows:
            obj = {f: w[f] for f in fields}
            obj.update(extra)
            out.add((key(w), json.dumps(obj, sort_keys=True)))
        assert got[topic] == out

    want(windows.tumbling_count(d).collect(), "producer_metrics_tumbling",
         lambda w: f"tumbling_{w['window_start']}_{w['window_end']}", ["window_start", "window_end", "message_count"],
         {"window_type": "tumbling", "window_duration_ms": 30000, "producer_id": "drink-producer"})
    want(windows.hopping_avg_calories(d).collect(), "producer_metrics_hopping",
         lambda w: f"hopping_{w['window_start']}_{w['window_end']}",
         ["window_start", "window_end", "total_calories", "message_count", "avg_calories_per_drink"],
         {"window_type": "hopping", "window_duration_ms": 30000, "advance_ms": 10000, "producer_id": "drink-producer"})
    want(windows.session_calorie_stats(d).collect(), "producer_metrics_session",
         lambda w: f"session_{w['milk_type']}_{w['session_start']}_{w['session_end']}",
         ["milk_type", "session_start", "session_end", "session_duration_ms", "message_count", "min_calories",
          "max_calories"],
         {"window_type": "session", "inactivity_gap_ms": 5000, "producer_id": "drink-producer"})


def test_producer_metrics_job_round_trip(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    reports = {(r["producer"], r["total_messages"], r["is_final"]): r
               for r in producer.producer_progress(feeds.read_drink_feed(spark, folder)).collect()}
    recs = jobs.producer_metrics_job(spark, folder, out_dir=scratch).collect()
    assert len(recs) == len(reports)
    for r in recs:
        assert (r["topic"], r["key"]) == ("producer_metrics", "producer_metrics")
        rep = reports[(r["producer"], r["total_messages"], r["is_final"])]
        v = json.loads(r["value"])
        assert list(v) == ["timestamp", "total_messages", "total_bytes", "messages_per_second"]
        assert v["total_messages"] == rep["total_messages"] and v["total_bytes"] == rep["total_bytes"]
        assert v["messages_per_second"] == rep["messages_per_second"]
        when = dt.datetime.fromisoformat(v["timestamp"].replace("Z", "+00:00"))
        assert _ms(when.replace(tzinfo=None)) == _ms(rep["report_ts"])


def test_producer_progress_stream_equals_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    cols = ["producer", "total_messages", "total_bytes", "report_ts", "messages_per_second"]
    got = stream_jobs.producer_progress_stream(spark, folder, scratch)
    want = producer.producer_progress(feeds.read_drink_feed(spark, folder)).where(~F.col("is_final"))
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == \
        sorted(tuple(r) for r in want.select(*cols).collect())


def test_nutrition_join_app_round_trip(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    nf = feeds.read_nutrition_feed(spark, folder)
    joined = jobs.nutrition_join_app(spark, folder, out_dir=scratch).collect()
    pairs = {(p["high_partition"], p["high_offset"], p["low_partition"], p["low_offset"]): p
             for p in joins.calorie_pairs(nf).collect()}
    assert len(joined) == len(pairs)
    for r in joined:
        p = pairs[(r["high_partition"], r["high_offset"], r["low_partition"], r["low_offset"])]
        assert r["topic"] == "joined-nutrition-info" and r["key"] == p["key"]
        if p["high_calorie_product"] is None or p["low_calorie_product"] is None:
            assert r["value"] is None
        else:
            v = json.loads(r["value"])
            assert list(v) == ["high_calorie_product", "high_calorie_value", "low_calorie_product",
                               "low_calorie_value"]
            assert [v[f] for f in v] == [p[f] for f in v]
    halves = spark.read.parquet(f"{scratch}/feeds").where("topic LIKE '%-calorie-nutrition'")
    split = routing.nutrition_split(nf)
    assert halves.where("topic = 'high-calorie-nutrition'").count() == split.where("high").count()
    assert halves.where("topic = 'low-calorie-nutrition'").count() == split.where("NOT high").count()


def test_results_console_report_one_line_per_record(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    lines = jobs.results_console_report(spark, folder, out_dir=scratch)
    followed = results.results_union(feeds.read_result_feed(spark, folder))
    assert lines.count() == followed.count()
    assert lines.where(~F.col("line").startswith(F.concat(F.lit("["), F.col("topic"), F.lit("]")))).count() == 0
    assert lines.where(F.col("line").isNull()).count() == 0


def test_menu_csv_publish_round_trip(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    rows = {(r["file_name"], r["line_no"]): r
            for r in menu_csv.parse_menu_lines(feeds.read_table(spark, folder, feeds.MENU_CSV))
            .where("reason IS NULL").collect()}
    recs = jobs.menu_csv_publish(spark, folder, out_dir=scratch).collect()
    assert len(recs) == len(rows)
    for r in recs:
        assert r["topic"] == "coffee-products" and r["key"] is None
        v = json.loads(r["value"], object_pairs_hook=lambda kv: kv)
        row = rows[(r["file_name"], r["line_no"])]
        assert [k for k, _ in v] == menu_csv.MENU_COLUMNS
        assert [x for _, x in v] == [row[c] for c in menu_csv.MENU_COLUMNS]


def test_session_merge_late_in_one_slice_equals_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    cols = ["milk_type", "session_start", "session_end", "message_count", "min_calories", "max_calories"]
    got = {tuple(r) for r in stream_jobs.session_merge_late(spark, folder, scratch, slices=1).select(*cols).collect()}
    batch = windows.session_calorie_stats(feeds.read_drink_feed(spark, folder))
    last_ms = _ms(feeds.read_drink_feed(spark, folder).agg(F.max("ts")).first()[0])
    closed = {tuple(r) for r in batch.where(F.col("session_end") + 5000 < last_ms).select(*cols).collect()}
    everything = {tuple(r) for r in batch.select(*cols).collect()}
    # One micro-batch drops nothing as late: every session closed by the
    # watermark is emitted as in batch, and nothing else is.
    assert closed <= got <= everything
