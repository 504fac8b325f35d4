"""Repairs of the result feeds, against a comparison with a plain JSON parser."""

import json

import pytest
from pyspark.sql import functions as F

from roastery.operators.repair import REPAIRED_TOPICS, json_form
from roastery.plans import jobs
from roastery.sources import feed_log, feeds


def test_json_texts_that_are_equal(spark):
    same = [('{"a":1,"b":"x"}', ' { "b" : "x", "a" : 1.0 } '), ("12", "1.2e1"), ("0", "-0.0"), ('{"a":"\\u0041"}', '{"a":"A"}'), ('{"a":null}', '{ "a": null}'), ("{}", "{ }")]
    other = [('{"a":1}', '{"a":"1"}'), ('{"a":1}', '{"a":1,"b":null}'), ('{"a":1}', '{"a":1}}'), ('{"a":1}', '{"a":1} x'), ("1", "1,2"), ("1", "1],[2"),
             ("9007199254740993", "9007199254740992"), ("1", "true"), ('{"a":10.25}', '{"a":10.250001}'), ("1", ""), ('{"a":1}', "null")]
    rows = spark.createDataFrame([(*p, True) for p in same] + [(*p, False) for p in other], "a string, b string, want boolean")
    wrong = rows.where(json_form(F.col("a")).eqNullSafe(json_form(F.col("b"))) != F.col("want"))
    assert wrong.collect() == []
    assert rows.where(json_form(F.col("a")).isNull()).count() == 0


def parsed(text):
    try:
        return json.loads(text)
    except ValueError:
        return "not JSON", text


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_repairs_leave_nothing_to_repair(spark, data_dir, scratch, tables):
    folder = f"{data_dir}/{tables}"
    right = {(r["topic"], r["key"]): r["value"] for r in jobs.window_feed_payloads(spark, folder).collect()}
    from roastery.plans import batch
    right |= {("high_calorie_count", r["key"]): str(r["count"]) for r in batch.high_calorie_count(spark, folder).collect()}
    right |= {("no_milk_calories_sum", r["key"]): str(r["total_calories"]) for r in batch.no_milk_calories_sum(spark, folder).collect()}

    # Made-up records: a right result in other words, one that was withdrawn, and one that nothing supports.
    feed = feeds.read_result_feed(spark, folder).select(*feeds.ENVELOPE.names)
    (topic, key), value = next(i for i in right.items() if i[0][0] == "producer_metrics_tumbling")
    reworded = json.dumps(dict(reversed(json.loads(value).items())), indent=1)
    extra = [(topic, key, reworded), ("producer_metrics_hopping", "hopping_0_30000", None), ("high_calorie_count", "other", "7")]
    late = spark.createDataFrame(extra, "topic string, key string, value string").withColumns(
        {"partition": F.lit(0), "offset": F.lit(10**6).cast("bigint"), "ts": F.timestamp_seconds(F.lit(4 * 10**9))})
    feed.union(late.select(*feed.columns)).write.parquet(f"{scratch}/result_feed.parquet")
    feeds.read_drink_feed(spark, folder).write.parquet(f"{scratch}/drink_feed.parquet")

    published = {}
    for r in sorted(feeds.read_result_feed(spark, scratch).collect(), key=lambda r: (r["ts"], r["partition"], r["offset"])):
        if r["topic"] in REPAIRED_TOPICS and r["key"] is not None:
            published[r["topic"], r["key"]] = r["value"]
    want = set()
    for at in right.keys() | published.keys():
        new, old = right.get(at), published.get(at)
        if old is None and new is not None:
            want.add((*at, "add", new, None))
        elif old is not None and new is None:
            want.add((*at, "withdraw", None, old))
        elif old is not None and parsed(old) != parsed(new):
            want.add((*at, "correct", new, old))
    got = jobs.result_feed_repair(spark, scratch, out_dir=f"{scratch}/out").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert (topic, key) not in {(r["topic"], r["key"]) for r in got}
    assert {r["action"] for r in got} == {"add", "correct", "withdraw"}

    log = feed_log.read_log(spark, f"{scratch}/out/result_feed")
    assert log.count() == len(want) == log.select("topic", "partition", "offset").distinct().count()
    assert jobs.result_feed_repair(spark, scratch, out_dir=f"{scratch}/out").count() == 0
