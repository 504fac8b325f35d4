"""Inputs that a lenient reader would take for valid, feeds without a qualifying record, and feeds of several files."""

import pytest
from pyspark.sql import functions as F

from roastery.functions.timecols import iso_utc_millis, utc_text
from roastery.operators import decoding, results
from roastery.operators.decoding import decode_drinks
from roastery.plans import jobs, stream_jobs
from roastery.sources import feeds, menu_csv

# (value, calories, is an object); all made up for the test.
VALUES = [
    ('{"calories":300}', 300, True), (' \n{calories:300}', 300, True), ('{"calories":300} junk', None, False), ('{"calories":300}{"a":1}', None, False),
    ('{"calories":300},{"calories":1}', None, False), ('{"calories":300}]}', None, False), ('{"calories":"300\\n"}', None, True),
    ('{"calories":199.99999999999999999999999999999999}', 199, True), ('{"calories":-0.9}', 0, True), ('{"calories":".5"}', 0, True),
    ('{"calories":2.5e2}', 250, True), ('{"calories":1e400}', None, True), ('{"calories":2147483648}', None, True), ("[1]", None, False),
    ("null", None, False), ("", None, False), ("{}", None, True), (None, None, False), ('{"calories":3', None, False),
]


def envelope(spark, values, topic="coffee_products"):
    rows = [(topic, "k", v, 0, i, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, key string, value string, partition int, offset bigint, s bigint") \
        .select("topic", "key", "value", "partition", "offset", F.timestamp_seconds("s").alias("ts"))


def test_only_one_whole_object_decodes(spark):
    feed = envelope(spark, [v for v, *_ in VALUES])
    for decode in (decoding.decode_drinks, decoding.decode_nutrition):
        rows = decode(feed, ["offset"]).orderBy("offset").collect()
        assert [(r["calories"], r["is_object"]) for r in rows] == [(c, o) for _, c, o in VALUES]


def test_result_values_are_whole_objects(spark):
    good = '\n{"high_calorie_product":"a","high_calorie_value":300,"low_calorie_product":"b","low_calorie_value":"x"}'
    rows = results.joined_result_decode(envelope(spark, [good, good + " junk", "[]"], results.JOINED_TOPIC)).orderBy("offset").collect()
    assert [(r["high_calorie_product"], r["high_calorie_value"], r["low_calorie_value"]) for r in rows] == [("a", 300, None), (None,) * 3, (None,) * 3]


FIFTEEN = ',Tall,0,1,2,3,1.5,1,1,1,1,1,1,1,1'


@pytest.mark.parametrize("line, reason", [
    (FIFTEEN, None), ("," + FIFTEEN, "expected 15 fields, found 16"), ("a" + FIFTEEN + "\r", None), ("a" + FIFTEEN + "\r\r", "caffeine_mg is not a 32-bit integer"),
    ('"' + "x" * 100_000 + '"' + FIFTEEN, None), ('"' + '""' * 100_000 + '"' + FIFTEEN, None), ('a"b' + FIFTEEN, "malformed CSV quoting"),
])
def test_menu_lines(spark, line, reason):
    row = menu_csv.parse_menu_lines(spark.createDataFrame([("f", 2, line)], "file_name string, line_no bigint, line string")).first()
    assert row["reason"] == reason
    if reason is None:
        assert row["size"] == "Tall" and row["caffeine_mg"] == 1


def test_window_keys_and_totals(spark):
    bad = envelope(spark, ["1"], "windowed_count").withColumn("key", F.lit("a@-9223372036854775808"))
    assert results.window_key_decode(bad).first()["window_time"] is None
    assert "bad window key" in results.results_console_report(bad).first()["line"]
    assert results.latest_running_totals(envelope(spark, ["\t 42\n"], "high_calorie_count")).first()["value"] == 42


def test_utc_text_in_a_zone_with_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = F.timestamp_millis(F.col("ms"))
        rows = spark.createDataFrame([(1741487400123,), (-1,)], "ms bigint").select(utc_text(at), iso_utc_millis(at)).collect()
        assert [tuple(r) for r in rows] == [("2025-03-09 02:30:00", "2025-03-09T02:30:00.123Z"), ("1969-12-31 23:59:59", "1969-12-31T23:59:59.999Z")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("job", [
    jobs.high_calorie_routing, jobs.nutrition_high, jobs.nutrition_low, jobs.nutrition_join_app, stream_jobs.milk_routing_stream,
    stream_jobs.running_totals_restart, stream_jobs.session_merge_late, stream_jobs.nutrition_join_stream,
])
def test_nothing_qualifies(spark, scratch, job):
    feed = envelope(spark, ["oops", None])
    feed.withColumn("producer", F.lit("p")).coalesce(1).write.parquet(f"{scratch}/drink_feed.parquet")
    feed.coalesce(1).write.parquet(f"{scratch}/nutrition_feed.parquet")
    assert job(spark, scratch, out_dir=f"{scratch}/out").collect() == []


def test_late_sessions_do_not_depend_on_files(spark, data_dir, scratch):
    feed = feeds.read_drink_feed(spark, f"{data_dir}/sf0.001")
    found = []
    for n in (1, 8):
        feed.repartition(n).write.parquet(f"{scratch}/{n}/drink_feed.parquet")
        found.append(sorted(map(tuple, stream_jobs.session_merge_late(spark, f"{scratch}/{n}").collect())))
    assert found[0] == found[1]
    assert sum(r[4] for r in found[0]) > 0


def test_values_that_only_look_like_one_object(spark):
    nines = "199." + "9" * 40
    # Made up: values that close what the parser puts around them, and numbers that a double rounds up.
    values = {'{"calories":300}],"end of value":true,"x":[{"a":1}': None, '{"calories":300},{"a":1': None, '{"calories":300}]': None, '{"calories":300},': None,
              '{"calories":300},{"hash of value":"1"}]': None, '{"calories":%s}' % nines: 199, '{"calories":"%s"}' % nines: 199, '{"calories":-%s}' % nines: -199,
              '{"calories":2.5e2}': 250, '{"calories":"-0.9"}': 0, '{"calories":2147483648}': None, '{"calories":-2147483648}': -2147483648, '{calories:"007"}': 7,
              '{"calories":" 7"}': None, '{"calories":".5"}': 0, '{"calories":"5."}': 5, '{"calories":true}': None, '{"calories":[3]}': None}
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r["value"]: r["calories"] for r in decode_drinks(df).collect()}
    assert got == values
    assert [r["is_object"] for r in decode_drinks(df.limit(5)).collect()] == [False] * 5
