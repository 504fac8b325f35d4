"""Hand-built inputs for boundary behaviour of the operators.

All rows here (product names, payloads, times) are made up for the tests.
"""

import datetime as dt

import pytest

from roastery.operators import decoding, joins, lateness, producer, results, routing, totals, windows
from roastery.sources import menu_csv
from roastery.sources.feeds import DRINK_FEED_SCHEMA, ENVELOPE

EPOCH = dt.datetime(1970, 1, 1)


def at(ms):
    return EPOCH + dt.timedelta(milliseconds=ms)


def drink(value, ms=1_000_000, partition=0, offset=0, key="Latte", producer_id="p1"):
    return ("coffee_products", key, value, partition, offset, at(ms), producer_id)


def feed(spark, rows):
    return spark.createDataFrame(rows, DRINK_FEED_SCHEMA)


def cal(c, milk=1):
    return '{"product_name":"Latte","milk":%s,"calories":%s}' % (milk, c)


def test_tolerant_decoding(spark):
    values = ['{"calories":200.9}', '{"calories":"200"}', '{calories:200}', '{"calories":2e2}',
              '{"calories":null}', '{}', 'oops', '{"calories":true}', '[]', '', None,
              '{"calories":-0.5}', '{"calories":2147483648}', '{"calories":"abc"}', '{"product_name":"x","size":"ta']
    df = feed(spark, [drink(v, offset=i) for i, v in enumerate(values)])
    out = {r["offset"]: r for r in decoding.drink_decode(df).collect()}
    assert [out[i]["calories"] for i in range(4)] == [200, 200, 200, 200]
    assert all(out[i]["calories"] is None for i in (4, 5, 7))
    assert out[11]["calories"] == 0
    assert out[12]["calories"] is None and out[13]["calories"] is None
    assert set(out) == {0, 1, 2, 3, 4, 5, 7, 11, 12, 13}


def test_strict_decoding_rejects(spark):
    values = ['{"milk":1,"calories":5}', '{"milk":1}', '{"calories":5}', 'oops', None, '{"milk":true,"calories":1}']
    df = feed(spark, [drink(v, offset=i) for i, v in enumerate(values)])
    rejected = sorted(r["offset"] for r in decoding.drink_reject_reasons(df).collect())
    assert rejected == [1, 2, 3, 4, 5]


def test_calorie_thresholds(spark):
    df = feed(spark, [drink(cal(c), offset=i) for i, c in enumerate([199, 200, 201])])
    assert [r["calories"] for r in routing.high_calorie_filter(df).collect()] == [201]
    n = spark.createDataFrame([("nutrition-info", k, v, p, o, t) for (_, k, v, p, o, t, _) in df.collect()], ENVELOPE)
    assert sorted(r["calories"] for r in routing.nutrition_high(n).collect()) == [200, 201]
    assert [r["calories"] for r in routing.nutrition_low(n).collect()] == [199]


def test_milk_branches(spark):
    df = feed(spark, [drink(cal(100, m), offset=i) for i, m in enumerate(["0", "5", "1", "-1", "null"])])
    got = {r["offset"]: r["branch"] for r in routing.milk_branches(df).collect()}
    assert got == {0: "no_milk", 1: "coconut_milk", 2: "other_milk", 3: "other_milk"}


def test_running_totals(spark):
    assert totals.high_calorie_count(feed(spark, [drink(cal(150))])).count() == 0
    big = feed(spark, [drink(cal(2_000_000_000, 0), offset=i) for i in range(2)])
    assert totals.no_milk_calories_sum(big).first()["total_calories"] == 4_000_000_000


def test_changelog_sequence(spark):
    rows = [drink(cal(300, 0), ms=1000, offset=0), drink(cal(100, 0), ms=2000, offset=1),
            drink(cal(250, 1), ms=3000, offset=2)]
    got = sorted((r["topic"], r["offset"], r["value"])
                 for r in totals.running_totals_changelog(feed(spark, rows), grain_ms=1500).collect())
    assert got == [("high_calorie_count", 0, 1), ("high_calorie_count", 2, 2),
                   ("no_milk_calories_sum", 0, 300), ("no_milk_calories_sum", 1, 400)]


def test_tumbling_boundaries(spark):
    df = feed(spark, [drink("x", ms=29_999, offset=0), drink("x", ms=30_000, offset=1)])
    got = sorted((r["window_start"], r["message_count"]) for r in windows.tumbling_count(df).collect())
    assert got == [(0, 1), (30_000, 1)]


def test_hopping_rounding_and_membership(spark):
    df = feed(spark, [drink(cal(201), ms=105_000)] + [drink(cal(0), ms=105_000, offset=i) for i in range(1, 200)])
    rows = windows.hopping_avg_calories(df).collect()
    assert sorted(r["window_start"] for r in rows) == [80_000, 90_000, 100_000]
    assert all(r["avg_calories_per_drink"] == 1.0 and r["message_count"] == 200 for r in rows)


def test_sessions(spark):
    rows = [drink(cal(120), ms=100_000, offset=0), drink(cal(80), ms=105_000, offset=1),
            drink(cal(250), ms=110_001, offset=2)]
    got = sorted(tuple(r) for r in windows.session_calorie_stats(feed(spark, rows)).collect())
    assert got == [("other_milk", 100_000, 105_000, 5_000, 2, 80, 120),
                   ("other_milk", 110_001, 110_001, 0, 1, 250, 250)]


def test_late_drops(spark):
    rows = [drink(cal(10), ms=101_000, offset=0), drink(cal(10), ms=120_000, offset=1),
            drink(cal(10), ms=102_000, offset=2)]
    df = feed(spark, rows)
    t = {r["window_start"]: r["message_count"] for r in lateness.tumbling_drop_late(df).collect()}
    assert t == {90_000: 1, 120_000: 1}
    h = {r["window_start"]: r["message_count"] for r in lateness.hopping_grace(df).collect()}
    assert h == {80_000: 1, 90_000: 2, 100_000: 3, 110_000: 1, 120_000: 1}


def test_interval_join_bounds(spark):
    def nut(k, c, ms, o):
        return (k, '{"product_name":"%s","calories":%d}' % (k, c), 0, o, at(ms))
    rows = [("nutrition-info",) + nut("A", 250, 1_000_000, 0)]
    for i, ms in enumerate([699_999, 700_000, 1_300_000, 1_300_001]):
        rows.append(("nutrition-info",) + nut("A", 100, ms, i + 1))
    rows.append(("nutrition-info",) + nut("B", 100, 1_000_000, 9))
    df = spark.createDataFrame(rows, ENVELOPE)
    got = sorted(r["low_offset"] for r in joins.calorie_pairs(df).collect())
    assert got == [2, 3]


def test_producer_reports(spark):
    rows = [drink("Caffè", ms=1000 * i, offset=i) for i in range(25)]
    got = sorted((r["total_messages"], r["is_final"], r["total_bytes"])
                 for r in producer.producer_progress(feed(spark, rows)).collect())
    assert got == [(10, False, 60), (20, False, 120), (25, True, 150)]
    rows20 = [drink("v", ms=0, offset=i) for i in range(20)]
    got20 = producer.producer_progress(feed(spark, rows20)).collect()
    assert sorted((r["total_messages"], r["is_final"]) for r in got20) == [(10, False), (20, False), (20, True)]
    assert all(r["messages_per_second"] is None for r in got20)


def test_csv_parsing(spark):
    header = ",".join(menu_csv.MENU_COLUMNS)
    good = '"Mocha, ""dark""",tall,0,1,350,201,1.5,0.5,0.0,10,100,30.0,1.0,20.0,150'
    lines = [("f.csv", 1, "﻿" + header), ("f.csv", 2, good + "\r"),
             ("f.csv", 3, good.replace(",201,", ",abc,")), ("f.csv", 4, good.replace(",201,", ",,")),
             ("f.csv", 5, good.replace(",201,", ",5.0,")), ("f.csv", 6, ""), ("f.csv", 7, good + ",extra"),
             ("f.csv", 8, good.replace(",201,", ", 201,")), ("f.csv", 9, good.replace(",1.5,", ",1e1,"))]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    rows = menu_csv.valid_menu_rows(df).collect()
    assert len(rows) == 1 and rows[0]["product_name"] == 'Mocha, "dark"' and rows[0]["calories"] == 201
    assert rows[0]["id"] == 1
    assert sorted(r["line_no"] for r in menu_csv.menu_csv_rejects(df).collect()) == [3, 4, 5, 6, 7, 8, 9]


def test_window_key_decode(spark):
    keys = ["Latte@1749297600000", "Latte", "a@5@9", "", "@7", "x@abc", None]
    df = spark.createDataFrame([("windowed_count", k, "1", 0, i, at(0)) for i, k in enumerate(keys)], ENVELOPE)
    got = {r["offset"]: (r["name"], r["window_time_text"]) for r in results.window_key_decode(df).collect()}
    assert got[0] == ("Latte", "2025-06-07 12:00:00")
    assert got[1] == ("Latte", None)
    assert got[2] == ("a", "1970-01-01 00:00:00")
    assert got[3] == ("", None) and got[4] == ("", "1970-01-01 00:00:00")
    assert got[5] == ("x", None) and got[6] == (None, None)


@pytest.mark.parametrize("every", [10])
def test_metrics_payload(spark, every):
    rows = [drink("v", ms=1000 * i, offset=i) for i in range(10)]
    rec = producer.producer_metrics_records(producer.producer_progress(feed(spark, rows), every)).collect()
    import json
    vals = [json.loads(r["value"]) for r in rec]
    assert list(vals[0]) == ["timestamp", "total_messages", "total_bytes", "messages_per_second"]
    assert vals[0]["timestamp"] == "1970-01-01T00:00:09.000Z"


def test_commit_regressions(spark):
    from roastery.operators import audit
    rows = [("g", "coffee_products", 0, 10, at(1000), None), ("g", "coffee_products", 0, 30, at(2000), None),
            ("g", "coffee_products", 0, 30, at(2000), None), ("g", "coffee_products", 0, 12, at(3000), None),
            ("g", "coffee_products", 1, 5, at(1000), None), ("h", "coffee_products", 0, 1, at(9000), None)]
    df = spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset bigint, "
                                     "commit_ts timestamp, metadata string")
    got = [(r["group_id"], r["partition"], r["committed_offset"], r["previous_offset"], r["reread_records"])
           for r in audit.commit_regressions(df, block_ms=1500).collect()]
    assert got == [("g", 0, 12, 30, 18)]


def test_resend_runs_and_redeliveries(spark):
    from roastery.operators import audit
    vals = ["A", "A", "A", "B", "B", "C"]
    rows = [drink(v, ms=1000, offset=i, key=None if v == "B" else "k") for i, v in enumerate(vals)]
    rows.append(drink("C", ms=1000, offset=5, key="k"))  # offset 5 delivered twice
    got = sorted(tuple(r) for r in audit.duplicate_delivery_audit(feed(spark, rows)).collect())
    assert got == [("redelivery", 0, 5, 2), ("resend", 0, 1, 2), ("resend", 0, 2, 3), ("resend", 0, 4, 2)]


def test_unmatched_readings_bounds(spark):
    def nut(k, c, ms, o):
        return ("nutrition-info", k, '{"product_name":"%s","calories":%d}' % (k, c), 0, o, at(ms))
    t = 10_000_000
    rows = [nut("A", 250, t, 0), nut("A", 100, t + 300_000, 1),      # exactly five minutes: a pair
            nut("B", 250, t, 2), nut("B", 100, t + 300_001, 3),      # one ms more: no pair
            nut("C", 250, t, 4), nut("C", 100, t, 5),                # same instant: a pair
            nut("D", 100, t + 600_000, 6), nut("D", 250, t, 7), nut("D", 100, t - 300_000, 8)]
    # A product with only high readings, spread over many blocks.
    rows += [nut("E", 300, t + 1_000 * i, 9 + i) for i in range(50)]
    n = spark.createDataFrame(rows, ENVELOPE)
    got = {r["key"]: (r["high_readings"], r["high_unmatched"], r["low_readings"], r["low_unmatched"])
           for r in joins.unmatched_readings(n).collect()}
    assert got == {"A": (1, 0, 1, 0), "B": (1, 1, 1, 1), "C": (1, 0, 1, 0), "D": (1, 0, 2, 1), "E": (50, 50, 0, 0)}


def test_pair_reports_match_brute_force(spark):
    import random
    rng = random.Random(11)
    # Made-up readings on a coarse time grid so boundaries and ties are frequent.
    rows, readings = [], []
    for o in range(400):
        k, c, ms = rng.choice("ABCD"), rng.choice([150, 199, 200, 260]), 10_000_000 + 60_000 * rng.randrange(40)
        rows.append(("nutrition-info", k, '{"product_name":"%s","calories":%d}' % (k, c), 0, o, at(ms)))
        readings.append((k, c >= 200, ms, o))
    n = spark.createDataFrame(rows, ENVELOPE)
    pairs = [(h, l) for h in readings for l in readings
             if h[0] == l[0] and h[1] and not l[1] and abs(h[2] - l[2]) <= 300_000]
    want = {}
    for k in {h[0] for h, _ in pairs}:
        kp = [(h, l) for h, l in pairs if h[0] == k]
        want[k] = (len(kp), len({h[3] for h, _ in kp}), len({l[3] for _, l in kp}))
    got = {r["key"]: (r["pair_count"], r["high_matched"], r["low_matched"])
           for r in joins.join_pairs_by_product(n).collect()}
    assert got == want
    matched = {h[3] for h, _ in pairs} | {l[3] for _, l in pairs}
    got = {r["key"]: (r["high_unmatched"], r["low_unmatched"]) for r in joins.unmatched_readings(n).collect()}
    assert got == {k: (sum(1 for r in readings if r[0] == k and r[1] and r[3] not in matched),
                       sum(1 for r in readings if r[0] == k and not r[1] and r[3] not in matched))
                   for k in {r[0] for r in readings}}


def test_missing_ranges_add_up_to_summary(spark):
    from roastery.operators import audit
    from roastery.sources.feeds import ENVELOPE
    # Made-up offsets with two holes (3-4 and 8) and a repeated delivery of offset 2.
    offsets = [0, 1, 2, 2, 5, 6, 7, 9]
    n = spark.createDataFrame([("nutrition-info", "k", "{}", 0, o, at(1_000 * o)) for o in offsets], ENVELOPE)
    got = sorted((r["first_missing"], r["last_missing"], r["missing_count"])
                 for r in audit.missing_offset_ranges(n).collect())
    assert got == [(3, 4, 2), (8, 8, 1)]
    summary = audit.feed_partition_summary(n).first()
    assert summary["missing_offsets"] == sum(c for _, _, c in got)
