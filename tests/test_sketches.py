"""Sketch-based queries stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from roastery.functions.timecols import epoch_ms
from roastery.operators.decoding import decode_drinks
from roastery.plans import batch
from roastery.sources import feeds


def test_distinct_products_within_5_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    d = feeds.read_drink_feed(spark, folder).where("key IS NOT NULL")
    exact = {r[0]: (r[1], r[2]) for r in d.groupBy((epoch_ms("ts") - epoch_ms("ts") % 300000).alias("w"))
             .agg(F.count_distinct("key"), F.count(F.lit(1))).collect()}
    got = batch.approx_distinct_products_per_window(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, m = exact[r["window_start"]]
        assert abs(r["distinct_keys_estimate"] - n) <= 0.05 * n and r["message_count"] == m


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_median_ranks_within_1_percent(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    d = decode_drinks(feeds.read_drink_feed(spark, folder), ["ts"]).where("calories IS NOT NULL")
    values = {}
    for r in d.select(epoch_ms("ts").alias("ms"), "calories").collect():
        base = r["ms"] - r["ms"] % 10000
        for k in range(3):
            values.setdefault(base - k * 10000, []).append(r["calories"])
    for r in batch.approx_calorie_median_by_window(spark, folder).collect():
        v = sorted(values[r["window_start"]])
        n = len(v)
        assert r["message_count"] == n
        for q, got in ((0.5, r["median_calories"]), (0.9, r["p90_calories"])):
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= tol + 1


def test_top_products_exact_heads(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    d = feeds.read_drink_feed(spark, folder).where("key IS NOT NULL")
    total = d.count()
    counts = sorted(((r[1], r[0]) for r in d.groupBy("key").count().collect()), reverse=True)
    got = {r["key"]: r for r in batch.approx_top_products(spark, folder).collect()}
    assert len(got) <= 20
    for c, k in counts[:20]:
        if c >= 0.01 * total:
            assert k in got and abs(got[k]["estimated_count"] - c) <= 0.001 * total
    assert all(r["estimated_count"] >= 0.005 * total for r in got.values())
    assert sorted(r["rank"] for r in got.values()) == list(range(1, len(got) + 1))


def test_session_gap_profile_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    d = decode_drinks(feeds.read_drink_feed(spark, folder), ["ts"]).where("milk IS NOT NULL AND calories IS NOT NULL")
    by_type = {}
    for r in d.select("milk", epoch_ms("ts").alias("ms")).collect():
        t = "no_milk" if r["milk"] == 0 else "coconut_milk" if r["milk"] == 5 else "other_milk"
        by_type.setdefault(t, []).append(r["ms"])
    got = {r["milk_type"]: r for r in batch.session_gap_profile(spark, folder).collect()}
    for t, ms in by_type.items():
        ms.sort()
        gaps = sorted(b - a for a, b in zip(ms, ms[1:]))
        g = got[t]
        assert g["gap_count"] == len(gaps) and g["max_gap_ms"] == gaps[-1]
        assert g["session_breaks"] == sum(1 for x in gaps if x > 5000)
        n = len(gaps)
        ranks = [i + 1 for i, x in enumerate(gaps) if x == g["median_gap_ms"]]
        assert ranks and min(abs(rk - 0.5 * n) for rk in ranks) <= max(1, 0.01 * n) + 1
