"""Published JSON records and result-feed decoders against brute-force Python
over whole tables: parsed JSON, field order and values."""

import datetime as dt
import json
import re

from roastery.functions.payloads import DRINK_JSON_FIELDS, NUTRITION_JSON_FIELDS
from roastery.plans import batch
from roastery.sources import feeds


def ordered(text):
    return json.loads(text, object_pairs_hook=lambda kv: kv)


def test_menu_table_publish(spark, data_dir):
    folder = f"{data_dir}/odd"
    products = {r["id"]: r for r in feeds.read_table(spark, folder, feeds.MENU_PRODUCTS).collect()}
    recs = batch.menu_table_publish_records(spark, folder).collect()
    assert len(recs) == len(products)
    for r in recs:
        p = products[r["id"]]
        assert r["topic"] == "coffee_products" and r["key"] == p["product_name"]
        kv = ordered(r["value"])
        assert [k for k, _ in kv] == DRINK_JSON_FIELDS
        want = [p["product_name"], p["size"]] + [p[c] if p[c] is not None else 0 for c in DRINK_JSON_FIELDS[2:]]
        assert [v for _, v in kv] == want


def test_menu_split_feeds(spark, data_dir):
    folder = f"{data_dir}/odd"
    products = {r["id"]: r for r in feeds.read_table(spark, folder, feeds.MENU_PRODUCTS).collect()}
    recs = batch.menu_split_feeds(spark, folder).collect()
    assert len(recs) == 2 * len(products)
    for r in recs:
        p = products[r["id"]]
        fields = DRINK_JSON_FIELDS if r["topic"] == "drinks-info" else NUTRITION_JSON_FIELDS
        kv = ordered(r["value"])
        assert [k for k, _ in kv] == fields
        assert [v for _, v in kv] == [p[c] for c in fields]


def test_window_key_decode_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = [r for r in feeds.read_result_feed(spark, folder).collect()
            if r["topic"] in ("windowed_calories", "windowed_count")]
    got = {(r["partition"], r["offset"], r["name"], r["window_time_text"])
           for r in batch.window_key_decode(spark, folder).collect()}
    want = set()
    for r in rows:
        name, text = None, None
        if r["key"] is not None:
            parts = r["key"].split("@")
            while len(parts) > 1 and parts[-1] == "":
                parts.pop()
            name = parts[0] if parts else ""
            if len(parts) > 1 and re.fullmatch(r"[-+]?[0-9]+", parts[1]) and -2**63 <= int(parts[1]) < 2**63:
                t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(parts[1]))
                text = t.strftime("%Y-%m-%d %H:%M:%S")
        want.add((r["partition"], r["offset"], name, text))
    assert got == want


def test_result_decoders_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    res = feeds.read_result_feed(spark, folder).collect()

    def obj(v):
        try:
            o = json.loads(v) if v is not None else None
        except ValueError:
            return None
        return o if isinstance(o, dict) else None

    def typed(o, k, kind):
        v = None if o is None else o.get(k)
        if kind is int:
            return v if isinstance(v, int) and not isinstance(v, bool) else None
        if kind is float:
            return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        return v if isinstance(v, str) else None

    joined = {(r["partition"], r["offset"]): r for r in batch.joined_result_decode(spark, folder).collect()}
    for r in res:
        if r["topic"] != "joined-nutrition-info":
            continue
        o = obj(r["value"])
        g = joined[(r["partition"], r["offset"])]
        assert g["high_calorie_product"] == typed(o, "high_calorie_product", str)
        assert g["low_calorie_value"] == typed(o, "low_calorie_value", int)

    windows = {(r["topic"], r["partition"], r["offset"]): r for r in batch.window_result_decode(spark, folder).collect()}
    for r in res:
        if not r["topic"].startswith("producer_metrics_"):
            continue
        o = obj(r["value"])
        g = windows[(r["topic"], r["partition"], r["offset"])]
        start = typed(o, "window_start", int)
        assert g["window_start"] == (start if start is not None else typed(o, "session_start", int))
        assert g["message_count"] == typed(o, "message_count", int)
        assert g["avg_calories"] == typed(o, "avg_calories_per_drink", float)

    metrics = {(r["partition"], r["offset"]): r for r in batch.producer_metrics_decode(spark, folder).collect()}
    for r in res:
        if r["topic"] != "producer_metrics":
            continue
        o = obj(r["value"])
        g = metrics[(r["partition"], r["offset"])]
        assert g["total_messages"] == typed(o, "total_messages", int)
        assert g["messages_per_second"] == typed(o, "messages_per_second", float)
        ts = typed(o, "timestamp", str)
        if ts is not None and g["report_time"] is not None:
            want = dt.datetime.fromisoformat(ts.replace("Z", "+00:00")).replace(tzinfo=None)
            assert g["report_time"] == want
