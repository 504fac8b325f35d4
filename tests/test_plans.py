"""Plan shape: batch queries stay JVM-side, never build cartesian products,
prune columns at the scan, and read (and so parse) a JSON feed once."""

import re

import pytest

from roastery.plans import batch

NAMES = ["hopping_avg_calories", "session_calorie_stats", "running_totals_changelog", "tumbling_drop_late",
         "calorie_interval_join", "producer_progress", "duplicate_delivery_audit", "lateness_profile",
         "high_calorie_count", "windowed_count", "approx_top_products", "menu_csv_rows",
         "join_pairs_by_product", "nutrition_join_unmatched", "approx_calorie_median_by_window",
         "session_gap_profile", "hopping_grace", "producer_rate_by_window"]

# Queries that parse JSON payloads: their final plan reads the payload column
# at most once (inputs written once are scanned without it).
DECODING = ["drink_decode", "hopping_avg_calories", "session_calorie_stats", "running_totals_changelog",
            "hopping_grace", "calorie_interval_join", "join_pairs_by_product", "nutrition_join_unmatched",
            "approx_calorie_median_by_window", "session_gap_profile", "windowed_calories"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, data_dir, name):
    plan = _plan(getattr(batch, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns(spark, data_dir):
    plan = _plan(batch.tumbling_count(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<ts:timestamp>" in plan


@pytest.mark.parametrize("name", DECODING)
def test_json_feed_read_once(spark, data_dir, name):
    df = getattr(batch, name)(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", final)
    assert sum(1 for cols in schemas if "value:string" in cols) <= 1
