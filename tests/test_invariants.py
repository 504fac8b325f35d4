"""Invariants across operators on the odd tables: routes partition the
high-calorie records, the nutrition split partitions the decodable records,
window counts add up to the rows they cover, and results do not depend on
how the input is partitioned."""

from pyspark.sql import functions as F

from roastery.operators import decoding, routing, totals, windows
from roastery.sources import feeds


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_routes_and_splits_partition_their_inputs(spark, data_dir):
    d = feeds.read_drink_feed(spark, f"{data_dir}/odd")
    high = routing.high_calorie_filter(d)
    routed = routing.high_calorie_routing(d)
    assert routed.count() == high.where(F.col("milk").isNotNull()).count()
    assert routed.select("source_partition", "source_offset", "topic").distinct().count() == \
        routed.select("source_partition", "source_offset").distinct().count()
    n = feeds.read_nutrition_feed(spark, f"{data_dir}/odd")
    valid = decoding.nutrition_decode(n).where(F.col("calories").isNotNull()).count()
    hi, lo = routing.nutrition_high(n).count(), routing.nutrition_low(n).count()
    assert hi + lo == valid


def test_window_counts_add_up(spark, data_dir):
    d = feeds.read_drink_feed(spark, f"{data_dir}/odd")
    dec = decoding.decode_drinks(d, ["ts"])
    n_all = d.count()
    n_cal = dec.where(F.col("calories").isNotNull()).count()
    n_sess = dec.where(F.col("calories").isNotNull() & F.col("milk").isNotNull()).count()
    assert windows.tumbling_count(d).agg(F.sum("message_count")).first()[0] == n_all
    assert windows.hopping_avg_calories(d).agg(F.sum("message_count")).first()[0] == 3 * n_cal
    assert windows.session_calorie_stats(d).agg(F.sum("message_count")).first()[0] == n_sess


def test_results_do_not_depend_on_input_partitioning(spark, data_dir):
    d = feeds.read_drink_feed(spark, f"{data_dir}/odd")
    one, many = d.coalesce(1), d.repartition(7, "key")
    for op in (windows.hopping_avg_calories, windows.session_calorie_stats, totals.running_totals_changelog):
        assert _rows(op(one)) == _rows(op(many))


def test_last_commit_value_is_the_final_total(spark, data_dir):
    d = feeds.read_drink_feed(spark, f"{data_dir}/odd")
    per_commit = totals.running_totals_per_commit(d)
    last = {r["topic"]: r["value"] for r in per_commit.groupBy("topic").agg(
        F.max_by("value", "commit_start").alias("value")).collect()}
    assert last["high_calorie_count"] == totals.high_calorie_count(d).first()["count"]
    assert last["no_milk_calories_sum"] == totals.no_milk_calories_sum(d).first()["total_calories"]
    updates = {r["topic"]: r["n"] for r in per_commit.groupBy("topic").agg(F.sum("updates").alias("n")).collect()}
    changelog = {r["topic"]: r["count"] for r in totals.running_totals_changelog(d).groupBy("topic").count().collect()}
    assert updates == changelog
