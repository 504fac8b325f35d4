"""Jobs that keep tables and feeds in order have a defined result where there are no rows."""

import pytest

from roastery.plans import jobs
from roastery.sources import feeds


@pytest.fixture()
def empty(spark, data_dir, scratch):
    for name in (feeds.DRINK_FEED, feeds.NUTRITION_FEED, feeds.RESULT_FEED, feeds.MENU_CSV, feeds.MENU_PRODUCTS):
        feeds.read_table(spark, f"{data_dir}/sf0.001", name).limit(0).write.parquet(feeds.table_path(scratch, name))
    return scratch


def test_empty_tables(spark, empty):
    assert {r["total"] for r in jobs.menu_to_pairs(spark, empty).collect()} == {0}
    for job in (jobs.menu_history, jobs.result_feed_repair, jobs.product_name_catalog):
        assert job(spark, empty).collect() == []


def test_results_without_a_feed_are_withdrawn(spark, data_dir, empty, scratch):
    """With no drink records, nothing supports what is published."""
    feeds.read_result_feed(spark, f"{data_dir}/sf0.001").write.mode("append").parquet(feeds.table_path(empty, feeds.RESULT_FEED))
    got = jobs.result_feed_repair(spark, empty, out_dir=f"{scratch}/out").collect()
    assert got and {(r["action"], r["value"]) for r in got} == {("withdraw", None)}
