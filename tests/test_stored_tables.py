"""Tables that jobs keep up to date: merged menu exports, reloads, and the latest record per key."""

import pytest
from pyspark.sql import functions as F

from roastery.plans import jobs
from roastery.sources import feeds, menu_csv, product_table
from roastery.streaming.keyed_table import current_records, keyed_table_query


def identity(r):
    return r["product_name"], r["size"], r["milk"], r["whip"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_menu_refresh(spark, data_dir, scratch, tables):
    folder = f"{data_dir}/{tables}"
    old = feeds.read_table(spark, folder, feeds.MENU_PRODUCTS).orderBy("id").collect()
    lines = menu_csv.parse_menu_lines(feeds.read_table(spark, folder, feeds.MENU_CSV)).where("reason IS NULL")
    want = {identity(r): (r["id"], *[r[c] for c in menu_csv.MENU_COLUMNS]) for r in old}
    known = set(want)
    for r in lines.orderBy("file_name", "line_no").collect():
        want[identity(r)] = (want.get(identity(r), (None,))[0], *[r[c] for c in menu_csv.MENU_COLUMNS])
    got = jobs.menu_refresh(spark, folder, out_dir=f"{scratch}/1").collect()
    assert len(got) == len(want) == len({r["id"] for r in got})
    for r in got:
        new_id = identity(r) not in known
        assert tuple(r)[1:] == want[identity(r)][1:]
        assert r["id"] > old[-1]["id"] if new_id else r["id"] == want[identity(r)][0]
    again = product_table.merge_products(spark.createDataFrame(got, product_table.read_parquet_table(spark, f"{scratch}/1/coffee_products").schema), lines)
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_a_write_that_fails_half_way_leaves_the_table(spark, scratch):
    path = f"{scratch}/table"
    rows = spark.range(0, 1000, numPartitions=4)
    product_table.write_parquet_table(rows.where("id < 10"), path)
    with pytest.raises(Exception, match="breaks off"):
        product_table.write_parquet_table(rows.withColumn("id", F.when(F.col("id") == 990, F.raise_error(F.lit("breaks off"))).otherwise(F.col("id")).cast("bigint")), path)
    assert product_table.read_parquet_table(spark, path).count() == 10
    product_table.write_parquet_table(rows, path)
    assert product_table.read_parquet_table(spark, path).count() == 1000
    first = product_table.table_versions(spark, path)[0]
    assert product_table.read_parquet_table(spark, path, first).count() == 10


def test_reload_keeps_the_table_schema(spark, data_dir, scratch):
    folder, path = f"{data_dir}/sf0.001", f"{scratch}/table"
    products = feeds.read_table(spark, folder, feeds.MENU_PRODUCTS)
    turned = products.select(*reversed(products.columns))
    turned.limit(3).write.parquet(path)
    got = jobs.menu_table_reload(spark, folder, table_path=path)
    assert got.columns == turned.columns
    assert [r["id"] for r in got.orderBy("id").collect()] == list(range(1, products.count() + 1))
    other = f"{scratch}/other"
    products.withColumn("calories", F.col("calories").cast("string")).write.parquet(other)
    with pytest.raises(ValueError, match="do not fit"):
        jobs.menu_table_reload(spark, folder, table_path=other)
    assert spark.read.parquet(other).count() == products.count()


def test_latest_records_in_any_order(spark, scratch):
    schema = feeds.RESULT_FEED_SCHEMA
    # (key, value, offset) by arrival: an update, a deletion, late older records, a key that comes back, no key.
    batches = [[("a", "1", 1), ("b", "1", 2)], [("a", None, 7), ("b", "3", 9), ("", "x", 1)], [("a", "2", 3), ("b", "2", 4)],
               [("a", "2", 3), (None, "9", 99)], [("b", None, 12), ("c", None, 1)], [("b", "5", 13)]]
    for batch in batches:
        rows = [("windowed_count", k, v, 0, o) for k, v, o in batch]
        spark.createDataFrame(rows, "topic string, key string, value string, partition int, offset bigint") \
            .withColumn("ts", F.timestamp_seconds("offset")).write.mode("append").parquet(f"{scratch}/feed")
        stream = feeds.read_feed_stream(spark, f"{scratch}/feed", schema)
        keyed_table_query(stream, f"{scratch}/checkpoint", f"{scratch}/table", merge_every=2).awaitTermination()
    got = current_records(spark, f"{scratch}/table").select("key", "value", "offset").collect()
    assert sorted(map(tuple, got)) == [("", "x", 1), ("b", "5", 13)]
