"""Published records are numbered like those of any feed, once."""

from pyspark.sql import functions as F

from roastery.plans import jobs
from roastery.sources import feed_log, feeds


def test_products_follow_the_present_feed(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    feed = feeds.read_drink_feed(spark, folder)
    top = {r["partition"]: r["top"] for r in feed.groupBy("partition").agg(F.max("offset").alias("top")).collect()}
    got = jobs.menu_feed_append(spark, folder, out_dir=scratch).orderBy("id").collect()
    want = {r["id"]: (r["key"], r["value"]) for r in jobs.menu_table_publish(spark, folder).collect()}
    assert {r["id"]: (r["key"], r["value"]) for r in got} == want and len(got) == len(want)
    place, home = dict(top), {}
    for r in got:
        place[r["partition"]] += 1
        assert r["offset"] == place[r["partition"]]
        assert home.setdefault(r["key"], r["partition"]) == r["partition"]
    # A stream that follows the feed picks them up; a repeated run adds nothing.
    seen = []
    for _ in range(2):
        again = jobs.menu_feed_append(spark, folder, out_dir=scratch)
        assert sorted(map(str, again.collect())) == sorted(map(str, got))
        stream = feed_log.stream_log(spark, f"{scratch}/drink_feed", feeds.DRINK_FEED_SCHEMA)
        stream.writeStream.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True) \
            .foreachBatch(lambda batch, _: seen.append(batch.count())).start().awaitTermination()
    assert sum(seen) == len(got)


def test_a_run_that_broke_off_is_made_whole(spark, scratch):
    rows = spark.range(50).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(None).cast("string").alias("key"),
                                  F.col("id").cast("string").alias("value"), F.current_timestamp().alias("ts"), "id")
    feed_log.append_batch(rows.where("id < 20"), scratch, 0, "id")
    # Files of a write that did not end, made up for the test.
    rows.where("id > 40").withColumn("offset", F.col("id")).write.parquet(f"{scratch}/records/batch_id=1/part=0")
    feed_log.append_batch(rows.where("id >= 20"), scratch, 1, "id")
    assert [(r["offset"], r["value"]) for r in feed_log.read_log(spark, scratch).orderBy("offset").collect()] == [(i, str(i)) for i in range(50)]


def test_empty_feed_and_table(spark, scratch):
    spark.createDataFrame([], feeds.DRINK_FEED_SCHEMA).write.parquet(f"{scratch}/drink_feed.parquet")
    products = spark.createDataFrame([(7, None, "Tall", 0), (3, "a", None, 5)], "id long, product_name string, size string, milk int") \
        .selectExpr("*", "1 whip", "2 serv_size_m_l", "CAST(NULL AS INT) calories")
    products.write.parquet(f"{scratch}/menu_products.parquet")
    got = jobs.menu_feed_append(spark, scratch, out_dir=f"{scratch}/out").orderBy("id").collect()
    assert [(r["id"], r["partition"], r["offset"]) for r in got] == [(3, 0, 0), (7, 0, 1)]
