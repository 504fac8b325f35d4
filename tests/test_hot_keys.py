"""A product that holds most readings is split over tasks in the interval join."""

from pyspark.sql import functions as F

from roastery.operators import joins

# At these sizes a few kilobytes count as a large partition.
SMALL = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
         "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}


def test_hot_product_is_split(spark):
    # Readings made up for the test: two thirds are of one product, within one minute.
    n = F.col("id")
    key = F.when(n % 3 < 2, F.lit("hot")).otherwise(F.concat(F.lit("drink-"), n % 50))
    feed = spark.range(0, 1800, 1, 8).select(
        F.lit("nutrition").alias("topic"), key.alias("key"),
        F.format_string('{"product_name": "p%d", "calories": %d}', n, F.when(n % 2 == 0, 900).otherwise(10)).alias("value"),
        F.lit(0).alias("partition"), n.alias("offset"), F.timestamp_seconds(1_700_000_100 + n % 60).alias("ts"))
    before = {k: spark.conf.get(k, None) for k in SMALL}
    try:
        for k, v in SMALL.items():
            spark.conf.set(k, v)
        keys = joins.calorie_pairs(feed).select("key")
        rows = keys.collect()
        plan = keys._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(r["key"] == "hot" for r in rows) == 600 * 600
    assert "skew=true" in plan
