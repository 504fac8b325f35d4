"""Published results compared with those that the drink feed gives.

After an outage the result feeds can lack results, hold wrong ones, or hold some that
nothing supports. Both sides are compared as parsed JSON, so neither the order of fields
nor the way a number is written matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.operators.results import RUNNING_TOTAL_TOPICS, WINDOW_METRIC_TOPICS

REPAIRED_TOPICS = RUNNING_TOTAL_TOPICS + WINDOW_METRIC_TOPICS


def _plain_form(v: Column) -> Column:
    """Text that two JSON values share if they are equal; numbers by value. Objects inside are taken as they are written."""
    # A double tells fractions apart, the whole part as a decimal also long integers.
    number = F.concat_ws("/", F.try_variant_get(v, "$", "double") + F.lit(0.0), F.try_variant_get(v, "$", "decimal(38,0)"))
    return F.when(F.schema_of_variant(v).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), number).otherwise(F.to_json(v))


def json_form(value: Column) -> Column:
    """Text that two JSON texts share if they hold equal plain values or equal objects of plain values; null for other text.

    The parser ignores what follows a value, so the value is read as the first of two elements; the
    second is its own hash, which no value can contain.
    """
    own = F.xxhash64(value).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), own, F.lit('"]')))
    v = F.when(F.try_variant_get(pair, "$[1]", "string") == own, F.try_variant_get(pair, "$[0]", "variant"))
    fields = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    texts = F.array_sort(F.transform(fields, lambda f: F.concat_ws(":", F.to_json(F.array(f["key"])), _plain_form(f["value"]))))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), F.concat(F.lit("{"), F.array_join(texts, ","))).otherwise(_plain_form(v))


def feed_repairs(right: DataFrame, published: DataFrame) -> DataFrame:
    """What must be published so that the feeds hold ``right`` (topic, key, value) and nothing else.

    One row for each topic and key whose last published value differs: ``add``, ``correct`` or
    ``withdraw``, with both values and the partition and time of the published record. The last
    record is the one with the largest time, partition and offset; a null value means that
    nothing is published. Records without a key and other topics are left alone.
    """
    last = published.where(F.col("topic").isin(REPAIRED_TOPICS) & F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.max_by(F.struct(F.col("value").alias("published_value"), "partition", "ts"), F.struct("ts", "partition", "offset")).alias("last"))
    both = right.join(last, ["topic", "key"], "full").select("topic", "key", "value", "last.*")
    action = (F.when(F.col("published_value").isNull(), F.when(F.col("value").isNotNull(), "add"))
               .when(F.col("value").isNull(), "withdraw")
               .when(~json_form(F.col("value")).eqNullSafe(json_form(F.col("published_value"))), "correct"))
    return both.select("topic", "key", action.alias("action"), "value", "published_value", "partition", "ts").where("action IS NOT NULL")
