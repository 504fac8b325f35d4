"""Reading the result feeds: union of the followed topics, window-key
decoding, the console report, latest running totals and typed decoders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastery.functions.decode import only_object, parse_wrapped
from roastery.functions.timecols import utc_text

# The eight result feeds the results viewer follows.
FOLLOWED_TOPICS = ["no_milk_drinks", "coconut_milk_drinks", "other_milk_drinks", "high_calorie_count",
                   "no_milk_calories_sum", "windowed_calories", "windowed_count", "producer_metrics"]
WINDOWED_TOPICS = ["windowed_calories", "windowed_count"]
RUNNING_TOTAL_TOPICS = ["high_calorie_count", "no_milk_calories_sum"]
WINDOW_METRIC_TOPICS = ["producer_metrics_tumbling", "producer_metrics_hopping", "producer_metrics_session"]
# Topics where a later record replaces an earlier one with the same key.
REPLACING_TOPICS = RUNNING_TOTAL_TOPICS + WINDOWED_TOPICS + WINDOW_METRIC_TOPICS
JOINED_TOPIC = "joined-nutrition-info"
METRICS_TOPIC = "producer_metrics"

# Largest epoch-ms magnitude that converts to a timestamp without overflow.
_MAX_MS = 9_223_372_036_854_775


def results_union(results: DataFrame, topics: list[str] = FOLLOWED_TOPICS) -> DataFrame:
    """Rows of the followed topics as one record set, repeats kept."""
    return results.where(F.col("topic").isin(topics)) \
        .select("topic", "key", "value", "partition", "offset", "ts")


def window_key_parts(key: Column) -> tuple[Column, Column]:
    """(name, epoch ms) of a ``name@epoch-ms`` key; ms is null when not a 64-bit integer."""
    parts = F.split(key, "@")
    name = parts[0]
    second = F.try_element_at(parts, F.lit(2))
    ms = F.when(second.rlike(r"^[-+]?[0-9]+\z"), second.try_cast("bigint"))
    return name, ms


def ms_to_instant(ms: Column) -> Column:
    return F.when(ms.between(-_MAX_MS, _MAX_MS), F.timestamp_millis(ms))


def window_key_decode(results: DataFrame) -> DataFrame:
    """Windowed result keys split into name, window instant and its UTC text."""
    r = results.where(F.col("topic").isin(WINDOWED_TOPICS))
    name, ms = window_key_parts(F.col("key"))
    t = ms_to_instant(ms)
    return r.select("topic", "partition", "offset", name.alias("name"), t.alias("window_time"),
                    F.when(t.isNotNull(), utc_text(t)).alias("window_time_text"), "value")


def _text_or_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def results_console_report(results: DataFrame) -> DataFrame:
    """One readable report line per followed result record, laid out by topic."""
    r = results_union(results)
    name, ms = window_key_parts(F.col("key"))
    instant = ms_to_instant(ms)
    t = F.when(instant.isNotNull(), utc_text(instant))
    metrics = F.format_string("[%s] key=%s value=%s partition=%s offset=%s", F.col("topic"),
                              _text_or_null(F.col("key")), _text_or_null(F.col("value")), _text_or_null(F.col("partition")), _text_or_null(F.col("offset")))
    windowed = F.format_string("[%s] name=%s window=%s value=%s", F.col("topic"), _text_or_null(name),
                               F.coalesce(t, F.lit("<bad window key>")), _text_or_null(F.col("value")))
    plain = F.format_string("[%s] key=%s value=%s", F.col("topic"), _text_or_null(F.col("key")), _text_or_null(F.col("value")))
    line = (F.when(F.col("topic") == METRICS_TOPIC, metrics)
             .when(F.col("topic").isin(WINDOWED_TOPICS), windowed).otherwise(plain))
    return r.select("topic", "partition", "offset", line.alias("line"))


def latest_running_totals(results: DataFrame) -> DataFrame:
    """Per running-total feed partition, the record at the largest offset and its value."""
    r = results.where(F.col("topic").isin(RUNNING_TOTAL_TOPICS))
    last = r.groupBy("topic", "partition").agg(F.max(F.struct("offset", "ts", "value")).alias("_l"))
    txt = F.btrim(F.col("_l.value"), F.lit(" \t\n\x0b\f\r"))
    val = F.when(txt.rlike(r"^[-+]?[0-9]+\z"), txt.try_cast("bigint"))
    return last.select("topic", "partition", F.col("_l.offset").alias("offset"),
                       F.col("_l.ts").alias("ts"), val.alias("value"))


_WINDOW_SCHEMA = T.StructType([
    T.StructField("window_type", T.StringType()), T.StructField("milk_type", T.StringType()),
    T.StructField("window_start", T.LongType()), T.StructField("window_end", T.LongType()),
    T.StructField("session_start", T.LongType()), T.StructField("session_end", T.LongType()),
    T.StructField("message_count", T.LongType()), T.StructField("total_calories", T.DoubleType()),
    T.StructField("avg_calories_per_drink", T.DoubleType()),
    T.StructField("min_calories", T.IntegerType()), T.StructField("max_calories", T.IntegerType()),
])
_JOINED_SCHEMA = T.StructType([
    T.StructField("high_calorie_product", T.StringType()), T.StructField("high_calorie_value", T.IntegerType()),
    T.StructField("low_calorie_product", T.StringType()), T.StructField("low_calorie_value", T.IntegerType()),
])
_METRICS_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()), T.StructField("total_messages", T.LongType()),
    T.StructField("total_bytes", T.LongType()), T.StructField("messages_per_second", T.DoubleType()),
])
_TYPED_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"


def _typed(df: DataFrame, keep: list[str], schema: T.StructType) -> DataFrame:
    """``keep`` columns plus ``_p``, the ``value`` column parsed as a JSON
    object with typed fields: wrong-typed fields become null, and a non-object
    value gives a null struct. String fields are parsed as VARIANT; read them
    with ``_string``. The struct comes out of a one-element generator, so each
    payload is parsed once however many fields are read from it."""
    fields = [T.StructField(f.name, T.VariantType()) if isinstance(f.dataType, T.StringType) else f
              for f in schema.fields]
    parsed = F.struct(parse_wrapped(F.col("value"), T.StructType(fields), _TYPED_OPTIONS).alias("_w"))
    return df.select(*keep, F.inline(F.array(parsed))).select(*keep, only_object(F.col("_w")).alias("_p"))


def _string(v: Column) -> Column:
    """A VARIANT field's text when it holds a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def window_result_decode(results: DataFrame) -> DataFrame:
    """Typed rows of the tumbling, hopping and session metric feeds."""
    r = _typed(results.where(F.col("topic").isin(WINDOW_METRIC_TOPICS)),
               ["topic", "partition", "offset", "key"], _WINDOW_SCHEMA)
    p = F.col("_p")
    return r.select("topic", "partition", "offset", "key",
                    _string(p["window_type"]).alias("window_type"), _string(p["milk_type"]).alias("milk_type"),
                    F.coalesce(p["window_start"], p["session_start"]).alias("window_start"),
                    F.coalesce(p["window_end"], p["session_end"]).alias("window_end"),
                    p["message_count"].alias("message_count"), p["total_calories"].alias("total_calories"),
                    p["avg_calories_per_drink"].alias("avg_calories"),
                    p["min_calories"].alias("min_calories"), p["max_calories"].alias("max_calories"))


def joined_result_decode(results: DataFrame) -> DataFrame:
    """Typed joined-pair records; a null or non-object value gives null columns."""
    r = _typed(results.where(F.col("topic") == JOINED_TOPIC), ["partition", "offset", "ts", "key"], _JOINED_SCHEMA)
    p = F.col("_p")
    cols = [(_string(p[f.name]) if isinstance(f.dataType, T.StringType) else p[f.name]).alias(f.name)
            for f in _JOINED_SCHEMA]
    return r.select("partition", "offset", "ts", "key", *cols)


def producer_metrics_decode(results: DataFrame) -> DataFrame:
    """Typed producer metric reports; the report time keeps microseconds."""
    r = _typed(results.where(F.col("topic") == METRICS_TOPIC), ["partition", "offset", "ts"], _METRICS_SCHEMA)
    p = F.col("_p")
    txt = _string(p["timestamp"])
    report_time = F.when(txt.rlike(ISO_INSTANT), txt.try_cast("timestamp"))
    return r.select("partition", "offset", "ts", report_time.alias("report_time"),
                    p["total_messages"].alias("total_messages"), p["total_bytes"].alias("total_bytes"),
                    p["messages_per_second"].alias("messages_per_second"))


def result_totals(results: DataFrame) -> DataFrame:
    """(topic, total) for the nine feeds that the application and its publisher fill; 0 where nothing was published.

    Routed records are counted. Running totals and progress reports only grow, so the largest is the last. Of a
    window, the last record counts, and none if that withdraws it.
    """
    topic, value = F.col("topic"), F.col("value")
    milk = results.where(topic.isin(FOLLOWED_TOPICS[:3])).groupBy("topic").agg(F.count("*").alias("total"))
    running = results.where(topic.isin(RUNNING_TOTAL_TOPICS)).groupBy("topic").agg(F.max(value.cast("bigint")).alias("total"))
    sent = producer_metrics_decode(results).groupBy(F.lit(METRICS_TOPIC).alias("topic")).agg(F.max("total_messages").alias("total"))
    last = results.where(topic.isin(WINDOW_METRIC_TOPICS)).groupBy("topic", "partition", "key").agg(F.max_by("value", "offset").alias("value"))
    windows = window_result_decode(last.withColumn("offset", F.lit(0))).groupBy("topic").agg(F.sum("message_count").alias("total"))
    found = milk.unionByName(running).unionByName(sent).unionByName(windows)
    names = [*FOLLOWED_TOPICS[:3], *RUNNING_TOTAL_TOPICS, METRICS_TOPIC, *WINDOW_METRIC_TOPICS]
    nothing = results.sparkSession.createDataFrame([(n, 0) for n in names], "topic string, total bigint")
    return found.unionByName(nothing).groupBy("topic").agg(F.coalesce(F.max("total"), F.lit(0)).alias("total"))
