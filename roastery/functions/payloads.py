"""JSON payload encoders for published feeds (field order is preserved and
null fields are written as JSON null)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}

DRINK_JSON_FIELDS = ["product_name", "size", "milk", "whip", "serv_size_m_l", "calories"]
NUTRITION_JSON_FIELDS = ["product_name", "calories", "total_fat_g", "saturated_fat_g", "trans_fat_g",
                         "cholesterol_mg", "sodium_mg", "total_carbs_g", "fiber_g", "sugar_g", "caffeine_mg"]


def json_object(*cols: Column | str) -> Column:
    return F.to_json(F.struct(*cols), JSON_WRITE_OPTIONS)


def tumbling_records(windows: DataFrame, producer_id: str, size_ms: int = 30_000) -> DataFrame:
    """Tumbling window rows as records of the producer_metrics_tumbling feed."""
    key = F.format_string("tumbling_%d_%d", "window_start", "window_end")
    value = json_object(F.lit("tumbling").alias("window_type"), "window_start", "window_end",
                        "message_count", F.lit(size_ms).cast("bigint").alias("window_duration_ms"),
                        F.lit(producer_id).alias("producer_id"))
    return windows.select(F.lit("producer_metrics_tumbling").alias("topic"), key.alias("key"),
                          value.alias("value"))


def hopping_records(windows: DataFrame, producer_id: str, size_ms: int = 30_000,
                    advance_ms: int = 10_000) -> DataFrame:
    """Hopping window rows as records of the producer_metrics_hopping feed."""
    key = F.format_string("hopping_%d_%d", "window_start", "window_end")
    value = json_object(F.lit("hopping").alias("window_type"), "window_start", "window_end",
                        "total_calories", "message_count", "avg_calories_per_drink",
                        F.lit(size_ms).cast("bigint").alias("window_duration_ms"),
                        F.lit(advance_ms).cast("bigint").alias("advance_ms"),
                        F.lit(producer_id).alias("producer_id"))
    return windows.select(F.lit("producer_metrics_hopping").alias("topic"), key.alias("key"),
                          value.alias("value"))


def session_records(sessions: DataFrame, producer_id: str, gap_ms: int = 5_000) -> DataFrame:
    """Session rows as records of the producer_metrics_session feed."""
    key = F.format_string("session_%s_%d_%d", "milk_type", "session_start", "session_end")
    value = json_object(F.lit("session").alias("window_type"), "milk_type", "session_start", "session_end",
                        "session_duration_ms", "message_count", "min_calories", "max_calories",
                        F.lit(gap_ms).cast("bigint").alias("inactivity_gap_ms"),
                        F.lit(producer_id).alias("producer_id"))
    return sessions.select(F.lit("producer_metrics_session").alias("topic"), key.alias("key"),
                           value.alias("value"))
