"""Filters, milk-type branches and routing of drink and nutrition records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.operators.decoding import decode_drinks, decode_nutrition

HIGH_CALORIE_DRINK = 200      # drinks: strictly above is high
HIGH_CALORIE_NUTRITION = 200  # nutrition: at or above is high

# Milk codes: 0 is no milk, 5 is coconut milk, any other code is other milk.
NO_MILK_CODE = 0
COCONUT_MILK_CODE = 5

# Feeds the routed drink records go to, by milk type.
MILK_TOPICS = {"no_milk": "no_milk_drinks", "coconut_milk": "coconut_milk_drinks",
               "other_milk": "other_milk_drinks"}


def milk_type(milk: Column) -> Column:
    """no_milk / coconut_milk / other_milk; null milk has no type (never other)."""
    return (F.when(milk == NO_MILK_CODE, F.lit("no_milk"))
             .when(milk == COCONUT_MILK_CODE, F.lit("coconut_milk"))
             .when(milk.isNotNull(), F.lit("other_milk")))


def milk_topic(milk: Column) -> Column:
    return (F.when(milk == NO_MILK_CODE, F.lit(MILK_TOPICS["no_milk"]))
             .when(milk == COCONUT_MILK_CODE, F.lit(MILK_TOPICS["coconut_milk"]))
             .when(milk.isNotNull(), F.lit(MILK_TOPICS["other_milk"])))


def high_calorie_filter(feed: DataFrame, threshold: int = HIGH_CALORIE_DRINK) -> DataFrame:
    """Drink records with decoded calories strictly above ``threshold``."""
    return (decode_drinks(feed, ["partition", "offset", "ts", "key"])
            .where(F.col("calories") > threshold)
            .select("partition", "offset", "ts", "key", "milk", "calories"))


def milk_branches(feed: DataFrame) -> DataFrame:
    """Every record with a decoded milk code, labelled with its branch."""
    return (decode_drinks(feed, ["partition", "offset", "ts", "key"])
            .where(F.col("milk").isNotNull())
            .select("partition", "offset", "ts", "key", "milk", "calories",
                    milk_type(F.col("milk")).alias("branch")))


def high_calorie_routing(feed: DataFrame, threshold: int = HIGH_CALORIE_DRINK) -> DataFrame:
    """High-calorie records with a milk code, tagged with their target feed.

    key and value stay byte for byte as received, so one partitioned write
    appends each record to exactly one of the three feeds.
    """
    d = decode_drinks(feed, ["key", "value", "partition", "offset", "ts"])
    return (d.where((F.col("calories") > threshold) & F.col("milk").isNotNull())
             .select(milk_topic(F.col("milk")).alias("topic"), "key", "value",
                     F.col("partition").alias("source_partition"),
                     F.col("offset").alias("source_offset"), "ts"))


def nutrition_split(feed: DataFrame, threshold: int = HIGH_CALORIE_NUTRITION) -> DataFrame:
    """Nutrition records with decodable calories and a ``high`` flag (>= threshold)."""
    d = decode_nutrition(feed, ["partition", "offset", "ts", "key", "value"])
    return (d.where(F.col("calories").isNotNull())
             .select("partition", "offset", "ts", "key", "value", "calories", "product_name",
                     (F.col("calories") >= threshold).alias("high")))


def nutrition_high(feed: DataFrame, threshold: int = HIGH_CALORIE_NUTRITION) -> DataFrame:
    """Nutrition records with calories at or above ``threshold`` (200 is high)."""
    return nutrition_split(feed, threshold).where("high") \
        .select("partition", "offset", "ts", "key", "value", "calories")


def nutrition_low(feed: DataFrame, threshold: int = HIGH_CALORIE_NUTRITION) -> DataFrame:
    """Nutrition records with calories below ``threshold``."""
    return nutrition_split(feed, threshold).where(~F.col("high")) \
        .select("partition", "offset", "ts", "key", "value", "calories")


def nutrition_balance_by_product(feed: DataFrame, threshold: int = HIGH_CALORIE_NUTRITION) -> DataFrame:
    """Per key: readings that are high, low, or without usable calories."""
    d = decode_nutrition(feed, ["key"]).where(F.col("key").isNotNull())
    cal = F.col("calories")
    return d.groupBy("key").agg(
        F.count(F.when(cal >= threshold, 1)).alias("high_count"),
        F.count(F.when(cal < threshold, 1)).alias("low_count"),
        F.count(F.when(cal.isNull(), 1)).alias("invalid_count"))
