"""Publishing product rows and menu CSV lines as keyed JSON feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.payloads import DRINK_JSON_FIELDS, NUTRITION_JSON_FIELDS, json_object
from roastery.sources.menu_csv import MENU_COLUMNS
from roastery.sources.product_table import drink_projection

DRINK_TOPIC = "coffee_products"
CSV_TOPIC = "coffee-products"
DRINKS_INFO_TOPIC = "drinks-info"
NUTRITION_INFO_TOPIC = "nutrition-info"


def menu_table_publish(products: DataFrame) -> DataFrame:
    """Each product row as a drink record keyed by product name (unknown integers as 0)."""
    p = drink_projection(products)
    return p.select("id", F.lit(DRINK_TOPIC).alias("topic"), F.col("product_name").alias("key"),
                    json_object(*DRINK_JSON_FIELDS).alias("value"))


def menu_csv_publish(valid_rows: DataFrame) -> DataFrame:
    """Each valid CSV line as a 15-field JSON record without a key."""
    return valid_rows.select("file_name", "line_no", F.lit(CSV_TOPIC).alias("topic"),
                             F.lit(None).cast("string").alias("key"),
                             json_object(*MENU_COLUMNS).alias("value"))


def menu_split_feeds(products: DataFrame) -> DataFrame:
    """Two records per product from one scan: a drink record and a nutrition
    record, sharing the key and calories; nulls stay JSON null."""
    recs = F.array(
        F.struct(F.lit(DRINKS_INFO_TOPIC).alias("topic"), json_object(*DRINK_JSON_FIELDS).alias("value")),
        F.struct(F.lit(NUTRITION_INFO_TOPIC).alias("topic"), json_object(*NUTRITION_JSON_FIELDS).alias("value")))
    return products.select("id", F.col("product_name").alias("key"), F.inline(recs)) \
        .select("id", "topic", "key", "value")
