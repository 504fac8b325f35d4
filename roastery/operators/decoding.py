"""Decoding stages that turn raw feed rows into typed drink or nutrition rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions import decode as D

ENVELOPE_COLS = ["partition", "offset", "ts", "key"]
DECODED_DRINK_COLUMNS = ["is_object"] + D.DRINK_FIELDS


def decode_drinks(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every feed row with its typed drink columns and an ``is_object`` flag.

    Rows are not filtered here, so callers choose whether undecodable rows are
    dropped (tolerant use) or kept (counting every message, quarantining).
    The payload is parsed once per row.
    """
    keep = keep if keep is not None else [c for c in feed.columns if c not in DECODED_DRINK_COLUMNS]
    if set(DECODED_DRINK_COLUMNS) <= set(feed.columns):
        # Rows staged by an earlier decode: selecting is enough.
        return feed.select(*keep, *DECODED_DRINK_COLUMNS)
    parsed = D.parsed_once(feed, "value", D.DRINK_FIELDS, keep)
    return parsed.select(*keep, *D.drink_columns(F.col("_p")))


def decode_nutrition(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every nutrition feed row with its typed nutrition columns and ``is_object``."""
    keep = keep if keep is not None else feed.columns
    parsed = D.parsed_once(feed, "value", D.NUTRITION_FIELDS, keep)
    return parsed.select(*keep, *D.nutrition_columns(F.col("_p")))


def drink_decode(feed: DataFrame) -> DataFrame:
    """Tolerant decode: one row per record whose value is a JSON object."""
    cols = ["partition", "offset", "ts", "key", "producer"] + D.DRINK_FIELDS
    return decode_drinks(feed, ["partition", "offset", "ts", "key", "producer"]) \
        .where("is_object").select(*cols)


def nutrition_decode(feed: DataFrame) -> DataFrame:
    """Tolerant decode of nutrition records whose value is a JSON object."""
    return decode_nutrition(feed, ENVELOPE_COLS).where("is_object") \
        .select(*ENVELOPE_COLS, *D.NUTRITION_FIELDS)


def drink_reject_reasons(feed: DataFrame) -> DataFrame:
    """Strict validation: each record the analytics could not process, with a reason.

    A record fails when its value is null, not a JSON object, or when milk or
    calories does not decode to a 32-bit integer.
    """
    keep = ["partition", "offset", "ts", "key", "value"]
    p = F.col("_p")
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
               .when(p.isNull(), F.lit("value is not a JSON object"))
               .when(D.as_int(p, "milk").isNull(), F.lit("milk is missing or not a 32-bit number"))
               .when(D.as_int(p, "calories").isNull(), F.lit("calories is missing or not a 32-bit number")))
    parsed = D.parsed_once(feed, "value", ["milk", "calories"], keep)
    return (parsed.select(*keep, reason.alias("reason"))
                .where(F.col("reason").isNotNull()))
