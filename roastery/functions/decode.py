"""Tolerant and strict decoding of JSON feed payloads into typed columns.

Payload fields are parsed once with ``from_json``. Fractional fields are parsed
as text, so a JSON number, a numeric string and a boolean all arrive as their
text and a decimal pattern decides what counts as a number. String fields are
VARIANT, so only a JSON string is accepted, and so are integer fields, since
numbers parsed as text pass through a double, which may round them up. Spark's parser stops at the end of the first
JSON value and ignores what follows, so a value is parsed as the first of two elements of
an array. The second holds the value's own hash, which no value can contain: arrays, literals, truncated or
non-JSON text, an empty string and anything after the object all fail to give one object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON options: field names may be unquoted; single-quoted text is not JSON.
JSON_READ_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "mode": "PERMISSIVE",
}

# A decimal number: optional minus, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"

DRINK_FIELDS = ["product_name", "size", "milk", "whip", "serv_size_m_l", "calories"]
DRINK_INT_FIELDS = ["milk", "whip", "serv_size_m_l", "calories"]
NUTRITION_FIELDS = ["product_name", "calories", "total_fat_g", "saturated_fat_g", "trans_fat_g",
                    "cholesterol_mg", "sodium_mg", "total_carbs_g", "fiber_g", "sugar_g", "caffeine_mg"]
NUTRITION_INT_FIELDS = ["calories", "cholesterol_mg", "sodium_mg", "caffeine_mg"]
NUTRITION_DOUBLE_FIELDS = ["total_fat_g", "saturated_fat_g", "trans_fat_g", "total_carbs_g", "fiber_g", "sugar_g"]


def text_schema(fields: list[str]) -> T.StructType:
    """Payload fields for one parse: fractional fields as text, the others as VARIANT."""
    return T.StructType([T.StructField(f, T.StringType() if f in NUTRITION_DOUBLE_FIELDS else T.VariantType()) for f in fields])


_HASH, _VALUE = "hash of value", "value as read"


def parse_wrapped(value: Column, schema: T.StructType, options: dict[str, str]) -> Column:
    """The value parsed as the first of two elements; read it with ``only_object``."""
    marked = T.StructType([*schema.fields, T.StructField(_HASH, T.StringType())])
    own = F.xxhash64(value).cast("string")
    return F.struct(F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{_HASH}":"'), own, F.lit('"}]')), T.ArrayType(marked), options).alias("elements"),
                    own.alias("own"))


def only_object(wrapped: Column) -> Column:
    """The struct of a value that is one JSON object and nothing else, else null."""
    elements = wrapped["elements"]
    return F.when((F.size(elements) == 2) & (elements[1][_HASH] == wrapped["own"]), elements[0])


def as_number_text(text: Column) -> Column:
    """The text when it is a decimal number, else null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text)


def as_int(payload: Column, field: str) -> Column:
    """A field's number or numeric string truncated toward zero; null for other text and outside 32-bit range.

    ``payload`` is the struct of ``parsed_once``.
    """
    text = payload[field]
    # A number with more digits than a decimal holds was read as a double, so its digits come from the value itself.
    digits = F.regexp_extract(payload[_VALUE], rf'\b{field}"?\s*:\s*(-?[0-9]+\.[0-9]{{20,}})\s*[,}}]', 1)
    exact = F.when(digits.try_cast("double") == text.try_cast("double"), digits).otherwise(text)
    # Digits behind the point are cut off as text: a cast could round them up to the next integer.
    whole = F.regexp_replace(exact, r"(?<=[0-9])\.[0-9]*\z", "")
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int")) \
        .when(text.rlike(DECIMAL_NUMBER), whole.try_cast("decimal(38,27)").try_cast("int"))


def as_long(text: Column) -> Column:
    """A JSON integer as a 64-bit number; null when not an integer or out of range."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def as_double(text: Column) -> Column:
    """A JSON number or numeric string as a double, else null."""
    return as_number_text(text).try_cast("double")


def as_json_string(value: Column) -> Column:
    """A VARIANT field's text when it holds a JSON string, unchanged; else null
    (numbers, booleans, objects, arrays and JSON null all give null)."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def parsed_once(df: DataFrame, value: str, fields: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus the parsed payload as struct column ``_p``, integer fields as their text.

    The structs come out of one-element generators, so they are computed once
    per row: filters on decoded fields cannot be pushed below them and re-parse
    the JSON, as they would if the parse were inlined into each predicate, and an
    integer's text is taken once, however often its decoding looks at it.
    """
    once = lambda column, name: F.inline(F.array(F.struct(column.alias(name))))
    raw = F.col(value).alias("_raw")
    wrapped = df.select(*keep, raw, once(parse_wrapped(F.col(value), text_schema(fields), JSON_READ_OPTIONS), "_w"))
    found = wrapped.select(*keep, "_raw", once(only_object(F.col("_w")), "_o"))
    o, numbers = F.col("_o"), set(DRINK_INT_FIELDS + NUTRITION_INT_FIELDS)
    texts = F.struct(F.col("_raw").alias(_VALUE), *[(F.variant_get(o[f], "$", "string") if f in numbers else o[f]).alias(f) for f in fields])
    return found.select(*keep, once(F.when(o.isNotNull(), texts), "_p"))


def drink_columns(p: Column) -> list[Column]:
    """Typed drink columns plus ``is_object`` from a parsed payload struct."""
    return [p.isNotNull().alias("is_object"), as_json_string(p["product_name"]).alias("product_name"),
            as_json_string(p["size"]).alias("size")] + [as_int(p, f).alias(f) for f in DRINK_INT_FIELDS]


def nutrition_columns(p: Column) -> list[Column]:
    """Typed nutrition columns plus ``is_object`` from a parsed payload struct."""
    cols = [p.isNotNull().alias("is_object"), as_json_string(p["product_name"]).alias("product_name")]
    for f in NUTRITION_FIELDS[1:]:
        cols.append((as_int(p, f) if f in NUTRITION_INT_FIELDS else as_double(p[f])).alias(f))
    return cols
