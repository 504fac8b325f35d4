"""Menu CSV export lines: parsing and validation into product rows.

Lines are parsed with Spark SQL expressions, so a large export is validated
in parallel: one regular expression checks the whole line is well-formed CSV
(comma separator, double-quote quoting, ``""`` as an escaped quote), another
extracts the raw fields, and each numeric field is checked against a plain
number pattern before casting. Every fault gets a reason; nothing is guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastery.operators.scan import running

# CSV columns in file order (the header's order).
MENU_COLUMNS = ["product_name", "size", "milk", "whip", "serv_size_m_l", "calories", "total_fat_g",
                "saturated_fat_g", "trans_fat_g", "cholesterol_mg", "sodium_mg", "total_carbs_g",
                "fiber_g", "sugar_g", "caffeine_mg"]
INT_COLUMNS = ["milk", "whip", "serv_size_m_l", "calories", "cholesterol_mg", "sodium_mg", "caffeine_mg"]
DOUBLE_COLUMNS = ["total_fat_g", "saturated_fat_g", "trans_fat_g", "total_carbs_g", "fiber_g", "sugar_g"]

# Possessive quantifiers: a long field is matched without a stack frame for each character.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
# A line is matched with a comma put before it, so that every field, also an empty first one, follows a comma.
_LINE = rf"^(?:,{_FIELD})*+\z"
_INT = r"^-?[0-9]+\z"
_DEC = r"^-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"
LINE_BLOCK = 1 << 20


def read_menu_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV export files as ``(file_name, line_no, line)`` rows.

    Each file is read whole by one task so its lines can be numbered exactly
    (Spark's line reader does not expose positions); menu exports are bounded
    by the size of the product catalogue. Lines split on ``\n`` and keep any
    ``\r``, which the parser drops.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"), F.col("value").alias("text"))
    lines = files.select("file_name", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    # A final newline ends the last line; it does not start an empty one.
    last = F.max("pos").over(Window.partitionBy("file_name"))
    return (lines.withColumn("_last", last)
                 .where(~((F.col("pos") == F.col("_last")) & (F.col("line") == "")))
                 .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))


def clean_line(line: Column) -> Column:
    """Drop a byte-order mark at line start and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), r"\r\z", "")



def parse_menu_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line 1 of each file is the header) with parsed fields and a reject reason.

    Output: file_name, line_no, line, the 15 typed columns and ``reason``
    (null for a valid line).
    """
    d = lines.where(F.col("line_no") != 1).withColumn("_clean", clean_line(F.col("line")))
    led = F.concat(F.lit(","), F.col("_clean"))
    well_formed = led.rlike(_LINE)
    raw = F.regexp_extract_all(led, F.lit(rf",({_FIELD})"), 1)
    unquoted = F.transform(raw, lambda r: F.when(
        r.startswith('"'), F.replace(F.substring(r, F.lit(2), F.length(r) - 2), F.lit('""'), F.lit('"'))).otherwise(r))
    # The field array is produced once per line by a one-element generator,
    # so the per-field expressions below read a column instead of re-parsing.
    d = d.select("file_name", "line_no", "line", "_clean", F.inline(F.array(F.struct(
        F.when(well_formed, unquoted).alias("_fields")))))
    d = d.withColumn("_n", F.size("_fields"))
    typed = {}
    checks = []
    for i, name in enumerate(MENU_COLUMNS):
        v = F.get(F.col("_fields"), i)
        if name in INT_COLUMNS:
            t = F.when(v.rlike(_INT), v.try_cast("int"))
            checks.append((t.isNull(), f"{name} is not a 32-bit integer"))
        elif name in DOUBLE_COLUMNS:
            t = F.when(v.rlike(_DEC), v.try_cast("double"))
            checks.append((t.isNull(), f"{name} is not a plain decimal number"))
        else:
            t = v
        typed[name] = t
    reason = F.when(F.trim(F.col("_clean")) == "", F.lit("blank line")) \
        .when(F.col("_fields").isNull(), F.lit("malformed CSV quoting")) \
        .when(F.col("_n") != len(MENU_COLUMNS),
              F.format_string("expected %d fields, found %d", F.lit(len(MENU_COLUMNS)), F.col("_n")))
    for cond, msg in checks:
        reason = reason.when(cond, F.lit(msg))
    return d.select("file_name", "line_no", "line", *[typed[n].alias(n) for n in MENU_COLUMNS],
                    reason.alias("reason"))


def menu_csv_rejects(lines: DataFrame) -> DataFrame:
    """Data lines a load must refuse, with the first fault found."""
    return parse_menu_lines(lines).where(F.col("reason").isNotNull()) \
        .select("file_name", "line_no", "line", "reason")


def number_rows(df: DataFrame, order_file: str = "file_name", order_line: str = "line_no",
                line_block: int = LINE_BLOCK) -> DataFrame:
    """Serial ids 1..n in (file, line) order, without sending all rows to one task."""
    scanned = running(df, [], F.struct(F.col(order_file), F.floor(F.col(order_line) / line_block)),
                      [F.col(order_file), F.col(order_line)],
                      {"id": ("sum", F.lit(1).cast("bigint"))})
    return scanned


def valid_menu_rows(lines: DataFrame) -> DataFrame:
    """Valid data lines as typed rows numbered 1..n by file name, then line number."""
    ok = parse_menu_lines(lines).where(F.col("reason").isNull())
    numbered = number_rows(ok)
    return numbered.select("id", *MENU_COLUMNS, "file_name", "line_no")
