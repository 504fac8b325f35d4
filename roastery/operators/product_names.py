"""One name for every spelling of a product name.

Feeds and the product table spell a product in several ways: in other case, with
further spaces, or with accents as characters of their own. Spark's functions know
neither full case folding nor Unicode normal forms, so a vectorised function makes
the form that spellings share. It runs once for each distinct name, not for each row.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roastery.session import materialize

# Characters with the Unicode property White_Space.
WHITE_SPACE = re.compile(r"[\u0009-\u000D\u0020\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+")


def shared_form(name: str) -> str:
    """What all spellings of a name have in common: single spaces, and text folded for canonical caseless matching."""
    spaced = WHITE_SPACE.sub(" ", name).strip(" ")
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", spaced).casefold())


@F.pandas_udf(StringType())
def _shared_forms(names: pd.Series) -> pd.Series:
    return names.map(shared_form)


def name_catalog(*names: DataFrame) -> DataFrame:
    """(name, canonical_name, occurrences) for each distinct text in the one column of each of ``names``.

    The canonical name is the spelling that occurs most, among equals the first in code
    point order. Null names are left out; empty text is a name.
    """
    every = reduce(DataFrame.union, names).toDF("name").where("name IS NOT NULL")
    counted = materialize(every.groupBy("name").agg(F.count("*").alias("occurrences")).withColumn("form", _shared_forms("name")))
    # Partial results are one spelling a task, however many spellings a product has.
    chosen = counted.groupBy("form").agg(F.min(F.struct(-F.col("occurrences"), "name"))["name"].alias("canonical_name"))
    return counted.join(chosen, "form").select("name", "canonical_name", "occurrences")
