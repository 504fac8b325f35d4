"""Prepare a document corpus for training, from raw documents to packed sequences.

The stages, in order: keep documents in a known language, drop lines that other
documents hold too, keep one of each group of near duplicates, drop documents
that hold benchmark items, and pack what is left into training sequences. Each
stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm.decontamination import drop_contaminated
from roastery.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from roastery.llm.line_dedup import remove_repeated_lines
from roastery.llm.packing import pack_documents
from roastery.llm.shingle_join import keep_one_of_similar
from roastery.llm.staging import staged

# A document goes when no language is at least so many times as likely as in a guess among all learned ones.
LEAST_OVER_GUESS = 1.2
# A document goes with its shared lines when less than this part of its text would be left: it is a copy but for a few lines.
LEAST_LEFT = 0.2


def _beside_text(docs: DataFrame, *keys: str) -> DataFrame:
    """``docs`` as ``text``, ``keys`` and ``row`` with all other columns, whose names can't clash there; the text is carried once."""
    return docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"), *keys, "text")


def _columns_of(docs: DataFrame, **new: Column) -> list[Column]:
    """The columns of ``docs`` from ``text`` and ``row``, or as given."""
    return [new.get(c, F.col("text") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the languages that the ``lang`` column names."""
    model = fit_language_model(docs)
    least = min(LEAST_OVER_GUESS / max(len(model.languages), 1), 1.0)
    known = identify_languages(_beside_text(docs), model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least))
    return known.select(*_columns_of(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that a document with a smaller id holds.

    Those of which nothing or only a small part is left go: the rest of a near copy is no text of its own.
    """
    work = _beside_text(docs, "doc_id").withColumn("length", F.length("text"))
    enough = F.col("text").rlike(r"[^\x20\x09-\x0D]") & (F.length("text") >= LEAST_LEFT * F.col("length"))
    left = remove_repeated_lines(work).where((F.col("n_dropped") == 0) | enough)
    return left.select(*_columns_of(docs, n_chars=F.length("text").cast("long")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles are similar by 0.8 or more."""
    return keep_one_of_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``; each stage's result is written before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
