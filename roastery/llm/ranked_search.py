"""Rank all documents for each of a set of items by the terms they share.

A first pass over the documents counts them, their terms and in how many of
them each term of the items stands. A second pass puts documents and these terms
into grids of bounded size, whose cells hold what a term adds to a document's
score before it is weighted, and searches each grid for every item. The best documents
of a task make it harder for those of its later grids to enter the result.

Items are taken in blocks of bounded size, each with its own two passes.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastery.llm.arrowmap import parts
from roastery.llm.treap import ImpactGrid
from roastery.llm.words import PUNCTUATION_SEPARATES, word_runs

RESULTS = 10
# Filled cells after which a grid is searched and the next one begun.
GRID_CELLS = 1 << 20
# Text of the items that are looked up in one pass.
ITEM_BYTES = 8 << 20

# The same ranking over tables documents and benchmark, for comparison.
RANKING_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
postings AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM postings, totals GROUP BY term, docs),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT AS score
    FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def _counts(text: bytes | None) -> Counter:
    found: Counter = Counter()
    for run in word_runs(text or b"", PUNCTUATION_SEPARATES):
        found.update(run)
    return found


def _documents(docs: DataFrame, text: str, found, schema: str) -> DataFrame:
    """``found(rows)`` for each partition, where rows yields (doc_id, counts of all terms) of documents that have any."""
    def rows(batches):
        for batch in batches:
            for part in parts(batch, text):
                for doc, raw in zip(part.column("doc_id").to_pylist(), part.column(text).cast(pa.large_binary()).to_pylist(), strict=True):
                    counts = _counts(raw)
                    if counts:
                        yield doc, counts

    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64()}
    types = [kinds[c.split()[1]] for c in schema.split(", ")]

    def run(batches):
        columns = list(zip(*found(rows(batches)), strict=True)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return docs.select("doc_id", text).where(F.col("doc_id").isNotNull()).mapInArrow(run, schema)


def _statistics(docs: DataFrame, text: str, number: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and for each numbered term the documents that have it."""
    def found(rows):
        documents = terms = 0
        having: Counter = Counter()
        for _, counts in rows:
            documents += 1
            terms += counts.total()
            having.update(number[t] for t in counts.keys() & number.keys())
        return [(-1, documents), (-2, terms), *having.items()]

    sums = {r["term"]: r["n"] for r in _documents(docs, text, found, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return sums.get(-1, 0), sums.get(-2, 0), np.array([sums.get(k, 0) for k in range(len(number))], np.int64)


def _best_of(docs: DataFrame, text: str, items: dict[int, set[bytes]], k: int) -> DataFrame:
    """(item_id, doc_id, score): for each item, at least its ``k`` best documents of all."""
    number = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    documents, terms, having = _statistics(docs, text, number)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in having], np.int64)
    asked = {item: np.array(sorted(number[t] for t in own), np.int64) for item, own in items.items() if own}

    def found(rows):
        best: dict[int, list[tuple[int, int]]] = {item: [] for item in asked}

        def search(ids, cells):
            order = np.argsort(np.array(ids), kind="stable")
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            term, doc, impact = (np.array(c, np.int64) for c in zip(*cells, strict=True))
            grid = ImpactGrid(term, place[doc], impact, len(number), len(ids))
            for item, own in asked.items():
                columns, scores = grid.top(own, weight[own], k, -best[item][-1][0] if len(best[item]) == k else 0)
                best[item] = sorted([*best[item], *((-s, ids[order[c]]) for c, s in zip(columns.tolist(), scores.tolist(), strict=True))])[:k]

        ids: list[int] = []
        cells: list[tuple[int, int, int]] = []
        for doc, counts in rows:
            own = counts.keys() & number.keys()
            if own:
                m = 10 + 90 * counts.total() * documents // terms
                cells += [(number[t], len(ids), 1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in own]
                ids.append(doc)
                if len(cells) >= GRID_CELLS:
                    search(ids, cells)
                    ids, cells = [], []
        if cells:
            search(ids, cells)
        return [(item, doc, -s) for item, own in best.items() for s, doc in own]

    return _documents(docs, text, found, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS, text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents (doc_id, text) with the highest scores above 0 for each item (item_id, text).

    Terms are runs of letters and digits, where every character beyond ASCII counts as a letter and A-Z as
    a-z. Rare terms weigh more, and repeated ones count less in long documents. Equal scores rank by doc_id.
    Rows that repeat an item_id are one item; rows that repeat a doc_id are documents of their own. Rows
    without an id and items without terms give nothing.
    """
    spark = docs.sparkSession
    named = items.where("item_id IS NOT NULL").select("item_id", F.col(text).alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BYTES
    best = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        asked: dict[int, set[bytes]] = {}
        for row in named.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            asked.setdefault(row["item_id"], set()).update(_counts((row["text"] or "").encode()))
        if any(asked.values()):
            best = best.unionByName(_best_of(docs, text, asked, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
