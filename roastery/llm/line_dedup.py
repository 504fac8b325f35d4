"""Remove lines that other documents hold too, with an index that can take documents back.

The index keeps in how many documents each distinct line (by a 128-bit key)
stands and the smallest of their ids, and which lines each document holds. Keys
are dealt over shards, and each shard has cuckoo filters of its keys. When
documents are added, the filters tell which of their lines are new: those are
final as they are, and only lines that may have been there before are brought
together with their earlier counts. So adding documents costs what they hold,
whatever the index holds. Deleting documents lowers the counts and takes lines
that no document holds any more out of the filters, so the index counts again
what it would without them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roastery.llm import cuckoo
from roastery.llm.arrowmap import parts
from roastery.llm.staging import free_name, staged
from roastery.llm.textarrays import Words, text_buffer

LEAST_CHARACTERS = 10
# Keys a shard is meant for; more shards are taken for larger indexes.
SHARD_KEYS = 1 << 20
# A corpus is loaded in so many parts; the filters of the earlier ones sort the lines of the later ones.
LOADS = 2
KEY = ["key_a", "key_b"]
ADDITIONS = "key_a long, key_b long, n_docs long, first_doc long, again boolean"
FILTERS = "shard int, cells array<binary>"
_NEW_LINE = np.zeros(256, bool)
_NEW_LINE[0x0A] = True


def _lines(column: pa.Array):
    """Lines with a character that isn't blank: both keys, where each starts, offsets by text, and whether it is long enough."""
    raw, offsets = text_buffer(column)
    a = Words(raw, offsets, _NEW_LINE, strip=True)
    b = Words(raw, offsets, _NEW_LINE, strip=True, family=1)
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    enough = characters[a.end] - characters[a.start] >= LEAST_CHARACTERS
    return raw, offsets, a.hash.view(np.int64), b.hash.view(np.int64), a.start, a.of, enough


def line_references(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each document's distinct lines of at least ten characters: (doc_id, key_a, key_b).

    Keys ignore blanks at both ends and the case of A-Z.
    """
    def run(batches):
        for batch in batches:
            for part in parts(batch, text):
                _, _, a, b, _, of, enough = _lines(part.column(text))
                owner = np.repeat(np.arange(part.num_rows), np.diff(of))[enough]
                rows = pd.DataFrame({"i": owner, "key_a": a[enough], "key_b": b[enough]}).drop_duplicates()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows["i"].to_numpy())), pa.array(rows["key_a"].to_numpy()),
                     pa.array(rows["key_b"].to_numpy())], names=["doc_id", *KEY])

    found = docs.select("doc_id", text).mapInArrow(run, "doc_id long, key_a long, key_b long")
    return found.distinct()  # a document may come in several rows


@dataclass
class LineIndex:
    """Which lines stand in which documents.

    ``references`` are (doc_id, key), ``additions`` (key, n_docs, first_doc, again)
    has a row for each key of each load, ``filters`` (shard, cells) is None without
    documents. ``again`` marks keys that the filters knew at the time; every other
    key was entered into the filters.
    """

    references: DataFrame
    additions: DataFrame
    filters: DataFrame | None
    shards: int

    @property
    def counts(self) -> DataFrame:
        """In how many documents each line stands, and the smallest of their ids."""
        return _summed(self.additions)

    def repeated(self) -> DataFrame:
        """``counts`` of lines in two or more documents. New lines of a single document are only read."""
        again, once = self.additions.where("again"), self.additions.where("NOT again AND n_docs = 1")
        earlier = once.join(again.select(*KEY), KEY, "left_semi")
        return _summed(again.unionByName(earlier).unionByName(self.additions.where("NOT again AND n_docs > 1"))).where("n_docs > 1")


def _shard(shards: int):
    return F.pmod(F.xxhash64(*KEY), F.lit(shards)).cast("int")


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))


def _summed(additions: DataFrame) -> DataFrame:
    return additions.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc"))


def _cells(filters: pa.Table) -> list[np.ndarray]:
    """The filters of one shard; a new one is begun when the last is full."""
    return [np.frombuffer(c, np.uint16).reshape(-1, cuckoo.SLOTS) for c in filters["cells"][0].as_py()] if filters.num_rows else []


def _enter(filters: list[np.ndarray], ids: np.ndarray) -> list[np.ndarray]:
    grown = cuckoo.add(filters[-1], ids) if filters else None
    if grown is not None:
        return [*filters[:-1], grown]
    size = max(len(ids), sum(f.size for f in filters))  # so their number grows with the logarithm of the keys
    while (new := cuckoo.add(cuckoo.empty_cells(size), ids)) is None:
        size *= 2
    return [*filters, new]


def _take_out(filters: list[np.ndarray], ids: np.ndarray) -> list[np.ndarray]:
    """A key that several filters seem to hold stays: it only costs a needless look at the counts."""
    held = np.stack([cuckoo.contains(f, ids) for f in filters])
    return [cuckoo.remove(f, ids[h & (held.sum(axis=0) == 1)]) for f, h in zip(filters, held, strict=True)]


def _update_filters(filters: DataFrame, keys: DataFrame, shards: int, change) -> DataFrame:
    """Filters after ``change`` with the keys of each shard."""
    def run(key, new: pa.Table, old: pa.Table) -> pa.Table:
        cells = _cells(old)
        if new.num_rows:
            cells = change(cells, new["key_a"].to_numpy().view(np.uint64))
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "cells": pa.array([[c.tobytes() for c in cells]], pa.list_(pa.binary()))})

    keys = keys.select(_shard(shards).alias("shard"), "key_a")
    return keys.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(run, FILTERS)


def _marked(counts: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """``counts`` with ``again``: false only for keys that the filters surely don't hold."""
    def run(key, new: pa.Table, old: pa.Table) -> pa.Table:
        ids = new["key_a"].to_numpy().view(np.uint64)
        again = np.logical_or.reduce([np.zeros(len(ids), bool), *[cuckoo.contains(c, ids) for c in _cells(old)]])
        return new.drop_columns(["shard"]).append_column("again", pa.array(again))

    return counts.select(*KEY, "n_docs", "first_doc", _shard(shards).alias("shard")).groupBy("shard") \
        .cogroup(filters.groupBy("shard")).applyInArrow(run, ADDITIONS)


def empty_index(spark: SparkSession, expected_lines: int) -> LineIndex:
    """An index without documents, with shards for about ``expected_lines`` distinct lines."""
    return LineIndex(spark.createDataFrame([], "doc_id long, key_a long, key_b long"), spark.createDataFrame([], ADDITIONS), None,
                     max(1, 2 * expected_lines // SHARD_KEYS))


def add_documents(index: LineIndex, references: DataFrame) -> LineIndex:
    """The index with further documents, none of which it holds yet."""
    counts = _counted(references)
    if index.filters is None:
        filters = references.sparkSession.createDataFrame([], FILTERS)
        new = staged(counts.withColumn("again", F.lit(False)), "new-lines")
    else:
        filters = staged(index.filters, "line-filters")
        new = staged(_marked(counts, filters, index.shards), "new-lines")
    # The filters are built when something is to be looked up in them.
    grown = _update_filters(filters, new.where("NOT again"), index.shards, _enter)
    return LineIndex(index.references.unionByName(references), index.additions.unionByName(new), grown, index.shards)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents in column ``doc_id``; ids that it doesn't hold change nothing."""
    if index.filters is None:
        return index
    doc_ids = doc_ids.select("doc_id").distinct()
    gone = staged(index.references.join(doc_ids, "doc_id", "left_semi").select(*KEY).distinct(), "removed-lines")
    references = staged(index.references.join(doc_ids, "doc_id", "left_anti"), "line-references")
    # Only lines of the removed documents are counted anew. Those that were never entered into the filters can't be taken out.
    entered = index.additions.where("NOT again").join(gone, KEY, "left_semi").select(*KEY).distinct()
    recounted = _counted(references.join(gone, KEY, "left_semi")).join(entered.withColumn("again", F.lit(False)), KEY, "left").na.fill(True, ["again"])
    additions = staged(index.additions.join(gone, KEY, "left_anti").unionByName(recounted), "line-counts")
    unheld = entered.join(additions.select(*KEY), KEY, "left_anti")
    filters = _update_filters(index.filters, unheld, index.shards, _take_out)
    return LineIndex(references, additions, staged(filters, "line-filters"), index.shards)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, text: str = "text") -> DataFrame:
    """``docs`` without lines that a document of the index with a smaller id holds too.

    Adds ``n_lines`` (before) and ``n_dropped``; columns of these names are
    replaced. The lines left are joined by a line feed. A null or empty text is
    one empty line and comes back empty. Short lines always stay.
    """
    # Written first, so that the join can split the references of a very common line over tasks.
    repeated = staged(index.repeated().select(*KEY, "first_doc"), "repeated-lines")
    doc, drop_a, drop_b = (free_name(docs, n) for n in ("dropped_from", "drop_a", "drop_b"))
    drops = index.references.join(repeated, KEY).where("doc_id != first_doc").groupBy(F.col("doc_id").alias(doc)) \
        .agg(F.collect_list("key_a").alias(drop_a), F.collect_list("key_b").alias(drop_b))  # at most the lines of one document
    rows = docs.drop("n_lines", "n_dropped").join(drops, F.col("doc_id") == F.col(doc), "left").drop(doc)
    schema = StructType([*docs.drop("n_lines", "n_dropped").schema.fields, *StructType.fromDDL("n_lines long, n_dropped long").fields])

    def run(batches):
        for batch in batches:
            for part in parts(batch, text):
                kept, n_lines, n_dropped = _without_lines(part.column(text), part.column(drop_a), part.column(drop_b))
                new = {text: kept, "n_lines": n_lines, "n_dropped": n_dropped}
                yield pa.RecordBatch.from_arrays([new[c] if c in new else part.column(c) for c in schema.names], names=schema.names)

    return rows.mapInArrow(run, schema)


def _without_lines(texts: pa.Array, drop_a: pa.Array, drop_b: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Texts without the lines whose keys are listed for them, the number of lines before, and of lines dropped."""
    listed = np.flatnonzero(drop_a.is_valid().to_numpy(zero_copy_only=False))
    raw, _, a, b, start, of, _ = _lines(texts.take(pa.array(listed)))
    number = np.concatenate([[0], np.cumsum(raw == 0x0A)])[start]  # of line feeds before each line
    kept = texts.fill_null("").to_pylist()
    n_lines = np.array([t.count("\n") + 1 for t in kept], np.int64)
    n_dropped = np.zeros(len(kept), np.int64)
    before = 0
    for k, i in enumerate(listed):
        keys = set(zip(drop_a[i].values.to_pylist(), drop_b[i].values.to_pylist(), strict=True))
        own = slice(of[k], of[k + 1])
        dropped = {int(n) - before for n, key in zip(number[own], zip(a[own].tolist(), b[own].tolist(), strict=True), strict=True) if key in keys}
        before += int(n_lines[i]) - 1
        kept[i] = "\n".join(line for n, line in enumerate(kept[i].split("\n")) if n not in dropped)
        n_dropped[i] = len(dropped)
    return pa.array(kept, pa.string()), pa.array(n_lines), pa.array(n_dropped)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, any further columns) without lines that a document with a smaller id holds too."""
    references = staged(line_references(docs), "line-references")
    index = empty_index(docs.sparkSession, references.count())
    for load in range(LOADS):
        index = add_documents(index, references.where(F.pmod(F.xxhash64("doc_id"), F.lit(LOADS)) == load))
    return drop_repeated_lines(docs, index)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its lines, how many of them other documents made superfluous, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
