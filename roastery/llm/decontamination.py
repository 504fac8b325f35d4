"""Find passages of benchmark items in documents.

Documents are compared with an item window by window, each window as long as
the item. Windows are laid wherever a document shares a run of five words with
an item, in line with the item; a window elsewhere has nothing in common with
it. A window's SimHash fingerprint is looked up in a multi-index: fingerprints
are cut into eight blocks, and two fingerprints within the radius agree in some
block up to two bits, so looking up each block finds every item within the
radius. What is found is verified by the exact similarity of the shingles, each
weighted by how often it occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm.arrowmap import parts
from roastery.llm.textarrays import PUNCTUATED, Words, text_buffer

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_ERRORS = 8, 2
# The largest distance at which some block surely has no more than BLOCK_ERRORS wrong bits. Texts with a similarity of
# 0.8 differ in 10 of 64 bits on average, with a deviation of 3.
RADIUS = BLOCKS * (BLOCK_ERRORS + 1) - 1
# Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
_WINDOWS_AT_ONCE = 512


def fingerprints(shingles: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SimHash of each run ``shingles[first:first + count]``, as 8 bytes; no count may be 0."""
    ends = np.cumsum(counts)
    at = np.arange(ends[-1]) + np.repeat(first - ends + counts, counts)
    bits = np.unpackbits(shingles[at].view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduceat(bits.astype(np.int32), ends - counts, axis=0)
    return np.packbits(2 * ones > counts[:, None], axis=1)


class ItemIndex:
    """Items of one pass: their shingles by hash, and fingerprints by block."""

    def __init__(self, ids: list[int], texts: list[str]):
        raw, offsets = text_buffer(pa.array(texts, pa.string()))
        words = Words(raw, offsets, PUNCTUATED)
        sizes = np.diff(words.of)
        self.ids, self.sizes = np.array(ids, np.int64), sizes
        self.widths = np.minimum(sizes, SHINGLE_WORDS)
        self.bags: list[Counter] = [Counter() for _ in ids]
        self.prints = np.zeros((len(ids), BLOCKS), np.uint8)
        self.anchors = {}
        for width in np.unique(self.widths[self.widths > 0]).tolist():
            shingles, of = words.shingles(width)
            own = np.flatnonzero(self.widths == width)
            for i in own:
                self.bags[i] = Counter(shingles[of[i]:of[i + 1]].tolist())
            counts = np.diff(of)[own]
            self.prints[own] = fingerprints(shingles, of[own], counts)
            item = np.repeat(own, counts)
            place = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes = shingles[of[item] + place]
            order = np.argsort(hashes, kind="stable")
            maybe = np.zeros(1 << 20, bool)
            maybe[hashes >> np.uint64(44)] = True
            self.anchors[width] = (maybe, hashes[order], sizes[item[order]], place[order])
        self.by_size = {size: np.packbits((sizes == size)) for size in np.unique(sizes).tolist()}
        near = np.zeros((256, 256), bool)
        masks = [sum(1 << b for b in chosen) for n in range(BLOCK_ERRORS + 1) for chosen in combinations(range(8), n)]
        for mask in masks:
            near[np.arange(256), np.arange(256) ^ mask] = True
        # For each block and each of its values, a bit for every item that is near enough there.
        self.near = np.stack([np.packbits(near[:, self.prints[:, b]], axis=1) for b in range(BLOCKS)]) if ids else None

    def windows(self, shingles: np.ndarray, of: np.ndarray, width: int) -> np.ndarray:
        """Distinct (text, start, size) of item-sized windows in line with a shared shingle; starts count within the text."""
        maybe, hashes, sizes, places = self.anchors[width]
        hit = np.flatnonzero(maybe[shingles >> np.uint64(44)])
        low, high = np.searchsorted(hashes, shingles[hit], "left"), np.searchsorted(hashes, shingles[hit], "right")
        counts = high - low
        hit = np.repeat(hit, counts)
        entry = np.arange(len(hit)) + np.repeat(low - np.cumsum(counts) + counts, counts)
        text = np.searchsorted(of, hit, "right") - 1
        n_words = np.diff(of)[text] + width - 1
        start = np.clip(hit - of[text] - places[entry], 0, np.maximum(n_words - sizes[entry], 0))
        return np.unique(np.stack([text, start, sizes[entry]], axis=1), axis=0)

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int, float]]:
        """(text, item, first word, similarity) of every window that is similar enough to an item."""
        raw, offsets = text_buffer(column)
        words = Words(raw, offsets, PUNCTUATED)
        for width in self.anchors:
            shingles, of = words.shingles(width)
            found = self.windows(shingles, of, width)
            for k in range(0, len(found), _WINDOWS_AT_ONCE):
                text, start, size = found[k:k + _WINDOWS_AT_ONCE].T
                first = of[text] + start
                counts = np.minimum(size - width + 1, of[text + 1] - first)
                prints = fingerprints(shingles, first, counts)
                candidates = np.bitwise_or.reduce([self.near[b][prints[:, b]] for b in range(BLOCKS)])
                candidates &= np.stack([self.by_size[s] for s in size.tolist()])
                window, item = np.nonzero(np.unpackbits(candidates, axis=1, count=len(self.ids)))
                distance = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1)
                for w, i in zip(window[distance <= RADIUS].tolist(), item[distance <= RADIUS].tolist(), strict=True):
                    bag = Counter(shingles[first[w]:first[w] + counts[w]].tolist())
                    similarity = (bag & self.bags[i]).total() / (bag | self.bags[i]).total()
                    if similarity >= SIMILARITY:
                        yield int(text[w]), i, int(start[w]), similarity


def _passes(spark: SparkSession, benchmark: DataFrame):
    """Indexes of at most ``ITEMS_PER_PASS`` items each, as broadcasts. Null and empty items match nothing."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL AND item_id IS NOT NULL")
    batch = []
    for row in items.toLocalIterator():
        batch.append(row)
        if len(batch) == ITEMS_PER_PASS:
            yield spark.sparkContext.broadcast(ItemIndex([r["item_id"] for r in batch], [r["text"] for r in batch]))
            batch = []
    if batch:
        yield spark.sparkContext.broadcast(ItemIndex([r["item_id"] for r in batch], [r["text"] for r in batch]))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Which documents (doc_id, text) hold which items (item_id, text).

    Returns doc_id, item_id, and ``first_word``, ``n_words`` and ``similarity``
    of the most similar window, the first one if several are. Case and
    punctuation don't count. Items of fewer than five words are compared as a
    whole. Repeated documents are each reported; null and empty texts hold nothing.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _passes(docs.sparkSession, benchmark):
        def run(batches, index=index):
            for batch in batches:
                for part in parts(batch, text):
                    best: dict[tuple[int, int], tuple[float, int]] = {}
                    for row, item, start, similarity in index.value.search(part.column(text)):
                        best[row, item] = max(best.get((row, item), (0.0, 0)), (similarity, -start))
                    ids, sizes = index.value.ids, index.value.sizes
                    rows = [part.column("doc_id").take(pa.array([r for r, _ in best], pa.int64()))]
                    rows += [pa.array(v, pa.int64()) for v in ([ids[i] for _, i in best], [-s for _, s in best.values()], [sizes[i] for _, i in best])]
                    yield pa.RecordBatch.from_arrays([*rows, pa.array([s for s, _ in best.values()], pa.float64())],
                                                     names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), text).mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; no shuffle."""
    for index in _passes(docs.sparkSession, benchmark):
        def run(batches, index=index):
            for batch in batches:
                for part in parts(batch, text):
                    clean = np.ones(part.num_rows, bool)
                    clean[[row for row, *_ in index.value.search(part.column(text))]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark table, with the item and the place."""
    return find_benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
