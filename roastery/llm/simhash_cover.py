"""Near duplicates by SimHash: fingerprints that differ in a few bits meet at the anchors of a covering code.

A 64-bit fingerprint is cut into three parts. Two fingerprints with four or fewer
different bits differ in at most one bit in one of the parts. For each part,
the anchors are the words of a code with covering radius 1: every value is an
anchor or one bit away from one, its home. So if two values differ in one bit at most,
the home of the one is within two bits of the other. Every fingerprint therefore
goes to all anchors within two bits, 15 or so in each part, and at each anchor
those at home are compared with all that came.

Equal fingerprints travel as one. An anchor with more of them than one task should
hold is cut into blocks; blocks then only exchange fingerprints that are not in the
anchor's largest component yet.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roastery.llm.arrowmap import append_columns
from roastery.llm.components import connected_components
from roastery.llm.staging import staged
from roastery.llm.words import BLANKS_SEPARATE, word_runs

WIDTH = 4
SEED = 42
MOST_BITS = 4
# Widths of the parts; one more than half of MOST_BITS, so that one part differs in at most one bit.
PARTS = (22, 21, 21)
# Fingerprints that a task is meant for, and that an anchor may hold before it is cut.
TASK_ROWS = 1 << 20
# Pairs compared at once.
PAIRS = 1 << 21


def fingerprint(text: bytes, width: int = WIDTH) -> int:
    """Bit by bit, whether it is set in over half of the XXH64 hashes of all runs of ``width`` words, repeats included.

    A text with fewer words has one run, all its words; without words the fingerprint is 0.
    """
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for run in word_runs(text, BLANKS_SEPARATE):
        words = tail + run
        n = len(words) - width + 1
        if n > 0:
            hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(words[k:] for k in range(width)), strict=False)), "<u8", n)
            for part in np.split(hashes, range(1 << 16, n, 1 << 16)):
                ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += n
        tail = words[max(0, n):] if width > 1 else []
    if not total and tail:
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", width: int = WIDTH) -> DataFrame:
    """``docs`` with ``fingerprint`` as a signed 64-bit number."""
    def run(column: pa.Array) -> list[pa.Array]:
        found = [fingerprint(t or b"", width) for t in column.cast(pa.large_binary()).to_pylist()]
        return [pa.array(np.array(found, np.uint64).view(np.int64))]

    return append_columns(docs, text, "fingerprint long", run)


def _syndrome(values: np.ndarray) -> np.ndarray:
    """The exclusive or of the places (1 to 15) of the ones among the lowest 15 bits; 0 for a word of the Hamming code."""
    found = np.zeros(len(values), np.int64)
    for place in range(1, 16):
        found ^= place * (values >> (place - 1) & 1)
    return found


def _ways(bits: int) -> list[np.ndarray]:
    """For each syndrome, the changes of at most two bits that lead to an anchor; the first one leads home."""
    changes = np.array([0] + [1 << a for a in range(bits)] + [1 << a | 1 << b for a, b in combinations(range(bits), 2)], np.int64)
    kind = _syndrome(changes)
    return [changes[kind == s] for s in range(16)]


def anchors(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of the value, anchor, whether it is the value's home) for all anchors within two bits of each value."""
    kind, ways = _syndrome(values), _ways(bits)
    owner, anchor, home = [], [], []
    for s in range(16):
        own = np.flatnonzero(kind == s)
        owner.append(np.repeat(own, len(ways[s])))
        anchor.append((values[own, None] ^ ways[s]).ravel())
        home.append(np.tile(np.arange(len(ways[s])) == 0, len(own)))
    return np.concatenate(owner), np.concatenate(anchor), np.concatenate(home)


def _at_anchors(distinct: DataFrame) -> DataFrame:
    """(cell, fp, home) for every anchor of every fingerprint in column ``fp``."""
    def run(batches):
        for batch in batches:
            fp = batch.column(0).to_numpy()
            shift = 0
            for k, bits in enumerate(PARTS):
                owner, anchor, home = anchors(fp >> shift & (1 << bits) - 1, bits)
                shift += bits
                yield pa.RecordBatch.from_arrays([pa.array(anchor | k << max(PARTS)), pa.array(fp[owner]), pa.array(home)], names=["cell", "fp", "home"])

    return distinct.select("fp").mapInArrow(run, "cell long, fp long, home boolean")


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= MOST_BITS


def _spread(fp: np.ndarray, home: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the same fingerprints as all close pairs with one at home do, at most one for each fingerprint.

    What is connected already isn't compared again, so a large group of copies takes few steps.
    """
    left, links = np.ones(len(fp), bool), []
    for start in np.flatnonzero(home):
        if not left[start]:
            continue
        left[start] = False
        work = [start]
        while work:
            others = np.flatnonzero(left)
            found = others[_near(fp[others], fp[work.pop()])]
            left[found] = False
            links.append((fp[found], np.full(len(found), fp[start])))
            work += found.tolist()
    return links


def cell_links(cell: np.ndarray, fp: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) between the fingerprints of each cell."""
    order = np.argsort(cell, kind="stable")
    fp, home = fp[order].view(np.uint64), home[order]
    cell = cell[order]
    start = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])[:len(cell)])
    size = np.diff(start, append=len(cell))
    homes = np.add.reduceat(home, start, dtype=np.int64) if len(start) else size
    links: list[tuple[np.ndarray, np.ndarray]] = [(fp[:0], fp[:0])]
    large = size * homes > PAIRS
    for s, n in zip(start[large], size[large], strict=True):
        links += _spread(fp[s:s + n], home[s:s + n])
    # Small cells are compared together, pair by pair.
    small = np.flatnonzero(~large & (homes > 0) & (size > 1))
    total = np.cumsum(size[small] * homes[small])
    for own in np.split(small, np.searchsorted(total, np.arange(PAIRS, total[-1] if len(total) else 0, PAIRS))):
        if not len(own):
            continue
        members = np.repeat(start[own] - np.cumsum(size[own]) + size[own], size[own]) + np.arange(size[own].sum())
        which = np.repeat(own, size[own])[home[members]]
        at_home, others = members[home[members]], size[which]
        a = np.repeat(at_home, others)
        b = np.repeat(start[which] - np.cumsum(others) + others, others) + np.arange(others.sum())
        close = _near(fp[a], fp[b]) & (a != b)
        a, b, group = a[close], b[close], np.repeat(which, others)[close]
        # Where most are connected with most, fewer links do.
        found = np.bincount(group, minlength=len(size))
        dense = found > size
        links.append((fp[a[~dense[group]]], fp[b[~dense[group]]]))
        for k in np.flatnonzero(dense):
            links += _spread(fp[start[k]:start[k] + size[k]], home[start[k]:start[k] + size[k]])
    a, b = (np.concatenate(x) for x in zip(*links, strict=True))
    return a.view(np.int64), b.view(np.int64)


def _compare(entries: DataFrame, tasks: int) -> DataFrame:
    """Links (a, b) among the rows (cell, fp, home), several cells to a task."""
    def run(table: pa.Table) -> pa.Table:
        a, b = cell_links(table["cell"].to_numpy(), table["fp"].to_numpy(), table["home"].to_numpy(zero_copy_only=False))
        return pa.table({"a": a, "b": b})

    return entries.select("cell", "fp", "home", F.pmod(F.xxhash64("cell"), F.lit(tasks)).alias("task")) \
        .groupBy("task").applyInArrow(run, StructType.fromDDL("a long, b long")).distinct()


def _in_blocks(entries: DataFrame, crowded: DataFrame, tasks: int) -> DataFrame:
    """Links at anchors that more fingerprints come to than a task should hold; ``crowded`` has cell and blocks."""
    block = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    rows = staged(entries.join(F.broadcast(crowded), "cell").withColumn("block", block), "crowded")
    first = staged(_compare(rows.withColumn("cell", F.xxhash64("cell", "block")).withColumn("home", F.lit(True)), tasks), "links")
    found = connected_components(first)
    labelled = rows.join(found, F.col("fp") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fp")).drop("node")
    largest = labelled.groupBy("cell", "component").agg(F.count("*").alias("members")) \
        .groupBy("cell").agg(F.max_by("component", F.struct("members", "component")).alias("largest"))
    labelled = staged(labelled.join(largest, "cell"), "labelled")
    # Only fingerprints outside the largest component can bring new links; each group of them visits all blocks.
    outside = labelled.where("component != largest")
    groups = outside.groupBy("cell").agg(F.ceil(F.count("*") / TASK_ROWS).alias("groups"))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    paired = labelled.join(groups, "cell")
    at_home = paired.withColumn("group", each("groups"))
    guests = paired.where("component != largest").withColumn("group", F.pmod(F.xxhash64(F.lit("group"), "fp"), F.col("groups"))).withColumn("block", each("blocks"))
    meeting = at_home.unionByName(guests).select(F.xxhash64("cell", "block", "group").alias("cell"), "fp", F.col("component").eqNullSafe(F.col("largest")).alias("home"))
    # Those outside are the fewer, so they do the comparing.
    meeting = meeting.withColumn("home", ~F.col("home")).dropDuplicates(["cell", "fp"])
    return first.unionByName(_compare(meeting, tasks))


def near_duplicate_classes(docs: DataFrame, text: str = "text", width: int = WIDTH) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents link when their fingerprints differ in at most four bits; ``component_id`` is the smallest
    doc_id that links reach. Null and empty texts have the fingerprint 0 and link like any other. A row with
    a null doc_id gets a null ``component_id`` and links nothing. Rows that repeat a doc_id count one by one.
    """
    marked = staged(fingerprints(docs.select("doc_id", text), text, width).select("doc_id", F.col("fingerprint").alias("fp")), "fingerprints")
    distinct = staged(marked.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    entries = _at_anchors(distinct)
    # About 15 anchors in each of the three parts.
    tasks = max(1, distinct.count() * 15 * len(PARTS) // TASK_ROWS)
    crowded = staged(entries.groupBy("cell").count().where(F.col("count") > TASK_ROWS)
                     .select("cell", F.ceil(F.col("count") / TASK_ROWS).alias("blocks")), "crowded-anchors")
    if crowded.isEmpty():
        links = _compare(entries, tasks)
    else:
        links = _compare(entries.join(F.broadcast(crowded.select("cell")), "cell", "left_anti"), tasks).unionByName(_in_blocks(entries, crowded, tasks))
    found = connected_components(links)
    labelled = distinct.join(found, F.col("fp") == F.col("node"), "left").select("fp", "first_doc", F.coalesce("component", "fp").alias("component"))
    named = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    of = labelled.join(named, "component").select("fp", "component_id")
    return marked.join(of, "fp", "left").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                                F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and its class of near duplicates."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
