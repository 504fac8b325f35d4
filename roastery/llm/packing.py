"""Pack documents into training sequences of a fixed length with little padding.

A document is its token ids and one separator. Only documents longer than a
sequence are cut. What goes together depends on lengths alone, so the plan is
made from the histogram of lengths, which is as small for any corpus: patterns
of two and three documents that fill a sequence are enumerated, non-negative
least squares finds how often to repeat each so that together they use up the
histogram, the counts are rounded down, and what is left is packed best fit,
longest first. Pieces of one length are interchangeable: each is numbered among
its equals, and the plan says where the n-th one goes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastery.llm.arrowmap import parts
from roastery.llm.staging import staged
from roastery.llm.tokens import shared_vocabulary, token_ids

SEPARATOR = 0
# Pieces are numbered within groups of about this many.
_GROUP_PIECES = 1 << 18
_MOST_PATTERNS = 1 << 15


def cut_pieces(docs: DataFrame, capacity: int = 2048, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of each document: (doc_id, piece, start, length, ids_crc32).

    A null or empty text is one separator. An end-of-text token that is written
    out in a text is that token's single id. Of a longer document every piece but
    the first has ``capacity`` ids. The checksum covers the ids as unsigned
    little-endian 32-bit numbers.
    """
    vocabulary = shared_vocabulary(docs.sparkSession, tokenizer_dir)

    def run(batches):
        for batch in batches:
            for part in parts(batch, text):
                rows = []
                for doc, body in zip(part.column("doc_id").to_pylist(), part.column(text).to_pylist(), strict=True):
                    ids = np.append(token_ids(vocabulary.value, body, special=True), np.uint32(SEPARATOR)).astype("<u4")
                    bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                    rows += [(doc, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", text).mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fill_patterns(counts: np.ndarray) -> np.ndarray:
    """Combinations of two and three lengths that fill a sequence exactly, as rows padded with 0.

    ``counts[n]`` is the number of pieces of length n; only lengths that occur
    are combined. Third lengths are spaced so that the number of patterns stays
    near ``_MOST_PATTERNS``.
    """
    capacity = len(counts) - 1
    a = np.arange(1, capacity // 2 + 1)
    found = [np.stack([np.zeros_like(a), a, capacity - a], axis=1)]
    step = max(1, capacity * capacity // 12 // _MOST_PATTERNS)
    for smallest in range(1, capacity // 3 + 1):
        b = np.arange(smallest + smallest % step, (capacity - smallest) // 2 + 1, step)
        found.append(np.stack([np.full_like(b, smallest), b, capacity - smallest - b], axis=1))
    patterns = np.concatenate(found)
    return patterns[((counts[patterns] > 0) | (patterns == 0)).all(axis=1)]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative repeats of the patterns whose lengths come closest to ``counts`` in least squares.

    Multiplicative updates: they keep every value non-negative and never raise the error.
    """
    used = patterns > 0
    wanted = counts.astype(float)
    gather = lambda by_length: (by_length[patterns] * used).sum(axis=1)
    target = gather(wanted)
    repeats = np.full(len(patterns), wanted.sum() / max(3 * len(patterns), 1))
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), (repeats[:, None] * used).ravel(), minlength=len(counts))
        repeats *= target / np.maximum(gather(made), 1e-12)
    return repeats


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their numbers of repeats, which together use each length ``counts`` times."""
    left, plan = counts.astype(np.int64).copy(), []
    capacity = len(counts) - 1
    if left[capacity]:
        plan.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    patterns = fill_patterns(left)
    fitted = fit_repeats(patterns, left) if len(patterns) else np.zeros(0)
    rests = [_repeat(patterns, np.floor(share * fitted + 1e-6).astype(np.int64), left) for share in _SHARES]
    return plan + min(rests, key=lambda rest: sum(n for _, n in rest))


# How much of the fitted repeats to use. Full sequences use up short pieces that may be needed beside long ones, so
# several shares are tried on the histogram and the plan with the fewest sequences is taken.
_SHARES = (1.0, 0.5, 0.2, 0.05)


def _repeat(patterns: np.ndarray, repeats: np.ndarray, counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns with their repeats as far as pieces last, and a best-fit packing of what is left."""
    left, plan = counts.copy(), []
    for k in np.argsort(-repeats, kind="stable"):
        if not repeats[k]:
            break
        lengths, times = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        n = int(min(repeats[k], (left[lengths] // times).min()))
        if n:
            left[lengths] -= n * times
            plan.append((tuple(int(x) for x in sorted(patterns[k]) if x), n))
    return plan + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, for all equal pieces and equally filled sequences at once."""
    capacity = len(left) - 1
    open_at: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by free room
    room = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            fitting = room[length:].argmax() + length
            if room[fitting]:
                pattern, n = open_at[fitting].pop()
                room[fitting] = bool(open_at[fitting])
            else:
                fitting, pattern, n = capacity, (), count
            each = min(fitting // length, count)
            filled = min(n, count // each)
            if n > filled and pattern:
                open_at[fitting].append((pattern, n - filled))
                room[fitting] = True
            free = fitting - each * length
            open_at[free].append((pattern + (length,) * each, filled))
            room[free] = free > 0
            count -= filled * each
    return [group for groups in open_at.values() for group in groups]


def _number_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``nth``: a number from 0 among pieces of the same length, counted in groups of bounded size."""
    groups = max(1, pieces.count() // _GROUP_PIECES)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    return grouped.withColumn("_own", F.row_number().over(own) - 1).join(starts, ["length", "_group"]) \
        .withColumn("nth", F.col("_own") + F.col("_before")).drop("_group", "_own", "_before")


def pack_documents(docs: DataFrame, capacity: int = 2048, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document (doc_id, text) goes: the columns of ``cut_pieces``, ``sequence_id`` and ``offset``.

    Sequences have at most ``capacity`` ids and no gaps. Repeated rows are packed each.
    """
    pieces = staged(cut_pieces(docs, capacity, text, tokenizer_dir), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each possible length
        counts[row["length"]] = row["count"]
    used, slots, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for pattern, n in plan_sequences(counts):
        offset = 0
        for length in pattern:
            slots.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    # Runs of equal pieces in order: those from the first-th on go to consecutive sequences.
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    plan = docs.sparkSession.sparkContext.broadcast(table)

    def place(batches):
        length, first, sequence_id, offset = plan.value.T
        bounds = np.searchsorted(length, np.arange(capacity + 2))
        for batch in batches:
            n, nth = batch.column("length").to_numpy(), batch.column("nth").to_numpy()
            slot = np.zeros(len(n), np.int64)
            order = np.argsort(n, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(n[order])) + 1) if len(n) else ():
                a, b = bounds[n[own[0]]], bounds[n[own[0]] + 1]
                slot[own] = a + np.searchsorted(first[a:b], nth[own], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names] + [pa.array(sequence_id[slot] + nth - first[slot]), pa.array(offset[slot])],
                names=[*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return _number_pieces(pieces).select(*names, F.col("nth").cast("long").alias("nth")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
