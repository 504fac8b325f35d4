"""Cuckoo filters over 64-bit keys: sets that can forget, in two bytes a slot.

A key is a 16-bit fingerprint in one of two buckets of four slots. Looking up a
key that was added always succeeds; one that wasn't is taken for present about
once in 8,000 times. All functions work on arrays of keys.
"""

from __future__ import annotations

import numpy as np

from roastery.llm.textarrays import mix

SLOTS = 4
_MOST_KICKS = 500


def empty_cells(n_keys: int) -> np.ndarray:
    """Cells with room for ``n_keys`` at a load of at most 80 percent."""
    buckets = 1 << max(4, int(np.ceil(np.log2(max(n_keys, 1) / SLOTS / 0.8))))
    return np.zeros((buckets, SLOTS), np.uint16)


def _places(cells: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints (never 0) and both buckets of each key."""
    h = mix(keys)
    marks = (h >> np.uint64(48)).astype(np.uint16)
    marks[marks == 0] = 1
    first = (h & np.uint64(len(cells) - 1)).astype(np.int64)
    return marks, first, other_bucket(cells, marks, first)


def other_bucket(cells: np.ndarray, marks: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """The second bucket of a fingerprint that stands in ``bucket``."""
    return bucket ^ (mix(marks.astype(np.uint64)) & np.uint64(len(cells) - 1)).astype(np.int64)


def contains(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be present; never false for one that is."""
    marks, first, second = _places(cells, keys)
    return (cells[first] == marks[:, None]).any(axis=1) | (cells[second] == marks[:, None]).any(axis=1)


def _fill(cells: np.ndarray, marks: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Put fingerprints into free slots of their bucket; returns which found one."""
    order = np.argsort(bucket, kind="stable")
    sorted_bucket = bucket[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_bucket, sorted_bucket)
    free = cells[sorted_bucket] == 0
    fits = rank < free.sum(axis=1)
    # The slot of the rank-th free cell of each bucket.
    slot = (np.cumsum(free, axis=1) <= rank[:, None]).sum(axis=1)
    cells[sorted_bucket[fits], slot[fits]] = marks[order[fits]]
    placed = np.zeros(len(marks), bool)
    placed[order[fits]] = True
    return placed


def add(cells: np.ndarray, keys: np.ndarray) -> np.ndarray | None:
    """The cells with ``keys`` added; None if there is no room, and a larger filter has to be built."""
    cells = cells.copy()
    marks, bucket, second = _places(cells, keys)
    placed = _fill(cells, marks, bucket)
    marks, bucket = marks[~placed], second[~placed]
    rng = np.random.default_rng(3)
    for _ in range(_MOST_KICKS):
        placed = _fill(cells, marks, bucket)
        marks, bucket = marks[~placed], bucket[~placed]
        if not len(marks):
            return cells
        # One fingerprint for each full bucket takes a slot; the one it displaces goes to its other bucket.
        _, mover = np.unique(bucket, return_index=True)
        slot = rng.integers(0, SLOTS, len(mover))
        displaced = cells[bucket[mover], slot]
        cells[bucket[mover], slot] = marks[mover]
        marks[mover] = displaced
        bucket[mover] = other_bucket(cells, displaced, bucket[mover])
    return None


def remove(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The cells without ``keys``, each of which must have been added before."""
    cells = cells.copy()
    marks, first, second = _places(cells, keys)
    for k in range(2):
        while len(marks):
            bucket = (first, second)[k]
            hit = cells[bucket] == marks[:, None]
            found = np.flatnonzero(hit.any(axis=1))
            if not len(found):
                break
            slot = hit[found].argmax(axis=1)
            # Of keys that found the same cell, one takes it and the others look again.
            _, one = np.unique(bucket[found] * SLOTS + slot, return_index=True)
            cells[bucket[found[one]], slot[one]] = 0
            left = np.ones(len(marks), bool)
            left[found[one]] = False
            marks, first, second = marks[left], first[left], second[left]
    return cells
