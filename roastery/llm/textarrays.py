"""Word hashes and shingles for whole Arrow batches of text, computed with numpy.

A string column reaches Python as one UTF-8 buffer with offsets. The functions
here work on that buffer directly, so no Python string is made per word.
Texts are read in slices cut between words; memory beyond the results is
bounded by the slice size, or by the longest word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Odd random numbers for the 256 bytes; the second row gives hashes that are independent of the first's.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Sums of powers modulo 2^64 collide for some patterns of a few hundred bytes, so longer words are hashed one by one.
LONG_WORD = 200
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# For loose matching every ASCII byte but letters and digits separates words.
PUNCTUATED = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

# A-Z to a-z; all other bytes stay.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits are usable (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and n + 1 offsets into them. Nulls count as empty."""
    column = column.fill_null("") if column.null_count else column
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, factor in enumerate((_STEP, _STEP_INVERSE)):
            table = np.full(n, factor, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


class Words:
    """The words of a batch: ``start`` and ``end`` byte positions, 64-bit ``hash``; ``of[i]:of[i + 1]`` are text i's.

    With ``lead`` a second hash, ``lead_hash``, covers only the first ``lead`` bytes of each word.
    With ``strip`` blanks at both ends don't belong to a word, and a word of blanks is none; this
    is for separators other than blanks. ``family`` 1 gives hashes independent of those of family 0.
    """

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANK, lead: int = 0,
                 strip: bool = False, family: int = 0):
        parts: list[tuple[np.ndarray, ...]] = []
        at, n = 0, len(raw)
        while at < n:
            stop = min(n, at + SLICE_BYTES)
            while stop < n:
                # Cut just behind a separator; a longer word lengthens the slice.
                found = np.flatnonzero(separators[raw[at:stop]])
                if len(found):
                    stop = at + int(found[-1]) + 1
                    break
                stop = min(n, stop + SLICE_BYTES)
            parts.append(self._slice(raw, offsets, at, stop, separators, lead, strip, family))
            at = stop
        empty = np.zeros(0, np.int64)
        joined = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [empty, empty, empty.astype(np.uint64)] + [empty.astype(np.uint64)] * bool(lead)
        self.start, self.end, self.hash = joined[:3]
        self.lead_hash = joined[3] if lead else None
        self.of = np.searchsorted(self.start, offsets)

    @staticmethod
    def _slice(raw, offsets, at, stop, separators, lead, strip, family):
        part = raw[at:stop]
        inside = ~separators[part]
        edge = np.ones(len(part) + 1, bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        # A text's end also ends its last word.
        edge[offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at] = True
        edges = np.flatnonzero(edge)
        word = inside[edges[:-1]]
        start, end = edges[:-1][word], edges[1:][word]
        if strip:
            solid = np.append(np.flatnonzero(~BLANK[part]), len(part))
            start, last = solid[np.searchsorted(solid, start)], solid[np.searchsorted(solid, end) - 1] + 1
            start, end = start[start < end], last[start < end]
        power, inverse = _power_tables(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[family][LOWER[part]] * power[:len(part)], out=total[1:])
        hashes = mix((total[end] - total[start]) * inverse[start])
        long = np.flatnonzero(end - start > LONG_WORD)
        if len(long):
            lowered = LOWER[part].tobytes()
            hashes[long] = [xxhash.xxh64_intdigest(lowered[a:b], family) for a, b in zip(start[long].tolist(), end[long].tolist(), strict=True)]
        found = [start + at, end + at, hashes]
        if lead:
            found.append(mix((total[np.minimum(end, start + lead)] - total[start]) * inverse[start] + np.uint64(lead)))
        return tuple(found)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each run of ``width`` words within a text, and n + 1 offsets by text.

        The shingle that starts at word w of text i stands at ``offsets[i] + w - of[i]``.
        """
        counts = np.maximum(np.diff(self.of) - width + 1, 0)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        first = np.arange(offsets[-1]) + np.repeat(self.of[:-1] - offsets[:-1], counts)
        h = self.hash[first]
        for k in range(1, width):
            h = mix(h) + self.hash[first + k]
        return mix(h), offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values[offsets[i]:offsets[i + 1]]``, modulo 2^64 for unsigned values."""
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
