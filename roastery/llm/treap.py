"""A K2-treap: a compressed quadtree over a sparse grid whose cells also hold the greatest value below them."""

from __future__ import annotations

import numpy as np

# Cells that a search opens at once.
OPENED = 256
_ONES = np.array([bin(b).count("1") for b in range(16)], np.int64)


class ImpactGrid:
    """The values of a grid of ``rows`` by ``columns``; empty quadrants take no space.

    Cells are numbered level by level from the root. ``quadrants`` has a bit for each of
    a cell's four quadrants that isn't empty. The first child of cell i is as many
    cells behind the root as there are bits before i's, so no pointers are stored.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, rows: int, columns: int):
        self.height = max(1, int(max(rows, columns, 2) - 1).bit_length())
        code = np.zeros(len(row), np.int64)
        for b in range(self.height):
            code |= (row.astype(np.int64) >> b & 1) << (2 * b + 1) | (column.astype(np.int64) >> b & 1) << (2 * b)
        order = np.argsort(code)
        code, most = code[order], value[order]
        levels = [(np.zeros(len(code), np.uint8), most)]
        for _ in range(self.height):
            first = np.flatnonzero(np.append(True, code[1:] >> 2 != code[:-1] >> 2)[:len(code)])
            quadrants = np.bitwise_or.reduceat(np.uint8(1) << (code & 3).astype(np.uint8), first) if len(first) else np.zeros(0, np.uint8)
            most = np.maximum.reduceat(most, first) if len(first) else most
            code = code[first] >> 2
            levels.append((quadrants, most))
        self.quadrants, self.most = (np.concatenate(x) for x in zip(*reversed(levels), strict=True))
        self.first = 1 + np.cumsum(_ONES[self.quadrants]) - _ONES[self.quadrants]

    def top(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(columns, scores) of the ``k`` columns with the greatest weighted sums over ``rows``, greatest first.

        Sums are above 0 and at least ``least``; of equal ones, smaller columns come first. All rows
        descend together over ranges of columns. The greatest values below bound a range's sums,
        the most promising ranges are opened first, and those that can't reach the result never are.
        """
        best, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.most):
            return best, score
        level, low = np.zeros(1, np.int64), np.zeros(1, np.int64)
        cells = np.zeros((1, len(rows)), np.int64)
        bound = np.array([int(weights @ np.full(len(rows), self.most[0]))])
        while len(bound):
            if len(bound) > OPENED:
                now = np.zeros(len(bound), bool)
                now[np.argpartition(-bound, OPENED)[:OPENED]] = True
            else:
                now = np.ones(len(bound), bool)
            at, opened, begin = level[now], cells[now], low[now]
            below = self.height - 1 - at
            upper = 2 * (rows >> below[:, None] & 1)
            found = []
            for half in (0, 1):
                quadrant = upper + half
                bits = np.where(opened >= 0, self.quadrants[opened], 0)
                there = bits >> quadrant & 1 == 1
                child = np.where(there, self.first[opened] + _ONES[bits & (1 << quadrant) - 1], -1)
                found.append((at + 1, begin + (half << below), child, np.where(there, self.most[child], 0) @ weights))
            new = [np.concatenate(x) for x in zip(*found, strict=True)]
            leaf = new[0] == self.height
            best, score = np.append(best, new[1][leaf]), np.append(score, new[3][leaf])
            chosen = np.lexsort((best, -score))[:k]
            best, score = best[chosen], score[chosen]
            if len(best) == k:
                least = max(least, int(score[-1]))
            level, low, cells, bound = (np.concatenate([a[~now], b[~leaf]]) for a, b in zip((level, low, cells, bound), new, strict=True))
            open_still = bound >= max(1, least)
            level, low, cells, bound = level[open_still], low[open_still], cells[open_still], bound[open_still]
        good = score >= max(1, least)
        return best[good], score[good]
