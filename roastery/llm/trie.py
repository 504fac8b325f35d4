"""A prefix tree of ordered sets that finds which of them are similar."""

from __future__ import annotations

import numpy as np


class SetTrie:
    """Sets of ordered item numbers, stored so that sets with a common beginning share it.

    Node k holds the run ``items[begin[k]:end[k]]``, and the sets from
    ``low[k]`` to ``high[k]`` in sorted order stand below it. ``sizes`` are the
    full sizes of the sets, which may have further items that no other set has.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        # Big-endian bytes compare as the numbers do.
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.asarray(sizes, np.int64)[self.order]
        lengths = np.array([len(s) for s in self.sets], np.int64)
        self.nodes: list[tuple] = []
        self._build(lengths)

    def _build(self, lengths: np.ndarray) -> None:
        common = np.zeros(len(self.sets) + 1, np.int64)
        for i in range(1, len(self.sets)):
            a, b = self.sets[i - 1], self.sets[i]
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            common[i] = differ[0] if len(differ) else n
        # Each stretch of sets that share more than its surroundings is a node; children are listed with their parent.
        self.children: dict[int, list[int]] = {}
        roots, work = [], [(0, len(self.sets), 0, -1)]
        while work:
            low, high, depth, parent = work.pop()
            inner = common[low + 1:high]
            cuts = low + 1 + np.flatnonzero(inner == depth)
            for a, b in zip([low, *cuts.tolist()], [*cuts.tolist(), high], strict=True):
                if a == b:
                    continue
                until = int(common[a + 1:b].min()) if b > a + 1 else int(lengths[a])
                k = len(self.nodes)
                self.nodes.append((a, b, depth, until, int(lengths[a:b].max()), int(self.sizes[a:b].min())))
                (roots if parent < 0 else self.children.setdefault(parent, [])).append(k)
                if b > a + 1:
                    # Equal sets, and one that ends where the others go on, stay together here.
                    done = a + int((lengths[a:b] == until).sum())
                    if done < b:
                        work.append((done, b, until, k))
        low = np.array([self.nodes[k][0] for k in roots], np.int64)
        self.root_order, self.root_low = np.array(roots, np.int64)[np.argsort(low)], np.sort(low)

    def _roots_of(self, sets: np.ndarray) -> list[int]:
        """The root nodes above some of the sets, which are given in sorted order."""
        return np.unique(self.root_order[np.searchsorted(self.root_low, sets, "right") - 1]).tolist()

    def join(self, groups: np.ndarray, percent: int) -> np.ndarray:
        """Merge ``groups`` (a number for each set, as given) over all pairs with a Jaccard similarity of ``percent`` or more.

        Similar sets have one of their last items in common (more of them could not all be missing from the other set),
        so for each set only branches with such partners are walked. The overlap with a common beginning is
        counted once for all sets below it. A branch is left when even all remaining items couldn't make up
        the overlap needed, or when its partners are in the same group already.
        """
        group = np.asarray(groups)[self.order].copy()
        top = max((int(s[-1]) for s in self.sets if len(s)), default=0) + 1
        inside = np.zeros(top, bool)
        lengths = np.array([len(s) for s in self.sets], np.int64)
        # Of the first or last items of a whole set, this many must hold a common one; those that no other set has are last.
        tails = np.clip(self.sizes + percent * -self.sizes // 100 + 1 - (self.sizes - lengths), 0, lengths)
        last = [s[len(s) - n:] for s, n in zip(self.sets, tails.tolist(), strict=True)]
        items = np.concatenate(last) if last else np.zeros(0, np.int64)
        by_item = np.argsort(items, kind="stable")
        holders, bounds = np.repeat(np.arange(len(self.sets)), tails)[by_item], np.searchsorted(items[by_item], np.arange(top + 1))
        for i, probe in enumerate(self.sets):
            partners = [holders[bounds[t]:bounds[t + 1]] for t in last[i].tolist() if bounds[t + 1] - bounds[t] > 1]
            near = np.concatenate(partners) if partners else holders[:0]
            near = np.unique(near[group[near] != group[i]])
            if not len(near):
                continue
            inside[probe] = True
            size = int(self.sizes[i])
            work = [(k, 0) for k in self._roots_of(near)]
            while work:
                k, overlap = work.pop()
                low, high, depth, until, longest, smallest = self.nodes[k]
                own = near[np.searchsorted(near, low):np.searchsorted(near, high)]
                own = own[group[own] != group[i]]
                if not len(own):
                    continue
                run = self.sets[low][depth:until]
                overlap += int(np.count_nonzero(inside[run]))
                left = len(probe) - int(np.searchsorted(probe, run[-1], "right")) if len(run) else len(probe)
                if (100 + percent) * (overlap + min(left, longest - until)) < percent * (size + smallest):
                    continue
                below = self.children.get(k, ())
                first_below = min((self.nodes[c][0] for c in below), default=high)
                for j in own[:np.searchsorted(own, first_below)].tolist():
                    if group[j] != group[i] and (100 + percent) * overlap >= percent * (size + int(self.sizes[j])):
                        a, b = sorted((group[i], group[j]))
                        group[group == b] = a
                work += [(c, overlap) for c in below]
            inside[probe] = False
        merged = np.empty_like(group)
        merged[self.order] = group
        return merged
