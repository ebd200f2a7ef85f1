"""Prefix trees over ordered sets, for overlap queries that share work between alike sets."""

from __future__ import annotations

import numpy as np


def needed_overlap(total: int, percent: int) -> int:
    """The least intersection of two sets with ``total`` elements in all whose Jaccard similarity reaches ``percent``."""
    return -(-percent * total // (100 + percent))


class PrefixTree:
    """Sets of integers in ascending order; sets that begin alike share a path.

    The sorted list of sets stands for the tree: a subtree is a range of it, and
    the elements its sets share are those that its first and last set share.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])

    def similar(self, probe: np.ndarray, percent: int) -> list[int]:
        """Indexes of the sets whose Jaccard similarity with ``probe`` is at least ``percent``."""
        found: list[int] = []
        stack = [(0, len(self.sets), 0, 0)] if self.sets else []
        while stack:
            low, high, depth, overlap = stack.pop()
            first, last = self.sets[low], self.sets[high - 1]
            if high - low == 1:
                upto = len(first)
            else:
                n = min(len(first), len(last))
                differ = np.flatnonzero(first[depth:n] != last[depth:n])
                upto = depth + int(differ[0]) if len(differ) else n
            shared = first[depth:upto]
            at = np.searchsorted(probe, shared)
            overlap += int((probe[np.minimum(at, len(probe) - 1)] == shared).sum()) if len(probe) else 0
            # What is left of the probe and of the longest set bounds the overlap below this point.
            rest = len(probe) - int(np.searchsorted(probe, first[upto - 1], "right")) if upto else len(probe)
            sizes = self.sizes[low:high]
            if overlap + min(rest, int(sizes.max()) - upto) < needed_overlap(len(probe) + int(sizes.min()), percent):
                continue
            while low < high and self.sizes[low] == upto:  # sets that end here come first
                if overlap >= needed_overlap(len(probe) + upto, percent):
                    found.append(self.order[low])
                low += 1
            while low < high:
                branch, end = self.sets[low][upto], low + 1
                while end < high and self.sets[end][upto] == branch:
                    end += 1
                stack.append((low, end, upto, overlap))
                low = end
        return found
