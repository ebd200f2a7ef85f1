"""A compact trie of word pairs: Elias-Fano levels with quantised smoothed probabilities."""

from __future__ import annotations

import tempfile

import numpy as np

#: How many zeros a byte has, and where its j-th zero or one stands (least significant bit first).
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ZEROS = 8 - _BITS.sum(1)
_PLACE = np.stack([np.argsort(_BITS != bit, axis=1, kind="stable") for bit in (0, 1)]).astype(np.uint8)

STEPS = 8  # quantisation steps per factor of two


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory-mapped scratch file, which goes with the task that made it."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """An ascending sequence: the lower bits as they are, the upper bits in unary."""

    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(np.uint64)
        self.size, top = len(values), int(values[-1]) + 1 if len(values) else 1
        self.shift = np.uint64(max(0, (top // max(1, self.size)).bit_length() - 1))
        low = values & ((np.uint64(1) << self.shift) - np.uint64(1))
        self.low = mapped(low.astype(np.min_scalar_type((1 << int(self.shift)) - 1)))
        upper = (values >> self.shift).astype(np.int64)
        self.uppers = int(upper[-1]) + 1 if len(values) else 0
        bits = np.zeros(self.size + self.uppers + 1, np.uint8)
        bits[upper + np.arange(self.size)] = 1
        packed = np.packbits(bits, bitorder="little")
        self.high = mapped(packed)
        self.zeros = mapped(np.concatenate(([0], np.cumsum(_ZEROS[packed]))).astype(np.int64))  # before each byte

    def _select(self, which: int, rank: np.ndarray) -> np.ndarray:
        """The position of the rank-th zero or one, from 0."""
        before = np.arange(len(self.zeros)) * 8 - self.zeros if which else self.zeros
        byte = np.searchsorted(before, rank, "right") - 1
        return byte * 8 + _PLACE[which][self.high[byte], rank - before[byte]]

    def get(self, index: np.ndarray) -> np.ndarray:
        upper = (self._select(1, index) - index).astype(np.uint64)
        return upper << self.shift | self.low[index].astype(np.uint64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value, or -1."""
        out = np.full(len(values), -1)
        upper = (values >> self.shift).astype(np.int64)
        inside = np.flatnonzero(upper < self.uppers)
        upper, low = upper[inside], values[inside] & ((np.uint64(1) << self.shift) - np.uint64(1))
        # Values with one upper part lie between its zero and the zero before.
        end = self._select(0, upper) - upper
        at = np.where(upper > 0, self._select(0, np.maximum(upper - 1, 0)) - upper + 1, 0)
        last, open_ = end.copy(), np.flatnonzero(at < end)
        while len(open_):  # binary search by the lower bits
            middle = (at[open_] + last[open_]) // 2
            less = self.low[middle] < low[open_]
            at[open_[less]] = middle[less] + 1
            last[open_[~less]] = middle[~less]
            open_ = open_[at[open_] < last[open_]]
        rest = np.flatnonzero(at < end)
        rest = rest[self.low[at[rest]] == low[rest]]
        out[inside[rest]] = at[rest]
        return out


class PairTrie:
    """Contexts, and below each the words seen after it with their probability.

    The probability is Witten-Bell smoothed: count / (total + followers), and the
    share followers / (total + followers) is left to the words' own frequency.
    """

    def __init__(self, contexts: np.ndarray, totals: np.ndarray, owner: np.ndarray, words: np.ndarray, counts: np.ndarray) -> None:
        """``owner`` (index of the context) and ``words`` (32 bits) ascend together."""
        followers = np.bincount(owner, minlength=len(contexts))
        self.contexts = EliasFano(contexts)
        self.pointers = EliasFano(np.concatenate(([0], np.cumsum(followers))))
        self.words = EliasFano(owner.astype(np.uint64) << np.uint64(32) | words)
        self.totals = mapped(totals)
        chance = counts / (totals + followers)[owner]
        self.codes = mapped(np.minimum(1 + np.rint(-np.log2(chance) * STEPS), 255).astype(np.uint8))

    def context(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index (-1: unknown), total count, and the share left to unseen followers."""
        at = self.contexts.find(contexts)
        known = np.maximum(at, 0)
        if not self.contexts.size:
            return at, np.zeros(len(at), np.int64), np.ones(len(at), np.float32)
        total = np.where(at >= 0, self.totals[known], 0)
        followers = (self.pointers.get(known + 1) - self.pointers.get(known)).astype(np.int64)
        return at, total, np.where(at >= 0, followers / np.maximum(total + followers, 1), 1).astype(np.float32)

    def code(self, context: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The quantised probability of each word after its context; 0 if it was never seen there."""
        out = np.zeros(len(words), np.uint8)
        known = np.flatnonzero(context >= 0)
        at = self.words.find(context[known].astype(np.uint64) << np.uint64(32) | words[known])
        out[known[at >= 0]] = self.codes[at[at >= 0]]
        return out


#: The probability that each code stands for.
CHANCES = np.concatenate(([0.0], 2.0 ** (-np.arange(255) / STEPS)))
