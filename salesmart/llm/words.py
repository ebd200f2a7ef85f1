"""Vectorised word hashing shared by the text operators.

A word is a longest run of bytes other than the ASCII white space 0x20 and
0x09-0x0D; A-Z count as a-z.  Words are compared by 64-bit hashes, computed
over whole Arrow buffers instead of word by word.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

SLICE = 1 << 19  # bytes hashed at a time, so that the working arrays stay in cache

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_CODES = _BYTE_CODES[LOWER]
_RATIO = 0x2545F4914F6CDD1D


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ratio's powers 0..n-1 and their inverses, modulo 2**64."""
    out = []
    for ratio in (_RATIO, pow(_RATIO, -1, 1 << 64)):
        steps = np.full(n, ratio, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 offsets between them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hashes of the byte spans, which must be in order and may not overlap."""
    out = np.empty(len(starts), np.uint64)
    codes = _LOWER_CODES if fold_case else _BYTE_CODES
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE, "right")))
        base, stop = int(starts[first]), int(ends[last - 1])
        size = SLICE if stop - base <= SLICE else 1 << (stop - base).bit_length()
        up, down = _powers(size) if size == SLICE else _powers.__wrapped__(size)
        sums = np.zeros(stop - base + 1, np.uint64)
        np.cumsum(codes[data[base:stop]] * up[: stop - base], out=sums[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return mix(out)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each text the index of its first word (n + 1 values)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    word = ~SPACE[data]
    begins, finishes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    finishes[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = word[inner]
    finishes[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def visible_ends(data: np.ndarray) -> np.ndarray:
    """Bytes that surely end a visible character: ASCII, or two bytes from U+00C0 on, where no white space is."""
    out = (data < 0x80) & ~SPACE[data]
    out[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    return out


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and for each text the index of its first word."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends), first


def pieces_of(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 21):
    """Slices of a batch that hold about ``size`` bytes of text each (one longer text stands alone)."""
    lengths = np.diff(text_bytes(batch[column])[1])
    totals, first = np.cumsum(lengths), 0
    while first < len(batch):
        before = totals[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(totals, before + size, "right")))
        yield batch.slice(first, last - first)
        first = last
