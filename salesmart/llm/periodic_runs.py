"""Find stretches of text that repeat themselves, and collapse each to its first period.

Periods up to ``SHORT`` words are found by comparing every word with the one
that many places on.  Longer ones are found by minimizers at several scales: a
scale covers periods from ``low`` to ``high`` and gives each word the hash of
the ``high`` words from there on.  Where two places in a run are one period
apart, the windows around them look alike, so both have the same minimum.  The
next equal minimum is therefore exactly one period away, which gives a seed that
is extended by comparing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix, pieces_of, span_hashes, text_bytes, word_spans

SHORT = 8  # periods up to here are compared directly
CELLS = 1 << 20  # words compared at once when seeds are extended

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _ODD + right)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values, by doubling."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - width + size], values[width - size :]) if width > size else values


def _minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the least of some window of ``width`` values."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    least = np.zeros(len(values) + width - 1, np.uint64)
    least[width - 1 : len(values)] = _sliding(values, width, np.minimum)
    return np.flatnonzero(values == _sliding(least, width, np.maximum))


def _short_runs(words: np.ndarray, ends: np.ndarray, least: int, times: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs with periods up to ``SHORT``: start, length and period."""
    for lag in range(1, min(SHORT, len(words) - 1) + 1):
        other = np.append(words[:-lag] != words[lag:], np.ones(lag, bool))
        last = (ends[:, None] - np.arange(1, lag + 1)).ravel()
        other[last[last >= 0]] = True  # no run goes on into the next text
        breaks = np.concatenate(([-1], np.flatnonzero(other)))
        length = np.diff(breaks) - 1 + lag
        long = np.flatnonzero(length >= max(least, times * lag))
        yield breaks[long] + 1, length[long], np.full(len(long), lag)


def _extended(words: np.ndarray, at: np.ndarray, lag: np.ndarray, bound: np.ndarray, step: int, width: int) -> np.ndarray:
    """Move each place by ``step`` for as long as its word equals the one ``lag`` on; never to ``bound``."""
    at, open_ = at.copy(), np.arange(len(at))
    while len(open_):
        going = []
        for part in np.array_split(open_, len(open_) * width // CELLS + 1):
            places = at[part, None] + step * np.arange(width)
            inside = places < bound[part, None] if step > 0 else places > bound[part, None]
            places = np.where(inside, places, 0)
            same = inside & (words[places] == words[np.where(inside, places + lag[part, None], 0)])
            steps = np.where(same.all(1), width, same.argmin(1))
            at[part] += step * steps
            going.append(part[steps == width])
        open_ = np.concatenate(going)
    return at


def _long_runs(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int, times: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs with periods over ``SHORT``.  Texts must come longest first: later scales need fewer of them."""
    sizes = ends - starts
    hashes, span, low = words, 1, SHORT + 1
    while len(sizes) and low * times <= sizes[0]:
        texts = int(np.searchsorted(-sizes, -low * times, "right"))
        size = int(ends[texts - 1])
        high = low * 3 // 2
        while span * 2 <= high:
            hashes = _joined(hashes[:size][:-span], hashes[:size][span:])
            span *= 2
        blocks = _joined(hashes[: size - high + 1], hashes[high - span :][: size - high + 1])
        # Two windows one period apart fit into a run of three periods, as 2 * low is at most two of them.
        width = 2 * low - high + 1
        places = _minimizers(blocks, width)
        places = places[np.argsort(blocks[places], kind="stable")]
        at, lag = places[:-1], np.diff(places)
        good = (lag >= low) & (lag <= high)
        at, lag = at[good], lag[good]
        text = np.searchsorted(ends[:texts], at, "right")
        good = (blocks[at] == blocks[at + lag]) & (at + lag + high <= ends[text])
        at, lag, text = at[good], lag[good], text[good]
        order = np.lexsort((at, lag))
        at, lag, text = at[order], lag[order], text[order]
        # Overlapping seeds of one period belong to one run.
        new = np.flatnonzero(np.append(True, (np.diff(lag) != 0) | (np.diff(at) > high))) if len(at) else np.zeros(0, np.int64)
        last = np.append(new[1:], len(at)) - 1 if len(new) else new
        lag, text = lag[new], text[new]
        first = _extended(words, at[new] - 1, lag, starts[text] - 1, -1, width) + 1
        stop = _extended(words, at[last] + high, lag, ends[text] - lag, 1, width)
        length = stop - first + lag
        good = length >= np.maximum(least, times * lag)
        yield first[good], length[good], lag[good]
        low = high + 1


def word_runs(words: np.ndarray, first: np.ndarray, least: int = 24, times: int = 3) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of every run, by text, start and period.

    ``words`` holds the hashes of all words and ``first`` the place of each
    text's first word (n + 1 values).  A run is a longest stretch with one
    smallest period that has ``least`` words and ``times`` periods (3 or more).
    """
    if times < 3 or least < 3 * SHORT:
        raise ValueError(f"runs need three periods and {3 * SHORT} words or more")
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= least]
    ends = np.cumsum(sizes[order])
    starts = ends - sizes[order]
    if not len(order):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    words = words[np.arange(ends[-1]) + np.repeat(first[order] - starts, sizes[order])]
    found = [*_short_runs(words, ends, least, times), *_long_runs(words, starts, ends, least, times)]
    start, length, period = (np.concatenate(c) for c in zip(*found))
    # A run also shows at multiples of its period: the same stretch, of which the smallest period counts.
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0)) if len(start) else np.zeros(0, bool)
    start, length, period = start[new], length[new], period[new]
    place = np.searchsorted(ends, start, "right")
    text, start = order[place], start - starts[place]
    by = np.lexsort((period, start, text))
    return text[by], start[by], length[by], period[by]


def _collapsed(data: bytes, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> bytes:
    """The words joined by one space, without those that a run repeats."""
    words = data.split()
    if len(starts):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, starts + periods, 1)
        np.add.at(change, starts + lengths, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """doc_id, the periodic runs of each whole text (doc_id, text), and the text without their repeats.

    ``runs`` lists start (word number from 0), length and smallest period of each
    run in words, by start and period.  ``collapsed`` keeps the first period of
    each run and all words outside runs, joined by single spaces; a word that
    any run repeats goes.  Words are longest runs of bytes other than ASCII white
    space and are compared with their case.  A null or empty text has no runs and
    collapses to an empty text.  Repeated rows and rows without doc_id are kept;
    other columns are left out.
    """
    kind = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in pieces_of(whole)):
            data, offsets = text_bytes(batch["text"])
            begins, finishes, first = word_spans(data, offsets)
            text, *run = word_runs(span_hashes(data, begins, finishes, fold_case=False), first, least, times)
            cuts = np.searchsorted(text, np.arange(len(batch) + 1))
            raw, bounds = data.tobytes(), offsets.tolist()
            kept = [
                _collapsed(raw[a:b], *(values[i:j] for values in run)).decode()
                for a, b, i, j in zip(bounds, bounds[1:], cuts.tolist(), cuts[1:].tolist())
            ]
            runs = pa.StructArray.from_arrays([pa.array(values, pa.int64()) for values in run], ["start", "length", "period"])
            columns = [batch["doc_id"], pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), pa.array(kept, pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, kind)
