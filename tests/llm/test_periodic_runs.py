"""Periodic runs against a search over all periods."""

from __future__ import annotations

import numpy as np
import pytest

from salesmart.llm.periodic_runs import periodic_runs, word_runs
from salesmart.llm.words import mix


def every_run(words, least=24, times=3):
    """All runs of one text, by comparing it with itself at every distance."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(least, times * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def made_texts():
    """Random words with planted repeats, few different words, and self-similar sequences."""
    rng = np.random.default_rng(5)
    texts = [np.zeros(0, int), np.zeros(24, int), np.zeros(23, int), np.zeros(400, int)]
    for kinds in (1000, 3, 2):
        for _ in range(60):
            text = rng.integers(0, kinds, rng.integers(0, 400))
            for _ in range(rng.integers(0, 4)):
                if len(text) > 30:
                    a = rng.integers(0, len(text) - 25)
                    b = rng.integers(a + 20, len(text))
                    text[a:b] = np.resize(text[a : a + rng.integers(1, (b - a) // 2)], b - a)
            texts.append(text)
    a, b = "0", "01"
    while len(b) < 600:
        a, b = b, b + a
    return [*texts, np.array(list(b), int), np.array([bin(i).count("1") % 2 for i in range(700)])]


def test_runs_match_a_search_over_all_periods():
    texts = made_texts()
    first = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    words = mix(np.concatenate(texts).astype(np.uint64) + np.uint64(1))
    text, start, length, period = word_runs(words, first)
    assert len(text) > 100 and period.max() > 50
    got = list(zip(text.tolist(), start.tolist(), period.tolist(), length.tolist()))
    assert got == [(i, *run) for i, t in enumerate(texts) for run in every_run(t.tolist())]


def test_repeats_collapse_and_odd_rows_pass(spark):
    phrase = [f"w{i}" for i in range(10)]
    rows = [
        (1, "Start " + " ".join(phrase * 4) + "\n w0  end", 7),
        (2, None, 7),
        (3, " \t", 7),
        (None, "été " * 30, 7),
        (None, "été " * 30, 7),
        (4, "one  two\tthree", 7),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()))
    assert got == [
        (0, [(0, 30, 1)], "été"),
        (0, [(0, 30, 1)], "été"),
        (1, [(1, 41, 10)], "Start " + " ".join(phrase) + " end"),
        (2, [], ""),
        (3, [], ""),
        (4, [], "one two three"),
    ]
    assert periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        word_runs(np.zeros(0, np.uint64), np.zeros(1, np.int64), times=2)
