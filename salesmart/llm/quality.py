"""A quality classifier learned from weak labels.

Simple labellers each call a text good or bad, or abstain.  Expectation
maximisation over their vote patterns estimates how far each can be trusted,
and the resulting posteriors train a linear scorer over hashed features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import SPACE, pieces_of, span_hashes, text_bytes, word_spans

HASHES = 1 << 11
SAMPLE = 8192  # documents that the scorer is fitted on, whatever the table's size

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LOWER = np.zeros(256, bool)
_LOWER[97:123] = True
_SYMBOL = ~(_LETTER | SPACE)
_SYMBOL[[*range(48, 58), *b".,;:'\"-()?"]] = False

#: Labeller, and the values from which it calls a text good and bad.  What lies between gets no vote.
LABELLERS = [
    ("symbols per visible byte", 0.02, 0.08),
    ("upper case per cased letter", 0.15, 0.5),
    ("repeats per word", 0.6, 0.85),
    ("words repeating the one before", 0.05, 0.3),
    ("words without a short word among the next twenty", 0.3, 0.7),
]


def measures(texts: pa.Array) -> np.ndarray:
    """The labellers' values for each text; NaN where a text has too little to judge."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    sums = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
    share = lambda part, whole, least: np.where(whole >= least, part / np.maximum(whole, 1), np.nan)
    visible, upper, lower = (sums(f[data]) for f in (~SPACE, _UPPER, _LOWER))
    words = np.diff(first)
    hashes, owner = span_hashes(data, starts, ends), np.repeat(np.arange(len(words)), words)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first, first[1:])], np.int64)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    short = np.concatenate(([0], np.cumsum((ends - starts <= 3) & _LETTER[data[starts]])))
    ahead = np.minimum(np.arange(len(hashes)) + 20, first[1:][owner]) if len(hashes) else np.zeros(0, np.int64)
    barren = short[ahead] == short[np.arange(len(hashes))]
    per_text = lambda flags: np.bincount(owner, flags, minlength=len(words)) if len(owner) else np.zeros(len(words))
    return np.column_stack([
        share(sums(_SYMBOL[data]), visible, 20),
        share(upper, upper + lower, 20),
        share(words - distinct, words, 20) - np.minimum(0.4, words / 20_000),  # long texts repeat more words
        share(per_text(again), words, 5),
        share(per_text(barren), words, 20),
    ])


def votes(values: np.ndarray) -> np.ndarray:
    """1 good, 0 bad, -1 no vote."""
    good, bad = np.array([x[1] for x in LABELLERS]), np.array([x[2] for x in LABELLERS])
    return np.where(values <= good, 1, np.where(values >= bad, 0, -1)).astype(np.int8)


def _pattern(vote: np.ndarray) -> np.ndarray:
    return ((vote + 1) * 3 ** np.arange(vote.shape[1])).sum(1)


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that a text with each vote pattern (votes by labeller) is good, by expectation maximisation.

    Starts from the share of good votes.  A labeller has one accuracy for good
    texts and one for bad ones; its abstentions say nothing.
    """
    cast, good = patterns >= 0, patterns == 1
    chance = (good.sum(1) + 1) / (cast.sum(1) + 2)
    for _ in range(rounds):
        prior = np.clip((chance * counts).sum() / max(counts.sum(), 1), 0.01, 0.99)
        odds = np.log(prior / (1 - prior))
        for is_good, sign in ((chance, 1), (1 - chance, -1)):
            weight = (is_good * counts)[:, None]
            right = ((weight * (good & cast)).sum(0) + 1) / ((weight * cast).sum(0) + 2)
            odds = odds + sign * np.where(cast, np.where(good, np.log(right), np.log(1 - right)), 0).sum(1)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def features(texts: pa.Array) -> np.ndarray:
    """Hashed byte pairs by frequency, and the labellers' values, of each text."""
    data, offsets = text_bytes(texts)
    codes = (data[:-1].astype(np.uint32) << 8 | data[1:]) * np.uint32(0x9E3779B1) >> np.uint32(21) if len(data) > 1 else np.zeros(0, np.uint32)
    out = np.zeros((len(texts), HASHES + len(LABELLERS) + 1), np.float32)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        if b - a > 1:
            out[i, :HASHES] = np.sqrt(np.bincount(codes[a : b - 1], minlength=HASHES) / (b - a - 1))
    out[:, HASHES:-1] = np.nan_to_num(measures(texts))
    out[:, -1] = 1
    return out


@dataclass
class QualityModel:
    weights: np.ndarray
    posterior: dict[int, float]  # by vote pattern


def fit_quality(docs: DataFrame, steps: int = 200) -> QualityModel:
    """Learn from unlabelled documents (doc_id, text): patterns from all of them, the scorer from SAMPLE.

    The sample is drawn by a hash of the whole row, so documents without a doc_id
    are in it too, and rows repeated with their doc_id count once.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, int] = {}
        for batch in (piece for whole in batches for piece in pieces_of(whole)):
            for pattern, n in zip(*np.unique(votes(measures(batch["text"])), axis=0, return_counts=True)):
                totals[tuple(pattern.tolist())] = totals.get(tuple(pattern.tolist()), 0) + int(n)
        if totals:
            yield pa.record_batch([pa.array(list(totals), pa.list_(pa.int32())), pa.array(totals.values())], names=["pattern", "n"])

    found = docs.select("text").mapInArrow(vote, "pattern array<int>, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    if not found:
        return QualityModel(np.zeros(HASHES + len(LABELLERS) + 1, np.float32), {})
    patterns = np.array([r.pattern for r in found])
    chance = fit_labellers(patterns, np.array([r.n for r in found], float))
    posterior = dict(zip(_pattern(patterns).tolist(), chance.tolist()))

    key = F.xxhash64("doc_id", "text")
    last = docs.select(key.alias("key")).distinct().orderBy("key").limit(SAMPLE).agg(F.max("key")).first()[0]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in pieces_of(whole)):
            labels = [posterior[p] for p in _pattern(votes(measures(batch["text"]))).tolist()]
            rows = pa.array([row.tobytes() for row in features(batch["text"]).astype(np.float16)], pa.binary())
            yield pa.record_batch([batch["key"], rows, pa.array(labels)], names=["key", "features", "label"])

    chosen = docs.select(key.alias("key"), "text").where(F.col("key") <= last).mapInArrow(sample, "key long, features binary, label double")
    rows = chosen.dropDuplicates(["key"]).orderBy("key").toArrow()
    x = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float16).reshape(len(rows), HASHES + len(LABELLERS) + 1).astype(np.float32)
    y = rows["label"].to_numpy().astype(np.float32)
    weights, speed = np.zeros(x.shape[1], np.float32), 0.0
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-x @ weights))
        speed = 0.9 * speed + x.T @ (y - guess) / max(len(y), 1) - 1e-4 * weights
        weights = (weights + speed).astype(np.float32)
    return QualityModel(weights, posterior)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1), label_chance and keep for every document (doc_id, text).

    ``label_chance`` is what the labellers' votes alone say.  A document is kept
    from a score of 0.5.  Null and empty texts have nothing to score: score 0, not
    kept.  Repeated rows are scored each.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in (part for at in range(0, len(batch), 2048) for part in pieces_of(batch.slice(at, 2048))):
                scores = 1 / (1 + np.exp(-(features(piece["text"]) @ model.weights).astype(np.float64)))
                scores[np.diff(text_bytes(piece["text"])[1]) == 0] = 0
                labels = [model.posterior.get(p, 0.5) for p in _pattern(votes(measures(piece["text"]))).tolist()]
                columns = [piece["doc_id"], pa.array(scores), pa.array(labels), pa.array(scores >= 0.5)]
                yield pa.record_batch(columns, names=["doc_id", "score", "label_chance", "keep"])

    kind = "doc_id long, score double, label_chance double, keep boolean"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, kind)
