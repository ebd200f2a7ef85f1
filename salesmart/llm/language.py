"""Language spans of mixed-language text: script ranges, per-word scores and a Viterbi path."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import LOWER, SPACE, pieces_of, text_bytes, word_spans

UNKNOWN = "und"
CODES = 1 << 16  # hash values of three neighbouring bytes
SWITCH = 12.0  # natural-log score that a change of language costs
CELLS = 1 << 23  # scores, one per word and language, held at once by the Viterbi step
TABLE_CELLS = 1 << 25  # scores of byte triples held at once

#: First code point of each range, and the script it starts.
SCRIPTS = [
    (0x0000, "common"), (0x00C0, "latin"), (0x0250, "latin"), (0x02B0, "common"), (0x0370, "greek"),
    (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"), (0x0800, "other"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"), (0x0B80, "tamil"), (0x0C00, "other"),
    (0x0E00, "thai"), (0x0E80, "other"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "common"), (0x2C00, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD800, "other"), (0xF900, "han"), (0xFB00, "other"),
]
NAMES = ["common", "latin", *sorted({name for _, name in SCRIPTS} - {"common", "latin"})]
LETTER = r"\p{L}"  # a pattern for Python's regex and for Spark; numbers such as "²" are none
_LETTER = regex.compile(LETTER)


def _script_table() -> np.ndarray:
    """Script number by a character's first two bytes; ASCII letters are Latin, bytes within characters common."""
    firsts, numbers = [f for f, _ in SCRIPTS], np.array([NAMES.index(name) for _, name in SCRIPTS])
    of = lambda points: numbers[np.searchsorted(firsts, points, "right") - 1]
    table = np.zeros((256, 256), np.uint8)
    table[[*range(65, 91), *range(97, 123)]] = NAMES.index("latin")
    second = np.arange(0x80, 0xC0)
    for lead in range(0xC2, 0xE0):
        table[lead, second] = of((lead & 31) << 6 | second & 63)
    for lead in range(0xE0, 0xF0):
        table[lead, second] = of((lead & 15) << 12 | (second & 63) << 6)
    table[0xF0:0xF5] = NAMES.index("other")
    return table


SCRIPT_OF = _script_table()
_NORMAL = np.where(SPACE, 32, LOWER).astype(np.uint32)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte-triple hashes, word starts, scripts of the words, and for each text the index of its first word."""
    data, offsets = text_bytes(texts)
    starts, _, first = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint16), starts, np.zeros(0, np.uint8), first
    padded = np.full(len(data) + 2, 32, np.uint32)
    padded[1:-1] = _NORMAL[data]
    triples = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    codes = ((triples * np.uint32(0x9E3779B1)) >> 16).astype(np.uint16)
    scripts = SCRIPT_OF[data, np.append(data[1:], 32)]
    return codes, starts, np.maximum.reduceat(scripts, starts), first


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # [CODES, languages], log probabilities less their mean
    allowed: np.ndarray  # [scripts, languages]


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from every document (text, lang) with both; counts of byte triples and of scripts by language.

    A language is a candidate for a script if at least a thousandth of its own
    words are in that script, however small its share of the documents is.  The
    label ``und`` counts as none.  The driver sees CODES counts per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triples: dict[str, np.ndarray] = {}
        for batch in (piece for whole in batches for piece in pieces_of(whole)):
            codes, starts, scripts, first = _features(batch["text"])
            langs = np.array(batch["lang"].to_pylist(), object)
            bytes_upto = np.append(starts, len(codes))[first]
            for lang in set(langs):
                counts = triples.setdefault(lang, np.zeros(CODES + len(NAMES), np.int64))
                own = langs == lang
                counts[:CODES] += np.bincount(codes[np.repeat(own, np.diff(bytes_upto))], minlength=CODES)
                counts[CODES:] += np.bincount(scripts[np.repeat(own, np.diff(first))], minlength=len(NAMES))
        for lang, counts in triples.items():
            at = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], names=["lang", "code", "n"])

    counted = docs.where(F.col("text").isNotNull() & (F.col("lang") != UNKNOWN)).select("text", "lang").mapInArrow(count, "lang string, code long, n long")
    found = counted.groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((CODES + len(NAMES), len(languages)))
    counts[found["code"], np.searchsorted(languages, found["lang"]) if len(found) else []] = found["n"]
    smooth = counts[:CODES] + 0.5
    scores = np.log(smooth / smooth.sum(0)) if languages else smooth
    words = counts[CODES:]
    allowed = (words > 0) & (words * 1000 >= words.sum(0))
    allowed[~allowed.any(1)] = True
    allowed[NAMES.index("common")] = True
    return LanguageModel(languages, (scores - (scores.mean(1, keepdims=True) if languages else 0)).astype(np.float32), allowed)


def _word_scores(table: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each word's rows of the table, some words at a time."""
    out = np.empty((len(starts), table.shape[1]), np.float32)
    ends, at = np.append(starts[1:], len(codes)), 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + TABLE_CELLS // table.shape[1], "right")))
        out[at:upto] = np.add.reduceat(table[codes[starts[at] : ends[upto - 1]]], starts[at:upto] - starts[at], axis=0)
        at = upto
    return out


def best_paths(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best label of each word, where each change of label within a text costs ``switch``.

    Texts of similar length take each Viterbi step together.
    """
    languages = scores.shape[1]
    kind = np.min_scalar_type(languages)
    out = np.zeros(len(scores), kind)
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    at = 0
    while at < len(order):
        longest = int(sizes[order[at]])
        group = order[at : at + max(1, CELLS // (longest * languages))]
        group = group[sizes[group] * 4 >= longest]
        at += len(group)
        rows, own = first[group], sizes[group]
        came = np.zeros((longest, len(group), languages), kind)
        total = scores[rows].copy()
        same = np.arange(languages, dtype=kind)
        live = np.searchsorted(-own, -np.arange(longest), "left")  # texts with a word at this step come first
        for t in range(1, longest):
            n = live[t]
            now = total[:n]
            best = now.argmax(1)
            change = now[np.arange(n), best][:, None] - np.float32(switch)
            came[t, :n] = np.where(now < change, best[:, None], same)
            total[:n] = np.maximum(now, change) + scores[rows[:n] + t]
        label = total.argmax(1)
        for t in range(longest - 1, -1, -1):
            n = live[t]
            out[rows[:n] + t] = label[:n]
            label[:n] = came[t, np.arange(n), label[:n]] if t else label[:n]
    return out


def language_spans(docs: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """doc_id, lang_pred, score and spans of every document (doc_id, text).

    ``spans`` lists runs of words in one language (first word, number of words,
    lang) over the whole text.  ``lang_pred`` has the most words, the first in
    alphabetical order if tied, and ``score`` is its share of the words.  A text
    that is null or has no letter is ``und`` with score 0 and no spans, and so is
    every text if the model has learned no language.  Repeated rows are kept.
    """
    languages, table, allowed = model.languages, model.scores, model.allowed
    kind = "doc_id long, lang_pred string, score double, spans array<struct<first_word:long,words:long,lang:string>>"
    span = pa.list_(pa.struct([("first_word", pa.int64()), ("words", pa.int64()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in pieces_of(whole, size=min(1 << 21, (1 << 25) // max(4, len(languages))))):
            letters = [bool(languages and t and _LETTER.search(t)) for t in batch["text"].to_pylist()]
            codes, starts, scripts, first = _features(batch["text"])
            if len(starts) and languages:
                words = _word_scores(table, codes, starts)
                words[~allowed[scripts]] = -1000
                path = best_paths(words, first, switch)
            rows = []
            for doc_id, a, b, known in zip(batch["doc_id"].to_pylist(), first[:-1], first[1:], letters):
                if not known:
                    rows.append((doc_id, UNKNOWN, 0.0, []))
                    continue
                own = path[a:b]
                counts = np.bincount(own, minlength=len(languages))
                top = int(counts.argmax())
                cuts = np.concatenate(([0], np.flatnonzero(np.diff(own)) + 1, [b - a])).tolist()
                spans = [{"first_word": x, "words": y - x, "lang": languages[own[x]]} for x, y in zip(cuts, cuts[1:])]
                rows.append((doc_id, languages[top], counts[top] / (b - a), spans))
            if rows:
                types = [pa.int64(), pa.string(), pa.float64(), span]
                names = ["doc_id", "lang_pred", "score", "spans"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(label, kind)
