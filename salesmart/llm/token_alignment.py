"""Align the tokens of two tokenizers over the same text, and count which of their tokens go together.

Both token sequences of a text are cut where both have a token end: a common end
near the middle is looked up by bisection, both halves are treated alike, and
what has no common end inside is a group.

Texts are first split before spaces that follow a visible character.  Both
vocabularies always end a token there, so the alignment of such a part never
depends on its neighbours, and each distinct part is tokenised and aligned once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .packing import encoded_parts, token_sizes
from .storage import stored
from .words import pieces_of, span_hashes, text_bytes, visible_ends

BROADCAST_PAIRS = 1 << 21  # token pairs with their counts that are sent to every executor; more are joined by shuffling

COMPARED = 1 << 10  # links of a group that are listed one by one; larger groups are counted by token


def common_ends(a: np.ndarray, b: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the ends that ``b`` has too, among the ends firsts:lasts of each interval.

    ``a`` and ``b`` are ascending.  Each interval looks for the common end nearest
    to its middle, in a window that doubles until it has one, and is divided
    there.  All intervals take each step together.
    """
    found = []
    width = np.ones(len(firsts), np.int64)
    while True:
        open_ = firsts < lasts
        firsts, lasts, width = firsts[open_], lasts[open_], width[open_]
        if not len(firsts):
            return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
        middle = (firsts + lasts) // 2
        low, high = np.maximum(firsts, middle - width + 1), np.minimum(lasts, middle + width)
        sizes = high - low
        begin = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) + np.repeat(low - begin, sizes)
        at = np.searchsorted(b, a[place])
        common = b[np.minimum(at, len(b) - 1)] == a[place]
        away = np.abs(place - np.repeat(middle, sizes)) * 2 + (place < np.repeat(middle, sizes))
        nearest = np.minimum.reduceat(np.where(common, away, np.iinfo(np.int64).max), begin)
        hit = nearest < np.iinfo(np.int64).max
        away = nearest[hit] // 2
        cut = middle[hit] + np.where(nearest[hit] % 2, -away, away)
        found.append(cut)
        # Ends nearer to the middle than the cut are known not to be common.
        left = firsts[hit], np.minimum(cut, middle[hit] - away + 1)
        right = np.maximum(cut + 1, middle[hit] + away), lasts[hit]
        more = ~hit & (sizes < lasts - firsts)
        firsts, lasts = (np.concatenate((x, y, z[more])) for x, y, z in zip(left, right, (firsts, lasts)))
        width = np.concatenate((np.ones(2 * len(cut), np.int64), width[more] * 2))


@functools.lru_cache(maxsize=1)
def _pieces(path: str):
    """The sentence-piece model, the bytes of each piece, and whether no piece goes on after a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    spelled = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return model, spelled, not any("▁" in n.lstrip("▁") for n in names)


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _links(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, token pair and number of the links in each group of tokens a_cuts[i]:a_cuts[i+1] and b_cuts[i]:b_cuts[i+1]."""
    n, m = np.diff(a_cuts), np.diff(b_cuts)
    small = np.flatnonzero(n * m <= COMPARED)
    sizes = (n * m)[small]
    group, place = np.repeat(small, sizes), _within(sizes)
    pairs = a[a_cuts[group] + place // m[group]] << 32 | b[b_cuts[group] + place % m[group]]
    parts = [(group, pairs, np.ones(len(group), np.int64))]
    for i in np.flatnonzero(n * m > COMPARED):
        (x, often), (y, times) = (np.unique(t[c[i] : c[i + 1]], return_counts=True) for t, c in ((a, a_cuts), (b, b_cuts)))
        parts.append((np.full(len(x) * len(y), i), (x[:, None] << 32 | y).ravel(), np.outer(often, times).ravel()))
    group, pairs, links = (np.concatenate(c) for c in zip(*parts))
    if len(parts) > 1:
        order = np.argsort(group, kind="stable")
        group, pairs, links = group[order], pairs[order], links[order]
    return group, pairs, links


@dataclass
class Parts:
    """How the tokens of each distinct part of some texts align."""

    good: np.ndarray  # whether the second vocabulary spells the part faithfully; other parts have no tokens
    counts: list[np.ndarray]  # tokens of both, groups, links
    groups: np.ndarray  # as text
    bounds: np.ndarray  # of each part's links
    pairs: np.ndarray
    links: np.ndarray


def _aligned(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bytes_file: str, pieces_file: str) -> Parts:
    """Tokenise and align the parts of ``data``, which all begin with a space."""
    model, spelled, _ = _pieces(pieces_file)
    raw = data.tobytes()
    # The model puts a space before each text, but for an empty one.
    lists = model.encode([raw[x + 1 : y].decode() for x, y in zip(starts.tolist(), ends.tolist())], num_threads=1)
    lists = [own or [model.piece_to_id("▁")] for own in lists]
    b_sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    b = np.fromiter(chain.from_iterable(lists), np.int64, b_sizes.sum())
    b_bytes = np.array([len(x) for x in spelled])[b]
    good = np.add.reduceat(b_bytes, np.cumsum(b_sizes) - b_sizes) == ends - starts
    sizes = (ends - starts)[good]
    text = data[_within(sizes) + np.repeat(starts[good], sizes)]
    same = np.frombuffer(b"".join([spelled[i] for i in b[np.repeat(good, b_sizes)].tolist()]), np.uint8) == text
    good[good] = np.logical_and.reduceat(same, np.cumsum(sizes) - sizes) if len(sizes) else False
    b, b_bytes, b_sizes = b[np.repeat(good, b_sizes)], b_bytes[np.repeat(good, b_sizes)], np.where(good, b_sizes, 0)

    a, begin, a_sizes = encoded_parts(data, starts, ends, visible_ends(data), bytes_file)
    a_sizes = np.where(good, a_sizes, 0)
    a = a[_within(a_sizes) + np.repeat(begin, a_sizes)].astype(np.int64)
    a_ends, b_ends = np.cumsum(token_sizes(bytes_file)[a]), np.cumsum(b_bytes)
    a_upto = np.cumsum(a_sizes)
    last = a_upto[good] - 1
    if not len(last):
        none = np.zeros(0, np.int64)
        return Parts(good, [np.zeros(len(good), np.int64)] * 4, np.full(len(good), "", object), np.zeros(len(good) + 1, np.int64), none, none)
    cuts = np.sort(np.concatenate((common_ends(a_ends, b_ends, last + 1 - a_sizes[good], last), last)))
    a_cuts, b_cuts = np.append(0, cuts + 1), np.append(0, np.searchsorted(b_ends, a_ends[cuts]) + 1)
    part = np.searchsorted(a_upto, cuts, "right")
    group, pairs, links = _links(a, b, a_cuts, b_cuts)
    owner = part[group]

    # Every token as text with the sign after it; a group's second tokens follow its first ones.
    signs = np.full(len(a) + len(b), ",", object)
    n, m = np.diff(a_cuts), np.diff(b_cuts)
    at_a, at_b = np.arange(len(a)) + np.repeat(b_cuts[:-1], n), np.arange(len(b)) + np.repeat(a_cuts[1:], m)
    signs[at_a[a_cuts[1:] - 1]] = "|"
    signs[at_b[b_cuts[1:] - 1]] = ";"
    ids = np.empty(len(signs), np.int64)
    ids[at_a], ids[at_b] = a, b
    names = (_numbers()[ids] + signs).tolist()
    upto = [0, *(a_upto + np.cumsum(b_sizes)).tolist()]
    groups = np.array(["".join(names[x:y])[:-1] for x, y in zip(upto, upto[1:])], object)
    counts = [a_sizes, b_sizes, np.bincount(part, minlength=len(good)), np.bincount(owner, links, len(good)).astype(np.int64)]
    return Parts(good, counts, groups, np.searchsorted(owner, np.arange(len(good) + 1)), pairs, links)


@functools.lru_cache(maxsize=1)
def _numbers() -> np.ndarray:
    return np.array([str(i) for i in range(1 << 17)], object)


def _document_links(which: np.ndarray, first: np.ndarray, parts: Parts) -> tuple[np.ndarray, ...]:
    """Places between the documents' links, and the pairs and numbers of the links; a pair comes once in a document."""
    sizes = np.diff(parts.bounds)
    names, pair = np.unique(parts.pairs, return_inverse=True)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    held, often = np.unique(doc * len(sizes) + which, return_counts=True)
    doc, part = np.divmod(held, len(sizes))
    n = sizes[part]
    at = _within(n) + np.repeat(parts.bounds[part], n)
    key = np.repeat(doc, n) * len(names) + pair[at]
    order = np.argsort(key)
    key, links = key[order], (parts.links[at] * np.repeat(often, n))[order]
    new = np.flatnonzero(np.append(True, np.diff(key) != 0)[: len(key)])
    doc, pair = np.divmod(key[new], max(1, len(names)))
    return np.searchsorted(doc, np.arange(len(first))), names[pair], np.add.reduceat(links, new) if len(new) else new


def token_alignment(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """Align the tokens of each whole text (doc_id, text) under two vocabularies.

    ``bytes_file`` is a byte-level tokenizer in JSON and encodes the text after a
    space; ``pieces_file`` is a sentence-piece model, which adds that space
    itself.  Special tokens in a text are plain text.  Returns doc_id, n_a and n_b
    (tokens), n_groups, n_links (pairs of tokens that share a group), ``groups``
    (token ids as ``a1,a2|b1;a3|b2,b3``, in order) and ``links`` (each distinct pair
    of ids with its number of links).  Texts that are null, empty or changed by
    the second tokenizer have no tokens and empty ``groups``.  Repeated rows and
    rows without doc_id are kept; other columns are left out.
    """
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    kind = f"doc_id long, {', '.join(f'{n} long' for n in numbers)}, groups string, links array<struct<a:int,b:int,n:long>>"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = _pieces(pieces_file)[-1]
        for batch in (piece for whole in batches for piece in pieces_of(whole)):
            texts = batch["text"].cast(pa.large_string()).fill_null("")
            data, offsets = text_bytes(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
            cut = np.zeros(len(data), bool)
            if splits:
                cut[1:] = (data[1:] == 0x20) & visible_ends(data)[:-1]
            cut[offsets[:-1]] = True
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], len(data))
            _, example, which = np.unique(span_hashes(data, starts, ends, fold_case=False), return_index=True, return_inverse=True)
            parts = _aligned(data, starts[example], ends[example], bytes_file, pieces_file)
            first = np.searchsorted(starts, offsets)
            good = np.logical_and.reduceat(parts.good[which], first[:-1]) & (np.diff(offsets) > 1)
            counts = [np.where(good, np.add.reduceat(count[which], first[:-1]), 0) for count in parts.counts]
            names = parts.groups[which].tolist()
            groups = [";".join(names[a:b]) if ok else "" for a, b, ok in zip(first.tolist(), first[1:].tolist(), good)]
            taken = np.repeat(good, np.diff(first))
            bounds, pairs, links = _document_links(which[taken], np.concatenate(([0], np.cumsum(np.where(good, np.diff(first), 0)))), parts)
            linked = pa.StructArray.from_arrays([pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()), pa.array(links)], ["a", "b", "n"])
            columns = [batch["doc_id"], *map(pa.array, counts), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), linked)]
            yield pa.record_batch(columns, names=["doc_id", *numbers, "groups", "links"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, kind)


def with_link_support(alignments: DataFrame) -> DataFrame:
    """Add how common each document's links are in all documents.

    The count of a token pair is the number of documents that link it.
    ``count_sum`` adds the counts of all links, and ``n_best`` is the number of
    links whose count no other partner of their first token exceeds.  ``links`` is
    replaced by these.  Each row of ``alignments`` counts as a document.
    """
    rows = stored(alignments.withColumn("_row", F.monotonically_increasing_id()), "token-links")
    links = rows.select("_row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("_count"))
    counts = stored(counts.withColumn("_best", F.col("_count") == F.max("_count").over(Window.partitionBy("a"))), "token-pairs")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = links.join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("_best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("_count")).alias("count_sum")
    )
    return rows.drop("links").join(sums, "_row", "left").fillna(0, ["n_best", "count_sum"]).drop("_row")
