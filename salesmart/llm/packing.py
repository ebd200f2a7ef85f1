"""Pack tokenised documents into fixed-length sequences by shortest-pack-first histogram packing."""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import numbered
from .storage import stored
from .vocabulary import byte_level_tokens
from .words import SPACE, pieces_of, span_hashes, text_bytes, visible_ends

#: The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0  # the id that follows each document
BLOCK_PIECES = 8_192  # pieces of one length, with their ids, that one task numbers

Pattern = tuple[list[tuple[int, int]], int]  # (length, times) in order, and how many sequences are alike


def shortest_pack_first(counts: dict[int, int], size: int) -> list[Pattern]:
    """Packing patterns that hold ``counts[length]`` pieces of each length in sequences of ``size``.

    Lengths are placed longest first, each into the open packs with the most
    room.  Where none has room, new packs take as many as they can hold.  Alike
    packs are counted, not listed, so the work depends on ``size`` alone.
    """
    open_: dict[int, dict[tuple, int]] = defaultdict(lambda: defaultdict(int))  # by room left
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r in open_ if r >= length), default=None)
            if room is None:
                most = size // length
                full, rest = divmod(left, most)
                if full:
                    open_[size - most * length][((length, most),)] += full
                if rest:
                    open_[size - rest * length][((length, rest),)] += 1
                break
            packs = open_[room]
            held, number = packs.popitem()
            if not packs:
                del open_[room]
            taken = min(number, left)
            if taken < number:
                open_[room][held] += number - taken
            if held[-1][0] == length:
                grown = (*held[:-1], (length, held[-1][1] + 1))
            else:
                grown = (*held, (length, 1))
            open_[room - length][grown] += taken
            left -= taken
    return [(list(held), number) for room in sorted(open_) for held, number in open_[room].items()]


def _places(patterns: list[Pattern]) -> tuple[np.ndarray, ...]:
    """Ranges of ranks: (length << 40 | first rank), first sequence and offset, sorted by the first."""
    rows, used, base = [], defaultdict(int), 0
    for held, number in patterns:
        offset = 0
        for length, times in held:
            for _ in range(times):
                rows.append((length << 40 | used[length], base, offset))
                used[length] += number
                offset += length
        base += number
    return tuple(np.array(c, np.int64) for c in zip(*sorted(rows)))


@functools.lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    ranks, added = byte_level_tokens(path)
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths, {t.encode(): i for t, i in added.items()}


def token_sizes(vocabulary: str) -> np.ndarray:
    """How many bytes each token stands for, by id."""
    return _encoding(vocabulary)[1]


def encoded_parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, plain: np.ndarray, vocabulary: str):
    """The ids of all pieces, one after another, and how many each has.

    Pieces from white space to a visible character keep their tokens when
    joined, so they are encoded in one go; the byte length of each token tells
    where they end.  The others are encoded one by one.
    """
    encoding, token_bytes, added = _encoding(vocabulary)
    joint = SPACE[data[starts]] & plain[ends - 1]
    order = np.concatenate((np.flatnonzero(joint), np.flatnonzero(~joint)))
    raw = data.tobytes()
    spans = list(zip(starts[order].tolist(), ends[order].tolist()))
    n = int(joint.sum())
    ids = encoding.encode_to_numpy(b"".join([raw[a:b] for a, b in spans[:n]]).decode())
    upto = np.cumsum(token_bytes[ids])
    last = np.searchsorted(upto, np.cumsum((ends - starts)[order[:n]])) + 1
    encoded = lambda piece: [added[piece]] if piece in added else encoding.encode_to_numpy(piece.decode())
    single = [np.array(encoded(raw[a:b]), np.uint32) for a, b in spans[n:]]
    counts = np.concatenate((np.diff(last, prepend=0), np.array([len(x) for x in single], np.int64)))
    flat = np.concatenate((ids, *single)).astype(np.uint32)
    begin, sizes = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    begin[order], sizes[order] = np.cumsum(counts) - counts, counts
    return flat, begin, sizes


def token_ids(texts: pa.Array, vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in order, and n + 1 offsets between the texts.

    Texts are cut before white space that follows a visible character, where
    the vocabulary's pattern always cuts as well, and around added tokens, which
    keep their own ids.  Each distinct piece is encoded once.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    plain = visible_ends(data)
    cut = np.zeros(len(data), bool)
    cut[1:] = SPACE[data[1:]] & plain[:-1]
    cut[offsets[offsets < len(data)]] = True
    for token in _encoding(vocabulary)[2]:
        for found in re.finditer(re.escape(token), data.tobytes()):
            if np.searchsorted(offsets, found.start(), "right") == np.searchsorted(offsets, found.end(), "left"):
                cut[found.start()] = True
                cut[found.end() : found.end() + 1] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    _, first, which = np.unique(span_hashes(data, starts, ends, fold_case=False), return_index=True, return_inverse=True)
    flat, begin, sizes = encoded_parts(data, starts[first], ends[first], plain, vocabulary)
    n = sizes[which]
    total = np.concatenate(([0], np.cumsum(n)))
    out = flat[np.arange(total[-1]) + np.repeat(begin[which] - total[:-1], n)]
    return out, total[np.searchsorted(starts, offsets)]


def token_pieces(docs: DataFrame, vocabulary: str, size: int) -> DataFrame:
    """Token ids of each document and its end id, cut into pieces of ``size`` and a rest.

    Returns doc_id, start, length, doc_tokens and the ids.  A null text is empty
    and gives the end id alone.  ``vocabulary`` is the path of a byte-level
    tokenizer file in JSON that every worker can open.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in pieces_of(whole)):
            ids, offsets = token_ids(batch["text"], vocabulary)
            ids = np.insert(ids.astype(np.int32), offsets[1:], END)
            tokens = np.diff(offsets) + 1
            pieces = -(-tokens // size)
            start = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            tokens = np.repeat(tokens, pieces)
            length = np.minimum(size, tokens - start)
            doc_ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(batch)), pieces)))
            own = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(ids))
            yield pa.record_batch([doc_ids, *map(pa.array, (start, length, tokens)), own], names=["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = "doc_id long, start long, length long, doc_tokens long, ids array<int>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, kind)


def _checksums(ids: pa.ListArray) -> list[int]:
    """CRC-32 of each list as little-endian 32-bit integers."""
    ends, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4", copy=False)
    return [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def packed(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``ids_crc32`` to pieces (doc_id, start, length up to ``size``, ids).

    The driver sees one count per length and plans patterns from those; pieces
    then take the patterns' places by their rank among pieces of equal length.
    ``pieces`` is read several times: store it first.  Repeated rows are packed
    each for itself; no pieces give no sequences.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.selectExpr("*", "0L as sequence_id", "0L as offset", "0L as ids_crc32")
    keys, bases, offsets = _places(shortest_pack_first(counts, size))

    @F.arrow_udf("sequence_id long, offset long, ids_crc32 long")
    def place(length: pa.Array, rank: pa.Array, ids: pa.Array) -> pa.Array:
        key = length.to_numpy() << 40 | rank.to_numpy()
        at = np.searchsorted(keys, key, "right") - 1
        columns = [bases[at] + key - keys[at], offsets[at], np.array(_checksums(ids), np.int64)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["sequence_id", "offset", "ids_crc32"])

    ranked = numbered(pieces, "length", ["doc_id", "start"], "_rank", BLOCK_PIECES)
    return ranked.withColumn("_at", place("length", "_rank", "ids")).select(*pieces.columns, "_at.*")


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024) -> DataFrame:
    """Whole documents as pieces placed in sequences of at most ``size`` tokens, with their ids."""
    pieces = packed(stored(token_pieces(docs, vocabulary, size), "token-pieces"), size)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "sequence_id", "offset")


def sequences(pieces: DataFrame) -> DataFrame:
    """sequence_id and its token ids in order, from packed pieces with ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p.ids)).alias("ids"))


def default_vocabulary() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
