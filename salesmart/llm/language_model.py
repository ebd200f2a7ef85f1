"""Score documents by a word-pair language model that is as large as the corpus asks for.

Neither the model nor the documents are ever in one place.  Each block of
documents sends its distinct word pairs with their counts to shards by the
first word; a shard builds its part of the trie from all counts and answers
each block; and each block puts the answers together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ngram_trie import CHANCES, PairTrie
from .storage import stored
from .words import mix, pieces_of, word_hashes

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and for the start of the next
SHARD_BYTES = 24 << 20
BLOCK_BYTES = 1 << 23  # of text; larger blocks send fewer repeated pairs but need more memory
_KIND = "block long, shard int, a binary, b binary, c binary, d binary, e binary, tokens long, types long"
_NAMES = ["block", "shard", "a", "b", "c", "d", "e", "tokens", "types"]


def _row(block: int, shard: int, *parts: np.ndarray, tokens: int = 0, types: int = 0) -> tuple:
    return (block, shard, *(p.tobytes() for p in parts), *[b""] * (5 - len(parts)), tokens, types)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), *[pa.binary()] * 5, pa.int64(), pa.int64()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=_NAMES)


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch["doc_id"].fill_null(0).to_numpy()


def _indexed(batch: pa.RecordBatch) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Id of the block, its distinct words, and the token sequence as indexes with each text's end position.

    The id tells ids and texts alike, so only blocks that ask the same share one.
    """
    hashes, first = word_hashes(batch["text"])
    sizes = np.diff(first)
    stream = np.full(len(hashes) + len(batch), END)
    stream[np.arange(len(hashes)) + np.repeat(np.arange(len(batch)), sizes)] = hashes
    words, sequence = np.unique(np.append(stream, END), return_inverse=True)
    ids = _ids(batch).view(np.uint64)
    sums = [mix(values + mix(np.arange(len(values), dtype=np.uint64))).sum() for values in (ids, stream)]
    block = int(mix(mix(np.array(sums[:1], np.uint64)) + np.array(sums[1:], np.uint64)).view(np.int64)[0])
    return block, words, sequence[:-1], first[1:] + np.arange(1, len(batch) + 1)


def _pairs(words: np.ndarray, sequence: np.ndarray) -> np.ndarray:
    """Each token's context and itself as one number; the context of a text's first word is the end sign."""
    before = np.append(np.searchsorted(words, END), sequence[:-1])
    return before * len(words) + sequence


def _shard_of(words: np.ndarray, shards: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def scored(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of every document (doc_id, text), learned from the rows where ``train`` holds.

    Tokens are words without the case of A-Z, and an end sign after each text,
    which is all that a null or empty text has.  Returns doc_id, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (by the words'
    frequencies plus one) and score (by word pairs).  Repeated rows are scored
    each, and so are rows without doc_id; without training rows every token is new.

    ``docs`` is read twice and must give the same rows in the same order, as
    files do; if not, the join of blocks and answers raises an error.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(least, size // SHARD_BYTES)

    def structure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in pieces_of(whole, size=BLOCK_BYTES)):
            block, words, sequence, ends = _indexed(batch)
            unnamed = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            yield _rows([_row(block, -1, _ids(batch), words, sequence.astype(np.uint32), ends, unnamed)])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in pieces_of(whole, size=BLOCK_BYTES)):
            block, words, sequence, ends = _indexed(batch)
            learned = np.repeat(batch["train"].to_numpy(zero_copy_only=False), np.diff(ends, prepend=0))
            counts = np.bincount(sequence[learned], minlength=len(words)).astype(np.uint32)
            keys = np.sort(_pairs(words, sequence) * 2 + learned)
            new = np.flatnonzero(np.append(True, keys[1:] >> 1 != keys[:-1] >> 1))
            seen = np.add.reduceat(keys & 1, new).astype(np.uint32)
            context, word = np.divmod(keys[new] >> 1, len(words))
            successors = (words >> np.uint64(32)).astype(np.uint32)[word]
            degree = np.bincount(context, minlength=len(words)).astype(np.uint32)
            cut = np.searchsorted(_shard_of(words, shards), np.arange(shards + 1))
            below = np.concatenate(([0], np.cumsum(degree, dtype=np.int64)))[cut]
            rows = []
            for shard in np.flatnonzero(np.diff(cut)).tolist():
                own, pairs = slice(cut[shard], cut[shard + 1]), slice(below[shard], below[shard + 1])
                rows.append(_row(block, shard, words[own], counts[own], degree[own], successors[pairs], seen[pairs]))
            yield _rows(rows)

    def answer(table: pa.Table) -> pa.Table:
        asked = [
            tuple(np.frombuffer(value, kind) for value, kind in zip(row, (np.uint64, np.uint32, np.uint32, np.uint32, np.uint32)))
            for row in zip(*(table[c].to_pylist() for c in "abcde"))
        ]
        every, n = np.concatenate([a[0] for a in asked]), np.concatenate([a[1] for a in asked])
        contexts = np.unique(every[n > 0])
        totals = np.zeros(len(contexts), np.int64)
        keys, counts = [], []
        for words, n, degree, successors, seen in asked:
            known = n > 0
            at = np.searchsorted(contexts, words)
            totals[at[known]] += n[known]
            pair = seen > 0
            keys.append(np.repeat(at, degree)[pair].astype(np.uint64) << np.uint64(32) | successors[pair])
            counts.append(seen[pair])
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        counts = np.add.reduceat(counts, new, dtype=np.int64) if len(new) else np.zeros(0, np.int64)
        keys = keys[new]
        trie = PairTrie(contexts, totals, (keys >> np.uint64(32)).astype(np.int64), keys & np.uint64(0xFFFFFFFF), counts)
        rows, first = [], True
        for block, (words, _, degree, successors, _) in zip(table["block"].to_pylist(), asked):
            at, total, rest = trie.context(words)
            codes = trie.code(np.repeat(at, degree), successors.astype(np.uint64))
            stats = {"tokens": int(totals.sum()), "types": len(contexts)} if first else {}
            rows.append(_row(block, table["shard"][0].as_py(), total.astype(np.int64), rest, codes, **stats))
            first = False
        return pa.Table.from_batches([_rows(rows)])

    answers = stored(docs.mapInArrow(ask, _KIND).groupBy("shard").applyInArrow(answer, _KIND), "model-answers")
    tokens, types = answers.agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = tokens or 0, types or 0

    def combine(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[c].to_pylist() for c in ("shard", "a", "b", "c", "d", "e"))), key=lambda r: r[0])
        answered = {r[0]: r for r in rows if r[0] >= 0}.values()  # equal blocks got equal answers: one of each shard
        read = lambda column, kind: np.concatenate([np.frombuffer(r[column], kind) for r in answered] or [np.zeros(0, kind)])
        counts, rest, codes = read(1, np.int64), read(2, np.float32), read(3, np.uint8)
        out = []
        for _, ids, words, sequence, ends, unnamed in (r for r in rows if r[0] < 0):
            ids, words, ends = np.frombuffer(ids, np.int64), np.frombuffer(words, np.uint64), np.frombuffer(ends, np.int64)
            sequence = np.frombuffer(sequence, np.uint32).astype(np.int64)
            pairs = _pairs(words, sequence)
            distinct = np.unique(pairs)
            if len(counts) != len(words) or len(codes) != len(distinct):
                raise RuntimeError("the documents changed between two readings; store them first")
            starts = np.concatenate(([0], ends[:-1]))
            alone = (counts + 1) / (tokens + types + 1)
            chance = CHANCES[codes[np.searchsorted(distinct, pairs)]] + rest[pairs // len(words)] * alone[sequence]
            total = lambda values: np.add.reduceat(values, starts)
            out.append(
                pa.table({
                    "doc_id": pa.array(ids, mask=np.frombuffer(unnamed, bool)), "n_tokens": ends - starts, "n_known": total((counts > 0)[sequence].astype(np.int64)),
                    "base_score": total(np.log10(alone)[sequence]), "score": total(np.log10(chance)),
                })
            )
        if not out:
            raise RuntimeError("the documents changed between two readings; store them first")
        return pa.concat_tables(out)

    blocks = docs.mapInArrow(structure, _KIND).union(answers).select("block", "shard", "a", "b", "c", "d", "e").groupBy("block")
    kind = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return blocks.applyInArrow(combine, kind).withColumn("train_tokens", F.lit(tokens).cast("long"))
