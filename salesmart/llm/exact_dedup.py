"""Exact deduplication of texts by Grace hashing."""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import SPACE

WHITE_SPACE = bytes(i for i in range(256) if SPACE[i])
TABLE_BYTES = 64 << 20  # contents that one table may hold
FAN_OUT = 16

#: digest, content, rows, code points of the best row's text, doc_id of the best row
Record = tuple[bytes, bytes, int, int, int]


class ContentTable:
    """Open addressing with linear probing; entries are equal only if their complete contents are."""

    def __init__(self) -> None:
        self.slots: list[int] = [-1] * 1024
        self.records: list[Record] = []
        self.bytes = 0

    def _slot(self, digest: bytes, content: bytes | None) -> int:
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[-8:], "little") & mask
        while (entry := self.slots[at]) >= 0:
            if content is not None and self.records[entry][1] == content:
                break
            at = (at + 1) & mask
        return at

    def add(self, record: Record) -> None:
        digest, content, rows, length, doc_id = record
        at = self._slot(digest, content)
        if (entry := self.slots[at]) >= 0:
            _, content, others, best, best_id = self.records[entry]
            if length < best or length == best and (doc_id is None or best_id is not None and doc_id > best_id):
                length, doc_id = best, best_id
            self.records[entry] = (digest, content, rows + others, length, doc_id)
            return
        self.slots[at] = len(self.records)
        self.records.append(record)
        self.bytes += len(content) + 200
        if 2 * len(self.records) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for i, (digest, *_) in enumerate(self.records):
                self.slots[self._slot(digest, None)] = i


def merged(records: Iterable[Record], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """One record per distinct content, with the rows added up and the best row kept.

    When the distinct contents outgrow the table, they and all later records
    are dealt to spill files by the next digit of their digest, and each file
    is merged the same way.  The files are this task's own scratch, like a
    sort's spill: nothing else reads them, and they go when they are closed.
    """
    table, records = ContentTable(), iter(records)
    for record in records:
        table.add(record)
        if table.bytes > table_bytes and len(table.records) > 1:
            break
    else:
        yield from table.records
        return
    files = [tempfile.TemporaryFile() for _ in range(FAN_OUT)]
    try:
        for part in (table.records, records):
            for record in part:
                digit = record[0][level // 2] >> 4 if level % 2 == 0 else record[0][level // 2] & 15
                pickle.dump(record, files[digit], pickle.HIGHEST_PROTOCOL)
        del table
        for file in files:
            file.seek(0)
            yield from merged(_read(file), table_bytes, level + 1)
            file.close()
    finally:
        for file in files:
            file.close()


def _read(file) -> Iterator[Record]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


_RECORDS = pa.schema([("digest", pa.binary()), ("content", pa.large_binary()), ("n", pa.int64()), ("length", pa.int64()), ("keep_id", pa.int64())])
_RECORD_TYPE = "digest binary, content binary, n long, length long, keep_id long"


def _batches(records: Iterable[Record], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for record in records:
        rows.append(record)
        held += len(record[1]) + 64
        if held > size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _RECORDS.types)], schema=_RECORDS)
            rows, held = [], 0
    if rows:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _RECORDS.types)], schema=_RECORDS)


def _of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            text = text.as_py() or ""
            content = text.encode().translate(None, WHITE_SPACE)
            yield hashlib.sha256(content).digest(), content, 1, len(text), doc_id.as_py()


def _of_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _merging(read: Callable, table_bytes: int) -> Callable:
    return lambda batches: _batches(merged(read(batches), table_bytes))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256((t.as_py() or "").encode().translate(None, WHITE_SPACE)).digest() for t in batch["text"]]
        yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(digests, pa.binary())], names=["doc_id", "digest"])


def exact_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """doc_id, keep_id, group_size, kept and digest for every row of ``docs`` (doc_id, text).

    Texts are equal when they are identical without ASCII white space; null
    counts as empty, and all empty texts form one group.  Of each group the row
    with the longest original text stays, then the smallest doc_id; of repeated
    rows with that doc_id all are marked as kept.  A null doc_id comes after all
    others.  Other columns are ignored.

    Each input partition is merged before anything is shuffled, so a group of
    copies sends one record per partition, however large it is.  The shuffle by
    digest is the first level of partitioning, and ``merged`` does the rest.
    Rows then find their group by the SHA-256 digest; that join carries ids
    only, and Spark splits it where one group is very large.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    groups = (
        docs.mapInArrow(_merging(_of_texts, table_bytes), _RECORD_TYPE)
        .repartition("digest")
        .mapInArrow(_merging(_of_records, table_bytes), _RECORD_TYPE)
        .select("digest", "keep_id", F.col("n").alias("group_size"))
    )
    members = docs.mapInArrow(_digests, "doc_id long, digest binary")
    return members.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
