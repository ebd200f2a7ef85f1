"""The stages of the document pipeline on tables with missing, repeated and shared ids."""

from __future__ import annotations

import collections

import pytest

import corpus_pipeline
from salesmart.llm import packing
from salesmart.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string"
#: Invented texts of 30 different words each.
A, B, C, D = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")


def left(stage, spark, rows, keep_files=True):
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in rows], SCHEMA).repartition(3)
    result = stage(spark, stored(docs, "test-stage") if keep_files else docs, "")
    assert result.columns == docs.columns
    return collections.Counter((r.doc_id, r.text) for r in result.collect())


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
@pytest.mark.parametrize("keep_files", [True, False])
def test_one_row_of_each_text_stays(spark, stage, keep_files):
    repeated = [(2, A), (2, A), (1, A)]
    unnamed = [(None, B), (None, B), (None, B)]
    shared = [(5, C), (5, D), (4, C)]  # 5 has a copy of 4 and a text of its own
    got = left(stage, spark, repeated + unnamed + shared, keep_files)
    assert got == {(1, A): 1, (None, B): 1, (4, C): 1, (5, D): 1}


def test_near_copies_leave_one_row(spark):
    near = A + " end"
    assert left(corpus_pipeline.drop_near_copies, spark, [(None, A), (None, near), (3, near), (3, A)]).total() == 1


def test_unlabelled_documents_pass_the_language_stage(spark):
    got = left(corpus_pipeline.identify_language, spark, [(1, A), (None, B), (3, None), (4, "12 !!"), (None, "")])
    assert got == {(1, A): 1, (None, B): 1}


def test_sources_without_ids_keep_their_share(spark):
    rows = [(None, A, None, source) for source in "abc" for _ in range(400)]
    docs = stored(spark.createDataFrame(rows, SCHEMA), "test-stage")
    got = collections.Counter(r.source for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert all(abs(got[source] - n) <= 1 for source, n in {"a": 750, "b": 300, "c": 150}.items())
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0


def test_the_pipeline_ends_in_token_ids(spark, tmp_path):
    rows = [(1, A, "en", "s"), (1, A, "en", "s"), (None, B, None, "s")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    got = {p.doc_id: p.ids for p in pieces.collect()}
    encode = lambda text: packing._encoding(packing.default_vocabulary())[0].encode(text) + [packing.END]
    assert got == {1: encode(A), None: encode(B)}
    assert sorted(packing.sequences(pieces).first().ids) == sorted(encode(A) + encode(B))
