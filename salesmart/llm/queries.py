"""Ready-made jobs over the ``documents``, ``embeddings`` and ``labels`` tables of a data folder.

Each takes a session and the folder and runs its operator, with production
settings, over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import exact_dedup, language, language_model, mixing, near_duplicates as near_duplicate, neighbours, packing, quality, sharding, surrogates, token_alignment
from .storage import stored

SHARDS = 24
SEQUENCE = 1024
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 24 shards of nearly equal bytes; equal texts share a shard."""
    rows = stored(sharding.document_sizes(_table(spark, data_dir, "documents")), "document-sizes")
    return sharding.balanced_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most 1,024: the ids of each piece and where it lies."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack_documents(docs, packing.default_vocabulary(), SEQUENCE)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and the size of its group."""
    groups = exact_dedup.exact_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 5, 2, 1 over the sources takes."""
    rows = stored(mixing.document_words(_table(spark, data_dir, "documents")), "document-words")
    mix = mixing.mixed(rows, SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def _held_out(parts: int, part: int):
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~_held_out(3, 1)))
    return language.language_spans(docs, model).select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of texts that share at least 80% of their five-word sequences."""
    return near_duplicate.near_duplicate_groups(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    rows = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), 20)


def private_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced by surrogates.

    The key is a fixed demonstration value, so that runs agree; pass a secret
    one to ``surrogates.with_surrogates`` for data that leaves the house.
    """
    return surrogates.with_surrogates(_table(spark, data_dir, "documents"), b"demonstration")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    scores = language_model.scored(docs, ~_held_out(7, 2))
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select("doc_id", _held_out(7, 2).alias("held_out"), *columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without labels, and whether to keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.quality_scores(docs, quality.fit_quality(docs))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how the tokens of a byte-level and a sentence-piece vocabulary align, and how common their links are."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = token_alignment.token_alignment(_table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    supported = token_alignment.with_link_support(rows.select("doc_id", *numbers, digest, "links"))
    return supported.select("doc_id", *numbers, "n_best", "count_sum", "groups_sha256")
