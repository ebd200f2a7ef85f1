"""Turn raw documents into packed training sequences, one stage after another.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run``
writes it as Parquet to the shared folder and passes it on.  All stages but the
last return the columns of ``documents``.  Rows are kept or dropped each for
itself, whether their doc_id is missing, repeated or shared by different texts.
Texts that are null or have no letter leave with the language stage, and an
empty table stays empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm import exact_dedup, language, mixing, near_duplicates, packing
from salesmart.llm.queries import SEQUENCE, SOURCE_WEIGHTS
from salesmart.llm.storage import stored

ROW_BITS = 40  # of a row's key, for its place in its file


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a key of each row's own: the number of its file and its place there.

    Files give the same keys each time they are read, without another copy of
    the texts.  Rows that do not come straight from files are stored first.
    """
    try:
        rows = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:
        return _keyed(stored(docs, "documents"))
    number = F.row_number().over(Window.orderBy("_file")).cast("long")
    files = stored(rows.select("_file").distinct().withColumn("_number", number), "files")
    key = F.shiftleft("_number", ROW_BITS) + F.col("_place")
    return rows.join(F.broadcast(files), "_file").select(*docs.columns, key.alias("_row"))


def _texts(rows: DataFrame) -> DataFrame:
    """The texts, with the key of their row as doc_id."""
    return rows.select(F.col("_row").alias("doc_id"), "text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose key is not listed.  The list is stored first, so that Spark knows its size."""
    return rows.join(stored(dropped.select("_row"), "dropped"), "_row", "left_anti").drop("_row")


def _one_of_each(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """Exactly one row of each group (``_row``, ``_group``): the first by ``order``, then by doc_id, where nulls come last."""
    rank = F.struct(*order, F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("_rank")
    members = stored(groups.join(rows.select("_row", rank), "_row"), "group-members")
    first = members.groupBy("_group").agg(F.min("_rank").alias("_rank")).select("_rank._row")
    return _without(rows, members.join(first, "_row", "left_anti"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised.

    Without any labels to learn from, those are the texts without a letter.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(language.LETTER))
    rows = _keyed(docs)
    spans = language.language_spans(_texts(rows), model)
    return _without(rows, spans.where(F.col("lang_pred") == language.UNKNOWN).select(F.col("doc_id").alias("_row")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside: the longest."""
    rows = _keyed(docs)
    groups = exact_dedup.exact_groups(_texts(rows)).where("group_size > 1")
    groups = groups.select(F.col("doc_id").alias("_row"), F.col("keep_id").alias("_group"))
    return _one_of_each(rows, groups, -F.length(F.coalesce("text", F.lit(""))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    rows = _keyed(docs)
    groups = near_duplicates.near_duplicate_groups(_texts(rows))
    return _one_of_each(rows, groups.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target share of the words; documents of small sources may come up to three times."""
    rows = _keyed(docs).select(F.col("_row").alias("doc_id"), "source", F.struct(*docs.columns).alias("_document"))
    words = stored(mixing.document_words(rows.select("doc_id", "source", "_document.text")), "document-words")
    copies = mixing.with_copies(rows, mixing.mix_thresholds(words, SOURCE_WEIGHTS)).where("copies > 0")
    return copies.select("_document.*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy")).drop("_copy")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents, with their ids, in sequences of at most 1,024."""
    return packing.pack_documents(docs, packing.default_vocabulary(), SEQUENCE)


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
