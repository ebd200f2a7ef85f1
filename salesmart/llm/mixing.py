"""Mix sources to target weights with nested hash thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BITS, LEVELS = 12, 5  # each level tells 4,096 buckets apart; five levels reach a single hash


def source_targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take ``weights`` in turn and share
    the sum of all sizes; none gets over ``most`` times its own size, and the
    excess is shared anew by weight.  That share per weight is the largest of
    those found when the sources are capped one after another, fullest first.
    """
    everything = Window.partitionBy()
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    fullest = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    left = lambda all_, capped: F.sum(all_).over(everything) - F.coalesce(F.sum(capped).over(before), F.lit(0.0))
    return (
        sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int")))
        .withColumn("_most", F.col("source_size") * F.lit(float(most)))
        .withColumn("_share", left("source_size", "_most") / left("_weight", "_weight"))
        .withColumn("target", F.least("_most", F.max("_share").over(everything) * F.col("_weight")))
        .drop("_weight", "_most", "_share")
    )


def _identified(rows: DataFrame) -> DataFrame:
    """Add a text that names the source and a hash that orders the rows."""
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    place = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return rows.withColumn("_key", key).withColumn("_hash", F.shiftrightunsigned(F.xxhash64("doc_id", place), 64 - BITS * LEVELS))


def mix_thresholds(rows: DataFrame, weights: list[float], most: float = 3.0) -> DataFrame:
    """For each source, how often the mix takes all its rows, and the hash below which it takes them once more.

    ``rows`` needs doc_id, source and size, and is read once per level: store
    it first.  The threshold is found from sums by source and hash bucket, and
    only the bucket that the budget ends in is refined at the next level, so
    nothing is sorted.
    """
    rows = _identified(rows)
    sizes = rows.groupBy("_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most).withColumn(
        "_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    targets = stored(targets.drop("source"), "mix-targets")

    edge = targets.select("_key", F.lit(0).cast("long").alias("_prefix"), (F.col("target") - F.col("_whole") * F.col("source_size")).alias("_rest"))
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        bucket = F.shiftright("_hash", shift)
        upto = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = (
            rows.select("_key", "size", bucket.alias("_bucket"))
            .join(edge, "_key")
            .where(F.shiftright("_bucket", BITS) == F.col("_prefix"))
            .groupBy("_key", "_bucket", "_rest")
            .agg(F.sum("size").alias("_sum"))
            .withColumn("_upto", F.sum("_sum").over(upto))
        )
        ends = F.min_by(F.struct("_bucket", "_rest", "_sum", "_upto"), "_bucket").alias("e")
        edge = sums.where("_upto > _rest").groupBy("_key").agg(ends).select(
            "_key", F.col("e._bucket").alias("_prefix"), (F.col("e._rest") - F.col("e._upto") + F.col("e._sum")).alias("_rest"), F.col("e._sum").alias("_sum")
        )
        edge = stored(edge, "mix-edge")
    below = edge.select("_key", (F.col("_prefix") + (F.col("_rest") * 2 >= F.col("_sum")).cast("long")).alias("_below"))
    return stored(targets.join(below, "_key", "left"), "mix-thresholds")


def with_copies(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add source_size, target and ``copies`` to rows (doc_id, source and any others), without moving them."""
    extra = (F.col("_hash") < F.col("_below")).cast("long")
    copies = F.col("_whole") + F.coalesce(extra, F.lit(0))
    return _identified(rows).join(thresholds, "_key").withColumn("copies", copies).drop("_key", "_hash", "_whole", "_below")


def mixed(rows: DataFrame, weights: list[float], most: float = 3.0) -> DataFrame:
    """Decide how often each row (doc_id, source, size) enters the mix: adds source_size, target and ``copies``.

    A source is taken whole as often as its target allows; for the rest, rows
    whose hash lies below a threshold come once more.  A larger budget keeps what
    a smaller one took.  A source misses its target by about half a document at
    most, counting rows with one doc_id as one document.  Rows without doc_id
    count each for itself, by their place in the stored table.  Null sources form
    a source of their own.
    """
    return with_copies(rows, mix_thresholds(rows, weights, most))


def document_words(docs: DataFrame) -> DataFrame:
    """doc_id, source and size: the number of words of the text (null: 0)."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))
