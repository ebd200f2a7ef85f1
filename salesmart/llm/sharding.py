"""Shards of nearly equal size that never split a group: longest processing time first."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import numbered
from .storage import stored

#: Bound on the groups, and on the bundles of smaller groups, that are scheduled one by one.
UNITS = 16_384


def longest_first(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """(unit, shard) of each (unit, size): the largest unit next, always to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    out = []
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        out.append((unit, shard))
    return out


def balanced_shards(rows: DataFrame, shards: int, size: str = "size", group: str = "group_key") -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to rows.

    Rows with an equal ``group`` (a non-null long, such as a hash of the text)
    stay together.  A group above 1/UNITS of all bytes is scheduled by itself,
    so there are fewer than UNITS of those; the others are scheduled in UNITS
    bundles by hash.  The driver thus sees a bounded list at any scale, and a
    small table is scheduled group by group.  Shards differ by about one unit,
    unless a single group exceeds a shard's share.  ``doc_id`` orders the slots;
    repeated rows get slots of their own, and an empty table gives an empty one.
    ``rows`` is read several times: pass a stored, narrow table.
    """
    spark = rows.sparkSession
    total = rows.agg(F.sum(size)).first()[0] or 0
    bundle = F.pmod(F.xxhash64("unit"), F.lit(UNITS))
    groups = rows.groupBy(F.col(group).alias("unit")).agg(F.sum(size).alias("bytes"))
    large = F.col("bytes") * UNITS > F.lit(total)
    units = (
        groups.groupBy(large.alias("alone"), F.when(large, F.col("unit")).otherwise(bundle).alias("unit"))
        .agg(F.sum("bytes").alias("bytes"))
        .collect()
    )
    placed = longest_first([((u.alone, u.unit), u.bytes) for u in units], shards)
    plan = spark.createDataFrame(
        [(alone, unit, shard) for (alone, unit), shard in placed], "alone boolean, unit long, shard int"
    )
    alone = plan.where("alone").select(F.col("unit").alias("_alone"), F.col("shard").alias("_own"))
    bundled = plan.where("not alone").select(F.col("unit").alias("_bundle"), F.col("shard").alias("_shared"))
    out = (
        rows.join(F.broadcast(alone), F.col(group) == F.col("_alone"), "left")
        .join(F.broadcast(bundled), F.pmod(F.xxhash64(group), F.lit(UNITS)) == F.col("_bundle"), "left")
        .withColumn("shard", F.coalesce("_own", "_shared"))
        .drop("_alone", "_own", "_bundle", "_shared")
    )
    return numbered(stored(out, "shards"), "shard", ["doc_id"], "slot")


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus 8), text_crc32 and group_key, equal for equal texts.

    A null text has no bytes and belongs with the empty texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group_key"),
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write whole documents as one Parquet folder per shard, at a path that must not exist yet."""
    slots = placed.select("doc_id", "shard", "slot")
    docs.join(slots, "doc_id").repartition("shard", F.pmod("slot", F.lit(64))).write.partitionBy("shard").parquet(path)
