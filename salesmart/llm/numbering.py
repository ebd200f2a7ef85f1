"""Gapless numbers within groups, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 100_000


def numbered(rows: DataFrame, group: str, order: list[str], name: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each non-null ``group``, the same on every run.

    Rows are hashed by ``order``, which should identify them, into blocks of
    about ``block_rows``; a row's number is its place in its block plus the sizes
    of the group's earlier blocks.  ``rows`` is read three times: store it first.
    """
    blocks = rows.count() // block_rows + 1
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        rows.groupBy(F.col(group).alias("_group"), F.col("_block").alias("_part"))
        .count()
        .select("_group", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    )
    place = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order)) - 1
    return (
        rows.withColumn("_place", place)
        .join(sizes, (F.col(group) == F.col("_group")) & (F.col("_block") == F.col("_part")))
        .withColumn(name, F.col("_before") + F.col("_place"))
        .drop("_group", "_part", "_before", "_place", "_block")
    )
