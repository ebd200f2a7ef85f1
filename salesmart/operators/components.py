"""Connected components by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir


def _stored(rows: DataFrame) -> DataFrame:
    path = scratch_dir(rows.sparkSession, "components")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest id around it: the larger neighbours, or the others."""
    if large:
        around = edges.union(edges.select("dst", "src"))
    else:
        around = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = around.groupBy("src").agg(F.min("dst").alias("dst")).select("src", F.least("src", "dst").alias("least"))
    pointed = around.join(least, "src")
    if large:
        out = pointed.where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        out = pointed.select(F.col("dst").alias("src"), F.col("least").alias("dst")).union(
            least.select("src", F.col("least").alias("dst"))
        )
    return out.where("src != dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id it can reach) of every node with a link to another.

    ``edges`` holds two columns of comparable ids in either direction; loops and
    repeated links do no harm, and links with a null end are ignored.  Each round
    halves long chains, so rounds grow with the logarithm of a chain's length.
    Rounds are written to the shared folder, and no node's neighbours are
    gathered in one place: a node with very many links is only a skewed join
    key, which Spark splits.
    """
    src, dst = edges.columns
    now = _stored(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src != dst").distinct())
    state = None
    while True:
        now = _stored(_star(_star(now, large=True), large=False))
        sums = now.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if sums == state:
            return now.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                now.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            )
        state = sums
