"""Idempotent micro-batch sinks.

An upsert log stores each micro-batch's changed rows under
``<path>/batch_id=<n>``; rewriting a batch after a failure replaces its own
folder, so a replayed batch changes nothing.  The current table is the
newest row of every key across batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def write_upsert_batch(df: DataFrame, batch_id: int, path: str) -> None:
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def upsert_writer(path: str):
    """A ``foreachBatch`` function that appends each batch to an upsert log at ``path``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_upsert_batch(df, batch_id, path)

    return write


def read_upsert_log(
    spark: SparkSession, path: str, keys: Sequence[str], before_batch: int | None = None
) -> DataFrame:
    """The newest row of every key in an upsert log, optionally as of before a given batch."""
    log = spark.read.parquet(path)
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("_v"))
        .select(*keys, "_v.*")
    )
