"""Customer dimension history: type 1 (latest version) and type 2 (validity intervals).

Both are written as merges of a dimension with a batch of incoming versions,
so the same code loads the whole table once or applies daily increments.
Merging is idempotent: applying the same versions again changes nothing, and
versions may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.dedup import latest_version
from salesmart.sources.sinks import table_exists

KEY = "customer_id"
ORDER = "updated_at"


def scd1_merge(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert versions by customer_id, keeping the version with the greatest updated_at."""
    rows = incoming if current is None else current.unionByName(incoming)
    return latest_version(rows, KEY, ORDER)


def _attribute_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (ORDER, "valid_from", "valid_to", "is_current")]


def scd2_build(versions: DataFrame) -> DataFrame:
    """History rows from versions: one per change, with valid_from, valid_to and is_current.

    Versions equal in every column but updated_at to the version before them
    are merged into it.  The windows are partitioned by customer, so a task
    holds one customer's versions at a time (sorted and spillable).
    """
    attrs = _attribute_columns(versions)
    distinct = versions.select(*attrs, F.col(ORDER)).distinct()
    by_time = Window.partitionBy(KEY).orderBy(ORDER)
    prev = F.lag(F.struct(*[F.col(c) for c in attrs])).over(by_time)
    changes = distinct.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct(*[F.col(c) for c in attrs]))
    )
    nxt = F.lead(ORDER).over(by_time)
    return changes.select(
        *attrs,
        F.col(ORDER).alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def every_version(held: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """All distinct versions, those that change nothing included: a late version may come to lie between them."""
    return (incoming if held is None else held.unionByName(incoming)).distinct()


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int")


def _merge_into_table(incoming: DataFrame, table: str, staging: str, merge, buckets: int) -> DataFrame:
    """Apply ``merge(current_rows_or_None, incoming)`` to a table partitioned by a hash bucket of customer_id.

    Only the buckets of the incoming customers are read, merged, staged and
    then replaced (dynamic partition overwrite); the rest of the table is
    not touched.  Staging first keeps the read and the overwrite in
    separate jobs, and a rerun recomputes the same staged rows.
    """
    spark = incoming.sparkSession
    incoming = incoming.withColumn("_bucket", _bucket(buckets))
    current = None
    if table_exists(spark, table):
        touched = [r["_bucket"] for r in incoming.select("_bucket").distinct().collect()]
        current = spark.read.parquet(table).where(F.col("_bucket").isin(touched)).drop("_bucket")
    merged = merge(current, incoming.drop("_bucket")).withColumn("_bucket", _bucket(buckets))
    merged.hint("rebalance", "_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(staging)
    _replace_buckets(spark.read.schema(merged.schema).parquet(staging), table)
    return spark.read.schema(merged.schema).parquet(table).drop("_bucket")


def _replace_buckets(rows: DataFrame, table: str) -> None:
    (
        rows.hint("rebalance", "_bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket")
        .parquet(table)
    )


def upsert_scd1_table(incoming: DataFrame, table: str, staging: str, buckets: int = 64) -> DataFrame:
    """Upsert customer versions into a stored type 1 dimension; returns the table as stored."""
    out = _merge_into_table(incoming, table, staging, scd1_merge, buckets)
    return out.select(*incoming.columns)


def merge_scd2_table(incoming: DataFrame, table: str, staging: str, buckets: int = 64) -> DataFrame:
    """Merge customer versions into a stored type 2 history table; returns the table as stored.

    ``<table>_versions`` keeps every distinct version.  The history of the
    buckets that the batch touches is rebuilt from it, so versions may arrive in
    any order, and a rerun after a failure gives the same rows.
    """
    spark = incoming.sparkSession
    versions = _merge_into_table(incoming, f"{table}_versions", staging, every_version, buckets)
    touched = [r[0] for r in incoming.select(_bucket(buckets)).distinct().collect()]
    stored = spark.read.schema(versions.withColumn("_bucket", _bucket(buckets)).schema).parquet(f"{table}_versions")
    history = scd2_build(stored.where(F.col("_bucket").isin(touched)).drop("_bucket")).withColumn("_bucket", _bucket(buckets))
    _replace_buckets(history, table)
    return spark.read.schema(history.schema).parquet(table).drop("_bucket")
