"""Keeping silver sales current from landed batches (merge by sale id).

After every micro-batch the silver table equals the star join of clean
sales over all rows landed so far: a newer version of a sale replaces its
rows, a sale whose newest version fails a cleaning rule is removed, and a
re-delivered or older version changes nothing.

State lives next to the table:

* ``_registry``: the newest known version of every sale id (its ingest
  time, its year and month, and whether it is in silver), partitioned by a
  hash bucket of the id so a batch reads and rewrites only the buckets its
  sale ids fall in (the bucket list is at most ``buckets`` values);
* ``_staging/batch_id=<n>``: the batch's changed versions.

Only the year/month partitions that gain or lose rows are rewritten.  Spark
writes all of them before it replaces any, so they are read and replaced in one
write.  A replayed batch finds the same changed versions in the same registry
(the registry is updated last), so a restart between two writes converges to
the same table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.cleaning import clean_latest_sales, is_clean_sale
from salesmart.operators.dedup import latest_version
from salesmart.operators.enrich import ENRICHED_COLUMNS, enrich_sales
from salesmart.sources.sinks import table_exists

PARTITIONS = ("year", "month")


def _partition_dir(table: str, year, month) -> str:
    def part(name: str, value) -> str:
        return f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    return f"{table}/{part('year', year)}/{part('month', month)}"


def _months(rows: DataFrame) -> set[tuple]:
    return {(r["year"], r["month"]) for r in rows.select(*PARTITIONS).distinct().collect()}


def _replace_partitions(rows: DataFrame, table: str, *by: str) -> None:
    """Replace the partitions of a table that ``rows`` fill, and leave the others; ``rows`` may come from the table itself."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(table)


def _month_filter(months: set[tuple]):
    cond = F.lit(False)
    for y, m in months:
        cond = cond | (F.col("year").eqNullSafe(F.lit(y)) & F.col("month").eqNullSafe(F.lit(m)))
    return cond


class SilverSalesUpsert:
    """A ``foreachBatch`` function merging landed sales batches into silver sales.

    ``dims`` holds the cleaned dimensions (customers, products, stores,
    regions, promotions) used to enrich changed sales.
    """

    def __init__(self, dims: Mapping[str, DataFrame], base: str, buckets: int = 64):
        self.dims = dict(dims)
        self.base = base.rstrip("/")
        self.silver = f"{self.base}/sales"
        self.registry = f"{self.base}/_registry"
        self.buckets = buckets

    def _bucket(self):
        return F.pmod(F.xxhash64("sale_id"), F.lit(self.buckets)).cast("int")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging = f"{self.base}/_staging/batch_id={batch_id}"
        newest = latest_version(batch, "sale_id", "ingest_ts")

        has_registry = table_exists(spark, self.registry)
        touched: list[int] = []
        if has_registry:
            touched = [r["b"] for r in newest.select(self._bucket().alias("b")).distinct().collect()]
            known = spark.read.parquet(self.registry).where(F.col("bucket").isin(touched)).select(
                "sale_id",
                F.col("ingest_ts").alias("_prev_ts"),
                F.col("year").alias("_prev_year"),
                F.col("month").alias("_prev_month"),
                F.col("in_silver").alias("_prev_in"),
            )
            candidates = newest.join(known, "sale_id", "left")
        else:
            candidates = newest.select(
                "*",
                F.lit(None).cast("timestamp").alias("_prev_ts"),
                F.lit(None).cast("int").alias("_prev_year"),
                F.lit(None).cast("int").alias("_prev_month"),
                F.lit(None).cast("boolean").alias("_prev_in"),
            )
        changed = candidates.where(F.col("_prev_ts").isNull() | (F.col("ingest_ts") > F.col("_prev_ts")))
        changed.write.mode("overwrite").parquet(f"{staging}/changed")
        changed = spark.read.parquet(f"{staging}/changed")
        if changed.limit(1).count() == 0:
            return

        raw_changed = changed.select(*batch.columns)
        cleaned = clean_latest_sales(raw_changed)
        new_rows = enrich_sales(
            cleaned,
            self.dims["customers"],
            self.dims["products"],
            self.dims["stores"],
            self.dims["regions"],
            self.dims["promotions"],
            cluster_by=PARTITIONS,
        )
        old_months = changed.where(F.coalesce(F.col("_prev_in"), F.lit(False))).select(
            F.col("_prev_year").alias("year"), F.col("_prev_month").alias("month")
        )
        filled, left = _months(cleaned), _months(old_months)
        months = filled | left

        rebuilt = new_rows
        if table_exists(spark, self.silver) and months:
            kept = (
                spark.read.parquet(self.silver)
                .where(_month_filter(months))
                .join(changed.select("sale_id"), "sale_id", "left_anti")
                .select(*ENRICHED_COLUMNS)
            )
            if left - filled:
                filled |= _months(kept.where(_month_filter(left - filled)))
            rebuilt = kept.hint("rebalance", *PARTITIONS).unionByName(new_rows)
        _replace_partitions(rebuilt, self.silver, *PARTITIONS)
        for year, month in months - filled:
            # The month lost its last sale: replace its folder with an empty file.
            spark.createDataFrame([], new_rows.drop(*PARTITIONS).schema).write.mode("overwrite").parquet(
                _partition_dir(self.silver, year, month)
            )

        entries = changed.select(
            "sale_id",
            "ingest_ts",
            F.year("sale_date").alias("year"),
            F.month("sale_date").alias("month"),
            F.coalesce(is_clean_sale(), F.lit(False)).alias("in_silver"),
            self._bucket().alias("bucket"),
        )
        if has_registry:
            previous = (
                spark.read.parquet(self.registry)
                .where(F.col("bucket").isin(touched))
                .join(entries.select("sale_id"), "sale_id", "left_anti")
            )
            entries = previous.unionByName(entries)
        _replace_partitions(entries.hint("rebalance", "bucket"), self.registry, "bucket")


def start_silver_sales_upsert(
    sales: DataFrame,
    dims: Mapping[str, DataFrame],
    base: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    buckets: int = 64,
):
    """Run the merge for every landed micro-batch; progress is kept in ``checkpoint``."""
    writer = sales.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        SilverSalesUpsert(dims, base, buckets)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval or "1 minute"
    )
    return writer.start()


def read_silver(spark: SparkSession, base: str) -> DataFrame:
    """The current silver sales table of an upsert base folder, columns in their declared order."""
    return spark.read.parquet(f"{base.rstrip('/')}/sales").select(*ENRICHED_COLUMNS)
