"""Approximate aggregates and sampling for dashboards over the full history.

* distinct customers per month: HyperLogLog++ (``approx_count_distinct``),
  merged map-side, a few kilobytes per group;
* order-value quantiles: Greenwald-Khanna summaries (``percentile_approx``)
  with a rank error of 1/accuracy;
* top products by units: a weighted Misra-Gries summary of ``capacity``
  counters per partition, merged across partitions; every estimate is an
  under-count by at most N / (capacity + 1);
* a stratified Bernoulli sample decided by a seeded hash of each row's key,
  so the same seed gives the same sample under any partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_monthly_customers(clean_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per year and month (dated sales only)."""
    return (
        clean_sales.where(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
    )


def approx_order_value_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of final_amount per product category."""
    q = F.percentile_approx(F.col("final_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        silver.where(F.col("final_amount").isNotNull())
        .groupBy("product_category")
        .agg(q.alias("q"))
        .select(
            "product_category",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


_SUMMARY = T.StructType(
    [T.StructField("item", T.LongType()), T.StructField("weight", T.LongType())]
)


def _reduce_counters(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: keep at most ``capacity`` counters, lowering all by the next largest."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _partition_summary(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf.groupby("item")["weight"].sum()
            counts = counts.add(batch, fill_value=0).astype("int64")
            counts = _reduce_counters(counts, capacity)
        yield pd.DataFrame({"item": counts.index.astype("int64"), "weight": counts.values.astype("int64")})

    return summarize


def heavy_hitters(df: DataFrame, item: str, weight: str, k: int, capacity: int = 2000) -> DataFrame:
    """The k items with the largest estimated total weight, from mergeable Misra-Gries summaries.

    Each partition keeps at most ``capacity`` counters (pandas inside the
    task); the summaries are merged by summing counters per item, which keeps
    the error bound of N / (capacity + 1).
    """
    rows = df.where(F.col(item).isNotNull() & F.col(weight).isNotNull()).select(
        F.col(item).cast("bigint").alias("item"), F.col(weight).cast("bigint").alias("weight")
    )
    summaries = rows.mapInPandas(_partition_summary(capacity), _SUMMARY)
    merged = summaries.groupBy("item").agg(F.sum("weight").alias("weight"))
    return merged.orderBy(F.desc("weight"), F.asc("item")).limit(k)


def approx_top_products(clean_sales: DataFrame, k: int = 20, capacity: int = 2000) -> DataFrame:
    """Approximate top-k products by units sold."""
    return heavy_hitters(clean_sales, "product_id", "quantity", k, capacity).select(
        F.col("item").alias("product_id"), F.col("weight").cast("bigint").alias("est_units")
    )


def stratified_sample(
    df: DataFrame, key_cols: list[str], fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of ``key_cols``.

    The decision is a pure function of the row's key and the seed, so every
    stratum (here every region) is sampled at the same rate and reruns
    reproduce the sample exactly.
    """
    bits = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    uniform = (bits.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return df.where(uniform < F.lit(fraction))


def stratified_sales_sample(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible per-region Bernoulli sample of silver sales."""
    keyed = silver.select("sale_id", "promo_name", "region_name", "final_amount")
    return stratified_sample(keyed, ["sale_id", "promo_name", "region_name"], fraction, seed)
