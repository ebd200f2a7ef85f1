"""Distinct buying customers of any period, from one stored summary per sale day.

A summary is a HyperLogLog sketch of at most 64 KB.  Sketches of several days
merge into that of all of them, so a customer who buys on many days counts once
and no sale is read again.  The standard error is about 0.4%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.dedup import latest_version
from salesmart.sources.sinks import table_exists
from salesmart.streaming.sinks import write_upsert_batch

PRECISION = 16  # 2^16 registers


def daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The current summary of each sale day: sale_date and customers (a sketch)."""
    return latest_version(spark.read.parquet(path), "sale_date", "batch_id").select("sale_date", "customers")


def store_daily_summaries(clean_sales: DataFrame, path: str, batch_id: int = 0, whole_days: bool = False) -> None:
    """Bring the summaries of the days in ``clean_sales`` up to date; other days are left alone.

    New sales are merged into their day's summary.  A sketch cannot forget a
    customer, so after sales were cancelled pass all sales of the days concerned
    with ``whole_days``, which replaces their summaries.  Batches count upwards;
    repeating the latest one changes nothing.
    """
    spark = clean_sales.sparkSession
    new = clean_sales.where("sale_date is not null").groupBy("sale_date").agg(F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("customers"))
    if not whole_days and table_exists(spark, path):
        earlier = latest_version(spark.read.parquet(path).where(F.col("batch_id") < batch_id), "sale_date", "batch_id")
        earlier = earlier.select("sale_date", F.col("customers").alias("before"))
        merged = F.coalesce(F.hll_union("customers", "before"), F.col("customers"))
        new = new.join(earlier, "sale_date", "left").select("sale_date", merged.alias("customers"))
    write_upsert_batch(new, batch_id, path)


def distinct_customers(summaries: DataFrame, first: dt.date, last: dt.date) -> float:
    """Estimated distinct customers from ``first`` to ``last``, both included."""
    merged = summaries.where(F.col("sale_date").between(first, last)).agg(F.hll_union_agg("customers").alias("all"))
    return float(merged.select(F.hll_sketch_estimate("all")).first()[0] or 0)


def distinct_customers_by_months(summaries: DataFrame) -> DataFrame:
    """Estimated distinct customers from each month with sales to each later one, itself included.

    The sketches of each month are merged once, then added one month at a time
    to those of every first month.
    """
    months = summaries.groupBy(F.trunc("sale_date", "month").alias("to_month")).agg(F.hll_union_agg("customers").alias("customers"))
    earliest = months.select(F.min("to_month")).scalar()
    spans = months.withColumn("from_month", F.explode(F.sequence(earliest, F.col("to_month"), F.expr("interval 1 month"))))
    first = Window.partitionBy("from_month")
    upto = first.orderBy("to_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("start", F.min("to_month").over(first))
        .where("from_month = start")
        .withColumn("merged", F.hll_union_agg("customers").over(upto))
        .select("from_month", "to_month", F.hll_sketch_estimate("merged").cast("double").alias("approx_customers"))
    )
