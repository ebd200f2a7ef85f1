"""Batch jobs: bronze to silver, silver to gold, gold to reports, and the flat-feed job.

Each job reads its inputs, writes every output table with ``overwrite`` (so
a rerun on the same input leaves the same tables) and returns one row per
table written with the row count read back from storage.  Quality findings
are stored, not raised; only the flat-feed invariant check stops its job.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import analytics, cleaning, enrich, flat_feed, marts, quality, reports
from salesmart.schemas import STAR_TABLES
from salesmart.sources.sinks import (
    read_partitioned_parquet,
    write_csv,
    write_parquet,
    write_partitioned_parquet,
)
from salesmart.sources.tables import csv_reader, read_table, read_tables

log = logging.getLogger(__name__)

GOLD_TABLES = ("monthly_summary", "product_summary", "segment_summary", "store_summary", "payment_summary")
REPORTS = (
    "top_regions",
    "top_products",
    "monthly_trend",
    "segment_performance",
    "top_stores",
    "payment_breakdown_fanout",
    "payment_breakdown",
    "running_revenue",
    "top_category_per_region",
)


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _counts(spark: SparkSession, written: Mapping[str, str], fmt: str = "parquet") -> DataFrame:
    """Row counts of tables as stored, read back from their paths."""
    frames = []
    for name, path in written.items():
        df = csv_reader(spark).csv(path) if fmt == "csv" else spark.read.parquet(path)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def _materialize(df: DataFrame) -> DataFrame:
    """Run the count jobs now, so the returned frame does not depend on later overwrites."""
    rows = df.collect()
    return df.sparkSession.createDataFrame(rows, df.schema)


def quarantine_sales(spark: SparkSession, raw_sales: DataFrame, path: str) -> DataFrame:
    """Write every sales version cleaning drops, with its reason, to a quarantine table; read it back."""
    write_parquet(analytics.sales_quarantine(raw_sales), path)
    return spark.read.parquet(path)


def bronze_to_silver(spark: SparkSession, src: str, dst: str, fmt: str = "parquet") -> DataFrame:
    """Raw star tables to the silver layer.

    Checks every raw table (stored as ``_quality/quality_report``), keeps the
    sales versions cleaning drops (``_quarantine/sales``), writes enriched
    sales partitioned by year and month and six cleaned side tables.
    Promotions are joined but not written.  ``fmt`` is the bronze format
    (``parquet`` or ``csv``).
    """
    raw = read_tables(spark, src, STAR_TABLES, fmt)
    write_parquet(quality.quality_report(raw), _path(dst, "_quality/quality_report"))
    quarantine_sales(spark, raw["sales_transactions"], _path(dst, "_quarantine/sales"))

    sales = enrich.enrich_raw(raw, cluster_by=("year", "month"))
    write_partitioned_parquet(sales, _path(dst, "sales"), clustered=True)
    side = {
        "customers": cleaning.clean_customers(raw["customers"]),
        "products": cleaning.clean_products(raw["products"]),
        "stores": cleaning.clean_stores(raw["stores"]),
        "regions": cleaning.clean_regions(raw["regions"]),
        "returns": cleaning.clean_returns(raw["sale_returns"]),
        "date_dim": raw["date_dim"],
    }
    for name, df in side.items():
        write_parquet(df, _path(dst, name))
    written = {name: _path(dst, name) for name in ("sales", *side)}
    return _materialize(_counts(spark, written))


def bronze_to_silver_curated(spark: SparkSession, src: str, dst: str, fmt: str = "parquet") -> DataFrame:
    """The curated variant: strict checks, curated cleaning and the 32-column sales table.

    Regions, promotions and the calendar are passed through unchanged.
    """
    raw = read_tables(spark, src, STAR_TABLES, fmt)
    write_parquet(quality.quality_report_strict(raw), _path(dst, "_quality/quality_report_strict"))

    sales = enrich.enrich_raw_curated(raw)
    write_partitioned_parquet(sales, _path(dst, "sales"))
    side = {
        "customers": cleaning.clean_customers_curated(raw["customers"]),
        "products": cleaning.clean_products_curated(raw["products"]),
        "stores": cleaning.clean_stores_plain(raw["stores"]),
        "returns": cleaning.clean_returns(raw["sale_returns"]),
        "regions": raw["regions"],
        "promotions": raw["promotions"],
        "date_dim": raw["date_dim"],
    }
    for name, df in side.items():
        write_parquet(df, _path(dst, name))
    written = {name: _path(dst, name) for name in ("sales", *side)}
    return _materialize(_counts(spark, written))


def gold_tables(silver_sales: DataFrame, stored: bool = False) -> dict[str, DataFrame]:
    return {
        "monthly_summary": marts.monthly_summary(silver_sales, stored),
        "product_summary": marts.product_summary(silver_sales, stored),
        "segment_summary": marts.segment_summary(silver_sales, stored),
        "store_summary": marts.store_summary(silver_sales, stored),
        "payment_summary": marts.payment_summary(silver_sales),
    }


def silver_to_gold(spark: SparkSession, silver: str, gold: str) -> DataFrame:
    """Read stored silver sales (partition columns restored) and write the five gold tables."""
    sales = read_partitioned_parquet(spark, _path(silver, "sales"))
    for name, df in gold_tables(sales, stored=True).items():
        write_parquet(df, _path(gold, name))
    return _materialize(_counts(spark, {name: _path(gold, name) for name in GOLD_TABLES}))


def register_views(spark: SparkSession, silver: str, gold: str) -> dict[str, DataFrame]:
    """Make silver sales and the gold tables queryable by name in SQL."""
    tables = {"sales": read_partitioned_parquet(spark, _path(silver, "sales"))}
    tables.update({name: spark.read.parquet(_path(gold, name)) for name in GOLD_TABLES})
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def build_reports(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The nine reports from registered silver sales and stored gold tables."""
    sales = tables["sales"]
    return {
        "top_regions": reports.top_regions(tables["monthly_summary"]),
        "top_products": reports.top_products(tables["product_summary"]),
        "monthly_trend": reports.monthly_trend(tables["monthly_summary"]),
        "segment_performance": reports.segment_performance(tables["segment_summary"]),
        "top_stores": reports.top_stores(tables["store_summary"]),
        "payment_breakdown_fanout": reports.payment_breakdown_fanout(tables["segment_summary"], sales),
        "payment_breakdown": reports.payment_breakdown(sales),
        "running_revenue": reports.running_revenue(tables["monthly_summary"]),
        "top_category_per_region": reports.top_category_per_region(sales),
    }


def gold_reports(spark: SparkSession, silver: str, gold: str, out: str) -> DataFrame:
    """Register silver and gold under their names, build each report and store it."""
    tables = register_views(spark, silver, gold)
    for name, df in build_reports(tables).items():
        write_parquet(df, _path(out, name))
    return _materialize(_counts(spark, {name: _path(out, name) for name in REPORTS}))


def end_to_end_refresh(spark: SparkSession, src: str, dst: str, fmt: str = "parquet") -> DataFrame:
    """Raw tables to silver, gold and reports in one run; a failing stage stops the run.

    Stages run in order and each writes only its own layer, so when a stage
    raises, the later layers keep their previous contents.
    """
    silver, gold, out = _path(dst, "silver"), _path(dst, "gold"), _path(dst, "reports")
    stages = [
        ("silver", lambda: bronze_to_silver(spark, src, silver, fmt)),
        ("gold", lambda: silver_to_gold(spark, silver, gold)),
        ("report", lambda: gold_reports(spark, silver, gold, out)),
    ]
    results = []
    for layer, run in stages:
        counts = run()
        results.append(counts.select(F.lit(layer).alias("layer"), "table_name", "row_count"))
    return reduce(lambda a, b: a.unionByName(b), results)


def flat_sales_etl(spark: SparkSession, feed: DataFrame, dst: str) -> DataFrame:
    """The flat-feed job on an already read feed (text columns, e.g. from ``read_flat_feed_csv``).

    Missing-value tokens become nulls, the rows are cleaned, the invariants
    are checked before anything is written (a violation raises), then the
    clean rows go out as headered CSV and as Parquet and the region summary
    as headered CSV.  The cleaning funnel is logged.
    """
    scanned = flat_feed.scan_flat_feed(feed)
    clean = flat_feed.clean_flat_sales(scanned)
    check = quality.assert_invariants(
        clean,
        [F.col("region").isNotNull(), F.col("amount").isNotNull(), F.col("amount") > 0],
        "flat sales",
    ).first()
    log.info("flat feed invariants: %s", check.asDict())
    funnel = flat_feed.cleaning_funnel(scanned).first()
    log.info("flat feed cleaning funnel: %s", funnel.asDict())

    written = {
        "clean_csv": _path(dst, "clean_csv"),
        "clean_parquet": _path(dst, "clean_parquet"),
        "region_summary_csv": _path(dst, "region_summary_csv"),
    }
    write_csv(clean, written["clean_csv"])
    write_parquet(clean, written["clean_parquet"])
    write_csv(flat_feed.flat_region_summary(clean), written["region_summary_csv"])
    counts = _counts(spark, {"clean_csv": written["clean_csv"]}, "csv").unionByName(
        _counts(spark, {"clean_parquet": written["clean_parquet"]})
    ).unionByName(_counts(spark, {"region_summary_csv": written["region_summary_csv"]}, "csv"))
    return _materialize(counts)


def silver_partition_layout(spark: SparkSession, silver_sales: DataFrame, path: str) -> DataFrame:
    """Write silver sales partitioned by year and month, read back, count rows per partition."""
    write_partitioned_parquet(silver_sales, path)
    back = read_partitioned_parquet(spark, path)
    return _materialize(back.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count")))


def read_flat_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_sales_feed")


def flat_feed_repair(spark: SparkSession, scanned: DataFrame, regions: DataFrame, base: str) -> DataFrame:
    """Repair the scanned feed, store accepted rows and quarantined ones as two tables, and return both.

    One write fills ``<base>/table=accepted`` and ``<base>/table=quarantine``.
    """
    rows = flat_feed.repair_flat_feed(scanned, regions)
    table = F.when(F.col("outcome") == "accepted", "accepted").otherwise("quarantine")
    rows.withColumn("table", table).write.mode("overwrite").partitionBy("table").parquet(base)
    return spark.read.schema(rows.schema).parquet(base).select(rows.columns)
