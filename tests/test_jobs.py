"""Batch jobs write their tables, reruns leave the same tables, and stored rows equal the queries."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from salesmart.operators import analytics
from salesmart.plans import jobs, queries
from salesmart.sources.sinks import read_partitioned_parquet
from tests.conftest import rows_of_spark, sf_dir, shuffled_bytes

ROOT = sf_dir("sf0.01")


def test_bronze_to_silver_is_idempotent_and_partitioned(spark):
    dst = tempfile.mkdtemp(prefix="silver-")
    first = rows_of_spark(jobs.bronze_to_silver(spark, ROOT, dst))
    stored_first = rows_of_spark(read_partitioned_parquet(spark, f"{dst}/sales"))
    second = rows_of_spark(jobs.bronze_to_silver(spark, ROOT, dst))
    stored_second = rows_of_spark(read_partitioned_parquet(spark, f"{dst}/sales"))
    assert first == second and stored_first == stored_second
    assert any(name.startswith("year=") for name in os.listdir(f"{dst}/sales"))
    silver = read_partitioned_parquet(spark, f"{dst}/sales")
    assert silver.columns[-2:] == ["year", "month"]
    query = queries.enrich_sales(spark, ROOT)
    assert rows_of_spark(silver.select(*query.columns)) == rows_of_spark(query)
    assert spark.read.parquet(f"{dst}/_quarantine/sales").count() > 0


def test_silver_to_gold_and_reports_read_stored_tables(spark):
    base = tempfile.mkdtemp(prefix="layers-")
    jobs.bronze_to_silver(spark, ROOT, f"{base}/silver")
    gold = {r["table_name"]: r["row_count"] for r in jobs.silver_to_gold(spark, f"{base}/silver", f"{base}/gold").collect()}
    assert set(gold) == set(jobs.GOLD_TABLES)
    stored = spark.read.parquet(f"{base}/gold/monthly_summary")
    assert rows_of_spark(stored) == rows_of_spark(queries.monthly_summary(spark, ROOT))
    reports = {r["table_name"] for r in jobs.gold_reports(spark, f"{base}/silver", f"{base}/gold", f"{base}/reports").collect()}
    assert reports == set(jobs.REPORTS)
    assert spark.sql("SELECT count(*) FROM monthly_summary").first()[0] == gold["monthly_summary"]


def test_gold_tables_count_customers_without_shuffling_sums_or_names(spark):
    path = tempfile.mkdtemp(prefix="sales-")
    sales = spark.range(4000).select(
        F.when(F.col("id") > 0, F.col("id") % 1500).alias("customer_id"),
        (F.col("id") % 2).alias("product_id"),
        F.repeat(F.lit("x"), 1000).alias("product_name"),
        F.when(F.col("id") % 4 < 2, "a").alias("product_category"),
        F.when(F.col("id") % 4 >= 2, "a").alias("sub_category"),
        F.lit(None).cast("string").alias("brand"),
        F.lit(1).alias("quantity"),
        F.lit(2).cast("decimal(18,2)").alias("final_amount"),
        F.lit(1).cast("decimal(18,2)").alias("profit"),
    )
    sales.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    table = jobs.marts.product_summary(stored, stored=True)
    rows = rows_of_spark(table)
    assert rows == rows_of_spark(jobs.marts.product_summary(stored))
    want = {}
    for i in range(1, 4000):
        want.setdefault((i % 2, i % 4 < 2), set()).add(i % 1500)
    got = {(r.product_id, r.product_category is not None): r.unique_customers for r in table.collect()}
    assert got == {group: len(customers) for group, customers in want.items()}
    assert 0 < shuffled_bytes(table) < 1_000_000  # a name for each group and customer takes 3 MB


def test_quarantine_shuffles_the_broken_rule_instead_of_the_values(spark):
    raw = spark.range(3000).select(
        (F.col("id") % 2000).alias("sale_id"),
        F.timestamp_seconds(F.col("id")).alias("ingest_ts"),
        F.lit(1).alias("customer_id"),
        F.when(F.col("id") != 1500, 1).alias("product_id"),
        F.lit(1).cast("decimal(18,2)").alias("final_amount"),
        F.when(F.col("id") % 2 == 0, "Completed").otherwise(F.repeat(F.lit("x"), 1000)).alias("sale_status"),
    )
    dropped = analytics.sales_quarantine(raw)
    got = {(r.sale_id, r.ingest_ts.timestamp()): r.reason for r in dropped.collect()}
    want = {(i % 2000, i): "superseded" if i < 1000 else "missing_key" if i == 1500 else "not_completed" for i in range(3000) if i < 1000 or i == 1500 or i % 2}
    assert got == want
    assert 0 < shuffled_bytes(dropped) < 500_000  # the values take 1.5 MB


def test_flat_sales_etl_writes_headered_csv_and_parquet(spark):
    dst = tempfile.mkdtemp(prefix="flat-")
    counts = {r["table_name"]: r["row_count"] for r in jobs.flat_sales_etl(spark, jobs.read_flat_feed(spark, ROOT), dst).collect()}
    clean = queries.clean_flat_sales(spark, ROOT).count()
    assert counts["clean_csv"] == counts["clean_parquet"] == clean
    header = spark.read.text(f"{dst}/clean_csv").first()[0]
    assert header.startswith("sale_id,region,amount")


def test_flat_sales_etl_writes_nothing_when_cleaning_fails(spark):
    dst = os.path.join(tempfile.mkdtemp(prefix="flat-"), "out")
    odd = jobs.read_flat_feed(spark, sf_dir("odd"))
    try:
        jobs.flat_sales_etl(spark, odd, dst)
    except Exception:
        pass
    assert not os.path.exists(dst)


def test_refresh_stops_at_failing_stage_and_keeps_later_layers(spark):
    base = tempfile.mkdtemp(prefix="refresh-")
    first = {(r["layer"], r["table_name"]): r["row_count"] for r in jobs.end_to_end_refresh(spark, ROOT, base).collect()}
    assert {layer for layer, _ in first} == {"silver", "gold", "report"}
    gold_before = rows_of_spark(spark.read.parquet(f"{base}/gold/monthly_summary"))
    missing_input = os.path.join(tempfile.mkdtemp(prefix="empty-"), "nothing-here")
    try:
        jobs.end_to_end_refresh(spark, missing_input, base)
        raised = False
    except Exception:
        raised = True
    assert raised
    assert rows_of_spark(spark.read.parquet(f"{base}/gold/monthly_summary")) == gold_before
    again = {(r["layer"], r["table_name"]): r["row_count"] for r in jobs.end_to_end_refresh(spark, ROOT, base).collect()}
    assert again == first


def test_csv_bronze_gives_the_same_silver(spark):
    from salesmart.schemas import STAR_TABLES
    from salesmart.sources import read_table, write_csv

    small = sf_dir("sf0.001")
    bronze = tempfile.mkdtemp(prefix="bronze-csv-")
    for name in STAR_TABLES:
        write_csv(read_table(spark, small, name), os.path.join(bronze, name))
    from_csv = rows_of_spark(jobs.bronze_to_silver(spark, bronze, tempfile.mkdtemp(prefix="s-"), fmt="csv"))
    from_parquet = rows_of_spark(jobs.bronze_to_silver(spark, small, tempfile.mkdtemp(prefix="s-")))
    assert from_csv == from_parquet
