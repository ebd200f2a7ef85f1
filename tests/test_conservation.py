"""Conservation: summaries add back up to the silver table they came from."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.operators import cleaning, enrich, marts, reports
from salesmart.operators.dedup import smallest_by_other_columns
from salesmart.plans import queries
from salesmart.sources.tables import read_tables
from tests.conftest import rows_of_spark, sf_dir

ROOT = sf_dir("sf0.01")


def _total(df, col):
    return Decimal(str(round(df.agg(F.sum(F.col(col).cast("decimal(38,2)"))).first()[0], 2)))


def test_gold_tables_sum_to_silver_revenue(spark):
    silver = queries.enrich_sales(spark, ROOT)
    revenue = silver.agg(F.sum("final_amount")).first()[0]
    assert _total(marts.monthly_summary(silver), "total_sales") == revenue
    assert _total(marts.product_summary(silver), "total_revenue") == revenue
    assert _total(marts.segment_summary(silver), "total_sales") == revenue
    assert _total(marts.store_summary(silver), "total_sales") == revenue
    assert _total(marts.payment_summary(silver), "total_sales") == revenue
    orders = silver.count()
    assert marts.monthly_summary(silver).agg(F.sum("total_orders")).first()[0] == orders


def test_running_total_ends_at_silver_revenue(spark):
    silver = queries.enrich_sales(spark, ROOT)
    revenue = float(silver.agg(F.sum("final_amount")).first()[0])
    rows = reports.running_revenue(marts.monthly_summary(silver)).collect()
    assert abs(rows[-1]["running_total"] - revenue) < 1e-6


def test_enrichment_keeps_every_sale_when_dimension_keys_are_unique(spark):
    raw = read_tables(spark, ROOT, ("sales_transactions", "customers", "products", "stores", "regions", "promotions"))
    sales = cleaning.clean_sales(raw["sales_transactions"])
    unique_promos = cleaning.clean_promotions(smallest_by_other_columns(raw["promotions"], "promo_id"))
    silver = enrich.enrich_sales(
        sales,
        cleaning.clean_customers(raw["customers"]),
        cleaning.clean_products(raw["products"]),
        cleaning.clean_stores(raw["stores"]),
        cleaning.clean_regions(raw["regions"]),
        unique_promos,
    )
    assert silver.count() == sales.count()
    assert silver.select("sale_id").distinct().count() == sales.count()


def test_rerun_gives_the_same_rows(spark):
    assert rows_of_spark(queries.monthly_summary(spark, ROOT)) == rows_of_spark(queries.monthly_summary(spark, ROOT))
