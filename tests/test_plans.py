"""Physical plans: small dimensions are broadcast, no Cartesian products, no Python in the core paths,
and scans read only the columns and rows a query needs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import enrich
from salesmart.plans import queries
from tests.conftest import sf_dir

ROOT = sf_dir("sf0.01")

CORE = [
    "clean_sales", "enrich_sales", "monthly_summary", "product_summary", "segment_summary", "store_summary",
    "payment_summary", "top_regions", "top_products", "monthly_trend", "segment_performance", "top_stores",
    "payment_breakdown_fanout", "payment_breakdown", "running_revenue", "top_category_per_region",
    "quality_report", "orphan_key_report", "sales_quarantine", "clean_flat_sales", "daily_store_sales",
    "customer_rfm", "top_customers_per_region", "co_purchased_pairs", "category_region_rollup",
    "monthly_growth", "net_revenue_monthly", "return_refund_audit", "segment_payment_pivot",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_cartesian_product_or_python(spark, name):
    df = getattr(queries, name)(spark, ROOT)
    df.collect()
    plan = plan_of(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plan has {bad}"


def test_small_dimensions_are_broadcast(spark):
    plan = queries.enrich_sales(spark, ROOT)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 4


def test_dimension_over_budget_is_shuffled(spark):
    from salesmart.operators import cleaning, enrich
    from salesmart.sources.tables import read_table

    sales = cleaning.clean_sales(read_table(spark, ROOT, "sales_transactions"))
    customers = cleaning.clean_customers(read_table(spark, ROOT, "customers"))
    joined = enrich.lookup_join(sales, customers, "customer_id", budget=1024)
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" not in plan


def test_scans_prune_columns_and_push_filters(spark):
    nulls = queries.null_counts(spark, ROOT)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sale_id:bigint,customer_id:bigint,product_id:bigint,final_amount:decimal(18,2)>" in nulls
    late = queries.late_sales_report(spark, ROOT)._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in late.split("\n") if "PushedFilters" in line]
    assert pushed and "IsNotNull(sale_date)" in pushed[0]


def test_rank_filters_use_partial_group_limits(spark):
    plan = queries.top_customers_per_region(spark, ROOT)
    plan.collect()
    assert "WindowGroupLimit" in plan_of(plan)


def test_dedup_prunes_columns_and_limits_before_the_shuffle(spark):
    df = queries.customer_return_rate(spark, ROOT)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sale_id:bigint,customer_id:bigint,sale_status:string,ingest_ts:timestamp>" in plan
    df.collect()
    executed = plan_of(df)
    assert "WindowGroupLimit" in executed and "Partial" in executed


def test_broadcast_budget_parsing(spark):
    from salesmart.operators.enrich import broadcast_budget

    original = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for value, expected in (("10485760", 10485760), ("10MB", 10 * 1024**2), ("1g", 1024**3), ("-1", -1)):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", value)
            assert broadcast_budget(spark) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original)


def test_long_texts_count_towards_the_broadcast_budget(spark):
    # Made-up dimension: few rows, but long texts.
    dim = spark.range(10).withColumn("note", F.repeat(F.lit("x"), 1000))
    fact = spark.range(100)
    assert "BroadcastHashJoin" in plan_of(enrich.lookup_join(fact, dim, "id", budget=20_000))
    assert "BroadcastHashJoin" not in plan_of(enrich.lookup_join(fact, dim, "id", budget=5_000))
