"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from salesmart.operators import approx
from salesmart.plans import queries
from tests.conftest import sf_dir

ROOT = sf_dir("sf0.01")


def test_monthly_distinct_customers_within_five_percent(spark):
    clean = queries.clean_sales(spark, ROOT)
    exact = {
        (r["y"], r["m"]): r["n"]
        for r in clean.where(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").alias("y"), F.month("sale_date").alias("m"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    got = {(r["year"], r["month"]): r["approx_customers"] for r in approx.approx_monthly_customers(clean).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def _exact_quantile(values, q):
    values = sorted(values)
    return values[max(0, math.ceil(q * len(values)) - 1)]


def test_order_value_quantiles_within_rank_error(spark):
    silver = queries.enrich_sales(spark, ROOT)
    groups = {}
    for r in silver.where(F.col("final_amount").isNotNull()).select("product_category", "final_amount").collect():
        groups.setdefault(r[0], []).append(float(r[1]))
    got = {r["product_category"]: r for r in approx.approx_order_value_quantiles(silver).collect()}
    assert set(got) == set(groups)
    for cat, values in groups.items():
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = _exact_quantile(values, max(q - 0.01, 0))
            hi = _exact_quantile(values, min(q + 0.01, 1))
            assert lo <= got[cat][col] <= hi


def test_top_products_within_error_bounds(spark):
    clean = queries.clean_sales(spark, ROOT).where(F.col("quantity").isNotNull())
    exact = {r[0]: r[1] for r in clean.groupBy("product_id").agg(F.sum("quantity")).collect() if r[0] is not None}
    n = sum(exact.values())
    got = {r["product_id"]: r["est_units"] for r in approx.approx_top_products(clean).collect()}
    assert 0 < len(got) <= 20
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    for pid, total in exact.items():
        if total > twentieth + 0.002 * n:
            assert pid in got


def test_heavy_hitters_small_capacity_keeps_error_bound(spark):
    # Made-up weights: one dominant item and a long tail, summarised with few counters.
    rows = [(1, 500)] + [(i, 1) for i in range(2, 400)] + [(2, 50)]
    df = spark.createDataFrame(rows, "item long, w long").repartition(4)
    n = sum(w for _, w in rows)
    top = {r["item"]: r["weight"] for r in approx.heavy_hitters(df, "item", "w", 2, capacity=20).collect()}
    assert abs(top[1] - 500) <= n / 21 and abs(top[2] - 51) <= n / 21


def test_stratified_sample_is_reproducible_and_near_rate(spark):
    silver = queries.enrich_sales(spark, ROOT)
    a = approx.stratified_sales_sample(silver, seed=7)
    b = approx.stratified_sales_sample(silver.repartition(5), seed=7)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb
    sizes = {r[0]: r[1] for r in silver.groupBy("region_name").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("region_name").count().collect()}
    for region, n in sizes.items():
        assert abs(kept.get(region, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
