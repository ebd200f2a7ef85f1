"""Hand-computed cases for the rules the cleaners, marts and reports must keep.

All rows here are small inputs built by the tests themselves.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.columns import amount_band, full_name, mean_money, quarter_label
from salesmart.operators import analytics, calendar, cleaning, enrich, flat_feed, marts, quality, reports
from salesmart.sources.tables import read_tables
from tests.conftest import sf_dir

D = Decimal
TS = dt.datetime


def sale(sale_id, status="Completed", final="100.00", tax="10.00", disc="5.00", date=dt.date(2024, 1, 15),
         ingest=TS(2024, 1, 16, 10), customer=1, product=10, store=100, promo=None, pay="Card",
         price="50.00", qty=2):
    return (sale_id, customer, product, store, promo, qty, D(price) if price is not None else None,
            D(disc) if disc is not None else None, D(tax) if tax is not None else None,
            D(final) if final is not None else None, date, pay, status, ingest)


def sales_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SALES_TRANSACTIONS)


def test_quarter_labels_null_month_is_q4(spark):
    df = spark.createDataFrame([(1,), (3,), (4,), (9,), (10,), (None,)], "m int")
    got = [r[0] for r in df.select(quarter_label("m")).collect()]
    assert got == ["Q1", "Q1", "Q2", "Q3", "Q4", "Q4"]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana", "Lee"), ("Bo", None)], "first_name string, last_name string")
    assert [r[0] for r in df.select(full_name()).collect()] == ["Ana Lee", None]


def test_mean_rounds_half_up(spark):
    df = spark.createDataFrame([(D("1.00"),), (D("1.01"),)], "x decimal(18,2)")
    assert df.agg(mean_money("x")).first()[0] == D("1.01")


def test_amount_band_edges(spark):
    df = spark.createDataFrame([(D("19999.99"),), (D("20000"),), (D("50000"),), (D("50000.01"),)], "a decimal(24,6)")
    assert [r[0] for r in df.select(amount_band("a")).collect()] == ["Low", "Medium", "Medium", "High"]


def test_latest_version_wins_before_filters(spark):
    rows = [
        sale(1, "Completed", ingest=TS(2024, 1, 16)),
        sale(1, "Cancelled", ingest=TS(2024, 1, 20)),  # newer version cancels the sale
        sale(2, "Cancelled", ingest=TS(2024, 1, 16)),
        sale(2, "Completed", ingest=TS(2024, 1, 21)),
        sale(3, "completed"),  # case counts
        sale(4, final="0.00"),
        sale(5, customer=None),
        sale(6, date=None),
        sale(6, date=None),  # exact re-delivery
    ]
    out = {r["sale_id"]: r for r in cleaning.clean_sales(sales_df(spark, rows)).collect()}
    assert sorted(out) == [2, 6]
    assert out[6]["quarter"] == "Q4" and out[6]["year"] is None and out[6]["month"] is None
    assert out[2]["profit"] == D("90.00")


def test_curated_profit_is_also_net_of_discount(spark):
    out = cleaning.clean_sales_curated(sales_df(spark, [sale(1)])).first()
    assert out["profit"] == D("85.00") and out["unit_price"] == D("50.00")


def test_key_dedup_survivor_is_smallest_with_nulls_last(spark):
    rows = [(1, None, "A", "x", "b", D("5"), D("1")), (1, "Widget", "B", "x", "b", D("5"), D("1")),
            (1, "Widget", "A", "x", "b", D("5"), D("1"))]
    df = spark.createDataFrame(rows, schemas.PRODUCTS)
    for parts in (1, 3):
        got = cleaning.clean_products(df.repartition(parts)).first()
        assert (got["product_name"], got["product_category"]) == ("Widget", "A")


def test_inactive_customer_sales_fall_in_null_region(spark):
    sales = cleaning.clean_sales(sales_df(spark, [sale(1, customer=1), sale(2, customer=2)]))
    cust = spark.createDataFrame(
        [(1, "A", "B", "a@x", "1", "F", 30, "C", "S", 1, "Premium", None, "Y", TS(2024, 1, 1)),
         (2, "C", "D", "c@x", "2", "M", 40, "C", "S", 1, "Premium", None, "N", TS(2024, 1, 1))],
        schemas.CUSTOMERS,
    )
    regions = spark.createDataFrame([(1, "North", "X", "Z1")], schemas.REGIONS)
    products = spark.createDataFrame([(10, "P", "Cat", "Sub", "Br", D("50"), D("20"))], schemas.PRODUCTS)
    stores = spark.createDataFrame([(100, "Web", None, None, None, "Online", None)], schemas.STORES)
    promos = spark.createDataFrame([], schemas.PROMOTIONS)
    silver = enrich.enrich_sales(
        sales, cleaning.clean_customers(cust), cleaning.clean_products(products),
        cleaning.clean_stores(stores), cleaning.clean_regions(regions), cleaning.clean_promotions(promos),
    )
    by_sale = {r["sale_id"]: r for r in silver.collect()}
    assert by_sale[1]["region_name"] == "North" and by_sale[2]["region_name"] is None
    assert len(silver.columns) == 47
    monthly = {r["region_name"]: r for r in marts.monthly_summary(silver).collect()}
    assert set(monthly) == {"North", None}


def test_doubled_promotion_doubles_sales(spark):
    sales = cleaning.clean_sales(sales_df(spark, [sale(1, promo=7)]))
    promos = spark.createDataFrame(
        [(7, "A", 10, dt.date(2024, 1, 1), None, "All"), (7, "B", 12, dt.date(2024, 1, 1), None, "All")],
        schemas.PROMOTIONS,
    )
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.RAW_TABLES.items()}
    silver = enrich.enrich_sales(
        sales, cleaning.clean_customers(empty["customers"]), cleaning.clean_products(empty["products"]),
        cleaning.clean_stores(empty["stores"]), cleaning.clean_regions(empty["regions"]),
        cleaning.clean_promotions(promos),
    )
    assert silver.count() == 2
    dup = quality.duplicate_key_count({"promotions": promos}).first()
    assert dup["duplicate_keys"] == 1


def test_line_pricing_example(spark):
    sales = cleaning.clean_sales(sales_df(spark, [sale(1, price="100.00", qty=2, promo=3)]))
    promos = spark.createDataFrame([(3, "P", 10, dt.date(2024, 1, 1), None, "All")], schemas.PROMOTIONS)
    got = analytics.line_pricing(sales, promos).first()
    assert (got["discount_amount"], got["tax_amount"], got["final_amount"]) == (D("20.00"), D("32.40"), D("212.40"))


def test_fanout_report_inflates_and_corrected_report_does_not(spark):
    silver = spark.createDataFrame(
        [(1, "Cash", D("100.00"), "North", "Regular", 2024, 1, 1, D("0")),
         (2, "Card", D("300.00"), "North", "Regular", 2024, 1, 2, D("0"))],
        "sale_id long, payment_method string, final_amount decimal(18,2), region_name string, segment string, "
        "year int, month int, customer_id long, discount_amount decimal(18,2)",
    )
    seg = marts.segment_summary(silver)
    fan = {r["payment_method"]: r for r in reports.payment_breakdown_fanout(seg, silver).collect()}
    assert fan["Cash"]["total_revenue"] == 400.0 and fan["Cash"]["total_orders"] == 2
    assert fan["Cash"]["avg_order_value"] == 200.0
    true = {r["payment_method"]: r["total_revenue"] for r in reports.payment_breakdown(silver).collect()}
    assert true == {"Cash": 100.0, "Card": 300.0}


def test_segment_performance_means_monthly_means(spark):
    silver = spark.createDataFrame(
        [(1, D("10.00"), 1), (1, D("30.00"), 1), (1, D("80.00"), 2)],
        "customer_id long, final_amount decimal(18,2), month int",
    ).select("customer_id", "final_amount", "month", F.lit(2024).alias("year"), F.lit("R").alias("segment"),
             F.lit("N").alias("region_name"), F.lit(D("0")).cast("decimal(18,2)").alias("discount_amount"))
    got = reports.segment_performance(marts.segment_summary(silver)).first()
    assert got["avg_order_value"] == 50.0 and got["total_customers"] == 2


def test_running_total_does_not_reset_at_new_year(spark):
    monthly = spark.createDataFrame(
        [(2023, 12, 10.0), (2024, 1, 5.0), (None, None, 1.0)], "year int, month int, total_sales double"
    )
    rows = reports.running_revenue(monthly).collect()
    assert [r["running_total"] for r in rows] == [1.0, 11.0, 16.0]


def test_top_category_keeps_ties(spark):
    silver = spark.createDataFrame(
        [("N", "A", D("5")), ("N", "B", D("5")), ("N", "C", D("1"))],
        "region_name string, product_category string, final_amount decimal(18,2)",
    )
    assert sorted(r["product_category"] for r in reports.top_category_per_region(silver).collect()) == ["A", "B"]


def test_duplicate_keys_count_null_as_one_value(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "promo_id long")
    got = quality.duplicate_key_count({"promotions": df}).first()
    assert (got["distinct_keys"], got["duplicate_keys"]) == (2, 1)


def test_quality_verdicts(spark):
    dupes = spark.createDataFrame([(1, "r"), (1, "r")], "region_id long, region_name string")
    empty = spark.createDataFrame([], "region_id long, region_name string")
    warn = quality.quality_report({"regions": dupes}).first()
    fail = quality.quality_report({"regions": empty}).first()
    assert (warn["status"], fail["status"]) == ("WARN", "FAIL")
    sales_dupes = sales_df(spark, [sale(1), sale(1)])
    strict = quality.quality_report_strict({"sales_transactions": sales_dupes}).first()
    strict_empty = quality.quality_report_strict({"sales_transactions": sales_df(spark, [])}).first()
    assert (strict["status"], strict_empty["status"]) == ("FAIL", "PASS")


def test_flat_feed_parsing(spark):
    # Made-up export lines exercising each rejection rule.
    rows = [
        ("1", "North", "75000", "2024-01-05", "Ann"),
        ("2", "North", None, "2024-01-05", "Bob"),
        ("3", "North", "-5", "2024-01-05", "Cy"),
        ("4", None, "10", "2024-01-05", "Di"),
        ("5", "North", "22000", "2024-01-05", ""),
        ("6", "North", "abc", "2024-01-05", "Ed"),
        ("7", "North", "10", "N/A", "Fay"),
        ("8", "North", "75000", "2024-01-05", "Ann"),
        ("#", None, None, None, None),
        ("9", "North", "NaN", "2024-01-05", "Gus"),
        ("10", "North", "12d", "2024-01-05", "Hal"),
        ("11", "North", "1,200", "2024-01-05", "Ivy"),
        ("12", "North", "100", "2024-02-30", "Jo"),
        ("13", "North", " 13.58 ", "2024-01-05", "Kay"),
        ("14", "North", "inf", "2024-01-05", "Lu"),
    ]
    feed = spark.createDataFrame(rows, schemas.RAW_SALES_FEED)
    scanned = flat_feed.scan_flat_feed(feed)
    clean = flat_feed.clean_flat_sales(scanned)
    got = {r["sale_id"]: r for r in clean.collect()}
    assert sorted(got) == [1, 5, 8, 13]
    assert got[1]["commission"] == D("3750") and got[1]["final_amount"] == D("88500") and got[1]["category"] == "High"
    assert got[5]["category"] == "Medium" and got[5]["customer_name"] is None
    assert got[13]["amount"] == D("13.58")
    funnel = flat_feed.cleaning_funnel(scanned).first()
    assert tuple(funnel) == (15, 15, 10, 5, 4)


def test_cleaning_funnel_never_increases(spark):
    rows = [("1", "N", "5", "2024-01-01", "a"), ("1", "N", "5", "2024-01-01", "a"), ("2", "N", "-1", "2024-01-01", None)]
    f = flat_feed.cleaning_funnel(flat_feed.scan_flat_feed(spark.createDataFrame(rows, schemas.RAW_SALES_FEED))).first()
    assert tuple(f) == (3, 2, 2, 2, 1)


def test_non_integer_id_fails_the_job(spark):
    # A made-up line whose id is junk while its other fields are filled.
    feed = spark.createDataFrame([("x1", "N", "5", "2024-01-01", "a")], schemas.RAW_SALES_FEED)
    with pytest.raises(Exception, match="not an integer"):
        flat_feed.flat_region_summary(flat_feed.clean_flat_sales(flat_feed.scan_flat_feed(feed))).collect()


def test_invariant_check_raises_on_violation(spark):
    df = spark.createDataFrame([("N", D("5")), (None, D("1")), ("S", D("-1"))], "region string, amount decimal(24,6)")
    check = quality.assert_invariants(df, [F.col("region").isNotNull(), F.col("amount") > 0], "test")
    with pytest.raises(Exception, match="invariant violated by 2 rows"):
        check.collect()


def test_calendar_for_2024(spark):
    sales = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 12, 31),)], "sale_date date")
    hol = spark.createDataFrame([(dt.date(2024, 12, 25),)], "full_date date")
    cal = {r["full_date"]: r for r in calendar.date_dimension(sales, hol).collect()}
    assert len(cal) == 366
    assert sum(r["is_weekend"] == "Y" for r in cal.values()) == 104
    dec30 = cal[dt.date(2024, 12, 30)]
    assert (dec30["week_number"], dec30["day_name"], dec30["month_name"]) == (1, "Monday", "December")
    assert cal[dt.date(2024, 12, 25)]["is_holiday"] == "Y" and cal[dt.date(2024, 1, 1)]["date_id"] == 1
    assert calendar.date_dim_validation(calendar.date_dimension(sales, hol), sales_df(spark, [sale(1)])).count() == 0


def test_monthly_growth_uses_previous_calendar_month(spark):
    monthly = spark.createDataFrame(
        [("N", 2023, 12, 100.0), ("N", 2024, 1, 150.0), ("N", 2024, 3, 10.0)],
        "region_name string, year int, month int, total_sales double",
    )
    got = {(r["year"], r["month"]): r for r in analytics.monthly_growth(monthly).collect()}
    assert got[(2024, 1)]["growth_pct"] == 50.0 and got[(2024, 3)]["prev_sales"] is None


def test_ratios_are_rounded_once(spark):
    from decimal import Decimal

    from salesmart.functions.columns import ratio_pct

    values = [("84744999.99", "100000000.00"), ("-84745000.00", "100000000.00"), ("1.00", "0.00"), ("1.00", "-8.00")]
    df = spark.createDataFrame([tuple(map(Decimal, v)) for v in values], "n decimal(28,2), d decimal(28,2)")
    got = [r[0] for r in df.select(ratio_pct(df.n, df.d)).collect()]
    assert got == [Decimal("84.74"), Decimal("-84.75"), None, Decimal("-12.50")]


def test_quality_report_tells_rows_apart_by_hashes(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "a", None), (2, "b", "c")]
    report = quality.quality_report({"t": spark.createDataFrame(rows, "id long, note string, place string")}, {"t": ["id", "note"]})
    assert report.collect() == [("t", 4, 3, 1, 2, "FAIL")]
    dealt = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert dealt and not any("note#" in line or "place#" in line for line in dealt)


def test_sales_are_clustered_before_small_dimensions_widen_them(spark):
    silver = enrich.enrich_raw(read_tables(spark, sf_dir("sf0.001")), cluster_by=("year", "month"))
    plan = silver._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("RebalancePartitions")
