"""Overlapping promotions, stored versions, daily customer summaries, sign-ups and level shifts on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.operators import customer_sketches, level_shifts, promotions, signups
from salesmart.plans import queries
from tests.conftest import sf_dir

START = dt.date(2024, 1, 1)


def day(n):
    return START + dt.timedelta(n)


def test_promotions_overlap_by_category_and_day(spark):
    sales = [(1, 1, day(3), Decimal(10), Decimal(1)), (2, 1, day(5), Decimal(20), None), (3, 2, day(5), Decimal(40), Decimal(4)), (4, 9, day(9), Decimal(80), Decimal(8))]
    sales = spark.createDataFrame(sales, "sale_id long, product_id long, sale_date date, final_amount decimal(18,2), discount_amount decimal(18,2)")
    products = spark.createDataFrame([(1, "Toys"), (2, "Books"), (3, None)], "product_id long, product_category string")
    offers = [
        ("Toys", day(0), day(4)), ("Toys", day(3), day(5)), ("Toys", day(5), day(6)),  # on day 5 another pair takes over
        ("All", day(6), None),  # until the last sale, on day 9
        ("None", day(0), day(9)), ("Books", day(8), day(7)), ("Books", None, day(9)), ("Books", day(9), day(30)),
    ]
    offers = spark.createDataFrame(offers, "category string, start_date date, end_date date")
    got = {tuple(r) for r in promotions.promotion_overlaps(sales, products, offers).collect()}
    assert got == {
        ("Toys", day(3), day(4), 2, 1, Decimal(10), Decimal(1)),
        ("Toys", day(5), day(5), 2, 1, Decimal(20), Decimal(0)),
        ("Toys", day(6), day(6), 2, 0, Decimal(0), Decimal(0)),
        ("Books", day(9), day(9), 2, 0, Decimal(0), Decimal(0)),
    }


def test_daily_summaries_merge_new_sales_and_replace_whole_days(spark):
    path = tempfile.mkdtemp(prefix="summaries-")
    sales = lambda rows: spark.createDataFrame(rows, "customer_id long, sale_date date")
    count = lambda a, b: round(customer_sketches.distinct_customers(customer_sketches.daily_summaries(spark, path), day(a), day(b)))
    customer_sketches.store_daily_summaries(sales([(1, day(0)), (2, day(0)), (1, day(1)), (5, None)]), path, 0)
    assert (count(0, 0), count(0, 1), count(1, 1), count(5, 9)) == (2, 2, 1, 0)
    for _ in range(2):  # the batch is repeated
        customer_sketches.store_daily_summaries(sales([(3, day(1)), (1, day(40))]), path, 1)
        assert (count(0, 0), count(1, 1), count(0, 40)) == (2, 2, 3)
    assert spark.read.parquet(f"{path}/batch_id=1").count() == 2  # other days are left alone
    customer_sketches.store_daily_summaries(sales([(2, day(0))]), path, 2, whole_days=True)
    assert (count(0, 0), count(0, 40)) == (1, 3)
    spans = customer_sketches.distinct_customers_by_months(customer_sketches.daily_summaries(spark, path))
    assert {(r.from_month, r.to_month, round(r.approx_customers)) for r in spans.collect()} == {(day(0), day(0), 3), (day(0), day(31), 3), (day(31), day(31), 1)}


def test_estimates_for_many_customers_stay_within_two_percent(spark):
    path = tempfile.mkdtemp(prefix="summaries-")
    sales = spark.range(600_000).select((F.col("id") % 250_000).alias("customer_id"), F.date_add(F.lit(START), (F.col("id") % 91).cast("int")).alias("sale_date"))
    customer_sketches.store_daily_summaries(sales, path)
    spans = customer_sketches.distinct_customers_by_months(customer_sketches.daily_summaries(spark, path)).collect()
    bought = sales.select("customer_id", F.trunc("sale_date", "month").alias("month")).distinct()
    for r in spans:
        exact = bought.where(F.col("month").between(r.from_month, r.to_month)).select("customer_id").distinct().count()
        assert abs(r.approx_customers - exact) <= 0.02 * exact
    assert len(spans) == 6


def test_signups_match_despite_typing_errors(spark):
    people = [(1, " JOSÉ  Marin", "jose@a.example", None), (2, "Jose Marin", "jsoe@a.example", "+1 555-0100"), (3, "Ann Lee", "ann@a.example", "5550199"), (4, None, "jose@a.example", None), (5, "Ann Lee", "", "")]
    people = spark.createDataFrame(people, "signup_id long, full_name string, email string, phone string")
    t = lambda n: dt.datetime(2024, 1, n)
    known = [(7, "José", "Marin", "Jose@a.example ", "1555010", t(2)), (7, "Old", "Name", "x", "x", t(1)), (8, "An", "Le", "ann@b.example", "555-0198", t(1)), (9, "Ann", None, "ann@a.example", "5550199", t(1))]
    known = spark.createDataFrame(known, "customer_id long, first_name string, last_name string, email string, phone string, updated_at timestamp")
    got = {tuple(r) for r in signups.customer_fuzzy_matches(people, known).collect()}
    assert got == {(1, 7, 0, 0, None), (2, 7, 1, 2, 1), (3, 8, 2, 1, 1)}


def test_no_signup_match_is_missed(spark):
    root = sf_dir("sf0.01")
    people, known = spark.read.parquet(f"{root}/loyalty_signups.parquet"), spark.read.parquet(f"{root}/customers.parquet")
    got = {tuple(r) for r in queries.customer_fuzzy_matches(spark, root).collect()}
    tidy = lambda c: F.nullif(F.trim(F.regexp_replace(F.lower(c), r"\s+", " ")), F.lit(""))
    phone = F.nullif(F.regexp_replace("phone", r"\D", ""), F.lit(""))
    latest = known.groupBy("customer_id").agg(F.max_by(F.struct("first_name", "last_name", "email", "phone"), "updated_at").alias("r")).select("customer_id", "r.*")
    left = people.select("signup_id", tidy(F.col("full_name")).alias("n1"), tidy(F.col("email")).alias("e1"), phone.alias("p1"))
    right = latest.select("customer_id", tidy(F.concat("first_name", F.lit(" "), "last_name")).alias("n2"), tidy(F.col("email")).alias("e2"), phone.alias("p2"))
    every = left.crossJoin(right).select("signup_id", "customer_id", *(F.levenshtein(f"{c}1", f"{c}2").alias(c) for c in "nep"))
    assert got == {tuple(r) for r in every.where("n <= 2 and (e <= 1 or p <= 1)").collect()} and got


def test_level_shifts_are_found_and_shared_seasons_are_not(spark):
    draw, rows = random.Random(5), []
    for store in range(12):
        for n in range(600):
            rate = 2 + (4 if n % 365 > 330 else 0)  # a season that all stores share
            if store == 0 and n >= 300:
                rate *= 0.4
            if store == 1 and n >= 200:
                rate *= 2.5
            rows += [(store, day(n))] * sum(draw.random() < rate / 10 for _ in range(10))
    rows += [(None, day(3)), (99, None), (98, day(80))]
    got = {r.store_id: r for r in level_shifts.store_level_shifts(spark.createDataFrame(rows, "store_id long, sale_date date")).collect()}
    assert {s: r.direction for s, r in got.items()} == {0: "down", 1: "up"}
    assert abs((got[0].shift_date - day(300)).days) <= 20 and abs((got[1].shift_date - day(200)).days) <= 20


def test_contact_hashes_are_never_broadcast(spark):
    matches = queries.customer_fuzzy_matches(spark, sf_dir("sf0.001"))
    assert "Broadcast" not in matches._jdf.queryExecution().executedPlan().toString()
