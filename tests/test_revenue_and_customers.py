"""Revenue and customer reports on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from salesmart import schemas
from salesmart.operators import cleaning, customers, revenue
from salesmart.operators.analytics import sales_quarantine
from tests.conftest import rows_of_spark

UTC = dt.timezone.utc


def sale(sale_id, month, amount, status="Completed", customer=1, day=dt.date(2024, 1, 10), store=100):
    landed = dt.datetime(2024, month, 15, tzinfo=UTC)
    return (sale_id, customer, 10, store, None, 1, D("50"), D("0"), D("1"), D(amount), day, "Card", status, landed)


def sales_of(spark, rows):
    return spark.createDataFrame(rows, schemas.SALES_TRANSACTIONS)


def person(cid, day, email, phone, segment):
    seen = dt.datetime(2024, 1, day, tzinfo=UTC)
    return (cid, "A", f"B{cid}", email, phone, None, None, "C", "S", 1, segment, None, "Y", seen)


def test_restatements_take_back_a_sale_that_is_cancelled_later(spark):
    rows = [sale(1, 1, "100"), sale(2, 1, "40"), sale(2, 3, "40", "Cancelled"), sale(3, 2, "7")]
    january = dt.date(2024, 1, 1)
    assert rows_of_spark(revenue.revenue_restatements(sales_of(spark, rows))) == [
        (january, january, 2, 140.0, 140.0),
        (dt.date(2024, 2, 1), january, 3, 147.0, 7.0),
        (dt.date(2024, 3, 1), january, 2, 107.0, -40.0),
    ]


def test_quarantine_names_the_first_broken_rule(spark):
    rows = [sale(1, 1, "5"), sale(1, 2, "5", "Cancelled"), sale(2, 1, "0"), sale(2, 1, "0"), sale(3, 1, "9", customer=None), sale(4, 1, "3")]
    got = [(r.sale_id, r.reason, r.copies) for r in sales_quarantine(sales_of(spark, rows)).orderBy("sale_id", "ingest_ts").collect()]
    assert got == [(1, "superseded", 1), (1, "not_completed", 1), (2, "non_positive_amount", 2), (3, "missing_key", 1)]


def test_golden_record_joins_ids_that_share_a_phone(spark):
    people = spark.createDataFrame(
        [person(1, 1, "a@x", "555-1", "Budget"), person(2, 5, None, "5551", "Premium"), person(3, 2, "c@x", None, None)],
        schemas.CUSTOMERS,
    )
    clean = cleaning.clean_sales(sales_of(spark, [sale(1, 1, "10"), sale(2, 1, "20", customer=2), sale(3, 1, "5", customer=9)]))
    assert rows_of_spark(customers.customer_golden_records(people, clean)) == [
        (1, 2, "A B2", "a@x", "5551", "Premium", 1, 2, 30.0, dt.date(2024, 1, 10)),
        (3, 1, "A B3", "c@x", None, None, 1, 0, 0.0, None),
    ]


def test_retention_ignores_the_first_day_and_sales_after_ninety_days(spark):
    first = dt.date(2024, 1, 10)
    days = [(1, 0), (1, 0), (2, 0), (2, 90), (3, 0), (3, 91)]
    rows = [sale(i, 6, "5", customer=c, day=first + dt.timedelta(d)) for i, (c, d) in enumerate(days)]
    got = customers.store_cohort_retention(cleaning.clean_sales(sales_of(spark, rows))).collect()
    assert [(r.store_id, r.first_time_buyers, r.returning_buyers) for r in got] == [(100, 3, 1)]
