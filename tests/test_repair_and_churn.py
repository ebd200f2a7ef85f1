"""Hand-worked rows for the feed repair, and what the churn scores may learn from.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from salesmart import schemas
from salesmart.operators import analytics
from salesmart.plans import jobs, queries

DAY = dt.date(2024, 3, 5)
FEED = [
    # sale_id, region, amount, sale_date -> amount_value, sale_day, region_name, outcome
    (("1", " north ", "1,200", "05/03/2024"), (D("1200.000000"), DAY, "North", "accepted")),
    (("+2", "NORTH", " 12.3456785 ", "2024-03-05"), (D("12.345679"), DAY, "North", "accepted")),
    (("3", "Nowhere", "1,234,567.5", " 2024-03-05"), (D("1234567.500000"), DAY, None, "accepted")),
    (("4", "South", "0.0000001", "2024-03-05"), (D("0E-6"), DAY, " South", "accepted")),
    ((None, "North", "abc", "x"), (None, None, None, "incomplete")),
    (("```", "North", None, "2024-03-05"), (None, None, None, "incomplete")),
    (("```", "North", "abc", "x"), (None, None, None, "bad_id")),
    (("5.0", "North", "5", "2024-03-05"), (None, None, None, "bad_id")),
    (("6", "North", "12,00", "x"), (None, None, None, "bad_amount")),
    (("7", "North", "1" * 19, "x"), (None, None, None, "bad_amount")),
    (("8", "North", "-5", "2024-02-30"), (None, None, None, "bad_date")),
    (("9", "North", "5", "3/5/2024"), (None, None, None, "bad_date")),
    (("10", "North", "-1,000", "05/03/2024"), (None, None, None, "non_positive")),
    (("11", "North", "0.00", "2024-03-05"), (None, None, None, "non_positive")),
]


def test_every_outcome_of_the_feed_repair(spark):
    feed = spark.createDataFrame([(*row, "Ann") for row, _ in FEED + FEED[:3]], schemas.RAW_SALES_FEED)
    regions = spark.createDataFrame([(3, "north", "X", "Z"), (2, "North", "X", "Z"), (4, " South", "X", None), (5, None, None, None)], schemas.REGIONS)
    base = tempfile.mkdtemp(prefix="repair-")
    got = {tuple(r[:4]): tuple(r[5:]) for r in jobs.flat_feed_repair(spark, feed, regions, base).collect()}
    assert got == dict(FEED)
    assert spark.read.parquet(f"{base}/table=accepted").count() == 4
    assert spark.read.parquet(f"{base}/table=quarantine").where("outcome = 'accepted'").count() == 0


def test_weekday_means_round_once(spark):
    sales = spark.createDataFrame([(DAY, D("10100.50"))] + [(DAY, D("0.00"))] * 20_000, "sale_date date, final_amount decimal(18,2)")
    calendar = spark.createDataFrame([(DAY, "Tuesday", "N", "N")], "full_date date, day_name string, is_weekend string, is_holiday string")
    assert analytics.weekday_holiday_sales(sales, calendar).first().avg_order_value == 0.50
