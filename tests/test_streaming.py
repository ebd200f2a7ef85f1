"""Streaming jobs over small landing folders written by the tests (made-up sales rows).

Each job is run, stopped, given more files and restarted on the same
checkpoint; the final tables must equal the batch computation over all rows.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import cleaning, enrich
from salesmart.operators.dedup import earliest_version
from salesmart.streaming import jobs, sinks, sources, upsert
from tests.conftest import _norm

UTC = dt.timezone.utc


def row(sale_id, status, ingest, date=dt.date(2024, 1, 10), final="100.00", store=100, customer=1, product=10):
    return (sale_id, customer, product, store, None, 1, D("50.00"), D("0.00"), D("10.00"),
            D(final), date, "Card", status, ingest)


def t(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


BATCHES = [
    [
        row(1, "Completed", t(11)),
        row(2, "Completed", t(11)),
        row(2, "Completed", t(11)),  # exact re-delivery in the same file
        row(3, "Completed", t(11, 5)),
        row(3, "Cancelled", t(11, 2)),  # two versions of one sale in one file
        row(5, "Completed", t(11, 3), date=dt.date(2024, 3, 1)),  # alone in its month
    ],
    [
        row(1, "Cancelled", t(12)),  # newer version cancels sale 1
        row(2, "Completed", t(11)),  # re-delivery in a later file
        row(4, "Completed", t(12, 1), date=None),
        row(6, "Completed", t(12, 2), date=dt.date(2023, 12, 1)),
    ],
    [
        row(1, "Completed", t(11)),  # the older version of sale 1 arrives again
        row(5, "Cancelled", t(13)),  # empties the March partition
        row(6, "Completed", t(13, 1), date=dt.date(2023, 12, 2), final="120.00"),  # moves to another day
    ],
]


def in_landing_order():
    """The same rows re-cut into three files in ingest_ts order, as a live feed lands them."""
    ordered = sorted((r for b in BATCHES for r in b), key=lambda r: r[-1])
    return [ordered[:5], ordered[5:9], ordered[9:]]


def land(spark, folder: str, n: int, batches=BATCHES) -> None:
    """Write batch ``n`` as one Parquet file in the landing folder."""
    tmp = tempfile.mkdtemp(prefix="landing-part-")
    spark.createDataFrame(batches[n], schemas.SALES_TRANSACTIONS).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(folder, f"batch-{n}.parquet"))


def all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], schemas.SALES_TRANSACTIONS)


def rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def run_in_two_phases(spark, start, batches=BATCHES):
    """Land two files, run to completion, land the third, restart on the same checkpoint."""
    base = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    land(spark, landing, 0, batches)
    land(spark, landing, 1, batches)
    q = start(sources.landed_sales(spark, landing, max_files_per_trigger=1), base)
    q.awaitTermination()
    assert q.exception() is None
    land(spark, landing, 2, batches)
    q = start(sources.landed_sales(spark, landing, max_files_per_trigger=1), base)
    q.awaitTermination()
    assert q.exception() is None
    return base


def test_incremental_ingest_keeps_each_distinct_row_once(spark):
    base = run_in_two_phases(
        spark, lambda s, b: jobs.start_incremental_sales_ingest(s, f"{b}/table", f"{b}/ckpt")
    )
    got = spark.read.parquet(f"{base}/table")
    want = all_rows(spark).distinct()
    cols = schemas.SALES_TRANSACTIONS.fieldNames()
    assert rows(got, cols) == rows(want, cols)
    assert got.where(F.col("landing_date") != F.to_date("ingest_ts")).count() == 0


def test_ingest_keeps_a_new_sale_that_lands_nine_days_late(spark):
    late = [[row(1, "Completed", t(20))], [row(2, "Completed", t(21))], [row(3, "Completed", t(11)), row(1, "Completed", t(20))]]
    base = run_in_two_phases(
        spark, lambda s, b: jobs.start_incremental_sales_ingest(s, f"{b}/table", f"{b}/ckpt"), late
    )
    assert sorted(r.sale_id for r in spark.read.parquet(f"{base}/table").collect()) == [1, 2, 3]


def test_ingest_survives_an_unfinished_first_write_and_a_replay(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{base}/table/_temporary/0")
    batch = spark.createDataFrame([row(1, "Completed", t(20)), row(2, "Completed", t(11))], schemas.SALES_TRANSACTIONS)
    for _ in range(2):
        jobs.append_new_landings(batch, f"{base}/table")
    assert spark.read.parquet(f"{base}/table").count() == 2


def test_first_arrival_dedup_across_batches_and_restart(spark):
    base = run_in_two_phases(spark, lambda s, b: jobs.start_sales_dedup(s, f"{b}/first", f"{b}/ckpt"))
    got = spark.read.parquet(f"{base}/first")
    cols = schemas.SALES_TRANSACTIONS.fieldNames()
    want = earliest_version(all_rows(spark), "sale_id", "ingest_ts")
    assert rows(got, cols) == rows(want, cols)
    firsts = {r["sale_id"]: r["sale_status"] for r in got.collect()}
    assert firsts[3] == "Cancelled" and firsts[1] == "Completed"


def test_daily_store_revenue_counts_first_arrivals(spark):
    base = run_in_two_phases(
        spark, lambda s, b: jobs.start_daily_store_revenue(s, f"{b}/log", f"{b}/ckpt")
    )
    got = sinks.read_upsert_log(spark, f"{base}/log", ["store_id", "sale_date"])
    first = earliest_version(all_rows(spark), "sale_id", "ingest_ts")
    want = jobs.revenue_increments(first).select(
        "store_id", "sale_date", "completed_orders", F.col("revenue").cast("decimal(28,2)")
    )
    assert rows(got, want.columns) == rows(want)


def test_landing_monitor_hourly_counts(spark):
    base = run_in_two_phases(
        spark, lambda s, b: jobs.start_landing_monitor(s, f"{b}/log", f"{b}/ckpt"), in_landing_order()
    )
    got = sinks.read_upsert_log(spark, f"{base}/log", ["window_start"])
    want = (
        all_rows(spark)
        .groupBy(F.date_trunc("hour", "ingest_ts").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("rows_landed"),
            F.count_if(F.datediff(F.to_date("ingest_ts"), "sale_date") > 7).alias("late_rows"),
            F.count_if(F.col("sale_date").isNull()).alias("missing_date_rows"),
        )
    )
    assert rows(got, want.columns) == rows(want)


def _dims(spark):
    cust = spark.createDataFrame(
        [(1, "A", "B", "a@x", "1", "F", 30, "C", "S", 1, "Premium", None, "Y", dt.datetime(2024, 1, 1, tzinfo=UTC))],
        schemas.CUSTOMERS,
    )
    return {
        "customers": cleaning.clean_customers(cust),
        "products": cleaning.clean_products(
            spark.createDataFrame([(10, "P", "Cat", "Sub", "Br", D("50"), D("20"))], schemas.PRODUCTS)
        ),
        "stores": cleaning.clean_stores(
            spark.createDataFrame([(100, "Web", None, None, None, "Online", None)], schemas.STORES)
        ),
        "regions": cleaning.clean_regions(spark.createDataFrame([(1, "North", "X", "Z")], schemas.REGIONS)),
        "promotions": cleaning.clean_promotions(spark.createDataFrame([], schemas.PROMOTIONS)),
    }


def test_silver_upsert_equals_batch_enrichment(spark):
    dims = _dims(spark)
    base = run_in_two_phases(
        spark, lambda s, b: upsert.start_silver_sales_upsert(s, dims, f"{b}/silver", f"{b}/ckpt", buckets=4)
    )
    got = upsert.read_silver(spark, f"{base}/silver")
    want = enrich.enrich_sales(
        cleaning.clean_sales(all_rows(spark)), dims["customers"], dims["products"], dims["stores"],
        dims["regions"], dims["promotions"],
    )
    assert rows(got) == rows(want)
    assert sorted(r["sale_id"] for r in got.collect()) == [2, 3, 4, 6]
    march = spark.read.parquet(f"{base}/silver/sales").where("year = 2024 AND month = 3")
    assert march.count() == 0


def test_silver_upsert_writes_rebuilt_months_once(spark):
    base = tempfile.mkdtemp(prefix="upsert-once-")
    merge = upsert.SilverSalesUpsert(_dims(spark), base, buckets=4)
    for n in (0, 1):
        merge(spark.createDataFrame(BATCHES[n], schemas.SALES_TRANSACTIONS), n)
        assert os.listdir(f"{base}/_staging/batch_id={n}") == ["changed"]
    assert sorted(r["sale_id"] for r in upsert.read_silver(spark, base).collect()) == [2, 3, 4, 5, 6]


def test_silver_upsert_replayed_batch_changes_nothing(spark):
    dims = _dims(spark)
    base = tempfile.mkdtemp(prefix="upsert-replay-")
    merge = upsert.SilverSalesUpsert(dims, base, buckets=4)
    batches = [spark.createDataFrame(b, schemas.SALES_TRANSACTIONS) for b in BATCHES]
    merge(batches[0], 0)
    merge(batches[1], 1)
    once = rows(upsert.read_silver(spark, base))
    merge(batches[1], 1)  # the same micro-batch delivered again after a restart
    assert rows(upsert.read_silver(spark, base)) == once
    merge(batches[2], 2)
    want = enrich.enrich_sales(
        cleaning.clean_sales(all_rows(spark)), dims["customers"], dims["products"], dims["stores"],
        dims["regions"], dims["promotions"],
    )
    assert rows(upsert.read_silver(spark, base)) == rows(want)


def test_a_return_that_lands_before_its_sale_is_matched_once(spark):
    base = tempfile.mkdtemp(prefix="returns-")
    columns = schemas.SALE_RETURNS

    def run(n, sales, returns):
        spark.createDataFrame(sales, schemas.SALES_TRANSACTIONS).write.parquet(f"{base}/first/batch_id={n}")
        if returns:
            spark.createDataFrame(returns, columns).write.mode("append").parquet(f"{base}/returns")
        query = jobs.start_returns_match(
            sources.landed_returns(spark, f"{base}/returns"), sources.landed_sales(spark, f"{base}/first"),
            f"{base}/matched", f"{base}/ckpt",
        )
        query.awaitTermination()
        assert query.exception() is None
        return sorted((r.return_id, r.sale_id, r.days_to_return) for r in spark.read.parquet(f"{base}/matched").collect())

    # Made-up returns: of sale 1, repeated exactly, and of sale 2, which lands later.
    early = (8, 2, 1, 10, dt.date(2024, 1, 12), "late parcel", D("5.00"), "Approved")
    known = (7, 1, 1, 10, dt.date(2024, 1, 15), "broken", D("5.00"), "Approved")
    assert run(0, [row(1, "Completed", t(11))], [known, known, early]) == [(7, 1, 5)]
    assert run(1, [row(2, "Completed", t(20))], []) == [(7, 1, 5), (8, 2, 2)]
    assert run(2, [row(3, "Completed", t(21))], [known]) == [(7, 1, 5), (8, 2, 2)]
