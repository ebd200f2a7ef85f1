"""Gold tables kept current batch by batch equal those computed from all sales at once."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import cleaning, enrich, marts
from salesmart.plans import queries
from salesmart.streaming import gold
from tests.conftest import rows_of_spark, sf_dir
from tests.test_streaming import BATCHES, _dims, row, run_in_two_phases, t


def whole(sales, dims):
    """The five tables from all rows in one go."""
    silver = enrich.enrich_sales(cleaning.clean_sales(sales), *(dims[n] for n in ("customers", "products", "stores", "regions", "promotions")))
    return {name: getattr(marts, name)(silver) for name in gold.KEYS}


def assert_current(spark, base, sales, dims):
    for name, want in whole(sales, dims).items():
        got = gold.read_gold(spark, base, name)
        assert got.dtypes == want.dtypes
        assert rows_of_spark(got) == rows_of_spark(want), name


#: Made-up sales: the dearest and the cheapest sale of a month go again, a customer leaves a group, and a tax was never known.
WORN = [
    [row(1, "Completed", t(11), final="900.00"), row(2, "Completed", t(11), final="5.00"), row(3, "Completed", t(11), final="70.00", customer=2), row(9, "Completed", t(11), final="80.00")],
    [row(1, "Cancelled", t(12)), row(3, "Returned", t(12), customer=2), row(2, "Completed", t(12), date=dt.date(2024, 2, 1), final="6.00")],
    [row(4, "Completed", t(13), final="75.00", customer=3)[:8] + (None, D("75.00")) + row(4, "Completed", t(13))[10:], row(9, "Cancelled", t(14))],
]


def sparse(sale_id, status, day, final):
    """A made-up sale without a store, payment method or date."""
    return row(sale_id, status, t(day), date=None, final=final, store=None)[:11] + (None, status, t(day))


#: Each comes twice; the dearest sale is corrected, then the cheapest one goes.
SPARSE = [
    [sparse(1, "Completed", 11, "90.00"), sparse(2, "Completed", 11, "40.00"), sparse(3, "Completed", 11, "5.00")] * 2,
    [sparse(1, "Completed", 12, "60.00")] * 2,
    [sparse(3, "Cancelled", 13, "5.00")] * 2,
]


@pytest.mark.parametrize("batches", [BATCHES, WORN, SPARSE])
def test_batches_with_a_restart_give_the_tables_of_a_full_run(spark, batches):
    dims = _dims(spark)
    base = run_in_two_phases(spark, lambda s, b: gold.start_gold_refresh(s, dims, f"{b}/gold", f"{b}/ckpt"), batches)
    assert_current(spark, f"{base}/gold", spark.createDataFrame([r for b in batches for r in b], schemas.SALES_TRANSACTIONS), dims)


def test_a_repeated_batch_changes_nothing_and_other_groups_stay(spark):
    base, dims = tempfile.mkdtemp(prefix="gold-"), _dims(spark)
    refresh = gold.GoldRefresh(dims, base)
    batches = [spark.createDataFrame(b, schemas.SALES_TRANSACTIONS) for b in WORN]
    for n in (0, 0, 1, 1, 2, 2):
        refresh(batches[n], n)
    assert_current(spark, base, batches[0].union(batches[1]).union(batches[2]), dims)
    changed = spark.read.parquet(f"{base}/gold").where("batch_id = 2 and table_name = 'payment_summary'")
    assert [r.group for r in changed.select("group").collect()] == ['{"payment_method":"Card","year":2024,"month":1}']


def test_a_changed_sale_is_stored_once_for_all_tables(spark):
    base = tempfile.mkdtemp(prefix="gold-")
    refresh = gold.GoldRefresh(_dims(spark), base)
    for n in (0, 1):
        refresh(spark.createDataFrame(WORN[n], schemas.SALES_TRANSACTIONS), n)
    changes = spark.read.parquet(f"{base}/changes").groupBy("batch_id", "sign").count().collect()
    assert {(r["batch_id"], r["sign"]): r["count"] for r in changes} == {(0, 1): 4, (1, 1): 1, (1, -1): 3}


def test_totals_agree_over_the_given_tables(spark):
    root = sf_dir("sf0.001")
    got = queries.gold_incremental_refresh(spark, root).collect()
    silver = queries.enrich_sales(spark, root)
    orders, sales = silver.agg(F.count("*"), F.sum("final_amount").cast("double")).first()
    assert {(r.total_orders, r.total_sales) for r in got} == {(orders, sales)}
    assert {r.table_name: r.row_count for r in got} == {name: getattr(queries, name)(spark, root).count() for name in gold.KEYS}
