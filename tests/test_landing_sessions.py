"""Landing sessions over batches in any order, with restarts; all sales are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.plans import queries
from salesmart.streaming import sessions, sources

START = dt.datetime(2024, 1, 1)


def expected(rows, gap):
    out = {}
    for store in {s for s, _, _ in rows if s is not None}:
        end = None
        for hour, sale in sorted((h, sale) for s, sale, h in rows if s == store):
            if end is None or hour - end >= gap:
                current = out[store, hour] = [hour, 0, set(), None if end is None else float(hour - end)]
            current[0], end = hour, hour
            current[1] += 1
            current[2].add(sale)
    return {key: (end, n, len(sales), silent) for key, (end, n, sales, silent) in out.items()}


def test_sessions_merge_when_late_rows_join_them(spark):
    draw = random.Random(3)
    batches = [
        [(1, 10, 0), (1, 10, 0), (1, 11, 47), (1, 10, 100), (None, 12, 5), (2, 20, 0), (2, 20, 48)],
        [(1, 13, 70)],  # joins both sessions of store 1, so sale 10 counts once
        [(2, 21, 24), (2, 20, 300), (1, 10, 50)],
        *([(draw.randint(1, 3), draw.randint(30, 40), draw.randint(0, 900)) for _ in range(25)] for _ in range(3)),
    ]
    base, seen = tempfile.mkdtemp(prefix="sessions-"), []
    names = schemas.SALES_TRANSACTIONS.fieldNames()
    for rows in batches:
        seen += rows
        filled = [{"store_id": s, "sale_id": sale, "ingest_ts": START + dt.timedelta(hours=h)} for s, sale, h in rows]
        table = spark.createDataFrame([tuple(r.get(n) for n in names) for r in filled], schemas.SALES_TRANSACTIONS)
        table.coalesce(1).write.mode("append").parquet(f"{base}/landing")
        query = sessions.start_landing_sessions(sources.landed_sales(spark, f"{base}/landing"), f"{base}/state", f"{base}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
        hours = lambda t: round((t - START).total_seconds() / 3600)
        got = {(r.store_id, hours(r.session_start)): (hours(r.session_end), r.rows_landed, r.sales, r.silent_hours) for r in sessions.landing_sessions(spark, f"{base}/state").collect()}
        assert got == expected(seen, 48)


def test_sales_land_in_as_many_files_as_they_are_read_in(spark):
    folder = tempfile.mkdtemp(prefix="parts-")
    sales = spark.range(0, 4000, numPartitions=8).select(F.col("id").alias("sale_id"))
    landed = []
    queries._land_in_parts(
        sales, F.col("sale_id") % 3, f"{folder}/landing",
        lambda stream: stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).foreachBatch(lambda rows, _: landed.append(rows.count())).start(),
    )
    assert landed == [1334, 1333, 1333]
    assert len(spark.read.parquet(f"{folder}/landing").inputFiles()) == 24
