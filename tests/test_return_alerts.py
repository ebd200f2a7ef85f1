"""Return alerts over landed batches with restarts; all returns are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from salesmart import schemas
from salesmart.streaming import alerts, sources


def asked(return_id, day, status="Pending"):
    return (return_id, 1, 1, 10, None if day is None else dt.date(2024, 1, 1) + dt.timedelta(day), None, None, status)


#: Rows of each batch, and the open alerts after it: return and day of the return.
BATCHES = [
    ([asked(1, 0), asked(2, 5), asked(3, 0), asked(4, 0, None), asked(5, None), asked(9, 14, "Approved")], {}),
    ([asked(9, 15, "Approved")], {1: 0, 3: 0}),  # the clock alone makes returns 1 and 3 due
    ([asked(3, 0, "Rejected"), asked(1, 0), asked(4, 0)], {1: 0, 4: 0}),  # a late decision, a repeat, and the status of 4
    ([asked(2, 3), asked(6, 1, "pending")], {1: 0, 4: 0}),  # 2 was returned earlier than known; 6 has another status
    ([asked(2, None, "Approved"), asked(5, 2), asked(9, 40, "Approved")], {1: 0, 4: 0, 5: 2}),
    ([asked(1, -3)], {1: -3, 4: 0, 5: 2}),
]


def test_alerts_follow_the_clock_and_late_decisions(spark):
    base = tempfile.mkdtemp(prefix="alerts-")
    for rows, want in BATCHES:
        spark.createDataFrame(rows, schemas.SALE_RETURNS).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        query = alerts.start_pending_return_alerts(sources.landed_returns(spark, f"{base}/landing"), f"{base}/state", f"{base}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
        got = {r.return_id: ((r.return_date - dt.date(2024, 1, 1)).days, (r.due_date - r.return_date).days) for r in alerts.open_alerts(spark, f"{base}/state").collect()}
        assert got == {i: (day, 14) for i, day in want.items()}
    raised = spark.read.parquet(f"{base}/state/alerts").where("open and return_id = 1").count()
    assert raised == 2  # once, and again with its earlier date


def test_returns_of_many_days_are_stored_in_few_files(spark):
    base = tempfile.mkdtemp(prefix="alerts-")
    rows = [asked(i, i % 300) for i in range(1200)]
    alerts.PendingReturnAlerts(base)(alerts.return_states(spark.createDataFrame(rows, schemas.SALE_RETURNS).repartition(4)), 0)
    assert len(spark.read.parquet(f"{base}/returns").inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert alerts.open_alerts(spark, base).count() == 1200 - 4 * 15
