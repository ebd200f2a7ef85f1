"""Alerts for returns that wait too long for a decision.

Spark's state store keeps what is known of every return.  Each micro-batch
writes the returns it touched to ``returns``, under every return date they have
had, and moves the clock to the latest return date received.  So the returns that
fall due without any new row are found under the few dates that the clock has
passed since the last batch.  Each file is sorted by these dates, so a read skips
the others; a folder for each date would mean a file for each date and task.  ``alerts`` logs each alert raised or withdrawn.

All logs have a folder for each batch.  A batch reads only earlier ones and
replaces its own, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.dedup import latest_version
from salesmart.sources.sinks import table_exists
from salesmart.streaming.sinks import write_upsert_batch

ALERT = "return_id bigint, return_date date, open boolean"


def return_states(returns: DataFrame) -> DataFrame:
    """What all rows of a return say together; repeats and their order make no difference."""
    status = F.col("return_status")
    return returns.groupBy("return_id").agg(
        F.min("return_date").alias("return_date"),
        F.collect_set("return_date").alias("dates"),
        F.coalesce(F.bool_or(status == "Pending"), F.lit(False)).alias("pending"),
        F.coalesce(F.bool_or(status != "Pending"), F.lit(False)).alias("decided"),
    )


class PendingReturnAlerts:
    """A ``foreachBatch`` function over changed return states that raises and withdraws alerts under ``base``."""

    def __init__(self, base: str, days: int = 14):
        self.base, self.days = base.rstrip("/"), days

    def _earlier(self, spark: SparkSession, log: str, batch_id: int) -> DataFrame | None:
        path = f"{self.base}/{log}"
        return spark.read.parquet(path).where(F.col("batch_id") < batch_id) if table_exists(spark, path) else None

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        path = f"{self.base}/returns/batch_id={batch_id}"
        rows = changed.withColumn("under", F.explode("dates")).drop("dates")
        rows.sortWithinPartitions("under").write.mode("overwrite").parquet(path)
        changed = spark.read.schema(rows.schema).parquet(path)
        clock = changed.agg(F.max("under")).first()[0]
        known = self._earlier(spark, "clock", batch_id)
        before = known.agg(F.max("clock")).first()[0] if known is not None else None
        now = max((day for day in (clock, before) if day), default=None)
        write_upsert_batch(spark.createDataFrame([(now,)], "clock date"), batch_id, f"{self.base}/clock")

        touched = changed.drop("under").distinct()
        returns = self._earlier(spark, "returns", batch_id)
        if returns is not None and before and now > before:
            due = [before - dt.timedelta(self.days), now - dt.timedelta(self.days)]
            passed = latest_version(returns.where((F.col("under") >= due[0]) & (F.col("under") < due[1])), "return_id", "batch_id")
            touched = touched.union(passed.join(touched, "return_id", "left_anti").select(touched.columns))
        late = F.col("return_date") < F.date_sub(F.lit(now), self.days)
        alerts = touched.select("return_id", "return_date", F.coalesce(F.col("pending") & ~F.col("decided") & late, F.lit(False)).alias("open"))
        raised = self._earlier(spark, "alerts", batch_id)
        if raised is None:
            alerts = alerts.where("open")
        else:
            held = latest_version(raised, "return_id", "batch_id").where("open").select("return_id", F.col("return_date").alias("_date"))
            new = F.col("open") & ~F.col("return_date").eqNullSafe(F.col("_date"))
            alerts = alerts.join(held, "return_id", "left").where(new | (~F.col("open") & F.col("_date").isNotNull())).drop("_date")
        write_upsert_batch(alerts, batch_id, f"{self.base}/alerts")


def start_pending_return_alerts(returns: DataFrame, base: str, checkpoint: str, days: int = 14, available_now: bool = True, interval: str | None = None):
    """Keep the alerts under ``base`` current as return requests land; progress is kept in ``checkpoint``."""
    writer = return_states(returns).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(PendingReturnAlerts(base, days))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")).start()


def open_alerts(spark: SparkSession, base: str, days: int = 14) -> DataFrame:
    """The alerts that are open now: return_id, return_date and due_date."""
    path = f"{base.rstrip('/')}/alerts"
    log = spark.read.parquet(path) if table_exists(spark, path) else spark.createDataFrame([], f"{ALERT}, batch_id int")
    return latest_version(log, "return_id", "batch_id").where("open").select("return_id", "return_date", F.date_add("return_date", days).alias("due_date"))
