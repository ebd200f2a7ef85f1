"""Streaming jobs over landed sales.

* ``incremental_sales_ingest``: append landed rows to a bronze table
  partitioned by landing date, dropping exact re-deliveries.  Each micro-batch
  is compared with the landing dates it touches, so there is no state to
  expire and no row is too late.
* ``sales_dedup``: each sale id passes once, at its least ``ingest_ts``.
  Spark's built-in streaming dedup keeps whichever row of a micro-batch it
  sees first, so a streaming ``min_by`` aggregate per sale id (JVM state,
  no Python) keeps the earliest row and the batch the id was first seen in.
* ``daily_store_revenue``: first arrivals summed per store and sale day,
  merged into stored totals each micro-batch; late rows update their day.
* ``landing_monitor``: hourly windows on ``ingest_ts`` closed by a watermark.
* ``returns_match``: a stream-stream join of distinct returns to the first
  arrival of each sale, whichever lands first, within a 0-90 day window.

Each ``start_*`` function returns the running ``StreamingQuery``; pass
``available_now=True`` to process what has landed and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.columns import utc_date
from salesmart.schemas import SALES_TRANSACTIONS
from salesmart.sources.sinks import table_exists
from salesmart.streaming.sinks import read_upsert_log, upsert_writer, write_upsert_batch

def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


# Landing -----------------------------------------------------------------------------


def append_new_landings(batch: DataFrame, table: str) -> None:
    """Append the rows of a micro-batch that the table does not hold yet, by landing date.

    Rows equal in (sale_id, ingest_ts) are copies.  A copy has the same landing
    date, so only the dates in the batch are read.  A batch that is replayed
    after a failure finds what it has already written.
    """
    spark = batch.sparkSession
    new = batch.dropDuplicates(["sale_id", "ingest_ts"]).withColumn("landing_date", utc_date("ingest_ts"))
    if table_exists(spark, table):
        dates = [r.landing_date for r in new.select("landing_date").distinct().collect()]
        held = spark.read.schema(new.schema).parquet(table).where(F.col("landing_date").isin(dates))
        new = new.join(held.select("landing_date", "sale_id", "ingest_ts"), ["landing_date", "sale_id", "ingest_ts"], "left_anti")
    new.hint("rebalance", "landing_date").write.mode("append").partitionBy("landing_date").parquet(table)


def start_incremental_sales_ingest(
    sales: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append landed sales to a Parquet table partitioned by landing_date, each distinct row once."""
    writer = sales.writeStream.foreachBatch(lambda batch, _: append_new_landings(batch, table))
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now, interval).start()


# First arrivals -------------------------------------------------------------------------


def first_arrival_state(sales: DataFrame) -> DataFrame:
    """Streaming aggregate per sale id: its earliest row and the micro-batches it was first and last seen in.

    The batch time is projected before aggregating (an aggregate may not
    evaluate it directly).  Run in update mode, a micro-batch emits every id
    it touched; an id seen for the first time has first == last seen, and
    its row is the earliest of all its rows in that batch.  Micro-batch
    timestamps differ between batches, since each batch takes longer than
    the timestamp's millisecond resolution.
    """
    row = F.struct(*[F.col(c) for c in SALES_TRANSACTIONS.fieldNames()])
    return (
        sales.withColumn("_seen", F.current_timestamp())
        .groupBy("sale_id")
        .agg(
            F.min_by(row, F.col("ingest_ts")).alias("row"),
            F.min("_seen").alias("_first_seen"),
            F.max("_seen").alias("_last_seen"),
        )
    )


def new_first_arrivals(state_updates: DataFrame) -> DataFrame:
    """From one micro-batch of first_arrival_state output, the ids that arrived in that batch."""
    return state_updates.where(F.col("_first_seen") == F.col("_last_seen")).select("row.*")


def start_sales_dedup(
    sales: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append the first arrival of every sale id to a Parquet table, once per id.

    Each micro-batch writes its new ids to ``<table>/batch_id=<n>``; a
    replayed batch rewrites its own folder with the same rows.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        write_upsert_batch(new_first_arrivals(df), batch_id, table)

    writer = (
        first_arrival_state(sales)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return _trigger(writer, available_now, interval).start()


# Daily store revenue ------------------------------------------------------------------

REVENUE_KEYS = ("store_id", "sale_date")


def revenue_increments(first: DataFrame) -> DataFrame:
    """Completed, positive first arrivals summed per store and sale day."""
    return (
        first.where(
            (F.col("sale_status") == F.lit("Completed"))
            & (F.col("final_amount") > 0)
            & F.col("store_id").isNotNull()
            & F.col("sale_date").isNotNull()
        )
        .groupBy(*REVENUE_KEYS)
        .agg(F.count(F.lit(1)).alias("completed_orders"), F.sum("final_amount").alias("revenue"))
    )


def start_daily_store_revenue(
    sales: DataFrame, log_path: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep per-day store revenue current as first arrivals land; late sales update their day.

    Each micro-batch adds its increments to the totals stored by earlier
    batches (read from the upsert log, restricted to batches before this
    one, so a replay computes the same totals) and writes the changed days.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        inc = revenue_increments(new_first_arrivals(df))
        if table_exists(spark, log_path):
            earlier = read_upsert_log(spark, log_path, list(REVENUE_KEYS), before_batch=batch_id)
            prev = earlier.join(inc.select(*REVENUE_KEYS), list(REVENUE_KEYS), "left_semi").select(
                *REVENUE_KEYS,
                F.col("completed_orders").alias("_orders"),
                F.col("revenue").alias("_revenue"),
            )
            inc = inc.join(prev, list(REVENUE_KEYS), "left").select(
                *REVENUE_KEYS,
                (F.col("completed_orders") + F.coalesce(F.col("_orders"), F.lit(0))).alias("completed_orders"),
                (F.col("revenue") + F.coalesce(F.col("_revenue"), F.lit(0))).alias("revenue"),
            )
        write_upsert_batch(
            inc.select(
                *REVENUE_KEYS,
                F.col("completed_orders").cast("bigint").alias("completed_orders"),
                F.col("revenue").cast("decimal(28,2)").alias("revenue"),
            ),
            batch_id,
            log_path,
        )

    writer = (
        first_arrival_state(sales)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return _trigger(writer, available_now, interval).start()


# Landing monitor -------------------------------------------------------------------------


def landing_monitor(sales: DataFrame, watermark: str = "1 hour", late_days: int = 7) -> DataFrame:
    """Rows landed per UTC hour of ingest_ts, with late and undated counts; windows close by watermark."""
    late = F.datediff(utc_date("ingest_ts"), F.col("sale_date")) > late_days
    return (
        sales.withWatermark("ingest_ts", watermark)
        .groupBy(F.window("ingest_ts", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("rows_landed"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
            F.count_if(F.col("sale_date").isNull()).alias("missing_date_rows"),
        )
        .select(F.col("w.start").alias("window_start"), "rows_landed", "late_rows", "missing_date_rows")
    )


def start_landing_monitor(
    sales: DataFrame,
    log_path: str,
    checkpoint: str,
    watermark: str = "1 hour",
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Hourly landing counts, updated in place through an upsert log until the hour closes."""
    writer = (
        landing_monitor(sales, watermark)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_writer(log_path))
    )
    return _trigger(writer, available_now, interval).start()


# Returns to sales ------------------------------------------------------------------------


def returns_match(returns: DataFrame, first_sales: DataFrame, max_days: int = 90) -> DataFrame:
    """Distinct returns joined to the first arrival of their sale within ``max_days`` after it.

    Both sides may be streams.  Sales can land months after they were made, so
    nothing expires: the state keeps the columns of the result, and of the
    returns already seen their id and a hash of their content.
    """
    sales = first_sales.select(
        "sale_id", F.col("sale_date").alias("_sale_date"), F.col("final_amount").alias("_final_amount")
    ).dropDuplicates(["sale_id"])
    days = F.datediff(F.col("return_date"), F.col("_sale_date"))
    return (
        returns.where(F.col("return_id").isNotNull() & F.col("sale_id").isNotNull() & F.col("return_date").isNotNull())
        .withColumn("_content", F.xxhash64(F.to_json(F.struct(*returns.columns))))
        .select("return_id", "sale_id", "return_status", "refund_amount", "return_date", "_content")
        .dropDuplicates(["return_id", "_content"])
        .join(sales, "sale_id", "inner")
        .where(days.between(0, max_days))
        .select(
            "return_id",
            "sale_id",
            "return_status",
            "refund_amount",
            F.col("_sale_date").alias("sale_date"),
            F.col("_final_amount").alias("final_amount"),
            days.alias("days_to_return"),
        )
    )


def start_returns_match(
    returns: DataFrame,
    first_sales: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append matched returns to a Parquet table.

    ``first_sales`` streams the table of the first-arrival job, so a return that
    lands before its sale is matched once the sale is there.
    """
    writer = (
        returns_match(returns, first_sales)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()
