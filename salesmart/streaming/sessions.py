"""Unbroken runs of deliveries per store, kept current as sales land in any order.

Spark's state store keeps when each sale arrived.  A micro-batch therefore knows
what its rows add: their number, and which arrivals of a sale are the first for
at least the allowed gap.  It sums both per store and day, merges them with the
sessions stored by the batch before, and stores all sessions anew, which are few.
A batch thus costs what landed, not what landed before.

Arrivals of one sale that lie further apart count once each, until their sessions
are joined.  Such pairs are logged, and reading the sessions takes them off.
Every batch replaces its own folders, so a restart counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.sources.sinks import table_exists
from salesmart.streaming.sinks import write_upsert_batch

HOUR = 3_600_000_000  # microseconds
SESSION = "store_id bigint, session_start timestamp, session_end timestamp, rows_landed bigint, firsts bigint"


def sale_arrivals(landed: DataFrame) -> DataFrame:
    """When each store's sales arrived, with the micro-batch time at which each arrival was read."""
    rows = landed.where("store_id is not null").select("store_id", "sale_id", "ingest_ts", F.current_timestamp().alias("read"))
    return rows.groupBy("store_id", "sale_id").agg(F.collect_list(F.struct("ingest_ts", "read")).alias("arrivals"))


def _between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


class LandingSessions:
    """A ``foreachBatch`` function over changed :func:`sale_arrivals` that merges them into the sessions under ``base``."""

    def __init__(self, base: str, gap_hours: int = 48):
        self.base, self.gap = base.rstrip("/"), gap_hours * HOUR

    def _firsts(self, arrivals: Column) -> Column:
        """The arrivals that follow none within the gap, each with the last one before it."""
        times = F.array_sort(F.array_distinct(F.transform(arrivals, lambda a: a.ingest_ts)))
        pairs = F.transform(times, lambda t, i: F.struct(F.get(times, i - 1).alias("before"), t.alias("at")))
        return F.filter(pairs, lambda p: p.before.isNull() | (_between(p.before, p.at) >= self.gap))

    def _merged(self, parts: DataFrame) -> DataFrame:
        """Sessions joined wherever less than the gap lies between them."""
        store = Window.partitionBy("store_id").orderBy("session_start", "session_end")
        end = F.max("session_end").over(store.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.when(_between(end, F.col("session_start")) < self.gap, 0).otherwise(1)
        return (
            parts.withColumn("opens", opens)
            .withColumn("session", F.sum("opens").over(store.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("store_id", "session")
            .agg(
                F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                F.sum("rows_landed").alias("rows_landed"), F.sum("firsts").alias("firsts"),
            )
            .drop("session")
        )

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        now = F.array_max(F.transform("arrivals", lambda a: a.read))
        known = F.filter("arrivals", lambda a: a.read < F.col("now"))
        changed = (
            changed.withColumn("now", now)
            .select("store_id", F.filter("arrivals", lambda a: a.read == F.col("now")).alias("new"), self._firsts(F.col("arrivals")).alias("firsts"), self._firsts(known).alias("old"))
            .select("store_id", "new", F.array_except("firsts", "old").alias("gained"), F.array_except("old", "firsts").alias("lost"))
            .persist()
        )
        try:
            signed = lambda column, sign: F.transform(column, lambda p: F.struct(p.before.alias("before"), p.at.alias("at"), F.lit(sign).alias("sign")))
            firsts = changed.select("store_id", F.explode(F.concat(signed("gained", 1), signed("lost", -1))).alias("f")).select("store_id", "f.*")
            write_upsert_batch(firsts.where("before is not null"), batch_id, f"{self.base}/pairs")
            landed = changed.select("store_id", F.explode("new.ingest_ts").alias("at"), F.lit(1).alias("rows"), F.lit(0).alias("sign"))
            # Rows of one day always share a session, so a busy store is summed before its days are compared.
            days = (
                landed.union(firsts.select("store_id", "at", F.lit(0), "sign"))
                .groupBy("store_id", F.to_date("at").alias("day"))
                .agg(F.min("at").alias("session_start"), F.max("at").alias("session_end"), F.sum("rows").alias("rows_landed"), F.sum("sign").alias("firsts"))
                .drop("day")
            )
            write_upsert_batch(self._merged(days.union(stored_sessions(spark, self.base, batch_id))), batch_id, f"{self.base}/sessions")
        finally:
            changed.unpersist()


def stored_sessions(spark: SparkSession, base: str, before_batch: int | None = None) -> DataFrame:
    """The sessions that the latest batch stored, or the latest one before a given batch."""
    path = f"{base.rstrip('/')}/sessions"
    if table_exists(spark, path):
        log = spark.read.parquet(path)
        log = log if before_batch is None else log.where(F.col("batch_id") < before_batch)
        latest = log.select(F.max("batch_id")).first()[0]
        if latest is not None:
            return log.where(F.col("batch_id") == latest).drop("batch_id")
    return spark.createDataFrame([], SESSION)


def start_landing_sessions(landed: DataFrame, base: str, checkpoint: str, gap_hours: int = 48, available_now: bool = True, interval: str | None = None):
    """Keep the sessions under ``base`` current as sales land; progress is kept in ``checkpoint``."""
    writer = sale_arrivals(landed).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(LandingSessions(base, gap_hours))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")).start()


def landing_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each store's sessions with their rows, distinct sales and the silence before them."""
    sessions = stored_sessions(spark, base)
    path = f"{base.rstrip('/')}/pairs"
    pairs = spark.read.parquet(path) if table_exists(spark, path) else spark.createDataFrame([], "store_id bigint, before timestamp, at timestamp, sign int")
    pairs = pairs.groupBy("store_id", "before", "at").agg(F.sum("sign").alias("sales")).where("sales > 0")
    # A pair counts where the session that holds its later arrival began before the earlier one.
    store = Window.partitionBy("store_id").orderBy("at", F.col("session_start").isNull())
    marks = sessions.select("store_id", F.col("session_start").alias("at"), "session_start", F.lit(None).cast("timestamp").alias("before"), F.lit(0).alias("sales"))
    repeated = (
        marks.union(pairs.select("store_id", "at", F.lit(None).cast("timestamp"), "before", "sales"))
        .withColumn("session_start", F.last("session_start", ignorenulls=True).over(store))
        .where("before >= session_start")
        .groupBy("store_id", "session_start")
        .agg(F.sum("sales").alias("repeated"))
    )
    earlier = F.lag("session_end").over(Window.partitionBy("store_id").orderBy("session_start"))
    return sessions.join(repeated, ["store_id", "session_start"], "left").select(
        "store_id", "session_start", "session_end", "rows_landed",
        (F.col("firsts") - F.coalesce("repeated", F.lit(0))).alias("sales"),
        (_between(earlier, F.col("session_start")) / HOUR).alias("silent_hours"),
    )
