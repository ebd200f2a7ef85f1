"""Keep the five gold tables current from landed batches of sales.

A batch costs what it changes.  Of each sale it touches, the version that
counted so far is taken out again and the new one is added, as signed rows; sums
and counts of a group follow from those alone.  What sums can't tell is looked
up in logs, each divided so that a batch reads only the parts it touches:

* ``versions``: every version of a sale that was newest when it landed, by range of sale ids;
* ``buyers``: sales by group (as a hash) and customer, for distinct customers, by customer bucket;
* ``amounts``: sales by group and amount, for least and greatest amounts, by sale month;
* ``gold``: the new state of every group that a batch changed;
* ``changes``: the signed sales of each batch with their group in each table, which explain every change of the gold tables;
* ``sums``: what those add up to in each group they touch.

Every log has a folder for each batch.  A batch reads only the folders before its
own and replaces its own, so running it again after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import as_double, ratio_pct, rounded_ratio
from salesmart.operators.cleaning import clean_latest_sales
from salesmart.operators.dedup import latest_version
from salesmart.operators.enrich import enrich_sales
from salesmart.operators.marts import PRODUCT_KEYS, STORE_KEYS
from salesmart.sources.sinks import table_exists

IDS_TOGETHER = 1 << 20  # sale ids in one part of the versions
BUCKETS = 64  # parts of the buyers

#: The keys of each table, with their types.
KEYS = {
    "monthly_summary": {"year": "int", "month": "int", "region_name": "string", "zone": "string"},
    "product_summary": dict.fromkeys(PRODUCT_KEYS, "string") | {"product_id": "bigint"},
    "segment_summary": {"segment": "string", "region_name": "string", "year": "int", "month": "int"},
    "store_summary": dict.fromkeys(STORE_KEYS, "string") | {"store_id": "bigint"},
    "payment_summary": {"payment_method": "string", "year": "int", "month": "int"},
}
#: The measures of each table, in order, by the columns that hold them in the log.
MEASURES = {
    "monthly_summary": ["total_sales", "total_profit", "total_discount", "total_tax", "total_orders", "unique_customers", "avg_order_value", "max_order_value", "min_order_value", "profit_margin_pct"],
    "product_summary": ["total_sales:total_revenue", "total_profit", "total_units_sold", "total_orders", "avg_order_value:avg_sale_value", "unique_customers", "profit_margin_pct"],
    "segment_summary": ["total_sales", "total_orders", "unique_customers", "avg_order_value", "total_discount"],
    "store_summary": ["total_sales", "total_profit", "total_orders", "unique_customers", "avg_order_value"],
    "payment_summary": ["total_sales", "total_orders", "avg_order_value"],
}
SUMS = {"total_sales": "final_amount", "total_profit": "profit", "total_discount": "discount_amount", "total_tax": "tax_amount", "total_units_sold": "quantity"}
COUNTS = ("total_orders", "unique_customers")
GROUP = ["table_name", "group"]
#: The tables that count distinct customers.
BUYERS = [name for name, measures in MEASURES.items() if "unique_customers" in measures]


def _by_group(changes: DataFrame, names: Iterable[str], *values: str) -> DataFrame:
    """Each change once for each of the named tables, with its group there."""
    groups = F.array(*(F.struct(F.lit(name).alias("table_name"), F.col(name).alias("group")) for name in names))
    return changes.select(F.inline(groups), *values)


class GoldRefresh:
    """A ``foreachBatch`` function that merges a batch of raw sales into the gold tables under ``base``.

    ``dims`` holds the cleaned dimensions by name; they stay as they are.  Sales
    may land late, in any order and again.
    """

    def __init__(self, dims: Mapping[str, DataFrame], base: str):
        self.dims, self.base = dict(dims), base.rstrip("/")

    def _before(self, spark: SparkSession, log: str, batch_id: int) -> DataFrame | None:
        path = f"{self.base}/{log}"
        if not table_exists(spark, path):
            return None
        return spark.read.parquet(path).where(F.col("batch_id") < batch_id)

    def _write(self, rows: DataFrame, log: str, batch_id: int, *parts: str) -> DataFrame:
        path = f"{self.base}/{log}/batch_id={batch_id}"
        writer = (rows.hint("rebalance", *parts) if parts else rows).write.mode("overwrite")
        (writer.partitionBy(*parts) if parts else writer).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def _enriched(self, signed: DataFrame) -> DataFrame:
        names = ("customers", "products", "stores", "regions", "promotions")
        return enrich_sales(clean_latest_sales(signed, "sign"), *(self.dims[n] for n in names), kept=("sign",))

    def _changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Enriched sales that stop counting (sign -1) and that count from now on (1)."""
        spark, columns = batch.sparkSession, batch.columns
        ids = F.floor(F.col("sale_id") / IDS_TOGETHER).alias("ids")
        newest, earlier = latest_version(batch, "sale_id", "ingest_ts").select("*", ids), self._before(spark, "versions", batch_id)
        if earlier is None:
            return self._enriched(self._write(newest, "versions", batch_id, "ids").select(*columns, F.lit(1).alias("sign")))
        touched = [r.ids for r in batch.select(ids).distinct().collect()]
        known = latest_version(earlier.where(F.col("ids").isin(touched)).select(columns), "sale_id", "ingest_ts")
        last = known.select("sale_id", F.col("ingest_ts").alias("_last"))
        newest = newest.join(last, "sale_id", "left").where("_last is null or ingest_ts > _last").drop("_last")
        newest = self._write(newest, "versions", batch_id, "ids")
        replaced = known.join(newest.select("sale_id"), "sale_id", "left_semi")
        return self._enriched(newest.select(*columns, F.lit(1).alias("sign")).union(replaced.select(*columns, F.lit(-1).alias("sign"))))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        groups = [F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}).alias(name) for name, keys in KEYS.items()]
        values = ["customer_id", "year", "month", "sign", *SUMS.values()]
        changes = self._write(self._changes(batch, batch_id).select(*groups, *values), "changes", batch_id)
        sums = [F.sum("sign").alias("total_orders")]
        for name, c in SUMS.items():
            kind = "bigint" if c == "quantity" else "decimal(28,2)"
            sums.append(F.coalesce(F.sum(F.col("sign") * F.col(c)), F.lit(0)).cast(kind).alias(name))
            sums.append(F.sum(F.when(F.col(c).isNotNull(), F.col("sign")).otherwise(0)).alias(f"known_{name}"))
        new = self._write(_by_group(changes, KEYS, "sign", *SUMS.values()).groupBy(GROUP).agg(*sums), "sums", batch_id)
        touched = new.select(GROUP)
        new = new.withColumn("group_hash", F.xxhash64(*GROUP)).join(self._new_customers(changes, batch_id), "group_hash", "left")
        new = new.drop("group_hash").fillna(0, ["unique_customers"])

        earlier = self._before(batch.sparkSession, "gold", batch_id)
        if earlier is not None:
            held = latest_version(earlier.join(touched, GROUP, "left_semi"), GROUP, "batch_id").select(new.columns)
            added = [F.sum(c).cast(new.schema[c].dataType).alias(c) for c in new.columns if c not in GROUP]
            new = new.union(held).groupBy(GROUP).agg(*added)
        self._write(new.join(self._extremes(changes, touched, batch_id), GROUP, "left"), "gold", batch_id)

    def _new_customers(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """By how many the distinct customers of each changed group grow or fall."""
        pair = ["group_hash", "customer_id"]
        bucket = F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).alias("bucket")
        sales = _by_group(changes, BUYERS, "customer_id", "sign").select(F.xxhash64(*GROUP).alias("group_hash"), "customer_id", "sign")
        sales = sales.groupBy(pair).agg(F.sum("sign").alias("n")).where("n != 0").select("*", bucket)
        sales = self._write(sales, "buyers", batch_id, "bucket")
        earlier = self._before(changes.sparkSession, "buyers", batch_id)
        if earlier is None:
            return sales.groupBy("group_hash").agg(F.count("*").alias("unique_customers"))
        touched = [r.bucket for r in sales.select("bucket").distinct().collect()]
        held = earlier.where(F.col("bucket").isin(touched)).select(*pair, F.lit(0).alias("n"), F.col("n").alias("held"))
        both = sales.select(*pair, "n", F.lit(0).alias("held")).union(held).groupBy(pair).agg(F.sum("n").alias("n"), F.sum("held").alias("held")).where("n != 0")
        step = F.expr("cast(held + n > 0 as bigint) - cast(held > 0 as bigint)")
        return both.groupBy("group_hash").agg(F.sum(step).alias("unique_customers"))

    def _extremes(self, changes: DataFrame, touched: DataFrame, batch_id: int) -> DataFrame:
        """The greatest and least amounts now in each ``touched`` group of the monthly table."""
        amount = [*GROUP, "final_amount"]
        sales = _by_group(changes, ["monthly_summary"], "final_amount", "year", "month", "sign")
        sales = sales.groupBy(*amount, "year", "month").agg(F.sum("sign").alias("n")).where("n != 0")
        sales = self._write(sales, "amounts", batch_id, "year", "month")
        every = sales.select(*amount, "n")
        earlier = self._before(changes.sparkSession, "amounts", batch_id)
        if earlier is not None:
            groups, in_months = touched.where(F.col("table_name") == "monthly_summary"), F.lit(False)
            for year, month in groups.select(F.inline(F.array(F.from_json("group", "year int, month int")))).distinct().collect():
                in_months |= F.col("year").eqNullSafe(F.lit(year)) & F.col("month").eqNullSafe(F.lit(month))
            every = every.union(earlier.where(in_months).join(groups, GROUP, "left_semi").select(*amount, "n"))
        left = every.groupBy(amount).agg(F.sum("n").alias("n")).where("n > 0")
        return left.groupBy(GROUP).agg(F.max("final_amount").alias("max_order_value"), F.min("final_amount").alias("min_order_value"))


def start_gold_refresh(sales: DataFrame, dims: Mapping[str, DataFrame], base: str, checkpoint: str, available_now: bool = True, interval: str | None = None):
    """Merge every landed micro-batch; progress is kept in ``checkpoint``, which belongs to ``base``."""
    writer = sales.writeStream.option("checkpointLocation", checkpoint).foreachBatch(GoldRefresh(dims, base))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")).start()


def read_gold(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One of the gold tables as it is now, with the columns that a full run gives it."""
    log = spark.read.parquet(f"{base.rstrip('/')}/gold").where(F.col("table_name") == name)
    now = latest_version(log, GROUP, "batch_id").where("total_orders > 0")
    now = now.withColumns({c: F.when(F.col(f"known_{c}") > 0, F.col(c)) for c in SUMS})  # a sum over nulls alone is null
    now = now.withColumns({
        "avg_order_value": rounded_ratio(F.col("total_sales"), F.col("total_orders")),
        "profit_margin_pct": ratio_pct(F.col("total_profit"), F.col("total_sales")),
    })
    keys = F.from_json("group", ", ".join(f"{key} {kind}" for key, kind in KEYS[name].items()))
    columns = [keys[key].alias(key) for key in KEYS[name]]
    for source, _, title in (m.partition(":") for m in MEASURES[name]):
        whole = source in (*COUNTS, "total_units_sold")
        columns.append((F.col(source) if whole else as_double(source)).alias(title or source))
    return now.select(columns)


def gold_totals(spark: SparkSession, base: str) -> DataFrame:
    """Rows, orders and sales of each gold table; orders and sales agree between them."""
    log = latest_version(spark.read.parquet(f"{base.rstrip('/')}/gold"), GROUP, "batch_id").where("total_orders > 0")
    names = spark.createDataFrame([(name,) for name in KEYS], "table_name string")
    totals = log.groupBy("table_name").agg(F.count("*").alias("row_count"), F.sum("total_orders").alias("total_orders"), F.sum("total_sales").cast("double").alias("total_sales"))
    return F.broadcast(names).join(totals, "table_name", "left").fillna(0)
