"""Where revenue comes from and how it changed: reconciliation, restatements, promotions and regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import as_double, utc_date
from salesmart.operators.analytics import SUMS, sale_versions
from salesmart.operators.cleaning import is_clean_sale
from salesmart.operators.dedup import latest_version
from salesmart.operators.enrich import broadcast_all_if_small, broadcast_if_small

BASELINE_DAYS = 28


def revenue_reconciliation(raw_sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per month of the sale, what lies between the raw amount and the gold amount.

    raw = repeated deliveries + superseded versions + rejected sales + clean
    sales, and gold = clean + what promotions listed more than once add.  Sales
    without a date share a row with null year and month.
    """
    versions = sale_versions(
        raw_sales, ["customer_id", "product_id", "promo_id", "final_amount", "sale_status", "sale_date"]
    )
    listings = promotions.groupBy("promo_id").agg(F.count(F.lit(1)).alias("listings"))
    amount = F.coalesce("final_amount", F.lit(0))
    old = F.col("ingest_ts") < F.col("latest_ts")
    clean = ~old & F.coalesce(is_clean_sale(), F.lit(False))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(SUMS)

    return (
        versions.join(broadcast_if_small(listings), "promo_id", "left")
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(
            total(amount * F.col("copies")).alias("raw_amount"),
            total(amount * (F.col("copies") - 1)).alias("repeated_amount"),
            total(F.when(old, amount)).alias("superseded_amount"),
            total(F.when(~old & ~clean, amount)).alias("rejected_amount"),
            total(F.when(clean, amount)).alias("clean_amount"),
            total(F.when(clean, amount * (F.coalesce("listings", F.lit(1)) - 1))).alias("fanout_amount"),
        )
        .withColumn("gold_amount", (F.col("clean_amount") + F.col("fanout_amount")).cast(SUMS))
    )


def revenue_restatements(raw_sales: DataFrame) -> DataFrame:
    """Revenue per sale month as it was known at each month-end close, and its change since the close before.

    A sale counts from the close after which its version landed until the close
    that saw a newer one, so each version adds to one close and is taken back at
    another.  Sums of these changes give every close from one pass.
    """
    landed = raw_sales.withColumn("close_month", F.trunc(utc_date("ingest_ts"), "month"))
    known = latest_version(landed, ["sale_id", "close_month"], "ingest_ts").withColumn(
        "until", F.lead("close_month").over(Window.partitionBy("sale_id").orderBy("close_month"))
    )
    enters = F.struct("close_month", F.lit(1).alias("orders"), F.col("final_amount").alias("amount"))
    leaves = F.struct(F.col("until").alias("close_month"), F.lit(-1).alias("orders"), (-F.col("final_amount")).alias("amount"))
    changes = (
        known.where(is_clean_sale())
        .select(F.trunc("sale_date", "month").alias("sale_month"), F.explode(F.array(enters, leaves)).alias("c"))
        .where("c.close_month is not null")
        .groupBy("sale_month", "c.close_month")
        .agg(F.sum("c.orders").alias("orders"), F.sum("c.amount").alias("change"))
    )
    # Both lists below hold months, so they stay short however many sales there are.
    closes = landed.select(F.collect_set("close_month")).scalar()
    every = (
        changes.groupBy("sale_month")
        .agg(F.min("close_month").alias("since"))
        .withColumn("close_month", F.explode(closes))
        .where("close_month >= since")
    )
    filled = every.alias("e").join(
        changes.alias("c"),
        F.col("e.sale_month").eqNullSafe(F.col("c.sale_month")) & (F.col("e.close_month") == F.col("c.close_month")),
        "left",
    )
    so_far = Window.partitionBy("e.sale_month").orderBy("e.close_month")
    return filled.select(
        "e.close_month",
        "e.sale_month",
        F.sum(F.coalesce("orders", F.lit(0))).over(so_far).cast("bigint").alias("orders"),
        F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast(SUMS).alias("revenue"),
        F.coalesce("change", F.lit(0)).cast(SUMS).alias("change"),
    )


def promotion_uplift(clean_sales: DataFrame, clean_products: DataFrame, promotions: DataFrame) -> DataFrame:
    """Daily sales of the promoted category during each promotion against the four weeks before it.

    A promotion of category 'All' covers every sale.  Promotions end with the
    last sale date at the latest, and one without a start date covers nothing.
    Sales are summed per category and day first, and each promotion is spread
    over its days, so the join is an equality on category and day.
    """
    per_product = (
        clean_sales.where(F.col("sale_date").isNotNull())
        .groupBy("product_id", "sale_date")
        .agg(F.sum("final_amount").alias("amount"))
    )
    categories = broadcast_if_small(clean_products.select("product_id", "product_category"))
    daily = (
        per_product.join(categories, "product_id", "left")
        .withColumn("category", F.explode(F.array_distinct(F.array("product_category", F.lit("All")))))
        .groupBy("category", F.col("sale_date").alias("day"))
        .agg(F.sum("amount").alias("amount"))
    )
    last = clean_sales.select(F.max("sale_date")).scalar()
    stop = F.least("end_date", last)
    first_day = F.date_sub("start_date", BASELINE_DAYS)
    spread = (
        promotions.groupBy(*promotions.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("days", F.greatest(F.coalesce(F.datediff(stop, "start_date") + 1, F.lit(0)), F.lit(0)))
        .withColumn("day", F.explode_outer(F.sequence(first_day, F.greatest(stop, F.date_sub("start_date", 1)))))
    )
    during = F.col("day") >= F.col("start_date")
    sums = (
        spread.join(daily, ["category", "day"], "left")
        .groupBy(*promotions.columns, "copies", "days")
        .agg(
            F.coalesce(F.sum(F.when(during, F.col("amount"))), F.lit(0)).cast(SUMS).alias("promo_sales"),
            F.coalesce(F.sum(F.when(~during, F.col("amount"))), F.lit(0)).cast(SUMS).alias("baseline_sales"),
        )
    )
    per_day = as_double("promo_sales") / F.col("days")
    before = as_double("baseline_sales") / BASELINE_DAYS
    uplift = F.when((F.col("days") > 0) & (F.col("baseline_sales") > 0), (per_day - before) / before * 100)
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select(
        *promotions.columns, "days", "promo_sales", "baseline_sales", uplift.alias("uplift_pct")
    )


def cross_region_sales(
    clean_sales: DataFrame, clean_customers: DataFrame, clean_stores: DataFrame, clean_regions: DataFrame
) -> DataFrame:
    """Sales between each home region of customers and each region of stores, with its share of the home region.

    Unknown regions, such as that of the web shop, are null and form a group.
    """
    names = clean_regions.select("region_id", "region_name")
    homes = clean_customers.join(names, "region_id", "left").select("customer_id", F.col("region_name").alias("home_region"))
    places = clean_stores.join(names, clean_stores.store_region_id == names.region_id, "left").select(
        "store_id", F.col("region_name").alias("store_region")
    )
    homes, places = broadcast_all_if_small([homes, places])
    pairs = clean_sales.groupBy("customer_id", "store_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("final_amount").alias("amount")
    )
    flows = (
        pairs.join(homes, "customer_id", "left")
        .join(places, "store_id", "left")
        .groupBy("home_region", "store_region", "customer_id")
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
        .groupBy("home_region", "store_region")
        .agg(
            F.sum("orders").alias("orders"),
            F.count(F.lit(1)).alias("customers"),
            F.sum("amount").cast(SUMS).alias("total_sales"),
        )
    )
    of_home = F.sum("total_sales").over(Window.partitionBy("home_region"))
    return flows.withColumn("home_share", as_double("total_sales") / as_double(of_home))
