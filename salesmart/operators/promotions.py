"""Days on which several promotions run for the same product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.enrich import broadcast_if_small

SUMS = "decimal(28,2)"


def promotion_overlaps(clean_sales: DataFrame, clean_products: DataFrame, promotions: DataFrame) -> DataFrame:
    """Longest runs of days on which the same two or more promotions cover a category, with the sales made then.

    A promotion of category 'All' covers every category.  Promotions end with
    the last sale date at the latest, and one without a start date covers nothing.
    A sweep over their first days and the days after their last ones counts how
    many run, so no promotion is compared with another.  Sales are summed per
    category and day first and joined to the runs by day.
    """
    running = (
        promotions.select("category", "start_date", F.least("end_date", clean_sales.select(F.max("sale_date")).scalar()).alias("stop"))
        .where("start_date <= stop")
        .select("category", F.explode(F.array(
            F.struct(F.col("start_date").alias("from_date"), F.lit(1).alias("change")),
            F.struct(F.date_add("stop", 1).alias("from_date"), F.lit(-1).alias("change")),
        )).alias("turn"))
        .groupBy("category", "turn.from_date")
        .agg(F.sum("turn.change").alias("change"))
    )
    sold = clean_products.where("product_category is not null").select("product_category").distinct()
    covered = sold.withColumn("category", F.explode(F.array_distinct(F.array("product_category", F.lit("All")))))
    by_day = Window.partitionBy("product_category").orderBy("from_date")
    runs = (
        covered.join(running, "category")
        .groupBy("product_category", "from_date")
        .agg(F.sum("change").alias("change"))
        .select(
            "product_category", "from_date",
            F.date_sub(F.lead("from_date").over(by_day), 1).alias("to_date"),
            F.sum("change").over(by_day).cast("int").alias("promotions"),
        )
        .where("promotions >= 2")
    )
    per_product = (
        clean_sales.where("sale_date is not null")
        .groupBy("product_id", F.col("sale_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("final_amount").alias("sales"), F.sum("discount_amount").alias("discount"))
    )
    daily = (
        per_product.join(broadcast_if_small(clean_products.select("product_id", "product_category")), "product_id")
        .groupBy("product_category", "day")
        .agg(F.sum("orders").alias("orders"), F.sum("sales").alias("sales"), F.sum("discount").alias("discount"))
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return (
        runs.withColumn("day", F.explode(F.sequence("from_date", "to_date")))
        .join(daily, ["product_category", "day"], "left")
        .groupBy("product_category", "from_date", "to_date", "promotions")
        .agg(
            total("orders").alias("orders"),
            total("sales").cast(SUMS).alias("total_sales"),
            total("discount").cast(SUMS).alias("total_discount"),
        )
    )
