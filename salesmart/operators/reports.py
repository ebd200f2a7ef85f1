"""Analytics reports over the gold tables and silver sales.

Reports that start from a gold table convert its double measures back to
exact decimals (``decimal(38,2)``; every gold money value is a whole number
of cents) before re-aggregating, so sums are exact and means are rounded half
up once.  Top-k reports end in ``orderBy(...).limit(k)``, which Spark runs as
a per-partition top-k followed by a final merge (``TakeOrderedAndProject``).
Some reports re-aggregate non-additive measures on purpose (a mean of monthly
means, a sum of monthly distinct counts); their docstrings say so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import as_double, ratio_pct, rounded_ratio

CENTS = "decimal(38,2)"


def exact(c: str) -> Column:
    """A gold double measure back as an exact decimal of cents."""
    return F.col(c).cast(CENTS)


def mean_of(c: str) -> Column:
    """Unweighted mean of a rounded gold measure, rounded half up to 2 places."""
    return rounded_ratio(F.sum(exact(c)), F.count(exact(c)))


def top_regions(monthly: DataFrame, k: int = 5) -> DataFrame:
    """The k customer regions with the highest revenue.

    avg_order_value is the unweighted mean of the monthly means, and the
    margin is a ratio of summed profit to summed sales.  The null region (sales
    without an active customer) competes like any other.
    """
    agg = monthly.groupBy("region_name", "zone").agg(
        F.sum(exact("total_sales")).alias("rev"),
        F.sum("total_orders").alias("total_orders"),
        mean_of("avg_order_value").alias("aov"),
        F.sum(exact("total_profit")).alias("profit"),
    )
    return (
        agg.select(
            "region_name",
            "zone",
            as_double(F.round("rev", 2)).alias("total_revenue"),
            F.col("total_orders").cast("bigint").alias("total_orders"),
            as_double("aov").alias("avg_order_value"),
            as_double(ratio_pct(F.col("profit"), F.col("rev"))).alias("profit_margin_pct"),
        )
        .orderBy(
            F.desc("total_revenue"),
            F.asc_nulls_first("region_name"),
            F.asc_nulls_first("zone"),
        )
        .limit(k)
    )


def top_products(product: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue (not units); ties by product_id."""
    return (
        product.orderBy(F.desc("total_revenue"), F.asc_nulls_first("product_id"))
        .limit(k)
        .select(
            "product_name",
            "product_category",
            "brand",
            "total_units_sold",
            "total_revenue",
            "profit_margin_pct",
        )
    )


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Revenue, orders and profit per calendar month over all regions, with no year filter."""
    agg = monthly.groupBy("year", "month").agg(
        F.sum(exact("total_sales")).alias("rev"),
        F.sum("total_orders").alias("monthly_orders"),
        F.sum(exact("total_profit")).alias("profit"),
    )
    return agg.select(
        "year",
        "month",
        as_double(F.round("rev", 2)).alias("monthly_revenue"),
        F.col("monthly_orders").cast("bigint").alias("monthly_orders"),
        as_double(F.round("profit", 2)).alias("monthly_profit"),
    ).orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))


def segment_performance(segment: DataFrame) -> DataFrame:
    """Per customer segment: revenue, orders, customer-months and mean order value.

    total_customers sums the monthly distinct counts, so a customer counts
    once per month and region; avg_order_value is a mean of monthly means.
    """
    agg = segment.groupBy("segment").agg(
        F.sum(exact("total_sales")).alias("rev"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("unique_customers").alias("total_customers"),
        mean_of("avg_order_value").alias("aov"),
    )
    return agg.select(
        "segment",
        as_double(F.round("rev", 2)).alias("total_revenue"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("total_customers").cast("bigint").alias("total_customers"),
        as_double("aov").alias("avg_order_value"),
    ).orderBy(F.desc("total_revenue"))


def top_stores(store: DataFrame, k: int = 5) -> DataFrame:
    """The k store and buyer-region rows with the highest sales; a store can appear per region."""
    return (
        store.orderBy(
            F.desc("total_sales"),
            F.asc_nulls_first("store_id"),
            F.asc_nulls_first("region_name"),
        )
        .limit(k)
        .select(
            "store_name",
            "store_type",
            "store_city",
            "region_name",
            "total_sales",
            "total_orders",
            "total_profit",
        )
    )


def payment_breakdown_fanout(segment: DataFrame, silver: DataFrame, k: int = 6) -> DataFrame:
    """The segment table joined to sales by region: the fan-out form of the payment report.

    Every sale pairs with every segment row of its region, which inflates
    each measure.  Rather than materialising those pairs, both sides are first
    aggregated to the region: with n(p, r) sales of method p in region r and
    S, O, A, K the sums of total_sales, total_orders, avg_order_value and the
    row count of region r's segment rows, revenue = sum n*S, orders = sum n*O
    and the pair mean of avg_order_value = sum n*A / sum n*K.  The join then
    has one row per method and region, whatever the data size.
    """
    per_region = (
        segment.where(F.col("region_name").isNotNull())
        .groupBy("region_name")
        .agg(
            F.sum(exact("total_sales")).alias("S"),
            F.sum("total_orders").alias("O"),
            F.sum(exact("avg_order_value")).alias("A"),
            F.count(F.lit(1)).alias("K"),
        )
    )
    sales = (
        silver.where(F.col("payment_method").isNotNull() & F.col("region_name").isNotNull())
        .groupBy("payment_method", "region_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = sales.join(per_region, "region_name", "inner")
    agg = pairs.groupBy("payment_method").agg(
        F.sum(F.col("n") * F.col("S")).alias("rev"),
        F.sum(F.col("n") * F.col("O")).alias("orders"),
        F.sum(F.col("n") * F.col("A")).alias("a_sum"),
        F.sum(F.col("n") * F.col("K")).alias("pairs"),
    )
    return (
        agg.select(
            "payment_method",
            as_double(F.round("rev", 2)).alias("total_revenue"),
            F.col("orders").cast("bigint").alias("total_orders"),
            as_double(rounded_ratio(F.col("a_sum"), F.col("pairs"))).alias("avg_order_value"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_first("payment_method"))
        .limit(k)
    )


def payment_breakdown(silver: DataFrame, k: int = 6) -> DataFrame:
    """True revenue, orders and mean order value per non-null payment method; top k by revenue."""
    agg = (
        silver.where(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(
            F.sum("final_amount").alias("rev"),
            F.count(F.lit(1)).alias("total_orders"),
            F.round(F.sum("final_amount") / F.count("final_amount"), 2).alias("aov"),
        )
    )
    return (
        agg.select(
            "payment_method",
            as_double("rev").alias("total_revenue"),
            "total_orders",
            as_double("aov").alias("avg_order_value"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_first("payment_method"))
        .limit(k)
    )


def running_revenue(monthly: DataFrame) -> DataFrame:
    """Monthly revenue with a running total that never resets at a year end.

    The window has no partition, so it runs in one task, but only after the
    gold table was reduced to one row per month.
    """
    per_month = monthly.groupBy("year", "month").agg(
        F.round(F.sum(exact("total_sales")), 2).alias("rev")
    )
    order = Window.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_month.select(
        "year",
        "month",
        as_double("rev").alias("monthly_revenue"),
        as_double(F.sum("rev").over(order)).alias("running_total"),
    ).orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))


def top_category_per_region(silver: DataFrame) -> DataFrame:
    """For each customer region, every product category tied for the highest sales.

    ``rank() == 1`` lets Spark insert a partial window-group limit before the
    shuffle, so each task forwards only its local leaders.
    """
    sums = silver.groupBy("region_name", "product_category").agg(
        F.sum("final_amount").alias("sales")
    )
    w = Window.partitionBy("region_name").orderBy(F.desc("sales"))
    return (
        sums.withColumn("rnk", F.rank().over(w))
        .where(F.col("rnk") == 1)
        .select(
            "region_name",
            "product_category",
            as_double(F.round("sales", 2)).alias("total_sales"),
        )
        .orderBy(F.desc("total_sales"))
    )
