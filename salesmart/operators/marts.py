"""Gold tables: summaries of enriched silver sales.

Money is summed exactly in decimal; means and ratios are computed from the
exact sums and rounded half up to 2 places; the final projection casts to
double.  Null grouping values form their own group.  Each table is one
``groupBy().agg()`` with map-side partial aggregation; the exact distinct
customer count adds one extra shuffle on (group, customer), which leaves out
the sums.  Summaries of ``stored`` silver sales shuffle least.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import as_double, mean_money, ratio_pct, row_hashes
from salesmart.operators.enrich import broadcast_if_small


def _grouped(silver: DataFrame, keys: Sequence[str], stored: bool, *measures: Column) -> DataFrame:
    """The measures of each group and its exact number of distinct customers.

    Next to a distinct count, sums and wide keys would be shuffled for every pair of
    group and customer.  ``stored`` silver sales are cheap to read, so they are read
    a second time for the customers, with a 128-bit hash for the group.  Others are
    read once; the filter, which drops nothing, makes Spark shuffle the pairs without the sums.
    """
    if not stored:
        customers = F.expr("count(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL)")
        return silver.groupBy(*keys).agg(*measures, customers.alias("unique_customers"))
    group = ["hash_a", "hash_b"]
    pairs = silver.where("customer_id IS NOT NULL").select(*row_hashes(keys), "customer_id").distinct()
    customers = pairs.groupBy(*group).agg(F.count(F.lit(1)).alias("unique_customers"))
    groups = silver.groupBy(*keys).agg(*measures).select("*", *row_hashes(keys))
    return groups.join(customers, group, "left").drop(*group).fillna(0, ["unique_customers"])


def monthly_summary(silver: DataFrame, stored: bool = False) -> DataFrame:
    """Monthly sales per customer region and zone."""
    agg = _grouped(
        silver,
        ("year", "month", "region_name", "zone"),
        stored,
        F.sum("final_amount").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.sum("discount_amount").alias("total_discount"),
        F.sum("tax_amount").alias("total_tax"),
        F.count(F.lit(1)).alias("total_orders"),
        mean_money("final_amount").alias("avg_order_value"),
        F.max("final_amount").alias("max_order_value"),
        F.min("final_amount").alias("min_order_value"),
    )
    return agg.select(
        "year",
        "month",
        "region_name",
        "zone",
        as_double("total_sales").alias("total_sales"),
        as_double("total_profit").alias("total_profit"),
        as_double("total_discount").alias("total_discount"),
        as_double("total_tax").alias("total_tax"),
        "total_orders",
        "unique_customers",
        as_double("avg_order_value").alias("avg_order_value"),
        as_double("max_order_value").alias("max_order_value"),
        as_double("min_order_value").alias("min_order_value"),
        as_double(ratio_pct(F.col("total_profit"), F.col("total_sales"))).alias(
            "profit_margin_pct"
        ),
    )


PRODUCT_KEYS = ("product_id", "product_name", "product_category", "sub_category", "brand")


def product_summary(silver: DataFrame, stored: bool = False) -> DataFrame:
    """Per product: revenue, profit, units, orders, mean sale value, customers and margin."""
    agg = _grouped(
        silver,
        PRODUCT_KEYS,
        stored,
        F.sum("final_amount").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.sum("quantity").alias("total_units_sold"),
        F.count(F.lit(1)).alias("total_orders"),
        mean_money("final_amount").alias("avg_sale_value"),
    )
    return agg.select(
        *PRODUCT_KEYS,
        as_double("total_revenue").alias("total_revenue"),
        as_double("total_profit").alias("total_profit"),
        F.col("total_units_sold").cast("bigint").alias("total_units_sold"),
        "total_orders",
        as_double("avg_sale_value").alias("avg_sale_value"),
        "unique_customers",
        as_double(ratio_pct(F.col("total_profit"), F.col("total_revenue"))).alias(
            "profit_margin_pct"
        ),
    )


def segment_summary(silver: DataFrame, stored: bool = False) -> DataFrame:
    """Monthly sales per customer segment and region."""
    agg = _grouped(
        silver,
        ("segment", "region_name", "year", "month"),
        stored,
        F.sum("final_amount").alias("total_sales"),
        F.count(F.lit(1)).alias("total_orders"),
        mean_money("final_amount").alias("avg_order_value"),
        F.sum("discount_amount").alias("total_discount"),
    )
    return agg.select(
        "segment",
        "region_name",
        "year",
        "month",
        as_double("total_sales").alias("total_sales"),
        "total_orders",
        "unique_customers",
        as_double("avg_order_value").alias("avg_order_value"),
        as_double("total_discount").alias("total_discount"),
    )


STORE_KEYS = ("store_id", "store_name", "store_type", "store_city", "region_name")


def store_summary(silver: DataFrame, stored: bool = False) -> DataFrame:
    """Per store and buyer (customer) region: a store has a row per buyer region."""
    agg = _grouped(
        silver,
        STORE_KEYS,
        stored,
        F.sum("final_amount").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count(F.lit(1)).alias("total_orders"),
        mean_money("final_amount").alias("avg_order_value"),
    )
    return agg.select(
        *STORE_KEYS,
        as_double("total_sales").alias("total_sales"),
        as_double("total_profit").alias("total_profit"),
        "total_orders",
        "unique_customers",
        as_double("avg_order_value").alias("avg_order_value"),
    )


def payment_summary(silver: DataFrame) -> DataFrame:
    """Monthly sales per payment method; null methods form a group."""
    agg = silver.groupBy("payment_method", "year", "month").agg(
        F.sum("final_amount").alias("total_sales"),
        F.count(F.lit(1)).alias("total_orders"),
        mean_money("final_amount").alias("avg_order_value"),
    )
    return agg.select(
        "payment_method",
        "year",
        "month",
        as_double("total_sales").alias("total_sales"),
        "total_orders",
        as_double("avg_order_value").alias("avg_order_value"),
    )


def store_summary_by_store_region(silver: DataFrame, regions: DataFrame) -> DataFrame:
    """Per store and the store's own region, whoever the buyers were.

    ``regions`` is the cleaned region table (one row per id); its name for
    ``store_region_id`` is looked up after aggregating by id, so the join
    touches one row per store rather than every sale.
    """
    agg = _grouped(
        silver,
        ("store_id", "store_name", "store_type", "store_region_id"),
        False,
        F.sum("final_amount").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    names = broadcast_if_small(
        regions.select(
            F.col("region_id").alias("store_region_id"),
            F.col("region_name").alias("store_region_name"),
        )
    )
    # A store id has one region id, so each aggregated row keeps its own name.
    joined = agg.join(names, "store_region_id", "left")
    return joined.select(
        "store_id",
        "store_name",
        "store_type",
        "store_region_name",
        as_double("total_sales").alias("total_sales"),
        as_double("total_profit").alias("total_profit"),
        "total_orders",
        "unique_customers",
    )
