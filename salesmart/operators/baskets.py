"""Market-basket co-occurrence: product pairs bought together.

A basket is the set of clean sales sharing customer, store and sale date.
Counting pairs means pairing the products of each basket, which is quadratic
in the basket's size; a very large basket (a heavy buyer on the web shop)
would land in one task.  Baskets are therefore split by size: a basket of k
distinct products is cut into ceil(k / chunk) slices by a hash of the
product, and the full basket is replicated once per slice on the other side
of the self-join, so each join task pairs at most ``chunk`` products with the
basket.  Small baskets have one slice and are not replicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASKET = ("customer_id", "store_id", "sale_date")


def basket_items(clean_sales: DataFrame) -> DataFrame:
    """Distinct (basket, product) rows; a basket counts a product once however many lines it has."""
    cond = F.col("product_id").isNotNull()
    for c in BASKET:
        cond = cond & F.col(c).isNotNull()
    return clean_sales.where(cond).select(*BASKET, "product_id").distinct()


def co_purchased_pairs(clean_sales: DataFrame, min_baskets: int = 2, chunk: int = 256) -> DataFrame:
    """Unordered product pairs (a < b) with the number of baskets holding both, kept from ``min_baskets``."""
    items = basket_items(clean_sales)
    sizes = items.groupBy(*BASKET).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(chunk))).cast("int").alias("_slices")
    )
    sized = items.join(sizes, list(BASKET), "inner")
    left = sized.select(
        *BASKET,
        F.col("product_id").alias("product_a"),
        F.pmod(F.xxhash64("product_id"), F.col("_slices")).cast("int").alias("_slice"),
    )
    right = sized.select(
        *BASKET,
        F.col("product_id").alias("product_b"),
        F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"),
    )
    pairs = left.join(right, [*BASKET, "_slice"], "inner").where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("basket_count"))
        .where(F.col("basket_count") >= min_baskets)
    )
