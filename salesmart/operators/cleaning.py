"""Table cleaners: raw (bronze) tables to cleaned (silver) side tables.

Each cleaner deduplicates first and filters after, because the order is part
of the rule: a sale whose latest version is cancelled is dropped even if an
older version was completed.  Filters therefore stay above the dedup
aggregate; Catalyst still prunes the columns the cleaner does not keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import columns as C
from salesmart.operators.dedup import latest_version, smallest_by_other_columns

SALES_REQUIRED = ("customer_id", "product_id", "final_amount")


def without_unclean_values(raw_sales: DataFrame) -> DataFrame:
    """Versions that cleaning would drop keep only their id and time, which still outdate earlier versions, so little of them is shuffled."""
    names = ("sale_id", "ingest_ts")
    return raw_sales.select(*(F.col(c) if c in names else F.when(is_clean_sale(), F.col(c)).alias(c) for c in raw_sales.columns))


def latest_sales(raw_sales: DataFrame) -> DataFrame:
    """The latest version (greatest ingest_ts) of every sale_id, all columns kept."""
    return latest_version(raw_sales, "sale_id", "ingest_ts")


def is_clean_sale() -> Column:
    """Whether the latest version of a sale is kept: complete, positive and Completed."""
    kept = (F.col("final_amount") > 0) & (F.col("sale_status") == F.lit("Completed"))
    for c in SALES_REQUIRED:
        kept = kept & F.col(c).isNotNull()
    return kept


def _clean_sales_rows(raw_sales: DataFrame) -> DataFrame:
    return latest_sales(raw_sales).drop("ingest_ts").where(is_clean_sale())


SALE_DERIVED = ("year", "month", "day", "quarter", "profit")


def with_derived(sales: DataFrame) -> DataFrame:
    """Add the calendar parts and the net-of-tax profit of each sale."""
    return with_calendar(sales).withColumn("profit", C.profit_net_of_tax())


def with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "year": F.year("sale_date"),
            "month": F.month("sale_date"),
            "day": F.dayofmonth("sale_date"),
        }
    ).withColumn("quarter", C.quarter_label("month"))


_SALE_SOURCE_COLUMNS = (
    "sale_id",
    "customer_id",
    "product_id",
    "store_id",
    "promo_id",
    "quantity",
    "unit_price",
    "discount_amount",
    "tax_amount",
    "final_amount",
    "sale_date",
    "payment_method",
    "sale_status",
)


def clean_sales(raw_sales: DataFrame) -> DataFrame:
    """One completed, positive sale per sale_id with calendar parts and net-of-tax profit.

    The price column is renamed ``sale_unit_price`` so it does not clash with
    the product's list price in the star join.
    """
    return clean_latest_sales(latest_sales(without_unclean_values(raw_sales)))


def clean_latest_sales(latest: DataFrame, *kept: str) -> DataFrame:
    """clean_sales for rows that are already the latest version of their sale; ``kept`` names further columns to keep."""
    df = with_derived(latest.where(is_clean_sale()))
    cols = [
        F.col(c).alias("sale_unit_price") if c == "unit_price" else F.col(c)
        for c in _SALE_SOURCE_COLUMNS
    ]
    return df.select(*cols, *SALE_DERIVED, *kept)


def clean_sales_curated(raw_sales: DataFrame) -> DataFrame:
    """Curated sales cleaning: the price keeps its name and profit is also net of discount."""
    df = with_calendar(_clean_sales_rows(raw_sales)).withColumn(
        "profit", C.profit_net_of_tax_and_discount()
    )
    return df.select(*_SALE_SOURCE_COLUMNS, "year", "month", "day", "quarter", "profit")


def _current_active_customers(raw_customers: DataFrame) -> DataFrame:
    return _active(latest_version(raw_customers, "customer_id", "updated_at"))


def _active(latest: DataFrame) -> DataFrame:
    return latest.dropna(subset=["email"]).where(F.col("is_active") == F.lit("Y"))


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """The current record of each active customer with an email, with a full name.

    City and state are prefixed ``customer_`` so they do not clash with the
    store's location in the star join.
    """
    return clean_latest_customers(latest_version(raw_customers, "customer_id", "updated_at"))


def clean_latest_customers(latest: DataFrame, *kept: str) -> DataFrame:
    """clean_customers for rows that are already the latest version of their customer; ``kept`` names further columns to keep."""
    return _active(latest).select(
        "customer_id",
        C.full_name().alias("full_name"),
        "email",
        "phone",
        "gender",
        "age",
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        "region_id",
        "segment",
        *kept,
    )


def clean_customers_curated(raw_customers: DataFrame) -> DataFrame:
    """Curated customer cleaning: unprefixed city and state, registration date kept."""
    return _current_active_customers(raw_customers).select(
        "customer_id",
        C.full_name().alias("full_name"),
        "email",
        "phone",
        "gender",
        "age",
        "city",
        "state",
        "region_id",
        "segment",
        "registration_date",
    )


def _priced_products(raw_products: DataFrame) -> DataFrame:
    return (
        smallest_by_other_columns(raw_products, "product_id")
        .dropna(subset=["unit_price"])
        .where(F.col("unit_price") > 0)
    )


def clean_products(raw_products: DataFrame) -> DataFrame:
    """One priced row per product, with category and price prefixed for the star join."""
    return _priced_products(raw_products).select(
        "product_id",
        "product_name",
        F.col("category").alias("product_category"),
        "sub_category",
        "brand",
        F.col("unit_price").alias("product_unit_price"),
        "cost_price",
    )


def clean_products_curated(raw_products: DataFrame) -> DataFrame:
    """Curated product cleaning: source column names and a percentage margin."""
    return _priced_products(raw_products).select(
        "product_id",
        "product_name",
        "category",
        "sub_category",
        "brand",
        "unit_price",
        "cost_price",
        C.margin_pct().alias("margin_pct"),
    )


def _named_stores(raw_stores: DataFrame) -> DataFrame:
    return smallest_by_other_columns(raw_stores, "store_id").dropna(subset=["store_name"])


def clean_stores(raw_stores: DataFrame) -> DataFrame:
    """One named row per store, with location columns prefixed ``store_``."""
    return _named_stores(raw_stores).select(
        "store_id",
        "store_name",
        F.col("region_id").alias("store_region_id"),
        F.col("city").alias("store_city"),
        F.col("state").alias("store_state"),
        "store_type",
        "opening_date",
    )


def clean_stores_plain(raw_stores: DataFrame) -> DataFrame:
    """clean_stores rows with the source column names (as the curated layer stores them)."""
    return _named_stores(raw_stores).select(*raw_stores.columns)


def clean_promotions(raw_promotions: DataFrame) -> DataFrame:
    """Every promotion row, renamed for the star join; repeated ids are kept."""
    return raw_promotions.select(
        "promo_id",
        "promo_name",
        F.col("discount_percent").alias("promo_discount_pct"),
        "start_date",
        "end_date",
        F.col("category").alias("promo_category"),
    )


def clean_regions(raw_regions: DataFrame) -> DataFrame:
    """One row per region_id; no null filter and names keep their white space."""
    return smallest_by_other_columns(raw_regions, "region_id")


def clean_returns(raw_returns: DataFrame) -> DataFrame:
    """One row per return_id, kept when it names a sale and is exactly 'Approved'."""
    return (
        smallest_by_other_columns(raw_returns, "return_id")
        .dropna(subset=["sale_id"])
        .where(F.col("return_status") == F.lit("Approved"))
    )
