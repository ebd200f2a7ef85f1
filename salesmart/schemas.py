"""Declared schemas of the raw retail tables.

Reading with a declared schema avoids an inference pass over the input and
pins the types that every operator relies on: ids are ``bigint``, money is
``decimal(18,2)`` and timestamps are UTC instants.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SALES_TRANSACTIONS = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("promo_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("discount_amount", MONEY),
        T.StructField("tax_amount", MONEY),
        T.StructField("final_amount", MONEY),
        T.StructField("sale_date", T.DateType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("sale_status", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("is_active", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("cost_price", MONEY),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("store_type", T.StringType()),
        T.StructField("opening_date", T.DateType()),
    ]
)

REGIONS = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("zone", T.StringType()),
    ]
)

PROMOTIONS = T.StructType(
    [
        T.StructField("promo_id", T.LongType()),
        T.StructField("promo_name", T.StringType()),
        T.StructField("discount_percent", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("category", T.StringType()),
    ]
)

DATE_DIM = T.StructType(
    [
        T.StructField("date_id", T.LongType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("week_number", T.IntegerType()),
        T.StructField("is_weekend", T.StringType()),
        T.StructField("is_holiday", T.StringType()),
    ]
)

SALE_RETURNS = T.StructType(
    [
        T.StructField("return_id", T.LongType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("return_date", T.DateType()),
        T.StructField("return_reason", T.StringType()),
        T.StructField("refund_amount", MONEY),
        T.StructField("return_status", T.StringType()),
    ]
)

RAW_SALES_FEED = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("customer_name", T.StringType()),
    ]
)

RAW_TABLES = {
    "sales_transactions": SALES_TRANSACTIONS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "stores": STORES,
    "regions": REGIONS,
    "promotions": PROMOTIONS,
    "date_dim": DATE_DIM,
    "sale_returns": SALE_RETURNS,
    "raw_sales_feed": RAW_SALES_FEED,
}

# The eight tables of the retail star schema, in the order the batch jobs read them.
STAR_TABLES = (
    "sales_transactions",
    "customers",
    "products",
    "stores",
    "regions",
    "promotions",
    "sale_returns",
    "date_dim",
)

# Critical columns of each raw table for the quality checks; the first one is the key.
CRITICAL_COLUMNS = {
    "sales_transactions": ("sale_id", "customer_id", "product_id", "final_amount"),
    "customers": ("customer_id", "first_name", "email"),
    "products": ("product_id", "product_name", "unit_price"),
    "stores": ("store_id", "store_name"),
    "regions": ("region_id", "region_name"),
    "sale_returns": ("return_id", "sale_id"),
    "date_dim": ("date_id", "full_date"),
    "promotions": ("promo_id",),
}
