"""The star join: clean sales enriched with customer, product, store, region and promotion attributes.

Every join is a left outer equi-join, so a sale with a null or unknown key
keeps its row with null attributes.  A dimension is broadcast only after its
size has been checked against the session's broadcast budget
(``spark.sql.autoBroadcastJoinThreshold``); a larger dimension, such as the
customer table of a big retailer, is joined with a shuffle join instead, and
AQE splits skewed fact keys (heavy customers, the web shop) across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import cleaning
from salesmart.operators.dedup import latest_versions_at

DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024


def broadcast_budget(spark: SparkSession) -> int:
    """The session's broadcast size budget in bytes (-1 disables broadcasting)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_BROADCAST_BYTES))
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)


_TYPE_BYTES = {
    "boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4,
    "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8,
}


def data_bytes(df: DataFrame) -> Column:
    """Aggregate: the size of all rows, with fixed widths for primitives, 16 bytes for decimals, and texts as long as they are."""
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    fixed = sum(_TYPE_BYTES.get(f.dataType.typeName(), 16) for f in df.schema.fields)
    lengths = [F.coalesce(F.sum(F.octet_length(name)), F.lit(0)) for name in texts]
    return reduce(lambda a, b: a + b, lengths, F.count(F.lit(1)) * max(8, fixed))


def broadcast_if_small(df: DataFrame, budget: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its checked size fits the budget.

    The check adds up the rows' sizes (one small job over the dimension).  Above the budget the frame gets
    a sort-merge hint, so neither the planner's file-size estimate (which
    undercounts compressed data) nor anything else broadcasts it; the join
    then shuffles both sides and AQE splits skewed keys.
    """
    return broadcast_all_if_small([df], budget)[0]


def broadcast_all_if_small(dims: list[DataFrame], budget: int | None = None) -> list[DataFrame]:
    """broadcast_if_small for several dimensions, with all sizes measured in one job.

    The sums run as one union of single-row aggregates, so the
    dimensions' stages are scheduled together instead of one job each.
    """
    return [F.broadcast(d) if small else d.hint("merge") for d, small in zip(dims, are_small(dims, budget))]


def are_small(dims: list[DataFrame], budget: int | None = None) -> list[bool]:
    """Whether each dimension fits the broadcast budget."""
    if not dims:
        return []
    limit = broadcast_budget(dims[0].sparkSession) if budget is None else budget
    if limit <= 0:
        return [False] * len(dims)
    measured = [d.agg(data_bytes(d).alias("n")).select(F.lit(i).alias("i"), "n") for i, d in enumerate(dims)]
    sizes = {r["i"]: r["n"] for r in reduce(lambda a, b: a.unionByName(b), measured).collect()}
    return [sizes[i] <= limit for i in range(len(dims))]


def lookup_join(fact: DataFrame, dim: DataFrame, key: str, budget: int | None = None) -> DataFrame:
    """Left outer equi-join of a fact to a dimension on one shared key column."""
    return fact.join(broadcast_if_small(dim, budget), on=key, how="left")


ENRICHED_COLUMNS = (
    "promo_id", "region_id", "store_id", "product_id", "customer_id",
    "sale_id", "quantity", "sale_unit_price", "discount_amount", "tax_amount", "final_amount",
    "sale_date", "payment_method", "sale_status", "year", "month", "day", "quarter", "profit",
    "full_name", "email", "phone", "gender", "age", "customer_city", "customer_state", "segment",
    "product_name", "product_category", "sub_category", "brand", "product_unit_price", "cost_price",
    "store_name", "store_region_id", "store_city", "store_state", "store_type", "opening_date",
    "region_name", "country", "zone",
    "promo_name", "promo_discount_pct", "start_date", "end_date", "promo_category",
)


def enrich_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    regions: DataFrame,
    promotions: DataFrame,
    budget: int | None = None,
    cluster_by: Sequence[str] = (),
    kept: Sequence[str] = (),
) -> DataFrame:
    """Join cleaned sales to the cleaned dimensions into the 47-column silver sales table.

    The region is the customer's: the store's region was renamed
    ``store_region_id`` by its cleaner.  Promotions are not deduplicated, so a
    promotion listed twice doubles its sales.

    Rows grow with every join, so they are shuffled while they are narrow: the
    customers, with the widest columns, come after the products, and calendar
    parts and profit after both.  ``cluster_by`` names columns of the sale by which a
    partitioned write wants the rows clustered; that happens before the dimensions
    that are broadcast widen them.  ``kept`` names further columns to keep.
    """
    dims = [(products, "product_id"), (customers, "customer_id"), (stores, "store_id"), (promotions, "promo_id"), (regions, "region_id")]
    small = are_small([dim for dim, _ in dims], budget)
    shuffled = max((i + 1 for i, fits in enumerate(small) if not fits), default=0)
    df = sales.drop(*cleaning.SALE_DERIVED)
    for i in range(len(dims) + 1):
        if i == shuffled:
            if cluster_by:
                df = cleaning.with_calendar(df).hint("rebalance", *cluster_by)
            df = cleaning.with_derived(df)
        if i < len(dims):
            dim, key = dims[i]
            df = df.join(F.broadcast(dim) if small[i] else dim.hint("merge"), key, "left")
    return df.select(*ENRICHED_COLUMNS, *kept)


def enrich_raw(raw: dict[str, DataFrame], budget: int | None = None, cluster_by: Sequence[str] = ()) -> DataFrame:
    """enrich_sales over raw tables, each cleaned by its standard cleaner."""
    return enrich_sales(
        cleaning.clean_sales(raw["sales_transactions"]),
        cleaning.clean_customers(raw["customers"]),
        cleaning.clean_products(raw["products"]),
        cleaning.clean_stores(raw["stores"]),
        cleaning.clean_regions(raw["regions"]),
        cleaning.clean_promotions(raw["promotions"]),
        budget,
        cluster_by,
    )


def enrich_raw_at(raw: dict[str, DataFrame], moments: Sequence[Column | None], cluster_by: Column) -> DataFrame:
    """enrich_raw over the sales and customers known at several moments, each row once for all moments that share it.

    ``moments`` and the new column ``versions`` are as in latest_versions_at.  Most sales
    and customers are the same at all of them, so joining them together moves little more than joining them for one.
    """
    every = F.lit((1 << len(moments)) - 1)
    sales = cleaning.clean_latest_sales(latest_versions_at(cleaning.without_unclean_values(raw["sales_transactions"]), "sale_id", "ingest_ts", moments), "versions")
    customers = cleaning.clean_latest_customers(latest_versions_at(raw["customers"], "customer_id", "updated_at", moments), "versions")
    customers = customers.withColumnRenamed("versions", "held")
    # At moments without a record of the customer, their sales have no attributes of theirs.
    without = customers.groupBy("customer_id").agg((every - F.bit_or("held")).alias("held")).where("held != 0")
    enriched = enrich_sales(
        sales.select("*", cluster_by),
        customers.unionByName(without, allowMissingColumns=True),
        cleaning.clean_products(raw["products"]),
        cleaning.clean_stores(raw["stores"]),
        cleaning.clean_regions(raw["regions"]),
        cleaning.clean_promotions(raw["promotions"]),
        cluster_by=sales.select(cluster_by).columns,
        kept=(*sales.select(cluster_by).columns, "versions", "held"),
    )
    return enriched.withColumn("versions", F.col("versions").bitwiseAND(F.coalesce("held", every))).drop("held").where("versions != 0")


CURATED_COLUMNS = (
    "sale_id", "sale_date", "year", "month", "day", "quarter", "customer_id", "full_name",
    "segment", "city", "state", "product_id", "product_name", "category", "sub_category", "brand",
    "store_id", "store_name", "store_type", "region_id", "region_name", "zone", "quantity",
    "unit_price", "discount_amount", "tax_amount", "final_amount", "profit", "promo_name",
    "discount_percent", "payment_method", "sale_status",
)


def enrich_sales_curated(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    regions: DataFrame,
    promotions: DataFrame,
    budget: int | None = None,
) -> DataFrame:
    """The curated enrichment, cut to 32 columns.

    Inputs are the curated cleaners' outputs plus raw regions and promotions.
    Clashing names are resolved by source: city and state from the customer,
    category from the product, unit_price from the sale, region_id from the
    customer.  Each dimension is aliased so only its wanted columns survive.
    """
    cust = customers.select(
        "customer_id", "full_name", "segment", "city", "state", "region_id"
    )
    prod = products.select("product_id", "product_name", "category", "sub_category", "brand")
    store = stores.select("store_id", "store_name", "store_type")
    region = regions.select("region_id", "region_name", "zone")
    promo = promotions.select("promo_id", "promo_name", "discount_percent")
    cust, prod, store, region, promo = broadcast_all_if_small([cust, prod, store, region, promo], budget)
    df = sales.join(cust, "customer_id", "left")
    df = df.join(prod, "product_id", "left")
    df = df.join(store, "store_id", "left")
    df = df.join(region, "region_id", "left")
    df = df.join(promo, "promo_id", "left")
    return df.select(*CURATED_COLUMNS)


def enrich_raw_curated(raw: dict[str, DataFrame], budget: int | None = None) -> DataFrame:
    """enrich_sales_curated over raw tables with the curated cleaners."""
    return enrich_sales_curated(
        cleaning.clean_sales_curated(raw["sales_transactions"]),
        cleaning.clean_customers_curated(raw["customers"]),
        cleaning.clean_products_curated(raw["products"]),
        cleaning.clean_stores_plain(raw["stores"]),
        raw["regions"],
        raw["promotions"],
        budget,
    )
