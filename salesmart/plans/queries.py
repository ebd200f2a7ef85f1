"""Every query as a function of ``(spark, root)``.

``root`` is a folder holding the raw tables as ``<name>.parquet``.  Each
function reads what it needs with declared schemas and returns a DataFrame.
Some run small jobs while they are built: joins count their dimensions first,
and jobs that write tables run to the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators import (
    analytics,
    approx,
    baskets,
    calendar,
    cleaning,
    customer_sketches,
    customers,
    enrich,
    flat_feed,
    history,
    identity,
    level_shifts,
    marts,
    promotions,
    quality,
    reports,
    revenue,
    signups,
)
from salesmart.plans import jobs
from salesmart.schemas import CRITICAL_COLUMNS, SALES_TRANSACTIONS, STAR_TABLES
from salesmart.session import scratch_dir
from salesmart.streaming import alerts, gold, sessions
from salesmart.streaming import jobs as stream_jobs
from salesmart.streaming import sinks as stream_sinks
from salesmart.streaming import sources as stream_sources
from salesmart.streaming import upsert
from salesmart.sources.sinks import write_parquet
from salesmart.sources.tables import read_table, read_tables


def _raw(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """The named raw tables under ``root``."""
    return read_tables(spark, root, names)


def _silver(spark: SparkSession, root: str) -> DataFrame:
    """Enriched silver sales computed from the raw tables under ``root``."""
    raw = _raw(spark, root, "sales_transactions", "customers", "products", "stores", "regions", "promotions")
    return enrich.enrich_raw(raw)


# Cleaners ---------------------------------------------------------------


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of each sale, kept when complete, positive and Completed, with calendar parts and profit net of tax."""
    return cleaning.clean_sales(read_table(spark, root, "sales_transactions"))


def clean_sales_curated(spark: SparkSession, root: str) -> DataFrame:
    """clean_sales with the price under its source name and profit also net of discount."""
    return cleaning.clean_sales_curated(read_table(spark, root, "sales_transactions"))


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current record of each active customer with an email, with a combined full name and prefixed location."""
    return cleaning.clean_customers(read_table(spark, root, "customers"))


def clean_customers_curated(spark: SparkSession, root: str) -> DataFrame:
    """clean_customers with unprefixed city and state and the registration date kept."""
    return cleaning.clean_customers_curated(read_table(spark, root, "customers"))


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """One priced row per product, category and list price prefixed for the star join."""
    return cleaning.clean_products(read_table(spark, root, "products"))


def clean_products_curated(spark: SparkSession, root: str) -> DataFrame:
    """clean_products with source column names and a percentage margin."""
    return cleaning.clean_products_curated(read_table(spark, root, "products"))


def clean_stores(spark: SparkSession, root: str) -> DataFrame:
    """One named row per store, location columns prefixed so they do not clash with the customer's."""
    return cleaning.clean_stores(read_table(spark, root, "stores"))


def clean_promotions(spark: SparkSession, root: str) -> DataFrame:
    """Promotion rows renamed for the star join; repeated ids are kept."""
    return cleaning.clean_promotions(read_table(spark, root, "promotions"))


def clean_regions(spark: SparkSession, root: str) -> DataFrame:
    """One row per region id, names and nulls untouched."""
    return cleaning.clean_regions(read_table(spark, root, "regions"))


def clean_returns(spark: SparkSession, root: str) -> DataFrame:
    """One row per return request, kept when approved and naming a sale."""
    return cleaning.clean_returns(read_table(spark, root, "sale_returns"))


# Star join ---------------------------------------------------------------


def enrich_sales(spark: SparkSession, root: str) -> DataFrame:
    """The 47-column silver sales table: clean sales joined to customer, product, store, region and promotion."""
    return _silver(spark, root)


def enrich_sales_curated(spark: SparkSession, root: str) -> DataFrame:
    """The 32-column curated sales table from the curated cleaners and raw regions and promotions."""
    raw = _raw(spark, root, "sales_transactions", "customers", "products", "stores", "regions", "promotions")
    return enrich.enrich_raw_curated(raw)


# Gold tables -------------------------------------------------------------


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold: monthly revenue, profit, discount, tax, orders, customers and order values per customer region."""
    return marts.monthly_summary(_silver(spark, root))


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold: revenue, profit, units, orders, mean sale value, customers and margin per product."""
    return marts.product_summary(_silver(spark, root))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold: monthly sales, orders, customers, mean order value and discount per segment and region."""
    return marts.segment_summary(_silver(spark, root))


def store_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold: sales, profit, orders, customers and mean order value per store and buyer region."""
    return marts.store_summary(_silver(spark, root))


def payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold: monthly sales, orders and mean order value per payment method."""
    return marts.payment_summary(_silver(spark, root))


def store_summary_by_store_region(spark: SparkSession, root: str) -> DataFrame:
    """Sales, profit, orders and customers per store and the store's own region."""
    regions = cleaning.clean_regions(read_table(spark, root, "regions"))
    return marts.store_summary_by_store_region(_silver(spark, root), regions)


# Reports -----------------------------------------------------------------


def top_regions(spark: SparkSession, root: str) -> DataFrame:
    """The five customer regions with the highest revenue."""
    return reports.top_regions(monthly_summary(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return reports.top_products(product_summary(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and profit per calendar month."""
    return reports.monthly_trend(monthly_summary(spark, root))


def segment_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders, customer-months and mean order value per segment."""
    return reports.segment_performance(segment_summary(spark, root))


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    """The five store and buyer-region rows with the highest sales."""
    return reports.top_stores(store_summary(spark, root))


def payment_breakdown_fanout(spark: SparkSession, root: str) -> DataFrame:
    """The fan-out payment report: segment totals joined to sales by region."""
    silver = _silver(spark, root)
    return reports.payment_breakdown_fanout(marts.segment_summary(silver), silver)


def payment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """True revenue, orders and mean order value per payment method."""
    return reports.payment_breakdown(_silver(spark, root))


def running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with a running total across years."""
    return reports.running_revenue(monthly_summary(spark, root))


def top_category_per_region(spark: SparkSession, root: str) -> DataFrame:
    """The leading product category of each customer region, ties kept."""
    return reports.top_category_per_region(_silver(spark, root))



def line_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Discount, tax and final amount of each sale line priced from its promotion's percent."""
    return analytics.line_pricing(clean_sales(spark, root), read_table(spark, root, "promotions"))


# Quality checks ----------------------------------------------------------

_CHECKED = tuple(CRITICAL_COLUMNS)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per critical column of each raw table."""
    return quality.null_counts(read_tables(spark, root, _CHECKED))


def duplicate_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows per key of each raw table."""
    return quality.duplicate_key_count(read_tables(spark, root, _CHECKED))


def empty_check(spark: SparkSession, root: str) -> DataFrame:
    """Which raw tables have no rows."""
    return quality.empty_check(read_tables(spark, root, (*_CHECKED, "raw_sales_feed")))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict per raw table: nulls or emptiness fail, duplicate keys warn."""
    return quality.quality_report(read_tables(spark, root, _CHECKED))


def quality_report_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict verdict on sales, customers and products: nulls or duplicate keys fail."""
    return quality.quality_report_strict(read_tables(spark, root, quality.STRICT_TABLES))


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct values of each foreign key that have no parent row."""
    return quality.orphan_key_report(read_tables(spark, root, _CHECKED))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every table in the bronze, silver and gold layers.

    Silver sales are stored first, so that they are enriched once for all counts.
    """
    raw = read_tables(spark, root, (*STAR_TABLES, "raw_sales_feed"))
    path = scratch_dir(spark, "table_row_counts") + "/sales"
    write_parquet(enrich.enrich_raw(raw), path)
    silver = spark.read.parquet(path)
    silver_tables = {
        "sales": silver,
        "customers": cleaning.clean_customers(raw["customers"]),
        "products": cleaning.clean_products(raw["products"]),
        "stores": cleaning.clean_stores(raw["stores"]),
        "regions": cleaning.clean_regions(raw["regions"]),
        "returns": cleaning.clean_returns(raw["sale_returns"]),
        "date_dim": raw["date_dim"],
    }
    return (
        quality.row_counts("bronze", raw)
        .unionByName(quality.row_counts("silver", silver_tables))
        .unionByName(quality.row_counts("gold", jobs.gold_tables(silver)))
    )


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every raw sales version cleaning drops, with the first rule it breaks, stored as a quarantine table."""
    path = scratch_dir(spark, "sales_quarantine") + "/quarantine"
    return jobs.quarantine_sales(spark, read_table(spark, root, "sales_transactions"), path)


def late_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales versions that landed more than a week after the sale date."""
    return analytics.late_sales_report(read_table(spark, root, "sales_transactions"))


def return_refund_audit(spark: SparkSession, root: str) -> DataFrame:
    """Approved returns that disagree with their sale."""
    return analytics.return_refund_audit(
        clean_returns(spark, root), read_table(spark, root, "sales_transactions")
    )


def price_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Products sold at a price other than their list price."""
    return analytics.price_mismatch_report(clean_sales(spark, root), clean_products(spark, root))


# Flat feed -----------------------------------------------------------------


def flat_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """The flat export as text with missing-value tokens as nulls."""
    return flat_feed.scan_flat_feed(read_table(spark, root, "raw_sales_feed"))


def clean_flat_sales(spark: SparkSession, root: str) -> DataFrame:
    """The flat export deduplicated, parsed, checked and enriched with commission, tax and band."""
    return flat_feed.clean_flat_sales(flat_feed_scan(spark, root))


def flat_region_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals, mean amount, commission and rows per region of the cleaned flat feed."""
    return flat_feed.flat_region_summary(clean_flat_sales(spark, root))


def flat_invariant_check(spark: SparkSession, root: str) -> DataFrame:
    """Checks the cleaned flat feed before writing; fails on any violation."""
    clean = clean_flat_sales(spark, root)
    return quality.assert_invariants(
        clean,
        [F.col("region").isNotNull(), F.col("amount").isNotNull(), F.col("amount") > 0],
        "flat sales",
    )


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the flat feed left after each cleaning stage."""
    return flat_feed.cleaning_funnel(flat_feed_scan(spark, root))


# Calendar ----------------------------------------------------------------------


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """A calendar from the first to the last clean sale date."""
    return calendar.date_dimension(
        clean_sales(spark, root), calendar.holiday_dates(read_table(spark, root, "date_dim"))
    )


def date_dim_validation(spark: SparkSession, root: str) -> DataFrame:
    """Repeated dates, wrong attributes and uncovered sale dates of the given calendar."""
    return calendar.date_dim_validation(
        read_table(spark, root, "date_dim"), read_table(spark, root, "sales_transactions")
    )


def weekday_holiday_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales by day name, weekend and holiday flags."""
    return analytics.weekday_holiday_sales(clean_sales(spark, root), read_table(spark, root, "date_dim"))


# Analytics -------------------------------------------------------------------


def segment_payment_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Sales per segment with a column per payment method."""
    return analytics.segment_payment_pivot(_silver(spark, root))


def daily_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per store with a trailing 7-day moving average."""
    return analytics.daily_store_sales(clean_sales(spark, root))


def customer_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, returns and return rate per customer."""
    return analytics.customer_return_rate(read_table(spark, root, "sales_transactions"))


def returns_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Sales, approved returns, refunds and return rate per product."""
    return analytics.returns_by_product(
        read_table(spark, root, "sales_transactions"), clean_returns(spark, root)
    )


def net_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gross revenue, approved refunds and net revenue."""
    return analytics.net_revenue_monthly(clean_sales(spark, root), clean_returns(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per buying customer."""
    return analytics.customer_rfm(clean_sales(spark, root))


def first_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Active customers per first-purchase cohort and month since."""
    return analytics.first_purchase_cohorts(clean_sales(spark, root))


def promotion_window_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders and sales inside and outside each promotion's window."""
    return analytics.promotion_window_sales(clean_sales(spark, root), read_table(spark, root, "promotions"))


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month sales growth per customer region."""
    return analytics.monthly_growth(monthly_summary(spark, root))


def top_customers_per_region(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-spending customers of each region, ties included."""
    return analytics.top_customers_per_region(_silver(spark, root))


def co_purchased_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least two baskets."""
    return baskets.co_purchased_pairs(clean_sales(spark, root))


def category_region_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sales rolled up from region, category and year to the grand total."""
    return analytics.category_region_rollup(_silver(spark, root))


# Batch jobs --------------------------------------------------------------------


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Runs the raw-to-silver job into a fresh scratch folder; returns the tables written."""
    return jobs.bronze_to_silver(spark, root, scratch_dir(spark, "bronze_to_silver"))


def bronze_to_silver_curated(spark: SparkSession, root: str) -> DataFrame:
    """Runs the curated raw-to-silver job into a fresh scratch folder."""
    return jobs.bronze_to_silver_curated(spark, root, scratch_dir(spark, "bronze_to_silver_curated"))


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Writes silver, then reads it back and writes the five gold tables."""
    base = scratch_dir(spark, "silver_to_gold")
    jobs.bronze_to_silver(spark, root, f"{base}/silver")
    return jobs.silver_to_gold(spark, f"{base}/silver", f"{base}/gold")


def gold_reports(spark: SparkSession, root: str) -> DataFrame:
    """Writes silver and gold, registers them as views and stores the nine reports."""
    base = scratch_dir(spark, "gold_reports")
    jobs.bronze_to_silver(spark, root, f"{base}/silver")
    jobs.silver_to_gold(spark, f"{base}/silver", f"{base}/gold")
    return jobs.gold_reports(spark, f"{base}/silver", f"{base}/gold", f"{base}/reports")


def end_to_end_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables to silver, gold and reports in one run."""
    return jobs.end_to_end_refresh(spark, root, scratch_dir(spark, "end_to_end_refresh"))


def flat_sales_etl(spark: SparkSession, root: str) -> DataFrame:
    """The flat-feed job: clean, check, write CSV and Parquet and the region summary."""
    return jobs.flat_sales_etl(spark, jobs.read_flat_feed(spark, root), scratch_dir(spark, "flat_sales_etl"))


def flat_feed_repair(spark: SparkSession, root: str) -> DataFrame:
    """Recovers flat-feed rows that only their format would cost, and quarantines the rest with a reason."""
    return jobs.flat_feed_repair(
        spark, flat_feed_scan(spark, root), clean_regions(spark, root), scratch_dir(spark, "flat_feed_repair")
    )


def silver_partition_layout(spark: SparkSession, root: str) -> DataFrame:
    """Writes silver sales partitioned by year and month and counts each partition read back."""
    return jobs.silver_partition_layout(
        spark, _silver(spark, root), scratch_dir(spark, "silver_partition_layout") + "/sales"
    )


# Approximate aggregates and samples -----------------------------------------------


def approx_monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return approx.approx_monthly_customers(clean_sales(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile order value per category."""
    return approx.approx_order_value_quantiles(_silver(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Estimated top twenty products by units from mergeable summaries."""
    return approx.approx_top_products(clean_sales(spark, root))


def stratified_sales_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 1% sample of silver sales within each region."""
    return approx.stratified_sales_sample(_silver(spark, root))


# Customer history and identity -------------------------------------------------------


def customer_dim_scd1(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every customer, upserted into a stored dimension table."""
    base = scratch_dir(spark, "customer_dim_scd1")
    return history.upsert_scd1_table(read_table(spark, root, "customers"), f"{base}/dim", f"{base}/staging")


def customer_dim_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Customer history with validity intervals and a current flag, merged into a stored table."""
    base = scratch_dir(spark, "customer_dim_scd2")
    return history.merge_scd2_table(read_table(spark, root, "customers"), f"{base}/history", f"{base}/staging")


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids linked by a shared email or phone, grouped transitively."""
    return identity.customer_identity_groups(read_table(spark, root, "customers"))


# Streaming jobs, run over the landed table until it is processed -------------------


def _await(query) -> None:
    """Wait for a run-until-caught-up stream and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def incremental_sales_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streams the sales table into a bronze table by landing date, dropping re-deliveries."""
    base = scratch_dir(spark, "incremental_sales_ingest")
    sales = stream_sources.landed_sales(spark, stream_sources.table_glob(root, "sales_transactions"))
    _await(stream_jobs.start_incremental_sales_ingest(sales, f"{base}/table", f"{base}/checkpoint"))
    out = spark.read.parquet(f"{base}/table")
    return out.select(*[c.name for c in SALES_TRANSACTIONS.fields], F.col("landing_date").cast("date"))


def _first_arrivals_table(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Run the first-arrival stream over the sales table into ``base`` and read its table."""
    sales = stream_sources.landed_sales(spark, stream_sources.table_glob(root, "sales_transactions"))
    _await(stream_jobs.start_sales_dedup(sales, f"{base}/first_arrivals", f"{base}/checkpoint_dedup"))
    return spark.read.parquet(f"{base}/first_arrivals").select(*SALES_TRANSACTIONS.fieldNames())


def stream_sales_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Streams the first arrival of every sale id into a table."""
    return _first_arrivals_table(spark, root, scratch_dir(spark, "stream_sales_dedup"))


def stream_daily_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Streams completed first arrivals into daily revenue per store."""
    base = scratch_dir(spark, "stream_daily_store_revenue")
    sales = stream_sources.landed_sales(spark, stream_sources.table_glob(root, "sales_transactions"))
    _await(stream_jobs.start_daily_store_revenue(sales, f"{base}/log", f"{base}/checkpoint"))
    return stream_sinks.read_upsert_log(spark, f"{base}/log", ["store_id", "sale_date"])


def stream_landing_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Streams hourly landing volume, late rows and undated rows."""
    base = scratch_dir(spark, "stream_landing_monitor")
    sales = stream_sources.landed_sales(spark, stream_sources.table_glob(root, "sales_transactions"))
    _await(stream_jobs.start_landing_monitor(sales, f"{base}/log", f"{base}/checkpoint"))
    return stream_sinks.read_upsert_log(spark, f"{base}/log", ["window_start"])


def pending_return_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Streams return requests and lists those that wait for a decision for more than two weeks."""
    base = scratch_dir(spark, "pending_return_alerts")
    returns = stream_sources.landed_returns(spark, stream_sources.table_glob(root, "sale_returns"))
    _await(alerts.start_pending_return_alerts(returns, f"{base}/state", f"{base}/checkpoint"))
    return alerts.open_alerts(spark, f"{base}/state")


def _land_in_parts(sales: DataFrame, part: Column, landing: str, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Land the sales of parts 0, 1 and 2 one after the other, and let the stream catch up after each."""
    for n in range(3):
        sales.where(part == n).write.mode("append").parquet(landing)
        _await(start(stream_sources.landed_sales(sales.sparkSession, landing)))


def landing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Lands the sales in three parts out of order and keeps each store's unbroken runs of deliveries."""
    base = scratch_dir(spark, "landing_sessions")
    _land_in_parts(
        read_table(spark, root, "sales_transactions"), F.pmod(F.xxhash64("sale_id"), F.lit(3)), f"{base}/landing",
        lambda landed: sessions.start_landing_sessions(landed, f"{base}/state", f"{base}/checkpoint"),
    )
    return sessions.landing_sessions(spark, f"{base}/state")


def stream_returns_match(spark: SparkSession, root: str) -> DataFrame:
    """Streams returns matched to their sale's first arrival within 90 days."""
    base = scratch_dir(spark, "stream_returns_match")
    _first_arrivals_table(spark, root, base)
    first = stream_sources.landed_sales(spark, f"{base}/first_arrivals")
    returns = stream_sources.landed_returns(spark, stream_sources.table_glob(root, "sale_returns"))
    _await(stream_jobs.start_returns_match(returns, first, f"{base}/matched", f"{base}/checkpoint_match"))
    return spark.read.parquet(f"{base}/matched")


def _stored_dimensions(spark: SparkSession, root: str, base: str) -> dict[str, DataFrame]:
    """The cleaned dimensions, stored once so that batches need not clean them again."""
    cleaners = {
        "customers": cleaning.clean_customers,
        "products": cleaning.clean_products,
        "stores": cleaning.clean_stores,
        "regions": cleaning.clean_regions,
        "promotions": cleaning.clean_promotions,
    }
    for name, clean in cleaners.items():
        clean(read_table(spark, root, name)).write.parquet(f"{base}/dimensions/{name}")
    return {name: spark.read.parquet(f"{base}/dimensions/{name}") for name in cleaners}


def gold_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Lands the sales in three parts by ingest time, merges each into the gold tables, and totals those."""
    base = scratch_dir(spark, "gold_incremental_refresh")
    sales, dims = read_table(spark, root, "sales_transactions"), _stored_dimensions(spark, root, base)
    landed_at = F.unix_micros("ingest_ts")
    first, second = sales.agg(F.percentile_approx(landed_at, [1 / 3, 2 / 3])).first()[0] or (0, 0)
    _land_in_parts(
        sales, F.when(landed_at <= first, 0).when(landed_at <= second, 1).otherwise(2), f"{base}/landing",
        lambda landed: gold.start_gold_refresh(landed, dims, f"{base}/gold", f"{base}/checkpoint"),
    )
    return gold.gold_totals(spark, f"{base}/gold")


def silver_sales_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Streams landed sales into a silver table merged by sale id."""
    base = scratch_dir(spark, "silver_sales_upsert")
    dims = _stored_dimensions(spark, root, base)
    sales = stream_sources.landed_sales(spark, stream_sources.table_glob(root, "sales_transactions"))
    _await(upsert.start_silver_sales_upsert(sales, dims, f"{base}/silver", f"{base}/checkpoint"))
    return upsert.read_silver(spark, f"{base}/silver")


# Models ------------------------------------------------------------------------------


def store_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose level of sales changed for good."""
    return level_shifts.store_level_shifts(clean_sales(spark, root))


# Returns and margins -------------------------------------------------------------------


def return_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Approved returns and refunds per reason and month."""
    return analytics.return_reason_summary(clean_returns(spark, root))


def store_margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Cost-based margin per store and product category."""
    return analytics.store_margin_by_category(_silver(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, approved refunds, net value and tenure per buying customer."""
    return analytics.customer_lifetime_value(clean_sales(spark, root), clean_returns(spark, root))


# Revenue over closes, promotions and regions ---------------------------------------------


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What lies between raw revenue and the gold tables, month by month."""
    return revenue.revenue_reconciliation(
        read_table(spark, root, "sales_transactions"), read_table(spark, root, "promotions")
    )


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue as known at every month-end close."""
    return revenue.revenue_restatements(read_table(spark, root, "sales_transactions"))


def promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales during each promotion against the four weeks before it."""
    return revenue.promotion_uplift(
        clean_sales(spark, root), clean_products(spark, root), read_table(spark, root, "promotions")
    )


def cross_region_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales between customers' home regions and store regions."""
    return revenue.cross_region_sales(
        clean_sales(spark, root), clean_customers(spark, root), clean_stores(spark, root), clean_regions(spark, root)
    )


# Customers over time and across ids --------------------------------------------------------


def sales_customer_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each clean sale with the customer record in force on its day."""
    return customers.sales_customer_as_of(
        clean_sales(spark, root), read_table(spark, root, "customers"), clean_regions(spark, root)
    )


def customer_golden_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per person across the customer ids they use."""
    return customers.customer_golden_records(read_table(spark, root, "customers"), clean_sales(spark, root))


def store_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each store's buyers who buy there again within 90 days."""
    return customers.store_cohort_retention(clean_sales(spark, root))


def customer_fuzzy_matches(spark: SparkSession, root: str) -> DataFrame:
    """Known customers behind loyalty sign-ups, despite typing errors."""
    return signups.customer_fuzzy_matches(read_table(spark, root, "loyalty_signups"), read_table(spark, root, "customers"))


def distinct_customers_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Stores a summary of each day's customers and answers every span of months from those."""
    path = scratch_dir(spark, "daily_customers")
    customer_sketches.store_daily_summaries(clean_sales(spark, root), path)
    return customer_sketches.distinct_customers_by_months(customer_sketches.daily_summaries(spark, path))


# Promotions and versions -------------------------------------------------------------------


def promotion_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Days on which several promotions run for a category, and what was sold then."""
    return promotions.promotion_overlaps(clean_sales(spark, root), clean_products(spark, root), read_table(spark, root, "promotions"))
