"""Analytic queries over cleaned and enriched sales.

Patterns used throughout: aggregate before joining (a join then touches one
row per group instead of one per sale), conditional aggregation instead of
pivots with a value-discovery pass, scalar subqueries for global constants
instead of joins to one-row frames, and rank filters that Spark turns into a
partial top-k before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import MONEY, as_double, ratio_pct, rounded_ratio, utc_date
from salesmart.operators.cleaning import latest_sales
from salesmart.operators.enrich import broadcast_if_small

SUMS = "decimal(28,2)"


# Pricing ------------------------------------------------------------------


def line_pricing(clean_sales: DataFrame, promotions: DataFrame, tax_pct: int = 18) -> DataFrame:
    """Price each sale line from price, quantity and its promotion's percent.

    discount = price * quantity * percent / 100 and tax = tax_pct% of the
    discounted subtotal, each rounded half up to cents; final = subtotal +
    tax.  A sale without a (known) promotion is priced once at 0%; a
    promotion listed twice prices the sale twice.
    """
    promos = broadcast_if_small(promotions.select("promo_id", "discount_percent"))
    lines = clean_sales.select("sale_id", "promo_id", "sale_unit_price", "quantity").join(
        promos, "promo_id", "left"
    )
    pct = F.coalesce(F.col("discount_percent"), F.lit(0))
    gross = F.col("sale_unit_price") * F.col("quantity")
    discount = F.round(gross * pct / F.lit(100), 2).cast(MONEY)
    subtotal = gross - F.col("discount_amount")
    tax = F.round(subtotal * F.lit(tax_pct) / F.lit(100), 2).cast(MONEY)
    return (
        lines.select("sale_id", "sale_unit_price", "quantity", pct.alias("discount_percent"))
        .withColumn("discount_amount", discount)
        .withColumn("tax_amount", tax)
        .withColumn("final_amount", (subtotal + F.col("tax_amount")).cast(MONEY))
        .select("sale_id", "discount_percent", "discount_amount", "tax_amount", "final_amount")
    )


# Sales monitoring -------------------------------------------------------


def sale_versions(raw_sales: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct versions (sale_id, ingest_ts) with their copies, some columns, and the sale's latest ingest time.

    One shuffle by sale serves both the grouping and the window.
    """
    rows = raw_sales.select("sale_id", "ingest_ts", *columns).repartition("sale_id")
    versions = rows.groupBy("sale_id", "ingest_ts").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in columns]
    )
    return versions.withColumn("latest_ts", F.max("ingest_ts").over(Window.partitionBy("sale_id")))


def sales_quarantine(raw_sales: DataFrame) -> DataFrame:
    """Every distinct sales version that cleaning drops, with the first rule it breaks."""
    broken = (
        F.when(
            F.col("customer_id").isNull() | F.col("product_id").isNull() | F.col("final_amount").isNull(),
            F.lit("missing_key"),
        )
        .when(F.col("final_amount") <= 0, F.lit("non_positive_amount"))
        .when(~F.coalesce(F.col("sale_status") == F.lit("Completed"), F.lit(False)), F.lit("not_completed"))
    )
    # The rule is found before the shuffle, which then carries it instead of the values.
    v = sale_versions(raw_sales.select("sale_id", "ingest_ts", broken.alias("broken")), ["broken"])
    reason = F.when(F.col("ingest_ts") < F.col("latest_ts"), F.lit("superseded")).otherwise(F.col("broken"))
    return (
        v.select("sale_id", "ingest_ts", reason.alias("reason"), "copies")
        .where(F.col("reason").isNotNull())
    )


def late_sales_report(raw_sales: DataFrame, max_days: int = 7) -> DataFrame:
    """Distinct sales versions that landed more than ``max_days`` after the sale date (UTC)."""
    lateness = F.datediff(utc_date("ingest_ts"), F.col("sale_date"))
    return (
        raw_sales.where(F.col("sale_date").isNotNull())
        .select("sale_id", "ingest_ts", "sale_date", "sale_status", lateness.alias("lateness_days"))
        .where(F.col("lateness_days") > max_days)
        .distinct()
    )


def return_refund_audit(clean_returns: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Approved returns that disagree with the latest version of their sale.

    Only sales named by some return are deduplicated: the return's sale ids
    are semi-joined into the sales scan first (broadcast when their checked
    size allows), so the dedup shuffle carries a fraction of the fact.
    """
    named = broadcast_if_small(clean_returns.select("sale_id").distinct())
    sales = latest_sales(raw_sales.join(named, "sale_id", "left_semi")).select(
        "sale_id",
        F.col("customer_id").alias("s_customer_id"),
        F.col("product_id").alias("s_product_id"),
        "sale_date",
        "final_amount",
        F.lit(True).alias("_found"),
    )
    joined = clean_returns.join(sales, "sale_id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))

    def flag(cond: Column) -> Column:
        return found & F.coalesce(cond, F.lit(False))

    out = joined.select(
        "return_id",
        "sale_id",
        (~found).alias("no_sale"),
        flag(F.col("customer_id") != F.col("s_customer_id")).alias("other_customer"),
        flag(F.col("product_id") != F.col("s_product_id")).alias("other_product"),
        flag(F.col("return_date") < F.col("sale_date")).alias("before_sale"),
        flag(F.col("refund_amount") > F.col("final_amount")).alias("over_refund"),
    )
    return out.where(
        F.col("no_sale") | F.col("other_customer") | F.col("other_product") | F.col("before_sale") | F.col("over_refund")
    )


def price_mismatch_report(clean_sales: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Products whose clean sales were charged a price other than the list price.

    Sales are first reduced to (product, charged price, count), so the join to
    the catalogue carries one row per distinct price of a product.
    """
    charged = clean_sales.groupBy("product_id", "sale_unit_price").agg(F.count(F.lit(1)).alias("n"))
    catalogue = broadcast_if_small(clean_products.select("product_id", "product_unit_price"))
    joined = charged.join(catalogue, "product_id", "inner")
    differs = F.col("sale_unit_price") != F.col("product_unit_price")
    agg = joined.groupBy("product_id").agg(
        F.first("product_unit_price").alias("list_price"),
        F.sum("n").alias("sales"),
        F.sum(F.when(differs, F.col("n")).otherwise(F.lit(0))).alias("mismatched_sales"),
        F.min(F.when(differs, F.col("sale_unit_price"))).alias("min_charged"),
        F.max(F.when(differs, F.col("sale_unit_price"))).alias("max_charged"),
    )
    return agg.where(F.col("mismatched_sales") > 0).select(
        "product_id",
        "list_price",
        F.col("sales").cast("bigint").alias("sales"),
        F.col("mismatched_sales").cast("bigint").alias("mismatched_sales"),
        "min_charged",
        "max_charged",
    )


# Customers ----------------------------------------------------------------


def _purchases(raw_sales: DataFrame, key: str) -> DataFrame:
    """Latest versions with a non-null ``key`` and status exactly Completed or Returned."""
    return latest_sales(raw_sales).where(
        F.col(key).isNotNull() & F.col("sale_status").isin("Completed", "Returned")
    )


def _rate(num: str, den: str, places: int = 4) -> Column:
    return as_double(F.round(F.col(num).cast("decimal(20,0)") / F.col(den), places))


def customer_return_rate(raw_sales: DataFrame) -> DataFrame:
    """Per customer: purchases, returns and their ratio (latest version of each sale)."""
    agg = _purchases(raw_sales, "customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("sale_status") == F.lit("Returned")).alias("returns"),
    )
    return agg.select("customer_id", "purchases", "returns", _rate("returns", "purchases").alias("return_rate"))


def returns_by_product(raw_sales: DataFrame, clean_returns: DataFrame) -> DataFrame:
    """Per product: sales, how many an approved return names, their refunds and the return rate."""
    sold = _purchases(raw_sales, "product_id").select("sale_id", "product_id")
    per_sale = clean_returns.groupBy("sale_id").agg(F.sum("refund_amount").alias("refund"))
    joined = sold.join(per_sale.withColumn("_r", F.lit(True)), "sale_id", "left")
    agg = joined.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sold"),
        F.count_if(F.col("_r").isNotNull()).alias("returned"),
        F.coalesce(F.sum("refund"), F.lit(0)).cast(SUMS).alias("refund_total"),
    )
    return agg.select("product_id", "sold", "returned", "refund_total", _rate("returned", "sold").alias("return_rate"))


def customer_rfm(clean_sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every buying customer.

    The reference day is the latest sale date of all clean sales, computed
    once as a scalar subquery.
    """
    as_of = clean_sales.select(F.max("sale_date")).scalar()
    agg = clean_sales.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("final_amount").cast(SUMS).alias("monetary"),
    )
    return agg.select(
        "customer_id",
        "last_purchase",
        F.datediff(as_of, F.col("last_purchase")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def first_purchase_cohorts(clean_sales: DataFrame) -> DataFrame:
    """Active customers per cohort (month of first purchase) and months since it."""
    dated = clean_sales.where(F.col("sale_date").isNotNull())
    months = dated.select(
        "customer_id", F.trunc("sale_date", "month").alias("month")
    ).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = months.join(cohorts, "customer_id").select(
        "cohort_month",
        "customer_id",
        (
            (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
        ).alias("months_since"),
    )
    active = activity.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size"
    )


def top_customers_per_region(silver: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-spending customers of each customer region, ties sharing a rank."""
    per_customer = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("region_name", "customer_id")
        .agg(
            F.max("full_name").alias("full_name"),
            F.sum("final_amount").alias("sales"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    w = Window.partitionBy("region_name").orderBy(F.desc("sales"))
    return (
        per_customer.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select(
            "region_name",
            "customer_id",
            "full_name",
            as_double("sales").alias("total_sales"),
            "orders",
            "rank",
        )
    )


# Calendar and promotions ---------------------------------------------------


def weekday_holiday_sales(clean_sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Sales by day name, weekend flag and holiday flag of the calendar.

    Sales are summed per day before joining, so the join to the calendar has
    one row per sale day.
    """
    per_day = (
        clean_sales.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(F.sum("final_amount").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    cal = broadcast_if_small(
        date_dim.select(F.col("full_date").alias("sale_date"), "day_name", "is_weekend", "is_holiday")
    )
    agg = per_day.join(cal, "sale_date", "inner").groupBy("day_name", "is_weekend", "is_holiday").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n")
    )
    return agg.select(
        "day_name",
        "is_weekend",
        "is_holiday",
        as_double("s").alias("total_sales"),
        F.col("n").cast("bigint").alias("total_orders"),
        as_double(rounded_ratio(F.col("s"), F.col("n"))).alias("avg_order_value"),
    )


def promotion_window_sales(clean_sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per promotion row: orders and sales inside and outside its date window."""
    promos = broadcast_if_small(promotions.select("promo_id", "promo_name", "start_date", "end_date"))
    joined = clean_sales.where(F.col("promo_id").isNotNull()).join(promos, "promo_id", "inner")
    inside = F.coalesce(
        (F.col("sale_date") >= F.col("start_date"))
        & (F.col("end_date").isNull() | (F.col("sale_date") <= F.col("end_date"))),
        F.lit(False),
    )
    agg = joined.groupBy("promo_id", "promo_name").agg(
        F.count_if(inside).alias("in_window_orders"),
        F.sum(F.when(inside, F.col("final_amount")).otherwise(F.lit(0))).alias("in_s"),
        F.count_if(~inside).alias("out_window_orders"),
        F.sum(F.when(~inside, F.col("final_amount")).otherwise(F.lit(0))).alias("out_s"),
    )
    return agg.select(
        "promo_id",
        "promo_name",
        "in_window_orders",
        F.col("in_s").cast(SUMS).alias("in_window_sales"),
        "out_window_orders",
        F.col("out_s").cast(SUMS).alias("out_window_sales"),
    )


# Revenue over time ----------------------------------------------------------


def net_revenue_monthly(clean_sales: DataFrame, clean_returns: DataFrame) -> DataFrame:
    """Monthly gross revenue, approved refunds (by return month) and net revenue."""
    gross = (
        clean_sales.where(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(F.sum("final_amount").alias("gross"))
    )
    refunds = (
        clean_returns.where(F.col("return_date").isNotNull())
        .groupBy(F.year("return_date").alias("year"), F.month("return_date").alias("month"))
        .agg(F.sum("refund_amount").alias("refunds"))
    )
    joined = gross.join(refunds, ["year", "month"], "full")
    g = F.coalesce(F.col("gross"), F.lit(0)).cast(SUMS)
    r = F.coalesce(F.col("refunds"), F.lit(0)).cast(SUMS)
    return joined.select(
        "year",
        "month",
        g.alias("gross_revenue"),
        r.alias("refunds"),
        (g - r).cast(SUMS).alias("net_revenue"),
    )


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month sales growth per customer region (null region included).

    The previous month is found by an equi-join on (region, month index - 1),
    not by the previous row, so a gap month gives a null previous value.
    """
    cur = (
        monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("region_name", "year", "month")
        .agg(F.sum(F.col("total_sales").cast("decimal(38,2)")).alias("sales"))
        .withColumn("idx", F.col("year") * 12 + F.col("month") - 1)
    )
    prev = cur.select(
        F.col("region_name").alias("p_region"), (F.col("idx") + 1).alias("p_idx"), F.col("sales").alias("prev")
    )
    joined = cur.join(
        prev, cur["region_name"].eqNullSafe(prev["p_region"]) & (cur["idx"] == prev["p_idx"]), "left"
    )
    growth = ratio_pct(F.col("sales") - F.col("prev"), F.col("prev"))
    return joined.select(
        "region_name",
        "year",
        "month",
        as_double("sales").alias("total_sales"),
        as_double("prev").alias("prev_sales"),
        as_double(growth).alias("growth_pct"),
    )


def daily_store_sales(clean_sales: DataFrame) -> DataFrame:
    """Daily sales per store over every day of its span, with a trailing 7-day moving average.

    Days without sales are generated from each store's first-to-last span, so
    a 7-row window is exactly 7 calendar days.  The window is partitioned by
    store after aggregating to days, so a task holds one store's days.
    """
    daily = (
        clean_sales.where(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("store_id", "sale_date")
        .agg(F.sum("final_amount").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    spans = daily.groupBy("store_id").agg(F.min("sale_date").alias("a"), F.max("sale_date").alias("b"))
    days = spans.select(
        "store_id", F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 DAY"))).alias("sale_date")
    )
    filled = days.join(daily, ["store_id", "sale_date"], "left").select(
        "store_id",
        "sale_date",
        F.coalesce(F.col("s"), F.lit(0).cast(MONEY)).alias("s"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
    )
    w = Window.partitionBy("store_id").orderBy("sale_date").rowsBetween(-6, 0)
    return filled.select(
        "store_id",
        "sale_date",
        as_double("s").alias("daily_sales"),
        F.col("n").cast("bigint").alias("daily_orders"),
        as_double(F.round(F.sum("s").over(w) / F.lit(7), 2)).alias("moving_avg_7d"),
    )


# Pivots and rollups ---------------------------------------------------------

# Payment methods that get their own column, with the column each one fills.
PAYMENT_COLUMNS = (
    ("Card", "card_sales"),
    ("Cash", "cash_sales"),
    ("Wallet", "wallet_sales"),
    ("Bank Transfer", "bank_transfer_sales"),
    ("Gift Card", "gift_card_sales"),
    ("Instalment", "instalment_sales"),
)


def segment_payment_pivot(silver: DataFrame) -> DataFrame:
    """One row per customer segment with a sales column per payment method and one for the rest."""
    known = [m for m, _ in PAYMENT_COLUMNS]
    zero = F.lit(0).cast(MONEY)
    aggs = [
        F.sum(F.when(F.col("payment_method") == F.lit(m), F.col("final_amount")).otherwise(zero)).alias(c)
        for m, c in PAYMENT_COLUMNS
    ]
    other = F.col("payment_method").isNull() | ~F.col("payment_method").isin(known)
    aggs.append(F.sum(F.when(other, F.col("final_amount")).otherwise(zero)).alias("other_sales"))
    agg = silver.groupBy("segment").agg(*aggs)
    cols = [c for _, c in PAYMENT_COLUMNS] + ["other_sales"]
    return agg.select("segment", *[as_double(F.coalesce(F.col(c), zero)).alias(c) for c in cols])


def category_region_rollup(silver: DataFrame) -> DataFrame:
    """Sales rolled up region > category > year > grand total, with the level of each row."""
    agg = silver.rollup("region_name", "product_category", "year").agg(
        F.grouping_id().alias("gid"),
        F.sum("final_amount").alias("s"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    level = F.lit(3) - F.bit_count(F.col("gid"))
    return agg.select(
        level.cast("int").alias("level"),
        "region_name",
        "product_category",
        "year",
        as_double("s").alias("total_sales"),
        "total_orders",
    )


# Returns and margins ---------------------------------------------------------------


def return_reason_summary(clean_returns: DataFrame) -> DataFrame:
    """Approved returns and refunds per return reason and month of the return.

    A null reason or return date forms its own group; refunds skip nulls.
    """
    return clean_returns.groupBy(
        "return_reason",
        F.year("return_date").alias("year"),
        F.month("return_date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("returns"),
        F.coalesce(F.sum("refund_amount"), F.lit(0)).cast(SUMS).alias("refund_total"),
    )


def store_margin_by_category(silver: DataFrame) -> DataFrame:
    """Cost-based margin per store and product category, which the gold tables' profit does not use.

    Over enriched sales with a known price, quantity and product cost:
    sales_value = sum of sale_unit_price * quantity, cost_value = sum of
    cost_price * quantity, margin_pct = (sales_value - cost_value) /
    sales_value * 100 rounded half up to 2 places (null when sales_value is 0).
    """
    priced = silver.where(
        F.col("sale_unit_price").isNotNull() & F.col("quantity").isNotNull() & F.col("cost_price").isNotNull()
    )
    agg = priced.groupBy("store_id", "store_name", "product_category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("sale_unit_price") * F.col("quantity")).alias("sales_value"),
        F.sum(F.col("cost_price") * F.col("quantity")).alias("cost_value"),
    )
    margin = ratio_pct(F.col("sales_value") - F.col("cost_value"), F.col("sales_value"))
    return agg.select(
        "store_id",
        "store_name",
        "product_category",
        "orders",
        F.col("sales_value").cast(SUMS).alias("sales_value"),
        F.col("cost_value").cast(SUMS).alias("cost_value"),
        as_double(margin).alias("margin_pct"),
    )


def customer_lifetime_value(clean_sales: DataFrame, clean_returns: DataFrame) -> DataFrame:
    """Per buying customer: revenue, approved refunds on their sales, net value and tenure.

    Refunds are matched to the customer's clean sales by sale id (summed per
    sale first, so a heavily returned sale travels as one row).  Tenure is
    whole calendar months from the first dated purchase to the latest sale
    date of all clean sales (a scalar subquery); null when the customer has
    no dated purchase.
    """
    as_of = clean_sales.select(F.max("sale_date")).scalar()
    refunds = clean_returns.groupBy("sale_id").agg(F.sum("refund_amount").alias("refund"))
    joined = clean_sales.select("sale_id", "customer_id", "sale_date", "final_amount").join(
        refunds, "sale_id", "left"
    )
    agg = joined.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_purchase"),
        F.sum("final_amount").alias("revenue"),
        F.coalesce(F.sum("refund"), F.lit(0)).alias("refunds"),
    )
    months = (F.year(as_of) - F.year("first_purchase")) * 12 + F.month(as_of) - F.month("first_purchase")
    return agg.select(
        "customer_id",
        "first_purchase",
        months.cast("int").alias("tenure_months"),
        F.col("revenue").cast(SUMS).alias("revenue"),
        F.col("refunds").cast(SUMS).alias("refunds"),
        (F.col("revenue") - F.col("refunds")).cast(SUMS).alias("net_value"),
    )
