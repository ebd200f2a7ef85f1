"""Customers over time and across ids: the record in force at a sale, one record per person, and loyalty to stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import as_double, full_name, utc_date
from salesmart.operators.analytics import SUMS
from salesmart.operators.dedup import latest_version
from salesmart.operators.enrich import broadcast_if_small
from salesmart.operators.identity import customer_identity_groups


def sales_customer_as_of(clean_sales: DataFrame, customers: DataFrame, clean_regions: DataFrame) -> DataFrame:
    """Each clean sale with the customer record in force on its day; nulls where there was none.

    The last version of each day holds until the next day with a version, so at
    most one of these spans contains a sale.
    """
    by_day = latest_version(customers.withColumn("since", utc_date("updated_at")), ["customer_id", "since"], "updated_at")
    spans = (
        by_day.withColumn("until", F.lead("since").over(Window.partitionBy("customer_id").orderBy("since")))
        .join(broadcast_if_small(clean_regions.select("region_id", "region_name")), "region_id", "left")
        .select(
            F.col("customer_id").alias("id"), "since", "until", F.col("updated_at").alias("valid_from"),
            "segment", "city", "state", "region_id", "is_active", "region_name",
        )
    )
    sales = clean_sales.select("sale_id", "customer_id", "sale_date", "final_amount")
    in_force = (
        (F.col("customer_id") == F.col("id"))
        & (F.col("sale_date") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("sale_date") < F.col("until")))
    )
    return sales.join(broadcast_if_small(spans), in_force, "left").drop("id", "since", "until")


def customer_golden_records(customers: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """One record per person: the latest known value of each contact detail, and all purchases of their ids.

    Ids that share an email or a phone, directly or through others, are one person.
    """
    groups = customer_identity_groups(customers)
    people = (
        customers.select("customer_id")
        .distinct()
        .join(groups, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("person_id"),
            F.coalesce("group_size", F.lit(1)).cast("bigint").alias("customer_ids"),
        )
    )

    def latest_known(name: str, value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.struct("updated_at", "customer_id"))).alias(name)

    details = (
        customers.join(people, "customer_id")
        .groupBy("person_id", "customer_ids")
        .agg(
            latest_known("full_name", full_name()),
            *[latest_known(c, F.col(c)) for c in ("email", "phone", "segment", "region_id")],
        )
    )
    bought = (
        clean_sales.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("final_amount").alias("spent"), F.max("sale_date").alias("last"))
        .join(people, "customer_id")
        .groupBy("person_id")
        .agg(F.sum("orders").alias("orders"), F.sum("spent").alias("spent"), F.max("last").alias("last_purchase"))
    )
    return details.join(bought, "person_id", "left").select(
        *details.columns,
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spent", F.lit(0)).cast(SUMS).alias("total_spent"),
        "last_purchase",
    )


def store_cohort_retention(clean_sales: DataFrame, days: int = 90) -> DataFrame:
    """Per store, its buyers and how many of them bought there again within ``days`` days of their first day."""
    buyer = ["store_id", "customer_id"]
    since_first = F.datediff("sale_date", F.min("sale_date").over(Window.partitionBy(*buyer)))
    buyers = (
        clean_sales.where(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
        .select(*buyer, since_first.between(1, days).alias("again"))
        .groupBy(*buyer)
        .agg(F.max("again").alias("returned"))
    )
    return (
        buyers.groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("first_time_buyers"), F.count_if("returned").alias("returning_buyers"))
        .withColumn("retention_rate", as_double("returning_buyers") / as_double("first_time_buyers"))
    )
