"""Customer identity resolution: ids that share an email or a phone, transitively.

Each contact value links its customers to the smallest id among them, so a
value shared by millions of ids gives one link each.  Groups are the connected
components of these links, however long a chain of shared contacts is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.components import connected_components


def normalised_email(c: str = "email") -> Column:
    """Email compared without case or surrounding spaces; empty means none."""
    v = F.lower(F.trim(F.col(c)))
    return F.when(v != "", v)


def normalised_phone(c: str = "phone") -> Column:
    """Phone compared by its digits only; no digits means none."""
    v = F.regexp_replace(F.col(c), r"[^0-9]", "")
    return F.when(v != "", v)


def contact_links(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, contact) pairs over every version of every customer."""
    emails = customers.select("customer_id", F.concat(F.lit("e:"), normalised_email()).alias("contact"))
    phones = customers.select("customer_id", F.concat(F.lit("p:"), normalised_phone()).alias("contact"))
    return (
        emails.unionByName(phones)
        .where(F.col("customer_id").isNotNull() & F.col("contact").isNotNull())
        .distinct()
    )


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Customer ids in groups of two or more, with the group's smallest id and its size."""
    links = contact_links(customers)
    owners = links.groupBy("contact").agg(F.min("customer_id").alias("owner"))
    labels = connected_components(links.join(owners, "contact").select("customer_id", "owner"))
    labels = labels.select(F.col("node").alias("customer_id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("group_size") >= 2)
        .select("customer_id", F.col("label").alias("group_id"), "group_size")
    )
