"""Find the customers behind loyalty sign-ups despite typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.dedup import latest_version

SPACES = r"(?U)\s+"


def _tidy(text: Column) -> Column:
    """Lower case, single spaces and none at the ends; null if nothing is left."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(text, SPACES, " "))), F.lit(""))


def _digits(text: Column) -> Column:
    return F.nullif(F.regexp_replace(text, "[^0-9]", ""), F.lit(""))


def _ends_trimmed(text: Column) -> Column:
    return F.nullif(F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", "")), F.lit(""))


def _without_one(text: Column, kind: str) -> Column:
    """Hashes of a text and of all texts that lack one of its characters.

    Two texts at most one insertion, deletion or replacement apart always share one.
    """
    one_less = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.xxhash64(F.lit(kind), F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))),
    )
    return F.when(text.isNotNull(), F.array_distinct(F.concat(F.array(F.xxhash64(F.lit(kind), text)), one_less))).otherwise(F.array().cast("array<bigint>"))


def _keys(people: DataFrame, key: str) -> DataFrame:
    return people.select(key, F.explode(F.concat(_without_one(F.col("email"), "email"), _without_one(F.col("phone"), "phone"))).alias("key"))


def customer_fuzzy_matches(signups: DataFrame, customers: DataFrame, name_errors: int = 2) -> DataFrame:
    """Pairs of sign-up and customer whose names are at most ``name_errors`` apart, and e-mail or phone at most one.

    Customers count with their latest version, inactive ones included.  Case,
    spacing and the punctuation of phones don't matter.  Pairs to compare are
    found by equal hashes of contacts with a character left out, so none is
    missed and nobody is compared with everybody.  A text has as many hashes as
    characters, so a small table of people can have many: these joins always shuffle.
    """
    people = signups.select("signup_id", _tidy(F.col("full_name")).alias("name"), _ends_trimmed(F.col("email")).alias("email"), _digits(F.col("phone")).alias("phone"))
    known = latest_version(customers.select("customer_id", "first_name", "last_name", "email", "phone", "updated_at"), "customer_id", "updated_at").select(
        "customer_id",
        _tidy(F.concat("first_name", F.lit(" "), "last_name")).alias("name"),
        _ends_trimmed(F.col("email")).alias("email"),
        _digits(F.col("phone")).alias("phone"),
    )
    named = "name is not null"
    pairs = _keys(people.where(named), "signup_id").join(_keys(known.where(named), "customer_id").hint("merge"), "key").select("signup_id", "customer_id").distinct()
    distance = lambda c: F.levenshtein(F.col(f"s.{c}"), F.col(f"c.{c}")).alias(f"{c}_distance")
    return (
        pairs.join(people.alias("s").hint("merge"), "signup_id")
        .join(known.alias("c").hint("merge"), "customer_id")
        .select("signup_id", "customer_id", distance("name"), distance("email"), distance("phone"))
        .where((F.col("name_distance") <= name_errors) & ((F.col("email_distance") <= 1) | (F.col("phone_distance") <= 1)))
    )
