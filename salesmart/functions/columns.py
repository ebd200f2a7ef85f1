"""Scalar column expressions.

All of these are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_label(month: str | Column) -> Column:
    """'Q1' for months 1-3, 'Q2' for 4-6, 'Q3' for 7-9, 'Q4' for anything else (null included)."""
    m = col(month)
    return (
        F.when(m.between(1, 3), F.lit("Q1"))
        .when(m.between(4, 6), F.lit("Q2"))
        .when(m.between(7, 9), F.lit("Q3"))
        .otherwise(F.lit("Q4"))
    )


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, a space, last name; null when either part is null."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def profit_net_of_tax(final: str = "final_amount", tax: str = "tax_amount") -> Column:
    """Revenue net of tax: final_amount - tax_amount."""
    return (F.col(final) - F.col(tax)).cast(MONEY)


def profit_net_of_tax_and_discount(
    final: str = "final_amount", tax: str = "tax_amount", discount: str = "discount_amount"
) -> Column:
    """final_amount - tax_amount - discount_amount (the curated profit rule)."""
    return (F.col(final) - F.col(tax) - F.col(discount)).cast(MONEY)


def rounded_ratio(numerator: Column, denominator: Column, factor: int = 1, places: int = 2) -> Column:
    """factor * numerator / denominator rounded half up once; null when the denominator is 0 or null.

    Both have at most two decimal places.  Spark's own decimal division keeps six
    places of large quotients, and rounding that again can turn a value just
    below a tie into a tie, so this divides whole numbers.
    """
    n, d = numerator.cast("decimal(28,2)"), denominator.cast("decimal(28,2)")
    whole = F.call_function("div", F.abs(n) * (2 * factor * 10**places) + F.abs(d), F.abs(d) * 2)
    value = whole.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))
    return F.when(d != 0, F.when((n < 0) != (d < 0), -value).otherwise(value))


def mean_money(value: str | Column, places: int = 2) -> Column:
    """Exact mean of a decimal column, rounded half up once."""
    v = col(value)
    return rounded_ratio(F.sum(v), F.count(v), places=places)


def ratio_pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator * 100 rounded half up; null when the denominator is 0 or null."""
    return rounded_ratio(numerator, denominator, 100, places)


def margin_pct(price: str = "unit_price", cost: str = "cost_price") -> Column:
    """(price - cost) / price * 100 rounded half up to 2 places, as double."""
    p, c = F.col(price), F.col(cost)
    return ratio_pct(p - c, p).cast("double")


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_hour_start(ts: str | Column) -> Column:
    """The whole UTC hour containing a timestamp."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(
        F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    )


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of the values of a row, ``hash_a`` and ``hash_b``."""
    # A hash passes over nulls, so which columns are null is hashed too.  Code for structs is compiled in parts.
    parts = [F.struct(*columns), F.struct(*(F.col(c).isNull() for c in columns))]
    return [F.xxhash64(*parts).alias("hash_a"), F.xxhash64(F.lit(1), *parts).alias("hash_b")]


def amount_band(amount: str | Column, low: int = 20000, high: int = 50000) -> Column:
    """'High' above ``high``, 'Medium' from ``low`` to ``high`` inclusive, else 'Low'."""
    a = col(amount)
    return (
        F.when(a > high, F.lit("High"))
        .when(a >= low, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
