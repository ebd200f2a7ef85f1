"""The calendar (date dimension): building it from the sales span, and validating a given one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import calendar_attributes
from salesmart.operators.enrich import broadcast_if_small

CALENDAR_COLUMNS = (
    "date_id", "full_date", "year", "month", "month_name", "quarter", "day", "day_name",
    "week_number", "is_weekend", "is_holiday",
)


def date_dimension(clean_sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest non-null sale date, inclusive.

    The span is found by one aggregate; the days are generated from that one
    row with ``sequence``, so the calendar's size depends on the span, not on
    the number of sales.  ``holidays`` holds the dates flagged as holidays
    (``full_date`` column); a date is a holiday when any such row names it.
    """
    span = clean_sales.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    days = span.where(F.col("first").isNotNull()).select(
        "first", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    attrs = calendar_attributes(F.col("full_date"))
    cal = days.select(
        (F.datediff("full_date", "first") + 1).cast("bigint").alias("date_id"),
        "full_date",
        *[v.alias(k) for k, v in attrs.items()],
    )
    flagged = broadcast_if_small(holidays.select("full_date").distinct().withColumn("_h", F.lit(True)))
    return cal.join(flagged, "full_date", "left").select(
        *[c for c in CALENDAR_COLUMNS if c != "is_holiday"],
        F.when(F.col("_h"), F.lit("Y")).otherwise(F.lit("N")).alias("is_holiday"),
    )


def holiday_dates(date_dim: DataFrame) -> DataFrame:
    """Dates a calendar table flags as holidays."""
    return date_dim.where(F.col("is_holiday") == F.lit("Y")).select("full_date")


def date_dim_validation(date_dim: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Problems of a calendar table: repeated dates, wrong attributes, sale dates it lacks."""
    duplicate = (
        date_dim.groupBy("full_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("duplicate_date").alias("problem"), "full_date", "rows")
    )
    expected = calendar_attributes(F.col("full_date"))
    wrong_any = reduce(
        lambda a, b: a | b, [~F.col(k).eqNullSafe(v) for k, v in expected.items()]
    )
    wrong = (
        date_dim.where(wrong_any)
        .groupBy("full_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("wrong_attributes").alias("problem"), "full_date", "rows")
    )
    sale_days = (
        raw_sales.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = date_dim.select(F.col("full_date").alias("sale_date")).where(F.col("sale_date").isNotNull()).distinct()
    missing = sale_days.join(known, "sale_date", "left_anti").select(
        F.lit("missing_from_calendar").alias("problem"), F.col("sale_date").alias("full_date"), "rows"
    )
    return duplicate.unionByName(wrong).unionByName(missing)
