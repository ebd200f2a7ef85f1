"""The flat sales export: an all-text feed cleaned into typed sales rows.

The feed is read as text with no type inference; the usual spreadsheet
missing-value tokens become nulls; then rows are deduplicated, checked,
parsed and enriched with commission, tax, total and a value band.  Parsing
uses ``try_`` functions guarded by patterns, so junk values turn into nulls
instead of failing the job, while a non-integer sale id does fail it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import amount_band
from salesmart.operators.enrich import broadcast_if_small
from salesmart.schemas import RAW_SALES_FEED
from salesmart.sources.tables import csv_reader

# Field values read as missing, matched exactly (no trimming, case counts).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A plain decimal number: optional sign, digits, optional fraction, surrounding spaces allowed.
PLAIN_DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

AMOUNT = "decimal(24,6)"
DERIVED = "decimal(28,8)"
REQUIRED = ("sale_id", "region", "amount", "sale_date")


def missing_to_null(df: DataFrame) -> DataFrame:
    """Turn exact missing-value tokens into nulls in every column."""
    tokens = list(MISSING_TOKENS)
    return df.select(
        *[F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) for c in df.columns]
    )


def scan_flat_feed(feed: DataFrame) -> DataFrame:
    """The feed as text, one row per input row, missing-value tokens as nulls."""
    return missing_to_null(feed.select(*[F.col(c).cast("string") for c in RAW_SALES_FEED.fieldNames()]))


def read_flat_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV export as text (no inference) and apply the missing-value tokens."""
    return missing_to_null(csv_reader(spark).schema(RAW_SALES_FEED).csv(path))


def parse_amount(c: str = "amount"):
    """The amount as decimal(24,6) when it is a plain decimal number, else null."""
    return F.when(F.col(c).rlike(PLAIN_DECIMAL), F.trim(F.col(c)).try_cast(AMOUNT))


def parse_iso_date(c: str = "sale_date"):
    """yyyy-MM-dd text as a date; impossible dates and other formats are null."""
    return F.when(F.col(c).rlike(ISO_DATE), F.try_to_date(F.col(c), "yyyy-MM-dd"))


def strict_id(c: str = "sale_id"):
    """The id as bigint; a value that is not an integer fails the job."""
    parsed = F.col(c).try_cast("bigint")
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("sale id is not an integer: "), F.col(c))),
    ).otherwise(parsed)


def clean_flat_sales(scanned: DataFrame) -> DataFrame:
    """Deduplicate, drop incomplete or unparsable rows, keep positive amounts, add derived columns."""
    complete = scanned.distinct().dropna(subset=list(REQUIRED))
    # Filtering on the checked id keeps the check in every plan that reads
    # these rows, even when a later projection does not use the id.
    checked = complete.withColumn("sale_id", strict_id()).where(F.col("sale_id").isNotNull())
    parsed = checked.select(
        "sale_id",
        "region",
        parse_amount().alias("amount"),
        parse_iso_date().alias("sale_date"),
        "customer_name",
    ).dropna(subset=["amount", "sale_date"])
    kept = parsed.where(F.col("amount") > 0)
    commission = (F.col("amount") * F.lit(0.05).cast("decimal(3,2)")).cast(DERIVED)
    tax = (F.col("amount") * F.lit(0.18).cast("decimal(3,2)")).cast(DERIVED)
    return kept.select(
        "sale_id",
        "region",
        "amount",
        "sale_date",
        "customer_name",
        commission.alias("commission"),
        tax.alias("tax"),
        (F.col("amount") + tax).cast(DERIVED).alias("final_amount"),
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        amount_band("amount").alias("category"),
    )


def flat_region_summary(clean: DataFrame) -> DataFrame:
    """Per exact region text: total and mean amount, total commission and rows; unrounded."""
    agg = clean.groupBy("region").agg(
        F.sum("amount").alias("total_sales"),
        (F.sum("amount") / F.count("amount")).alias("avg_sales"),
        F.sum("commission").alias("total_commission"),
        F.count(F.lit(1)).alias("count"),
    )
    return agg.select(
        "region",
        F.col("total_sales").cast("decimal(38,6)").alias("total_sales"),
        F.col("avg_sales").cast("double").alias("avg_sales"),
        F.col("total_commission").cast("decimal(38,8)").alias("total_commission"),
        "count",
    ).orderBy(F.asc_nulls_first("region"))


def cleaning_funnel(scanned: DataFrame) -> DataFrame:
    """Rows read, distinct, complete, parsed and kept, in one pass over the distinct rows.

    ``groupBy(all columns).count()`` removes exact repeats while remembering
    how many rows each distinct row stood for, so the read count comes from
    the same aggregate.
    """
    groups = scanned.groupBy(*scanned.columns).agg(F.count(F.lit(1)).alias("_n"))
    complete = F.lit(True)
    for c in REQUIRED:
        complete = complete & F.col(c).isNotNull()
    parsed = complete & parse_amount().isNotNull() & parse_iso_date().isNotNull()
    kept = parsed & (parse_amount() > 0)
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).alias("rows_distinct"),
        F.count_if(complete).alias("rows_complete"),
        F.count_if(parsed).alias("rows_parsed"),
        F.count_if(kept).alias("rows_kept"),
    )


# Repair ------------------------------------------------------------------------------

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
GROUPED_DECIMAL = r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?$"
DATE_FORMATS = {ISO_DATE: "yyyy-MM-dd", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$": "dd/MM/yyyy"}


def repair_flat_feed(scanned: DataFrame, regions: DataFrame) -> DataFrame:
    """Each distinct row of the scanned feed with what could be recovered from it, or why nothing was.

    ``outcome`` is the first rule that a row breaks: ``incomplete``, ``bad_id``,
    ``bad_amount``, ``bad_date`` or ``non_positive``; otherwise ``accepted``.
    Outer spaces, commas between thousands and day-first dates are only a matter
    of format.  ``regions`` (cleaned) names the region, whatever its case.
    """
    text = {c: F.trim(c) for c in REQUIRED}
    amount = F.when(text["amount"].rlike(GROUPED_DECIMAL), F.replace(text["amount"], F.lit(","), F.lit("")).try_cast(AMOUNT))
    day = F.coalesce(*(F.when(text["sale_date"].rlike(p), F.try_to_date(text["sale_date"], f)) for p, f in DATE_FORMATS.items()))
    missing = F.lit(False)
    for c in REQUIRED:
        missing |= F.col(c).isNull()
    positive = ~text["amount"].startswith("-") & text["amount"].rlike("[1-9]")
    outcome = (
        F.when(missing, "incomplete")
        .when(~text["sale_id"].rlike(WHOLE_NUMBER), "bad_id")
        .when(F.col("_amount").isNull(), "bad_amount")
        .when(F.col("_day").isNull(), "bad_date")
        .when(~positive, "non_positive")
        .otherwise("accepted")
    )
    names = regions.groupBy(F.lower(F.trim("region_name")).alias("_region")).agg(F.min_by("region_name", "region_id").alias("_name"))
    rows = scanned.distinct().withColumns({"_amount": amount, "_day": day}).withColumn("outcome", outcome)
    rows = rows.withColumn("_region", F.lower(text["region"])).join(broadcast_if_small(names), "_region", "left")
    found = {"amount_value": "_amount", "sale_day": "_day", "region_name": "_name"}
    return rows.select(*scanned.columns, *(F.when(F.col("outcome") == "accepted", F.col(c)).alias(n) for n, c in found.items()), "outcome")
