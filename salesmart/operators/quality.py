"""Data-quality checks on raw tables.

Each check is one aggregate pass per table, and its findings come back as
rows of a small report DataFrame instead of printed messages, so a job can
store them, and a failing check does not stop later steps unless the caller
chooses so (only the flat-feed invariant check raises).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import row_hashes
from salesmart.schemas import CRITICAL_COLUMNS


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _null_count(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


def null_counts(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[str]] = CRITICAL_COLUMNS
) -> DataFrame:
    """Nulls in each critical column of each table, zero counts included."""
    frames = []
    for name, cols in rules.items():
        if name not in tables:
            continue
        counts = tables[name].agg(*[_null_count(c).alias(c) for c in cols])
        stacked = counts.unpivot([], list(cols), "column_name", "null_count")
        frames.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("null_count").cast("bigint").alias("null_count"),
            )
        )
    return _union(frames)


def _key_distinct(key: str) -> Column:
    # Wrapping the key in a struct makes NULL count as one distinct value.
    return F.count_distinct(F.struct(F.col(key)))


def duplicate_key_count(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[str]] = CRITICAL_COLUMNS
) -> DataFrame:
    """Surplus rows per key (rows minus distinct key values, NULL being one value)."""
    frames = []
    for name, cols in rules.items():
        if name not in tables:
            continue
        key = cols[0]
        agg = tables[name].agg(
            F.count(F.lit(1)).alias("total_rows"), _key_distinct(key).alias("distinct_keys")
        )
        frames.append(
            agg.select(
                F.lit(name).alias("table_name"),
                "total_rows",
                "distinct_keys",
                (F.col("total_rows") - F.col("distinct_keys")).alias("duplicate_keys"),
            )
        )
    return _union(frames)


def empty_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, whether it has no rows; reads at most one row per table."""
    frames = [
        df.limit(1)
        .agg((F.count(F.lit(1)) == 0).alias("is_empty"))
        .select(F.lit(name).alias("table_name"), "is_empty")
        for name, df in tables.items()
    ]
    return _union(frames)


def _table_stats(name: str, df: DataFrame, cols: Sequence[str], with_distinct_rows: bool) -> DataFrame:
    """Rows, nulls and distinct keys of a table, and its distinct rows if asked for.

    Grouping by all columns, then by key, then in total combines rows before each
    shuffle, where several distinct counts side by side would multiply them.  Rows
    with the same key are told apart by a 64-bit hash, which is shorter than they are.
    """
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in cols])
    rows = df.select(F.col(cols[0]).alias("_key"), nulls.alias("_nulls"), *(row_hashes(df.columns)[:1] if with_distinct_rows else ()))
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n")) if with_distinct_rows else rows.withColumn("_n", F.lit(1))
    per_key = rows.groupBy("_key").agg(
        F.sum("_n").alias("total_rows"), F.sum(F.col("_n") * F.col("_nulls")).alias("null_values"), F.count(F.lit(1)).alias("distinct_rows")
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("total_rows", "null_values", "distinct_rows")]
    return per_key.agg(*sums, F.count(F.lit(1)).alias("distinct_keys")).withColumn("table_name", F.lit(name))


def quality_report(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[str]] = CRITICAL_COLUMNS
) -> DataFrame:
    """Verdict per table: nulls in critical columns or no rows fail; duplicate keys only warn."""
    frames = [
        _table_stats(name, tables[name], cols, True) for name, cols in rules.items() if name in tables
    ]
    stats = _union(frames).withColumn(
        "duplicate_keys", F.col("total_rows") - F.col("distinct_keys")
    )
    status = (
        F.when((F.col("total_rows") == 0) | (F.col("null_values") > 0), F.lit("FAIL"))
        .when(F.col("duplicate_keys") > 0, F.lit("WARN"))
        .otherwise(F.lit("PASS"))
    )
    return stats.select(
        "table_name",
        "total_rows",
        "distinct_rows",
        F.col("null_values").cast("bigint").alias("null_values"),
        "duplicate_keys",
        status.alias("status"),
    )


STRICT_TABLES = ("sales_transactions", "customers", "products")


def quality_report_strict(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[str]] = CRITICAL_COLUMNS
) -> DataFrame:
    """Strict verdict: null critical values or duplicate keys fail; an empty table passes."""
    frames = [
        _table_stats(name, tables[name], rules[name], False)
        for name in STRICT_TABLES
        if name in tables
    ]
    stats = _union(frames).withColumn(
        "duplicate_keys", F.col("total_rows") - F.col("distinct_keys")
    )
    status = F.when(
        (F.col("null_values") > 0) | (F.col("duplicate_keys") > 0), F.lit("FAIL")
    ).otherwise(F.lit("PASS"))
    return stats.select(
        "table_name",
        "total_rows",
        F.col("null_values").cast("bigint").alias("null_values"),
        "duplicate_keys",
        status.alias("status"),
    )


def row_counts(layer: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table of a layer with its row count."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return _union(frames)


# Foreign keys of the raw star schema: (child table, child column, parent table);
# the parent column is the parent's id of the same name.
FOREIGN_KEYS = (
    ("sales_transactions", "customer_id", "customers"),
    ("sales_transactions", "product_id", "products"),
    ("sales_transactions", "store_id", "stores"),
    ("sales_transactions", "promo_id", "promotions"),
    ("customers", "region_id", "regions"),
    ("stores", "region_id", "regions"),
    ("sale_returns", "sale_id", "sales_transactions"),
    ("sale_returns", "customer_id", "customers"),
    ("sale_returns", "product_id", "products"),
)


def orphan_key_report(tables: Mapping[str, DataFrame], relations=FOREIGN_KEYS) -> DataFrame:
    """Per foreign key: child rows with a value, rows whose value has no parent, and distinct orphans.

    All foreign keys of a child table are taken in one pass over it.  Child and
    parent values then meet in one aggregation, which is combined before its
    shuffle, so a heavily repeated key travels as one row per task.
    """
    keys = []
    for child in dict.fromkeys(child for child, _, _ in relations):
        own = [F.struct(F.lit(i).alias("relation"), F.col(c).cast("long").alias("value")) for i, (t, c, _) in enumerate(relations) if t == child]
        keys.append(tables[child].select(F.inline(F.array(*own))).select("*", F.lit(1).alias("n"), F.lit(False).alias("is_parent")))
    for parent, column in dict.fromkeys((parent, column) for _, column, parent in relations):
        held = [F.lit(i) for i, (_, c, t) in enumerate(relations) if (t, c) == (parent, column)]
        value = F.col(column).cast("long").alias("value")
        keys.append(tables[parent].select(F.explode(F.array(*held)).alias("relation"), value, F.lit(0).alias("n"), F.lit(True).alias("is_parent")))
    values = (
        _union(keys).where(F.col("value").isNotNull()).groupBy("relation", "value").agg(F.sum("n").alias("n"), F.max("is_parent").alias("has_parent"))
    )
    orphan = ~F.col("has_parent")
    stats = values.groupBy("relation").agg(
        F.sum("n").alias("child_rows"), F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys")
    )
    names = ("relation", "child_table", "child_column", "parent_table")
    rows = [F.struct(*(F.lit(v).alias(name) for name, v in zip(names, (i, *relation)))) for i, relation in enumerate(relations)]
    every = stats.sparkSession.range(1).select(F.inline(F.array(*rows)))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("child_rows", "orphan_rows", "orphan_keys")]
    return every.join(stats, "relation", "left").select(*names[1:], *counts)


def assert_invariants(df: DataFrame, predicates: Sequence[Column], label: str) -> DataFrame:
    """rows_checked and violations of ``predicates``; evaluating it fails when any row violates.

    A predicate that evaluates to null counts as a violation.  The failure is
    raised inside the aggregate's projection, so anything that consumes the
    result (a write, a count) fails before producing output.
    """
    ok = reduce(lambda a, b: a & b, [F.coalesce(p, F.lit(False)) for p in predicates])
    stats = df.agg(
        F.count(F.lit(1)).alias("rows_checked"), F.count_if(~ok).alias("violations")
    )
    return stats.select(
        "rows_checked",
        F.when(
            F.col("violations") > 0,
            F.raise_error(F.concat(F.lit(f"{label}: invariant violated by "), F.col("violations").cast("string"), F.lit(" rows"))),
        )
        .otherwise(F.col("violations"))
        .cast("bigint")
        .alias("violations"),
    )
