"""Key deduplication.

Every rule is ``row_number() == 1`` over a window partitioned by the key and
ordered by a total order of the rows.  Spark plans that filter as a partial
window-group limit before the shuffle, so each task forwards at most one row
per key (a key holding a large share of the rows is cut down map-side, as an
aggregate would be), the rank filter runs inside whole-stage code generation,
and columns a query does not use are pruned down to the scan.  Because the
order is total up to identical rows, the survivor does not depend on
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_dedup_rank"


def _first_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_version(df: DataFrame, key: str | Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by``.

    Rows tied on ``order_by`` within a key must be identical (exact
    re-deliveries), so any of them is the answer.
    """
    return _first_by(df, _keys(key), [F.desc(order_by)])


def latest_versions_at(df: DataFrame, key: str, order_by: str, moments: Sequence[Column | None]) -> DataFrame:
    """latest_version as of several moments at once: a row that is the latest at some of them comes once.

    ``moments`` gives the first ``order_by`` that wasn't known yet at each moment, or None for all rows;
    the new column ``versions`` has a bit set for each of them at which the row is the latest, the first one's lowest.
    """
    newest_first = Window.partitionBy(key).orderBy(F.desc(order_by))
    versions = F.lit(0)
    for place, end in enumerate(moments):
        known = F.lit(True) if end is None else F.coalesce(F.col(order_by) < end, F.lit(False))
        first = F.count_if(known).over(newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)) == 1
        versions = versions.bitwiseOR(F.when(known & first, 1 << place).otherwise(0))
    return df.withColumn("versions", versions).where("versions != 0")


def earliest_version(df: DataFrame, key: str | Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the row with the least ``order_by`` (first arrival); ties must be identical rows."""
    return _first_by(df, _keys(key), [F.asc(order_by)])


def smallest_by_other_columns(df: DataFrame, key: str) -> DataFrame:
    """One row per key: the row smallest by the other columns in table order, ascending, nulls last."""
    others = [F.asc_nulls_last(c) for c in df.columns if c != key]
    return _first_by(df, [key], others)
