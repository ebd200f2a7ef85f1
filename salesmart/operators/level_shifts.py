"""Find stores whose level of sales changed for good."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _fit(part: Column, whole: Column) -> Column:
    """How well ``part`` sales out of ``whole`` are explained by their own share."""
    return F.when(part > 0, part * F.log(part / whole)).otherwise(0.0)


def store_level_shifts(clean_sales: DataFrame, least_ratio: float = 1.5, least_evidence: float = 8.0, least_days: int = 60) -> DataFrame:
    """The strongest lasting change of each store's sales per day: store_id, shift_date and direction.

    A store is measured against the sales of all other stores on the same days,
    so seasons and growth that they share cancel out.  Every day is tried as the
    first of a new level.  The best one counts if the log-likelihood of two
    levels exceeds that of one by ``least_evidence``, the levels differ by
    ``least_ratio``, and both last ``least_days``.
    """
    sold = clean_sales.where("store_id is not null and sale_date is not null").groupBy("store_id", F.col("sale_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    # A lower level starts the day after a sale, on which the store may have sold nothing.
    days = (
        sold.select("store_id", F.explode(F.array(F.struct("day", "n"), F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("n")))).alias("d"))
        .groupBy("store_id", "d.day")
        .agg(F.sum("d.n").alias("n"))
    )
    calendar = Window.orderBy("day")  # one row per day of the calendar
    earlier = (Window.unboundedPreceding, -1)
    everywhere = days.groupBy("day").agg(F.sum("n").alias("all")).select(
        "day",
        F.coalesce(F.sum("all").over(calendar.rowsBetween(*earlier)), F.lit(0)).alias("all_before"),
        F.sum("all").over(Window.partitionBy()).alias("all_total"),
        F.datediff("day", F.min("day").over(Window.partitionBy())).alias("since"),
        F.datediff(F.max("day").over(Window.partitionBy()), "day").alias("until"),
    )
    store = Window.partitionBy("store_id")
    split = days.withColumns({
        "before": F.coalesce(F.sum("n").over(store.orderBy("day").rowsBetween(*earlier)), F.lit(0)),
        "total": F.sum("n").over(store),
    }).join(F.broadcast(everywhere), "day")
    n, own = F.col("total"), F.col("before")
    every, first = F.col("all_total"), F.col("all_before")
    fit = lambda part, whole: _fit(part, whole) + _fit(whole - part, whole)
    evidence = fit(own, first) + fit(n - own, every - first) - fit(n, every)
    odds = lambda part, whole: (part + 0.5) / (whole - part + 0.5)
    best = (
        split.where((F.col("since") >= least_days) & (F.col("until") >= least_days) & (first > 0) & (first < every))
        .select("store_id", evidence.alias("evidence"), "day", (odds(n - own, every - first) / odds(own, first)).alias("ratio"))
        .groupBy("store_id")
        .agg(F.max(F.struct("evidence", "day", "ratio")).alias("best"))
        .select("store_id", "best.*")
    )
    changed = (F.col("ratio") >= least_ratio) | (F.col("ratio") <= 1 / least_ratio)
    return best.where(changed & (F.col("evidence") >= least_evidence)).select(
        "store_id", F.col("day").alias("shift_date"), F.when(F.col("ratio") > 1, "up").otherwise("down").alias("direction")
    )
