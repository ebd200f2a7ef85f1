"""Calendar attributes of a date column, shared by the calendar builder and its validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.columns import quarter_label


def calendar_attributes(d: Column) -> dict[str, Column]:
    """Derived attributes of a date: parts, full English names, quarter, ISO week and weekend flag."""
    return {
        "year": F.year(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": quarter_label(F.month(d)),
        "day": F.dayofmonth(d),
        "day_name": F.date_format(d, "EEEE"),
        "week_number": F.weekofyear(d),
        # dayofweek: 1 = Sunday ... 7 = Saturday
        "is_weekend": F.when(F.dayofweek(d).isin(1, 7), F.lit("Y")).otherwise(F.lit("N")),
    }
