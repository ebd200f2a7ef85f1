"""Streaming sources: landed Parquet files read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart import schemas


def table_glob(root: str, name: str) -> str:
    """A glob that matches exactly the table ``<root>/<name>.parquet`` (file or folder).

    A streaming file source needs a folder or a glob, not a single file path.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def landed(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` in arrival order, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landed_sales(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return landed(spark, path, schemas.SALES_TRANSACTIONS, max_files_per_trigger)


def landed_returns(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return landed(spark, path, schemas.SALE_RETURNS, max_files_per_trigger)
