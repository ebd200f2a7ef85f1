"""Reading the raw retail tables.

Each raw table lives under a root folder as ``<root>/<name>.parquet`` (a file
or a folder of parts) or, for headered CSV landings, ``<root>/<name>/``.  The
root may be any Hadoop file-system URI.  Tables are read with their declared
schema, so no inference pass runs and column pruning and filter pushdown
reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from salesmart import schemas


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet" if fmt == "parquet" else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema."""
    reader = spark.read
    schema = schemas.RAW_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_tables(
    spark: SparkSession, root: str, names: Iterable[str] = schemas.STAR_TABLES, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Read several raw tables into a dict keyed by table name.

    ``fmt="csv"`` reads a bronze landing of headered CSV folders
    (``<root>/<name>/``) with the same declared schemas.
    """
    if fmt == "csv":
        return {name: read_csv_table(spark, table_path(root, name, "csv"), name) for name in names}
    return {name: read_table(spark, root, name) for name in names}


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """A reader for headered CSV whose quoted fields may hold line breaks and doubled quotes.

    A header that differs from the declared schema fails the read.  A file is
    read by one task, so land large tables as many files.
    """
    return (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("escape", '"')
        .option("enforceSchema", False)
    )


def read_csv_table(
    spark: SparkSession, path: str, name: str | None = None, infer: bool = False
) -> DataFrame:
    """Read a folder of headered CSV files.

    With a known table name the declared schema is used; ``infer=True`` falls
    back to Spark's type inference, which costs an extra pass over the files.
    """
    reader = csv_reader(spark)
    schema = schemas.RAW_TABLES.get(name) if name else None
    if schema is not None and not infer:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
