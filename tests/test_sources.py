"""Readers and writers: CSV and Parquet round trips keep values; missing-value tokens read as null."""

from __future__ import annotations

import os
import tempfile

import pytest

from salesmart import schemas
from salesmart.operators import flat_feed
from salesmart.sources import read_csv_table, read_partitioned_parquet, read_table, write_csv, write_partitioned_parquet
from salesmart.operators.flat_feed import read_flat_feed_csv
from tests.conftest import rows_of_spark, sf_dir

ROOT = sf_dir("sf0.01")


def test_csv_round_trip_with_declared_schema(spark):
    stores = read_table(spark, ROOT, "stores")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "stores")
    write_csv(stores, path)
    back = read_csv_table(spark, path, "stores")
    assert back.schema == stores.schema
    assert rows_of_spark(back) == rows_of_spark(stores)


def test_flat_feed_csv_reads_tokens_as_null(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="feed-"), "feed.csv")
    # Made-up export lines, including spreadsheet missing-value tokens and a ragged line.
    with open(path, "w") as f:
        f.write("sale_id,region,amount,sale_date,customer_name\n")
        f.write("1,North,100,2024-01-01,Ann\n")
        f.write("2,NULL,N/A,2024-01-02,None\n")
        f.write("3,South, 5 ,2024-01-03\n")
    rows = sorted(tuple(r) for r in read_flat_feed_csv(spark, path).collect())
    assert rows == [
        ("1", "North", "100", "2024-01-01", "Ann"),
        ("2", None, None, "2024-01-02", None),
        ("3", "South", " 5 ", "2024-01-03", None),
    ]
    clean = flat_feed.clean_flat_sales(read_flat_feed_csv(spark, path))
    assert sorted(r["sale_id"] for r in clean.collect()) == [1, 3]


def test_partitioned_round_trip_restores_null_partition(spark):
    df = spark.createDataFrame([(1, 2024, 1), (2, None, None), (3, 2024, 1)], "id long, year int, month int")
    path = os.path.join(tempfile.mkdtemp(prefix="part-"), "t")
    write_partitioned_parquet(df, path)
    back = read_partitioned_parquet(spark, path)
    assert back.columns == ["id", "year", "month"]
    assert rows_of_spark(back) == rows_of_spark(df)


def test_csv_keeps_line_breaks_and_quotes_and_checks_the_header(spark, tmp_path):
    name = 'North "Main"\nStreet, 2'
    path = str(tmp_path / "regions")
    rows = spark.createDataFrame([(1, name, "X", "Z"), (2, "South", "X", None)], schemas.REGIONS)
    write_csv(rows, path)
    back = read_csv_table(spark, path, "regions")
    assert back.count() == 2 and back.where("region_id = 1").first().region_name == name
    write_csv(rows.select("region_name", "region_id", "country", "zone"), path)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_table(spark, path, "regions").collect()
