"""Command line: run a batch job or write one query's result.

    python -m salesmart bronze-to-silver SRC DST [--csv]
    python -m salesmart bronze-to-silver-curated SRC DST [--csv]
    python -m salesmart silver-to-gold SILVER GOLD
    python -m salesmart gold-reports SILVER GOLD OUT
    python -m salesmart refresh SRC DST [--csv]
    python -m salesmart flat-etl FEED_CSV DST
    python -m salesmart query NAME ROOT OUT
    python -m salesmart explain NAME ROOT

Spark settings come from the usual ``spark-submit`` / ``SPARK_CONF`` mechanisms;
set ``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse

from salesmart.operators.flat_feed import read_flat_feed_csv
from salesmart.plans import jobs, queries
from salesmart.session import build_session
from salesmart.sources.sinks import write_parquet


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("bronze-to-silver", "bronze-to-silver-curated", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("src")
        p.add_argument("dst")
        p.add_argument("--csv", action="store_true", help="bronze tables are headered CSV folders")
    p = sub.add_parser("silver-to-gold")
    p.add_argument("silver")
    p.add_argument("gold")
    p = sub.add_parser("gold-reports")
    p.add_argument("silver")
    p.add_argument("gold")
    p.add_argument("out")
    p = sub.add_parser("flat-etl")
    p.add_argument("feed")
    p.add_argument("dst")
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("root")
    p.add_argument("out")
    p = sub.add_parser("explain", help="print the formatted physical plan of a query")
    p.add_argument("name")
    p.add_argument("root")
    args = parser.parse_args(argv)

    spark = build_session()
    fmt = "csv" if getattr(args, "csv", False) else "parquet"
    if args.command == "bronze-to-silver":
        result = jobs.bronze_to_silver(spark, args.src, args.dst, fmt)
    elif args.command == "bronze-to-silver-curated":
        result = jobs.bronze_to_silver_curated(spark, args.src, args.dst, fmt)
    elif args.command == "refresh":
        result = jobs.end_to_end_refresh(spark, args.src, args.dst, fmt)
    elif args.command == "silver-to-gold":
        result = jobs.silver_to_gold(spark, args.silver, args.gold)
    elif args.command == "gold-reports":
        result = jobs.gold_reports(spark, args.silver, args.gold, args.out)
    elif args.command == "flat-etl":
        result = jobs.flat_sales_etl(spark, read_flat_feed_csv(spark, args.feed), args.dst)
    else:
        query = getattr(queries, args.name, None)
        if query is None or args.name.startswith("_"):
            parser.error(f"unknown query {args.name}")
        if args.command == "explain":
            query(spark, args.root).explain("formatted")
            return
        write_parquet(query(spark, args.root), args.out)
        result = spark.read.parquet(args.out).groupBy().count()
    result.show(100, truncate=False)


if __name__ == "__main__":
    main()
