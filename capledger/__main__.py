"""Command line: run the load job, one query, or one stream.

    python -m capledger refresh ROOT [--out FOLDER]
    python -m capledger query NAME ROOT --out FOLDER [--format parquet|csv]
    python -m capledger stream NAME ROOT [--out FOLDER]

Use it as the application of ``spark-submit``; the session comes from the
submit settings (``spark.checkpoint.dir`` names the shared work folder).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from capledger.plans import jobs, queries
from capledger.sources import sinks
from capledger.streaming import contracts_stream, schedules_stream

STREAMS = {
    "contract_years_stream": contracts_stream.contract_years_stream,
    "cap_allocation_stream": contracts_stream.cap_allocation_stream,
    "schedules_upsert_stream": schedules_stream.schedules_upsert_stream,
    "win_pct_stream": schedules_stream.win_pct_stream,
}


def query_functions() -> dict:
    """Every ``f(spark, root)`` result function of :mod:`capledger.plans.queries`."""
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="capledger")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="write both marts, the audit list and the win table")
    refresh.add_argument("root")
    refresh.add_argument("--out")
    query = sub.add_parser("query", help="compute one result and write it")
    query.add_argument("name", choices=sorted(query_functions()))
    query.add_argument("root")
    query.add_argument("--out", required=True)
    query.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    stream = sub.add_parser("stream", help="run one stream until it has caught up")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("root")
    stream.add_argument("--out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"capledger-{args.command}").getOrCreate()
    if args.command == "refresh":
        jobs.allocation_refresh(spark, args.root, args.out).show(truncate=False)
    elif args.command == "query":
        df = query_functions()[args.name](spark, args.root)
        if args.format == "csv":
            sinks.write_csv(df, args.out)
        else:
            sinks.write_parquet(df, args.out)
    else:
        STREAMS[args.name](spark, args.root, args.out).groupBy().count().show()


if __name__ == "__main__":
    main()
