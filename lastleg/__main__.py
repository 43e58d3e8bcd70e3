"""Command line: list the queries, run one, keep a view current, or write a view's documents.

    python -m lastleg list
    python -m lastleg run clean_orders --tables /data/ops --out /data/views/clean_orders
    python -m lastleg watch clean_orders --tables /data/ops --out /data/live --period "60 seconds"
    python -m lastleg documents rider_attendance --tables /data/ops --out /data/documents/attendance
"""

from __future__ import annotations

import argparse

from . import REFERENCE_CLOCK
from .catalog import QUERIES
from .session import local_session
from .sinks.documents import write_bulk_files
from .sources.tables import Tables
from .streaming.live import VIEWS, LiveView, documents_of


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="lastleg")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("query", choices=sorted(QUERIES))
    watch = sub.add_parser("watch", help="keep a published view current until stopped")
    watch.add_argument("--period", default=None, help="time between refreshes, such as '60 seconds'")
    documents = sub.add_parser("documents", help="write a published view as JSON documents for bulk loading")
    documents.add_argument("--as-of", default=REFERENCE_CLOCK, help="clock of the view, as YYYY-MM-DD HH:MM:SS in UTC")
    for command in (watch, documents):
        command.add_argument("query", choices=sorted(VIEWS))
    for command in (run, watch, documents):
        command.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
        command.add_argument("--out", required=True, help="folder for the result (must not exist, except for watch)")
        command.add_argument("--local", default=None, help="run on local[N] instead of the configured master")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if args.local:
        spark = local_session(args.local)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName(f"lastleg-{args.query}").getOrCreate()
    if args.cmd == "watch":
        LiveView(spark, args.tables, args.out, args.query).watch(args.period).awaitTermination()
        return
    if args.cmd == "documents":
        write_bulk_files(documents_of(Tables(spark, args.tables), args.query, args.as_of), args.out, args.query)
        return
    QUERIES[args.query](spark, args.tables).write.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
