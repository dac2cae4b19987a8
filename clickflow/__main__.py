"""Command line: ``python -m clickflow <command> ...`` (run through spark-submit on a cluster).

Commands:
  create-tables  --warehouse W                      create ledger, step and session tables
  ingest         --exports E --warehouse W [--max-files N]
  stream         --exports E --warehouse W --checkpoint C [--max-files-per-trigger N] [--keep-running]
  reports        --warehouse W --countries PATH --output O
  query          NAME --tables DIR [--output PATH] show or save one query over Parquet tables
"""

from __future__ import annotations

import argparse
import json

from clickflow.plans import ingest, reports_job
from clickflow.plans import tables as table_queries
from clickflow.runtime import build_session
from clickflow.warehouse import Warehouse, create_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("create-tables")
    p.add_argument("--warehouse", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("--exports", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--max-files", type=int)
    p = sub.add_parser("stream")
    p.add_argument("--exports", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--keep-running", action="store_true")
    p = sub.add_parser("reports")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--countries", required=True, help="Parquet table of alpha2, alpha3")
    p.add_argument("--output", required=True)
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--output")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "query":
        df = getattr(table_queries, args.name)(spark, args.tables)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(50, truncate=False)
        return
    wh = Warehouse(args.warehouse)
    create_tables(spark, wh)
    if args.command == "ingest":
        result = ingest.ingest_backlog(spark, args.exports, wh, max_files=args.max_files)
        print(json.dumps({"files": result.files, "audit": result.audit}))
    elif args.command == "stream":
        from clickflow.streaming.file_stream import ingest_stream

        query = ingest_stream(
            spark, args.exports, wh, args.checkpoint, max_files_per_trigger=args.max_files_per_trigger,
            available_now=not args.keep_running,
        )
        query.awaitTermination()
    elif args.command == "reports":
        countries = spark.read.parquet(args.countries)
        built = reports_job.run_reports(spark, wh, countries, args.output)
        print(json.dumps({name: df.count() for name, df in built.items()}))


if __name__ == "__main__":
    main()
