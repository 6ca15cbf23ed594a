"""Command line: run a report or a job with ``spark-submit -m storelens`` or ``python -m storelens``.

    python -m storelens list
    python -m storelens report monthly_source_kpis --location /data/shop --output /out/kpis
    python -m storelens refresh --location /data/shop --output /out/board
    python -m storelens ingest --location /raw/shop --output /clean/shop
    python -m storelens session-facts --location /clean/shop --output /tables/session_facts
    python -m storelens publish --location /raw/shop --schema shop
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storelens", description="Clickstream and conversion reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named reports")
    rep = sub.add_parser("report", help="run one named report and write it as Parquet")
    rep.add_argument("name")
    for p in (rep, sub.add_parser("refresh", help="write the twelve board reports"),
              sub.add_parser("ingest", help="validate, de-duplicate and quarantine the raw tables"),
              sub.add_parser("session-facts", help="write the wide session table")):
        p.add_argument("--location", required=True, help="folder holding the shop tables, or schema:NAME")
        p.add_argument("--output", required=True, help="folder to write to (replaced)")
    pub = sub.add_parser("publish", help="write the cleaned tables in a schema, split by day")
    pub.add_argument("--location", required=True, help="folder holding the three shop tables")
    pub.add_argument("--schema", required=True, help="schema to write to (its shop tables are replaced)")
    args = parser.parse_args(argv)

    from storelens.plans import catalog

    if args.command == "list":
        for name, q in sorted(catalog().items()):
            print(f"{name}\t{(q.__doc__ or '').strip().splitlines()[0]}")
        return 0

    from storelens.runtime import recommended

    spark = recommended(SparkSession.builder.appName(f"storelens {args.command}")).getOrCreate()
    if args.command == "report":
        catalog()[args.name](spark, args.location).write.mode("overwrite").parquet(args.output)
    elif args.command == "refresh":
        from storelens.plans.facts import refresh_board_reports

        refresh_board_reports(spark, args.location, args.output).show(truncate=False)
    elif args.command == "ingest":
        from storelens.sources.ingest import ingest

        ingest(spark, args.location, args.output).show(truncate=False)
    elif args.command == "publish":
        from storelens.sources.published import publish

        publish(spark, args.location, args.schema).show(truncate=False)
    elif args.command == "session-facts":
        from storelens.plans.facts import write_session_facts
        from storelens.sources import load

        write_session_facts(spark, load(spark, args.location), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
