"""Command line: load raw provider files, or run the daily, backfill or incremental loads on landing tables.

    python -m snapline raw --source FOLDER --out FOLDER [--jdbc-url URL --jdbc-properties FILE]
    python -m snapline daily --root LANDING --out FOLDER [--run-date YYYY-MM-DD] [--strict]
                             [--jdbc-url URL --jdbc-properties FILE]
    python -m snapline backfill --root LANDING --out FOLDER
    python -m snapline stream --feed index|gauge|categories|news --source FOLDER [--pages FOLDER]
                             --target FOLDER --checkpoint FOLDER

The session comes from ``spark-submit`` (master, resources, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import json

from snapline.plans import loads, raw
from snapline.session import builder
from snapline.sinks.warehouse import JdbcWarehouse
from snapline.sources.files import read_json_documents
from snapline.streaming import loads as streams


def _targets(spark, args) -> loads.Targets:
    if not args.jdbc_url:
        return loads.Targets.under(spark, args.out)
    properties = {}
    if args.jdbc_properties:
        with open(args.jdbc_properties) as file:
            properties = json.load(file)
    return loads.Targets.under(spark, args.out, JdbcWarehouse(spark, args.jdbc_url, properties))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="snapline")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="quarantine, lake and warehouse for the seven daily feeds")
    daily.add_argument("--root", required=True, help="folder holding the landing tables")
    daily.add_argument("--out", required=True, help="folder for lake, quarantine, exports and warehouse")
    daily.add_argument("--run-date", default=None, help="only landings of this run date (yyyy-MM-dd)")
    daily.add_argument("--strict", action="store_true", help="a feed with any rejected document writes nothing")
    files = sub.add_parser("raw", help="everything from a folder of raw JSON files to lake, exports and warehouse")
    files.add_argument("--source", required=True, help="folder of raw JSON files, searched with its subfolders")
    files.add_argument("--out", required=True, help="folder for lake, quarantine, exports and warehouse")
    for command in (daily, files):
        command.add_argument("--jdbc-url", help="write the warehouse tables to this database")
        command.add_argument("--jdbc-properties", help="JSON file with the connection's properties (user, password, driver)")
    back = sub.add_parser("backfill", help="index, gauge and news backfill loads and the fund CSV exports")
    back.add_argument("--root", required=True)
    back.add_argument("--out", required=True)
    stream = sub.add_parser("stream", help="merge newly landed files of one feed into its table")
    stream.add_argument("--feed", required=True, choices=["index", "gauge", "categories", "news"])
    stream.add_argument("--source", required=True, help="folder new landing files arrive in (articles for news)")
    stream.add_argument("--pages", help="folder of landed news pages (news only)")
    stream.add_argument("--target", required=True)
    stream.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)

    spark = builder("snapline-" + args.command).getOrCreate()
    if args.command == "raw":
        documents = read_json_documents(spark, args.source, recursive=True)
        raw.load_raw_documents(spark, documents, _targets(spark, args)).orderBy("table_name", "event_date").show(truncate=False)
    elif args.command == "daily":
        targets = _targets(spark, args)
        loads.run_daily_load(spark, args.root, targets, args.run_date, strict=args.strict).show(truncate=False)
    elif args.command == "backfill":
        targets = loads.Targets.under(spark, args.out)
        for job in (loads.load_index_backfill, loads.load_gauge_backfill, loads.load_news_backfill):
            print(job(spark, args.root, targets))
        print(loads.load_fund_flow_csv(spark, args.root, targets))
    elif args.feed == "news":
        if not args.pages:
            parser.error("--pages is required for the news feed")
        streams.news_stream_load(spark, args.source, args.pages, args.target, args.checkpoint)
    else:
        load = {
            "index": streams.index_stream_load,
            "gauge": streams.gauge_stream_load,
            "categories": streams.category_stream_load,
        }[args.feed]
        load(spark, args.source, args.target, args.checkpoint)


if __name__ == "__main__":
    main()
