"""Command line: run a report or a load job.

  python -m pricevault report NAME --tables DIR [--param NAME=VALUE ...] [--out PATH] [--show N]
  python -m pricevault extract --tables DIR --bronze ROOT --request ID [--quarantine PATH]
  python -m pricevault full-load --tables DIR --bronze ROOT --silver PATH
  python -m pricevault load-modified --tables DIR --silver PATH [--cutoff ISO-INSTANT]
  python -m pricevault load-day --tables DIR --silver PATH [--day YYYY-MM-DD] [--cutoff ISO-INSTANT]
  python -m pricevault load-files --bronze ROOT --silver PATH [--cutoff ISO-INSTANT] [--day YYYY-MM-DD]
  python -m pricevault load-rewritten --bronze ROOT --notices DIR --silver PATH --checkpoint DIR
  python -m pricevault publish --silver PATH --gold PATH [--pending] [--grain month|day]
  python -m pricevault requests --tables DIR --bronze ROOT --silver PATH --gold PATH [--quarantine PATH]
  python -m pricevault repair-signs --tables DIR --silver PATH --gold PATH
  python -m pricevault recover --tables DIR --silver PATH --gold PATH
  python -m pricevault withdraw --silver PATH --gold PATH --delivery ID [--delivery ID ...]
  python -m pricevault archive --silver PATH --before YYYY-MM-DD
  python -m pricevault stream --landing DIR --silver PATH --checkpoint DIR [--gold PATH]
  python -m pricevault stream-bronze --bronze ROOT --tables DIR --silver PATH --checkpoint DIR

--tables names the folder holding the input tables as <name>.parquet.
Spark settings come from spark-submit or the environment as usual.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pricevault.plans import jobs, upkeep
from pricevault.plans.catalog import REPORTS
from pricevault.session import build_session
from pricevault.sources import tables


def _instant(text: str | None):
    if text is None:
        return None
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _param_value(text: str):
    """A report parameter from the command line: an ISO instant, an ISO date,
    an integer, or text."""
    if "T" in text:
        try:
            return _instant(text)
        except ValueError:
            pass
    for parse in (dt.date.fromisoformat, int):
        try:
            return parse(text)
        except ValueError:
            continue
    return text


def _params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--param wants NAME=VALUE, not {pair!r}")
        params[name] = _param_value(value)
    return params


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricevault", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(dest="command", required=True)

    report = commands.add_parser("report", help="run a named report")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--tables", required=True)
    report.add_argument("--param", action="append", default=[], help="a plan parameter, e.g. cutoff=2024-12-02T00:00:00+07:00")
    report.add_argument("--out", help="write the result here as Parquet")
    report.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")

    extract = commands.add_parser("extract", help="stored pages to bronze CSV for one request")
    extract.add_argument("--tables", required=True)
    extract.add_argument("--bronze", required=True)
    extract.add_argument("--request", type=int, required=True)
    extract.add_argument("--quarantine", help="append rejected page rows here as Parquet")

    full = commands.add_parser("full-load", help="rebuild silver from bronze")
    full.add_argument("--tables", required=True)
    full.add_argument("--bronze", required=True)
    full.add_argument("--silver", required=True)

    modified = commands.add_parser("load-modified", help="load deliveries modified at or after a cutoff")
    modified.add_argument("--tables", required=True)
    modified.add_argument("--silver", required=True)
    modified.add_argument("--cutoff")
    modified.add_argument("--scope", choices=["key", "day"], default="key")

    day = commands.add_parser("load-day", help="load the deliveries filed under one day")
    day.add_argument("--tables", required=True)
    day.add_argument("--silver", required=True)
    day.add_argument("--day")
    day.add_argument("--cutoff")
    day.add_argument("--scope", choices=["key", "day"], default="key")

    by_file = commands.add_parser("load-files", help="load bronze objects modified at or after a cutoff, without a delivery log")
    by_file.add_argument("--bronze", required=True)
    by_file.add_argument("--silver", required=True)
    by_file.add_argument("--cutoff")
    by_file.add_argument("--day", help="only objects filed under this day")

    again = commands.add_parser("load-rewritten", help="load every bronze object that is new or rewritten since the last run")
    for name in ("bronze", "notices", "silver", "checkpoint"):
        again.add_argument(f"--{name}", required=True)

    asked = commands.add_parser("requests", help="take all new extract requests from pages to gold")
    for name in ("tables", "bronze", "silver", "gold"):
        asked.add_argument(f"--{name}", required=True)
    asked.add_argument("--quarantine", help="append rejected page rows here as Parquet")

    for command, says in (("repair-signs", "repair price changes stored with a wrong sign"), ("recover", "load quotes that only stored pages have")):
        upkeep_job = commands.add_parser(command, help=says)
        for name in ("tables", "silver", "gold"):
            upkeep_job.add_argument(f"--{name}", required=True)

    withdraw = commands.add_parser("withdraw", help="take deliveries back out of silver and gold")
    withdraw.add_argument("--silver", required=True)
    withdraw.add_argument("--gold", required=True)
    withdraw.add_argument("--delivery", type=int, action="append", required=True, help="a file_id")

    archive = commands.add_parser("archive", help="move superseded versions of old trading days out of silver")
    archive.add_argument("--silver", required=True)
    archive.add_argument("--before", required=True, help="the first trading day that stays whole")

    publish = commands.add_parser("publish", help="publish gold from silver")
    publish.add_argument("--pending", action="store_true", help="publish only the months of loads that gold does not hold yet, and report them")
    publish.add_argument("--tables", help="folder with the delivery log, which tells the latest delivery after a full load")
    publish.add_argument("--silver", required=True)
    publish.add_argument("--gold", required=True)
    publish.add_argument("--grain", choices=["month", "day"], default="month", help="gold partition grain")

    stream = commands.add_parser("stream", help="version landed deliveries as they arrive")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--silver", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--gold")
    stream.add_argument("--grain", choices=["month", "day"], default="month", help="gold partition grain")
    stream.add_argument("--files-per-batch", type=int, default=100)

    csv_stream = commands.add_parser("stream-bronze", help="version bronze CSV files as the writer lands them")
    csv_stream.add_argument("--bronze", required=True)
    csv_stream.add_argument("--tables", required=True)
    csv_stream.add_argument("--silver", required=True)
    csv_stream.add_argument("--checkpoint", required=True)
    csv_stream.add_argument("--files-per-batch", type=int, default=100)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "report":
        result = REPORTS[args.name](spark, args.tables, **_params(args.param))
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "extract":
        done = jobs.extract_to_bronze(
            spark,
            tables.price_pages(spark, args.tables),
            tables.watchlist(spark, args.tables),
            tables.extract_requests(spark, args.tables),
            args.bronze,
            args.request,
            args.quarantine,
        )
        done.summary.orderBy("trade_date").show(done.summary.count())
    elif args.command == "full-load":
        jobs.silver_full_load(spark, args.bronze, tables.deliveries(spark, args.tables), args.silver)
    elif args.command == "load-modified":
        appended = jobs.silver_load_modified(
            spark,
            args.silver,
            tables.quotes(spark, args.tables),
            tables.deliveries(spark, args.tables),
            _instant(args.cutoff),
            args.scope,
        )
        print(f"appended {appended.count()} rows")
    elif args.command == "load-day":
        appended = jobs.silver_load_day(
            spark,
            args.silver,
            tables.quotes(spark, args.tables),
            tables.deliveries(spark, args.tables),
            dt.date.fromisoformat(args.day) if args.day else None,
            _instant(args.cutoff),
            args.scope,
        )
        print(f"appended {appended.count()} rows")
    elif args.command == "load-files":
        day = dt.date.fromisoformat(args.day) if args.day else None
        print(f"appended {jobs.silver_load_files(spark, args.silver, args.bronze, _instant(args.cutoff), day).count()} rows")
    elif args.command == "load-rewritten":
        from pricevault.streaming import rewritten

        rewritten.load_rewritten(spark, args.bronze, args.notices, args.silver, args.checkpoint)
    elif args.command == "requests":
        inputs = (read(spark, args.tables) for read in (tables.price_pages, tables.watchlist, tables.extract_requests))
        jobs.requests_to_gold(spark, *inputs, args.bronze, args.silver, args.gold, args.quarantine)
    elif args.command == "repair-signs":
        repaired = upkeep.repair_change_signs(spark, args.silver, args.gold, tables.deliveries(spark, args.tables))
        print(f"{repaired.where('repaired').count()} rows are repaired")
    elif args.command == "recover":
        print(f"added {upkeep.recover_missing_quotes(spark, args.silver, args.gold, tables.price_pages(spark, args.tables)).count()} quotes")
    elif args.command == "withdraw":
        ids = spark.createDataFrame([(i,) for i in args.delivery], "file_id bigint")
        upkeep.withdraw_deliveries(spark, args.silver, args.gold, ids).groupBy("outcome").count().show()
    elif args.command == "archive":
        upkeep.archive_superseded(spark, args.silver, dt.date.fromisoformat(args.before))
    elif args.command == "publish" and args.pending:
        upkeep.publish_pending(spark, args.silver, args.gold).orderBy("month").show(1000)
    elif args.command == "publish":
        log = tables.deliveries(spark, args.tables) if args.tables else None
        jobs.publish_gold(spark, args.silver, args.gold, grain=args.grain, deliveries=log)
    elif args.command == "stream":
        from pricevault.streaming import incremental

        if args.gold:
            query = incremental.start_gold_stream(
                spark, args.landing, args.silver, args.gold, args.checkpoint, args.files_per_batch, args.grain
            )
        else:
            query = incremental.start_silver_stream(spark, args.landing, args.silver, args.checkpoint, args.files_per_batch)
        query.awaitTermination()
    elif args.command == "stream-bronze":
        from pricevault.streaming import incremental

        incremental.start_bronze_csv_stream(
            spark, args.bronze, tables.deliveries(spark, args.tables), args.silver, args.checkpoint, args.files_per_batch
        ).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
