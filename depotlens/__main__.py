"""Command line: list the reports, run one, or run the nightly batch.

    python -m depotlens list
    python -m depotlens run REPORT --source DIR [--as-of DATE] [--out PATH] [--master local[8]]
    python -m depotlens nightly --source DIR --target DIR --date DATE [--master local[8]]
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from .plans.batch import nightly_report_batch
from .plans.catalog import REPORTS
from .session import build_session


def has_date(report: str) -> bool:
    """Whether a report is computed for a date."""
    return "as_of" in inspect.signature(REPORTS[report]).parameters


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="depotlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list report names; those with a * take a date")
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--source", required=True, help="folder holding <table>.parquet extracts")
    common.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run = sub.add_parser("run", parents=[common], help="run one report")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("--as-of", type=dt.date.fromisoformat, help="day the report is for (monthly ones: any day of the month)")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    nightly = sub.add_parser("nightly", parents=[common], help="run every daily report for one date")
    nightly.add_argument("--date", required=True, type=dt.date.fromisoformat, help="run date")
    nightly.add_argument("--target", required=True, help="folder of the report tables; only the date's partitions change")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(name + " *" * has_date(name) for name in sorted(REPORTS)))
        return
    if args.command == "run" and args.as_of and not has_date(args.report):
        parser.error(f"{args.report} takes no date")
    spark = build_session(args.master)
    if args.command == "nightly":
        nightly_report_batch(spark, args.source, args.target, args.date).show(truncate=False)
        return
    result = REPORTS[args.report](spark, args.source, **({"as_of": args.as_of} if args.as_of else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
