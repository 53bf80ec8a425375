"""Command line: run a named job, load or publish a star, or list the jobs.

Examples::

    python -m starforge list
    python -m starforge run revenue_by_category_month --source /data/rental --show 20
    python -m starforge run top_customers --source /data/rental --output /out/top_customers
    python -m starforge publish --source /data/rental --warehouse /warehouse/rental_star
    python -m starforge refresh --source /data/rental --warehouse /warehouse/rental_star
    python -m starforge load-quarters --source /data/rental --warehouse /warehouse/rental_star
    python -m starforge mark-holidays 2005-12-24:2005-12-26 --warehouse /warehouse/rental_star
    python -m starforge erase-customers 17 204 --warehouse /warehouse/rental_star
    python -m starforge report top_customers --warehouse /warehouse/rental_star --year 2005 -n 5

``run`` prints the first rows (``--show``) or writes the whole result as
Parquet (``--output``); ``publish`` stages, checks and swaps in a star and
prints the per-table summary.  The commands after it work on a star that is
there, each in a run of its own: ``refresh`` brings in what the sources have
gained or changed, ``load-quarters`` does so quarter by quarter with a log,
``reload`` empties the fact and fills it again, ``mark-holidays`` marks dates for
all later reports, ``erase-customers`` removes personal data for good, and
``report`` reads the stored tables.  The Spark master and settings come from the
usual ``spark-submit`` options or ``--master``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from starforge import jobs
from starforge.plans import reports
from starforge.plans.dimensions import mark_holidays
from starforge.sources.operational import read_sources
from starforge.warehouse.erasure import erase_customers
from starforge.warehouse.evolve import mark_stored_holidays
from starforge.warehouse.incremental import refresh_all
from starforge.warehouse.load import reload_fact, staged_publish
from starforge.warehouse.recurring import load_quarters
from starforge.warehouse.store import STAR_TABLES, Warehouse


def job_names() -> list[str]:
    """Public job functions of ``starforge.jobs`` taking ``(spark, source_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        signature = inspect.signature(fn)
        if list(signature.parameters) == ["spark", "source_dir"] and signature.return_annotation == "DataFrame":
            names.append(name)
    return sorted(names)


def report_functions() -> dict:
    """Reports by name: functions of ``plans.reports`` over a star."""
    return {name: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
            if fn.__module__ == reports.__name__ and not name.startswith("_") and name != "in_year"
            and next(iter(inspect.signature(fn).parameters)) == "star"}


def stored_report(spark, args) -> DataFrame:
    """A report over the live star of a warehouse, with the options that it takes."""
    fn, star = report_functions()[args.report], Warehouse(spark, args.warehouse).star()
    takes = inspect.signature(fn).parameters
    given = {"year": args.year, "customer_name": args.name, "n": args.n}
    if args.holidays is not None:
        given["calendar"] = mark_holidays(star.tables["dim_time"], holiday_ranges(args.holidays))
    if args.year and "year" not in takes:
        star = reports.in_year(star, given.pop("year"))
    given = {k: v for k, v in given.items() if v is not None}
    if not given.keys() <= takes.keys():
        raise SystemExit(f"{args.report} does not take {', '.join(sorted(given.keys() - takes.keys()))}")
    return fn(star, **given)


def holiday_ranges(texts: list[str]) -> list[tuple[str, ...]]:
    """Date ranges given as START:END, or as one date."""
    return [(text, text) if ":" not in text else tuple(text.split(":")) for text in texts]


def maintain(spark, args) -> DataFrame:
    """Change a stored star; the rows of its tables, or the load log, afterwards."""
    wh = Warehouse(spark, args.warehouse)
    if args.command != "load-quarters" and not wh.live_versions():
        raise SystemExit(f"no star is published in {args.warehouse}")
    if args.command == "load-quarters":
        return load_quarters(wh, read_sources(spark, args.source))
    if args.command == "refresh":
        refresh_all(wh, read_sources(spark, args.source))
    elif args.command == "reload":
        reload_fact(wh, read_sources(spark, args.source))
    elif args.command == "mark-holidays":
        mark_stored_holidays(wh, holiday_ranges(args.ranges))
    else:
        erase_customers(wh, spark.createDataFrame([(i,) for i in args.customer_ids], "customer_id long"))
    counts = sorted((name, n) for name, n in wh.star().counts.items() if name in STAR_TABLES)
    return spark.createDataFrame(counts, "table_name string, n_rows long")


def deliver(result: DataFrame, args) -> int:
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one named job")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding the operational tables")
    run.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    run.add_argument("--output", default=None, help="write the whole result here as Parquet")
    report = sub.add_parser("report", help="run one report on a published star")
    report.add_argument("report", choices=sorted(report_functions()))
    report.add_argument("--warehouse", required=True, help="folder that 'publish' wrote")
    report.add_argument("--year", type=int, help="only this year's fact rows")
    report.add_argument("--name", help="only the customers of this name, where the report has customers")
    report.add_argument("-n", type=int, help="length of a top list")
    report.add_argument("--holidays", nargs="*", metavar="START:END", help="date ranges to count as holidays")
    report.add_argument("--show", type=int, default=20)
    report.add_argument("--output", default=None)
    publish = sub.add_parser("publish", help="stage, check and publish a star")
    publish.add_argument("--source", required=True)
    publish.add_argument("--warehouse", required=True)
    publish.add_argument("--partition-by-date", action="store_true")
    for command, text, needs_source in (
            ("refresh", "bring new rows and changed members into a published star", True),
            ("load-quarters", "load quarter by quarter as rows arrived, and keep a log", True),
            ("reload", "empty the fact of a published star and fill it again", True),
            ("mark-holidays", "mark stored calendar dates as holidays", False),
            ("erase-customers", "erase customers' personal data from a published star", False)):
        change = sub.add_parser(command, help=text)
        change.add_argument("--warehouse", required=True)
        if needs_source:
            change.add_argument("--source", required=True)
        change.set_defaults(show=100, output=None)
        if command == "mark-holidays":
            change.add_argument("ranges", nargs="+", metavar="START:END")
        if command == "erase-customers":
            change.add_argument("customer_ids", nargs="+", type=int, metavar="CUSTOMER_ID")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0

    from starforge.session import build_session

    spark = build_session(args.master)
    if args.command == "run":
        if args.job not in job_names():
            print(f"unknown job {args.job!r}; see 'python -m starforge list'", file=sys.stderr)
            return 2
        return deliver(getattr(jobs, args.job)(spark, args.source), args)
    if args.command == "report":
        return deliver(stored_report(spark, args), args)
    if args.command != "publish":
        return deliver(maintain(spark, args), args)
    result, summary = staged_publish(spark, read_sources(spark, args.source), args.warehouse,
                                     partition_by_date=args.partition_by_date)
    summary.show(truncate=False)
    return 0 if result.published else 1


if __name__ == "__main__":
    sys.exit(main())
