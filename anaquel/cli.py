"""Command-line interface. Each command prints a short report and exits with 0 on success."""

import argparse
import datetime
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame

from anaquel.plans.catalogue import JOBS
from anaquel.plans.exchange.copies import export_tables, extract_database, load_database
from anaquel.plans.inputs import open_inputs
from anaquel.plans.medallion.curation import Curation
from anaquel.plans.medallion.daily_run import run_daily
from anaquel.plans.medallion.quality import EXPECTED_SALES, status
from anaquel.schemas import SOURCE_TABLES
from anaquel.session import build_session
from anaquel.sources.database import Database
from anaquel.sources.lakehouse import GOLD, LAYER_FOLDERS, Lakehouse
from anaquel.streaming.catalogue import LIVE_TABLES
from anaquel.streaming.live_table import FileStreamSource

EXIT_QUALITY_FAILED = 3
# Pass this instead of a landing folder to read from the database configured in the environment.
JDBC_PREFIX = "jdbc:"
_MAX_DISPLAY_ROWS = 80


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", filename=args.log_file
    )
    logging.getLogger("anaquel").setLevel(logging.INFO)
    return args.run(args) or 0


def _run_daily_pipeline(args: argparse.Namespace) -> int:
    """Ingest, clean, publish and validate all tables, or resume an interrupted run."""
    lake = Lakehouse(build_session(), args.root, args.partition_by_day)
    source = _database_from_environment() if args.source == JDBC_PREFIX else args.source
    curation = Curation(**dict.fromkeys(args.curate, True))
    report = run_daily(source, lake, args.as_of, args.expected_sales, curation)
    _show(report)
    return (
        EXIT_QUALITY_FAILED
        if args.strict and report.first().quality != status(True)
        else 0
    )


def _list_jobs(args: argparse.Namespace) -> None:
    """List the jobs and the live tables."""
    for name, entry in {**JOBS, **LIVE_TABLES}.items():
        print(f"{name:34}{inspect.getdoc(entry).splitlines()[0].replace('``', '')}")


def _run_job(args: argparse.Namespace) -> None:
    """Run one job on a folder of source tables or on a lakehouse."""
    job = JOBS[args.name]
    job_kwargs = (
        {"root": args.root} if "root" in inspect.signature(job).parameters else {}
    )
    _write_or_show(job(build_session(), args.data, **job_kwargs), args.output)


def _run_sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the stored tables of one layer."""
    spark = build_session()
    Lakehouse(spark, args.root).create_views(args.layer)
    _write_or_show(spark.sql(args.query), args.output)


def _run_stream(args: argparse.Namespace) -> None:
    """Incrementally update a live table from the files that arrive in INBOX/<table>."""
    spark = build_session()
    table = LIVE_TABLES[args.name](
        Lakehouse(spark, args.root), open_inputs(spark, args.masters)
    )
    table.start(FileStreamSource(spark, args.inbox), args.every).awaitTermination()


def _export_tables(args: argparse.Namespace) -> None:
    """Copy the source tables to TARGET/parquet and TARGET/csv."""
    spark = build_session()
    inputs = open_inputs(spark, args.data)
    _show(
        export_tables(
            spark, {table: inputs.raw(table) for table in SOURCE_TABLES}, args.target
        )
    )


def _load_database(args: argparse.Namespace) -> None:
    """Overwrite the source tables in the database from CSV exports."""
    database = replace(_database_from_environment(), finite_only=args.finite_only)
    _show(
        load_database(
            build_session(), args.csv_dir, database, "\r\n" if args.crlf else "\n"
        )
    )


def _extract_database(args: argparse.Namespace) -> None:
    """Overwrite Bronze with the source tables in the database."""
    database = _database_from_environment()
    _show(extract_database(build_session(), database, args.root))


def _database_from_environment() -> Database:
    """Read credentials from the environment to keep them out of shell history and process lists."""
    url = os.getenv("ANAQUEL_JDBC_URL")
    if not url:
        raise SystemExit(
            "Set ANAQUEL_JDBC_URL, ANAQUEL_JDBC_USER and ANAQUEL_JDBC_PASSWORD."
        )
    return Database(
        url, os.getenv("ANAQUEL_JDBC_USER"), os.getenv("ANAQUEL_JDBC_PASSWORD")
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="anaquel", description="Retail analytics on Spark."
    )
    parser.add_argument(
        "--log-file", help="append the log to this file instead of printing it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    add_arg = add_command("daily-run", _run_daily_pipeline).add_argument
    add_arg("source", help=f"a landing folder, or '{JDBC_PREFIX}' for the database")
    add_arg("root")
    steps = [step.name for step in fields(Curation)]
    add_arg(
        "--curate",
        nargs="+",
        default=[],
        choices=steps,
        help="further steps before Silver",
    )
    add_arg(
        "--as-of", type=datetime.date.fromisoformat, help="the day to measure tenure on"
    )
    add_arg(
        "--expected-sales",
        type=int,
        default=EXPECTED_SALES,
        help="warn below this many sales",
    )
    add_arg(
        "--partition-by-day", action="store_true", help="store the large facts by date"
    )
    add_arg(
        "--strict",
        action="store_true",
        help=f"exit with {EXIT_QUALITY_FAILED} if a check fails",
    )

    add_command("jobs", _list_jobs)
    add_arg = add_command("job", _run_job).add_argument
    add_arg("name", choices=JOBS, metavar="name", help="see the command jobs")
    add_arg("data")
    add_arg("--root", help="the lakehouse in which the job stores its tables")
    add_arg("--output", help="write the whole result to this new Parquet folder")

    add_arg = add_command("sql", _run_sql, "root", "query").add_argument
    add_arg("--layer", choices=LAYER_FOLDERS, default=GOLD)
    add_arg("--output", help="write the whole result to this new Parquet folder")

    add_arg = add_command("stream", _run_stream).add_argument
    add_arg("name", choices=LIVE_TABLES, metavar="name", help="see the command jobs")
    add_arg("inbox")
    add_arg(
        "masters", help="the folder or lakehouse with products, stores and suppliers"
    )
    add_arg("root")
    add_arg("--every", help="keep polling at this interval, such as '5 minutes'")

    add_command("export", _export_tables, "data", "target")
    add_arg = add_command("load-database", _load_database, "csv_dir").add_argument
    add_arg("--crlf", action="store_true", help="the files have Windows line endings")
    add_arg(
        "--finite-only", action="store_true", help="store doubles as text, to keep NaN"
    )
    add_command("extract-database", _extract_database, "root")
    return parser
