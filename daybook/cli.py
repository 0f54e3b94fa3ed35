"""Command-line interface: run a daily job, a backfill or a stream, or inspect a query result."""

import argparse
import inspect
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from daybook.catalog import JOBS, QUERIES, STREAMS
from daybook.folders import scratch_removed_afterwards
from daybook.periods import Period
from daybook.plans.loads.backfill import FEED_JOBS, backfill
from daybook.plans.runs import Run
from daybook.session import build_session
from daybook.settings import Settings
from daybook.sinks.warehouse import Warehouse
from daybook.sources.database import Database
from daybook.sources.landing import read_drop_folders
from daybook.sources.tables import TableFolder

# Credentials are read from environment variables to keep them out of process lists and logs.
ARCHIVE_PASSWORD_VARIABLE = "DAYBOOK_ARCHIVE_PASSWORD"
WORKBOOK_PASSWORD_VARIABLE = "DAYBOOK_WORKBOOK_PASSWORD"
DATABASE_VARIABLE = "DAYBOOK_JDBC_URL"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command is _list_commands:
        _list_commands()
        return
    spark = build_session()
    with scratch_removed_afterwards(spark):
        options.command(spark, options)


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    input_parser.add_argument(
        "--settings",
        type=_load_settings,
        default=Settings(),
        help="TOML: filing codes, closed folders",
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder for tables, reports and checkpoints"
    )
    warehouse_parser.add_argument(
        "--drop-folders", help="read delivered files from here instead of landed_files"
    )
    date_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    date_parser.add_argument(
        "--dates",
        type=_validate_dates,
        help="2024-03-01, 2024-03-01..2024-03-08 or all; else by the clock",
    )
    date_parser.add_argument(
        "--now",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="the clock, in ISO form",
    )

    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="name all jobs, streams and queries"
    ).set_defaults(command=_list_commands)

    run_parser = subparsers.add_parser("run", parents=[date_parser], help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.set_defaults(command=_run_job)

    backfill_parser = subparsers.add_parser(
        "backfill", parents=[date_parser], help="load many feeds and dates, resumably"
    )
    backfill_parser.add_argument(
        "name", help="start again under the same name to resume"
    )
    backfill_parser.add_argument(
        "--jobs", nargs="+", choices=FEED_JOBS, default=list(FEED_JOBS), metavar="JOB"
    )
    backfill_parser.add_argument("--days-per-load", type=int, default=31)
    backfill_parser.add_argument(
        "--max-loads", type=int, help="stop after this many loads"
    )
    backfill_parser.set_defaults(command=_run_backfill)

    stream_parser = subparsers.add_parser(
        "stream", parents=[warehouse_parser], help="run a stream"
    )
    stream_parser.add_argument("stream", choices=STREAMS, metavar="STREAM")
    stream_parser.add_argument(
        "--every",
        help="an interval such as '5 minutes'; by default, stop when caught up",
    )
    stream_parser.set_defaults(command=_run_stream)

    query_parser = subparsers.add_parser(
        "query", parents=[input_parser], help="show or save a result over all dates"
    )
    query_parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    query_parser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    query_parser.set_defaults(command=_run_query)
    return parser


def _validate_dates(text: str) -> str:
    """Reject malformed dates before Spark starts. Return the raw string, since each job has its own default."""
    try:
        Period.resolve(text, default=date.min)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _load_settings(path: str) -> Settings:
    return Settings.from_toml(Path(path).read_text(encoding="utf-8"))


def _list_commands() -> None:
    streams = {name: stream.start for name, stream in STREAMS.items()}
    for title, functions in (
        ("Jobs", JOBS),
        ("Streams", streams),
        ("Queries", QUERIES),
    ):
        print(f"{title}:")
        for name, function in functions.items():
            print(f"  {name:32} {inspect.getdoc(function).splitlines()[0]}")


def _build_run(spark: SparkSession, options: argparse.Namespace) -> Run:
    return Run(
        inputs=TableFolder(
            spark,
            options.data,
            _read_drop_folder_inputs(spark, options, streaming=False),
        ),
        warehouse=Warehouse(spark, options.warehouse),
        dates=options.dates,
        now=options.now,
        archive_password=os.environ.get(ARCHIVE_PASSWORD_VARIABLE),
        workbook_password=os.environ.get(WORKBOOK_PASSWORD_VARIABLE),
        database=(
            Database(os.environ[DATABASE_VARIABLE])
            if DATABASE_VARIABLE in os.environ
            else None
        ),
        settings=options.settings,
    )


def _read_drop_folder_inputs(
    spark: SparkSession, options: argparse.Namespace, streaming: bool
) -> dict[str, DataFrame]:
    if not options.drop_folders:
        return {}
    return {"landed_files": read_drop_folders(spark, options.drop_folders, streaming)}


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    notification_df = JOBS[options.job](_build_run(spark, options))
    if notification_df is not None:
        notification_df.show(truncate=40)


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    remaining_loads = backfill(
        _build_run(spark, options),
        options.name,
        options.jobs,
        options.days_per_load,
        options.max_loads,
    )
    print(f"{remaining_loads} loads are still to do.")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = STREAMS[options.stream]
    tables = TableFolder(spark, options.data)
    overrides = _read_drop_folder_inputs(spark, options, streaming=True)
    stream_dfs = [
        overrides[name] if name in overrides else tables.stream(name)
        for name in job.follows
    ]
    lookup_dfs = [tables[name] for name in job.looks_up]
    job.start(
        *stream_dfs, *lookup_dfs, Warehouse(spark, options.warehouse), options.every
    ).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.query]
    optional_kwargs = {
        "password": os.environ.get(ARCHIVE_PASSWORD_VARIABLE),
        "workbook_password": os.environ.get(WORKBOOK_PASSWORD_VARIABLE),
        "settings": options.settings,
    }
    kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if value and name in inspect.signature(query).parameters
    }
    result_df = query(spark, options.data, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
