"""Build a star schema from a web shop's CSV exports and run the related audits and reports."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloom.errors import StarloomError, data_errors
from starloom.functions.csv_text import CsvStyle
from starloom.plans.etl import dump_shop, read_exports, run_etl
from starloom.queries import catalog
from starloom.session import build_session
from starloom.sources.csv_folder import CsvFolder
from starloom.streaming.landing import JOB_SPECS, start_job
from starloom.warehouse.dump import DumpWarehouse
from starloom.warehouse.loader import LoadRejected, LoadReport


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not set one"
    )
    commands = parser.add_subparsers(required=True)

    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument("exports", help="folder of CSV files")
    csv_args.add_argument(
        "--keep-blank-lines",
        action="store_true",
        help="take a blank line for a record of nulls",
    )
    csv_args.add_argument(
        "--decimal-integers",
        action="store_true",
        help="accept whole numbers written like 4.0",
    )
    csv_args.add_argument(
        "--timestamp-pattern",
        help='layout of the timestamps, such as "dd/MM/yyyy HH:mm:ss"',
    )
    csv_args.add_argument(
        "--skip-hidden",
        action="store_true",
        help="pass over files whose names start with . or _",
    )

    load = commands.add_parser(
        "load",
        parents=[csv_args],
        help="build the star schema from CSV exports and load it",
    )
    load.add_argument(
        "target", help="folder of a Parquet warehouse, or JDBC URL of a database"
    )
    load.add_argument(
        "--resume",
        action="store_true",
        help="finish an interrupted load of the same exports",
    )
    load.set_defaults(run=_run_load)

    dump = commands.add_parser(
        "dump",
        parents=[csv_args],
        help="write the star schema as PostgreSQL bulk-load files",
    )
    dump.add_argument("target", help="new folder for the files and their psql script")
    dump.set_defaults(run=_run_dump)

    describe = commands.add_parser(
        "describe",
        parents=[csv_args],
        help="count each export's columns, rows and gaps",
    )
    describe.set_defaults(run=_run_describe)

    query = commands.add_parser(
        "query", help="run one ready-made job on a folder of Parquet tables"
    )
    query.add_argument(
        "name",
        choices=sorted(catalog()),
        metavar="name",
        help="a name from the list command",
    )
    query.add_argument("tables", help="folder of the shop's Parquet tables")
    query.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; by default a few rows are shown",
    )
    query.set_defaults(run=_run_query)

    stream = commands.add_parser(
        "stream", help="keep a table current while Parquet files land"
    )
    stream.add_argument("name", choices=sorted(JOB_SPECS))
    stream.add_argument(
        "tables",
        help="folder of the shop's Parquet tables; those that arrive are folders of files",
    )
    stream.add_argument("target", help="folder for the job's tables and progress")
    stream.add_argument(
        "--interval",
        help='time between batches, such as "1 minute"; by default catch up and stop',
    )
    stream.set_defaults(run=_run_stream)

    commands.add_parser("list", help="list the ready-made jobs").set_defaults(
        run=_run_list
    )
    return parser


def _print_report(report: LoadReport) -> None:
    for table in report.outcomes:
        print(
            f"{table.table_name:<24}{table.status:<16}{table.offered_rows:>14} rows  {table.detail or ''}".rstrip()
        )


def _get_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(arguments.master)


def _get_read_options(arguments: argparse.Namespace) -> dict:
    style = CsvStyle(
        not arguments.keep_blank_lines,
        arguments.decimal_integers,
        arguments.timestamp_pattern,
    )
    return {"style": style, "skip_hidden": arguments.skip_hidden}


def _exports(arguments: argparse.Namespace) -> CsvFolder:
    return CsvFolder(
        _get_session(arguments), arguments.exports, **_get_read_options(arguments)
    )


def _run_load(arguments: argparse.Namespace) -> None:
    options = {"resume": arguments.resume, **_get_read_options(arguments)}
    try:
        _print_report(
            run_etl(
                _get_session(arguments), arguments.exports, arguments.target, **options
            )
        )
    except LoadRejected as error:
        _print_report(error.report)
        raise


def _run_dump(arguments: argparse.Namespace) -> None:
    with data_errors():
        report = dump_shop(
            read_exports(_exports(arguments)),
            DumpWarehouse(_get_session(arguments), arguments.target),
        )
    _print_report(report)
    if report.rejected:
        raise LoadRejected(report)


def _run_describe(arguments: argparse.Namespace) -> None:
    folder = _exports(arguments)
    folder.summary().orderBy("table_name").show(len(folder.files), truncate=False)


def _run_query(arguments: argparse.Namespace) -> None:
    result_df = catalog()[arguments.name](_get_session(arguments), arguments.tables)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _run_stream(arguments: argparse.Namespace) -> None:
    query = start_job(
        _get_session(arguments),
        arguments.name,
        arguments.tables,
        arguments.target,
        arguments.interval,
    )
    query.awaitTermination()


def _run_list(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0].replace("``", "")
        for name, job in catalog().items()
    }
    sys.stdout.write(
        "".join(f"{name:<28}{summaries[name]}\n" for name in sorted(summaries))
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if the input is invalid or a table is rejected."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(arguments)
    except StarloomError as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 1
    return 0
