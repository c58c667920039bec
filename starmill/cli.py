"""Load a star schema from raw marketplace extracts, and run checks, reports, streams and models over them."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from starmill.catalog import JOBS, JOBS_BY_TOPIC
from starmill.operators.integrity import ConstraintViolation
from starmill.plans.cleaning import Imputation
from starmill.plans.models import TranslationMode
from starmill.reports.mart import publish_sales_mart
from starmill.reports.published import compare_quarters
from starmill.schema import STAR_TABLES
from starmill.session import MissingSetting, build_session
from starmill.sources.csv_folder import CsvOptions
from starmill.sources.database import Database
from starmill.sources.expected_files import read_file_list
from starmill.sources.extract import UnusableExtract
from starmill.warehouse.files import load_expected_files, load_folder
from starmill.warehouse.ledger import LoadOutOfOrder
from starmill.warehouse.loader import (
    AUDIT,
    LoadOptions,
    LoadPending,
    NothingPending,
    Warehouse,
)

HANDLED_ERRORS = (
    UnusableExtract,
    ConstraintViolation,
    LoadPending,
    LoadOutOfOrder,
    NothingPending,
    MissingSetting,
)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    try:
        args.command(args)
    except HANDLED_ERRORS as error:
        print(f"starmill: {error}", file=sys.stderr)
        return 1
    return 0


def list_jobs(args: argparse.Namespace) -> None:
    """List the jobs."""
    lines = []
    for topic, jobs in JOBS_BY_TOPIC.items():
        lines += [
            topic,
            *(
                f"  {job.__name__}: {inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    print("\n".join(lines))


def run(args: argparse.Namespace) -> None:
    """Run one job over a folder of input tables."""
    job_kwargs = {"location": args.location} if args.location else {}
    if job_kwargs and "location" not in inspect.signature(JOBS[args.job]).parameters:
        sys.exit(f"starmill: {args.job} stores no tables, so it takes no --location")
    _write_or_show(
        JOBS[args.job](_create_session(args), args.data_dir, **job_kwargs), args.output
    )


def load(args: argparse.Namespace) -> None:
    """Load a folder of CSV files into a warehouse."""
    load_options = LoadOptions(
        args.imputation, args.translation, args.numeric_zips, args.strict
    )
    csv_options = CsvOptions(dict(args.files), args.salvage, args.loose_numbers)
    if not args.expected:
        warehouse = load_folder(
            _create_session(args),
            args.folder,
            args.warehouse,
            load_options,
            csv_options,
        )
    elif csv_options == CsvOptions():
        expected_files = read_file_list(_create_session(args), args.expected)
        warehouse = load_expected_files(
            args.folder, expected_files, args.warehouse, load_options
        )
    else:
        sys.exit(
            "starmill: --expected does not go with --files, --salvage or --loose-numbers"
        )
    _write_or_show(warehouse.of_last_load(AUDIT))


def finish(args: argparse.Namespace) -> None:
    """Complete an interrupted load."""
    warehouse = Warehouse(_create_session(args), args.warehouse)
    warehouse.finish()
    _write_or_show(warehouse.of_last_load(AUDIT))


def abandon(args: argparse.Namespace) -> None:
    """Abort an interrupted or rejected load."""
    Warehouse(_create_session(args), args.warehouse).abandon()


def sql(args: argparse.Namespace) -> None:
    """Query the published tables of a warehouse."""
    spark = _create_session(args)
    _open_existing_warehouse(spark, args.warehouse).create_views()
    _write_or_show(spark.sql(args.query), args.output)


def changes(args: argparse.Namespace) -> None:
    """List the keys that a warehouse's loads have inserted or updated."""
    _write_or_show(
        _open_existing_warehouse(_create_session(args), args.warehouse).changes(
            args.after
        ),
        args.output,
    )


def mart(args: argparse.Namespace) -> None:
    """Rebuild a warehouse's wide table of order lines, sales_mart."""
    _write_or_show(
        publish_sales_mart(
            _open_existing_warehouse(_create_session(args), args.warehouse)
        ),
        args.output,
    )


def compare(args: argparse.Namespace) -> None:
    """Compare a quarter's sales year over year, by state and category."""
    _write_or_show(
        compare_quarters(
            _open_existing_warehouse(_create_session(args), args.warehouse),
            args.year,
            args.quarter,
        ),
        args.output,
    )


def export(args: argparse.Namespace) -> None:
    """Merge the ten published tables, all at once, into the database named by the spark.starmill.jdbc.* settings."""
    spark = _create_session(args)
    warehouse = _open_existing_warehouse(spark, args.warehouse)
    database = Database.from_settings(spark, or_in_memory=False)
    database.merge(
        {table: warehouse.read(table.name) for table in STAR_TABLES}, args.replace
    )


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _open_existing_warehouse(spark: SparkSession, location: str) -> Warehouse:
    warehouse = Warehouse(spark, location)
    if not warehouse.store.version:
        sys.exit(f"starmill: there is no warehouse at {location}")
    return warehouse


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmill", description=__doc__)
    key_value_kwargs = {"type": _assignment, "action": "append", "default": []}
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf", metavar="NAME=VALUE", help="a Spark setting", **key_value_kwargs
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    load_parser = add_command("load", load, "folder", "warehouse")
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse a faulty load instead of quarantining rows",
    )
    load_parser.add_argument(
        "--files",
        metavar="SOURCE=PATTERN",
        help="which files hold a source",
        **key_value_kwargs,
    )
    load_parser.add_argument(
        "--expected",
        metavar="LIST",
        help="a CSV file of file_seq,source_name,file_name",
    )
    load_parser.add_argument(
        "--salvage",
        action="store_true",
        help="leave out overlong records, not their whole files",
    )
    load_parser.add_argument(
        "--loose-numbers",
        action="store_true",
        help="also read 5e-2, and 1.0 as a whole number",
    )
    load_parser.add_argument(
        "--imputation",
        choices=get_args(Imputation),
        default="exact",
        help="of product measures",
    )
    load_parser.add_argument(
        "--translation",
        choices=get_args(TranslationMode),
        default="exact",
        help="of category names",
    )
    load_parser.add_argument(
        "--numeric-zips",
        action="store_true",
        help="drop the leading zeros of zip prefixes",
    )
    add_command("finish", finish, "warehouse")
    add_command("abandon", abandon, "warehouse")
    sql_parser = add_command("sql", sql, "warehouse", "query")
    changes_parser = add_command("changes", changes, "warehouse")
    changes_parser.add_argument(
        "--after",
        type=int,
        metavar="LOAD",
        help="the last load that the reader already has",
    )
    mart_parser = add_command("mart", mart, "warehouse")
    compare_parser = add_command("compare", compare, "warehouse")
    compare_parser.add_argument("year", type=int)
    compare_parser.add_argument("quarter", type=int, choices=range(1, 5))
    export_parser = add_command("export", export, "warehouse")
    export_parser.add_argument(
        "--replace",
        action="store_true",
        help="also delete rows that the warehouse does not have",
    )
    add_command("list", list_jobs)
    run_parser = add_command("run", run)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--location", help="where the job keeps its tables, instead of scratch space"
    )
    for subparser in (
        sql_parser,
        changes_parser,
        mart_parser,
        compare_parser,
        run_parser,
    ):
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet, instead of showing its start",
        )
    return parser
