"""The command line: one command for each job. A job that fails gives exit status 1.

Secrets come from the environment, so that they show in no process list: AIRLOOM_API_KEY, and AIRLOOM_DB_USER with
AIRLOOM_DB_PASSWORD.
"""

import csv
import logging
import os
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from airloom import schemas
from airloom.plans.cleaning.archive import archive_files
from airloom.plans.cleaning.rebuild import CleanZone
from airloom.plans.ingest import backfill, extract, gaps
from airloom.plans.reports.export import export_wide
from airloom.plans.warehouse.city_merge import merge_cities
from airloom.plans.warehouse.loading import Warehouse
from airloom.plans.warehouse.refresh import refresh
from airloom.plans.warehouse.relational import RelationalWarehouse
from airloom.plans.warehouse.star import read_star
from airloom.registry import discover_queries
from airloom.session import build_session
from airloom.sources.catalog import read_catalog
from airloom.sources.clean_csv import read_lines
from airloom.sources.database import Database, is_database_address
from airloom.sources.files import require_path
from airloom.sources.raw_zone import RawZone, read_raw_folder
from airloom.sources.service import LiveService
from airloom.sources.snapshots import Snapshot, update
from airloom.sources.tables import read_file_stream
from airloom.streaming.refresh import start_loading_raw_zone, start_loading

log = logging.getLogger("airloom")

API_KEY_VARIABLE = "AIRLOOM_API_KEY"
DATABASE_VARIABLES = {"user": "AIRLOOM_DB_USER", "password": "AIRLOOM_DB_PASSWORD"}

HELP = {
    "--catalog": "city catalog: a .json array or a Parquet table",
    "--service-url": "scheme and host of the air-quality service",
    "--raw": "root of the raw zone",
    "--raw-folder": "folder with one JSON file per document, in place of a raw zone",
    "--folder": "folder with one JSON file per document",
    "--clean": "root of the clean zone",
    "--csv": "clean CSV file or folder",
    "--warehouse": "root of the warehouse; load, refresh and import-star also take a database address",
    "--source": "database address, or folder of three Parquet tables",
    "--inbox": "folder in which delivered documents appear",
    "--root": "root of a zone or warehouse",
    "--output": "folder of the export",
    "--tables": "folder of input tables, or root of a warehouse",
}


def _create_service(args: Namespace) -> LiveService:
    if not os.environ.get(API_KEY_VARIABLE):
        raise ValueError(f"{API_KEY_VARIABLE} is not set")
    return LiveService(args.service_url, os.environ[API_KEY_VARIABLE], args.workers)


def _create_warehouse(
    spark: SparkSession, target: str
) -> Warehouse | RelationalWarehouse:
    if not is_database_address(target):
        return Warehouse(spark, target)
    login = {
        name: os.environ[variable]
        for name, variable in DATABASE_VARIABLES.items()
        if variable in os.environ
    }
    return RelationalWarehouse(Database(spark, target, login))


def _build_extraction_job(
    spark: SparkSession, args: Namespace
) -> Callable[[RawZone], None]:
    fetch = _create_service(args).current
    catalog = read_catalog(spark, args.catalog)
    return lambda zone: extract.run_extraction(
        catalog, fetch, zone, datetime.now(UTC), args.attempts
    )


def run_extract(spark: SparkSession, args: Namespace) -> None:
    """Fetch the latest reading of every catalog city into the raw zone."""
    _build_extraction_job(spark, args)(RawZone(spark, args.raw))


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Fetch past days for every catalog city into the raw zone."""
    fetch = _create_service(args).history
    catalog = read_catalog(spark, args.catalog)
    days = backfill.resolve_range(args.start, args.end, args.months)
    zone = RawZone(spark, args.raw)
    plan = backfill.plan_requests
    if args.resume:
        plan = backfill.make_missing_files_planner(zone)
    elif args.gaps_of:
        plan = gaps.make_incomplete_days_planner(read_star(spark, args.gaps_of))
    backfill.backfill(catalog, fetch, zone, *days, plan)


def run_failed_days(spark: SparkSession, args: Namespace) -> None:
    """List as CSV the city-days on which backfills still fail, without calling the service."""
    zone = RawZone(spark, require_path(spark, args.raw, "raw zone"))
    columns = [
        "ville",
        "pays",
        "day",
        "entry_no",
        "cause",
        "attempts",
        "http_status",
        "error_text",
    ]
    output = csv.writer(sys.stdout)
    output.writerow(columns)
    output.writerows(
        backfill.failed_days(zone).select(*columns).sort(*columns).toLocalIterator()
    )


def run_retry_failed_days(spark: SparkSession, args: Namespace) -> None:
    """Fetch again just the city-days that failed-days lists."""
    backfill.retry_failed_days(
        _create_service(args).history,
        RawZone(spark, require_path(spark, args.raw, "raw zone")),
    )


def run_import_raw(spark: SparkSession, args: Namespace) -> None:
    """Pack a folder with one JSON file per document into the raw zone."""
    archive_files(read_raw_folder(spark, args.folder), RawZone(spark, args.raw))


def run_import_star(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse from an existing star, keeping its ids."""
    star = (
        _create_warehouse(spark, args.source).star()
        if is_database_address(args.source)
        else read_star(spark, args.source)
    )
    _create_warehouse(spark, args.warehouse).adopt(star)


def run_clean(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the clean table and its CSV export from all raw documents."""
    files = (
        read_raw_folder(spark, args.raw_folder)
        if args.raw_folder
        else RawZone(spark, args.raw).files()
    )
    zone = CleanZone(spark, args.clean, args.csv)
    zone.rebuild(files)
    log.info("the CSV export is in %s", zone.csv_path)


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load the clean table or a clean CSV into the star."""
    warehouse = _create_warehouse(spark, args.warehouse)
    if args.csv:
        warehouse.load_csv(read_lines(spark, args.csv), args.strict)
    else:
        warehouse.load_clean_table(
            CleanZone(spark, require_path(spark, args.clean, "clean zone")).readings()
        )


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Extract, clean and load, stopping at the first stage that fails."""
    raw = RawZone(spark, args.raw)
    clean = CleanZone(spark, args.clean, args.csv)
    refresh(
        _build_extraction_job(spark, args),
        raw,
        clean,
        _create_warehouse(spark, args.warehouse),
    )


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the star up to date with what newly lands in the raw zone or appears in an inbox."""
    every = "1 hour" if args.hourly else None
    if args.raw:
        running = start_loading_raw_zone(
            RawZone(spark, args.raw), args.warehouse, every
        )
    else:
        documents = read_file_stream(
            spark, args.inbox, schemas.DELIVERED_DOCUMENT_SCHEMA, args.format
        )
        running = start_loading(documents, args.warehouse, every)
    running.awaitTermination()


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files that many landings or loads have left."""
    update(spark, require_path(spark, args.root, "zone or warehouse"), Snapshot.compact)


def run_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders that only older versions need, so that they can be expired."""
    for folder in Snapshot(
        spark, require_path(spark, args.root, "zone or warehouse")
    ).superseded_folders(args.keep):
        print(folder)


def run_merge_cities(spark: SparkSession, args: Namespace) -> None:
    """Merge the cities of the star that differ only in spelling."""
    merge_cities(Warehouse(spark, require_path(spark, args.warehouse, "warehouse")))


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Write the star as one wide table in year and month folders."""
    export_wide(read_star(spark, args.warehouse), args.output, args.month)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    result = discover_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _year_and_month(text: str) -> tuple[int, int]:
    first_day = date.fromisoformat(f"{text}-01")
    return first_day.year, first_day.month


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="airloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(job: Callable, *required: str) -> ArgumentParser:
        name = job.__name__.removeprefix("run_").replace("_", "-")
        sub = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job)
        for option in required:
            sub.add_argument(option, required=True, help=HELP[option])
        if "--service-url" in required:
            sub.add_argument(
                "--workers", type=int, default=4, help="tasks that call the service"
            )
        return sub

    def one_of(sub: ArgumentParser, *options: str) -> None:
        group = sub.add_mutually_exclusive_group(required=True)
        for option in options:
            group.add_argument(option, help=HELP[option])

    fetching = ("--catalog", "--service-url", "--raw")
    refreshing = command(run_refresh, *fetching, "--clean", "--warehouse")
    cleaning = command(run_clean, "--clean")
    for sub in (command(run_extract, *fetching), refreshing):
        sub.add_argument(
            "--attempts",
            type=int,
            default=1,
            help="tries of the whole extraction, five minutes apart",
        )

    sub = command(run_backfill, *fetching)
    sub.add_argument(
        "--start", type=date.fromisoformat, help="first day; overrides --months"
    )
    sub.add_argument(
        "--end",
        type=date.fromisoformat,
        help="day after the last; today in UTC by default",
    )
    sub.add_argument(
        "--months",
        type=int,
        default=backfill.DEFAULT_MONTHS,
        help="30-day months before the end",
    )
    fewer = sub.add_mutually_exclusive_group()
    fewer.add_argument(
        "--resume",
        action="store_true",
        help="skip the city-days that already have a document",
    )
    fewer.add_argument(
        "--gaps-of",
        metavar="WAREHOUSE",
        help="skip the city-days that are complete in this star",
    )

    command(run_failed_days, "--raw")
    command(run_retry_failed_days, "--service-url", "--raw")

    one_of(cleaning, "--raw", "--raw-folder")
    for sub in (cleaning, refreshing):
        sub.add_argument(
            "--csv",
            help="folder that always holds the current export; CLEAN/clean.csv by default",
        )

    sub = command(run_load, "--warehouse")
    one_of(sub, "--clean", "--csv")
    sub.add_argument(
        "--strict", action="store_true", help="abort if any CSV line cannot be loaded"
    )

    sub = command(run_stream, "--warehouse")
    one_of(sub, "--raw", "--inbox")
    sub.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="of the files in the inbox",
    )
    sub.add_argument(
        "--hourly",
        action="store_true",
        help="run every hour instead of until the backlog is done",
    )

    command(run_import_raw, "--folder", "--raw")
    command(run_import_star, "--source", "--warehouse")
    command(run_merge_cities, "--warehouse")
    command(run_compact, "--root")
    command(run_superseded, "--root").add_argument(
        "--keep", type=int, default=24, help="latest versions to keep"
    )
    command(run_export, "--warehouse", "--output").add_argument(
        "--month", type=_year_and_month, help="only YYYY-MM"
    )

    sub = command(run_query, "--tables")
    sub.formatter_class = RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in discover_queries().items()
    )
    sub.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    sub.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except Exception:
        log.exception("the job failed")
        return 1
    return 0
