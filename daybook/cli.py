"""Run the weather job, the advertising reports or a named query."""

import argparse
import datetime as dt
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.advertising.publishing import (
    control_totals,
    extract_statistics,
    publish_catalog_reports,
    publish_reports,
    standard_names,
)
from daybook.plans.weather.job import (
    SCHEDULED_MIN_VALID_RATIO,
    refresh_weather,
    run_weather_job,
)
from daybook.plans.weather.loading import (
    daily_catalog_table,
    daily_database_table,
    daily_table,
)
from daybook.queries import QUERIES
from daybook.schemas import DATASET_SCHEMAS
from daybook.sources.database import Database
from daybook.sources.fetch import DEFAULT_POLICY, FetchPolicy
from daybook.sources.service import (
    DEFAULT_MONTHS,
    DEFAULT_URL,
    HttpService,
    RecordedService,
)
from daybook.sources.table import Table
from daybook.workspace import new_folder

SHOWN_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        lines = (
            f"{name:32}{query.__doc__.splitlines()[0]}"
            for name, query in QUERIES.items()
        )
        print("\n".join(lines))
        return
    spark = SparkSession.builder.appName(f"daybook {args.command}").getOrCreate()
    result = args.run(spark, args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(SHOWN_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the named queries")

    query = commands.add_parser("query", help="run a named query")
    query.set_defaults(run=_run_query)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--data", required=True, help="folder that holds the datasets")

    weather = commands.add_parser(
        "weather", help="fetch, load and report daily weather"
    )
    weather.set_defaults(run=_run_weather)
    location = weather.add_mutually_exclusive_group(required=True)
    location.add_argument("--locations", help="Parquet path of the locations")
    location.add_argument(
        "--place", nargs=2, type=float, metavar=("LATITUDE", "LONGITUDE")
    )
    service = weather.add_mutually_exclusive_group()
    service.add_argument(
        "--service-url", default=DEFAULT_URL, help="endpoint of the service"
    )
    service.add_argument("--replies", help="Parquet path of recorded replies")
    target = weather.add_mutually_exclusive_group(required=True)
    target.add_argument("--target", help="folder of the daily table")
    target.add_argument(
        "--catalog", action="store_true", help="load --table in Spark's catalog"
    )
    target.add_argument("--jdbc-url", help="load --table in this database")
    weather.add_argument("--table", default="daily_weather")
    weather.add_argument(
        "--landing", required=True, help="folder for replies and rejects"
    )
    weather.add_argument(
        "--as-of", type=dt.date.fromisoformat, help="last day (default: today)"
    )
    weather.add_argument(
        "--retry-failed",
        action="store_true",
        help="with --as-of, call again where an earlier run failed; a run up to today always does",
    )
    weather.add_argument("--months", type=int, default=DEFAULT_MONTHS)
    weather.add_argument(
        "--concurrent-calls", type=int, default=DEFAULT_POLICY.max_concurrent_calls
    )
    weather.add_argument(
        "--min-sound-share",
        type=float,
        default=SCHEDULED_MIN_VALID_RATIO,
        help="keep the old table and fail if a smaller share of locations gets a sound response",
    )

    reports = commands.add_parser(
        "ad-reports", help="publish the four advertising reports"
    )
    reports.set_defaults(run=_run_ad_reports)
    report_source = reports.add_mutually_exclusive_group(required=True)
    report_source.add_argument("--stats", help="Parquet path of the statistics")
    report_source.add_argument("--jdbc-url", help="read --table from this database")
    reports.add_argument("--table", default="ad_stats")
    reports.add_argument(
        "--split-by", default="date", help="column that divides the readers' work"
    )
    report_target = reports.add_mutually_exclusive_group(required=True)
    report_target.add_argument("--target", help="folder for the report tables")
    report_target.add_argument(
        "--namespace", help="catalog namespace for the report tables"
    )

    for command in (weather, reports):
        command.add_argument(
            "--jdbc-properties", type=Path, help="JSON file with the login"
        )
    for command in (query, weather, reports):
        command.add_argument(
            "--output", help="write the result to this new folder, not the screen"
        )
    return parser


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return QUERIES[args.name](spark, args.data)


def _run_weather(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.place:
        locations = spark.createDataFrame(
            [(0, None, *args.place, None)], DATASET_SCHEMAS["locations"]
        )
    else:
        locations = spark.read.schema(DATASET_SCHEMAS["locations"]).parquet(
            args.locations
        )
    if args.replies:
        service = RecordedService(spark.read.parquet(args.replies))
    else:
        service = HttpService(args.service_url)
    job_kwargs = {
        "locations": locations,
        "service": service,
        "target": _get_daily_target_table(spark, args),
        "folder": args.landing,
        "months": args.months,
        "policy": FetchPolicy(max_concurrent_calls=args.concurrent_calls),
        "min_sound_share": args.min_sound_share,
    }
    if args.as_of:
        return run_weather_job(
            **job_kwargs, as_of=args.as_of, retry_failed=args.retry_failed
        ).report()
    return refresh_weather(**job_kwargs).report()


def _get_daily_target_table(spark: SparkSession, args: argparse.Namespace) -> Table:
    if args.jdbc_url:
        return daily_database_table(spark, _build_database(args), args.table)
    if args.catalog:
        return daily_catalog_table(spark, args.table)
    return daily_table(spark, args.target)


def _run_ad_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.jdbc_url:
        folder = (
            f"{args.target}/statistics"
            if args.target
            else new_folder(spark, "statistics")
        )
        stats = extract_statistics(
            spark, _build_database(args), args.table, folder, args.split_by
        ).read()
    else:
        stats = standard_names(spark.read.parquet(args.stats))
    if args.namespace:
        return control_totals(publish_catalog_reports(stats, args.namespace))
    return publish_reports(stats, args.target)


def _build_database(args: argparse.Namespace) -> Database:
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return Database(args.jdbc_url, properties)
