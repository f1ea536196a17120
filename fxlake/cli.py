"""Run the currency quote jobs. The exit status is 3 if a run was refused."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from fxlake import schemas
from fxlake.functions.dates import in_date_range
from fxlake.plans import ingest, maintenance, publish, runs, trace, validate
from fxlake.plans.load import RunReport, load_published
from fxlake.queries import find_queries
from fxlake.session import build_session, object_store_settings
from fxlake.sources.database import DatabaseWarehouse
from fxlake.sources.folders import Folder
from fxlake.sources.lake import Lake, read_run_dates, list_run_dates
from fxlake.sources.providers import HttpProvider
from fxlake.sources.warehouse import ParquetWarehouse, Warehouse
from fxlake.streaming.quotes import (
    CleanQuotes,
    FeedSessions,
    HourlyBars,
    LatestQuotes,
    RateAlerts,
)
from fxlake.streaming.runner import run_until_caught_up

EXIT_REFUSED = 3

LIVE_TABLES = {
    "clean_quotes": CleanQuotes,
    "latest_quotes": LatestQuotes,
    "hourly_bars": HourlyBars,
    "rate_alerts": RateAlerts,
    "feed_sessions": FeedSessions,
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command is _list_queries:
        return _list_queries()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fxlake").setLevel(logging.INFO)
    spark = build_session(
        settings=args.s3_endpoint and object_store_settings(args.s3_endpoint)
    )
    reports = args.command(spark, args) or []
    for run in reports:
        print(
            f"{run.run_date} {run.outcome}: {run.quotes} quotes, {len(run.days)} days replaced"
        )
    return EXIT_REFUSED if any(run.refused for run in reports) else 0


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> list[RunReport]:
    """Fetch, land, validate and load one run date."""
    return [
        runs.daily_run(
            *_build_fetch_arguments(spark, args), _build_targets(spark, args)
        )
    ]


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch one run date into the raw zone."""
    runs.fetch_and_land(*_build_fetch_arguments(spark, args))


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn run dates of the raw zone into validated CSV."""
    lake = _build_lake(spark, args)
    runs.validate_landed(list_run_dates(lake.raw, args.first, args.last), lake)


def _load(spark: SparkSession, args: argparse.Namespace) -> list[RunReport]:
    """Load run dates of the validated zone, or their published files, into the targets."""
    if args.published:
        folder = Folder(spark, args.published)
        return load_published(
            folder, _build_targets(spark, args), args.first, args.last
        )
    lake = _build_lake(spark, args)
    run_dates = list_run_dates(lake.validated, args.first, args.last)
    return runs.load_validated(run_dates, lake, _build_targets(spark, args))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish run dates of the validated zone as one CSV file each."""
    zone = _build_lake(spark, args).validated
    run_dates = list_run_dates(zone, args.first, args.last)
    publish.publish_zone(zone.folder, Folder(spark, args.out), run_dates)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export run dates of the raw zone as CSV, with every entry as it was sent."""
    lake = _build_lake(spark, args)
    if args.fates:
        trace.trace_entries(lake, args.first, args.last).write.parquet(args.fates)
    else:
        validate.export_unfiltered(
            read_run_dates(lake.raw, args.first, args.last), lake.unfiltered
        )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> list[RunReport]:
    """Land, validate and load recorded runs."""
    if args.json_files:
        responses = ingest.read_dated_files(
            Folder(spark, args.json_files), args.first, args.last
        )
    else:
        responses = spark.read.schema(schemas.RESPONSE_SCHEMA).parquet(args.responses)
        responses = responses.filter(
            in_date_range(responses.run_date, args.first, args.last)
        )
    job = runs.resumable_backfill if args.resume else runs.backfill
    return job(responses, _build_lake(spark, args), _build_targets(spark, args))


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring every later target back in line with the first."""
    (_, primary), *mirrors = _build_targets(spark, args).items()
    rates = primary.read()
    if rates.isEmpty():
        raise SystemExit(
            "the first target is empty or absent; a repair would empty the others"
        )
    for name, mirror in mirrors:
        mirror.ensure()
        repaired = maintenance.repair_mirror(rates, mirror).filter(
            "action <> 'untouched'"
        )
        print(f"{name}: {repaired.count()} days repaired")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a live table up to date with the raw quotes that have arrived."""
    live_dir = _build_lake(spark, args).root / "live" / args.name
    raw_quotes = spark.readStream.schema(schemas.RAW_QUOTE_SCHEMA).parquet(args.inbox)
    run_until_caught_up(
        LIVE_TABLES[args.name](live_dir / "table").writer(raw_quotes),
        live_dir / "checkpoint",
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data set, and show its result or write it as Parquet."""
    result = find_queries()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


def _list_queries() -> int:
    """List the named queries."""
    for name, query in sorted(find_queries().items()):
        print(f"{name:28}{query.__doc__.splitlines()[0]}")
    return 0


def _build_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(Folder(spark, args.root))


def _build_fetch_arguments(spark: SparkSession, args: argparse.Namespace) -> tuple:
    endpoints = dict(args.feed)
    requests = ingest.build_requests(spark, args.run_date, endpoints)
    return (
        args.run_date,
        requests,
        HttpProvider(endpoints, args.key_variable),
        _build_lake(spark, args),
    )


def _build_targets(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, Warehouse]:
    targets = {}
    for name, location in args.target:
        if location.startswith("jdbc:"):
            env_vars = {
                key: f"FXLAKE_{name}_{key}".upper() for key in ("user", "password")
            }
            credentials = {
                key: os.environ[var]
                for key, var in env_vars.items()
                if var in os.environ
            }
            rejects_dir = _build_lake(spark, args).root / "rejects" / name
            targets[name] = DatabaseWarehouse(
                spark, location, args.table, rejects_dir, credentials
            )
        else:
            targets[name] = ParquetWarehouse(Folder(spark, location))
    return targets


def _parse_name_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not name or not value:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    lake, feeds, dates, targets = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    name_value_options = {
        "type": _parse_name_value,
        "action": "append",
        "required": True,
    }
    lake.add_argument("--root", required=True, help="the storage root: any Hadoop path")
    feeds.add_argument("--run-date", type=date.fromisoformat, required=True)
    feeds.add_argument(
        "--feed",
        metavar="NAME=URL",
        help="the URL may hold {key}",
        **name_value_options,
    )
    feeds.add_argument(
        "--key-variable", help="the executors' environment variable for {key}"
    )
    dates.add_argument(
        "--first", type=date.fromisoformat, default=date.min, help="first run date"
    )
    dates.add_argument(
        "--last", type=date.fromisoformat, default=date.max, help="last run date"
    )
    targets.add_argument(
        "--target",
        metavar="NAME=PLACE",
        help="a path or JDBC URL; loaded in order",
        **name_value_options,
    )
    targets.add_argument("--table", default="rates", help="the table in JDBC targets")

    parser = argparse.ArgumentParser(prog="fxlake", description=__doc__)
    parser.add_argument(
        "--s3-endpoint", help="the S3-compatible store behind s3a:// paths"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    add_command("daily-run", _run_daily, lake, feeds, targets)
    add_command("fetch", _fetch, lake, feeds)
    add_command("validate", _validate, lake, dates)
    export = add_command("export", _export, lake, dates)
    export.add_argument(
        "--fates", help="a new folder for a table of what became of each entry"
    )
    load = add_command("load", _load, lake, dates, targets)
    load.add_argument("--published", help="the folder that the publish command wrote")
    add_command("publish", _publish, lake, dates).add_argument("--out", required=True)
    backfill = add_command("backfill", _backfill, lake, dates, targets)
    backfill.add_argument(
        "--resume", action="store_true", help="keep progress; skip finished runs"
    )
    source_group = backfill.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--responses", help="a Parquet table of recorded responses"
    )
    source_group.add_argument(
        "--json-files", help="a folder of <source>_<YYYY-MM-DD>.json files"
    )
    add_command("repair", _repair, lake, targets)
    stream = add_command("stream", _stream, lake)
    stream.add_argument("name", choices=LIVE_TABLES)
    stream.add_argument(
        "--inbox", required=True, help="the folder that Parquet files arrive in"
    )
    query = add_command("query", _query)
    query.add_argument("name", choices=sorted(find_queries()), metavar="name")
    query.add_argument(
        "--data", required=True, help="a folder of <table>.parquet inputs"
    )
    query.add_argument("--out", help="a new folder for the result")
    add_command("list", _list_queries)
    return parser
