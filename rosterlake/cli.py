"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

Each job prints its result as JSON. The exit code is 0 on success, 1 if the data was rejected or failed a blocking
check, and 2 on a usage error.
"""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from rosterlake.errors import IngestionError, QualityGateError, RosterlakeError
from rosterlake.functions.times import run_date_at, utc_now
from rosterlake.plans.gate import run_mart_quality_gate, check_raw_freshness
from rosterlake.plans.ingest import ingest_folder
from rosterlake.plans.maintenance import maintain_platform, retired_folders
from rosterlake.plans.platform import Platform
from rosterlake.plans.refresh import refresh_from_folders
from rosterlake.plans.settings import ENVIRONMENT_PREFIX, PARSERS, Settings, parse_flag
from rosterlake.plans.transform import MODEL_DEPENDENCIES, TransformRun, select_models
from rosterlake.registry import discover_queries
from rosterlake.session import build_session
from rosterlake.sources.targets import read_targets_csv
from rosterlake.storage.warehouse import Warehouse
from rosterlake.streaming.ingest import StreamingLanding


def refresh(platform: Platform, _: datetime) -> None:
    """Run ingest, transform and the quality gate for each new run in the deliveries directory."""
    results = refresh_from_folders(platform.spark, platform.settings)
    _print_json([asdict(result) for result in results])
    if results and (latest := results[-1]).reason:
        raise IngestionError(
            f"The latest run, {latest.run_date}, is {latest.status}: {latest.reason}"
        )


def ingest(platform: Platform, run_time: datetime) -> None:
    """Validate and land the extracts for the run date, and overwrite the raw table."""
    run_date = run_date_at(run_time)
    _print_json(
        asdict(
            ingest_folder(
                platform, f"{platform.settings.deliveries_dir}/{run_date}", run_date
            )
        )
    )


def transform(platform: Platform, run_time: datetime) -> None:
    """Build, test and publish all or selected staging, mart and history models from the raw table."""
    settings = platform.settings
    selected = (
        select_models(settings.models, settings.with_dependants)
        if settings.models
        else MODEL_DEPENDENCIES
    )
    targets = read_targets_csv(platform.spark, settings.targets_csv)
    _print_json(
        TransformRun(
            platform, targets, run_date_at(run_time), run_time, selected=selected
        ).run()
    )


def gate(platform: Platform, run_time: datetime) -> None:
    """Run quality checks on the marts, append an audit row, and fail if any blocking check fails."""
    report = run_mart_quality_gate(platform, f"manual_{run_time.isoformat()}", run_time)
    _print_json({**report.totals(), "failing_rows": report.failing_rows()})
    report.enforce()


def freshness(platform: Platform, run_time: datetime) -> None:
    """Report raw table freshness, and fail if the table as a whole exceeds the error threshold."""
    regions = check_raw_freshness(platform, run_time).orderBy("source_region").collect()
    _print_json([region.asDict() for region in regions])
    if (overall := regions[0]).status == "error":
        raise QualityGateError(
            f"The source is stale: it was last ingested at {overall.last_ingested_at}."
        )


def maintain(platform: Platform, run_time: datetime) -> None:
    """Report the table inventory, prune old landed extracts, and list the directories that can be deleted."""
    report = maintain_platform(platform, run_time)
    _print_json(
        {
            "inventory": report.inventory,
            "pruned": report.pruned,
            "retired_folders": retired_folders(platform),
        }
    )


def watch(platform: Platform, _: datetime) -> None:
    """Validate and land extracts that arrived since the last call, giving an early validation result for each."""
    StreamingLanding(platform.landing, platform.verdicts).follow_folders(
        platform.settings.deliveries_dir
    )
    verdict_counts = (
        platform.verdicts.read().groupBy("verdict").count().collect()
        if platform.verdicts.exists()
        else []
    )
    _print_json(dict(verdict_counts))


# Maps each job to the settings it requires in addition to the warehouse.
JOBS = {
    refresh: ("deliveries_dir", "targets_csv"),
    ingest: ("deliveries_dir",),
    transform: ("targets_csv",),
    gate: (),
    freshness: (),
    maintain: (),
    watch: ("deliveries_dir",),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rosterlake").setLevel(logging.INFO)
    try:
        arguments.command(parser, arguments)
    except RosterlakeError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_platform(
    parser: argparse.ArgumentParser,
    arguments: argparse.Namespace,
    required_settings: Sequence[str] = (),
) -> Platform:
    overrides = {
        ENVIRONMENT_PREFIX + name.upper(): value
        for name in PARSERS
        if (value := getattr(arguments, name))
    }
    try:
        settings = Settings.from_env({**os.environ, **overrides})
        for name in required_settings:
            settings.required(name)
    except ValueError as error:
        parser.error(str(error))
    return Platform(build_session(), settings)


def _run_job(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> None:
    platform = _build_platform(parser, arguments, JOBS[arguments.job])
    arguments.job(platform, platform.settings.run_time or utc_now())


def _run_sql(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> None:
    result_df = _build_platform(parser, arguments).sql(arguments.text)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        for row in result_df.toLocalIterator():
            print(json.dumps(row.asDict(recursive=True), default=str))


def _run_query(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.name]
    if (
        arguments.warehouse_dir
        and "warehouse" not in inspect.signature(query).parameters
    ):
        parser.error(
            f"{arguments.name} keeps nothing between calls, so it takes no --warehouse-dir."
        )
    spark = build_session()
    options = (
        {"warehouse": Warehouse(spark, arguments.warehouse_dir)}
        if arguments.warehouse_dir
        else {}
    )
    result_df = query(spark, arguments.data_dir, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    settings_parser = argparse.ArgumentParser(add_help=False)
    for name, parse in PARSERS.items():
        flag_kwargs = {"nargs": "?", "const": "true"} if parse is parse_flag else {}
        settings_parser.add_argument(
            f"--{name.replace('_', '-')}",
            help=f"or {ENVIRONMENT_PREFIX}{name.upper()}",
            **flag_kwargs,
        )
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__,
            parents=[settings_parser],
            help=job.__doc__,
            description=job.__doc__,
        )
        job_parser.set_defaults(command=_run_job, job=job)
    sql_parser = subparsers.add_parser(
        "sql",
        parents=[settings_parser],
        help="Answer a query over the published tables.",
    )
    sql_parser.set_defaults(command=_run_sql)
    sql_parser.add_argument("text", help="such as: SELECT * FROM marts.dim_departments")
    sql_parser.add_argument(
        "--output",
        help="a new folder for the answer as Parquet; else each row is printed as JSON",
    )
    query_parser = subparsers.add_parser(
        "query", help="Run one of the named queries on a folder of source tables."
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument(
        "name",
        choices=list(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else its first rows are shown",
    )
    query_parser.add_argument(
        "--warehouse-dir",
        help="where a stream keeps its tables, so that the next call resumes",
    )
    return parser


def _print_json(result: object) -> None:
    print(json.dumps(result, indent=2, default=str))
