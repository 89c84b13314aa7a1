"""Command-line interface. Each job is a subcommand whose options are its keyword-only parameters."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from prepwright.functions.sql_text import quote_identifiers
from prepwright.plans import (
    cleaning,
    csv_exchange,
    customers,
    database_queries,
    error_distribution,
    error_study,
    extract,
    flowers,
    model_tables,
    profiles,
    property_clusters,
    property_features,
    segments,
)
from prepwright.session import build_session
from prepwright.sources.catalog import CUSTOMERS, PREDICTIONS, PROPERTIES, Source
from prepwright.sources.database import Database
from prepwright.sources.stored import store
from prepwright.streaming.batches import read_parquet_stream
from prepwright.streaming.customers import adapt_centres, segment_arrivals
from prepwright.streaming.predictions import (
    enrich_predictions,
    flag_error_outliers,
    keep_latest_predictions,
    track_home_age_test,
)
from prepwright.streaming.properties import keep_column_profile

BATCH_JOBS = (
    *extract.JOBS,
    *profiles.JOBS,
    *cleaning.JOBS,
    *property_features.JOBS,
    *error_distribution.JOBS,
    *error_study.JOBS,
    *property_clusters.JOBS,
    *customers.JOBS,
    *segments.JOBS,
    *flowers.JOBS,
    *model_tables.JOBS,
    *csv_exchange.JOBS,
    *database_queries.JOBS,
)

# Maps each streaming job to its input table.
STREAMING_JOBS = {
    keep_latest_predictions: PREDICTIONS,
    enrich_predictions: PREDICTIONS,
    flag_error_outliers: PREDICTIONS,
    track_home_age_test: PREDICTIONS,
    keep_column_profile: PROPERTIES,
    segment_arrivals: CUSTOMERS,
    adapt_centres: CUSTOMERS,
}

OPTION_HELP = {
    "source": "folder of <table>.parquet or <table>.csv entries, or a JDBC URL",
    "output": "folder for the tables that the job stores",
    "cache": "folder of the cache; once it is complete the source is no longer read",
    "seed": "seed of the random choices",
    "fence_factor": "interquartile ranges between a quartile and its fence",
    "column_share": "share of a column that must be filled",
    "row_share": "share of a row that must be filled",
    "trim_fraction": "share of the rows to cut from each tail",
    "summary": "also store the profile of the table",
    "k": "number of clusters",
    "n": "number of rows",
    "days": "number of days up to the last recorded one",
    "runs": "number of fits to compare",
    "files": "CSV files to read in place of the source's table of raw lines",
    "delivery": "folder that holds the table of new predictions",
    "batch": "name under which the delivery is merged once",
    "centres": "stored table of segment centres to use in place of the built-in ones",
    "decay": "weight that earlier customers keep at each batch",
    "sql": "query for the database to run",
    "split_on": "number or date columns of the result, separated by commas, along which the readers share it",
    "file": "CSV file of the cache; once it is there the source is no longer read",
    "rebuild_roll": "store the roll by parcel anew, after the source's has changed",
    "every": "keep running with a batch at this interval, such as '5 minutes'",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="prepwright", description="Run one of the library's jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in BATCH_JOBS:
        subparser = _add_job_parser(subparsers, job)
        subparser.add_argument("source", help=OPTION_HELP["source"])
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the whole result here, under the job's name",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="N",
            help="rows of the result to print",
        )
    for job in STREAMING_JOBS:
        subparser = _add_job_parser(subparsers, job)
        subparser.add_argument(
            "arrivals", help="folder in which Parquet files of new rows land"
        )
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="most files to take in one batch",
        )
    return parser


def _add_job_parser(
    subparsers: Any, job: Callable[..., Any]
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        _to_kebab_case(job.__name__),
        help=description.splitlines()[0],
        description=description,
    )
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON file with user, password and so on",
    )
    subparser.add_argument(
        "--readers",
        type=int,
        default=Database.readers,
        metavar="N",
        help="database connections",
    )
    subparser.add_argument(
        "--split-column",
        action="append",
        default=[],
        metavar="TABLE=COLUMNS",
        help="how the readers share a table",
    )
    for option in _get_job_options(job):
        flag = f"--{_to_kebab_case(option.name)}"
        help_text = OPTION_HELP[option.name]
        if isinstance(option.default, bool):
            subparser.add_argument(
                flag,
                action=argparse.BooleanOptionalAction,
                default=option.default,
                help=help_text,
            )
        elif isinstance(option.default, (int, float)):
            help_text += " (default: %(default)s)"
            subparser.add_argument(
                flag, type=type(option.default), default=option.default, help=help_text
            )
        else:
            is_required = option.default is option.empty or option.name in (
                "cache",
                "file",
                "output",
            )
            subparser.add_argument(flag, required=is_required, help=help_text)
    return subparser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_job_options(job: Callable[..., Any]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _source(args: argparse.Namespace) -> Source:
    if not args.source.startswith("jdbc:"):
        return args.source
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    split_columns = dict(spec.split("=", 1) for spec in args.split_column)
    return Database(args.source, options, args.readers, split_columns=split_columns)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments."""
    job = args.job
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if job in STREAMING_JOBS:
        if "source" in options:
            options["source"] = _source(args)
        stream = read_parquet_stream(
            spark, args.arrivals, STREAMING_JOBS[job], args.files_per_batch
        )
        job(stream, **options).awaitTermination()
        return
    result = job(spark, _source(args), **options)
    if args.save:
        result = store(result, args.save, job.__name__)
    result.orderBy(*quote_identifiers(result.columns)).show(args.show, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    with build_session(f"prepwright {args.job.__name__}") as spark:
        run(spark, args)
