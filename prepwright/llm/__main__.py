"""``python -m prepwright.llm JOB SOURCE OUTPUT`` runs one corpus job and stores its result."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from prepwright.llm.jobs import JOBS
from prepwright.session import build_session
from prepwright.sources.stored import store


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="prepwright.llm", description="Run one of the corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=description, description=description
        )
        subparser.add_argument("source", help="folder of <table>.parquet entries")
        subparser.add_argument(
            "output", help="folder in which the result is stored, under the job's name"
        )
        subparser.set_defaults(job=job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    store(args.job(spark, args.source), args.output, args.job.__name__).show(
        truncate=40
    )


if __name__ == "__main__":
    parsed = build_parser().parse_args()
    with build_session(f"prepwright {parsed.job.__name__}") as session:
        run(session, parsed)
