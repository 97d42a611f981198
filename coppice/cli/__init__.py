"""Command-line interface."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from coppice.cli.arguments import build_parser
from coppice.operators.scoring import NoModelError
from coppice.queries.catalog import jobs
from coppice.session import build_session

PASSED, CHECK_FAILED, UNUSABLE_INPUT = 0, 1, 2


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code, creating a Spark session if none is given."""
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:28}{job.__doc__.splitlines()[0]}")
        return PASSED
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("coppice").setLevel(logging.INFO)
    spark = spark or build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        return PASSED if args.handler(spark, args) else CHECK_FAILED
    except (FileExistsError, FileNotFoundError, NoModelError, ValueError) as error:
        print(f"coppice {args.command}: {error}", file=sys.stderr)
        return UNUSABLE_INPUT
