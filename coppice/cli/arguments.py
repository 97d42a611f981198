"""Argument parser for the CLI subcommands and their options."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

import coppice
from coppice.cli import commands
from coppice.queries.catalog import jobs
from coppice.spec import FLOWER_SPEC, ForestSettings, Gate, SplitSettings

ArgumentAdder = Callable[[ArgumentParser], None]


def _add_table_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "table", nargs="+", help="CSV or *.parquet paths; the first that exists is read"
    )


def _add_model_args(parser: ArgumentParser) -> None:
    parser.add_argument("--model", required=True, help="the model folder")


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="the folder for results")


def _add_column_args(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("the labelled table").add_argument
    add(
        "--features",
        nargs="+",
        default=FLOWER_SPEC.features,
        help="the numeric input columns",
    )
    add("--label", default=FLOWER_SPEC.label, help="the class column")
    add("--key", nargs="+", default=(), help="columns that identify a row, if any")
    add("--classes", nargs="+", help="the expected labels; any by default")
    add(
        "--minimum", type=float, help="the least allowed feature value; none by default"
    )


def _add_forest_args(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("the forest").add_argument
    add(
        "--trees",
        type=int,
        default=ForestSettings.num_trees,
        help="the number of trees",
    )
    add(
        "--depth",
        type=int,
        default=ForestSettings.max_depth,
        help="the greatest depth of a tree, up to 30",
    )
    add(
        "--bins", type=int, default=ForestSettings.max_bins, help="the bins per feature"
    )
    add(
        "--seed",
        type=int,
        default=ForestSettings.seed,
        help="the seed of the split and the forest",
    )
    add(
        "--max-training-rows",
        type=int,
        default=ForestSettings.max_training_rows,
        help="fit on a stratified sample of this size if there are more rows; 0 fits on all",
    )


def _add_quality_gate_args(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("the gate").add_argument
    add(
        "--test-share",
        type=float,
        default=SplitSettings.test_share,
        help="the share of rows to hold out",
    )
    add(
        "--min-accuracy",
        type=float,
        default=Gate.min_accuracy,
        help="the accuracy that passes",
    )


def _add_schedule_args(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("following a folder as a stream").add_argument
    add(
        "--stream",
        action="store_true",
        help="handle the files that have landed since the last run, then stop",
    )
    add(
        "--interval",
        help="keep running, and look for files this often, as in '10 seconds'",
    )
    add(
        "--max-lateness",
        help="forget rows after this long and ignore later ones, as in '30 days'",
    )


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the subcommand's function as ``handler``."""
    epilog = "The exit status is 0 if all checks passed, 1 if one failed and 2 if the input can't be used."
    parser = ArgumentParser(prog="coppice", description=coppice.__doc__, epilog=epilog)
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or this machine",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, dest="command")

    def add_command(
        name: str, handler: Callable, *argument_adders: ArgumentAdder
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_arguments in argument_adders:
            add_arguments(subparser)
        return subparser

    validate_parser = add_command(
        "validate", commands.validate, _add_table_args, _add_column_args
    )
    validate_parser.add_argument("--rows", type=int, help="the expected row count")
    add_command(
        "intake", commands.gather, _add_column_args, _add_output_args
    ).add_argument("folder", help="the folder of CSV files")
    add_command("profile", commands.profile, _add_table_args, _add_column_args)
    add_command(
        "evaluate",
        commands.evaluate,
        _add_table_args,
        _add_column_args,
        _add_forest_args,
        _add_quality_gate_args,
        _add_output_args,
    )
    add_command(
        "train",
        commands.train,
        _add_table_args,
        _add_column_args,
        _add_forest_args,
        _add_model_args,
    )
    add_command(
        "release",
        commands.release,
        _add_table_args,
        _add_column_args,
        _add_forest_args,
        _add_quality_gate_args,
        _add_model_args,
        _add_output_args,
    )
    add_command("health", commands.health, _add_model_args)
    add_command(
        "score", commands.score, _add_table_args, _add_model_args, _add_output_args
    )

    predict_parser = add_command(
        "predict", commands.predict, _add_model_args, _add_output_args
    )
    predict_parser.add_argument("lines", help="a text file, or a folder of them")
    predict_parser.add_argument(
        "--label",
        default=FLOWER_SPEC.label,
        help="what to call the class in a response",
    )

    serve_parser = add_command(
        "serve",
        commands.serve,
        _add_column_args,
        _add_forest_args,
        _add_model_args,
        _add_output_args,
        _add_schedule_args,
    )
    serve_parser.add_argument("calls", help="Parquet files of captured calls")
    serve_parser.add_argument(
        "--table",
        nargs="+",
        default=(),
        help="where to look for training data if there is no model",
    )

    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    run_parser = add_command("run", commands.run, _add_schedule_args)
    run_parser.add_argument(
        "job",
        choices=jobs(),
        metavar="job",
        help="one of those listed by the command 'jobs'",
    )
    run_parser.add_argument("--data", required=True, help="the data folder")
    run_parser.add_argument(
        "--output",
        help="the folder for results; by default a new one under spark.checkpoint.dir",
    )
    add_command("report", commands.report, _add_output_args).add_argument(
        "run_id", type=int, help="the training run"
    )
    return parser
