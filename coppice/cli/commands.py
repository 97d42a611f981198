"""CLI command handlers. Each returns whether its checks passed, and its docstring is used as the help text."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.operators import scoring
from coppice.operators.labels import with_numeric_features
from coppice.operators.profile import class_distribution, profile_table
from coppice.operators.quality import all_passed
from coppice.plans import intake, serving, training
from coppice.plans import release as releasing
from coppice.plans.change_report import read_change_reports
from coppice.queries.catalog import jobs
from coppice.runtime import checkpoint, run_folder
from coppice.sources.csv_files import read_deliveries
from coppice.sources.model_store import has_model, load_model
from coppice.sources.sinks import store
from coppice.sources.tables import read_first_existing, stream_table
from coppice.spec import ForestSettings, Gate, SplitSettings, TableSpec
from coppice.streaming.common import Schedule
from coppice.streaming.requests import start_service

_PREVIEW_ROWS = 50


def _build_table_spec(args: Namespace) -> TableSpec:
    classes = tuple(args.classes) if args.classes else None
    if classes and all(name.removeprefix("-").isdecimal() for name in classes):
        classes = tuple(map(int, classes))
    return TableSpec(
        tuple(args.features), args.label, tuple(args.key), classes, args.minimum
    )


def _build_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(
        args.trees, args.depth, args.bins, args.seed, args.max_training_rows or None
    )


def _build_evaluation_settings(
    args: Namespace,
) -> tuple[SplitSettings, ForestSettings, Gate]:
    return (
        SplitSettings(args.test_share, args.seed),
        _build_forest_settings(args),
        Gate(args.min_accuracy),
    )


def _build_schedule(args: Namespace) -> Schedule | None:
    return (
        Schedule(args.interval, args.max_lateness)
        if args.stream or args.interval or args.max_lateness
        else None
    )


def _load_training_data(
    spark: SparkSession, args: Namespace, output_dir: str | None = None
) -> DataFrame:
    return intake.open_training_table(
        spark, args.table, _build_table_spec(args), output_dir
    )


def _show_and_check_result(result_df: DataFrame) -> bool:
    """Preview a result and return whether all its checks passed, or True if it has no ``passed`` column."""
    result_df.show(_PREVIEW_ROWS, truncate=80)
    return "passed" not in result_df.columns or all_passed(result_df)


def validate(spark: SparkSession, args: Namespace) -> bool:
    """Run data quality checks on a labelled table."""
    return _show_and_check_result(
        checkpoint(
            intake.validate_source(
                spark, args.table, _build_table_spec(args), args.rows
            )
        )
    )


def gather(spark: SparkSession, args: Namespace) -> bool:
    """Ingest a folder of small CSV files into a training table, quarantining invalid data."""
    spec = _build_table_spec(args)
    ingested_df = intake.load_deliveries(
        read_deliveries(spark, args.folder), spec, args.output
    )
    intake.quarantine_invalid_rows(ingested_df, spec, args.output)
    return _show_and_check_result(
        profile_table(
            intake.store_training_table(ingested_df, spec, args.output), spec.label
        )
    )


def profile(spark: SparkSession, args: Namespace) -> bool:
    """Show a labelled table's shape and class distribution."""
    df = read_first_existing(spark, args.table)
    return _show_and_check_result(
        profile_table(df, args.label)
    ) and _show_and_check_result(class_distribution(df, args.label).sort("size_rank"))


def evaluate(spark: SparkSession, args: Namespace) -> bool:
    """Measure hold-out accuracy on the valid rows, write metrics.csv and apply the quality gate."""
    training_df = _load_training_data(spark, args, args.output)
    return _show_and_check_result(
        releasing.evaluate_and_gate(
            training_df,
            _build_table_spec(args),
            args.output,
            *_build_evaluation_settings(args),
        )
    )


def train(spark: SparkSession, args: Namespace) -> bool:
    """Train a random forest on all valid rows and save the model."""
    model = training.train_and_save(
        _load_training_data(spark, args),
        _build_table_spec(args),
        args.model,
        _build_forest_settings(args),
    )
    return _show_and_check_result(scoring.describe_model(spark, model))


def release(spark: SparkSession, args: Namespace) -> bool:
    """Save a new model only if the table passes validation and the model passes the quality gate."""
    outcome = releasing.release(
        read_first_existing(spark, args.table),
        _build_table_spec(args),
        args.model,
        args.output,
        *_build_evaluation_settings(args),
    )
    for name, value in outcome._asdict().items():
        print(
            f"{name:14}{value:.4f}" if isinstance(value, float) else f"{name:14}{value}"
        )
    return outcome.released


def health(spark: SparkSession, args: Namespace) -> bool:
    """Check whether a model can be served, and show its features and classes."""
    model = load_model(spark, args.model) if has_model(spark, args.model) else None
    return (
        _show_and_check_result(scoring.describe_model(spark, model))
        and model is not None
    )


def score(spark: SparkSession, args: Namespace) -> bool:
    """Add a saved model's predictions to a table."""
    model = load_model(spark, args.model)
    scored_df = scoring.score(
        with_numeric_features(read_first_existing(spark, args.table), model.features),
        model,
    )
    return _show_and_check_result(store(scored_df, f"{args.output}/scored"))


def predict(spark: SparkSession, args: Namespace) -> bool:
    """Score JSON Lines files with one record, or one array of records, per line."""
    payloads_df = (
        spark.read.text(args.lines).toDF("payload").where(F.trim("payload") != "")
    )
    predictions_df = serving.score_payloads(
        payloads_df, load_model(spark, args.model), args.label
    )
    return _show_and_check_result(store(predictions_df, f"{args.output}/predictions"))


def serve(spark: SparkSession, args: Namespace) -> bool:
    """Serve captured requests in batch or streaming mode, training a model first if none exists."""
    spec = _build_table_spec(args)
    if not args.table and not has_model(spark, args.model):
        raise scoring.NoModelError(
            f"{args.model} holds no whole model, and there is no --table to train one on"
        )
    model = training.load_or_train(
        spark,
        args.model,
        lambda: _load_training_data(spark, args),
        spec,
        _build_forest_settings(args),
    ).model
    if schedule := _build_schedule(args):
        requests_df = stream_table(spark, args.calls, "score_requests")
        start_service(
            requests_df, model, spec, args.output, schedule
        ).awaitTermination()
        return True
    responses_df = serving.serve(
        spark.read.parquet(args.calls), model, spec, args.output
    )
    return _show_and_check_result(responses_df.groupBy("endpoint", "outcome").count())


def run(spark: SparkSession, args: Namespace) -> bool:
    """Run a built-in job on a data folder and write its result."""
    job = jobs()[args.job]
    output_dir = run_folder(spark, args.output)
    available_kwargs = {"output_dir": output_dir, "schedule": _build_schedule(args)}
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    print(f"writing to {output_dir}")
    return _show_and_check_result(
        store(job(spark, args.data, **job_kwargs), f"{output_dir}/results/{args.job}")
    )


def report(spark: SparkSession, args: Namespace) -> bool:
    """Print the Markdown report written by the change_reports job for a training run."""
    report_row = (
        read_change_reports(spark, args.output)
        .where(F.col("run_id") == args.run_id)
        .first()
    )
    print(
        report_row.report if report_row else f"there is no report on run {args.run_id}"
    )
    return bool(report_row and report_row.data_passed and report_row.gate_passed)
