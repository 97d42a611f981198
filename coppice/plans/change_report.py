"""Markdown reports of the data checks and model performance for each proposed change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.numbers import all_of, is_true
from coppice.operators.deliveries import DATASET_CHECKS, check_datasets
from coppice.operators.joins import null_safe_join
from coppice.operators.run_history import compare_to_baseline, gate_runs, with_metrics
from coppice.runtime import checkpoint
from coppice.sources.sinks import store
from coppice.spec import Gate, TableSpec

_CHECK_TITLES = {
    "exists": "The data file exists",
    "shape": "It has the declared rows and columns",
    "columns": "Its columns have the right names and order",
    "no_missing": "No cell is missing",
    "numeric": "The features are numeric",
    "label_text": "The label is text",
    "classes": "The labels are exactly the expected classes",
    "non_negative": "No feature is negative",
}


def _format_status(passed: Column) -> Column:
    return F.when(passed, "pass").otherwise("**FAIL**")


def _format_value(value: Column, pattern: str = "%s") -> Column:
    return F.when(value.isNotNull(), F.format_string(pattern, value)).otherwise("n/a")


def _table_row(*cells: Column | str | int) -> Column:
    return F.concat(
        F.lit("| "),
        F.concat_ws(" | ", *[F.lit(cell).cast("string") for cell in cells]),
        F.lit(" |"),
    )


def _render_markdown(spec: TableSpec, gate: Gate, main_branch: str) -> Column:
    def format_count(name: str) -> Column:
        return _format_value(F.col(name).try_cast("bigint"))

    accuracy_ok = F.col("range_ok") & F.col("threshold_ok")
    comparison = F.format_string(
        "Accuracy changes by %+.4f against run %d on %s, which reached %.4f.",
        "accuracy_change",
        "baseline_run_id",
        F.lit(main_branch),
        "baseline_accuracy",
    )
    lines = [
        F.format_string(
            "# Run %d on branch %s", "run_id", _format_value(F.col("branch_name"))
        ),
        "",
        F.when(
            F.col("data_passed") & F.col("gate_passed"), "All checks passed."
        ).otherwise("**Some checks failed.**"),
        "",
        F.format_string(
            "## Data checks on dataset %s", _format_value(F.col("dataset_id"))
        ),
        "",
        "| Check | Result |\n| --- | --- |",
        *[
            _table_row(_CHECK_TITLES[name], _format_status(F.col(name)))
            for name in DATASET_CHECKS
        ],
        "",
        "## Model performance",
        "",
        "| Metric | Value | Required | Result |\n| --- | --- | --- | --- |",
        _table_row(
            "Metrics file",
            F.when(F.col("file_ok"), "readable").otherwise("unusable"),
            "readable",
            _format_status(F.col("file_ok")),
        ),
        _table_row(
            "Accuracy",
            _format_value(F.col("accuracy"), "%.4f"),
            f"{gate.min_accuracy} to 1",
            _format_status(accuracy_ok),
        ),
        _table_row(
            "Samples",
            format_count("num_samples"),
            format_count("expected_rows"),
            _format_status(F.col("samples_ok")),
        ),
        _table_row(
            "Features",
            format_count("num_features"),
            len(spec.features),
            _format_status(F.col("features_ok")),
        ),
        _table_row(
            "Classes",
            format_count("num_classes"),
            len(spec.classes),
            _format_status(F.col("classes_ok")),
        ),
        "",
        F.when(F.col("baseline_run_id").isNotNull(), comparison).otherwise(
            f"{main_branch} has no comparable run."
        ),
        "",
    ]
    return F.concat_ws("\n", *map(F.lit, lines))


def build_change_report_data(
    runs_df: DataFrame,
    datasets_df: DataFrame,
    files_df: DataFrame,
    spec: TableSpec,
    gate: Gate = Gate(),
    main_branch: str = "main",
) -> DataFrame:
    """Return each run not on the main branch with its quality gate results, baseline comparison and data checks."""
    metrics_df = checkpoint(with_metrics(runs_df))
    branch_runs_df = metrics_df.where(~F.col("branch_name").eqNullSafe(main_branch))
    gated_df = gate_runs(branch_runs_df, datasets_df, spec, gate).withColumnRenamed(
        "passed", "gate_passed"
    )
    comparison_df = gated_df.join(
        compare_to_baseline(metrics_df, main_branch).drop("dataset_id", "accuracy"),
        "run_id",
        "left",
    )
    used_datasets_df = datasets_df.join(
        branch_runs_df.select("dataset_id").distinct(), "dataset_id", "left_semi"
    )
    checked_df = null_safe_join(
        comparison_df,
        check_datasets(used_datasets_df, files_df, spec),
        ["dataset_id"],
        "left",
    )
    return checked_df.withColumn(
        "data_passed", is_true(all_of(map(F.col, DATASET_CHECKS)))
    )


def write_change_reports(
    runs_df: DataFrame,
    datasets_df: DataFrame,
    files_df: DataFrame,
    spec: TableSpec,
    output_dir: str,
    gate: Gate = Gate(),
    main_branch: str = "main",
) -> DataFrame:
    """Write a report for each run not on the main branch to the ``reports`` table, and return that table."""
    report_data_df = build_change_report_data(
        runs_df, datasets_df, files_df, spec, gate, main_branch
    )
    reports_df = report_data_df.select(
        "run_id",
        "dataset_id",
        "branch_name",
        "data_passed",
        "gate_passed",
        _render_markdown(spec, gate, main_branch).alias("report"),
    )
    return store(reports_df, f"{output_dir}/reports")


def read_change_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the reports that :func:`write_change_reports` wrote to ``output_dir``."""
    return spark.read.parquet(f"{output_dir}/reports")
