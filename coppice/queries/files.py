"""Jobs for input CSV files, the datasets that reference them and training run metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import deliveries, run_history
from coppice.plans.change_report import write_change_reports
from coppice.plans.intake import load_deliveries
from coppice.queries.inputs import delivered_files
from coppice.runtime import run_folder
from coppice.sources.tables import read_repartitioned, read_table
from coppice.spec import FLOWER_SPEC


def _parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.parse_files(delivered_files(spark, data_dir))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "metric_files")


def _measured_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_history.with_metrics(_runs(spark, data_dir))


def scan_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all readable CSV files into one typed table and record the unreadable files."""
    return load_deliveries(
        delivered_files(spark, data_dir), FLOWER_SPEC, run_folder(spark, output_dir)
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type and check whether it is valid for a feature or label."""
    return deliveries.infer_types(_parsed_files(spark, data_dir), FLOWER_SPEC)


def profile_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's size, columns, missing columns and number of classes."""
    return deliveries.profile_files(_parsed_files(spark, data_dir), FLOWER_SPEC)


def scan_first_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each dataset to its first existing search path and count the file's rows."""
    datasets = read_table(spark, data_dir, "datasets").select(
        "dataset_id", "search_paths"
    )
    profile_fn = partial(deliveries.profile_files, spec=FLOWER_SPEC)
    resolved = deliveries.describe_sources(
        datasets, delivered_files(spark, data_dir), profile_fn
    ).fillna({"loads": False})
    return resolved.select("dataset_id", "file_path", "path_no", "loads", "num_rows")


def validate_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight data quality checks on each dataset's file, returning one row per dataset and check."""
    datasets = read_table(spark, data_dir, "datasets")
    files = delivered_files(spark, data_dir)
    check_results = deliveries.check_datasets(datasets, files, FLOWER_SPEC)
    return check_results.unpivot(
        "dataset_id", list(deliveries.DATASET_CHECKS), "check_name", "passed"
    )


def read_metric_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the metrics recorded by each training run."""
    return run_history.metric_rows(_runs(spark, data_dir))


def gate_metric_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality gate to each recorded run and report any failed rules."""
    gate_results = run_history.gate_runs(
        _measured_runs(spark, data_dir),
        read_table(spark, data_dir, "datasets"),
        FLOWER_SPEC,
    )
    return gate_results.select("run_id", "accuracy", *run_history.GATE_FLAGS, "passed")


def accuracy_against_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each proposed change's accuracy with the main branch baseline at the time of the run."""
    return run_history.compare_to_baseline(_measured_runs(spark, data_dir))


def change_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Markdown report for each proposed change with data quality checks, metrics and the accuracy delta."""
    datasets = read_table(spark, data_dir, "datasets")
    files = delivered_files(spark, data_dir)
    return write_change_reports(
        _runs(spark, data_dir),
        datasets,
        files,
        FLOWER_SPEC,
        run_folder(spark, output_dir),
    )
