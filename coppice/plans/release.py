"""Apply the quality gate to a metrics file and release models that pass it."""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from coppice.operators.fitting import FittedForest, read_trees
from coppice.operators.quality import (
    all_passed,
    expect_finite,
    standard_checks,
    validate,
)
from coppice.plans.training import Evaluation, train_and_evaluate, train_and_save
from coppice.runtime import collect_bounded, small_table
from coppice.sources import files
from coppice.sources.metrics_file import read_metrics
from coppice.sources.model_store import saved_training_rows
from coppice.sources.registry import ModelRegistry
from coppice.sources.scratch import ScratchFolder
from coppice.spec import ForestSettings, Gate, SplitSettings, TableSpec


class Release(NamedTuple):
    """The result of a release attempt, including the training row count of the model being served afterwards."""

    num_samples: int
    data_passed: bool
    accuracy: float | None
    released: bool
    serving_rows: int | None


def gate_metrics_file(
    spark: SparkSession, path: str, expected: dict[str, int], gate: Gate = Gate()
) -> DataFrame:
    """Validate a stored metrics file, returning ``(check_name, observed, passed)`` per check.

    ``expected`` maps count metric names to their expected values. A missing metric fails its checks.
    """
    found = files.exists(spark, path)
    metrics = (found and read_metrics(spark, path)) or {}
    readable = bool(metrics)

    def check_metric(name: str, metric: str, predicate) -> tuple:
        value = metrics.get(metric)
        return name, value, value is not None and predicate(value)

    report = [
        ("file", float(found), found),
        ("header", float(readable), readable),
        check_metric("accuracy_range", "accuracy", lambda value: 0 <= value <= 1),
        check_metric(
            "accuracy_min", "accuracy", lambda value: value >= gate.min_accuracy
        ),
        *[
            check_metric(
                name,
                name,
                lambda value, count=count: math.isfinite(value) and int(value) == count,
            )
            for name, count in expected.items()
        ],
    ]
    return small_table(
        spark, report, "check_name string, observed double, passed boolean"
    )


def _truncate_metrics_file(spark: SparkSession, output_dir: str) -> str:
    """Truncate the metrics file so stale metrics can't be mistaken for this run's, and return its path."""
    path = f"{output_dir}/metrics.csv"
    files.write_text(spark, path, "")
    return path


def _expected_counts(
    spec: TableSpec, num_rows: int, evaluation: Evaluation
) -> dict[str, int]:
    """Return the counts the metrics file must report. If the spec allows any label, use the model's class count."""
    num_classes = len(spec.classes or evaluation.run.model.classes)
    return {
        "num_samples": num_rows,
        "num_features": len(spec.features),
        "num_classes": num_classes,
    }


def evaluate_and_gate(
    df: DataFrame,
    spec: TableSpec,
    output_dir: str,
    split: SplitSettings = SplitSettings(),
    forest: ForestSettings = ForestSettings(),
    gate: Gate = Gate(),
) -> DataFrame:
    """Train and evaluate a forest, then apply the quality gate to the metrics file written by this run."""
    spark = df.sparkSession
    path = _truncate_metrics_file(df.sparkSession, output_dir)
    evaluation = train_and_evaluate(df, spec, path, split, forest)
    return gate_metrics_file(
        spark,
        path,
        _expected_counts(spec, evaluation.run.split.num_rows, evaluation),
        gate,
    )


def _write_data_report(
    candidate_df: DataFrame, spec: TableSpec, path: str
) -> tuple[int, bool]:
    """Validate a table in one scan and write the report. Return the row count and whether all checks passed."""
    checks = standard_checks(spec) + [expect_finite(name) for name in spec.features]
    report = collect_bounded(validate(candidate_df, checks), len(checks), "checks")
    files.write_text(
        candidate_df.sparkSession,
        path,
        "".join(f"{json.dumps(row.asDict())}\n" for row in report),
    )
    return report[0].rows_checked, all(row.passed for row in report)


def release(
    candidate_df: DataFrame,
    spec: TableSpec,
    model_dir: str,
    output_dir: str,
    split: SplitSettings = SplitSettings(),
    forest: ForestSettings = ForestSettings(),
    gate: Gate = Gate(),
) -> Release:
    """Validate the data and evaluate a forest. If both pass, refit on all rows and publish the model.

    The data report and metrics are written to a new numbered directory in ``output_dir``. Any failure leaves
    ``model_dir`` unchanged.
    """
    spark = candidate_df.sparkSession
    attempt_dir = files.next_numbered_path(spark, output_dir, "attempt-")
    num_rows, data_passed = _write_data_report(
        candidate_df, spec, f"{attempt_dir}/data_checks.jsonl"
    )
    accuracy = None
    released = False
    metrics_path = f"{attempt_dir}/metrics.csv"
    if data_passed:
        evaluation = train_and_evaluate(candidate_df, spec, metrics_path, split, forest)
        gate_report_df = gate_metrics_file(
            spark, metrics_path, _expected_counts(spec, num_rows, evaluation), gate
        )
        accuracy = evaluation.metrics.accuracy
        released = all_passed(gate_report_df)
    if released:
        train_and_save(candidate_df, spec, model_dir, forest)
    return Release(
        num_rows, data_passed, accuracy, released, saved_training_rows(spark, model_dir)
    )


def publish(
    model: FittedForest, registry: ModelRegistry, output_dir: str
) -> ModelRegistry:
    """Write the registry to a new numbered directory with ``model`` as its current model, and read it back."""
    spark = registry.models.sparkSession
    registry_dir = files.next_numbered_path(spark, output_dir, "registry-")
    with ScratchFolder(spark) as scratch:
        model.save(spark, model_path := scratch.new_path())
        trees = read_trees(spark, model_path, model.features, model.classes)
        registry.with_model(trees, model.features, model.classes).write(registry_dir)
    return ModelRegistry.read(spark, registry_dir)
