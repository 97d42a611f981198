"""Parsing and evaluation of metrics files from past training runs, stored one per row in ``file_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.csv_text import null_if_missing
from coppice.functions.numbers import all_of, is_true, parse_number, truncates_to
from coppice.operators.deliveries import parse_files
from coppice.operators.evaluation import passes_quality_gate
from coppice.operators.ordering import as_of_join
from coppice.runtime import checkpoint, with_fields
from coppice.spec import METRIC_HEADER, METRIC_NAMES, Gate, TableSpec

GATE_FLAGS = (
    "file_ok",
    "range_ok",
    "threshold_ok",
    "samples_ok",
    "features_ok",
    "classes_ok",
)


def _file_ok() -> Column:
    return is_true(F.col("header") == F.lit(list(METRIC_HEADER)))


def metric_rows(runs_df: DataFrame) -> DataFrame:
    """``(run_id, metric, value)`` from every well-formed file. Of a repeated metric the last row counts."""
    rows_df = (
        parse_files(runs_df)
        .where(_file_ok())
        .select("run_id", F.posexplode("rows").alias("_index", "_cells"))
    )
    return (
        rows_df.withColumn("metric", null_if_missing(F.get("_cells", 0)))
        .where(F.col("metric").isNotNull())
        .groupBy("run_id", "metric")
        .agg(F.max_by(parse_number(F.get("_cells", 1)), "_index").alias("value"))
    )


def with_metrics(runs_df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``file_ok`` and one column per standard metric, without a shuffle."""

    def get_last_value(metric_name: str) -> Column:
        matching_rows = F.filter("rows", lambda cells: F.get(cells, 0) == metric_name)
        return F.when(
            _file_ok(),
            parse_number(F.get(F.try_element_at(matching_rows, F.lit(-1)), 1)),
        ).alias(metric_name)

    metrics = F.struct(_file_ok().alias("file_ok"), *map(get_last_value, METRIC_NAMES))
    return with_fields(parse_files(runs_df), metrics).drop(
        "file_text", "header", "rows", "loads"
    )


def gate_runs(
    metrics_df: DataFrame, datasets_df: DataFrame, spec: TableSpec, gate: Gate = Gate()
) -> DataFrame:
    """Add the ``GATE_FLAGS`` and ``passed`` to the output of :func:`with_metrics`. Checks on null values fail."""
    joined_df = metrics_df.join(
        datasets_df.select("dataset_id", "expected_rows"), "dataset_id", "left"
    )
    flags = {
        "range_ok": is_true(F.col("accuracy").between(0, 1)),
        "threshold_ok": passes_quality_gate(gate),
        "samples_ok": truncates_to(F.col("num_samples"), F.col("expected_rows")),
        "features_ok": truncates_to(F.col("num_features"), F.lit(len(spec.features))),
        "classes_ok": truncates_to(F.col("num_classes"), F.lit(len(spec.classes))),
    }
    return joined_df.withColumns(flags).withColumn(
        "passed", all_of(map(F.col, GATE_FLAGS))
    )


def compare_to_baseline(metrics_df: DataFrame, main_branch: str = "main") -> DataFrame:
    """Compare each non-main-branch run with the latest earlier main-branch run for the same dataset.

    ``metrics_df`` is the output of :func:`with_metrics`. Only runs with a dataset and an accuracy
    in [0, 1] are included.
    """
    on_main = F.col("branch_name").eqNullSafe(main_branch).alias("on_main")
    is_valid = F.col("dataset_id").isNotNull() & F.col("accuracy").between(0, 1)
    valid_df = checkpoint(
        metrics_df.where(is_valid).select(
            "run_id", "dataset_id", "finished_at", "accuracy", on_main
        )
    )
    order_cols = ("finished_at", "run_id")
    joined_df = as_of_join(
        valid_df.where(~F.col("on_main")),
        valid_df.where("on_main"),
        "baseline",
        rows_order=order_cols,
        history_order=order_cols,
        group=["dataset_id"],
        strictly_before=True,
    )
    return joined_df.select(
        "run_id",
        "dataset_id",
        "accuracy",
        F.col("baseline.run_id").alias("baseline_run_id"),
        F.col("baseline.accuracy").alias("baseline_accuracy"),
        (F.col("accuracy") - F.col("baseline.accuracy")).alias("accuracy_change"),
    )
