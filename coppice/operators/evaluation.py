"""Evaluate predictions against labels. Each result is a single aggregation of the scored table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.functions.numbers import is_true
from coppice.operators.forest import Forest
from coppice.operators.quality import is_clean
from coppice.operators.scoring import count_predictions, score, score_with_each
from coppice.runtime import collect_bounded, small_table
from coppice.spec import Gate, TableSpec


def is_correct(label: str) -> Column:
    """Return whether a row's prediction matches its label; never null."""
    return is_true(F.col("prediction") == F.col(label))


def accuracy(scored: DataFrame, label: str, *group_cols: str) -> DataFrame:
    """Compute ``num_rows``, ``correct`` and unweighted ``accuracy``, overall or per group."""
    correct = F.count_if(is_correct(label))
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("num_rows"),
        correct.alias("correct"),
        F.try_divide(correct, F.count("*")).alias("accuracy"),
    )


def count_correct(df: DataFrame, label: str, models: Sequence[Forest]) -> list[int]:
    """Count each model's correct predictions in a single pass."""
    indexed_models = [
        replace(model, model_id=index) for index, model in enumerate(models)
    ]
    matches = count_predictions(df, label, indexed_models).where(is_correct(label))
    correct_by_model = dict(
        collect_bounded(
            matches.groupBy("model_id").sum("num_rows"), len(models), "models"
        )
    )
    return [correct_by_model.get(model.model_id, 0) for model in indexed_models]


def passes_quality_gate(gate: Gate) -> Column:
    """Return whether the ``accuracy`` column meets the quality gate's minimum; never null."""
    return is_true(F.col("accuracy") >= gate.min_accuracy)


def passes_golden_check(label: str, gate: Gate) -> Column:
    """Return whether a prediction is correct and its confidence exceeds the threshold for golden rows."""
    return is_correct(label) & (F.col("confidence") > gate.golden_confidence)


def evaluate_accuracy_by_group(
    df: DataFrame, spec: TableSpec, model: Forest, group: str, gate: Gate = Gate()
) -> DataFrame:
    """Compute each group's row counts and accuracy on clean rows. Supports batch and streaming DataFrames."""
    scored = score(df.withColumn("_clean", is_clean(spec)), model, spec.features)
    num_clean = F.count_if("_clean")
    num_correct = F.count_if(F.col("_clean") & is_correct(spec.label))
    metrics = scored.groupBy(group).agg(
        F.count("*").alias("rows_seen"),
        num_clean.alias("clean_rows"),
        num_correct.alias("correct"),
        F.try_divide(num_correct, num_clean).alias("accuracy"),
    )
    return metrics.withColumn("passed", passes_quality_gate(gate))


def confusion_matrix(scored: DataFrame, label: str) -> DataFrame:
    """Return one row per observed (label, prediction) pair, with its share of that label's rows."""
    pairs = scored.groupBy(label, F.col("prediction").alias(f"predicted_{label}")).agg(
        F.count("*").alias("num_rows"), F.avg("confidence").alias("mean_confidence")
    )
    share = F.col("num_rows") / F.sum("num_rows").over(Window.partitionBy(label))
    return pairs.select(
        label,
        f"predicted_{label}",
        "num_rows",
        share.alias(f"{label}_share"),
        "mean_confidence",
    )


def compute_calibration(
    scored: DataFrame, label: str, num_bands: int = 10
) -> DataFrame:
    """Compute accuracy per confidence band, and cumulative accuracy over that band and all higher bands."""
    band = F.least(F.floor(F.col("confidence") * num_bands), F.lit(num_bands - 1)).cast(
        "int"
    )
    bands = scored.groupBy(band.alias("own_band")).agg(
        F.count("*").alias("_rows"),
        F.count_if(is_correct(label)).alias("_correct"),
        F.avg("confidence").alias("_mean"),
    )
    # Each band contributes to its own cumulative counts and to those of every lower band.
    exploded = bands.withColumn("band", F.explode(F.sequence(F.lit(0), "own_band")))

    def get_band_value(name: str) -> Column:
        return F.max(F.when(F.col("band") == F.col("own_band"), F.col(name)))

    return (
        exploded.groupBy("band")
        .agg(
            get_band_value("_rows").alias("num_rows"),
            get_band_value("_mean").alias("mean_confidence"),
            (get_band_value("_correct") / get_band_value("_rows")).alias("accuracy"),
            F.sum("_rows").alias("rows_from_band"),
            (F.sum("_correct") / F.sum("_rows")).alias("accuracy_from_band"),
        )
        .where(F.col("num_rows").isNotNull())
    )


def _count_by_class(
    df: DataFrame, spec: TableSpec, models: Sequence[Forest]
) -> DataFrame:
    """Compute ``support``, ``predicted_rows`` and ``correct`` per model and class, including all expected classes."""
    pairs = count_predictions(df, spec.label, models, spec.features)
    num_rows = F.col("num_rows")
    zero = F.lit(0).cast("bigint")
    label_row = [
        F.col(spec.label),
        num_rows,
        zero,
        F.when(is_correct(spec.label), num_rows).otherwise(zero),
    ]
    prediction_row = [F.col("prediction"), zero, num_rows, zero]
    count_cols = ["support", "predicted_rows", "correct"]
    observed = pairs.select(
        "model_id",
        F.stack(F.lit(2), *label_row, *prediction_row).alias(spec.label, *count_cols),
    )
    expected = [
        (model.model_id, name, 0, 0, 0) for model in models for name in spec.classes
    ]
    return (
        observed.union(small_table(df.sparkSession, expected, observed.schema))
        .groupBy("model_id", spec.label)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )


def per_class_report(
    df: DataFrame, spec: TableSpec, models: Sequence[Forest]
) -> DataFrame:
    """Compute precision, recall and F1 per model and expected class; 0 where undefined."""
    correct = F.col("correct")
    support = F.col("support")
    predicted = F.col("predicted_rows")
    scores = {
        "precision_score": F.try_divide(correct, predicted),
        "recall_score": F.try_divide(correct, support),
        "f1_score": F.try_divide(2 * correct, support + predicted),
    }
    class_counts = _count_by_class(df, spec, models).where(
        F.col(spec.label).isin(*spec.classes)
    )
    return class_counts.withColumns(
        {name: F.zeroifnull(value) for name, value in scores.items()}
    )


def compute_model_metrics(
    df: DataFrame, spec: TableSpec, models: Sequence[Forest], gate: Gate = Gate()
) -> DataFrame:
    """Compute each model's sample, feature and class counts, accuracy and quality gate result."""
    feature_counts = [
        F.lit(value)
        for model in models
        for value in (model.model_id, len(model.features))
    ]
    class_counts = _count_by_class(df, spec, models)
    totals = class_counts.groupBy("model_id").agg(
        F.sum("support").alias("num_samples"),
        F.create_map(*feature_counts)
        .cast("map<bigint,int>")[F.col("model_id")]
        .alias("num_features"),
        F.count_if(F.col("support") > 0).cast("int").alias("num_classes"),
        F.sum("correct").alias("correct"),
        F.try_divide(F.sum("correct"), F.sum("support")).alias("accuracy"),
    )
    return totals.withColumn("passed", passes_quality_gate(gate))


def check_golden_rows(
    golden: DataFrame, spec: TableSpec, models: Sequence[Forest], gate: Gate = Gate()
) -> DataFrame:
    """Score each golden row with each model and flag whether the prediction is correct and confident enough."""
    return score_with_each(golden, models, spec.features).select(
        "model_id",
        *spec.key,
        F.col("prediction").alias(f"predicted_{spec.label}"),
        "confidence",
        passes_golden_check(spec.label, gate).alias("passed"),
    )
