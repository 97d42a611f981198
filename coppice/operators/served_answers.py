"""Quality and drift checks on served predictions, based on the service's logged ``prediction`` events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.numbers import all_finite, is_true
from coppice.operators.forest import Forest
from coppice.operators.scoring import score
from coppice.spec import Gate, TableSpec


def validate_predictions(predictions: DataFrame, spec: TableSpec) -> DataFrame:
    """Count each replica's predictions that lack a known class or a confidence between 0 and 1."""
    unknown_class_count = F.count_if(~is_true(F.col(spec.label).isin(*spec.classes)))
    invalid_confidence_count = F.count_if(~is_true(F.col("confidence").between(0, 1)))
    return predictions.groupBy("pod").agg(
        F.count("*").alias("predictions"),
        unknown_class_count.alias(f"unknown_{spec.label}"),
        invalid_confidence_count.alias("bad_confidence"),
        (unknown_class_count + invalid_confidence_count == 0).alias("passed"),
    )


def find_inconsistent_predictions(predictions: DataFrame, spec: TableSpec) -> DataFrame:
    """Return inputs with multiple predicted classes, with the most frequent class and the count of other predictions.

    Predictions are counted per class and per replica in one pass, so frequent inputs are aggregated early.
    """
    label = F.col(spec.label)
    feature_cols = list(spec.features)
    counts = (
        predictions.dropna(subset=list(spec.columns))
        .groupingSets(
            [[*feature_cols, spec.label], [*feature_cols, "pod"]],
            *feature_cols,
            spec.label,
            "pod",
        )
        .agg(F.count("*").alias("_answers"))
    )
    class_count = F.when(label.isNotNull(), F.col("_answers"))
    return (
        counts.groupBy(*feature_cols)
        .agg(
            F.sum(class_count).alias("predictions"),
            F.count("pod").alias("pods"),
            F.count(label).cast("int").alias(f"num_{spec.label}"),
            F.min_by(
                label, F.when(label.isNotNull(), F.struct(-class_count, label))
            ).alias(f"usual_{spec.label}"),
            (F.sum(class_count) - F.max(class_count)).alias("other_answers"),
        )
        .where(F.col(f"num_{spec.label}") > 1)
    )


def find_changed_predictions(
    predictions: DataFrame, spec: TableSpec, model: Forest
) -> DataFrame:
    """Rescore logged predictions with ``model`` and return those whose class changes."""
    logged = predictions.where(all_finite(spec.features)).withColumnRenamed(
        "confidence", "logged_confidence"
    )
    return (
        score(logged, model, spec.features)
        .where(~F.col(spec.label).eqNullSafe(F.col("prediction")))
        .select(
            "first_line_id",
            "pod",
            "event_time",
            F.col(spec.label).alias(f"logged_{spec.label}"),
            "logged_confidence",
            F.col("prediction").alias(f"new_{spec.label}"),
            F.col("confidence").alias("new_confidence"),
        )
    )


def input_drift(
    predictions: DataFrame, train_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Measure drift from the training data per day and feature: standardized mean shift and out-of-range counts."""
    baseline_aggs = [
        F.array(F.avg(name), F.stddev_samp(name), F.min(name), F.max(name))
        for name in spec.features
    ]
    drift_aggs = []
    for name, baseline in zip(
        spec.features, train_df.agg(*baseline_aggs).first(), strict=True
    ):
        mean, stddev, min_value, max_value = (
            F.lit(value).cast("double") for value in baseline
        )
        drift_aggs.append(
            F.struct(
                F.lit(name).alias("measure_name"),
                F.count("*").alias("num_inputs"),
                F.avg(name).alias("mean_value"),
                F.try_divide(F.avg(name) - mean, stddev).alias("mean_shift"),
                F.count_if(F.col(name) < min_value).alias("below_range"),
                F.count_if(F.col(name) > max_value).alias("above_range"),
            )
        )
    return (
        predictions.where(all_finite(spec.features))
        .groupBy(F.col("event_time").cast("date").alias("event_day"))
        .agg(F.array(*drift_aggs).alias("results"))
        .select("event_day", F.inline("results"))
    )


def daily_class_distribution(
    predictions: DataFrame, spec: TableSpec, gate: Gate = Gate()
) -> DataFrame:
    """Count predictions per day and predicted class, and summarize the confidences that are between 0 and 1."""
    valid_confidence = F.when(F.col("confidence").between(0, 1), F.col("confidence"))
    return predictions.groupBy(
        F.col("event_time").cast("date").alias("event_day"), spec.label
    ).agg(
        F.count("*").alias("predictions"),
        F.avg(valid_confidence).alias("mean_confidence"),
        F.count_if(valid_confidence > gate.golden_confidence).alias("confident"),
    )
