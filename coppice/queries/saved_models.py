"""Jobs that score the labelled table with registered models and evaluate the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.numbers import all_finite
from coppice.operators import evaluation, tree_count
from coppice.operators.scoring import probability_per_class, score
from coppice.queries.inputs import clean_specimens, current_model, specimens
from coppice.runtime import run_folder
from coppice.sources.registry import ModelRegistry
from coppice.sources.sinks import store
from coppice.spec import FEATURE_COLUMNS, SPECIMEN_SPEC


def describe_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved model's serving readiness, inputs and outputs, and whether it is the current model."""
    return ModelRegistry.read(spark, data_dir).describe()


def score_specimens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current model's prediction for each specimen, or null if any feature is not finite."""
    scored = score(
        specimens(spark, data_dir), current_model(spark, data_dir), FEATURE_COLUMNS
    )
    predictions = scored.drop("probabilities").withColumnRenamed(
        "prediction", "predicted_species"
    )
    stored = store(predictions, f"{run_folder(spark, output_dir)}/scored_specimens")
    return stored.select("specimen_id", "class_code", "predicted_species", "confidence")


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's class probabilities for each specimen with finite features."""
    valid_rows = specimens(spark, data_dir).where(all_finite(FEATURE_COLUMNS))
    return probability_per_class(
        valid_rows, current_model(spark, data_dir), SPECIMEN_SPEC.key
    )


def saved_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each complete model on the clean specimens and apply the quality gate."""
    models = ModelRegistry.read(spark, data_dir).complete()
    return evaluation.compute_model_metrics(
        clean_specimens(spark, data_dir), SPECIMEN_SPEC, models
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per species for each complete model."""
    models = ModelRegistry.read(spark, data_dir).complete()
    return evaluation.per_class_report(
        clean_specimens(spark, data_dir), SPECIMEN_SPEC, models
    )


def check_golden_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each complete model on the golden specimens, which must be classified correctly."""
    models = ModelRegistry.read(spark, data_dir).complete()
    return evaluation.check_golden_rows(
        specimens(spark, data_dir).where("golden"), SPECIMEN_SPEC, models
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's confusion matrix, including unexpected labels."""
    valid_rows = specimens(spark, data_dir).where(
        all_finite(FEATURE_COLUMNS) & F.col("species").isNotNull()
    )
    return evaluation.confusion_matrix(
        score(valid_rows, current_model(spark, data_dir)), "species"
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model's confidence with its accuracy across ten confidence bins."""
    return evaluation.compute_calibration(
        score(clean_specimens(spark, data_dir), current_model(spark, data_dir)),
        "species",
    )


def accuracy_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's accuracy using its first N trees, from one tree to the full forest."""
    model = current_model(spark, data_dir)
    return tree_count.accuracy_by_tree_count(
        clean_specimens(spark, data_dir), "species", model
    )
