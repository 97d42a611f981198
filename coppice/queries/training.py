"""Queries for training, evaluating, tuning and releasing random forest models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.numbers import is_finite
from coppice.operators.evaluation import accuracy, count_correct
from coppice.operators.fitting import fit_forest
from coppice.operators.forest import Forest
from coppice.operators.gini_tree import grow_tree
from coppice.operators.labels import class_code
from coppice.operators.scoring import HEALTH_COLUMNS, model_health, score
from coppice.plans import experiments, per_group, release, training
from coppice.queries.inputs import (
    clean_specimens,
    delivered_files,
    specimens,
    load_or_train_model,
)
from coppice.runtime import concurrently, checkpoint, run_folder, small_table
from coppice.sources.model_store import load_model, save_dictionary
from coppice.sources.registry import ModelRegistry
from coppice.sources.tables import read_table
from coppice.spec import FLOWER_SPEC, SPECIMEN_SPEC, ForestSettings, TableSpec

LETTERS = "aeho"
DOCUMENTS = TableSpec(
    features=tuple(f"share_of_{letter}" for letter in LETTERS),
    label="lang",
    key=("doc_id",),
)
EMBEDDINGS = TableSpec(
    features=tuple(f"x{index}" for index in range(64)), label="label", key=("vec_id",)
)

# A forest needs more bins than the default to separate nearly all of its training rows.
FULL_FOREST = ForestSettings(max_bins=256)


def train_and_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a forest on 70% of the clean delivered rows, evaluate it on the rest and write ``metrics.csv``."""
    files_df = delivered_files(spark, data_dir)
    rows_read, result = training.evaluate_deliveries(
        files_df, FLOWER_SPEC, run_folder(spark, output_dir)
    )
    holdout_accuracy, *counts = result.metrics
    return small_table(
        spark,
        [
            (
                rows_read,
                *counts,
                result.run.split.test_rows,
                result.correct,
                holdout_accuracy,
            )
        ],
        "rows_read bigint, num_samples bigint, num_features int, num_classes int, "
        "test_rows bigint, correct bigint, accuracy double",
    )


def train_and_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the serving model on the dataset files, then reload it and report results per species."""
    output_dir = run_folder(spark, output_dir)
    datasets_df = read_table(spark, data_dir, "datasets")
    files_df = delivered_files(spark, data_dir)
    training_df = training.train_on_datasets(
        datasets_df, files_df, FLOWER_SPEC, f"{output_dir}/model", output_dir
    )
    model = load_model(spark, f"{output_dir}/model")
    return accuracy(score(training_df, model), "species", "species").select(
        "species",
        class_code(model.classes, "species").alias("class_code"),
        F.col("num_rows").alias("training_rows"),
        "correct",
        F.lit(len(model.trees)).alias("num_trees"),
    )


def load_or_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate startup with an empty, a populated and a partially written model directory, and report on each."""
    run_dir = run_folder(spark)
    save_dictionary(
        spark,
        Forest(SPECIMEN_SPEC.features, SPECIMEN_SPEC.classes, trees=()),
        f"{run_dir}/interrupted",
    )
    kinds_by_dir = {"model": ["cold", "warm"], "interrupted": ["partial"]}

    def run_startups(dir_name: str) -> dict[str, training.Startup]:
        return {
            kind: load_or_train_model(spark, data_dir, f"{run_dir}/{dir_name}")
            for kind in kinds_by_dir[dir_name]
        }

    startups = {
        kind: run
        for runs in concurrently(spark, run_startups, kinds_by_dir)
        for kind, run in runs.items()
    }
    df = clean_specimens(spark, data_dir)
    num_rows = df.count()
    correct_counts = count_correct(
        df, "species", [run.model for run in startups.values()]
    )
    reports = [
        (kind, run.action, *model_health(run.model), num_rows, num_correct)
        for (kind, run), num_correct in zip(
            startups.items(), correct_counts, strict=True
        )
    ]
    schema = f"start_kind string, start_action string, {HEALTH_COLUMNS}, scored_rows bigint, correct bigint"
    return small_table(spark, reports, schema)


def evaluate_and_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate a forest on the clean specimens and check its metrics file against the quality gate."""
    return release.evaluate_and_gate(
        clean_specimens(spark, data_dir), SPECIMEN_SPEC, run_folder(spark, output_dir)
    )


def gated_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attempt to release a model trained on the clean specimens, then one trained on the raw specimens."""
    output_dir = run_folder(spark, output_dir)
    candidates = {
        "clean": clean_specimens(spark, data_dir),
        "raw": specimens(spark, data_dir),
    }
    return small_table(
        spark,
        [
            (
                name,
                *release.release(df, SPECIMEN_SPEC, f"{output_dir}/model", output_dir),
            )
            for name, df in candidates.items()
        ],
        "candidate string, num_samples bigint, data_passed boolean, "
        "accuracy double, released boolean, serving_rows bigint",
    )


def publish_full_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a fully grown forest on the clean specimens, publish it to the registry and return its stored trees."""
    fitted_forest = fit_forest(
        clean_specimens(spark, data_dir), SPECIMEN_SPEC, FULL_FOREST
    )
    registry = release.publish(
        fitted_forest,
        ModelRegistry.read(spark, data_dir),
        run_folder(spark, output_dir),
    )
    model = registry.current()
    trees_df = registry.trees.where(F.col("model_id") == model.model_id)
    tree_no = (F.col("tree_id") - trees_df.agg(F.min("tree_id")).first()[0]).cast("int")
    return trees_df.select(
        tree_no.alias("tree_no"),
        "model_id",
        F.lit(list(model.classes)).alias("classes"),
        F.lit(fitted_forest.training_rows).cast("bigint").alias("training_rows"),
        F.lit([tree.depth for tree in model.trees])[tree_no].alias("depth"),
        "nodes",
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class probabilities for each holdout specimen, using a forest trained without the holdout set."""
    scored_df = training.fit_with_holdout(
        clean_specimens(spark, data_dir), SPECIMEN_SPEC
    ).predictions()
    prediction_col = F.col("prediction").alias("predicted_species")
    return scored_df.select(
        "specimen_id",
        "species",
        "is_test",
        prediction_col,
        "confidence",
        "probabilities",
    )


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for the clean specimens using stratified 3-fold cross-validation."""
    scored_df = experiments.cross_validate(
        clean_specimens(spark, data_dir), SPECIMEN_SPEC
    )
    return scored_df.select(
        "specimen_id",
        "species",
        "fold_no",
        F.col("prediction").alias("predicted_species"),
        "confidence",
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure accuracy after training on 1/8, 1/4, 1/2 and all of the training set."""
    curve_df = experiments.learning_curve(
        clean_specimens(spark, data_dir), SPECIMEN_SPEC
    )
    return curve_df.withColumnRenamed("sample_no", "round_no")


def tune_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search tree count and depth on one split, and save the smallest forest that passes the quality gate."""
    model_dir = f"{run_folder(spark, output_dir)}/model"
    df = clean_specimens(spark, data_dir)
    return experiments.smallest_passing_forest(
        df, SPECIMEN_SPEC, model_dir, tree_counts=(10, 100), depths=(1, 4, 10)
    )


def train_per_site(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one forest per site, each with its own metrics file and quality gate result."""
    metrics_dir = f"{run_folder(spark, output_dir)}/site_metrics"
    return per_group.train_per_group(
        clean_specimens(spark, data_dir), SPECIMEN_SPEC, "site", metrics_dir
    )


def measure_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in a forest trained on all clean specimens."""
    return experiments.feature_importance(
        clean_specimens(spark, data_dir), SPECIMEN_SPEC
    )


def grow_gini_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split rules of an exact four-level decision tree that classifies the species."""
    return grow_tree(clean_specimens(spark, data_dir), SPECIMEN_SPEC)


def train_language_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reuse the training job to predict a document's language from the frequencies of four letters."""
    text_length = F.length("text")
    letter_freqs = [
        F.zeroifnull(
            F.try_divide(
                F.octet_length("text")
                - F.octet_length(F.replace("text", F.lit(letter))),
                text_length,
            )
        ).alias(name)
        for letter, name in zip(LETTERS, DOCUMENTS.features, strict=True)
    ]
    features_df = checkpoint(
        read_table(spark, data_dir, "documents")
        .dropna(subset=["text", "lang"])
        .select("doc_id", *letter_freqs, "lang")
    )
    metrics_path = f"{run_folder(spark, output_dir)}/metrics.csv"
    scored_df = training.train_and_evaluate(
        features_df, DOCUMENTS, metrics_path, allow_rare=True
    ).run.predictions()
    return scored_df.select(
        "doc_id",
        "lang",
        "is_test",
        F.col("prediction").alias("predicted_lang"),
        "confidence",
    )


def train_wide_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save, reload and apply a forest on 64-dimensional embeddings with integer labels."""
    is_valid = (F.size("embedding") == len(EMBEDDINGS.features)) & F.forall(
        "embedding", is_finite
    )
    feature_cols = [
        F.get("embedding", index).alias(name)
        for index, name in enumerate(EMBEDDINGS.features)
    ]
    features_df = (
        read_table(spark, data_dir, "embeddings")
        .where(is_valid)
        .select("vec_id", *feature_cols, "label")
    )
    model_dir = f"{run_folder(spark, output_dir)}/model"
    training.train_and_save(features_df.dropna(subset="label"), EMBEDDINGS, model_dir)
    model = load_model(spark, model_dir)
    prediction_col = F.col("prediction").alias("predicted_label")
    class_code_col = class_code(model.classes, "label").alias("class_code")
    return score(features_df, model).select(
        "vec_id", class_code_col, prediction_col, "confidence", "probabilities"
    )
