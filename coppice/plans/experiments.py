"""Jobs that fit several forests on one table.

The table is prepared once and reused. Each fit is distributed, a few run concurrently, and one
additional pass scores the data with all the forests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.operators.evaluation import count_correct
from coppice.operators.fitting import fit_forest, fit_forests
from coppice.operators.forest import Forest
from coppice.operators.labels import class_sizes, select_features
from coppice.operators.scoring import score_by_model_id
from coppice.operators.split import (
    fold_sizes,
    nested_samples,
    stratified_folds,
    stratified_split,
)
from coppice.runtime import concurrently, checkpoint, small_table
from coppice.sources.model_store import save_model
from coppice.sources.scratch import ScratchFolder
from coppice.spec import ForestSettings, Gate, SplitSettings, TableSpec


def cross_validate(
    table: DataFrame,
    spec: TableSpec,
    num_folds: int = 3,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return every row with its ``fold_no`` and out-of-fold prediction."""
    spark = table.sparkSession
    table = select_features(table, spec)
    class_counts = class_sizes(table, [spec.label])
    fold_counts = fold_sizes(class_counts, num_folds)
    folds_df = checkpoint(stratified_folds(table, spec, fold_counts, forest.seed))

    def fit_excluding_fold(fold_no: int) -> Forest:
        train_sizes = {
            name: size - fold_counts[name][fold_no - 1]
            for name, size in class_counts.items()
        }
        fitted_model = fit_forest(
            folds_df.where(F.col("fold_no") != fold_no), spec, forest, train_sizes
        )
        return replace(fitted_model.export(spark), model_id=fold_no)

    models = concurrently(spark, fit_excluding_fold, range(1, num_folds + 1))
    return score_by_model_id(
        folds_df.withColumn("model_id", F.col("fold_no")), models
    ).drop("model_id")


def learning_curve(
    table: DataFrame,
    spec: TableSpec,
    num_steps: int = 4,
    split: SplitSettings = SplitSettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the holdout accuracy of forests fitted on nested samples that double up to the full training set."""
    spark = table.sparkSession
    data_split = stratified_split(select_features(table, spec), spec, split).pinned()
    sample_sizes = {
        step: -(-data_split.train_rows // 2 ** (num_steps - step))
        for step in range(1, num_steps + 1)
    }
    samples_df = nested_samples(
        data_split.train, spec, list(sample_sizes.values()), split.seed
    )

    def fit_sample(staged_df: DataFrame, step: int) -> Forest:
        return fit_forest(
            staged_df.where(F.col("sample_no") <= step), spec, forest
        ).export(spark)

    # Partition by step so each fit reads only its own rows, and only the label column when counting classes.
    with ScratchFolder(spark) as scratch:
        models = concurrently(
            spark,
            partial(fit_sample, scratch.table(samples_df, "sample_no")),
            sample_sizes,
        )
    correct_counts = count_correct(data_split.test, spec.label, models)
    rows = [
        (
            step,
            sample_sizes[step],
            data_split.test_rows,
            correct,
            correct / data_split.test_rows,
        )
        for step, correct in zip(sample_sizes, correct_counts, strict=True)
    ]
    schema = "sample_no int, train_rows bigint, test_rows bigint, correct bigint, accuracy double"
    return small_table(spark, rows, schema)


def smallest_passing_forest(
    table: DataFrame,
    spec: TableSpec,
    model_dir: str,
    tree_counts: Sequence[int],
    depths: Sequence[int],
    split: SplitSettings = SplitSettings(),
    forest: ForestSettings = ForestSettings(),
    gate: Gate = Gate(),
) -> DataFrame:
    """Grid search tree counts and depths, and save the passing forest with the fewest trees, then the lowest depth."""
    spark = table.sparkSession
    data_split = stratified_split(select_features(table, spec), spec, split).pinned()
    # Start the largest forest first because it takes longest to fit.
    param_grid = sorted(
        ((num_trees, depth) for num_trees in tree_counts for depth in depths),
        reverse=True,
    )
    settings = [
        replace(forest, num_trees=num_trees, max_depth=depth)
        for num_trees, depth in param_grid
    ]
    fitted_models = fit_forests(
        data_split.train, spec, data_split.train_sizes, settings
    )
    models = concurrently(spark, lambda model: model.export(spark), fitted_models)
    results = dict(
        zip(param_grid, count_correct(data_split.test, spec.label, models), strict=True)
    )

    passing = [
        params
        for params, correct in results.items()
        if correct / data_split.test_rows >= gate.min_accuracy
    ]
    best_params = min(passing, default=None)
    if best_params:
        save_model(spark, fitted_models[param_grid.index(best_params)], model_dir)
    rows = [
        (
            *params,
            data_split.test_rows,
            correct,
            correct / data_split.test_rows,
            params in passing,
            params == best_params,
        )
        for params, correct in sorted(results.items())
    ]
    schema = (
        "num_trees int, max_depth int, test_rows bigint, correct bigint, "
        "accuracy double, passed boolean, chosen boolean"
    )
    return small_table(spark, rows, schema)


def feature_importance(
    table: DataFrame, spec: TableSpec, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit on all rows and rank the features by their normalized decrease in Gini impurity."""
    model = fit_forest(table, spec, forest)
    ranked = sorted(model.importances.items(), key=lambda item: -item[1])
    rows = [
        (name, model.training_rows, importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    schema = "measure_name string, training_rows bigint, importance double, importance_rank int"
    return small_table(table.sparkSession, rows, schema)
