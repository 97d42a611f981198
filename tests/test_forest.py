"""Tests for fitting, scoring, saving and loading random forests."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from coppice.operators.evaluation import accuracy
from coppice.operators.fitting import get_num_bins, fit_forest
from coppice.operators.scoring import NoModelError, describe_model, score
from coppice.plans.training import load_or_train
from coppice.queries import saved_models
from coppice.runtime import TooLargeError, small_table
from coppice.sources import model_store
from coppice.sources.registry import ModelRegistry
from coppice.spec import ForestSettings, TableSpec
from tests.odd_tables import make_edge_case_rows, write_tables
from tests.support import (
    assert_rows,
    get_final_plan,
    snapshot_file_mtimes,
    collect_sorted_tuples,
)

SPEC = TableSpec(("size", "noise"), "label", key=("id",))
SMALL_FOREST_SETTINGS = ForestSettings(num_trees=8, max_depth=5)
CLASSES = ("large", "medium", "small")


def make_step_function_table(spark, num_rows):
    """Build a DataFrame whose label is a step function of one feature."""
    size = F.pmod(F.hash("id"), F.lit(50)) + 1
    label = F.when(size <= 15, "small").when(size <= 35, "medium").otherwise("large")
    return spark.range(num_rows).select(
        "id",
        size.alias("size"),
        (F.hash("id", "id") / 1e9).alias("noise"),
        label.alias("label"),
    )


@pytest.fixture(scope="module")
def table(spark):
    return make_step_function_table(spark, 600)


@pytest.fixture(scope="module")
def noisy(table):
    return table.withColumn(
        "label", F.when(F.col("id") < 120, "small").otherwise(F.col("label"))
    )


@pytest.fixture(scope="module")
def fitted(noisy):
    return fit_forest(noisy, SPEC, SMALL_FOREST_SETTINGS)


@pytest.fixture(scope="module")
def model(spark, fitted):
    return fitted.export(spark)


def test_learns_step_function(spark, table):
    forest = fit_forest(table, SPEC, SMALL_FOREST_SETTINGS)
    assert forest.importances["size"] > 0.99
    assert (
        accuracy(
            score(make_step_function_table(spark, 5_000), forest.export(spark)), "label"
        )
        .first()
        .accuracy
        == 1
    )


def test_scores_match_mllib(table, fitted, model):
    features_df = table.withColumn(
        "_features", array_to_vector(F.array(*SPEC.features))
    )
    [subforest] = fitted.groves
    expected_df = subforest.transform(features_df).select(
        "id", vector_to_array(F.col("probability")), F.col("prediction").cast("int")
    )
    assert_rows(
        score(table, model).select("id", "probabilities", "class_code"),
        expected_df.collect(),
    )


def test_subforests_are_saved_as_one_forest_with_equal_tree_weights(
    spark, noisy, tmp_path
):
    forest = fit_forest(noisy, SPEC, replace(SMALL_FOREST_SETTINGS, num_trees=53))
    tree_counts = [subforest.getNumTrees for subforest in forest.groves]
    assert tree_counts == [25, 25, 3] and math.isclose(
        sum(forest.importances.values()), 1
    )
    features_df = noisy.withColumn(
        "_features", array_to_vector(F.array(*SPEC.features))
    ).orderBy("id")
    probabilities = [
        [
            row.probability.toArray()
            for row in subforest.transform(features_df).collect()
        ]
        for subforest in forest.groves
    ]
    assert not np.allclose(probabilities[0], probabilities[1])
    scores = (
        score(noisy, model_store.save_model(spark, forest, str(tmp_path)))
        .orderBy("id")
        .collect()
    )
    assert np.allclose(
        [row.probabilities for row in scores],
        np.average(probabilities, axis=0, weights=tree_counts),
    )

    (tmp_path / "v000001/forest/grove-3-of-3").rename(tmp_path / "mislaid")
    with pytest.raises(Exception, match="grove-3-of-3"):
        model_store.load_model(spark, str(tmp_path))


def test_fit_is_independent_of_partitioning_and_row_order(spark, noisy, model):
    refitted_model = fit_forest(
        noisy.repartition(3).sortWithinPartitions(F.desc("id")),
        SPEC,
        SMALL_FOREST_SETTINGS,
    ).export(spark)
    assert collect_sorted_tuples(score(noisy, refitted_model)) == collect_sorted_tuples(
        score(noisy, model)
    )


def uniform_column(salt):
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**9)) / 1e9


@pytest.mark.parametrize("num_rows", [100_000, 100_001])
def test_learns_rare_class_in_continuous_feature_tail_regardless_of_row_count(
    spark, num_rows
):
    df = spark.range(num_rows).withColumns(
        {"size": uniform_column(1), "noise": uniform_column(2)}
    )
    df = df.withColumn("label", F.when(F.col("size") > 0.987, "tail").otherwise("bulk"))
    forest = fit_forest(df, SPEC, ForestSettings(num_trees=20))
    assert forest.sampled_rows == num_rows
    assert (
        accuracy(score(df.where("label = 'tail'"), forest.export(spark)), "label")
        .first()
        .accuracy
        > 0.95
    )


@pytest.mark.parametrize(
    ("low", "high", "seed"), [(0.987, 1, 1), (0.995, 1, 2), (0.402, 0.41, 3)]
)
def test_class_narrower_than_default_bin_has_high_holdout_precision_and_recall(
    spark, low, high, seed
):
    df = spark.range(120_000).withColumns(
        {"size": uniform_column(seed), "noise": uniform_column(0)}
    )
    df = df.withColumn(
        "label", F.when(F.col("size").between(low, high), "rare").otherwise("bulk")
    )
    trained_model = fit_forest(
        df.where("id < 40000"), SPEC, ForestSettings(num_trees=10, seed=seed)
    ).export(spark)
    scored_df = score(df.where("id >= 40000"), trained_model)
    for column in ("label", "prediction"):
        assert (
            accuracy(scored_df.where(F.col(column) == "rare"), "label").first().accuracy
            > 0.95
        )


def test_num_bins_increases_only_for_rare_classes():
    assert get_num_bins([50, 50, 0], 64) == get_num_bins([93, 7], 64) == 64
    assert get_num_bins([98, 2], 64) == 800
    assert get_num_bins([10**6, 1], 64) == 2048
    assert get_num_bins([10] * 1000, 64) == 64
    assert get_num_bins([10**6, 1], 5000) == 5000


def test_learns_rule_requiring_depth_above_ten(spark):
    grid_df = spark.range(5 * 40 * 40).selectExpr(
        "id", "id % 40 AS size", "id div 40 % 40 AS noise"
    )
    grid_df = grid_df.withColumn("label", F.pmod(F.hash("size", "noise"), F.lit(4)))
    deep_accuracy, shallow_accuracy = (
        accuracy(
            score(grid_df, fit_forest(grid_df, SPEC, settings).export(spark)), "label"
        )
        .first()
        .accuracy
        for settings in (
            ForestSettings(num_trees=5),
            ForestSettings(num_trees=5, max_depth=10),
        )
    )
    assert deep_accuracy > 0.99 and shallow_accuracy < 0.9


@pytest.mark.parametrize("spec", [SPEC, SPEC.keyed_by()])
def test_max_training_rows_keeps_all_classes_and_saves_row_counts(
    spark, spec, tmp_path
):
    rare_df = spark.range(30_000, 30_020).selectExpr(
        "id", "99 AS size", "0d AS noise", "'rare' AS label"
    )
    training_df = make_step_function_table(spark, 30_000).unionByName(rare_df)
    forest = fit_forest(
        training_df, spec, replace(SMALL_FOREST_SETTINGS, max_training_rows=900)
    )
    saved_model = model_store.save_model(spark, forest, str(tmp_path))
    assert accuracy(score(training_df, saved_model), "label").first().accuracy == 1
    metadata_df = spark.read.parquet(str(tmp_path / "v000001/dictionary"))
    assert collect_sorted_tuples(metadata_df, "training_rows", "sampled_rows") == [
        (30_020, 900)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [(0, 1, 1.0, "a")],
        [(0, 1, 1.0, "a"), (1, 1, 1.0, "a"), (2, 5, 1.0, "b"), (3, 9, 1.0, "c")],
    ],
)
def test_fits_all_rows_of_tiny_tables(spark, rows):
    tiny_df = small_table(spark, rows, "id int, size int, noise double, label string")
    trained_model = fit_forest(
        tiny_df, SPEC, replace(SMALL_FOREST_SETTINGS, num_trees=100)
    ).export(spark)
    assert len(trained_model.trees) == 100
    assert all(
        math.isclose(sum(row.probabilities), 1) and row.prediction == row.label
        for row in score(tiny_df, trained_model).collect()
    )


def test_fit_rejects_empty_table_and_null_features(table):
    with pytest.raises(ValueError, match="no rows"):
        fit_forest(table.limit(0), SPEC)
    with pytest.raises(Exception, match="finite features"):
        fit_forest(table.withColumn("noise", F.when(F.col("id") > 0, 1.0)), SPEC)


def test_scoring_matches_columns_by_name_and_does_not_shuffle(table, model):
    reordered_df = score(table.select("noise", "id", "size"), model)
    assert collect_sorted_tuples(
        reordered_df, "id", "prediction", "confidence"
    ) == collect_sorted_tuples(score(table, model), "id", "prediction", "confidence")
    plan = get_final_plan(reordered_df.where(F.col("confidence") > 0.5))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_non_finite_features_produce_null_scores(spark, model):
    df = small_table(
        spark,
        [(None, 1.0), (math.nan, 1.0), (1.0, -math.inf)],
        "size double, noise double",
    )
    assert (
        collect_sorted_tuples(score(df, model).drop(*SPEC.features))
        == [(None,) * 4] * 3
    )
    assert score(df.limit(0), model).collect() == []


def test_scoring_requires_model_and_feature_columns(spark, table, model):
    with pytest.raises(NoModelError):
        score(table, None)
    with pytest.raises(ValueError, match="lacks the columns"):
        score(table.drop("noise"), model)
    assert collect_sorted_tuples(describe_model(spark, None)) == [
        ("unavailable", False, None, None)
    ]
    assert collect_sorted_tuples(describe_model(spark, model)) == [
        ("healthy", True, list(SPEC.features), list(CLASSES))
    ]


def test_tie_picks_lowest_class_code_and_threshold_value_takes_low_branch(
    spark, odd_data
):
    oldest_model = ModelRegistry.read(spark, odd_data).complete()[-1]
    df = small_table(spark, [(2.5,), (np.nextafter(2.5, 3),)], "petal_length double")
    assert collect_sorted_tuples(
        score(df, oldest_model), "confidence", "prediction"
    ) == [(0.5, "corvella"), (1.0, "corvella")]


def test_registry_raises_for_too_few_or_oversized_models(spark, odd_data, monkeypatch):
    registry = ModelRegistry.read(spark, odd_data)
    assert [model.model_id for model in registry.newest(2)] == [3, 1]
    with pytest.raises(NoModelError):
        registry.newest(3)
    monkeypatch.setattr("coppice.operators.forest.MAX_MODEL_BYTES", 280)
    with pytest.raises(TooLargeError):
        registry.current()


def test_reports_are_empty_and_scoring_fails_without_complete_model(spark, tmp_path):
    data_dir = write_tables(tmp_path, make_edge_case_rows() | {"saved_trees": []})
    for job in (
        saved_models.saved_model_accuracy,
        saved_models.per_class_report,
        saved_models.check_golden_specimens,
    ):
        assert job(spark, data_dir).collect() == []
    assert (
        collect_sorted_tuples(
            saved_models.describe_models(spark, data_dir), "status", "is_current"
        )
        == [("unavailable", False)] * 4
    )
    with pytest.raises(NoModelError):
        saved_models.score_specimens(spark, data_dir)


def test_warm_start_does_not_read_training_data_or_write_files(
    spark, table, fitted, model, tmp_path
):
    model_store.save_model(spark, fitted, str(tmp_path))
    mtimes_before = snapshot_file_mtimes(tmp_path)
    result = load_or_train(
        spark, str(tmp_path), lambda: pytest.fail("the training table was opened"), SPEC
    )
    assert result.action == "loaded"
    assert collect_sorted_tuples(score(table, result.model)) == collect_sorted_tuples(
        score(table, model)
    )
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_partially_saved_model_is_treated_as_missing(spark, table, fitted, tmp_path):
    model_store.save_dictionary(spark, fitted, str(tmp_path))
    with pytest.raises(NoModelError):
        model_store.load_model(spark, str(tmp_path))
    assert (
        load_or_train(
            spark, str(tmp_path), lambda: table, SPEC, SMALL_FOREST_SETTINGS
        ).action
        == "trained"
    )
    assert model_store.has_model(spark, str(tmp_path))


def test_only_completed_save_replaces_model(spark, table, fitted, tmp_path):
    model_dir = str(tmp_path)
    two_class_forest = fit_forest(
        table.where("label <> 'small'"), SPEC, SMALL_FOREST_SETTINGS
    )
    model_store.save_model(spark, fitted, model_dir)
    model_store.save_dictionary(spark, two_class_forest, model_dir)
    assert model_store.load_model(spark, model_dir).classes == CLASSES
    model_store.save_model(spark, two_class_forest, model_dir)
    assert model_store.load_model(spark, model_dir).classes == CLASSES[:2]
