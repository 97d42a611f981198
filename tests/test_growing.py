"""Tests for random forest training on tables that are too large for MLlib."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from coppice.operators.branching import NO_SPLIT, WeightedPoints, Splitter
from coppice.operators.evaluation import count_correct
from coppice.operators.fitting import fit_forest
from coppice.sources.model_store import load_model, save_model
from coppice.spec import ForestSettings
from tests.large_tables import (
    SMALL_FOREST_SETTINGS,
    SPEC,
    forbid_mllib,
    make_noisy_table,
)


def forest_to_lists(forest):
    return [
        [
            array.tolist()
            for array in (tree.rule, tree.feature, tree.threshold, tree.shares)
        ]
        for tree in forest.trees
    ]


def weighted_gini(labels, weights):
    counts = np.bincount(labels, weights)
    return (
        counts.sum() * (1 - ((counts / counts.sum()) ** 2).sum()) if counts.sum() else 0
    )


@pytest.mark.parametrize("num_bins", [2, 9, 300])
def test_best_splits_minimize_impurity_over_candidate_features(num_bins):
    rng = np.random.default_rng(num_bins)
    splitter = Splitter(4, num_bins, 3)
    bins = rng.integers(0, num_bins, (200, 4))
    labels = rng.integers(0, 3, 200)
    weights = rng.integers(1, 5, 200)
    points = replace(
        WeightedPoints.at_root(bins, labels, weights),
        nodes=np.minimum(rng.geometric(0.12, 200), 39),
    )
    candidates = splitter.tried(rng, 40)
    counts = splitter.by_class(points.nodes, 40, labels, weights)
    histograms = [
        (splitter.keys(points, feature), labels, weights) for feature in candidates
    ]
    features, split_bins, _ = splitter.best_splits(candidates, histograms, counts)

    def split_impurity(node, feature, split_bin):
        in_node = points.nodes == node
        is_left = bins[:, feature] <= split_bin
        return sum(
            weighted_gini(labels[mask], weights[mask])
            for mask in (in_node & is_left, in_node & ~is_left)
        )

    for node, (feature, split_bin) in enumerate(zip(features, split_bins, strict=True)):
        min_impurity = min(
            split_impurity(node, candidate, i)
            for candidate in candidates[:, node]
            for i in range(num_bins)
        )
        assert len(set(candidates[:, node])) == 2 and feature in (
            NO_SPLIT,
            *candidates[:, node],
        )
        assert (feature != NO_SPLIT) == (
            min_impurity < split_impurity(node, 0, num_bins) - 1e-9
        )
        assert feature == NO_SPLIT or math.isclose(
            split_impurity(node, feature, split_bin), min_impurity, abs_tol=1e-9
        )


@pytest.mark.parametrize("num_bins", [4, 256])
def test_subtree_builds_histograms_only_for_candidate_features(monkeypatch, num_bins):
    rng = np.random.default_rng(1)
    splitter = Splitter(4, num_bins, 3)
    calls = []
    by_class = Splitter.by_class
    bins = rng.integers(0, num_bins, (3_000, 4), np.uint8)
    points = WeightedPoints.at_root(
        bins, rng.integers(0, 3, 3_000), rng.poisson(1, 3_000)
    )
    monkeypatch.setattr(
        Splitter, "by_class", lambda *args: calls.append(1) or by_class(*args)
    )
    levels = splitter.grow(points, 12, rng)
    assert len(levels) > 6 and len(calls) <= 1 + 2 * len(levels)
    for features, split_bins, counts in levels:
        assert (
            counts.tolist()
            == splitter.by_class(
                points.nodes, len(features), points.labels, points.weights
            ).tolist()
        )
        points = points.below(features, split_bins)
    assert not len(points.nodes)


def test_distributed_forest_is_comparable_to_mllib(spark, monkeypatch):
    df = make_noisy_table(spark, 8_000)
    settings = ForestSettings(num_trees=20)
    mllib_fit = fit_forest(df.where("id < 4000"), SPEC, settings)
    monkeypatch.setattr("coppice.operators.fitting.MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr("coppice.operators.growing.MAX_BRANCH_POINTS", 1_500)
    custom_fit = fit_forest(df.where("id < 4000"), SPEC, settings)
    forests = [fit.export(spark) for fit in (custom_fit, mllib_fit)]
    assert math.isclose(
        *count_correct(df.where("id >= 4000"), "label", forests), rel_tol=0.01
    )
    assert math.isclose(
        *(sum(len(tree.low) for tree in forest.trees) for forest in forests),
        rel_tol=0.1,
    )
    # The two informative features are interchangeable, so their individual importances depend on the seed.
    assert math.isclose(
        *(
            fit.importances["a"] + fit.importances["b"]
            for fit in (custom_fit, mllib_fit)
        ),
        abs_tol=0.01,
    )
    repartitioned_fit = fit_forest(df.where("id < 4000").repartition(3), SPEC, settings)
    assert forest_to_lists(repartitioned_fit.export(spark)) == forest_to_lists(
        forests[0]
    )


@pytest.mark.parametrize("depth", [0, 1, 4])
def test_max_depth_applies_to_top_levels_and_subtrees(spark, monkeypatch, depth):
    monkeypatch.setattr("coppice.operators.growing.MAX_BRANCH_POINTS", 6_000)
    df = make_noisy_table(spark, 12_000).withColumn("label", F.expr("int(a + b > 1)"))
    forest = fit_forest(
        df, SPEC, replace(SMALL_FOREST_SETTINGS, max_depth=depth)
    ).export(spark)
    assert (len(forest.trees), max(tree.depth for tree in forest.trees)) == (
        SMALL_FOREST_SETTINGS.num_trees,
        depth,
    )


def test_large_table_training_uses_all_rows_including_duplicates(spark, monkeypatch):
    forbid_mllib(monkeypatch)
    constant_df = spark.range(1_200_000).withColumns(
        dict.fromkeys(SPEC.features, F.lit(1.0))
    )
    fitted = fit_forest(
        constant_df.withColumn("label", (F.col("id") % 4 == 0).cast("int")),
        SPEC,
        SMALL_FOREST_SETTINGS,
    )
    assert fitted.sampled_rows == 1_200_000
    probabilities = [tree.shares[0, 1] for tree in fitted.export(spark).trees]
    assert (
        np.allclose(probabilities, 0.25, atol=0.002)
        and len(set(probabilities)) == SMALL_FOREST_SETTINGS.num_trees
    )


def test_large_forest_round_trips_and_load_fails_on_missing_part_file(spark, tmp_path):
    saved = save_model(
        spark,
        fit_forest(make_noisy_table(spark, 12_000), SPEC, SMALL_FOREST_SETTINGS),
        str(tmp_path),
    )
    assert forest_to_lists(load_model(spark, str(tmp_path))) == forest_to_lists(saved)
    part_files = (tmp_path / "v000001/forest/packed").glob("part-*")
    max(part_files, key=lambda path: path.stat().st_size).rename(tmp_path / "mislaid")
    with pytest.raises(ValueError, match="missing"):
        load_model(spark, str(tmp_path))


def test_trees_are_balanced_across_partitions(spark):
    packed_df = fit_forest(
        make_noisy_table(spark, 12_000), SPEC, ForestSettings(max_depth=2)
    ).packed
    partition_sizes = [
        count
        for _, count in packed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 100 and max(partition_sizes) - min(partition_sizes) <= 1
    )
    assert len(partition_sizes) == min(100, spark.sparkContext.defaultParallelism)
