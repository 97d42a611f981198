"""Check that forest training jobs handle large tables without downsampling or building trees on the driver."""

import threading
import time
from dataclasses import replace

import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from coppice.operators.fitting import FittedForest, fit_forest
from coppice.operators.inference import _build_predictors
from coppice.operators.scoring import score
from coppice.plans import experiments, per_group, release, training
from coppice.queries import requests, streams
from coppice.queries.training import load_or_train
from coppice.runtime import CONCURRENT_JOBS, concurrently
from coppice.sources.model_store import load_model
from coppice.sources.registry import ModelRegistry
from coppice.spec import FEATURE_COLUMNS, SPECIES, TableSpec
from tests.large_tables import (
    SMALL_FOREST_SETTINGS,
    SPEC,
    forbid_mllib,
    make_noisy_table,
    uniform_column,
)
from tests.odd_tables import make_edge_case_rows, write_tables
from tests.support import collect_sorted_tuples

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def without_mllib(monkeypatch):
    forbid_mllib(monkeypatch)


@pytest.fixture(scope="module")
def table(spark):
    return make_noisy_table(spark, NUM_ROWS)


@pytest.fixture(scope="module")
def large_data(spark, table, tmp_path_factory):
    """Write edge-case requests and a large synthetic specimens table whose features determine the species."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("large"),
        {"score_requests": make_edge_case_rows()["score_requests"]},
    )
    class_index = F.floor(3 * F.col("a")).cast("int")
    specimens_df = table.select(
        F.col("id").alias("specimen_id"),
        *[(3.0 * class_index).alias(name) for name in FEATURE_COLUMNS],
        F.lit(list(SPECIES))[class_index].alias("species"),
        (F.col("id") < 10).alias("golden"),
    )
    specimens_df.write.parquet(f"{data_dir}/specimens.parquet")
    return data_dir


def test_serves_single_requests(spark, large_data):
    rows = requests.serve_single_requests(spark, large_data).collect()
    validity_flags = {
        (
            row.outcome == "ok",
            row.species in SPECIES,
            1 / 3 <= (row.confidence or 0) <= 1,
        )
        for row in rows
    }
    assert validity_flags == {(True, True, True), (False, False, False)}


def test_released_model_is_trained_on_all_rows(spark, table, tmp_path):
    string_label_df = table.withColumn("label", F.col("label").cast("string"))
    result = release.release(
        string_label_df,
        SPEC,
        str(tmp_path / "model"),
        str(tmp_path),
        forest=SMALL_FOREST_SETTINGS,
    )
    metadata = spark.read.parquet(str(tmp_path / "model/v000001/dictionary")).first()
    assert (result.released, result.serving_rows, metadata.sampled_rows) == (
        True,
        NUM_ROWS,
        NUM_ROWS,
    )


def test_scores_all_holdout_rows(table):
    scored_df = training.fit_with_holdout(
        table, SPEC, forest=SMALL_FOREST_SETTINGS
    ).predictions()
    assert (
        0.9 * 9_000
        < scored_df.where("prediction = label").count()
        < scored_df.dropna().count()
        == 9_000
    )


def test_learning_curve_ends_with_full_training_set(table):
    steps = experiments.learning_curve(
        table, SPEC, num_steps=2, forest=SMALL_FOREST_SETTINGS
    ).collect()
    assert [(step.train_rows, step.accuracy > 0.9) for step in steps] == [
        (10_500, True),
        (21_000, True),
    ]


def test_learning_curve_step_reads_only_its_training_subset(spark, table, monkeypatch):
    scanned_row_counts = []

    def fit_spy(sample_df, *args):
        paths = [
            path
            for (path,) in sample_df.select(F.input_file_name()).distinct().collect()
        ]
        scanned_row_counts.append(spark.read.parquet(*paths).count())
        return fit_forest(sample_df, *args)

    monkeypatch.setattr(experiments, "fit_forest", fit_spy)
    experiments.learning_curve(table, SPEC, num_steps=2, forest=SMALL_FOREST_SETTINGS)
    assert sorted(scanned_row_counts) == [10_500, 21_000]


def test_warm_start_predictions_match_cold_start(spark, table, tmp_path):
    cold, warm = (
        training.load_or_train(
            spark, str(tmp_path), lambda: table, SPEC, SMALL_FOREST_SETTINGS
        )
        for _ in range(2)
    )
    assert (cold.action, warm.action) == ("trained", "loaded")
    assert collect_sorted_tuples(score(table, cold.model)) == collect_sorted_tuples(
        score(table, warm.model)
    )


def test_models_in_different_directories_train_concurrently(
    spark, large_data, monkeypatch
):
    barrier = threading.Barrier(2, timeout=60)

    def fit_after_barrier(*args):
        barrier.wait()
        return fit_forest(*args)

    monkeypatch.setattr(training, "fit_forest", fit_after_barrier)
    results = collect_sorted_tuples(
        load_or_train(spark, large_data), "start_kind", "start_action", "correct"
    )
    assert results == [
        ("cold", "trained", NUM_ROWS),
        ("partial", "trained", NUM_ROWS),
        ("warm", "loaded", NUM_ROWS),
    ]


def test_newly_trained_model_passes_acceptance_checks(spark, large_data):
    assert (
        collect_sorted_tuples(
            requests.scoring_acceptance(spark, large_data), "failures"
        )
        == [(0,)] * 7
    )


def test_serves_batch_requests(spark, large_data):
    rows = (
        requests.serve_batch_requests(spark, large_data)
        .where("outcome = 'ok'")
        .collect()
    )
    assert any(row.batch_size for row in rows) and all(
        len(row.species) == row.batch_size for row in rows
    )
    assert all(
        1 / 3 <= confidence <= 1 for row in rows for confidence in row.confidences
    )


def test_serves_request_stream_across_restart(spark, large_data):
    rows = streams.serve_request_stream(spark, large_data).collect()
    assert any(row.answers for row in rows) and len(rows) == len(
        {row.request_id for row in rows}
    )
    assert all(
        1 / 3 <= confidence <= 1 for row in rows for confidence in row.confidences
    )


def test_cross_validation_scores_every_fold(table):
    scored_df = experiments.cross_validate(table, SPEC, forest=SMALL_FOREST_SETTINGS)
    assert (
        0.9 * NUM_ROWS
        < scored_df.where("prediction = label").count()
        < scored_df.dropna().count()
        == NUM_ROWS
    )


def test_mllib_fits_respect_driver_concurrency_limit(spark, monkeypatch):
    active_threads, active_counts = set(), []

    def fake_fit(*_):
        active_threads.add(threading.get_ident())
        time.sleep(0.5)
        active_counts.append(len(active_threads))
        active_threads.remove(threading.get_ident())

    monkeypatch.setattr(RandomForestClassifier, "fit", fake_fit)
    concurrently(
        spark,
        lambda num_rows: fit_forest(make_noisy_table(spark, num_rows), SPEC),
        [50, 60, 70],
    )
    assert len(active_counts) == 12 and max(active_counts) <= CONCURRENT_JOBS


def test_published_model_predictions_match_fitted_model(
    spark, table, odd_data, tmp_path
):
    fitted = fit_forest(table, SPEC, replace(SMALL_FOREST_SETTINGS, max_bins=256))
    published = release.publish(
        fitted, ModelRegistry.read(spark, odd_data), str(tmp_path)
    ).current()
    predictions = [
        collect_sorted_tuples(score(table, model), "id", "probabilities")
        for model in (published, fitted.export(spark))
    ]
    assert predictions[0] == predictions[1]


def test_release_gate_passes(table, tmp_path):
    assert (
        collect_sorted_tuples(
            release.evaluate_and_gate(
                table, SPEC, str(tmp_path), forest=SMALL_FOREST_SETTINGS
            ),
            "passed",
        )
        == [(True,)] * 7
    )


def test_export_without_path_does_not_save_forest(spark, table, tmp_path, monkeypatch):
    fitted = fit_forest(table, SPEC, SMALL_FOREST_SETTINGS)
    saved = fitted.export(spark, str(tmp_path / "forest"))
    monkeypatch.setattr(
        FittedForest,
        "save",
        lambda *_: pytest.fail("the trees were written only to be read again"),
    )
    assert collect_sorted_tuples(
        score(table, fitted.export(spark))
    ) == collect_sorted_tuples(score(table, saved))


def test_trains_one_forest_per_large_group(table, tmp_path):
    site = F.col("id") % 2
    sites_df = table.withColumns({"site": site, "label": (F.col("label") + site) % 3})
    summary_df = per_group.train_per_group(
        sites_df, SPEC, "site", str(tmp_path), forest=SMALL_FOREST_SETTINGS
    )
    assert collect_sorted_tuples(summary_df, "site", "test_rows", "passed") == [
        (0, 4_500, True),
        (1, 4_500, True),
    ]


def test_overfit_forest_on_wide_table_uses_under_ten_bytes_per_node(spark, tmp_path):
    spec = TableSpec(tuple(f"x{index}" for index in range(16)), "label")
    wide_df = spark.range(NUM_ROWS).withColumns(
        {name: uniform_column(name) for name in spec.features}
    )
    wide_df = wide_df.withColumn("label", F.col("id") % 10)
    training.train_and_save(wide_df, spec, str(tmp_path), SMALL_FOREST_SETTINGS)
    model = load_model(spark, str(tmp_path))
    assert all(tree.num_bytes < 10 * len(tree.low) for tree in model.trees)
    assert score(wide_df, model).where("prediction = label").count() > 0.8 * NUM_ROWS


def test_large_forest_is_not_serialized_in_task_closure(spark, table):
    model = fit_forest(
        table, SPEC, replace(SMALL_FOREST_SETTINGS, num_trees=60)
    ).export(spark)
    assert len(cloudpickle.dumps(_build_predictors([model], SPEC.features))) < 10_000
    assert score(table, model).where("prediction = label").count() > 0.98 * NUM_ROWS
