"""Tests for the random forest training jobs, covering holdout accuracy and output artifacts."""

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coppice.operators.fitting import fit_forest
from coppice.operators.scoring import score
from coppice.plans import experiments, per_group, release
from coppice.plans.training import fit_with_holdout
from coppice.queries import training
from coppice.queries.expected import expected_sql
from coppice.queries.inputs import clean_specimens
from coppice.runtime import small_table
from coppice.sources.model_store import has_model, load_model
from coppice.sources.registry import ModelRegistry
from coppice.spec import (
    FEATURE_COLUMNS,
    SPECIES,
    SPECIMEN_SPEC,
    ForestSettings,
    Gate,
    TableSpec,
)
from tests.support import connect_duckdb, snapshot_file_mtimes, collect_sorted_tuples

SMALL_FOREST_SETTINGS = ForestSettings(num_trees=5, max_depth=4)
VALID_ROW_PREDICATE = " AND ".join(
    [
        *(f"isfinite({name}) AND {name} >= 0" for name in FEATURE_COLUMNS),
        f"species IN {SPECIES}",
    ]
)


@pytest.fixture(scope="module")
def num_clean(small_data):
    return (
        connect_duckdb(small_data)
        .sql(f"SELECT count(*) FROM specimens WHERE {VALID_ROW_PREDICATE}")
        .fetchall()[0][0]
    )


def held_out(num_rows):
    return -(-3 * num_rows // 10)


def compute_accuracy(rows, label_col):
    return sum(row[label_col] == row[f"predicted_{label_col}"] for row in rows) / len(
        rows
    )


def test_training_on_csv_files_writes_metrics_and_quarantine(
    spark, small_data, tmp_path
):
    result = training.train_and_evaluate(spark, small_data, str(tmp_path)).first()
    counts_sql = f"SELECT count(*), count(*) FILTER ({VALID_ROW_PREDICATE}) FROM ({expected_sql('scan_csv_files')})"
    [(rows_read, num_valid)] = connect_duckdb(small_data).sql(counts_sql).fetchall()
    assert result[:5] == (rows_read, num_valid, 4, 3, held_out(num_valid))
    assert result.accuracy == result.correct / result.test_rows >= 0.88
    assert (tmp_path / "metrics.csv").read_text().splitlines()[1:3] == [
        f"accuracy,{result.accuracy}",
        f"num_samples,{num_valid}",
    ]
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).count()
        == rows_read - num_valid
    )


def test_serving_model_trains_on_each_source_file_once(spark, small_data, tmp_path):
    result = (
        training.train_and_save(spark, small_data, str(tmp_path))
        .sort("species")
        .collect()
    )
    expected_counts = connect_duckdb(small_data).sql(
        f"SELECT species, count(*) FROM ({expected_sql('scan_csv_files')}) WHERE {VALID_ROW_PREDICATE} "
        f"AND file_path IN (SELECT file_path FROM ({expected_sql('scan_first_existing')})) GROUP BY 1 ORDER BY 1"
    )
    assert [
        (row.species, row.training_rows) for row in result
    ] == expected_counts.fetchall()
    assert [(row.class_code, row.num_trees) for row in result] == [
        (0, 100),
        (1, 100),
        (2, 100),
    ]
    assert all(row.correct >= 0.88 * row.training_rows for row in result)


def test_training_raises_without_source_files(spark, empty_data):
    with pytest.raises(FileNotFoundError):
        training.train_and_save(spark, empty_data)


def test_cold_warm_and_partial_starts(spark, small_data, num_clean):
    starts = {
        row.start_kind: row
        for row in training.load_or_train(spark, small_data).collect()
    }
    assert {kind: row.start_action for kind, row in starts.items()} == {
        "cold": "trained",
        "warm": "loaded",
        "partial": "trained",
    }
    for row in starts.values():
        assert row[2:7] == (
            "healthy",
            True,
            list(FEATURE_COLUMNS),
            list(SPECIES),
            num_clean,
        )
        assert row.correct == starts["cold"].correct >= 0.88 * num_clean


def test_quality_gate_passes_on_specimens(spark, small_data, num_clean):
    report = {
        row.check_name: row
        for row in training.evaluate_and_gate(spark, small_data).collect()
    }
    assert len(report) == 7
    assert all(row.passed for row in report.values())
    assert report["num_samples"].observed == num_clean


def test_evaluation_scans_input_at_most_three_times(
    spark, small_data, num_clean, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = clean_specimens(spark, small_data)
    release.evaluate_and_gate(
        df.mapInArrow(count_rows, df.schema),
        SPECIMEN_SPEC,
        str(tmp_path),
        forest=SMALL_FOREST_SETTINGS,
    )
    assert num_clean <= rows_read.value <= 3 * num_clean


@pytest.mark.parametrize(
    ("text", "failed"),
    [
        ("metric,value\naccuracy,0.88\nnum_samples,150.9\n", set()),
        (
            "metric,value\naccuracy,0.8799\nnum_samples,151\n",
            {"accuracy_min", "num_samples"},
        ),
        ("metric,value\naccuracy,95\n", {"accuracy_range", "num_samples"}),
        (
            "metric,value\naccuracy,NaN\nnum_samples,NaN\n",
            {"accuracy_range", "accuracy_min", "num_samples"},
        ),
        (
            "name,value\naccuracy,0.9\nnum_samples,150\n",
            {"header", "accuracy_range", "accuracy_min", "num_samples"},
        ),
        (
            "metric,value\naccuracy,0.9d\nnum_samples,150\n",
            {"accuracy_range", "accuracy_min"},
        ),
        (
            "metric,value\nnum_samples,150,junk\n",
            {"header", "accuracy_range", "accuracy_min", "num_samples"},
        ),
        (None, {"file", "header", "accuracy_range", "accuracy_min", "num_samples"}),
    ],
)
def test_quality_gate_validates_metrics_file(spark, tmp_path, text, failed):
    if text is not None:
        (tmp_path / "metrics.csv").write_text(text)
    report_df = release.gate_metrics_file(
        spark, str(tmp_path / "metrics.csv"), {"num_samples": 150}
    )
    assert {row.check_name for row in report_df.collect() if not row.passed} == failed


def test_failed_evaluation_clears_stale_metrics(spark, small_data, tmp_path):
    (tmp_path / "metrics.csv").write_text("metric,value\naccuracy,1.0\n")
    with pytest.raises(ValueError, match="stratified"):
        release.evaluate_and_gate(
            clean_specimens(spark, small_data).limit(1), SPECIMEN_SPEC, str(tmp_path)
        )
    assert (tmp_path / "metrics.csv").read_text() == ""


def test_release_requires_passing_data_quality_and_accuracy_checks(
    spark, small_data, num_clean, tmp_path
):
    clean_attempt, raw_attempt = training.gated_release(
        spark, small_data, str(tmp_path)
    ).collect()
    assert (
        clean_attempt.data_passed,
        clean_attempt.released,
        clean_attempt.serving_rows,
    ) == (True, True, num_clean)
    assert raw_attempt[2:] == (False, None, False, num_clean)
    assert [
        (tmp_path / f"attempt-00000{attempt_no}/metrics.csv").exists()
        for attempt_no in (1, 2)
    ] == [True, False]
    reports = [
        (tmp_path / f"attempt-00000{attempt_no}/data_checks.jsonl")
        .read_text()
        .splitlines()
        for attempt_no in (1, 2)
    ]
    assert [
        all(json.loads(line)["passed"] for line in report) for report in reports
    ] == [True, False]

    before = snapshot_file_mtimes(tmp_path / "model")
    noise_df = clean_specimens(spark, small_data).withColumns(
        dict.fromkeys(FEATURE_COLUMNS, F.abs(F.hash("specimen_id") / 1e9))
    )
    outcome = release.release(
        noise_df,
        SPECIMEN_SPEC,
        str(tmp_path / "model"),
        str(tmp_path),
        forest=SMALL_FOREST_SETTINGS,
    )
    assert (outcome.data_passed, outcome.released, outcome.serving_rows) == (
        True,
        False,
        num_clean,
    )
    assert snapshot_file_mtimes(tmp_path / "model") == before


def test_published_model_becomes_current_and_matches_fitted_predictions(
    spark, small_data, num_clean, tmp_path
):
    trees_df = training.publish_full_forest(spark, small_data, str(tmp_path))
    before, after = (
        ModelRegistry.read(spark, registry_dir)
        for registry_dir in (small_data, str(tmp_path / "registry-000001"))
    )
    new_id = (
        max(
            collect_sorted_tuples(before.models, "model_id")
            + collect_sorted_tuples(before.trees, "model_id")
        )[0]
        + 1
    )
    assert collect_sorted_tuples(trees_df.drop("depth", "nodes")) == [
        (tree_no, new_id, list(SPECIES), num_clean) for tree_no in range(100)
    ]
    assert collect_sorted_tuples(after.models)[:-1] == collect_sorted_tuples(
        before.models
    )
    assert collect_sorted_tuples(after.trees)[:-100] == collect_sorted_tuples(
        before.trees
    )

    df = clean_specimens(spark, small_data)
    scored_df = score(df, after.current())
    assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(
        score(df, fit_forest(df, SPECIMEN_SPEC, training.FULL_FOREST).export(spark))
    )
    assert scored_df.where("prediction = species").count() >= 0.994 * num_clean


def test_only_holdout_rows_get_predictions(spark, small_data, num_clean):
    rows = training.holdout_predictions(spark, small_data).collect()
    test_rows = [row for row in rows if row.is_test]
    assert (len(rows), len(test_rows)) == (num_clean, held_out(num_clean))
    assert all(row[3:] == (None, None, None) for row in rows if not row.is_test)
    for row in test_rows:
        assert math.isclose(sum(row.probabilities), 1)
        assert (
            row.confidence
            == max(row.probabilities)
            == row.probabilities[SPECIES.index(row.predicted_species)]
        )
    assert compute_accuracy(test_rows, "species") >= 0.88


def test_holdout_labels_do_not_leak_into_training(spark):
    random_label = F.pmod(F.hash("id", "id"), F.lit(2)).alias("label")
    df = spark.range(200).select("id", (F.hash("id") / 1e9).alias("x"), random_label)
    spec = TableSpec(("x",), "label", ("id",))
    overfit_settings = ForestSettings(num_trees=9, max_depth=20, max_bins=256)
    is_correct = F.col("prediction") == F.col("label")
    assert (
        fit_with_holdout(df, spec, forest=overfit_settings)
        .predictions()
        .where(is_correct)
        .count()
        < 0.7 * 60
    )
    assert (
        experiments.cross_validate(df, spec, forest=overfit_settings)
        .where(is_correct)
        .count()
        < 0.7 * 200
    )


def test_cross_validation(spark, small_data, num_clean):
    rows = training.cross_validate_forest(spark, small_data).collect()
    assert len(rows) == len({row.specimen_id for row in rows}) == num_clean
    for species in SPECIES:
        fold_sizes = Counter(row.fold_no for row in rows if row.species == species)
        assert set(fold_sizes) == {1, 2, 3}
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    assert compute_accuracy(rows, "species") >= 0.88


def test_learning_curve(spark, small_data, num_clean):
    steps = training.learning_curve(spark, small_data).collect()
    train_size = num_clean - held_out(num_clean)
    assert [step.train_rows for step in steps] == [
        math.ceil(train_size / divisor) for divisor in (8, 4, 2, 1)
    ]
    assert min(step.accuracy for step in steps) >= 0.75
    assert steps[-1].accuracy >= 0.88


def test_tuning_saves_smallest_passing_forest(spark, small_data, tmp_path):
    rows = training.tune_forest(spark, small_data, str(tmp_path)).collect()
    [chosen] = [row for row in rows if row.chosen]
    assert len(rows) == 6
    assert chosen == min(row for row in rows if row.accuracy >= 0.88)
    trees = load_model(spark, str(tmp_path / "model")).trees
    assert (len(trees), max(tree.depth for tree in trees)) == (
        chosen.num_trees,
        chosen.max_depth,
    )


def test_nothing_is_saved_if_no_forest_passes(spark, small_data, tmp_path):
    df = clean_specimens(spark, small_data)
    trials_df = experiments.smallest_passing_forest(
        df, SPECIMEN_SPEC, str(tmp_path), [1], [1], gate=Gate(0.99)
    )
    assert collect_sorted_tuples(trials_df, "passed", "chosen") == [(False, False)]
    assert not has_model(spark, str(tmp_path))


def test_trains_one_model_per_group_and_skips_small_groups(spark, tmp_path):
    rows = [
        (site, float(x % 2), labels[x % 2])
        for site, labels in [("../a b", "uv"), ("", "vu")]
        for x in range(40)
    ]
    rows += [
        ("lonely", 0.0, "u"),
        ("lonely", 0.0, "u"),
        ("lonely", 1.0, "v"),
        (None, 0.0, "u"),
    ]
    df = small_table(spark, rows, "site string, x double, label string")
    summary_df = per_group.train_per_group(
        df,
        TableSpec(("x",), "label"),
        "site",
        str(tmp_path),
        forest=SMALL_FOREST_SETTINGS,
    )
    assert collect_sorted_tuples(summary_df) == [
        ("", 40, 2, True, 12, 1.0, True),
        ("../a b", 40, 2, True, 12, 1.0, True),
        ("lonely", 3, 2, False, None, None, False),
    ]
    assert len(list(tmp_path.glob("*.csv"))) == 2


def test_large_sites_pass_quality_gate(spark, medium_data):
    sites = training.train_per_site(spark, medium_data).collect()
    assert all(
        site.passed and site.test_rows == held_out(site.num_samples)
        for site in sites
        if site.num_samples >= 500
    )


def test_petal_features_dominate_feature_importance(spark, small_data):
    ranked = (
        training.measure_importance(spark, small_data).sort("importance_rank").collect()
    )
    assert math.isclose(sum(row.importance for row in ranked), 1)
    assert [row.importance for row in ranked] == sorted(
        (row.importance for row in ranked), reverse=True
    )
    assert (
        sum(row.importance for row in ranked if row.measure_name.startswith("petal"))
        > 0.6
    )


def test_classifies_languages_from_letter_frequencies(spark, medium_data):
    rows = training.train_language_classifier(spark, medium_data).collect()
    test_rows = [row for row in rows if row.is_test]
    assert len(test_rows) == held_out(len(rows))
    assert compute_accuracy(test_rows, "lang") >= 0.88


def test_wide_features_with_integer_labels(spark, small_data):
    labels = dict(
        connect_duckdb(small_data)
        .sql("SELECT vec_id, label FROM embeddings")
        .fetchall()
    )
    classes = sorted(set(labels.values()))
    rows = training.train_wide_features(spark, small_data).collect()
    assert {row.vec_id: classes[row.class_code] for row in rows} == labels
    assert all(
        row.probabilities[classes.index(row.predicted_label)] == row.confidence
        for row in rows
    )
    assert sum(row.predicted_label == labels[row.vec_id] for row in rows) > max(
        Counter(labels.values()).values()
    )
