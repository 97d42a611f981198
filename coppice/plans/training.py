"""Training jobs. Evaluation models are fitted on the training split only; serving models are fitted on all rows."""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.operators.deliveries import ROW_KEY, get_source_files
from coppice.operators.evaluation import count_correct
from coppice.operators.fitting import fit_forest
from coppice.operators.forest import Forest
from coppice.operators.labels import select_features
from coppice.operators.quality import clean_rows
from coppice.operators.scoring import score
from coppice.operators.split import Split, stratified_split
from coppice.plans.intake import load_deliveries, quarantine_invalid_rows
from coppice.sources.files import write_text
from coppice.sources.metrics_file import Metrics, write_metrics
from coppice.sources.model_store import has_model, load_model, save_model
from coppice.spec import ForestSettings, SplitSettings, TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HoldoutRun:
    """A train/test split and the forest fitted on its training set."""

    split: Split
    model: Forest

    def predictions(self) -> DataFrame:
        """Return all rows with ``is_test``. Only test rows are scored; training rows have null predictions."""
        return score(self.split.rows, self.model, only=F.col("is_test"))


@dataclass(frozen=True)
class Evaluation:
    """A holdout run, its number of correct test predictions and its saved metrics."""

    run: HoldoutRun
    correct: int
    metrics: Metrics


@dataclass(frozen=True)
class Startup:
    """The serving model and whether it was ``loaded`` or ``trained``."""

    model: Forest
    action: str


def fit_with_holdout(
    table: DataFrame,
    spec: TableSpec,
    split_settings: SplitSettings = SplitSettings(),
    forest: ForestSettings = ForestSettings(),
    allow_rare: bool = False,
) -> HoldoutRun:
    """Split labelled rows with finite features and fit on the training set, encoding labels from both sets."""
    split = stratified_split(
        select_features(table, spec), spec, split_settings, allow_rare
    ).pinned()
    fitted = fit_forest(split.train, spec, forest, split.train_sizes)
    return HoldoutRun(split, fitted.export(table.sparkSession))


def train_and_evaluate(
    table: DataFrame,
    spec: TableSpec,
    metrics_path: str,
    split_settings: SplitSettings = SplitSettings(),
    forest: ForestSettings = ForestSettings(),
    allow_rare: bool = False,
) -> Evaluation:
    """Train a forest, compute its holdout accuracy and write the metrics file."""
    run = fit_with_holdout(table, spec, split_settings, forest, allow_rare)
    [num_correct] = count_correct(run.split.test, spec.label, [run.model])
    metrics = Metrics(
        num_correct / run.split.test_rows,
        run.split.num_rows,
        len(spec.features),
        len(run.model.classes),
    )
    write_metrics(table.sparkSession, metrics, metrics_path)
    log.info("hold-out accuracy %.4f on %d rows", metrics.accuracy, run.split.test_rows)
    return Evaluation(run, num_correct, metrics)


def evaluate_deliveries(
    files: DataFrame, spec: TableSpec, output_dir: str
) -> tuple[int, Evaluation]:
    """Train and evaluate on input CSV files, returning the number of rows read and the evaluation.

    Writes quarantined data, ``metrics.csv`` and ``profile.json`` to ``output_dir``. The profile contains the
    training table's shape, columns and class distribution.
    """
    rows = load_deliveries(files, spec, output_dir)
    quarantine_invalid_rows(rows, spec, output_dir)
    evaluation = train_and_evaluate(
        clean_rows(rows, spec), spec.keyed_by(*ROW_KEY), f"{output_dir}/metrics.csv"
    )
    class_counts = Counter(
        {label: count for (label,), count in evaluation.run.split.sizes.items()}
    )
    profile = {
        "shape": [class_counts.total(), len(spec.columns)],
        "columns": spec.columns,
        "classes": dict(class_counts.most_common()),
    }
    write_text(
        files.sparkSession, f"{output_dir}/profile.json", json.dumps(profile, indent=2)
    )
    return rows.count(), evaluation


def train_and_save(
    table: DataFrame,
    spec: TableSpec,
    model_dir: str,
    forest: ForestSettings = ForestSettings(),
) -> Forest:
    """Fit a forest without a holdout set and save it to ``model_dir``."""
    fitted = fit_forest(table, spec, forest)
    log.info(
        "saving a forest fitted on %d of %d rows to %s",
        fitted.sampled_rows,
        fitted.training_rows,
        model_dir,
    )
    return save_model(table.sparkSession, fitted, model_dir)


def train_on_datasets(
    datasets: DataFrame,
    files: DataFrame,
    spec: TableSpec,
    model_dir: str,
    output_dir: str,
) -> DataFrame:
    """Fit and save a forest on the files resolved from the datasets' search paths; return the training rows.

    Unreadable files and invalid rows are quarantined in ``output_dir``.
    """
    rows = load_deliveries(get_source_files(datasets, files), spec, output_dir)
    quarantine_invalid_rows(rows, spec, output_dir)
    valid_rows = clean_rows(rows, spec)
    train_and_save(valid_rows, spec.keyed_by(*ROW_KEY), model_dir)
    return valid_rows


def load_or_train(
    spark: SparkSession,
    model_dir: str,
    training_table: Callable[[], DataFrame],
    spec: TableSpec,
    forest: ForestSettings = ForestSettings(),
) -> Startup:
    """Load the saved model if it is complete, or train a new one. ``training_table`` is only called to train."""
    if has_model(spark, model_dir):
        return Startup(load_model(spark, model_dir), "loaded")
    return Startup(train_and_save(training_table(), spec, model_dir, forest), "trained")
