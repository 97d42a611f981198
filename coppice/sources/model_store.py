"""Versioned storage for trained forests.

Each save creates a new version directory, e.g. ``<model_dir>/v000001``, containing the label
dictionary and the forest. Readers load the latest complete version, so both parts are published
atomically and an interrupted save is ignored. Versions are never deleted.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from coppice.operators.fitting import FittedForest, read_forest
from coppice.operators.forest import Forest
from coppice.operators.scoring import NoModelError
from coppice.sources import files

_DICTIONARY = "dictionary"
_FOREST = "forest"
_SEAL = "_SAVED"


def _find_complete_version(spark: SparkSession, model_dir: str) -> str | None:
    for version_dir in reversed(files.list_numbered_paths(spark, model_dir, "v")):
        if {_DICTIONARY, _FOREST, _SEAL} <= set(files.list_names(spark, version_dir)):
            return version_dir
    return None


def save_dictionary(
    spark: SparkSession, model: FittedForest | Forest, model_dir: str, **row_counts: int
) -> str:
    """Write the label dictionary to a new version directory and return that directory. First step of a save."""
    version_dir = files.next_numbered_path(spark, model_dir, "v")
    dictionary_df = spark.range(1, numPartitions=1).select(
        F.lit(list(model.features)).alias("features"),
        F.lit(list(model.classes)).alias("classes"),
        *[
            F.lit(count).cast("bigint").alias(name)
            for name, count in row_counts.items()
        ],
    )
    dictionary_df.write.parquet(f"{version_dir}/{_DICTIONARY}")
    return version_dir


def save_model(spark: SparkSession, model: FittedForest, model_dir: str) -> Forest:
    """Save ``model`` as the latest version in ``model_dir`` and return it ready for scoring."""
    row_counts = {
        "training_rows": model.training_rows,
        "sampled_rows": model.sampled_rows,
    }
    version_dir = save_dictionary(spark, model, model_dir, **row_counts)
    forest = model.export(spark, f"{version_dir}/{_FOREST}")
    files.write_text(spark, f"{version_dir}/{_SEAL}", "")
    return forest


def has_model(spark: SparkSession, model_dir: str) -> bool:
    """Return whether ``model_dir`` contains a fully saved forest and its label dictionary."""
    return _find_complete_version(spark, model_dir) is not None


def load_model(spark: SparkSession, model_dir: str) -> Forest:
    """Load the latest complete model version, failing if there is none or its files are corrupt."""
    version_dir = _find_complete_version(spark, model_dir)
    if version_dir is None:
        raise NoModelError(f"{model_dir} holds no whole model")
    dictionary = spark.read.parquet(f"{version_dir}/{_DICTIONARY}").first()
    return read_forest(
        spark, f"{version_dir}/{_FOREST}", dictionary.features, dictionary.classes
    )


def saved_training_rows(spark: SparkSession, model_dir: str) -> int | None:
    """Return the training row count of the latest complete model version, or ``None`` if there is none."""
    version_dir = _find_complete_version(spark, model_dir)
    return (
        spark.read.parquet(f"{version_dir}/{_DICTIONARY}").first().training_rows
        if version_dir
        else None
    )
