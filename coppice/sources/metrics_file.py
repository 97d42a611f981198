"""The ``metric,value`` file that a training run leaves."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from coppice.operators.run_history import with_metrics
from coppice.sources import files
from coppice.spec import METRIC_HEADER, METRIC_NAMES


class Metrics(NamedTuple):
    """Holdout accuracy, plus the sample, feature and class counts of the full dataset."""

    accuracy: float
    num_samples: int
    num_features: int
    num_classes: int


def write_metrics(spark: SparkSession, metrics: Metrics, path: str) -> None:
    """Write the four metrics to a single CSV file, overwriting it if it exists."""
    rows = [METRIC_HEADER, *zip(METRIC_NAMES, metrics, strict=True)]
    files.write_text(spark, path, "".join(f"{name},{value}\n" for name, value in rows))


def read_metrics(spark: SparkSession, path: str) -> dict[str, float | None] | None:
    """Read the standard metrics from an existing file, or return ``None`` if it is malformed.

    Uses the same parser as the run history, so that the two quality gates stay consistent.
    """
    parsed = with_metrics(
        spark.read.text(path, wholetext=True).toDF("file_text")
    ).first()
    return (
        {name: parsed[name] for name in METRIC_NAMES}
        if parsed and parsed.file_ok
        else None
    )
