"""Data and model loaders shared by the job modules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coppice.operators.forest import Forest
from coppice.operators.quality import clean_rows
from coppice.operators.requests import ENDPOINTS, OUTCOMES, parse_requests
from coppice.plans.training import Startup, load_or_train
from coppice.sources.registry import ModelRegistry
from coppice.sources.tables import read_repartitioned, read_table
from coppice.spec import FEATURE_COLUMNS, SPECIMEN_SPEC


def delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text of each input CSV file."""
    return read_repartitioned(spark, data_dir, "csv_files")


def specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the large table of labelled specimens."""
    return read_table(spark, data_dir, "specimens")


def clean_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return specimens with finite, non-negative features and an expected species."""
    return clean_rows(specimens(spark, data_dir), SPECIMEN_SPEC)


def parsed_requests(
    spark: SparkSession,
    data_dir: str,
    endpoints: Sequence[str] = ENDPOINTS,
    outcomes: Sequence[str] = OUTCOMES,
) -> DataFrame:
    """Return deduplicated requests with their outcomes and parsed records."""
    return parse_requests(
        read_table(spark, data_dir, "score_requests"),
        FEATURE_COLUMNS,
        endpoints,
        outcomes,
    )


def current_model(spark: SparkSession, data_dir: str) -> Forest:
    """Load the latest complete model from the registry."""
    return ModelRegistry.read(spark, data_dir).current()


def load_or_train_model(spark: SparkSession, data_dir: str, model_dir: str) -> Startup:
    """Load the model from ``model_dir``, or train one on the clean specimens and save it there."""
    return load_or_train(
        spark, model_dir, lambda: clean_specimens(spark, data_dir), SPECIMEN_SPEC
    )
