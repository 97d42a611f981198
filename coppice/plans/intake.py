"""Ingestion of labelled data: loading, validation and quarantining of invalid records."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.operators.deliveries import extract_labelled_rows, parse_files
from coppice.operators.labels import (
    decode_labels,
    encode_labels,
    feature_matrix,
    label_dictionary,
    select_features,
)
from coppice.operators.quality import (
    clean_rows,
    expect_columns,
    expect_shape,
    faulty_rows,
    report_outcomes,
    standard_checks,
    validate,
)
from coppice.operators.split import Split
from coppice.runtime import cached, checkpoint
from coppice.sources.files import first_existing
from coppice.sources.sinks import store
from coppice.sources.tables import is_parquet, read_first_existing
from coppice.spec import TableSpec

log = logging.getLogger(__name__)


def load_deliveries(files_df: DataFrame, spec: TableSpec, output_dir: str) -> DataFrame:
    """Parse delivered files into the ``labelled_rows`` table, listing any that fail to load in ``unreadable_files``."""
    with cached(
        parse_files(files_df).select("file_path", "loads", "header", "rows")
    ) as parsed_df:
        store(
            parsed_df.where(~F.col("loads")).select("file_path"),
            f"{output_dir}/unreadable_files",
        )
        return store(
            extract_labelled_rows(parsed_df, spec), f"{output_dir}/labelled_rows"
        )


def quarantine_invalid_rows(
    df: DataFrame, spec: TableSpec, output_dir: str
) -> DataFrame:
    """Write invalid training rows and their failure reasons to the ``quarantine`` table and return it."""
    return store(faulty_rows(df, spec), f"{output_dir}/quarantine")


def store_training_table(df: DataFrame, spec: TableSpec, output_dir: str) -> DataFrame:
    """Write the rows that are fit for training to ``training.parquet`` and return it."""
    return store(clean_rows(df, spec), f"{output_dir}/training.parquet")


def open_training_table(
    spark: SparkSession,
    paths: Sequence[str],
    spec: TableSpec,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the valid rows from the first existing path in ``paths``.

    Training scans the data repeatedly, so CSV input is checkpointed to parse it only once. The number of invalid
    rows is logged, and they are quarantined in ``output_dir`` if it is given.
    """
    path = first_existing(spark, paths)
    df = select_features(read_first_existing(spark, [path]), spec)
    df = df if is_parquet(path) else checkpoint(df)
    if num_invalid := (
        quarantine_invalid_rows(df, spec, output_dir)
        if output_dir
        else faulty_rows(df, spec)
    ).count():
        log.warning(
            "setting aside %d rows of %s that are not fit for training",
            num_invalid,
            path,
        )
    return clean_rows(df, spec)


def store_split(split: Split, output_dir: str) -> Split:
    """Write the ``sides/side=train`` and ``sides/side=test`` partitions in one pass, and return the stored split."""
    split_df = split.rows.withColumn(
        "side", F.when(F.col("is_test"), "test").otherwise("train")
    ).drop("is_test")
    stored_df = store(split_df, f"{output_dir}/sides", "side")
    return replace(
        split,
        rows=stored_df.withColumn("is_test", F.col("side") == "test").drop("side"),
    )


def encode_table(df: DataFrame, spec: TableSpec, output_dir: str) -> DataFrame:
    """Return the feature matrix with encoded labels and their decoded values from the saved ``label_dictionary``.

    The dictionary is built from the whole table, so codes stay stable when rows are filtered out.
    """
    features_df = feature_matrix(df, spec)
    dictionary_df = store(
        label_dictionary(df, spec.label), f"{output_dir}/label_dictionary"
    )
    encoded_df = encode_labels(features_df, spec.label, dictionary_df).drop(spec.label)
    return decode_labels(encoded_df, dictionary_df, f"decoded_{spec.label}")


def validate_source(
    spark: SparkSession,
    paths: Sequence[str],
    spec: TableSpec,
    num_rows: int | None = None,
) -> DataFrame:
    """Validate the table at the first existing path in ``paths``, returning one row per check.

    A missing or unreadable table fails the ``exists`` or ``loads`` check instead of raising an exception.
    """
    found, df = True, None
    try:
        df = read_first_existing(spark, paths)
    except FileNotFoundError:
        found = False
    except (PySparkException, Py4JJavaError, ValueError) as error:
        log.warning("can't load %s: %s", list(paths), error)
    load_report_df = report_outcomes(spark, {"exists": found, "loads": df is not None})
    if df is None:
        return load_report_df
    columns = (*spec.key, *spec.columns)
    shape_checks = [] if num_rows is None else [expect_shape(num_rows, len(columns))]
    return load_report_df.unionByName(
        validate(df, [*shape_checks, expect_columns(columns), *standard_checks(spec)])
    )
