"""Jobs that validate, profile, encode and split the labelled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import profile, quality, split
from coppice.plans import intake
from coppice.queries.inputs import clean_specimens, specimens
from coppice.runtime import run_folder
from coppice.sources.csv_files import read_written_csv, write_csv
from coppice.sources.tables import read_table
from coppice.spec import FLOWER_SPEC, SPECIMEN_SPEC, TableSpec

ORDER_LINES = TableSpec(
    features=("l_quantity", "l_discount", "l_tax"), label="l_returnflag"
)


def validate_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per check and column in a single scan."""
    return quality.validate(
        specimens(spark, data_dir), quality.standard_checks(SPECIMEN_SPEC)
    )


def check_lot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and negative values by lot and column."""
    violations = quality.value_faults_by(
        specimens(spark, data_dir), SPECIMEN_SPEC, "lot_id", "specimen_id"
    )
    return violations.withColumnRenamed("group_rows", "lot_rows")


def check_lot_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing species and unexpected labels in each lot."""
    return quality.class_faults_by(specimens(spark, data_dir), SPECIMEN_SPEC, "lot_id")


def quarantine_specimens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid specimens to a training table, quarantine the rest and return the rejection reasons."""
    df = specimens(spark, data_dir)
    output_dir = run_folder(spark, output_dir)
    intake.store_training_table(df, SPECIMEN_SPEC, output_dir)
    return intake.quarantine_invalid_rows(df, SPECIMEN_SPEC, output_dir).select(
        "specimen_id", "lot_id", *quality.FAULT_FLAGS
    )


def export_labelled_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the features and species to CSV and read the files back."""
    df = specimens(spark, data_dir).select(*SPECIMEN_SPEC.columns)
    path = f"{run_folder(spark, output_dir)}/labelled_csv"
    write_csv(df, path)
    return read_written_csv(spark, path, df.schema)


def validate_exported_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean specimens to CSV and validate the files as a consumer would, including types and shape."""
    df = clean_specimens(spark, data_dir).select(*FLOWER_SPEC.columns)
    path = f"{run_folder(spark, output_dir)}/training_csv"
    write_csv(df, path)
    return intake.validate_source(spark, [path], FLOWER_SPEC, num_rows=df.count())


def profile_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labelled table's shape, columns and number of classes."""
    return profile.profile_table(specimens(spark, data_dir), SPECIMEN_SPEC.label)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank labels by specimen count."""
    return profile.class_distribution(specimens(spark, data_dir), SPECIMEN_SPEC.label)


def classes_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index labels in order of first appearance."""
    return profile.classes_first_seen(
        specimens(spark, data_dir), SPECIMEN_SPEC.label, "specimen_id"
    )


def class_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and dispersion of each feature per label."""
    return profile.feature_profile(specimens(spark, data_dir), SPECIMEN_SPEC)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate quantiles of each feature per species, without sorting."""
    return profile.feature_quantiles(
        clean_specimens(spark, data_dir), SPECIMEN_SPEC, (1, 5, 25, 50, 75, 95, 99)
    )


def encode_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode specimens as feature arrays and class codes, then decode the codes with the saved label mapping."""
    return intake.encode_table(
        specimens(spark, data_dir), SPECIMEN_SPEC, run_folder(spark, output_dir)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 30% of the clean specimens (rounded up) to the test set, stratified by species."""
    data_split = split.stratified_split(clean_specimens(spark, data_dir), SPECIMEN_SPEC)
    return data_split.with_quota(data_split.rows).select(
        "specimen_id", "species", "class_test_rows", "is_test"
    )


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 30% of the clean specimens to the test set, keeping assignments stable as the data changes."""
    return split.stable_split(clean_specimens(spark, data_dir), SPECIMEN_SPEC).select(
        "specimen_id", "species", "is_test"
    )


def split_keyless_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split order lines (no primary key) into train and test tables, and count each distinct row in both."""
    df = (
        read_table(spark, data_dir, "lineitem")
        .select(*ORDER_LINES.columns)
        .dropna(subset=ORDER_LINES.label)
    )
    data_split = split.stratified_split(df, ORDER_LINES, allow_rare=True)
    return intake.store_split(data_split, run_folder(spark, output_dir)).count_copies()
