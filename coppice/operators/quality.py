"""Table-level, group-level and row-level data quality checks for labelled data."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from coppice.functions.numbers import all_finite, any_of, is_true, is_finite, is_missing
from coppice.operators.labels import require_columns, with_numeric_features
from coppice.runtime import small_table
from coppice.spec import TableSpec

# Placeholder column name reported for table-level checks.
WHOLE_TABLE = "*"

FAULT_FLAGS = (
    "missing_measure",
    "infinite_measure",
    "negative_measure",
    "missing_label",
    "unexpected_label",
)


@dataclass(frozen=True)
class Check:
    """A data quality rule. ``violations`` takes a schema and returns an aggregate that counts violations."""

    name: str
    column: str
    violations: Callable[[StructType], Column]


def _is_missing_cell(schema: StructType, column: str) -> Column:
    is_float = isinstance(schema[column].dataType, FloatType | DoubleType)
    return is_missing(F.col(column)) if is_float else F.col(column).isNull()


def _expect_type(name: str, column: str, allowed_types: tuple[type, ...]) -> Check:
    return Check(
        name,
        column,
        lambda schema: F.lit(
            int(not isinstance(schema[column].dataType, allowed_types))
        ),
    )


def expect_shape(num_rows: int, num_columns: int) -> Check:
    """Expect exact row and column counts. Each extra or missing row or column is a violation."""
    return Check(
        "shape",
        WHOLE_TABLE,
        lambda schema: F.abs(F.count("*") - num_rows) + abs(len(schema) - num_columns),
    )


def expect_columns(columns: Sequence[str]) -> Check:
    """Expect exactly these columns in this order. Each mismatched position is a violation."""

    def count_mismatches(schema: StructType) -> Column:
        return F.lit(
            sum(
                actual != expected
                for actual, expected in zip_longest(schema.names, columns)
            )
        )

    return Check("columns", WHOLE_TABLE, count_mismatches)


def expect_no_missing(column: str) -> Check:
    """Expect no null or NaN values."""
    return Check(
        "no_missing",
        column,
        lambda schema: F.count_if(_is_missing_cell(schema, column)),
    )


def expect_numeric(column: str) -> Check:
    """Expect a numeric or boolean column type."""
    return _expect_type("numeric", column, (NumericType, BooleanType))


def expect_string(column: str) -> Check:
    """Expect a string column type."""
    return _expect_type("label_text", column, (StringType,))


def expect_classes(column: str, classes: Sequence) -> Check:
    """Expect exactly these distinct labels. Each missing or unexpected label, including null, is a violation."""
    label = F.col(column).cast("string")
    class_names = [str(name) for name in classes]
    num_missing = sum(
        (F.count_if(label == name) == 0).cast("int") for name in class_names
    )
    num_unexpected = F.count_distinct(F.when(~label.isin(class_names), label))
    return Check(
        "classes",
        column,
        lambda _: num_missing
        + num_unexpected
        + (F.count_if(label.isNull()) > 0).cast("int"),
    )


def expect_min(column: str, bound: float = 0.0) -> Check:
    """Expect every value to be a number of at least ``bound``. Missing values are also violations."""
    value = F.col(column).try_cast("double")
    name = "non_negative" if bound == 0 else "minimum"
    return Check(
        name, column, lambda _: F.count_if(is_missing(value) | (value < bound))
    )


def expect_finite(column: str) -> Check:
    """Expect every value to be a finite number, as required for training."""
    return Check(
        "finite",
        column,
        lambda _: F.count_if(~is_finite(F.col(column).try_cast("double"))),
    )


def standard_checks(spec: TableSpec) -> list[Check]:
    """Build the value and type checks implied by a table spec."""
    checks = [expect_no_missing(name) for name in spec.columns]
    if spec.minimum is not None:
        checks += [expect_min(name, spec.minimum) for name in spec.features]
    checks += [expect_numeric(name) for name in spec.features]
    if all(isinstance(name, str) for name in spec.classes or ()):
        checks.append(expect_string(spec.label))
    if spec.classes is not None:
        checks.append(expect_classes(spec.label, spec.classes))
    return checks


def validate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run all checks in one scan and return one row per check. A check on a missing column has one violation."""
    schema = df.schema
    results = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).alias("column_name"),
            F.count("*").alias("rows_checked"),
            (
                check.violations(schema)
                if check.column in (WHOLE_TABLE, *schema.names)
                else F.lit(1)
            )
            .cast("bigint")
            .alias("violations"),
        )
        for check in checks
    ]
    report_df = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return report_df.withColumn("passed", F.col("violations") == 0)


def report_outcomes(spark: SparkSession, outcomes: Mapping[str, bool]) -> DataFrame:
    """Build a report in the :func:`validate` schema for checks evaluated without scanning any rows."""
    rows = [
        (name, WHOLE_TABLE, 0, int(not passed), passed)
        for name, passed in outcomes.items()
    ]
    schema = "check_name string, column_name string, rows_checked bigint, violations bigint, passed boolean"
    return small_table(spark, rows, schema)


def all_passed(report_df: DataFrame) -> bool:
    """Return whether every check in the report passed."""
    return report_df.where(~is_true(F.col("passed"))).isEmpty()


def is_clean(spec: TableSpec) -> Column:
    """Whether a row is fit for training: finite features within bounds, and an expected label."""
    label = F.col(spec.label)
    is_valid = all_finite(spec.features, spec.minimum) & label.isNotNull()
    return is_valid if spec.classes is None else is_valid & label.isin(*spec.classes)


def clean_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that are valid for training."""
    require_columns(df, spec.columns)
    return with_numeric_features(df, spec.features).where(is_clean(spec))


def faulty_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the invalid rows with ``FAULT_FLAGS`` added. Non-numeric feature values count as missing."""
    require_columns(df, spec.columns)
    df = with_numeric_features(df, spec.features)
    values = [F.col(name).cast("double") for name in spec.features]
    label = F.col(spec.label)
    minimum = -math.inf if spec.minimum is None else spec.minimum
    flags = {
        "missing_measure": any_of(is_missing(value) for value in values),
        "infinite_measure": any_of(F.abs(value) == math.inf for value in values),
        "negative_measure": any_of(value < minimum for value in values),
        "missing_label": label.isNull(),
        "unexpected_label": (
            F.lit(False) if spec.classes is None else ~label.isin(*spec.classes)
        ),
    }
    # Parquet statistics exclude NaN, so the negated predicate must not be pushed down to the scan.
    return df.where(~is_true(is_clean(spec))).withColumns(
        {name: is_true(flags[name]) for name in FAULT_FLAGS}
    )


def value_faults_by(
    df: DataFrame, spec: TableSpec, group: str, id_col: str
) -> DataFrame:
    """Return one row per group and column with missing or negative values, including the lowest offending row id."""
    column_stats = []
    for name in spec.columns:
        missing = _is_missing_cell(df.schema, name)
        negative = F.col(name) < 0 if name in spec.features else F.lit(False)
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("group_rows"),
                F.count_if(missing).alias("missing_rows"),
                F.count_if(negative).alias("negative_rows"),
                F.min(F.when(missing | negative, F.col(id_col))).alias(
                    f"first_{id_col}"
                ),
            )
        )
    stats_df = (
        df.groupBy(group)
        .agg(F.array(*column_stats).alias("results"))
        .select(group, F.inline("results"))
    )
    return stats_df.where(F.col("missing_rows") + F.col("negative_rows") > 0)


def class_faults_by(df: DataFrame, spec: TableSpec, group: str) -> DataFrame:
    """Compare each group's distinct labels with the expected classes, returning one row per group."""
    label = F.col(spec.label)
    expected = sorted(spec.classes)
    label_counts_df = df.groupBy(group, spec.label).agg(F.count("*").alias("_rows"))
    summary_df = label_counts_df.groupBy(group).agg(
        F.count("*").alias("num_classes"),
        F.array_except(
            F.lit(expected), F.collect_list(F.when(label.isin(expected), label))
        ).alias("absent_classes"),
        F.sort_array(F.collect_list(F.when(~label.isin(expected), label))).alias(
            "unexpected_classes"
        ),
        F.sum(F.when(label.isNull(), F.col("_rows")).otherwise(0)).alias("null_labels"),
    )
    return summary_df.withColumn(
        "passed",
        (F.size("absent_classes") == 0) & (F.col("num_classes") == len(expected)),
    )
