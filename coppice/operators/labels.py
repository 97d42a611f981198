"""Feature selection and label encoding (0..k-1 in sorted label order)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.arrays import index_of
from coppice.functions.numbers import all_finite, cast_to_doubles, parse_float
from coppice.operators.ordering import RunningSum, scan_in_order
from coppice.runtime import collect_bounded
from coppice.spec import TableSpec

# A column with higher cardinality than this is treated as an identifier, not a prediction target.
MAX_CLASSES = 100_000


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the columns is missing. Names must match exactly."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"the table lacks the columns {missing}; it has {df.columns}")


def with_numeric_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse string feature columns as doubles. Unparseable values become null."""
    require_columns(df, features)
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name in features
    ]
    return (
        df.withColumns({name: parse_float(F.col(name)) for name in string_cols})
        if string_cols
        else df
    )


def select_features(df: DataFrame, spec: TableSpec, *extra_cols: str) -> DataFrame:
    """Select the key, the features as doubles in spec order, the label and any ``extra_cols``."""
    require_columns(df, (*spec.key, *spec.columns, *extra_cols))
    df = with_numeric_features(df, spec.features)
    return df.select(
        *spec.key, *cast_to_doubles(spec.features), spec.label, *extra_cols
    )


def class_sizes(df: DataFrame, columns: Sequence[str]) -> dict[tuple, int]:
    """Return the row count for each combination of class column values. Raise ``ValueError`` on nulls."""
    count_rows = collect_bounded(
        df.groupBy(*columns).count(), MAX_CLASSES, f"classes in {list(columns)}"
    )
    sizes = {tuple(row[:-1]): row[-1] for row in count_rows}
    if any(None in values for values in sizes):
        raise ValueError(
            f"{list(columns)} must not be null; set unlabelled rows aside first"
        )
    return dict(sorted(sizes.items()))


def class_code(classes: Sequence, label_col: str) -> Column:
    """Return the index of each row's label in a model's short list of ``classes``, or null if not found."""
    return index_of(F.lit(list(classes)), F.col(label_col))


def label_dictionary(df: DataFrame, label_col: str) -> DataFrame:
    """Build a ``(class_code, label)`` lookup table of the distinct non-null labels, at any cardinality."""
    labels_df = df.select(F.col(label_col).alias("label")).dropna().distinct()
    indexed_df = scan_in_order(labels_df, [], ["label"], position=RunningSum(F.lit(1)))
    return indexed_df.select(
        (F.col("position") - 1).cast("int").alias("class_code"), "label"
    )


def encode_labels(df: DataFrame, label_col: str, lookup_df: DataFrame) -> DataFrame:
    """Add ``class_code``, which is null for labels missing from the lookup table.

    Spark broadcasts the lookup table if its runtime size allows, and otherwise splits skewed classes
    with an adaptive skew join.
    """
    codes_df = lookup_df.select(F.col("label").alias(label_col), "class_code")
    return df.join(codes_df, label_col, "left").select(*df.columns, "class_code")


def decode_labels(df: DataFrame, lookup_df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with the label for each row's ``class_code``."""
    labels_df = lookup_df.select("class_code", F.col("label").alias(output_col))
    return df.join(labels_df, "class_code", "left").select(*df.columns, output_col)


def feature_matrix(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The key, a ``features`` array and the label of every labelled row with finite features."""
    valid_df = select_features(df, spec).where(
        all_finite(spec.features) & F.col(spec.label).isNotNull()
    )
    return valid_df.select(
        *spec.key, F.array(*spec.features).alias("features"), spec.label
    )
