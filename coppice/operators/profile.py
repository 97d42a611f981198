"""Profiling of labelled training data. Dirty labels may have high cardinality, so none are collected to the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.numbers import is_finite
from coppice.operators.ordering import RunningSum, Total, scan_in_order
from coppice.spec import TableSpec

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def count_classes(df: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the exact ``num_classes``. Null labels count as one class."""
    return df.select(label_col).distinct().agg(F.count("*").alias("num_classes"))


def profile_table(df: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the table's shape, column names and class count, computed in a single scan."""
    return (
        df.groupBy(label_col)
        .agg(F.count("*").alias("_rows"))
        .agg(
            F.zeroifnull(F.sum("_rows")).alias("num_rows"),
            F.lit(len(df.columns)).alias("num_columns"),
            F.lit(df.columns).alias("column_names"),
            F.count("*").alias("num_classes"),
        )
    )


def class_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Return ``num_rows``, ``row_share`` and ``size_rank`` for each non-null label. Rank 1 is the largest class."""
    counts_df = (
        df.where(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(F.count("*").alias("num_rows"))
    )
    ranked_df = scan_in_order(
        counts_df.withColumn("_largest_first", -F.col("num_rows")),
        [],
        ["_largest_first", label_col],
        size_rank=RunningSum(F.lit(1)),
        labelled_rows=Total(F.col("num_rows")),
    )
    row_share = F.col("num_rows") / F.col("labelled_rows")
    return ranked_df.select(
        label_col,
        "num_rows",
        row_share.alias("row_share"),
        F.col("size_rank").cast("int"),
    )


def classes_first_seen(df: DataFrame, label_col: str, order_col: str) -> DataFrame:
    """Return the distinct labels, including null, numbered by their first occurrence in ``order_col`` order."""
    first_seen_col = f"first_{order_col}"
    first_seen_df = df.groupBy(label_col).agg(F.min(order_col).alias(first_seen_col))
    ranked_df = scan_in_order(
        first_seen_df,
        [],
        [first_seen_col, label_col],
        seen_no=RunningSum(F.lit(1)),
        num_classes=Total(F.lit(1)),
    )
    return ranked_df.select(
        F.col("seen_no").cast("int"), label_col, first_seen_col, "num_classes"
    )


def feature_profile(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute row counts and the min, max, mean and standard deviation of finite values per label and feature."""
    feature_stats = []
    for name in spec.features:
        value = F.when(
            is_finite(F.col(name).cast("double")), F.col(name).cast("double")
        )
        feature_stats.append(
            F.struct(
                F.lit(name).alias("measure_name"),
                F.count("*").alias("num_rows"),
                F.count(value).alias("finite_rows"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                F.avg(value).alias("mean_value"),
                F.stddev_samp(value).alias("stddev_value"),
            )
        )
    return (
        df.groupBy(spec.label)
        .agg(F.array(*feature_stats).alias("results"))
        .select(spec.label, F.inline("results"))
    )


def feature_quantiles(
    df: DataFrame, spec: TableSpec, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles per label and feature, using mergeable sketches to avoid a sort."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = df.groupBy(spec.label).agg(
        F.count("*").alias("num_rows"),
        *[
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias(name)
            for name in spec.features
        ],
    )
    return (
        quantiles_df.unpivot(
            [spec.label, "num_rows"], list(spec.features), "measure_name", "_quantiles"
        )
        .select("*", F.posexplode("_quantiles").alias("_position", "quantile_value"))
        .withColumn("pct", F.lit(list(percentiles))[F.col("_position")])
        .select(spec.label, "measure_name", "pct", "num_rows", "quantile_value")
    )
