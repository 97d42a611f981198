"""Helpers for joining per-key aggregates back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that no existing column of ``df`` starts with."""
    name = f"_{base_name}"
    while any(column.lower().startswith(name) for column in df.columns):
        name = f"_{name}"
    return name


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join in which null join keys match.

    Non-key columns of ``right_df`` replace columns of the same name in ``left_df``.

    Adaptive execution splits a skewed key across tasks only if both sides come directly from a shuffle. A plain
    join to an aggregate reuses the aggregate's partitioning and so can't be split; this join never reuses it.
    """
    prefix = unused_column_name(left_df, "other_")
    prefixed_df = right_df.toDF(*(prefix + name for name in right_df.columns))
    joined_df = left_df.join(
        prefixed_df, [F.col(key).eqNullSafe(F.col(prefix + key)) for key in keys], how
    )
    value_cols = {
        name: F.col(prefix + name) for name in right_df.columns if name not in keys
    }
    return joined_df.withColumns(value_cols).drop(*prefixed_df.columns)
