"""Shared helpers for corpus operators: word tokenization and joining results back to documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.operators.joins import null_safe_join, unused_column_name

# Words are split on ASCII whitespace only, matching Python's ``bytes.split``.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The columns produced by :func:`build_identity_columns`.
IDENTITY_COLUMNS = ("id", "key")


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words without normalizing them. Null text gives an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the :func:`words` in a text."""
    return F.size(words(text)).cast("long")


def build_identity_columns(id_col: str, *content_cols: str) -> list[Column]:
    """Return ``id`` and ``key``, a hash of ID and content that distinguishes rows with null or duplicate IDs."""
    return [F.col(id_col).alias("id"), F.xxhash64(id_col, *content_cols).alias("key")]


def join_results(
    docs: DataFrame, results: DataFrame, identity_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``results``, which has one row per identity (see :func:`build_identity_columns`), to the documents."""
    join_keys = [unused_column_name(docs, name) for name in IDENTITY_COLUMNS]
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, build_identity_columns(*identity_cols), strict=True))
    )
    return null_safe_join(
        keyed_docs,
        results.withColumnsRenamed(dict(zip(IDENTITY_COLUMNS, join_keys, strict=True))),
        join_keys,
        how,
    ).drop(*join_keys)


def take(
    docs: DataFrame, selections: DataFrame, identity_cols: Sequence[str]
) -> DataFrame:
    """Return the selected documents with all their columns, each repeated exactly ``copies`` times.

    ``selections`` has one row per identity (see :func:`build_identity_columns`), with ``copies`` and ``n_rows``, the
    number of matching rows in ``docs``. Only documents with multiple rows are shuffled again for deduplication.
    """
    temp_col = unused_column_name(docs, "choice")
    copy_counts = selections.where(F.col("copies") > 0).select(
        *IDENTITY_COLUMNS, F.struct("copies", "n_rows").alias(temp_col)
    )
    selected_docs = join_results(docs, copy_counts, identity_cols, "inner")
    selection = F.col(temp_col)
    deduplicated = selected_docs.where(selection["n_rows"] > 1).dropDuplicates(
        list(identity_cols)
    )
    unique_docs = selected_docs.where(selection["n_rows"] == 1).union(deduplicated)
    return unique_docs.withColumn(
        temp_col, F.explode(F.sequence(F.lit(1), selection["copies"]))
    ).drop(temp_col)
