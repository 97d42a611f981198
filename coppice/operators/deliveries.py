"""Parse and validate delivered CSV files, stored one per row in a ``file_text`` column.

Each file is parsed and validated within its row, so its lines never need to be regrouped. All
operators here, except dataset source resolution, therefore also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.arrays import let
from coppice.functions.csv_text import (
    NULL_VALUES,
    infer_column_type,
    null_if_missing,
    split_cells,
    split_lines,
)
from coppice.functions.numbers import is_true, is_number, parse_number
from coppice.operators.joins import null_safe_join
from coppice.runtime import checkpoint, with_fields
from coppice.spec import TableSpec

ROW_KEY = ("file_path", "row_no")
FILE_CHECKS = (
    "columns",
    "no_missing",
    "numeric",
    "label_text",
    "classes",
    "non_negative",
)
DATASET_CHECKS = ("exists", "shape", *FILE_CHECKS)
ACCEPTED = "accepted"


@cache
def _parse_file_text() -> Column:
    def parse_lines(lines: Column) -> Column:
        header = F.get(lines, 0)
        has_unique_names = F.size(F.array_distinct(header)) == F.size(header)
        lines_are_valid = F.forall(
            lines, lambda cells: cells.isNotNull() & (F.size(cells) <= F.size(header))
        )
        content = F.struct(
            header.alias("header"), F.slice(lines, 2, F.size(lines)).alias("rows")
        )
        return F.when(header.isNotNull() & has_unique_names & lines_are_valid, content)

    return let(F.transform(split_lines(F.col("file_text")), split_cells), parse_lines)


def parse_files(files: DataFrame) -> DataFrame:
    """Add ``header`` and ``rows`` (arrays of cells), and a ``loads`` flag for whether parsing succeeded.

    Parsing requires a header without duplicate names, no stray or unclosed quotes and no row longer
    than the header. Otherwise ``header`` and ``rows`` are null.
    """
    return with_fields(files, _parse_file_text()).withColumn(
        "loads", F.col("header").isNotNull()
    )


def _header_index(name: Column | str) -> Column:
    """Return the 0-based index of a column in the header, or -1 if it is absent."""
    return (F.array_position("header", name) - 1).cast("int")


def _cells(position: Column) -> Column:
    """Return the cells of one column, with null for missing values."""
    return F.transform("rows", lambda row: null_if_missing(F.get(row, position)))


def _distinct_labels(spec: TableSpec) -> Column:
    """Return the distinct labels, including one null if any are missing; null if there is no label column."""
    return let(
        _header_index(spec.label),
        lambda index: F.when(index >= 0, F.array_distinct(_cells(index))),
    )


def extract_labelled_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Explode each successfully parsed file into typed rows, matching columns by name."""
    indexed = parsed.select(
        "file_path", "rows", F.array(*map(_header_index, spec.columns)).alias("_at")
    )
    rows = indexed.select(
        "file_path", "_at", F.posexplode("rows").alias("_index", "_cells")
    )
    *feature_cells, label = [
        F.get("_cells", F.col("_at")[index]) for index in range(len(spec.columns))
    ]
    return rows.select(
        "file_path",
        (F.col("_index") + 1).alias("row_no"),
        *[
            parse_number(cell).alias(name)
            for cell, name in zip(feature_cells, spec.features, strict=True)
        ],
        null_if_missing(label).alias(spec.label),
    )


def profile_files(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the shape, columns and class count of each file; all null if parsing failed."""
    return parsed.select(
        "file_path",
        "loads",
        F.array_size("rows").cast("bigint").alias("num_rows"),
        F.array_size("header").alias("num_columns"),
        F.col("header").alias("column_names"),
        F.array_except(F.lit(list(spec.columns)), "header").alias("absent_columns"),
        F.array_size(_distinct_labels(spec)).cast("bigint").alias("num_classes"),
    )


def infer_types(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Infer the narrowest type of each column and check it against the column's role (feature or label)."""

    def profile_column(name: Column, position: Column) -> Column:
        return let(
            _cells(position),
            lambda cells: F.struct(
                (position + 1).alias("column_no"),
                name.alias("column_name"),
                infer_column_type(
                    F.size(cells) > 0, lambda predicate: F.forall(cells, predicate)
                ).alias("inferred_type"),
                (F.size(cells) - F.size(F.array_compact(cells)))
                .cast("bigint")
                .alias("missing_cells"),
            ),
        )

    name = F.col("column_name")
    is_text = F.col("inferred_type") == "string"
    columns = parsed.select(
        "file_path", F.inline(F.transform("header", profile_column))
    )
    return columns.withColumn(
        "type_ok",
        F.when(name.isin(*spec.features), ~is_text).when(name == spec.label, is_text),
    )


@cache
def _build_file_checks(spec: TableSpec) -> Column:
    features = F.lit(list(spec.features))

    def is_in_range(cell: Column) -> Column:
        return (
            is_number(cell)
            if spec.minimum is None
            else is_true(parse_number(cell) >= spec.minimum)
        )

    def evaluate_checks(distinct: Column) -> Column:
        labels = distinct["labels"]
        values = distinct["values"]
        expected = (
            F.array_compact(labels)
            if spec.classes is None
            else F.lit([str(name) for name in spec.classes])
        )
        has_features = F.size(F.array_except(features, "header")) == 0
        rows_are_complete = F.forall(
            "rows", lambda row: F.size(row) == F.size("header")
        )
        all_numeric = F.forall(F.array_compact(values), is_number)
        checks = {
            "columns": F.col("header") == F.lit(list(spec.columns)),
            "no_missing": rows_are_complete
            & ~F.arrays_overlap(F.flatten("rows"), F.lit(list(NULL_VALUES))),
            "numeric": has_features & (F.size("rows") > 0) & all_numeric,
            "label_text": F.exists(
                labels, lambda cell: cell.isNotNull() & ~is_number(cell)
            ),
            "classes": F.sort_array(labels) == F.sort_array(expected),
            "non_negative": has_features & F.forall(values, is_in_range),
        }
        return F.struct(*[is_true(checks[name]).alias(name) for name in FILE_CHECKS])

    feature_cells = F.flatten(F.transform(F.transform(features, _header_index), _cells))
    distinct_cells = F.struct(
        _distinct_labels(spec).alias("labels"),
        F.array_distinct(feature_cells).alias("values"),
    )
    return F.struct(let(distinct_cells, evaluate_checks).alias("checks"))


def check_files(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``checks``, a struct of ``FILE_CHECKS`` results. An unparseable file fails every check."""
    return with_fields(parsed, _build_file_checks(spec))


def with_file_verdict(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``verdict``: the category of the file's first validation failure, or ``accepted``."""
    checks = F.col("checks")
    verdict = (
        F.when(~F.col("loads"), "unreadable")
        .when(~checks["columns"], "columns")
        .when(~checks["no_missing"], "missing")
        .when(~checks["numeric"] & (F.size("rows") > 0), "numeric")
        .when(~checks["non_negative"], "negative")
        .when(~checks["classes"], "classes")
        .otherwise(ACCEPTED)
    )
    return check_files(parsed, spec).withColumn("verdict", verdict).drop("checks")


def resolve_sources(datasets: DataFrame, files: DataFrame) -> DataFrame:
    """Replace ``search_paths`` with the first path present in ``files``, without reading file contents.

    The result has the matching ``file_path`` and its 1-based ``path_no``; both are null if no path matches.
    Skew from paths shared by many datasets is left to AQE skew join handling.
    """
    dataset_cols = [name for name in datasets.columns if name != "search_paths"]
    candidates = datasets.select(
        *dataset_cols, F.posexplode_outer("search_paths").alias("_index", "file_path")
    )
    matched = candidates.join(
        files.select("file_path", F.lit(True).alias("_exists")), "file_path", "left"
    )
    source = F.when(
        F.col("_exists"), F.struct((F.col("_index") + 1).alias("path_no"), "file_path")
    )
    return (
        matched.groupBy(*dataset_cols)
        .agg(F.min(source).alias("_source"))
        .select(*dataset_cols, "_source.*")
    )


def _filter_referenced_files(files: DataFrame, resolved: DataFrame) -> DataFrame:
    return files.join(resolved.select("file_path").distinct(), "file_path", "left_semi")


def get_source_files(datasets: DataFrame, files: DataFrame) -> DataFrame:
    """Return the distinct source files of the datasets. Raise ``FileNotFoundError`` if there are none."""
    resolved = checkpoint(
        resolve_sources(datasets.select("dataset_id", "search_paths"), files)
        .select("file_path")
        .dropna()
    )
    if resolved.isEmpty():
        raise FileNotFoundError("no dataset has a file at any of its search paths")
    return _filter_referenced_files(files, resolved)


def describe_sources(
    datasets: DataFrame, files: DataFrame, describe: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join the resolved datasets to the result of applying ``describe`` to their parsed source files.

    Only referenced files are parsed, and each is parsed once even if several datasets share it.
    """
    resolved = checkpoint(resolve_sources(datasets, files))
    return null_safe_join(
        resolved,
        describe(parse_files(_filter_referenced_files(files, resolved))),
        ["file_path"],
        "left",
    )


def check_datasets(datasets: DataFrame, files: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate each dataset's source file, returning ``dataset_id`` and one flag per check in ``DATASET_CHECKS``."""

    def summarize_files(parsed: DataFrame) -> DataFrame:
        shape = [
            F.array_size("rows").alias("num_rows"),
            F.array_size("header").alias("num_columns"),
        ]
        return check_files(parsed, spec).select("file_path", *shape, "checks")

    checks = {
        "exists": F.col("file_path").isNotNull(),
        "shape": (F.col("num_rows") == F.col("expected_rows"))
        & (F.col("num_columns") == len(spec.columns)),
        **{name: F.col("checks")[name] for name in FILE_CHECKS},
    }
    results = [is_true(passed).alias(name) for name, passed in checks.items()]
    return describe_sources(datasets, files, summarize_files).select(
        "dataset_id", *results
    )
