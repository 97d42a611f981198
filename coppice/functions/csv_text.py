"""Parse CSV text stored in a string column.

``from_csv`` requires a single schema for all rows and silently repairs malformed quoting. Each input file has
its own header, and the data quality checks must report malformed quoting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from coppice.functions.numbers import is_true, is_number, is_whole_number

# Cell values that are treated as null.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

Test = Callable[[Column], Column]

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, stripping the byte-order mark and line endings."""
    return F.array_remove(
        F.split(F.regexp_replace(text, r"\A\uFEFF", ""), r"\r?\n"), ""
    )


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells, or return null if it has an unexpected or unclosed quote."""
    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"),
        F.transform(cells, _unquote),
    )


def _unquote(cell: Column) -> Column:
    content = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def null_if_missing(cell: Column) -> Column:
    """Return the cell value, or null if it is one of ``NULL_VALUES``."""
    return F.when(~cell.isin(*NULL_VALUES), cell)


def infer_column_type(
    has_rows: Column,
    all_cells_match: Callable[[Test], Column],
    is_double: Test = is_number,
) -> Column:
    """Return the name of the first data type that matches every cell in a column. Missing cells must be null.

    ``all_cells_match(predicate)`` returns whether every cell satisfies a predicate. Only double and string columns
    may contain nulls.
    """
    return (
        F.when(~has_rows, "string")
        .when(
            all_cells_match(lambda cell: is_true(cell.rlike(r"\A(?i:true|false)\z"))),
            "boolean",
        )
        .when(all_cells_match(is_whole_number), "bigint")
        .when(all_cells_match(lambda cell: cell.isNull() | is_double(cell)), "double")
        .otherwise("string")
    )
