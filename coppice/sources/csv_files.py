"""CSV file I/O. Large tables use Spark's CSV reader; directories of small delivered files are read as text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from coppice.functions.csv_text import infer_column_type, null_if_missing, split_cells
from coppice.functions.numbers import is_true, is_number_or_infinity
from coppice.runtime import small_table
from coppice.sources.files import full_uri
from coppice.sources.publishing import publish

_DELIVERY_BYTES_PER_TASK = 64 * 2**20
_COST_OF_OPENING_IN_BYTES = 2**16

_RAGGED_LINE = "_ragged_line"
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _line_options(spark: SparkSession, path: str) -> dict[str, object]:
    """Return multiline reader options if a quoted cell spans lines, or no options so that files stay splittable.

    In the wrong mode Spark's reader produces spurious rows, and an unclosed quote consumes the rest of the file.
    """
    df = spark.read.text(path, lineSep="\n")
    line = F.col("value")
    flagged_df = df.where(
        line.contains('"')
        & ((F.regexp_count(line, F.lit('"')) % 2 == 1) | line.rlike(r"(?s)\r."))
    )
    counts_df = flagged_df.groupBy("_metadata.file_path").agg(
        F.sum(F.regexp_count(line, F.lit('"'))).alias("quotes")
    )
    num_multiline, bad_path = counts_df.agg(
        F.count("*"), F.min(F.when(F.col("quotes") % 2 == 1, F.col("file_path")))
    ).first()
    if bad_path:
        raise ValueError(f"{bad_path} has a quote that is never closed")
    if not num_multiline:
        return {}
    line_sep = (
        "\r\n"
        if df.where(F.col("_metadata.file_block_start") == 0)
        .first()
        .value.endswith("\r")
        else "\n"
    )
    return {
        "multiLine": True,
        "lineSep": line_sep,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or directory of any size in parallel. Files aren't split if any cell spans multiple lines.

    A header is required. Common missing-value markers and missing trailing cells become null. An unclosed quote,
    a row longer than the header, or a header or cell that doesn't match ``schema`` is an error. Without a schema,
    each column's narrowest type is inferred in one pass over all rows; infinities count as doubles.
    """
    reader = spark.read.options(**_DIALECT, **_line_options(spark, path))
    names = reader.csv(path).columns if schema is None else schema.names
    if not names:
        raise ValueError(f"{path} has no header")
    string_schema = StructType(
        [StructField(name, StringType()) for name in [*names, _RAGGED_LINE]]
    )
    df = reader.csv(
        path, string_schema, enforceSchema=False, columnNameOfCorruptRecord=_RAGGED_LINE
    )
    names = [name.removeprefix("\N{BYTE ORDER MARK}") for name in names]
    df = df.toDF(*[f"cell_{index}" for index in range(len(names))], _RAGGED_LINE)
    cells = [null_if_missing(df[index]) for index in range(len(names))]
    has_extra_cells = is_true(F.array_size(split_cells(df[_RAGGED_LINE])) > len(names))
    error_message = F.concat(
        F.lit("more cells than the header has follow on "), F.concat_ws(",", *cells)
    )
    df = df.where(F.assert_true(~has_extra_cells, error_message).isNull())
    dtypes = (
        df.agg(*map(_infer_column_type, cells)).first()
        if schema is None
        else [field.dataType for field in schema]
    )
    return df.select(
        *[
            cell.cast(dtype).alias(name)
            for cell, dtype, name in zip(cells, dtypes, names, strict=True)
        ]
    )


def _infer_column_type(cell: Column) -> Column:
    return infer_column_type(
        F.count("*") > 0,
        lambda predicate: F.bool_and(predicate(cell)),
        is_number_or_infinity,
    )


def read_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read each ``.csv`` file as ``(file_path, file_text)``. Each file must fit in a single row.

    Spark's readers silently skip empty files and names that start with ``_`` or a dot. Every delivered file must
    be accounted for, so the files are listed on the driver and read on the executors.
    """
    uri = full_uri(spark, input_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(uri)
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                with fs.open_input_stream(path) as stream:
                    yield pa.record_batch(
                        {
                            "file_path": [path],
                            "file_text": [stream.read().decode(errors="replace")],
                        }
                    )

    fs, root = FileSystem.from_uri(uri)
    entries = fs.get_file_info(FileSelector(root, recursive=True))
    file_sizes = {
        entry.path: entry.size
        for entry in entries
        if entry.is_file and entry.extension == "csv"
    }
    num_tasks = (
        1
        + (sum(file_sizes.values()) + _COST_OF_OPENING_IN_BYTES * len(file_sizes))
        // _DELIVERY_BYTES_PER_TASK
    )
    paths_df = small_table(spark, zip(file_sizes), "file_path string").repartition(
        num_tasks, "file_path"
    )
    return paths_df.mapInArrow(read_files, "file_path string, file_text string")


def write_csv(table: DataFrame, path: str) -> None:
    """Publish CSV files with headers, replacing any previous output. Null, NaN and empty strings become empty cells."""

    def normalize_missing(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, FloatType | DoubleType):
            return F.when(~F.isnan(value), value)
        return (
            F.when(value != "", value)
            if isinstance(field.dataType, StringType)
            else value
        )

    normalized_df = table.select(
        *[normalize_missing(field).alias(field.name) for field in table.schema]
    )
    publish(
        table.sparkSession,
        path,
        normalized_df.write.options(**_DIALECT, lineSep="\n").csv,
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv` as written, failing on a header mismatch or malformed row."""
    reader = spark.read.options(
        **_DIALECT, lineSep="\n", multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)
