"""Helpers for comparing results and inspecting query plans."""

import json
import math
from pathlib import Path

import duckdb

from coppice.runtime import session_settings

_DUCKDB_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with one view per Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        location = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{location}'"
        )
    return connection


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (1, value)


def _is_close(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order and within floating-point tolerance."""
    actual_rows = collect_sorted_tuples(df)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame's columns, types and rows match the result of running `sql` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types, strict=True))
        assert_rows(df, relation.fetchall())


def force_many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones would."""
    return session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def force_many_splits(spark):
    """Split even a small file into more input partitions than there are cores, to simulate a large table."""
    num_partitions = str(3 * spark.sparkContext.defaultParallelism)
    return session_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": num_partitions,
            "spark.sql.files.openCostInBytes": "0",
        },
    )


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def lose_the_disk(*_):
    """Raise OSError to simulate a failed file operation."""
    raise OSError("the disk is gone")


def snapshot_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def mutate_text(text, alphabet, rng):
    """Apply one to three random insertions, deletions or replacements to the text."""
    for _ in range(rng.randint(1, 3)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def read_json_lines(directory):
    """Read the JSON Lines records from all part files under a directory."""
    return [
        json.loads(line)
        for path in Path(directory).rglob("part-*")
        for line in path.read_text().splitlines()
    ]
