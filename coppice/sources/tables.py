"""Readers for the service's input tables, stored as ``<data_dir>/<name>.parquet``, and for external tables."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coppice.sources.csv_files import scan_csv
from coppice.sources.files import first_existing, measure

# Explicit schemas for the tables that can be read as streams.
STREAM_SCHEMAS = {
    "specimens": (
        "specimen_id bigint, lot_id bigint, site string, sepal_length double, sepal_width double, "
        "petal_length double, petal_width double, species string, golden boolean"
    ),
    "csv_files": "file_path string, modified_at timestamp_ntz, file_text string",
    "score_requests": (
        "request_id bigint, caller_id bigint, endpoint string, trace_id string, "
        "received_at timestamp_ntz, answered_at timestamp_ntz, payload string"
    ),
    "service_logs": "line_id bigint, pod string, logged_at timestamp_ntz, shipped_at timestamp_ntz, log_line string",
    "trace_spans": (
        "span_id string, trace_id string, pod string, span_name string, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, status_code string, "
        "span_attributes struct<batch_size: bigint, model_type: string, feature_count: int>"
    ),
}

_MIN_BYTES_PER_TASK = 2**17
_BATCH_BYTES_PER_CORE = 256 * 2**20

# By default, Spark ignores files more than a week older than the newest one, even if they have only just arrived.
_UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like :func:`read_table`, but for text that is expensive to parse. The first column must be the table's key.

    Each task reads at least one full row group, which can take many seconds to parse. The table is therefore
    repartitioned by key if it would leave cores idle. Otherwise, no shuffle is added.
    """
    df = read_table(spark, data_dir, table_name)
    size = measure(spark, table_path(data_dir, table_name))
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size.num_bytes // _MIN_BYTES_PER_TASK
    )
    if num_tasks > 1 and num_tasks > df.rdd.getNumPartitions():
        return df.repartition(num_tasks, df.columns[0])
    return df


def is_parquet(path: str) -> bool:
    """Return whether a file or directory has a ``.parquet`` extension. Other paths are treated as CSV."""
    return path.rstrip("/").endswith(".parquet")


def read_first_existing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the table at the first existing path in ``paths``, ignoring the rest."""
    path = first_existing(spark, paths)
    return spark.read.parquet(path) if is_parquet(path) else scan_csv(spark, path)


def stream_table(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    max_batch_bytes: int = sys.maxsize,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the schema of ``table_name``.

    Any backlog is processed in micro-batches sized to the cluster.
    """
    batch_bytes = min(
        max_batch_bytes, _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(STREAM_SCHEMAS[table_name]).parquet(landing_dir)
