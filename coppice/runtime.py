"""Cluster-safe runtime helpers: shared scratch space, reliable checkpoints and size-limited collects."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence, Sized
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 4

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_folder_lock = threading.Lock()


class TooLargeError(ValueError):
    """Raised when data that must fit in a single process exceeds its size limit."""


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and scratch tables.

    The directory is set by ``spark.checkpoint.dir``. That setting is required except in local mode,
    which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _folder_lock:
        shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not is_single_machine(spark):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="coppice-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def run_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique run path under the shared directory."""
    return output_dir or f"{shared_folder(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint that survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _require_at_most(result: Sized, limit: int, description: str) -> None:
    if len(result) > limit:
        raise TooLargeError(f"there are more than {limit:,} {description}")


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising :class:`TooLargeError` if it exceeds ``limit`` rows."""
    result = rows.limit(limit + 1).collect()
    _require_at_most(result, limit, description)
    return result


def fetch_bounded(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Like :func:`collect_bounded`, but return an Arrow table."""
    result = rows.limit(limit + 1).toArrow()
    _require_at_most(result, limit, description)
    return result


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, with size statistics available to the optimizer."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def schema_with(df: DataFrame, columns: Sequence[str], extra_ddl: str) -> StructType:
    """Return the schema of ``columns`` followed by the fields in ``extra_ddl``, e.g. ``"n bigint, share double"``."""
    return StructType(
        [*(df.schema[name] for name in columns), *StructType.fromDDL(extra_ddl)]
    )


def with_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it exactly once per row.

    With a plain ``select``, Catalyst copies the expression into every filter that references one of its
    fields. Using ``inline`` avoids this, since filters on a generator's output aren't pushed down past it.
    """
    return rows.select("*", F.inline(F.array(struct_col)))


def is_large(scan_df: DataFrame) -> bool:
    """Return whether a table scan has more partitions than the cluster's default parallelism."""
    return (
        scan_df.rdd.getNumPartitions()
        > scan_df.sparkSession.sparkContext.defaultParallelism
    )


def concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item in a bounded thread pool, so that small stages share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
