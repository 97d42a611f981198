"""Run streaming jobs on the tables in a data directory, either live or as a backfill that also exercises restarts.

A job is a function that takes one streaming DataFrame per table and a ``schedule``, and starts a query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coppice.sources import files
from coppice.sources.sinks import store_once
from coppice.sources.tables import stream_table, table_path
from coppice.streaming.common import Schedule

StreamingJob = Callable[..., StreamingQuery]

# The first micro-batch starts immediately, and the long interval leaves time to stop the query before the next one.
_SINGLE_BATCH_SCHEDULE = Schedule(interval="365 days")
_POLL_SECONDS = 0.02
_MIN_FILE_BYTES = 2**20


def _ensure_min_files(
    spark: SparkSession, path: str, num_batches: int, landing_dir: str
) -> str:
    """Return ``path`` if it has enough files for ``num_batches``, otherwise a repartitioned copy in ``landing_dir``.

    File streams read whole files. The copy is partitioned round-robin, so duplicates and old rows arrive late.
    """
    size = files.measure(spark, path)
    if size.num_files > num_batches and not files.exists(spark, landing_dir):
        return path
    files_per_batch = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(size.num_bytes / _MIN_FILE_BYTES),
    )
    store_once(
        spark.read.parquet(path).repartition(num_batches * files_per_batch), landing_dir
    )
    return landing_dir


def _stop_after_one_batch(query: StreamingQuery) -> None:
    try:
        terminated = False
        while not terminated and query.lastProgress is None:
            terminated = query.awaitTermination(_POLL_SECONDS)
    finally:
        query.stop()


def replay(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    output_dir: str,
    job: StreamingJob,
    runs: int = 2,
) -> None:
    """Replay all rows of the given tables through a streaming job, starting it ``runs`` times.

    Each run except the last stops after one micro-batch, which reads at most ``1 / runs`` of each table.
    The last run processes the remaining data.
    """
    paths = {
        name: _ensure_min_files(
            spark, table_path(data_dir, name), runs, f"{output_dir}/landing/{name}"
        )
        for name in table_names
    }

    def read_rate_limited_stream(name: str) -> DataFrame:
        return stream_table(
            spark,
            paths[name],
            name,
            files.measure(spark, paths[name]).num_bytes // runs,
        )

    for _ in range(runs - 1):
        _stop_after_one_batch(
            job(
                *map(read_rate_limited_stream, table_names),
                schedule=_SINGLE_BATCH_SCHEDULE,
            )
        )
    job(
        *[stream_table(spark, paths[name], name) for name in table_names],
        schedule=Schedule(),
    ).awaitTermination()


def run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    output_dir: str,
    job: StreamingJob,
    schedule: Schedule | None,
) -> None:
    """Run ``job`` on files arriving in the table directories, or :func:`replay` them if ``schedule`` is ``None``."""
    if schedule is None:
        replay(spark, data_dir, table_names, output_dir, job)
    else:
        streams = [
            stream_table(spark, table_path(data_dir, name), name)
            for name in table_names
        ]
        job(*streams, schedule=schedule).awaitTermination()
