"""Streaming jobs for labelled data: file ingestion and model accuracy monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coppice.operators.deliveries import (
    ACCEPTED,
    with_file_verdict,
    extract_labelled_rows,
    parse_files,
)
from coppice.operators.evaluation import evaluate_accuracy_by_group
from coppice.operators.forest import Forest
from coppice.runtime import cached
from coppice.sources.upserts import UpsertTable
from coppice.spec import TableSpec
from coppice.streaming.common import Schedule, start_query, start_upserts, write_batch

_ACCURACY_BUCKETS = 4


def start_file_intake(
    files: DataFrame, spec: TableSpec, output_dir: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Append rows from fully valid files to ``training``, and write all other files to ``quarantine`` in full."""
    is_accepted = F.col("verdict") == ACCEPTED

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            write_batch(
                extract_labelled_rows(cached_df.where(is_accepted), spec),
                f"{output_dir}/training",
                batch_id,
            )
            write_batch(
                cached_df.where(~is_accepted).drop("header", "rows"),
                f"{output_dir}/quarantine",
                batch_id,
            )

    validated_df = with_file_verdict(parse_files(files), spec).select(
        "file_path",
        "verdict",
        "header",
        "rows",
        F.when(~is_accepted, F.col("file_text")).alias("file_text"),
    )
    return start_query(validated_df, process_batch, output_dir, schedule)


def read_intake_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the verdict and appended row count for each file processed by :func:`start_file_intake`."""
    training, quarantine = (
        spark.read.parquet(f"{output_dir}/{name}")
        for name in ("training", "quarantine")
    )
    accepted = training.groupBy("file_path").agg(
        F.lit(ACCEPTED).alias("verdict"), F.count("*").alias("rows_appended")
    )
    return accepted.unionByName(
        quarantine.select("file_path", "verdict", F.lit(0).alias("rows_appended"))
    )


def _accuracy_table(group: str, output_dir: str) -> UpsertTable:
    return UpsertTable(
        f"{output_dir}/running_accuracy", key=[group], partition="bucket"
    )


def start_running_accuracy(
    rows: DataFrame,
    model: Forest,
    spec: TableSpec,
    group: str,
    output_dir: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Upsert per-group metrics into ``running_accuracy`` on each micro-batch. The state is three counts per group."""
    metrics_df = evaluate_accuracy_by_group(rows, spec, model, group)
    bucketed_df = metrics_df.withColumn(
        "bucket", F.pmod(F.hash(group), F.lit(_ACCURACY_BUCKETS))
    )
    return start_upserts(
        bucketed_df, _accuracy_table(group, output_dir), output_dir, schedule
    )


def read_running_accuracy(
    spark: SparkSession, group: str, output_dir: str, group_type: str = "string"
) -> DataFrame:
    """Read the current metrics written by :func:`start_running_accuracy`."""
    metrics_schema = "rows_seen bigint, clean_rows bigint, correct bigint, accuracy double, passed boolean"
    return (
        _accuracy_table(group, output_dir)
        .read(spark, f"`{group}` {group_type}, {metrics_schema}")
        .drop("bucket")
    )
