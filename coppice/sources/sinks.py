"""Idempotent table writes that never delete existing data."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coppice.runtime import cached, collect_bounded, small_table
from coppice.sources import files
from coppice.sources.publishing import is_published, publish

_MAX_PARTITIONS = 200_000
_MAX_BROADCAST_KEYS = 100_000


def read_stored(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it doesn't exist yet."""
    if not files.exists(spark, path):
        return small_table(spark, [], schema)
    return spark.read.schema(schema).format(file_format).load(path)


def store(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Publish ``rows`` as a Parquet table at ``path``, superseding any previous version, and read it back."""
    publish(
        rows.sparkSession,
        path,
        partial(rows.write.parquet, partitionBy=list(partition_by) or None),
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_once(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`store`, but return the existing table if it has already been published."""
    spark = rows.sparkSession
    return (
        read_stored(spark, path, rows.schema)
        if is_published(spark, path)
        else store(rows, path)
    )


def filter_to_matching_partitions(
    target_df: DataFrame, rows: DataFrame, partition: str
) -> DataFrame:
    """Filter ``target_df`` to the partitions present in ``rows``, so that all other partitions are pruned."""
    partition_rows = collect_bounded(
        rows.select(partition).distinct(), _MAX_PARTITIONS, "partitions"
    )
    values = [value for (value,) in partition_rows]
    return target_df.where(
        F.col(partition).isin(values)
        | (F.col(partition).isNull() & F.lit(None in values))
    )


def partitioned_writer(rows: DataFrame, partition: str) -> DataFrameWriter:
    """Return a partitioned writer, rebalancing first to avoid one small file per task in each partition."""
    return rows.hint("rebalance", partition).write.partitionBy(partition)


@dataclass(frozen=True)
class KeyedAppendTable:
    """An append-only partitioned table with one row per key. Concurrent writers are not supported.

    An append reads only the partitions of the incoming rows, so its cost doesn't grow with the table's history.
    A key must always map to the same partition.

    Attributes:
        path: The table directory.
        key: The columns that uniquely identify a row.
        partition: The partition column.
        file_format: The storage format.
    """

    path: str
    key: Sequence[str]
    partition: str
    file_format: str = "parquet"

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist yet."""
        return read_stored(spark, self.path, schema, self.file_format)

    def append_new(self, rows: DataFrame, held: bool = False) -> None:
        """Append the rows whose key isn't in the table yet. Keys must not be null.

        ``rows`` is cached during the append. Set ``held`` to skip this if it derives from a cached or pinned table.
        Only keys are shuffled to find existing rows; full rows are shuffled if there are too many matches to broadcast.
        """
        spark = rows.sparkSession
        key_cols = list(self.key)
        if not files.exists(spark, self.path):
            self._append(rows)
            return
        with nullcontext(rows) if held else cached(rows) as rows:
            target_df = filter_to_matching_partitions(
                self.read(spark, rows.schema), rows, self.partition
            )
            with cached(
                target_df.select(*key_cols).join(
                    rows.select(*key_cols), key_cols, "left_semi"
                )
            ) as matched_df:
                if num_matched := matched_df.count():
                    existing_keys_df = (
                        F.broadcast(matched_df)
                        if num_matched <= _MAX_BROADCAST_KEYS
                        else matched_df
                    )
                    rows = rows.join(existing_keys_df, key_cols, "left_anti").select(
                        *rows.columns
                    )
                self._append(rows)

    def _append(self, rows: DataFrame) -> None:
        """Append under a random attempt ID to avoid committing pending files left by a killed write."""
        writer = self._writer(rows).option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.save(self.path, mode="append")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return partitioned_writer(rows, self.partition).format(self.file_format)
