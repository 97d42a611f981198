"""Shared streaming helpers for starting queries, deduplication and idempotent batch writes.

By default, each row is counted exactly once no matter how late it arrives, so state is never evicted. Per-row
state is therefore kept small (just the key where possible) and stored in RocksDB rather than on the heap.
If lateness has a known limit, ``Schedule.max_lateness`` sets a watermark that bounds the state size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coppice.functions.times import epoch_seconds
from coppice.runtime import is_single_machine
from coppice.sources.publishing import publish
from coppice.sources.upserts import UpsertTable

# The event-time column used when a watermark is configured.
WATERMARK_COLUMN = "watermarked_at"

_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Micro-batches are cached only briefly, and dictionary-encoding their IDs and text is expensive with no benefit.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger and watermark settings, given as Spark interval strings such as ``"30 days"``.

    Attributes:
        interval: The processing-time trigger interval. ``None`` processes all available input and then stops.
        max_lateness: The watermark delay. Older rows are dropped and their state evicted. ``None`` accepts every row.
    """

    interval: str | None = None
    max_lateness: str | None = None


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults to unset session configs. A query copies the configs when it starts."""
    defaults = dict(_STREAM_SETTINGS)
    if is_single_machine(spark):
        # Streams don't coalesce small partitions, and each of the default 200 would open a state store and write files.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a ``foreachBatch`` query with its checkpoint under ``output_dir``."""
    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _state_defaults(stream_df.sparkSession):
        return writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()


def deduplicate_stream(
    stream_df: DataFrame, key_col: str, time_col: str, schedule: Schedule
) -> DataFrame:
    """Keep the first row per key. Rows that share a key must be duplicates with similar ``time_col`` values.

    Spark's streaming deduplication shuffles all rows for a key to one task. Each Arrow batch is deduplicated
    first, so that a row delivered millions of times doesn't cause skew.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), dtype=bool)
        mask[
            np.unique(
                keys.dictionary_encode("encode").indices.to_numpy(), return_index=True
            )[1]
        ] = True
        return pa.array(mask)

    prefiltered_df = stream_df.where(is_first_in_batch.asNondeterministic()(key_col))
    if schedule.max_lateness is None:
        return prefiltered_df.dropDuplicates([key_col])
    event_time_df = prefiltered_df.withColumn(
        WATERMARK_COLUMN, F.timestamp_seconds(epoch_seconds(F.col(time_col)))
    )
    return event_time_df.withWatermark(
        WATERMARK_COLUMN, schedule.max_lateness
    ).dropDuplicatesWithinWatermark([key_col])


def write_batch(batch_df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write a micro-batch to its own ``batch_id`` partition. A retry replaces only that partition."""
    publish(
        batch_df.sparkSession,
        f"{table_path}/batch_id={batch_id}",
        batch_df.write.parquet,
    )


def start_upserts(
    agg_df: DataFrame, table: UpsertTable, output_dir: str, schedule: Schedule
) -> StreamingQuery:
    """Materialize a streaming aggregation by upserting each micro-batch's changed rows into ``table``."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)

    return start_query(agg_df, upsert_batch, output_dir, schedule, "update")
