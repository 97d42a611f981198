"""Limit the size of Arrow batches exchanged with Python workers, regardless of text length."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 4 * 2**20

_BYTES_PER_ROW = 256


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``MAX_BATCH_BYTES``. A row that exceeds the limit is not split."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(MAX_BATCH_BYTES))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a partition's Arrow batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, bounding the input and output Arrow batch sizes."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    variable_width_indices = [
        i
        for i, dtype in enumerate(arrow_schema.types)
        if dtype in (pa.string(), pa.binary())
    ]

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows, strict=True)), arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, estimated_bytes = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            estimated_bytes += _BYTES_PER_ROW
            for i in variable_width_indices:
                estimated_bytes += len(row[i] or "")
            if estimated_bytes >= MAX_BATCH_BYTES:
                yield to_record_batch(buffer)
                buffer, estimated_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(process_partition, schema)
