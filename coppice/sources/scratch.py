"""Job-scoped intermediate tables that survive executor loss."""

from __future__ import annotations

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from coppice.runtime import run_folder, session_settings
from coppice.sources import files

# Shuffle files aren't needed once a table is written, but by default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchFolder:
    """Temporary directory under the shared directory, deleted when its ``with`` block exits.

    A DataFrame used after the block must not read from this directory: checkpoint it or write it elsewhere.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = run_folder(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        files.remove(self._spark, self._folder)

    def new_path(self) -> str:
        """Return a unique, unused path in the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` to Parquet and read it back, to truncate its lineage and get accurate size statistics."""
        path = self.new_path()
        with session_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(
                path, partitionBy=list(partition_by) or None, compression="zstd"
            )
        return self._spark.read.schema(df.schema).parquet(path)
